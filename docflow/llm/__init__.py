"""Operators for preparing language-model training corpora. Executors need the package too: tasks call it by name."""
