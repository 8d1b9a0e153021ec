"""Readers, landing-file parsers and sinks."""
