"""Token counts by a lookup of whole-word tokens; only other words are merged."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Sequence

from docflow.llm.packing import byte_letters
from docflow.plans.common import load

MEMO_CHARS = 64
MEMO_SIZE = 2_000_000
WORD_END = "</w>"


def whole_tokens(file: str) -> frozenset[str]:
    """Vocabulary strings that the tokenizer encodes alone as their own single token.

    Proved by encoding each string of the vocabulary that closes a word. Such a word in a text
    counts as one token without any merging.
    """
    tokenizer, letters = Tokenizer.from_str(file), byte_letters()
    words = {}
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        if token.endswith(WORD_END):
            try:
                words[bytes(letters[c] for c in token[:-len(WORD_END)]).decode()] = i
            except (KeyError, UnicodeDecodeError):
                continue
    encoded = tokenizer.encode_batch(list(words), add_special_tokens=False)
    return frozenset(w for (w, i), e in zip(words.items(), encoded) if e.ids == [i])


class WordCounter:
    """Counts the tokens of texts for a tokenizer file with word-end BPE, lower-casing and NFC."""

    def __init__(self, file: str, whole: frozenset[str]) -> None:
        spec = json.loads(file)
        steps = [n.get("type") for n in (spec["normalizer"] or {}).get("normalizers", [])]
        if steps != ["NFC", "Replace", "Lowercase"] or spec["model"].get("end_of_word_suffix") != WORD_END:
            raise ValueError("not a word-end BPE file with NFC and lower-casing")
        self.tokenizer = Tokenizer.from_str(file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merger = Tokenizer.from_str(file)
        self.merger.normalizer = Sequence([])  # its words are normalised already, and a second time could change them
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.whole = whole
        self.counts = dict.fromkeys(whole, 1)

    def count(self, texts: Iterable[str | None]) -> list[int]:
        """Tokens of each text; those with a special token's string are left to the library as a whole."""
        words = [None if t and self.special.search(t) else self._words(t or "") for t in texts]
        fresh = list({w for text in words if text for w in text if w not in self.counts})
        merged = self.merger.encode_batch_fast(fresh, add_special_tokens=False)
        self.counts.update((w, len(e.ids)) for w, e in zip(fresh, merged))
        found = [len(self.tokenizer.encode(t, add_special_tokens=False).ids) if w is None else sum(map(self.counts.__getitem__, w))
                 for t, w in zip(texts, words)]
        if len(self.counts) > MEMO_SIZE:
            self.counts = dict.fromkeys(self.whole, 1)
        return found

    def _words(self, text: str) -> list[str]:
        # The library lower-cases letter by letter, so that a final sigma is one like any other.
        return self.split.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())


@lru_cache(1)
def _counter(file: str, whole: frozenset[str]) -> WordCounter:
    return WordCounter(file, whole)


def token_counter(spark: SparkSession, tokenizer: str, texts_at_once: int = 500):
    """Return a function from a text Column to its number of tokens, without begin, end or other added ones.

    ``tokenizer`` is the path of a word-end BPE ``tokenizer.json``. Null and empty texts have none.
    """
    with open(tokenizer, encoding="utf-8") as f:
        file = f.read()
    model = spark.sparkContext.broadcast((file, whole_tokens(file)))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter, out = _counter(*model.value), []
        for i in range(0, len(texts), texts_at_once):
            out += counter.count(texts.iloc[i:i + texts_at_once].tolist())
        return pd.Series(out, dtype="int64")

    def of(text: Column) -> Column:
        return count(F.coalesce(text, F.lit("")))

    return of


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document; ``tokenizer`` defaults to word_bpe_49k.json in the folder TOKENIZER_DIR names."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = token_counter(spark, path)
    counted = load(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens(F.col("text")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
