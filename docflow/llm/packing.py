"""Cuts tokenized documents into sequences of power-of-two lengths, none of which crosses documents."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docflow.plans.common import load

#: How byte-level BPE files split texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in such files: printable ones for themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@lru_cache(1)
def byte_bpe(file: bytes) -> tiktoken.Encoding:
    """Encoder for a byte-level BPE ``tokenizer.json`` whose ids follow the order of its merges."""
    spec = json.loads(file)
    letters, special = byte_letters(), {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    merged = [ranks[bytes(letters[c] for c in "".join(m if isinstance(m, list) else m.split(" ")))] for m in spec["model"]["merges"]]
    if merged != sorted(merged) or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
        raise ValueError("not a byte-level BPE file with ids in the order of its merges")
    return tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(1)
def _patient(file: bytes) -> Tokenizer:
    return Tokenizer.from_buffer(file)


def token_ids(file: bytes, text: str) -> np.ndarray:
    """The text's ids. The fast encoder gives up on very long runs of white space; the slow one has the same ids for them."""
    try:
        return byte_bpe(file).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_patient(file).encode(text, add_special_tokens=False).ids)


def binary_lengths(n: int, longest: int) -> list[int]:
    """``n`` as a sum of powers of two, the largest first, none above ``longest``."""
    return [longest] * (n // longest) + [1 << b for b in range(longest.bit_length() - 1, -1, -1) if n % longest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer: str, end: int = 1, longest: int = 2048) -> DataFrame:
    """Cut each document of ``docs`` (doc_id, text) into pieces of power-of-two lengths; each piece is a whole sequence.

    ``tokenizer`` is the path of a byte-level BPE ``tokenizer.json``, ``end`` the id that closes every document, and
    ``longest`` a power of two. As no sequence needs padding or holds two documents, batches can be drawn from
    the sequences of one length at a time. Returns ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` (always 0). A null or empty
    text is a sequence of only ``end``. Texts of any length and content are encoded whole. Rows with the same or no doc_id are documents of their own.
    """
    with open(tokenizer, "rb") as f:
        file = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, int, int, bytes, int]] = []
            for row, text in enumerate(batch.column("text")):
                ids = np.append(token_ids(file.value, text.as_py() or ""), end).astype("<u4")
                start = 0
                for n in binary_lengths(len(ids), longest):
                    rows.append((row, start, n, ids[start:start + n].tobytes(), len(ids)))
                    start += n
            place, *columns = zip(*rows) if rows else [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(place, pa.int64())), *map(pa.array, columns, kinds)],
                names=["doc_id", "start", "length", "ids", "doc_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))


def write_sequences(packed: DataFrame, path: str) -> None:
    """Store packed sequences in a folder for each length, so that a reader draws batches of one length from its files alone.

    Common lengths are spread over many files.
    """
    packed.hint("rebalance", "length").write.partitionBy("length").parquet(path)


def sequence_table(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where each piece of each document went, with a checksum in place of its ids."""
    packed = pack_documents(docs, tokenizer)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_packing(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack every document; ``tokenizer`` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return sequence_table(load(spark, folder, "documents"), path)
