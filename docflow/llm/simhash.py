"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm.common import Unions, blocks, components, groups, join_back, save
from docflow.plans.common import load

SEED = 42
#: The fingerprint's bits are cut into this many parts beyond the radius; that many parts agree in any two that link.
SAME_PARTS = 2
#: Fingerprints of one shard that a task compares with each other.
SHARD_ROWS = 8192


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in runs), np.dtype("<u8"))
    bits = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """Fingerprint of a text Column: A-Z lower-cased, words between ASCII white space; 0 for null and blank texts."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text.cast("binary"))


class BKTree:
    """Numbers by Hamming distance: each child hangs under the distance to its parent."""

    def __init__(self) -> None:
        self.top: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.top is None:
            self.top = (value, {})
            return
        node = self.top
        while d := (node[0] ^ value).bit_count():
            below = node[1].get(d)
            if below is None:
                node[1][d] = (value, {})
                return
            node = below

    def within(self, value: int, radius: int) -> Iterator[int]:
        """All numbers at most ``radius`` away; no other edge can lead to one."""
        todo = [self.top] if self.top else []
        while todo:
            node = todo.pop()
            d = (node[0] ^ value).bit_count()
            if d <= radius:
                yield node[0]
            below = node[1]
            if len(below) <= 2 * radius:
                todo += [n for k, n in below.items() if -radius <= k - d <= radius]
            else:
                todo += [below[k] for k in range(d - radius, d + radius + 1) if k in below]


def _parts(radius: int) -> list[int]:
    """Bit masks of the choices of parts that may agree."""
    edges = np.linspace(0, 64, radius + SAME_PARTS + 1).round().astype(int)
    part = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(part[i] for i in pick) for pick in combinations(range(len(part)), SAME_PARTS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links that connect all of the distinct ``print`` values at most ``radius`` bits apart.

    Of ``radius + 2`` parts of the bits, any two such values share two. Each choice of two parts
    makes shards of the values that agree there. A shard has its own BK-tree, built in
    the task that searches it; a large one is cut up, and each tree meets each part of the rest.
    A task returns a spanning set of its links, not all pairs.
    """
    masks = F.array(*[F.lit(m) for m in _parts(radius)])
    shards = F.transform(masks, lambda m: F.xxhash64(m, F.col("print").bitwiseAND(m)))
    dealt = blocks(prints.select("print", F.explode(shards).alias("shard")), "shard", "print", SHARD_ROWS, "large_shards")
    dealt = dealt.select("block", "print", "left", "right").repartition("block").sortWithinPartitions("block")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in groups(batches, "block"):
            tree, found = BKTree(), Unions()
            values, left, right = (shard[c].tolist() for c in ("print", "left", "right"))
            one = all(left) and all(right)
            for value, kept in zip(values, left):
                if kept:
                    if one:
                        for other in tree.within(value & MASK, radius):
                            found.join(value, _signed(other))
                    tree.add(value & MASK)
            if not one:
                for value, asks in zip(values, right):
                    if asks:
                        for other in tree.within(value & MASK, radius):
                            found.join(value, _signed(other))
            if links := found.links():
                yield pd.DataFrame(links, columns=["a", "b"])

    return dealt.mapInPandas(search, "a long, b long")


MASK = (1 << 64) - 1


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_duplicate_groups(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints chain together in steps of at most ``radius`` bits.

    Takes ``id`` (any type that sorts) and ``print`` for each document. Returns each distinct
    ``print`` with ``first``, the smallest id of its group (null only if the group has no other).
    """
    distinct = save(prints.groupBy("print").agg(F.min("id").alias("id")), "fingerprints")
    roots = components(fingerprint_links(distinct, radius), "fingerprint_links").toDF("print", "root")
    grouped = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    first = grouped.groupBy("root").agg(F.min("id").alias("first"))
    return join_back(grouped.select("print", "root"), first, ["root"]).select("print", "first")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Keep one document of each group: that of the smallest doc_id (null last), the first row if it repeats.

    Null and blank texts share one fingerprint, so that one of them stays. All columns stay as they are.
    """
    place = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.monotonically_increasing_id())
    stored = save(docs.select(place.alias("id"), simhash(F.col("text"), shingle).alias("print"),
                              F.struct("*").alias("row")), "simhash_documents")
    kept = near_duplicate_groups(stored.select("id", "print"), radius).select(F.col("first").alias("id")).distinct()
    return stored.join(kept, "id", "left_semi").select("row.*")


def document_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id of its group of near copies."""
    docs = load(spark, folder, "documents")
    prints = save(docs.select(F.col("doc_id").alias("id"), simhash(F.col("text")).alias("print")), "simhash_documents")
    grouped = join_back(prints, near_duplicate_groups(prints), ["print"])
    return grouped.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                          F.col("first").alias("component_id"))
