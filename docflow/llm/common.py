"""Steps that several corpus operators share: saved tables, joins on hot keys, connected components."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.session import work_dir


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The stored copy cuts the lineage, so that a lost executor never restarts the whole job,
    and values such as row ids stay the same in every later use.
    """
    path = f"{work_dir(df.sparkSession)}/{name}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_back(rows: DataFrame, totals: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with a table that was grouped by the same ``keys``.

    Spark would reuse the grouping's partitions, and then adaptive execution can't split a hot
    key. One more derived key makes it deal out both sides afresh, which it can split.
    """
    part = F.pmod(F.hash(*keys), F.lit(7))
    joined = rows.withColumn("_part", part).join(totals.withColumn("_part", part), [*keys, "_part"], how)
    return joined.drop("_part")


def groups(batches: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Yield the rows of each key from batches that are sorted by ``key``; rows alone with their key are left out."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        if held and held[-1][key].iat[-1] != batch[key].iat[0]:
            whole = pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]
            held = []
            if len(whole) > 1:
                yield whole
        values = batch[key].to_numpy()
        cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
        edges = np.concatenate([[0], cuts, [len(values)]])
        if len(edges) == 2:
            held.append(batch)
            continue
        first, last = edges[:-1], edges[1:]
        if held:
            whole = pd.concat([*held, batch.iloc[: last[0]]], ignore_index=True)
            yield whole
        elif last[0] > 1:
            yield batch.iloc[: last[0]]
        for a, b in zip(first[1:-1], last[1:-1]):
            if b - a > 1:
                yield batch.iloc[a:b]
        held = [batch.iloc[first[-1]:]]
    if held:
        whole = pd.concat(held, ignore_index=True)
        if len(whole) > 1:
            yield whole


def blocks(rows: DataFrame, key: str, item: str, limit: int, name: str) -> DataFrame:
    """Deal the rows of each ``key`` into blocks, so that any two rows of a key share a task, and no task holds a whole hot key.

    Adds ``block`` (the group to compare), and ``left`` and ``right``: whether the row stands on
    that side of the comparison. A key of at most ``limit`` rows is one block, both sides of
    which hold all its rows. A larger key is cut into parts by the hash of ``item``; each two
    parts, and each part with itself, make a block.
    """
    large = save(rows.groupBy(key).count().where(F.col("count") > limit)
                 .select(key, F.ceil(F.col("count") / limit).cast("int").alias("parts")), name)
    parts = F.coalesce("parts", F.lit(1))
    dealt = join_back(rows, large, [key], "left").withColumn("home", F.pmod(F.xxhash64(item), parts).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    low, high = F.least("home", "other"), F.greatest("home", "other")
    return dealt.select(*rows.columns, F.xxhash64(key, low, high).alias("block"),
                        (F.col("home") == low).alias("left"), (F.col("home") == high).alias("right"))


class Unions:
    """Disjoint sets whose root is their smallest member."""

    def __init__(self) -> None:
        self.up: dict[int, int] = {}

    def root(self, x: int) -> int:
        up = self.up
        top = x
        while (above := up.get(top, top)) != top:
            top = above
        while x != top:
            up[x], x = top, up.get(x, x)
        return top

    def join(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        if a != b:
            self.up[max(a, b)] = min(a, b)

    def links(self) -> list[tuple[int, int]]:
        """Each member other than a root, with its root."""
        return [(x, self.root(x)) for x in list(self.up) if self.root(x) != x]


def components(links: DataFrame, name: str) -> DataFrame:
    """Connected components of ``links`` (two long columns): ``node`` and ``root``, the smallest node it reaches.

    Nodes without a link to another node don't appear. Alternates large-star and small-star
    steps: each hangs a node's neighbours on the smallest of them, until every component is a
    star. A step groups and joins; no component is ever gathered in one task.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = save(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                 .where("node <> root").distinct(), name)
    while not _stars(edges):
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        low = both.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("node", "low"))
        large = (join_back(both, low, ["node"]).where("other > node")
                 .select(F.col("other").alias("node"), F.col("low").alias("root")).distinct())
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = join_back(large, low, ["node"]).select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = save(small.where("node <> root").union(low).distinct(), name)
    return edges


def _stars(edges: DataFrame) -> bool:
    ends = edges.select("node", F.lit(1).alias("below"), F.lit(0).alias("above")).union(
        edges.select("root", F.lit(0), F.lit(1)))
    seen = ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return seen.where("below > 1 or (below = 1 and above = 1)").isEmpty()
