"""Near-duplicate embeddings by a forest of random-projection trees."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm.common import blocks, components, groups, join_back, save
from docflow.llm.inner_product import usable
from docflow.plans.common import load

TREES = 6
#: Rows that a leaf should hold, rows of one leaf that are compared at once, and sampled rows that fit the trees.
LEAF_ROWS, BLOCK_ROWS, SAMPLE_ROWS = 512, 4096, 16_384
#: Overlap of two halves to each side, in standard deviations of the difference of two vectors at the threshold.
OVERLAP = 0.5
#: A node isn't split if one side would keep more of it than this: its vectors are too close together.
MOST_KEPT = 0.8


@dataclass
class Node:
    """A split by a random direction into ``below``, or a leaf.

    A leaf that still holds too many rows, but too few sampled ones to guide more splits, has a
    number of ``deep`` levels. They split at the leaf's ``middle`` by directions that follow from ``seed``.
    """

    below: tuple[Node, Node] | None = None
    direction: np.ndarray | None = None
    middle: np.ndarray | float = 0.0
    deep: int = 0
    seed: int = 0


def grow(sample: np.ndarray, leaf: float, margin: float, seed: int, rng: np.random.Generator) -> Node:
    """Split ``sample`` at the medians of random directions, down to ``leaf`` of its rows (which may be under one)."""
    if len(sample) <= max(leaf, 16):
        deep = int(np.ceil(np.log2(len(sample) / leaf))) if len(sample) > leaf else 0
        return Node(middle=sample.mean(0), deep=deep, seed=seed) if deep else Node()
    direction = rng.standard_normal(sample.shape[1])
    direction /= np.linalg.norm(direction)
    at = sample @ direction
    middle = float(np.median(at))
    sides = sample[at <= middle + margin], sample[at > middle - margin]
    if max(map(len, sides)) > MOST_KEPT * len(sample):
        return Node()
    return Node(tuple(grow(s, leaf, margin, seed, rng) for s in sides), direction, middle)


@lru_cache(1000)
def _deep_direction(seed: int, level: int, width: int) -> np.ndarray:
    direction = np.random.default_rng((seed, level)).standard_normal(width)
    return direction / np.linalg.norm(direction)


def leaves(node: Node, vectors: np.ndarray, margin: float, rows: np.ndarray, path: int) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves (by path) that ``rows`` fall into; those near a split fall on both sides."""
    if not len(rows):
        return
    direction, middle, below = node.direction, node.middle, node.below
    if node.deep:
        direction = _deep_direction(node.seed, node.deep, vectors.shape[1])
        middle, below = node.middle @ direction, (replace(node, deep=node.deep - 1),) * 2
    if below is None:
        yield path, rows
        return
    at = vectors[rows] @ direction
    yield from leaves(below[0], vectors, margin, rows[at <= middle + margin], 2 * path)
    yield from leaves(below[1], vectors, margin, rows[at > middle - margin], 2 * path + 1)


def _pairs(a: np.ndarray, b: np.ndarray, same: bool, least: float) -> tuple[np.ndarray, np.ndarray]:
    found = []
    for i in range(0, len(a), 512):
        x, y = np.nonzero(a[i:i + 512] @ b.T >= least)
        x += i
        found.append((x[x < y], y[x < y]) if same else (x, y))
    return tuple(np.concatenate(p) for p in zip(*found))


def _first_met(x: np.ndarray, y: np.ndarray, own: np.ndarray, other: np.ndarray, leaf: int) -> np.ndarray:
    """Which pairs share no leaf before this one, so that each pair counts once."""
    left = np.arange(len(x))
    for p in own.T:
        for q in other.T:
            left = left[~((p[x[left]] == q[y[left]]) & (p[x[left]] < leaf))]
    return left


def embedding_links(vectors: DataFrame, least: float = 0.95) -> tuple[DataFrame, DataFrame]:
    """Links between vectors with a cosine of at least ``least``.

    ``vectors`` has ``item`` (a unique long), ``x`` (array of finite numbers, not all zero) and ``copies``, the number
    of rows that the vector stands for. Trees are fitted to ``SAMPLE_ROWS`` rows and every row goes through each tree.
    Vectors of a leaf are compared in double precision. Returns the number of rows that each item links with, if
    any, and pairs of items that connect the same components as all links do. No task returns all pairs.
    """
    spark = vectors.sparkSession
    n = vectors.count()
    sample = vectors.orderBy(F.xxhash64("item")).limit(SAMPLE_ROWS).toPandas()
    width = max(map(len, sample["x"]), default=1)
    margin = OVERLAP * float(np.sqrt((2 - 2 * least) / width))
    kept, share = _unit(sample["x"], width), max(len(sample), 1) / max(n, 1)
    forest = spark.sparkContext.broadcast([grow(kept, LEAF_ROWS * share, margin, t, np.random.default_rng(t)) for t in range(TREES)])

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            unit = _unit(batch["x"], width)
            held: list[list[int]] = [[] for _ in range(len(batch))]
            for t, tree in enumerate(forest.value):
                for path, rows in leaves(tree, unit, margin, np.arange(len(batch)), 64 + t):
                    for row in rows.tolist():
                        held[row].append(path)
            yield batch.assign(leaves=[sorted(h) for h in held])

    placed = vectors.mapInPandas(route, f"item long, x {vectors.schema['x'].dataType.simpleString()}, copies long, leaves array<long>")
    placed = save(placed, "embedding_leaves").withColumn("leaf", F.explode("leaves"))
    dealt = (blocks(placed, "leaf", "item", BLOCK_ROWS, "large_leaves")
             .repartition("block").sortWithinPartitions("block", "item"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in groups(batches, "block"):
            unit, item, leaf = _unit(rows["x"], width), rows["item"].to_numpy(), int(rows["leaf"].iat[0])
            known = np.full((len(rows), rows["leaves"].map(len).max()), np.iinfo(np.int64).max)
            for row, own in zip(known, rows["leaves"]):
                row[:len(own)] = own
            a, b = (np.flatnonzero(rows[side]) for side in ("left", "right"))
            x, y = _pairs(unit[a], unit[b], len(a) == len(b) == len(rows), least)
            x, y = a[x], b[y]
            new = _first_met(x, y, known, known, leaf)
            x, y = x[new], y[new]
            if not len(x):
                continue
            root = np.arange(len(rows))
            while True:
                before = root.copy()
                np.minimum.at(root, x, root[y])
                np.minimum.at(root, y, root[x])
                root = root[root]
                if (root == before).all():
                    break
            copies, links = rows["copies"].to_numpy(), np.zeros(len(rows), np.int64)
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            some = links > 0
            yield pd.DataFrame({"item": item[some], "links": links[some], "root": item[root[some]]})

    found = save(dealt.mapInPandas(compare, "item long, links long, root long"), "embedding_links")
    return found.groupBy("item").agg(F.sum("links").alias("links")), found.select("item", "root").where("item <> root")


def _unit(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:min(len(v), width)] = v[:width]
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def embedding_groups(rows: DataFrame, least: float = 0.95) -> DataFrame:
    """Links and group of each row of ``rows`` (vec_id, embedding): vec_id, n_links, component_id and kept.

    Vectors that are null, zero or hold a null or non-finite component link with nothing. Rows with the
    same vec_id are vectors of their own. component_id is the smallest vec_id of the group, null ones last.
    Equal vectors are compared once for all of them, so many exact copies cost no more than their rows.
    """
    sound = usable(F.col("x")) & F.exists("x", lambda v: v != 0)
    stored = save(rows.select(F.monotonically_increasing_id().alias("item"), "vec_id", F.col("embedding").alias("x"))
                  .withColumn("usable", F.coalesce(sound, F.lit(False)))
                  .withColumn("key_a", F.when(F.col("usable"), F.xxhash64("x")).otherwise(F.col("item")))
                  .withColumn("key_b", F.when(F.col("usable"), F.xxhash64(F.lit("b"), "x"))), "embeddings")
    equal = save(stored.where("usable").groupBy("key_a", "key_b")
                 .agg(F.min("item").alias("item"), F.count("*").alias("copies")), "equal_embeddings")
    counts, links = embedding_links(stored.select("item", "x").join(equal.select("item", "copies"), "item"), least)
    roots = components(links, "embedding_components").toDF("item", "root")
    found = (equal.join(counts, "item", "left").join(roots, "item", "left")
             .select("key_a", "key_b", F.coalesce("root", "item").alias("root"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    grouped = (join_back(stored.select("item", "vec_id", "key_a", "key_b"), found, ["key_a", "key_b"], "left")
               .withColumn("root", F.coalesce("root", "item")))
    first = grouped.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return join_back(grouped, first, ["root"]).select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the embeddings whose cosines chain together at 0.95 or more."""
    return embedding_groups(load(spark, folder, "embeddings"))
