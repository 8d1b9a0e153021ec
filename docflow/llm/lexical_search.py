"""Ranks documents for many queries at once; what queries have in common is scored once for all of them."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docflow.llm.common import save
from docflow.plans.common import load

#: Terms of queries that are planned and scored in one go, and cells of the score table that a task holds.
BLOCK_TERMS, CELLS = 200_000, 4_000_000
LAST = 2**63 - 1
#: Bytes of terms, which are digits, letters and all beyond ASCII; the rest part them. A to Z count as small letters.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """All terms of a text, repeats included."""
    return (text or "").encode().translate(LETTERS).split()


class Plan(NamedTuple):
    """How to score queries together.

    Terms that the same queries hold make one set; ``leaf`` gives each term's. Each of ``joins`` adds up two earlier parts, which more
    than one query needs. The sum of ``parts`` is a query's score. Parts are numbered from the sets on.
    """

    leaf: np.ndarray
    joins: list[tuple[int, int]]
    parts: list[list[int]]

    @property
    def size(self) -> int:
        return int(self.leaf.max(initial=-1)) + 1 + len(self.joins)


def share_work(queries: list[list[int]], n_terms: int) -> Plan:
    """Find the term sets that ``queries`` (distinct term numbers of each) share, and build larger ones from them.

    Each query lists its sets, those of most queries first. Neighbours that two or more queries have in common become one part, until there are none.
    """
    holders = defaultdict(list)
    for number, query in enumerate(queries):
        for term in query:
            holders[term].append(number)
    sets: dict[tuple[int, ...], int] = {}
    for held in sorted(set(map(tuple, holders.values())), key=lambda held: (-len(held), held)):
        sets[held] = len(sets)
    leaf = np.zeros(n_terms, "i8")
    parts: list[list[int]] = [[] for _ in queries]
    for term, held in holders.items():
        leaf[term] = sets[tuple(held)]
    for held, number in sets.items():
        for query in held:
            parts[query].append(number)
    joins: list[tuple[int, int]] = []
    while common := [pair for pair, times in Counter(pair for own in parts for pair in zip(own, own[1:])).items() if times > 1]:
        known = {pair: len(sets) + len(joins) + i for i, pair in enumerate(common)}
        joins += common
        parts = [list(_joined(own, known)) for own in parts]
    return Plan(leaf, joins, parts)


def _joined(parts: list[int], known: dict[tuple[int, int], int]) -> Iterator[int]:
    at = 0
    while at < len(parts):
        pair = known.get(tuple(parts[at:at + 2]))
        yield parts[at] if pair is None else pair
        at += 1 if pair is None else 2


def _best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of each query."""
    found = found.sort_values(["query", "score", "doc_id"], ascending=[True, False, True])
    return found[found.groupby("query").cumcount() < k]


def _index(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """Length of each document that has terms, and the times it holds those with a ``number``."""
    known = docs.sparkSession.sparkContext.broadcast(number)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look = known.value.get
        for batch in batches:
            words = [terms(text.as_py()) for text in batch.column("text")]
            held = [Counter(map(look, own)) for own in words]
            for own in held:
                own.pop(None, None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, words), pa.int64()), pa.array([list(h) for h in held], pa.list_(pa.int32())),
                 pa.array([list(h.values()) for h in held], pa.list_(pa.int64()))], names=["doc_id", "n", "terms", "times"])

    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc_id")
    return save(docs.select(ids, "text").mapInArrow(count, "doc_id long, n long, terms array<int>, times array<long>").where("n > 0"), "search_terms")


def _rank(index: DataFrame, plan: Plan, n_terms: int, k: int) -> DataFrame:
    """The best documents of each query in each task."""
    total = index.agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    documents, length = total["documents"], total["terms"] or 1
    held = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * held.get(t, 0) + 1))) for t in range(n_terms)], "i8")
    shared = index.sparkSession.sparkContext.broadcast((plan, weight))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        plan, weight = shared.value
        sets, step = plan.size - len(plan.joins), max(CELLS // (plan.size + len(plan.parts)), 1)
        best = pd.DataFrame({"query": [], "doc_id": [], "score": []}, dtype="i8")
        least = np.ones(len(plan.parts), "i8")
        for batch in (whole.slice(i, step) for whole in batches for i in range(0, whole.num_rows, step)):
            n, own = batch.column("n").to_numpy(), batch.column("terms")
            place = np.repeat(np.arange(len(n)), own.value_lengths().to_numpy())
            term, times = own.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
            norm = (10 + 90 * n * documents // length)[place]
            parts = np.zeros((plan.size, len(n)), "i8")
            np.add.at(parts, (plan.leaf[term], place), weight[term] * (1_000_000_000 * times // (1000 * times + 8 * norm)))
            for number, (a, b) in enumerate(plan.joins, sets):
                np.add(parts[a], parts[b], out=parts[number])
            scores = np.stack([parts[own].sum(0) for own in plan.parts])
            query, doc = np.nonzero(scores >= least[:, None])
            best = _best(pd.concat([best, pd.DataFrame({"query": query, "doc_id": batch.column("doc_id").to_numpy()[doc], "score": scores[query, doc]})]), k)
            full = best.groupby("query")["score"].agg(["size", "min"]).query("size == @k")
            least[full.index] = full["min"]
        yield pa.RecordBatch.from_pandas(best, preserve_index=False)

    return index.mapInArrow(score, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``docs`` (doc_id, text) that score highest for each of ``items`` (item_id, text).

    A document scores for each distinct term of the item by how rare the term is and how often the document has it, less for long ones, in
    whole numbers. Equal scores rank by doc_id, null last. Documents without any of the terms aren't returned. Rows of
    ``docs`` with one doc_id are documents of their own; rows of ``items`` with one item_id are one item. Null and empty texts have no terms.

    Items are planned in blocks of about ``BLOCK_TERMS`` terms, each of which reads all documents. A task keeps ``k`` documents for each item.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.
    """
    spark = docs.sparkSession

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [sorted(set(terms(text.as_py()))) for text in batch.column("text")]
            place = pa.array(np.repeat(np.arange(len(own)), list(map(len, own))), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(place), pa.array([t for ts in own for t in ts], pa.binary())], names=["item_id", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    wanted = save(items.select("item_id", "text").mapInArrow(split, f"item_id {kind}, term binary").distinct(), "search_items")
    blocks = -(-wanted.count() // BLOCK_TERMS)
    ranked = []
    for block in range(blocks):
        own: dict = defaultdict(list)
        number: dict[bytes, int] = {}
        for item, term in wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "term").collect():
            own[item].append(number.setdefault(bytes(term), len(number)))
        if own:
            names = spark.createDataFrame(list(enumerate(own)), f"query long, item_id {kind}")
            best = _rank(_index(docs, number), share_work(list(own.values()), len(number)), len(number), k)
            ranked.append(save(best.join(F.broadcast(names), "query"), "search_ranks"))
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    found = ranked[0] if ranked else spark.createDataFrame([], f"query long, doc_id long, score long, item_id {kind}")
    for more in ranked[1:]:
        found = found.union(more)
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", F.nullif("doc_id", F.lit(LAST)).alias("doc_id"), "score")


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to see which of them may give its answers away."""
    return rank_documents(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
