"""Nearest neighbours of every vector through a stored inverted-file index.

Equal vectors are indexed once, with their smallest ids.  About sqrt(n) of the distinct vectors, drawn
by hash, serve as pivots; each vector lies in the list of its nearest pivot and is compared only
with the lists of its ``probes`` nearest pivots.  Both the pivots that travel to the tasks (sqrt(n)
vectors: 16 MB for a billion of 64 floats) and the lists of one task grow with sqrt(n).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docflow.sources.sinks import read_table, write_snapshot

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTS = 8  # the queries of one list are shared out over so many tasks


def _unit(vectors: pd.Series) -> np.ndarray:
    m = np.array(vectors.tolist(), dtype=float)
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def searchable(vec: str, dim: int):
    """True for vectors of length ``dim`` that are not all zeros and hold only finite numbers."""
    finite = F.forall(vec, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN sorts above infinity
    return F.coalesce((F.size(vec) == dim) & finite & F.exists(vec, lambda x: x != 0), F.lit(False))


def build_index(df: DataFrame, id_col: str, vec: str, path: str, dim: int, k: int = 5, probes: int = 8) -> None:
    """Write the index for up to ``k`` neighbours: ``members`` (id, group), ``lists`` and ``pivots`` under ``path``.

    ``lists`` has one row per distinct vector: its list, the lists to probe for it, and its k + 1
    smallest ids, which are all that any other vector's k best can use.
    """
    spark = df.sparkSession
    rows = df.filter(searchable(vec, dim)).select(F.col(id_col).alias("id"), F.col(vec).alias("vec"))
    groups = rows.groupBy("vec").agg(F.min("id").alias("group_id"))
    members = spark.read.parquet(write_snapshot(rows.join(groups, "vec"), f"{path}/members"))
    first = members.withColumn("n", F.row_number().over(Window.partitionBy("group_id").orderBy("id"))).filter(
        F.col("n") <= k + 1)
    vectors = first.groupBy("group_id").agg(F.sort_array(F.collect_list("id")).alias("ids"),
                                            F.first("vec").alias("vec"))
    count = members.filter(F.col("id") == F.col("group_id")).count()
    pivots = (members.filter(F.col("id") == F.col("group_id")).orderBy(F.xxhash64("id"), "id")
              .limit(math.ceil(math.sqrt(count))).select("id", "vec"))
    chosen = spark.read.parquet(write_snapshot(pivots, f"{path}/pivots")).toPandas()
    probes = min(max(probes, k + 1), len(chosen))
    shared = spark.sparkContext.broadcast((chosen["id"].to_numpy(), _unit(chosen["vec"]) if len(chosen) else None))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, points = shared.value
        place = {v: i for i, v in enumerate(ids)}
        for b in batches:
            if len(b):
                near = np.argsort(-(_unit(b["vec"]) @ points.T), axis=1, kind="stable")[:, :probes]
                # a pivot stays in its own list, so that no list is empty
                home = [place.get(g, n) for g, n in zip(b["group_id"], near[:, 0])]
                yield b.assign(list_id=home, probes=list(near))

    schema = "group_id long, ids array<long>, vec array<float>, list_id int, probes array<int>"
    write_snapshot(vectors.mapInPandas(assign, schema), f"{path}/lists")


def neighbours(spark: SparkSession, path: str, k: int = 5) -> DataFrame:
    """``(query_id, rank, id, score)``: the k most similar other vectors found for each; score is ``(1 + cos) / 2``."""
    lists = read_table(spark, f"{path}/lists")
    part = F.pmod(F.xxhash64("group_id"), F.lit(PARTS)).cast("int")
    asked = lists.select("group_id", "vec", F.explode("probes").alias("list_id"), part.alias("part"))
    held = lists.select("list_id", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"), "ids", "vec")

    def compare(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            rows = rows.assign(first=[i[0] for i in rows["ids"]]).sort_values("first")  # ties go to smaller ids
            points = _unit(rows["vec"])
            ids = rows["ids"].tolist()
            for at in range(0, len(queries), 1024):
                block = queries.iloc[at:at + 1024]
                scores = (1 + _unit(block["vec"]) @ points.T) / 2
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k + 1]
                for g, row, near in zip(block["group_id"], scores, best):
                    hits = sorted((-row[j], i) for j in near for i in ids[j])[:k + 1]
                    out += [(g, i, -s) for s, i in hits]
        return pd.DataFrame(out, columns=["group_id", "id", "score"])

    found = (asked.groupBy("list_id", "part").cogroup(held.groupBy("list_id", "part"))
             .applyInPandas(compare, "group_id long, id long, score double"))
    order = [F.col("score").desc(), F.col("id")]
    best = found.withColumn("n", F.row_number().over(Window.partitionBy("group_id").orderBy(*order))).filter(
        F.col("n") <= k + 1)
    hits = best.groupBy("group_id").agg(F.sort_array(F.collect_list(F.struct("n", "id", "score"))).alias("hits"))
    members = read_table(spark, f"{path}/members").select(F.col("id").alias("query_id"), "group_id")
    others = F.slice(F.filter("hits", lambda h: h["id"] != F.col("query_id")), 1, k)
    return (members.join(hits, "group_id").select("query_id", F.posexplode(others).alias("pos", "h"))
            .select("query_id", (F.col("pos") + 1).cast("int").alias("rank"), "h.id", "h.score"))
