"""Exact top-k search by inner product over buckets of vectors of similar length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docflow.llm.common import save
from docflow.plans.common import load

#: Vectors in a bucket, queries that are sent out at once, and rows from which the first thresholds come.
BUCKET_ROWS, QUERY_ROWS, FIRST_ROWS = 4096, 16_384, 4096
#: Coordinates that are compared before whole vectors are, and the local threshold from which that pays.
FOCUS, STEEP = 3, 0.6
SLACK = 1e-9


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(False))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:min(len(v), width)] = v[:width]
    return out


class Best:
    """The ``k`` best scores so far of each query, and the score that a further vector must reach."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, least: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.least, self.k = ids, vectors, least.astype(float), k
        self.length = np.linalg.norm(vectors, axis=1)
        self.found: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, np.int64), np.empty(0))] * len(ids)

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        keep = (scores >= self.least[query]) & (ids != self.ids[query])
        if not keep.any():
            return
        ids = np.concatenate([self.found[query][0], ids[keep]])
        scores = np.concatenate([self.found[query][1], scores[keep]])
        if len(ids) > self.k:
            top = np.lexsort((ids, -scores))[:self.k]
            ids, scores = ids[top], scores[top]
        if len(ids) == self.k:
            self.least[query] = max(self.least[query], scores.min())
        self.found[query] = ids, scores

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare one bucket with all queries.

        The bucket's greatest length turns a query's threshold into a least cosine. Above 1, the
        whole bucket is skipped. A high one bounds single coordinates of a vector's direction, a
        low one only its length. The inner products of what is left decide.
        """
        length = np.linalg.norm(vectors, axis=1)
        direction = vectors / np.where(length, length, 1)[:, None]
        most = length.max(initial=0)
        for q in range(len(self.ids)):
            size, least = self.length[q], self.least[q]
            left = slice(None)
            if least > 0:
                cosine = least / (size * most) * (1 - SLACK) if size * most else 2.0
                if cosine > 1:
                    continue
                if cosine > STEEP:
                    own = self.vectors[q] / size
                    spread = np.sqrt(1 - cosine**2) + SLACK
                    near = np.ones(len(ids), bool)
                    for f in np.argsort(-np.abs(own))[:FOCUS]:
                        # Of directions within the angle, this coordinate is nearest to the query's own at the edge.
                        wide = spread * np.sqrt(max(0.0, 1 - own[f]**2))
                        if own[f] >= 0:
                            near &= direction[:, f] >= own[f] * cosine - wide
                        else:
                            near &= direction[:, f] <= own[f] * cosine + wide
                else:
                    near = length * size >= least * (1 - SLACK)
                left = np.flatnonzero(near)
                if not len(left):
                    continue
            self.add(q, ids[left], vectors[left] @ self.vectors[q])


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For each query row, the ``k`` other rows with the highest inner products; ties go to the smaller id.

    ``vectors`` has ``vec_id`` (long) and ``x`` (array of whole numbers), whose products stay below 2**53. Rows with
    a null id or vector take no part; of queries with the same id, that with the smallest vector counts; shorter vectors count as if they ended in zeros. Queries go out in
    blocks of about ``QUERY_ROWS``, each of which meets every bucket. Returns query_id, rank, vec_id and score.
    """
    spark = vectors.sparkSession
    length = F.sqrt(F.aggregate("x", F.lit(0.0), lambda s, v: s + v.cast("double") * v))
    rows = save(vectors.where("vec_id is not null and x is not null").withColumn("length", length)
                .withColumn("is_query", is_query), "product_vectors")
    n, asked, width = rows.agg(F.count("*"), F.count_if("is_query"), F.coalesce(F.max(F.size("x")), F.lit(0))).head()
    sorted_rows = save(rows.repartitionByRange(max(1, -(-n // (8 * BUCKET_ROWS))), F.desc("length"), "vec_id")
                       .sortWithinPartitions(F.desc("length"), "vec_id").select("vec_id", "x"), "product_buckets")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIRST_ROWS).select("vec_id", "x").toPandas()
    first = sample["vec_id"].to_numpy(np.int64), _matrix(sample["x"], width)
    blocks = -(-asked // QUERY_ROWS)
    queries = rows.where("is_query").select("vec_id", "x", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks))).alias("block"))
    kind, parts = "query_id long, vec_id long, score long", []
    for block in range(blocks):
        own = queries.where(F.col("block") == block).groupBy("vec_id").agg(F.min("x").alias("x")).toPandas()
        seeds = Best(own["vec_id"].to_numpy(np.int64), _matrix(own["x"], width), np.full(len(own), -np.inf), k)
        seeds.search(*first)
        sent = spark.sparkContext.broadcast((seeds.ids, seeds.vectors, seeds.least))

        def search(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            best = Best(*sent.value, k)
            for batch in batches:
                for i in range(0, len(batch), BUCKET_ROWS):
                    bucket = batch.iloc[i:i + BUCKET_ROWS]
                    best.search(bucket["vec_id"].to_numpy(np.int64), _matrix(bucket["x"], width))
            found = [(np.full(len(ids), q), ids, scores) for q, (ids, scores) in zip(best.ids, best.found) if len(ids)]
            if found:
                query, ids, scores = map(np.concatenate, zip(*found))
                yield pd.DataFrame({"query_id": query, "vec_id": ids, "score": scores.astype(np.int64)})

        parts.append(save(sorted_rows.mapInPandas(search, kind), "product_hits"))
        sent.destroy()
    found = parts[0] if parts else spark.createDataFrame([], kind)
    for part in parts[1:]:
        found = found.union(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings, by products of components in steps of 1/1024, of each one whose id is divisible by 100."""
    rows = load(spark, folder, "embeddings").where(usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    return top_products(rows.select("vec_id", whole.alias("x")), F.col("vec_id") % 100 == 0)
