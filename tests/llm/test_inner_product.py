import math
import random

from pyspark.sql import functions as F

from docflow.llm import inner_product as P


def table(spark, rng, n, dims=8):
    rows = []
    for i in range(n):
        scale = rng.choice((1.0, 1.0, 0.2, 3.0))
        rows.append((i, [rng.gauss(0, 1) * scale for _ in range(dims)]))
    rows += [(i + n, rows[i][1]) for i in range(0, 40)]  # ties
    rows += [(5000, None), (5100, [1.0, None]), (5200, [math.nan] * dims), (5300, [math.inf] * dims), (5400, []), (5500, [0.0] * dims), (None, [1.0])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>"), rows


def brute(rows, every, k):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows if i is not None and v is not None
             and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in whole:
        if q % every == 0:
            best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:k]
            out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(best)}
    return out


def test_equals_brute_force(spark, monkeypatch, tmp_path):
    table(spark, random.Random(13), 900)[0].write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tmp_path}/embeddings.parquet").collect()]
    want = brute(rows, 100, 10)
    assert {tuple(r) for r in P.embedding_top_products(spark, str(tmp_path)).collect()} == want
    for name, value in (("BUCKET_ROWS", 16), ("QUERY_ROWS", 5), ("FIRST_ROWS", 20)):
        monkeypatch.setattr(P, name, value)
    assert {tuple(r) for r in P.embedding_top_products(spark, str(tmp_path)).collect()} == want


def test_few_and_no_rows(spark):
    rows = spark.createDataFrame([(0, [1]), (1, [2]), (2, [-3])], "vec_id long, x array<long>")
    got = [tuple(r) for r in P.top_products(rows, F.col("vec_id") == 0).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 2), (0, 2, 2, -3)]
    assert P.top_products(rows.where("false"), F.lit(True)).count() == 0
    assert P.top_products(rows, F.lit(False)).count() == 0
