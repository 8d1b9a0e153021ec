import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from docflow.llm import embedding_dedup as E


def vectors(n_groups=60, dims=32, seed=14):
    """Groups around random centres, one of them with many near copies."""
    rng = np.random.default_rng(seed)
    out = []
    for g in range(n_groups):
        centre = rng.standard_normal(dims)
        for _ in range(300 if g == 0 else int(rng.integers(1, 12))):
            out.append(centre + rng.standard_normal(dims) * rng.choice((0.05, 0.15, 0.25)))
    return np.array(out, np.float32)


@pytest.mark.parametrize("sizes", [{}, {"LEAF_ROWS": 40, "BLOCK_ROWS": 50, "SAMPLE_ROWS": 100}])
def test_finds_the_links_of_brute_force(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(E, name, value)
    x = vectors()
    odd = [(9000, None), (9001, [0.0] * 32), (9002, [math.nan] * 32), (9003, [None] * 32), (9004, [math.inf] * 32), (9005, []), (None, x[3].tolist()),
           (3, x[3].tolist())]
    rows = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), *odd], "vec_id long, embedding array<float>").repartition(3)
    got = E.embedding_groups(rows).collect()
    assert len(got) == len(x) + len(odd)
    unit = np.vstack([x, x[3], x[3]]).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool)
    want = near.sum(1)
    found = sum(r.n_links for r in got)
    assert 0.9 * want.sum() <= found <= want.sum() and want.sum() > 1000
    single = {r.vec_id: r.n_links for r in got if r.vec_id not in (3, None)}
    assert all(single[i] <= want[i] for i in range(len(x)) if i != 3)
    assert all(r.n_links == 0 and r.component_id == r.vec_id and r.kept for r in got if r.vec_id and r.vec_id >= 9000)
    assert all(r.kept == (r.vec_id == r.component_id) and (r.vec_id is None or r.component_id <= r.vec_id) for r in got)


def test_groups_are_those_of_brute_force(spark):
    x = vectors(seed=3)
    ids = np.random.default_rng(1).permutation(len(x)) + 10
    rows = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, x)], "vec_id long, embedding array<float>")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near, root = unit @ unit.T >= 0.95, ids.copy()
    for _ in range(len(x)):
        lower = np.where(near, root, root.max()).min(1)
        if (lower == root).all():
            break
        root = lower
    got = {r.vec_id: r.component_id for r in E.embedding_groups(rows).collect()}
    assert got == dict(zip(ids.tolist(), root.tolist())) and 1 < len(set(got.values())) < len(x)


def test_equal_vectors_are_compared_once(spark):
    """Twenty thousand copies of one vector and a near one: all link with each other, in little time."""
    x = vectors(n_groups=2)[-1].tolist()
    near = [v * (1.01 if i % 2 else 1) for i, v in enumerate(x)]
    copies = spark.range(20_000).select(F.col("id").alias("vec_id"), F.lit(x).cast("array<float>").alias("embedding"))
    others = spark.createDataFrame([(20_000, near), (20_001, [-v for v in x])], "vec_id long, embedding array<float>")
    got = E.embedding_groups(copies.union(others)).groupBy("component_id", "n_links").count().collect()
    assert sorted(map(tuple, got)) == [(0, 20_000, 20_001), (20_001, 0, 1)]


def test_no_rows(spark):
    assert E.embedding_groups(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
