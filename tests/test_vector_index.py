"""The stored index against every pair of vectors."""

import numpy as np

from docflow.operators.vector_index import build_index, neighbours
from docflow.plans.search_jobs import passage_vector_index_search
from tests.brute import rows


def all_pairs(vectors: dict[int, list[float]], k: int):
    ids = np.array(sorted(vectors))
    x = np.array([vectors[i] for i in ids], dtype=float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    scores = (1 + x @ x.T) / 2
    best = {}
    for i, row in zip(ids, scores):
        others = np.sort(row[ids != i])[::-1]
        best[i] = others[min(k, len(others)) - 1]
    return {(int(a), int(b)): s for a, row in zip(ids, scores) for b, s in zip(ids, row)}, best


def check(got, vectors, k):
    exact, least = all_pairs(vectors, k)
    by_query = {}
    for r in got:
        assert r.query_id != r.id and abs(r.score - exact[r.query_id, r.id]) < 1e-6
        by_query.setdefault(r.query_id, []).append(r)
    assert set(by_query) == set(vectors)
    for hits in by_query.values():
        hits.sort(key=lambda r: r.rank)
        assert [r.rank for r in hits] == list(range(1, min(k, len(vectors) - 1) + 1))
        assert hits == sorted(hits, key=lambda r: (-r.score, r.id)) and len({r.id for r in hits}) == len(hits)
    return np.mean([r.score >= least[r.query_id] - 1e-6 for r in got])


def test_passages(spark, sf):
    vectors = {r["passage_id"]: r["sentence_vec"] for r in rows(sf, "passages") if any(r["sentence_vec"])}
    got = passage_vector_index_search(spark, sf).withColumnRenamed("passage_id", "id").collect()
    assert check(got, vectors, 5) >= 0.9


def test_copies_and_unusable_vectors(spark, tmp_path):
    rng = np.random.default_rng(3)
    same = [1.0, 0.5, 0.0, 0.0]
    vectors = {i: same if i % 3 == 0 else rng.normal(size=4).astype("float32").tolist() for i in range(300)}
    odd = [(900, None), (901, [0.0] * 4), (902, [1.0]), (903, [1.0, None, 0.0, 0.0]), (904, [float("nan"), 1.0, 0.0, 0.0]),
           (905, [float("inf"), 1.0, 0.0, 0.0])]
    df = spark.createDataFrame([*vectors.items(), *odd], "id long, v array<float>")
    build_index(df, "id", "v", str(tmp_path / "many"), dim=4)
    assert check(neighbours(spark, str(tmp_path / "many")).collect(), vectors, 5) >= 0.9
    few = {i: vectors[i] for i in (0, 1, 3)}
    build_index(spark.createDataFrame(list(few.items()), df.schema), "id", "v", str(tmp_path / "few"), dim=4)
    assert check(neighbours(spark, str(tmp_path / "few")).collect(), few, 5) == 1
    build_index(df.where("id > 1000"), "id", "v", str(tmp_path / "none"), dim=4)
    assert neighbours(spark, str(tmp_path / "none")).count() == 0
