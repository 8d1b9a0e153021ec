import random
from itertools import product

from pyspark.sql import functions as F

from docflow.llm.mixing import mix, mix_documents, nearest, route, source_targets, word_count
from tests.llm.rows import SCHEMA, odd_documents, sentence


def test_targets_share_what_a_full_source_leaves():
    targets = source_targets({"b": 100, None: 500, "a": 10, "c": 390}, (5, 2, 1), 3, 1000)
    assert list(targets) == ["a", "b", "c", None]
    assert targets["a"] == 30 and targets["b"] == 2 / 8 * 970 and targets["c"] == 1 / 8 * 970 and targets[None] == 5 / 8 * 970
    assert source_targets({"a": 0, "b": 0}, (5, 2, 1), 3, 0) == {"a": 0, "b": 0}


def cheapest(capacity, members, quota, epochs):
    """Most words, then least repetition, over all ways to split patterns among sources."""
    best = None
    ways = [[x for x in product(range(epochs * capacity[p] + 1), repeat=len(members[p])) if sum(x) <= epochs * capacity[p]] for p in capacity]
    for way in product(*ways):
        got = dict.fromkeys(quota, 0)
        for p, x in zip(capacity, way):
            for s, n in zip(members[p], x):
                got[s] += n
        if all(got[s] <= quota[s] for s in quota):
            cost = sum(e * max(0, min(capacity[p], sum(x) - e * capacity[p])) for p, x in zip(capacity, way) for e in range(epochs))
            best = max(best or (-1, 0), (sum(got.values()), -cost))
    return best


def test_route_is_the_cheapest_flow():
    rng = random.Random(4)
    for _ in range(40):
        members = {0: [0, 1], 1: [1, 2], 2: [2]} if rng.random() < 0.5 else {0: [0], 1: [0, 1], 2: [1, 2]}
        capacity, quota = {p: rng.randrange(4) for p in members}, {s: rng.randrange(6) for s in range(3)}
        taken = route(capacity, members, quota, 2)
        cost = sum(max(0, taken[p] - capacity[p]) for p in taken)
        assert (sum(taken.values()), -cost) == cheapest(capacity, members, quota, 2)


def documents_of(spark, seed=1):
    rng = random.Random(seed)
    rows = [(i, sentence(rng, rng.choice((3, 20, 60, 900))), "en", rng.choice(("a", "a", "a", "b", "c", None)), 0) for i in range(600)]
    return spark.createDataFrame(rows, SCHEMA)


def test_each_source_comes_near_its_target_and_reruns_agree(spark):
    docs = documents_of(spark)
    items = docs.select(F.col("doc_id").alias("item"), F.xxhash64("doc_id").alias("order"), F.array("source").alias("sources"),
                        word_count(F.col("text")).alias("size"))
    chosen, sources = mix(items)
    rows = chosen.join(sources, "pattern").groupBy("source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"),
                                                                            F.max("copies").alias("most")).collect()
    assert len(rows) == 4
    for r in rows:
        assert abs(r.taken - r.target) <= 0.01 * r.target and r.most <= 3
    again = mix(items.repartition(5))[0]
    assert sorted(chosen.collect()) == sorted(again.collect())


def test_documents_in_several_sources_serve_those_in_need(spark):
    items = spark.createDataFrame([(i, i * 2**58, s, 10) for i, s in enumerate([["a"]] * 10 + [["a", "b"]] * 10 + [["b", None]] * 4)],
                                  "item long, order long, sources array<string>, size long")
    chosen, sources = mix(items, (1, 1, 1))
    assert chosen.groupBy().sum("copies").head()[0] == 24
    assert {(r.source, r.source_size) for r in sources.collect()} == {("a", 200), ("b", 140), (None, 40)}


def test_mixed_documents_are_whole_rows(spark):
    docs = documents_of(spark).withColumn("copies", F.lit("x")).withColumn("item", F.lit(1))
    out = mix_documents(docs)
    assert out.columns == docs.columns
    assert out.distinct().join(docs, docs.columns, "left_anti").where("source is not null and lang is not null").count() == 0
    assert out.groupBy("doc_id").count().agg(F.max("count")).head()[0] <= 3


def test_odd_rows(spark):
    docs = odd_documents(spark)
    out = mix_documents(docs)
    assert out.where("text is null").count() == docs.where("text is null").count()
    assert mix_documents(docs.where("false")).count() == 0


def test_a_choice_comes_near_its_goal():
    rng = random.Random(9)
    for _ in range(200):
        sizes = [rng.choice((3, 20, 60, 900)) for _ in range(rng.randint(0, 60))]
        goal = rng.randint(0, sum(sizes))
        gap = abs(goal - sum(size for size, taken in zip(sizes, nearest(sizes, goal)) if taken))
        assert gap <= max(sizes, default=0) / 2
