import random
import re

import xxhash
from pyspark.sql import functions as F

from docflow.llm import simhash as S
from docflow.llm.common import blocks, components
from tests.llm.rows import documents, odd_documents, sentence


def plain_fingerprint(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_counts_bits_of_every_shingle():
    rng = random.Random(1)
    texts = [None, "", " \n", "One", "ÄB c d", "a b", "a b c", "a a a a a", *(sentence(rng, n, 40) for n in (4, 50, 700))]
    for t in texts:
        assert S.fingerprint(None if t is None else t.encode()) & S.MASK == plain_fingerprint(t)


def brute_groups(values, radius):
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if ((a ^ b) & S.MASK).bit_count() <= radius and root[b] != min(root[a], root[b]):
                    root[b], changed = min(root[a], root[b]), True
    return root


def test_groups_equal_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    values = [0]
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(12):
            values.append(base)
            for _ in range(rng.randrange(1, 5)):
                base ^= 1 << rng.randrange(64)
    values = sorted({S._signed(v) for v in values})
    want = brute_groups(values, 3)
    first = {}
    for i, v in enumerate(values):
        first.setdefault(want[v], i)
    for limit in (8192, 4):  # with 4, most shards are cut into blocks
        monkeypatch.setattr(S, "SHARD_ROWS", limit)
        prints = spark.createDataFrame([(i, v) for i, v in enumerate(values)] + [(999, values[0])], "id long, print long")
        got = {r["print"]: r["first"] for r in S.near_duplicate_groups(prints).collect()}
        assert got == {v: first[want[v]] for v in values}
        assert 1 < len(set(got.values())) < len(values)


def test_blocks_bring_every_two_rows_of_a_key_together_once(spark):
    rows = spark.createDataFrame([(k, i) for k, n in ((1, 3), (2, 25)) for i in range(n)], "key int, item long")
    dealt = blocks(rows, "key", "item", 5, "large")
    a = dealt.where("left").select("block", F.col("key").alias("k"), F.col("item").alias("a"))
    b = dealt.where("right").select("block", F.col("item").alias("b"))
    met = a.join(b, "block").where("a <> b").select("k", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    assert {r["k"]: r["count"] for r in met.groupBy("k").count().collect()} == {1: 3, 2: 300}


def test_components_of_a_chain_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(0, 30)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long"), "test").collect()}
    assert got == {**{i: 0 for i in range(1, 31)}, **{i: 100 for i in range(101, 140)}, 201: 200, 202: 200}


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(3)
    text = sentence(rng, 3000)
    near = text.split()
    near[100] = "other"
    docs = documents(spark, [sentence(rng, 50), text, " ".join(near), text.upper(), None, "", sentence(rng, 50)])
    extra = docs.withColumn("print", F.lit("x")).withColumn("id", F.col("doc_id"))
    kept = S.drop_near_duplicates(extra)
    assert kept.columns == extra.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4, 6]
    assert S.drop_near_duplicates(docs.where("false")).count() == 0


def test_odd_rows(spark):
    kept = S.drop_near_duplicates(odd_documents(spark)).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["1", "4", "5", "5", "None"]
