"""Ranked search against a plain scoring of every document."""

import math
import random
import re

import pytest

from docflow.llm import lexical_search
from docflow.llm.lexical_search import rank_documents, share_work, terms
from tests.llm.rows import documents, odd_documents

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_terms(text):
    small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(TERM, small)


def plain_ranks(docs, items, k=10):
    """(item, rank, doc, score) of (id, text) pairs, by going through all of them."""
    split = [(doc, plain_terms(text)) for doc, text in docs]
    split = [(doc, words) for doc, words in split if words]
    n, length, found = len(split), sum(len(words) for _, words in split), []
    for item, text in items:
        wanted = set(plain_terms(text))
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in words for _, words in split) + 1))) for t in wanted}
        scores = []
        for doc, words in split:
            m = 10 + 90 * len(words) * n // length
            score = sum(w * (10**9 * words.count(t) // (1000 * words.count(t) + 8 * m)) for t, w in weight.items())
            if score > 0:
                scores.append((-score, doc is None, doc))
        found += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


def made_up(rng, n, most):
    words = ["the", "The", "of", "Île", "x9", *map(str, range(60))]
    return [" ".join(rng.choice(words) + rng.choice(["", ".", "-a", "\x7f"]) for _ in range(rng.randint(0, most))) for _ in range(n)]


def test_terms():
    for text in ["", "A-b Ça\x7fva ÉE 9_9\n", "\x00a　b \U0001f600Z", None]:
        assert [t.decode() for t in terms(text)] == plain_terms(text)


def test_plan_covers_each_query_once():
    rng = random.Random(1)
    queries = [sorted(rng.sample(range(30), rng.randint(1, 20))) for _ in range(25)]
    queries += [queries[0], [*queries[1], 30, 31]]
    plan = share_work(queries, 32)
    held = [{t for t in range(32) if plan.leaf[t] == s and any(t in q for q in queries)} for s in range(plan.size - len(plan.joins))]
    for a, b in plan.joins:
        assert not held[a] & held[b]
        held.append(held[a] | held[b])
    for query, parts in zip(queries, plan.parts):
        assert sorted(t for part in parts for t in held[part]) == query
    assert sum(map(len, plan.parts)) + len(plan.joins) < sum(map(len, queries))


@pytest.mark.parametrize("small", [False, True])
def test_ranks_equal_scoring_all(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 60)
        monkeypatch.setattr(lexical_search, "CELLS", 500)
    rng = random.Random(2)
    texts = made_up(rng, 150, 40)
    texts += texts[:30] + [None, ""]
    items = [(i, t) for i, t in enumerate(made_up(rng, 12, 15))] + [(50, None), (51, "absent"), (None, texts[0])]
    got = rank_documents(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == plain_ranks(list(enumerate(texts)), items)


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark).selectExpr("*", "1 as score", "2 as n")
    items = spark.createDataFrame([(1, "w1 w2 w3 w4"), (1, "w1 w2 w3 w4"), (1, "w5")], "item_id int, text string")
    got = rank_documents(docs, items).collect()
    assert sorted(map(tuple, got), key=str) == plain_ranks([(r["doc_id"], r["text"]) for r in docs.collect()], [(1, "w1 w2 w3 w4 w5")])
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert rank_documents(docs.limit(0), items).count() == 0
