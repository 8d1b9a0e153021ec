import random

import pytest
from pyspark.sql import functions as F

from docflow.llm.toxicity import held_out, toxicity_scorer
from tests.llm.rows import documents, odd_documents, sentence


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents in which made-up insults mark the toxic ones, once in a long text or with a new ending."""
    rng = random.Random(9)
    texts, toxic = [], []
    for _ in range(600):
        words = sentence(rng, rng.choice((5, 50, 800)), 3000).split()
        toxic.append(int(rng.random() < 0.3))
        if toxic[-1]:
            words[rng.randrange(len(words))] = rng.choice(("grumblefex", "snorkwit")) + rng.choice(("", "s", "ling", "!"))
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    return docs, spark.createDataFrame([*enumerate(toxic), (None, 1), (3, None), (10**9, 1)], "doc_id long, toxic int")


def test_held_out_documents_are_told_apart(corpus):
    docs, labels = corpus
    score = toxicity_scorer(docs, labels.where(~held_out(F.col("doc_id"))))
    tested = docs.where(held_out(F.col("doc_id"))).withColumn("score", score(F.col("text"))).join(labels.where("toxic is not null"), "doc_id")
    rows = tested.collect()
    right = sum((r.score >= 0.5) == (r.toxic == 1) for r in rows)
    assert len(rows) > 80 and right / len(rows) > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows_have_a_score(spark, corpus):
    docs, labels = corpus
    score = toxicity_scorer(docs, labels)
    rows = odd_documents(spark).withColumn("score", score(F.col("text"))).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert all(r.score == 0 for r in rows if not (r.text or "").strip())


def test_no_labels_score_zero(spark, corpus):
    docs, labels = corpus
    for none in (labels.where("false"), labels.where("toxic = 0")):
        assert docs.select(toxicity_scorer(docs, none)(F.col("text")).alias("s")).where("s <> 0").count() == 0
