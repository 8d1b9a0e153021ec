"""Small document tables made up for the tests, odd rows included."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                       T.StructField("n_chars", T.LongType())])


def documents(spark, texts, source="s"):
    """A documents table with ids from 0; ``texts`` may hold null."""
    rows = [(i, t, None, source, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def sentence(rng: random.Random, n: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def odd_documents(spark):
    """Nulls in every column, empty and blank texts, a very long one, and repeated rows."""
    rng = random.Random(7)
    long = "\n".join(sentence(rng, 40) for _ in range(1500))
    rows = [(None, None, None, None, None), (1, None, "en", "a", 0), (2, "", "en", None, 0), (3, " \n\t", "en", "a", 3),
            (4, long, "en", "a", len(long)), (5, sentence(rng, 30), "en", "b", 9), (5, sentence(rng, 30), "en", "b", 9),
            (None, sentence(rng, 30), None, "b", 9)]
    return spark.createDataFrame([*rows, rows[4], rows[5], rows[0]], SCHEMA).repartition(3)
