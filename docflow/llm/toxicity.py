"""Toxicity scores from two Kneser-Ney character models, one of toxic and one of ordinary documents."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm.common import save
from docflow.plans.common import load

ORDER = 6
DISCOUNT = 0.75
#: Symbols without evidence that each expression counts besides its own, so that short ones don't stand out by chance.
NEUTRAL = 8
START, END = "\x02", "\x03"
#: Longer expressions are scored, but not remembered.
MEMO_CHARS = 64
MEMO_SIZE = 2_000_000


class ExpressionModel:
    """Log-likelihood of an expression among toxic documents less that among ordinary ones.

    Each class has its own counts of ``ORDER`` characters. Below them both share one backoff
    distribution, made from all documents' continuation counts, so that a rare expression is
    judged only by what the classes know of its parts. As the shared part cancels out where
    neither class has seen a sequence, two tables suffice: ``seen`` for known sequences, and
    ``unseen`` for known contexts with another next character.
    """

    def __init__(self, grams: Iterable[tuple[str, int, int]]) -> None:
        """``grams``: each sequence of ``ORDER`` characters with its count in ordinary and in toxic documents."""
        counts: tuple[Counter, Counter] = Counter(), Counter()
        for gram, *by_class in grams:
            for count, n in zip(counts, by_class):
                if n:
                    count[gram] = n
        shared = self._backoff(counts[0].keys() | counts[1].keys())
        context: tuple[Counter, Counter] = Counter(), Counter()
        kinds: tuple[Counter, Counter] = Counter(), Counter()
        for count, total, kind in zip(counts, context, kinds):
            for gram, n in count.items():
                total[gram[:-1]] += n
                kind[gram[:-1]] += 1

        def spare(y: int, before: str) -> float:
            return DISCOUNT * kinds[y][before] / context[y][before] if before in context[y] else 1.0

        def chance(y: int, gram: str) -> float:
            own = max(counts[y][gram] - DISCOUNT, 0) / context[y][gram[:-1]] if gram[:-1] in context[y] else 0.0
            return own + spare(y, gram[:-1]) * shared[gram[1:]]

        self.seen = {g: math.log(chance(1, g) / chance(0, g)) for g in counts[0].keys() | counts[1].keys()}
        self.unseen = {h: math.log(spare(1, h) / spare(0, h)) for h in context[0].keys() | context[1].keys()}

    @staticmethod
    def _backoff(grams: Iterable[str]) -> dict[str, float]:
        """Interpolated Kneser-Ney chances of the last character after the ``ORDER - 2`` before it."""
        levels = [Counter(g[1:] for g in grams)]
        while len(next(iter(levels[-1]), "x")) > 1:
            levels.append(Counter(g[1:] for g in levels[-1]))
        total, kinds = sum(levels[-1].values()), len(levels[-1])
        chances = {g: (n - DISCOUNT + DISCOUNT * kinds / (kinds + 1)) / total for g, n in levels[-1].items()}
        for level in levels[-2::-1]:
            context, after = Counter(), Counter()
            for gram, n in level.items():
                context[gram[:-1]] += n
                after[gram[:-1]] += 1
            chances = {g: (n - DISCOUNT + DISCOUNT * after[g[:-1]] * chances[g[1:]]) / context[g[:-1]]
                       for g, n in level.items()}
        return chances

    def ratio(self, word: str) -> float:
        """Difference of the log-likelihoods, divided by the expression's length."""
        text = START * (ORDER - 1) + word + END
        total = 0.0
        for i in range(len(word) + 1):
            gram = text[i:i + ORDER]
            value = self.seen.get(gram)
            total += self.unseen.get(gram[:-1], 0.0) if value is None else value
        return total / (len(word) + 1 + NEUTRAL)


class _Memo(dict):
    def __init__(self, model: ExpressionModel) -> None:
        self.model = model

    def __missing__(self, word: str) -> float:
        value = self.model.ratio(word)
        if len(word) <= MEMO_CHARS:
            if len(self) >= MEMO_SIZE:
                self.clear()
            self[word] = value
        return value


def _strongest(model) -> Callable[[Column], Column]:
    """Column function: the ratio of a text's most toxic expression; null for a text without words."""
    memo: list[_Memo] = []

    @F.pandas_udf("double")
    def strongest(texts: pd.Series) -> pd.Series:
        if not memo:
            memo.append(_Memo(model.value))
        look = memo[0].__getitem__
        return pd.Series([max(map(look, set(t.lower().split())), default=None) if t else None for t in texts],
                         dtype="float64")

    return strongest


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> tuple[float, float]:
    """Slope and offset of a logistic curve through (x, y), both classes weighing the same."""
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    middle, spread = np.average(x, weights=weight), x.std() or 1.0
    z, w = np.stack([(x - middle) / spread, np.ones(len(x))], 1), np.zeros(2)
    penalty = np.diag([ridge / 10, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ w))
        slope = z.T @ (weight * (p - y)) + penalty @ w
        w -= np.linalg.solve((z * (weight * p * (1 - p))[:, None]).T @ z + penalty, slope)
    return float(w[0] / spread), float(w[1] - w[0] * middle / spread)


def toxicity_scorer(docs: DataFrame, labels: DataFrame, per_class: int = 5000) -> Callable[[Column], Column]:
    """Learn from ``labels`` (doc_id, toxic) and return a function from a text Column to its score (0 to 1).

    Fits on at most ``per_class`` labelled documents of each class, those with the smallest hash
    of their id; a quarter of them only sets the curve from ratios to scores. A text scores by
    its most toxic expression, so a single insult counts as much in a long text as in a short
    one. Null and blank texts hold none and score 0, as do all texts if a class has no labels.
    Rows of ``labels`` without an id or with another label than 0 and 1 are passed over.
    """
    spark = docs.sparkSession
    known = labels.select(F.col("doc_id").alias("id"), "toxic").where("id is not null and toxic in (0, 1)").distinct()
    mix = F.xxhash64(F.lit("fit"), "id")
    chosen = [known.where(F.col("toxic") == y).orderBy(mix, "id").limit(per_class) for y in (0, 1)]
    sample = chosen[0].union(chosen[1]).withColumn("curve", F.pmod(F.xxhash64("id"), F.lit(4)) == 0)
    texts = save(docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(sample), "id")
                 .where("text is not null").select("text", "toxic", "curve"), "labelled_documents")
    words = (texts.where("not curve").select("toxic", F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
             .where("word <> ''").groupBy("word").agg(F.sum(1 - F.col("toxic")).alias("ordinary"), F.sum("toxic").alias("toxic")))
    padded = F.concat(F.lit(START * (ORDER - 1)), "word", F.lit(END))
    each = F.transform(F.sequence(F.lit(1), F.length("word") + 1), lambda i: F.substring(padded, i, F.lit(ORDER)))
    grams = (words.select(F.explode(each).alias("gram"), "ordinary", "toxic").groupBy("gram")
             .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toPandas())
    if not grams["ordinary"].sum() or not grams["toxic"].sum():
        return lambda text: F.when(text.isNull(), 0.0).otherwise(0.0)
    grams = grams.sort_values("gram")
    model = spark.sparkContext.broadcast(ExpressionModel(grams.itertuples(index=False, name=None)))
    strongest = _strongest(model)
    curve = texts.where("curve").select(strongest("text").alias("x"), "toxic").where("x is not null").toPandas()
    if curve["toxic"].nunique() < 2:
        curve = texts.select(strongest("text").alias("x"), "toxic").where("x is not null").toPandas()
    curve = curve.sort_values(["x", "toxic"])
    slope, offset = _logistic(curve["x"].to_numpy(float), curve["toxic"].to_numpy(float))
    return lambda text: F.coalesce(1 / (1 + F.exp(-(F.lit(slope) * strongest(text) + F.lit(offset)))), F.lit(0.0))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document's labels are kept for testing: one in ``folds``, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; labels of the held-out fold are never learned from."""
    docs = load(spark, folder, "documents")
    labels = load(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    score = toxicity_scorer(docs, labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
