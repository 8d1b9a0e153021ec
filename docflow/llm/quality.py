"""Quality rules for texts: counts of words, symbols and repetitions, and bands of n-gram perplexity."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from string import ascii_uppercase
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm.common import save
from docflow.plans.common import load

ORDER = 5
#: Characters that are counted or scored at once.
CHUNK = 2_000_000
#: N-grams of one length, and contexts of such, that each task holds: the most frequent ones. Spark joins look up what these don't tell.
HELD = 1_000_000
#: The least and the most perplexity that a text may have, in parts of what is usual in its language.
BAND = 0.5, 3.0
BLANK = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Words that may repeat together.
WINDOW = 5


class Windows(NamedTuple):
    """Distinct n-grams of a run of texts: character codes (one row each), model, and how often they occur.

    ``text`` has the text's number for each character of the run, ``gram`` the row of the n-gram that ends there.
    """

    codes: np.ndarray
    model: np.ndarray
    times: np.ndarray
    text: np.ndarray
    gram: np.ndarray


def _hash(model: np.ndarray, codes: Iterable[np.ndarray]) -> np.ndarray:
    """64-bit hash of n-grams, given as a column of codes for each of their characters, and of their model."""
    key = model.astype("u8")
    for code in codes:
        key *= np.uint64(0x9E3779B97F4A7C15)
        key += code
    return key


def _alike(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each of ``keys`` among the distinct ones, and a place where each of those stands."""
    number, distinct = pd.factorize(keys, size_hint=1 << 17)
    place = np.empty(len(distinct), "i8")
    place[number] = np.arange(len(keys))
    return number, place


def windows(texts: Iterable[str], models: Iterable[int]) -> Iterator[Windows]:
    """The n-grams of ``texts`` in runs of about ``CHUNK`` characters; longer texts are cut. Each starts after line feeds."""
    def look(parts: list[tuple[int, int, str]]) -> Windows:
        codes = np.frombuffer("".join(part for _, _, part in parts).encode("utf-32-le"), "<u4")
        sizes = np.array([len(part) for _, _, part in parts])
        windows = len(codes) - (ORDER - 1)
        key = _hash(np.repeat(np.array([model for _, model, _ in parts], "i8"), sizes)[:windows], (codes[i:i + windows] for i in range(ORDER)))
        inside = np.ones(windows, bool)  # all but those that run into the next text
        for i in range(1, ORDER):
            inside[np.cumsum(sizes)[:-1] - i] = False
        gram, place = _alike(key[inside])
        text = np.repeat(np.arange(len(parts)), sizes - (ORDER - 1))
        first = place + (ORDER - 1) * text[place]
        return Windows(codes[first[:, None] + np.arange(ORDER)], np.array([model for _, model, _ in parts], "i8")[text[place]],
                       np.bincount(gram), np.array([number for number, _, _ in parts])[text], gram)

    held, size = [], 0
    for number, (text, model) in enumerate(zip(texts, models)):
        text = "\n" * (ORDER - 1) + text.replace("\0", " ")
        for start in range(0, len(text) - ORDER + 1, CHUNK):
            held.append((number, model, text[start:start + CHUNK + ORDER - 1]))
            size += len(held[-1][2])
            if size >= CHUNK:
                yield look(held)
                held, size = [], 0
    if held:
        yield look(held)


class Level(NamedTuple):
    """N-grams of one length: the most frequent ones for look-ups in tasks, and all of them as tables.

    The arrays have sorted hashes of n-grams with their chance, and of contexts with the share that they leave to shorter n-grams.
    ``all_grams`` and ``all_contexts`` tell whether these are all that occur.
    """

    grams: np.ndarray
    chances: np.ndarray
    all_grams: bool
    contexts: np.ndarray
    left: np.ndarray
    all_contexts: bool
    chance_table: DataFrame | None
    context_table: DataFrame | None


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), missing)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def _chances(levels: list[Level], model: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of the last character of each n-gram after the others, and whether the n-gram may occur in the model's texts.

    Only n-grams that aren't held are looked up among shorter ones. The chance is NaN if what is held can't tell it. An n-gram surely
    doesn't occur if its context or its end doesn't.
    """
    if not levels:
        return np.full(len(codes), 1 / 0x110000), np.ones(len(codes), bool)
    *shorter, known = levels
    chance = _look_up(known.grams, known.chances, _hash(model, codes.T[-len(levels):]), np.nan)
    occurs = ~np.isnan(chance)
    rest = np.flatnonzero(~occurs)
    if len(rest):
        model, codes = model[rest], codes[rest]
        left = _look_up(known.contexts, known.left, _hash(model, codes.T[-len(levels):-1]), 1.0 if known.all_contexts else np.nan)
        below, may = _chances(shorter, model, codes)
        occurs[rest] = may & (left != 1) & (not known.all_grams)
        chance[rest] = np.where(occurs[rest], np.nan, left * below)
    return chance, occurs


def bits(levels: list[Level], model: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Bits that the last character of each n-gram takes after the others; NaN if only the tables can tell."""
    return -np.log2(_chances(levels, model, codes)[0])


def table_chances(levels: list[Level], wanted: DataFrame) -> DataFrame:
    """Add ``chance``, that of the last character after the others, to distinct n-grams (``model``, ``gram``) by joins with all n-grams.

    Only n-grams that don't occur go on to the next shorter length. Each length's result is saved: its plan holds two joins, not all before.
    """
    rest = wanted.select("model", "gram", F.col("gram").alias("end"), F.lit(1.0).alias("share"))
    parts = []
    for n, known in reversed(list(enumerate(levels, 1))):
        own = known.chance_table.select("model", F.col("gram").alias("end"), F.col("chance").alias("own"))
        left = known.context_table.select("model", "context", "left")
        looked = save(rest.join(own, ["model", "end"], "left").withColumn("context", F.substring("end", 1, n - 1))
                      .join(left, ["model", "context"], "left"), "looked_up_ngrams")
        parts.append(looked.where(F.col("own").isNotNull()).select("model", "gram", (F.col("share") * F.col("own")).alias("chance")))
        rest = looked.where(F.col("own").isNull()).select("model", "gram", F.substring("end", 2, n - 1).alias("end"),
                                                          (F.col("share") * F.coalesce("left", F.lit(1.0))).alias("share"))
    return reduce(DataFrame.union, parts, rest.select("model", "gram", (F.col("share") / 0x110000).alias("chance")))


def _split(grams: DataFrame, size: int) -> DataFrame:
    """Add the first and the last ``size`` - 1 characters of each n-gram, ``context`` and ``end``."""
    return grams.withColumn("context", F.substring("gram", 1, size - 1)).withColumn("end", F.substring("gram", 2, size - 1))


def _prose(text: str) -> bool:
    """Whether a text has at most one symbol in 50 characters and one capital of A to Z in 5."""
    return 50 * sum(map(text.count, SYMBOLS)) <= len(text) and 5 * sum(map(text.count, ascii_uppercase)) <= len(text)


def _count(texts: DataFrame) -> DataFrame:
    """How often each n-gram of ``ORDER`` characters occurs in the prose among the texts (model, text) of each model."""
    def total(runs: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        codes, model, times = map(np.concatenate, zip(*runs))
        gram, place = _alike(_hash(model, codes.T))
        grams = np.ascontiguousarray(codes[place]).view(f"<U{ORDER}").ravel()
        return pd.DataFrame({"model": model[place], "gram": grams.astype(object), "times": np.bincount(gram, times).astype("i8")})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            batch = batch[[_prose(text) for text in batch["text"]]]
            for run in windows(batch["text"], batch["model"]):
                held.append((run.codes, run.model, run.times))
                if sum(len(times) for _, _, times in held) >= CHUNK:
                    yield total(held)
                    held = []
        if held:
            yield total(held)

    return texts.mapInPandas(count, "model long, gram string, times long").groupBy("model", "gram").agg(F.sum("times").alias("times"))


def _sizes(rows: DataFrame) -> pd.Series:
    """How many of ``rows`` there are for each number of ``times``, from the largest number down."""
    return rows.groupBy("times").count().toPandas().set_index("times")["count"].sort_index(ascending=False)


def _most_frequent(rows: DataFrame, sizes: pd.Series, most: int, text: str, value: str) -> tuple[np.ndarray, np.ndarray, bool]:
    """Sorted hashes and values of the rows with the most ``times``, ``most`` of them at most, and whether those are all."""
    @F.pandas_udf("long")
    def key(model: pd.Series, text: pd.Series) -> pd.Series:
        codes = np.frombuffer("".join(text).encode("utf-32-le"), "<u4").reshape(len(text), -1 if text.iat[0] else 0)
        return pd.Series(_hash(model.to_numpy("i8"), codes.T).view("i8"))

    held = sizes.index[sizes.cumsum() <= most]
    rows = rows.where(F.col("times") >= int(held[-1]) if len(held) else F.lit(False))
    # toPandas would fill the driver's memory with single rows in a session without Arrow.
    found = rows.select(key("model", text).alias("key"), F.col(value).cast("float").alias("value")).toArrow()
    keys = found["key"].to_numpy().view("u8")
    order = np.argsort(keys)
    return keys[order], found["value"].to_numpy()[order], len(held) == len(sizes)


def perplexity_model(texts: DataFrame) -> list[Level]:
    """Modified Kneser-Ney models of characters from the prose in ``texts`` (``model``, the number of a text's model, and ``text``).

    Spark counts the n-grams of all texts, then for each shorter length in how many n-grams one character longer they end. A level's
    discounts for n-grams seen once, twice and more often follow from how many are seen one to four times. The tables of a level have
    every n-gram; its arrays have the most frequent ones, with the same chances.
    """
    grams, counted = save(_count(texts), "ngram_counts"), []
    for n in range(ORDER, 0, -1):
        counted.append((grams, _sizes(grams)))
        if n > 1:
            grams = save(grams.groupBy("model", F.substring("gram", 2, n - 1).alias("gram")).agg(F.count("*").alias("times")), "ngram_counts")
    levels: list[Level] = []
    for n, (grams, sizes) in enumerate(reversed(counted), 1):
        once, twice, *more = (max(int(sizes.get(k, 0)), 1) for k in range(1, 5))
        share = once / (once + 2 * twice)
        discount = [min(max(k - (k + 1) * share * b / a, 0.1), k - 0.1) for k, a, b in ((1, once, twice), (2, twice, more[0]), (3, more[0], more[1]))]
        off = F.when(F.col("times") == 1, discount[0]).when(F.col("times") == 2, discount[1]).otherwise(discount[2])
        grams = _split(grams, n).withColumn("off", off)
        contexts = save(grams.groupBy("model", "context").agg(F.sum("times").alias("times"), (F.sum("off") / F.sum("times")).alias("left")),
                        "ngram_contexts")
        below = (levels[-1].chance_table.select("model", F.col("gram").alias("end"), F.col("chance").alias("below")) if levels
                 else grams.select("model", "end").distinct().withColumn("below", F.lit(1 / 0x110000)))
        chance = (F.col("times") - F.col("off")) / F.col("total") + F.col("left") * F.col("below")
        chances = save(grams.join(contexts.withColumnRenamed("times", "total"), ["model", "context"]).join(below, ["model", "end"])
                       .select("model", "gram", "times", chance.alias("chance")), "ngram_chances")
        levels.append(Level(*_most_frequent(chances, sizes, HELD, "gram", "chance"),
                            *_most_frequent(contexts, _sizes(contexts), HELD, "context", "left"), chances, contexts))
    return levels


def _repeated_words(words: list[bytes]) -> int:
    """Words in windows of ``WINDOW`` words that the text holds more than once."""
    runs = [words[i:] for i in range(WINDOW)]
    if len(set(zip(*runs))) == len(runs[-1]):
        return 0
    runs = list(zip(*runs))
    seen, repeated, upto = Counter(runs), 0, 0
    for at, run in enumerate(runs):
        if seen[run] > 1:
            repeated += at + WINDOW - max(at, upto)
            upto = at + WINDOW
    return repeated


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(BLANK)]
    return len(lines) - len(set(lines))


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(text: str) -> tuple[int, ...]:
    """``MEASURES`` of a text: words, their characters, symbols, lines and words that repeat."""
    words = text.encode().split()
    return (len(words), len(text) - sum(map(text.count, BLANK)), sum(map(text.count, SYMBOLS)), _repeated_lines(text), _repeated_words(words))


def _add_open(rated: DataFrame, levels: list[Level]) -> DataFrame:
    """Add to each text's ``bits`` those of its ``open`` n-grams, whose chances only the tables of all n-grams tell."""
    grams = rated.select("id", "model", F.explode("open").alias("gram"))
    chances = table_chances(levels, grams.select("model", "gram").distinct())
    more = grams.join(chances, ["model", "gram"]).groupBy("id").agg(F.sum(-F.log2("chance")).alias("more"))
    return rated.join(more, "id", "left").withColumn("bits", F.col("bits") + F.coalesce("more", F.lit(0.0)))


def rate_texts(docs: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """Judge each row of ``docs`` (text, lang) by its words and by how well other texts of its language foretell its characters.

    The texts of each language fall into two halves by a checksum, so that exact copies stay together. Each half is scored by the model of
    the other one: no text foretells itself. The models learn from prose, all of it: texts full of symbols or capitals would
    make their like look usual. A text passes if its perplexity is between the two parts ``band`` of the median of its half.
    Whatever its perplexity, it fails with fewer than 10 words, or if more than a fifth of its words are in runs of 5 that repeat.

    Returns the columns of ``docs`` but for ``text``, with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``perplexity`` and ``kept``. Columns with these names are replaced. A null text counts as
    empty; its perplexity is null. A null language is one of its own.
    """
    added = [*MEASURES, "base_failed", "perplexity", "kept"]
    text, half = F.coalesce("text", F.lit("")), F.crc32(F.coalesce("text", F.lit(""))) % 2
    levels = perplexity_model(docs.select(F.xxhash64("lang", half).alias("model"), text.alias("text")))
    held = docs.sparkSession.sparkContext.broadcast([known._replace(chance_table=None, context_table=None) for known in levels])

    @F.pandas_udf(", ".join(f"{name} long" for name in MEASURES) + ", size long, bits double, open array<string>")
    def rate(texts: pd.Series, models: pd.Series) -> pd.DataFrame:
        total, owners, grams = np.zeros(len(texts)), [np.zeros(0, "i8")], [np.zeros(0, object)]
        for run in windows(texts, models):
            each = bits(held.value, run.model, run.codes)
            total += np.bincount(run.text, np.nan_to_num(each)[run.gram], len(texts))
            at = np.flatnonzero(np.isnan(each)[run.gram])
            owners.append(run.text[at])
            grams.append(np.ascontiguousarray(run.codes[run.gram[at]]).view(f"<U{ORDER}").ravel().astype(object))
        out = pd.DataFrame([measure(t) for t in texts], columns=MEASURES)
        cuts = np.searchsorted(np.concatenate(owners), np.arange(1, len(texts)))
        return out.assign(size=texts.str.len(), bits=total, open=pd.Series(np.split(np.concatenate(grams), cuts)[:len(texts)], dtype=object))

    rated = docs.select(F.struct(*[c for c in docs.columns if c not in ("text", *added)]).alias("row"), F.xxhash64("lang", 1 - half).alias("model"),
                        rate(text, F.xxhash64("lang", 1 - half)).alias("rated"))
    rated = save(rated.select(F.monotonically_increasing_id().alias("id"), "row", "model", "rated.*"), "rated_texts")
    if not all(known.all_grams and known.all_contexts for known in levels):
        rated = _add_open(rated, levels)
    rated = rated.withColumn("bits", F.when(F.col("size") > 0, F.col("bits") / F.col("size")))
    usual = rated.groupBy("model").agg(F.percentile_approx("bits", 0.5, 10_000).alias("usual"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    near = (F.col("bits") - F.col("usual")).between(*np.log2(band).tolist())
    return rated.join(usual, "model").select("row.*", *MEASURES, failed.alias("base_failed"), F.pow(F.lit(2.0), "bits").alias("perplexity"),
                                             (~failed & F.coalesce(near, F.lit(False))).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures, perplexity and verdict."""
    docs = load(spark, folder, "documents").select("doc_id", "lang", "text")
    return rate_texts(docs).drop("lang")
