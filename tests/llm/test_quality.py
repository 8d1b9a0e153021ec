"""Quality rules against plain readings of small texts made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from docflow.llm import quality
from docflow.llm.quality import MEASURES, ORDER, bits, measure, perplexity_model, rate_texts, table_chances, windows
from tests.llm.rows import documents, odd_documents, sentence


def plain_measure(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
    again = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_measures_equal_a_plain_reading():
    rng = random.Random(5)
    texts = ["", " \n\t", "a b  c", "x\n x\nx\n\n\nx ", "a a a a a a a", "é# <b>|\x1c"]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "dd ", "*", "\n"]) for _ in range(rng.randint(1, 90))) for _ in range(200)]
    for text in texts:
        assert measure(text) == plain_measure(text), text


class PlainModel:
    """Interpolated modified Kneser-Ney of one set of texts, straight from its definition."""

    def __init__(self, texts: list[str]) -> None:
        grams = Counter(padded[i:i + ORDER] for t in texts for padded in ["\n" * (ORDER - 1) + t] for i in range(len(t)))
        self.levels = []
        for _ in range(ORDER):
            kinds = Counter(min(c, 5) for c in grams.values())
            n = [max(kinds[k], 1) for k in range(1, 5)]
            share = n[0] / (n[0] + 2 * n[1])
            off = [min(max(k + 1 - (k + 2) * share * n[k + 1] / n[k], 0.1), k + 0.9) for k in range(3)]
            total = Counter()
            for gram, times in grams.items():
                total[gram[:-1]] += times
            self.levels.append((grams, total, off))
            grams = Counter(gram[1:] for gram in grams)

    def chance(self, gram: str, level: int = 0) -> float:
        if not gram:
            return 1 / 0x110000
        grams, total, off = self.levels[level]
        below = self.chance(gram[1:], level + 1)
        if gram[:-1] not in total:
            return below
        after = [times for g, times in grams.items() if g[:-1] == gram[:-1]]
        left = sum(off[min(times, 3) - 1] for times in after)
        own = grams[gram] - off[min(grams[gram], 3) - 1] if gram in grams else 0.0
        return (own + left * below) / total[gram[:-1]]


def test_bits_equal_plain_kneser_ney(spark):
    rng = random.Random(6)
    taught = {1: ["".join(rng.choice("abc d") for _ in range(60)) for _ in range(6)], 2: ["".join(rng.choice("bcé\n") for _ in range(50)) for _ in range(4)]}
    levels = perplexity_model(spark.createDataFrame([(m, t) for m, ts in taught.items() for t in ts], "model long, text string"))
    plain = PlainModel(taught[1])
    alone = perplexity_model(spark.createDataFrame([(1, t) for t in taught[1]], "model long, text string"))
    text = "abc dab zabé cc"
    for run in windows([text], [1]):
        grams = ["".join(map(chr, codes)) for codes in run.codes]
        assert np.allclose(bits(alone, run.model, run.codes), [-math.log2(plain.chance(g)) for g in grams])
        assert not np.allclose(bits(levels, run.model + 1, run.codes), bits(levels, run.model, run.codes))


@pytest.mark.parametrize("held", [0, 3, 12, 40])
def test_rare_ngrams_count_as_much_as_frequent_ones(spark, monkeypatch, held):
    rng = random.Random(8)
    taught = ["".join(rng.choice("aaabbc d") for _ in range(60)) for _ in range(6)]
    monkeypatch.setattr(quality, "HELD", held)
    levels = perplexity_model(spark.createDataFrame([(1, t) for t in taught], "model long, text string"))
    plain, run = PlainModel(taught), next(windows(["abc dab zabé cc aab", taught[0]], [1, 1]))
    grams = ["".join(map(chr, codes)) for codes in run.codes]
    found, right = bits(levels, run.model, run.codes), np.array([-math.log2(plain.chance(g)) for g in grams])
    told = ~np.isnan(found)
    assert np.allclose(found[told], right[told]) and not told.all()
    rows = table_chances(levels, spark.createDataFrame([(1, g) for g in grams], "model long, gram string")).collect()
    assert len(rows) == len(grams)
    assert np.allclose([-math.log2(r["chance"]) for r in rows], [-math.log2(plain.chance(r["gram"])) for r in rows])


def test_driver_gets_no_ngrams_as_rows_and_small_plans(spark, monkeypatch):
    rng, collected, frame = random.Random(10), [], type(spark.range(1))
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda df: collected.append(collect(df)) or collected[-1])
    arrow = spark.conf.get("spark.sql.execution.arrow.pyspark.enabled")
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "false")
    try:
        levels = perplexity_model(spark.createDataFrame([(1, "".join(rng.choice("abcdefgh ") for _ in range(3000)))], "model long, text string"))
    finally:
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", arrow)
    assert len(levels[-1].grams) > 2000 and max(map(len, collected), default=0) < 500
    plan = table_chances(levels, spark.createDataFrame([(1, "abcde")], "model long, gram string"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") <= 2 * ORDER


def test_perplexity_is_the_same_however_few_ngrams_tasks_hold(spark, monkeypatch):
    rng = random.Random(9)
    docs = documents(spark, [sentence(rng, 5, 60) for _ in range(40)] + ["", "qxzjk vvq é", "x"])
    whole = {r["doc_id"]: r for r in rate_texts(docs).collect()}
    monkeypatch.setattr(quality, "HELD", 50)
    few = {r["doc_id"]: r for r in rate_texts(docs).collect()}
    assert whole.keys() == few.keys()
    for i, row in whole.items():
        assert few[i]["kept"] == row["kept"] and few[i]["perplexity"] == (row["perplexity"] and pytest.approx(row["perplexity"]))


def test_long_texts_are_cut_without_loss(monkeypatch):
    texts, models = ["abcdefghij" * 7, "", "xyz", "q" * 30], [1, 1, 2, 2]
    def found():
        return Counter((int(run.text[i]), tuple(run.codes[g]), int(run.model[g])) for run in windows(texts, models) for i, g in enumerate(run.gram))
    whole = found()
    monkeypatch.setattr(quality, "CHUNK", 16)
    assert found() == whole and sum(whole.values()) == sum(map(len, texts))


def test_junk_goes_and_prose_stays(spark):
    rng = random.Random(7)
    prose = [sentence(rng, 60, 300) + "." for _ in range(300)]
    junk = [" ".join("".join(rng.choice("qxzjkv#%*") for _ in range(7)) for _ in range(50)) for _ in range(20)]
    twice = [sentence(rng, 20) + "\n" + "one two three four five six seven\n" * 4]
    rows = {r["doc_id"]: r for r in rate_texts(documents(spark, prose + junk + twice + ["too short"])).collect()}
    assert all(rows[i]["kept"] for i in range(300))
    assert not any(rows[i]["kept"] or rows[i]["base_failed"] for i in range(300, 320))
    assert rows[320]["base_failed"] and rows[321]["base_failed"] and not rows[320]["kept"]


def test_odd_rows(spark):
    docs = odd_documents(spark).selectExpr("*", "1 as kept", "'x' as bits", "2 as model", "3 as row")
    rows = rate_texts(docs).collect()
    assert len(rows) == docs.count()
    assert [c for c in rows[0].asDict() if c in ("bits", "model", "row")] == ["bits", "model", "row"]
    assert all(r["perplexity"] is None and r["base_failed"] for r in rows if r["n_words"] == r["word_chars"] == 0 and not r["n_chars"])
    assert {r["doc_id"]: r["n_words"] for r in rows}[4] == 60_000


@pytest.mark.parametrize("lang", [None, "en"])
def test_texts_that_nothing_foretells(spark, lang):
    empty = rate_texts(documents(spark, []))
    assert empty.count() == 0 and set(MEASURES) <= set(empty.columns)
    alone = rate_texts(documents(spark, ["a b c d e f g h i j k l"]).selectExpr("doc_id", "text", f"{repr(lang) if lang else 'null'} as lang")).first()
    assert alone["kept"]
