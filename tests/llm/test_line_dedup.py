import random

from pyspark.sql import functions as F

from docflow.llm.line_dedup import drop_repeated_lines
from tests.llm.rows import documents, odd_documents, sentence


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def brute(texts):
    seen, out = [], []
    for text in texts:
        kept = []
        for line in text.split("\n"):
            words = line.split(" ")
            near = any(words == w or (min(len(words), len(w)) >= 5 and distance(words, w) <= 1) for w in seen)
            if not line.strip() or not near:
                kept.append(line)
            if line.strip():
                seen.append(words)
        out.append("\n".join(kept))
    return out


def edited(rng, line):
    words = line.split()
    for _ in range(rng.choice((1, 1, 2))):
        i = rng.randrange(len(words) or 1)
        words[i:i + rng.choice((0, 1, 1))] = rng.choice(([], ["new"], words[-1:]))
    return " ".join(words)


def test_equals_brute_force(spark):
    rng = random.Random(5)
    lines = [sentence(rng, rng.randrange(1, 12), 30) for _ in range(60)]
    texts = []
    for _ in range(60):
        part = [rng.choice(lines) for _ in range(rng.randrange(1, 6))]
        texts.append("\n".join(edited(rng, x) if rng.random() < 0.5 else x for x in part) + rng.choice(("", "\n", "\n \n", "  ")))
    got = [r.text for r in drop_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got == brute(texts)
    assert got != texts


def test_odd_rows_stay_with_all_columns(spark):
    docs = odd_documents(spark).withColumn("gone", F.lit(1)).withColumn("line", F.lit("x")).withColumn("removed_lines", F.lit("old"))
    out = drop_repeated_lines(docs)
    assert sorted(out.columns) == sorted(docs.columns)
    rows = out.collect()
    assert len(rows) == docs.count()
    by_id = {i: sorted((r.text or "", r.removed_lines) for r in rows if r.doc_id == i) for i in (1, 2, 3, 4)}
    assert by_id[1] == [("", 0)] and by_id[2] == [("", 0)] and by_id[3] == [(" \n\t", 0)]
    assert by_id[4][0] == ("", 1500) and by_id[4][1][1] == 0
    assert drop_repeated_lines(docs.where("false")).count() == 0


def test_one_text_of_very_many_lines(spark):
    same = "one line that stands here again and again\n" * 200_000
    alike = "\n".join(f"entry {i} of the list has {i % 7} parts and no more" for i in range(60_000))
    got = {r.doc_id: r for r in drop_repeated_lines(documents(spark, [same, alike])).collect()}
    assert got[0].removed_lines == 199_999 and got[0].text == "one line that stands here again and again\n"
    assert got[1].removed_lines > 59_000
