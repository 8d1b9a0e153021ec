import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docflow.llm.token_counts import WordCounter, token_counter, whole_tokens
from tests.llm.rows import odd_documents, sentence

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_equal_the_library():
    rng = random.Random(12)
    with open(FILE, encoding="utf-8") as f:
        file = f.read()
    counter, plain = WordCounter(file, whole_tokens(file)), Tokenizer.from_file(FILE)
    assert len(counter.whole) > 10_000
    letters = [chr(c) for c in (*range(1, 0x250), *range(0x300, 0x600), *range(0x1E00, 0x1F00), *range(0x2000, 0x2070), 0x212B, 0x3000,
                                0x4E2D, 0xAC00, 0x1100, 0x1161, 0x1F600)]
    texts = ["", " ", "<|endoftext|>", "a <|startoftext|>b", "It's the cat's 2024 THEY'LL", "ΟΔΟΣ ΣΑΣ", "Å é", "İI"]
    texts += ["".join(rng.choices(letters, k=50)) for _ in range(800)] + [sentence(rng, 200) for _ in range(5)]
    assert counter.count(texts) == [len(e.ids) for e in plain.encode_batch(texts, add_special_tokens=False)]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    tokens = token_counter(spark, FILE)
    rows = docs.select("text", tokens(F.col("text")).alias("n")).collect()
    assert all((r.n == 0) == (not (r.text or "").strip()) for r in rows) and len(rows) == docs.count()
    assert docs.where("false").select(tokens(F.col("text"))).count() == 0
