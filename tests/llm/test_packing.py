import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import packing
from docflow.llm.packing import binary_lengths, byte_bpe, pack_documents, write_sequences
from tests.llm.rows import documents, odd_documents, sentence

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoder_gives_the_ids_of_the_tokenizers_library():
    rng = random.Random(6)
    plain = Tokenizer.from_file(FILE)
    with open(FILE, "rb") as f:
        encoder = byte_bpe(f.read())
    letters = [chr(c) for c in (*range(1, 0x250), *range(0x370, 0x600), *range(0x2000, 0x2070), 0x3000, 0x4E2D, 0x1F600, 0x1F468, 0x200D)]
    texts = ["", "<|endoftext|>", "a<|endoftext|> b<|endof", "it's  \n\n x   y \x85 ", "I'LL we've 123 ½²"]
    texts += ["".join(rng.choices(letters, k=60)) for _ in range(500)] + ["".join(rng.choices(" \n\ta'sé1. ", k=40)) for _ in range(500)]
    for text, want in zip(texts, plain.encode_batch(texts, add_special_tokens=False)):
        assert encoder.encode(text, allowed_special="all") == want.ids


def test_lengths_are_powers_of_two():
    for n in (1, 2, 2047, 2048, 2049, 10_001):
        pieces = binary_lengths(n, 2048)
        assert sum(pieces) == n and pieces == sorted(pieces, reverse=True)
        assert all(p & p - 1 == 0 and p <= 2048 for p in pieces)


def test_pieces_rebuild_every_document(spark):
    rng = random.Random(8)
    texts = [None, "", "x", *(sentence(rng, n) for n in (5, 700, 3000)), "<|endoftext|>"]
    rows = pack_documents(documents(spark, texts).withColumn("start", F.lit("x")), FILE).orderBy("doc_id", "start").collect()
    plain = Tokenizer.from_file(FILE)
    for i, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    assert len({r.sequence_id for r in rows}) == len(rows) and {r.offset for r in rows} == {0}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert pack_documents(docs, FILE).where("start = 0").count() == docs.count()
    assert pack_documents(docs.where("false"), FILE).count() == 0


def test_pipeline_result_holds_the_token_ids(spark):
    rows = packing(spark, documents(spark, ["some words to train on"]), "").orderBy("start").collect()
    ids = np.frombuffer(b"".join(r.ids for r in rows), "<u4").tolist()
    assert ids == [*Tokenizer.from_file(FILE).encode("some words to train on", add_special_tokens=False).ids, 1]


def test_very_long_white_space_keeps_its_ids(spark):
    texts = [" " * 1_000_000, "\n" * 1_000_000, "a" + " \n" * 600_000 + "b"]
    plain = Tokenizer.from_file(FILE)
    rows = pack_documents(documents(spark, texts), FILE).orderBy("doc_id", "start").collect()
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(r.ids for r in rows if r.doc_id == i), "<u4").tolist()
        assert ids == [*plain.encode(text, add_special_tokens=False).ids, 1]


def test_sequences_are_stored_by_length(spark, tmp_path):
    packed = pack_documents(documents(spark, [sentence(random.Random(1), 900), "x"]), FILE)
    write_sequences(packed, str(tmp_path / "sequences"))
    stored = spark.read.parquet(str(tmp_path / "sequences"))
    assert stored.groupBy("length").count().orderBy("length").collect() == packed.groupBy("length").count().orderBy("length").collect()
    assert (tmp_path / "sequences" / "length=2048").is_dir()
