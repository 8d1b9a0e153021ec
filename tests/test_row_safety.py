"""Rows that must not be lost: late changes, folder tables given by URI, far meridians, null keys, repeated runs."""

import json
import os

import pytest
from pyspark.sql import functions as F

from docflow.operators.query import geo_near
from docflow.operators.reshape import join_preferred, join_roles
from docflow.operators.search import build_text_index, phrase_match
from docflow.operators.updates import assign_ids
from docflow.plans import cdc_jobs, telemetry_jobs
from docflow.sources.sinks import upsert
from docflow.streaming.replication import read_audit, read_namespace, read_state, replicate
from docflow.streaming.sources import table_stream

CHANGE = ("sequence long, operationType string, ns struct<db:string,coll:string>, documentKey struct<_id:string>, "
          "fullDocument string, clusterTime timestamp")


def test_changes_out_of_sequence_order_all_count(spark, tmp_path):
    def change(n, op, key):
        return n, op, ("db", "c"), (key,), None if op == "delete" else json.dumps({"n": n}), None

    batches = [[change(10, "insert", "a"), change(11, "delete", "z")], [change(5, "insert", "b"), change(4, "insert", "z")],
               [change(10, "insert", "a"), change(9, "update", "a"), change(12, "update", "b")]]
    source = f"{tmp_path}/feed"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, CHANGE).coalesce(1).write.mode("append").parquet(source)
        replicate(table_stream(spark, f"file://{source}", 1), f"{tmp_path}/out", f"{tmp_path}/ck", trigger={"availableNow": True}).awaitTermination()
    state = {r.doc_id: r.last_sequence for r in read_state(spark, f"{tmp_path}/out").collect()}
    assert state == {"a": 10, "b": 12}
    assert sorted(r.doc_id for r in read_namespace(spark, f"{tmp_path}/out", "db.c").collect()) == ["a", "b"]
    logged = [r.sequence for r in read_audit(spark, f"{tmp_path}/out").collect()]
    assert len(logged) == len(set(logged))


@pytest.mark.parametrize("prefix", ["", "file://"])
def test_folder_tables_and_single_files_stream_by_uri(spark, tmp_path, prefix):
    spark.range(100).write.parquet(f"{tmp_path}/t.parquet")
    one = next(f for f in (tmp_path / "t.parquet").iterdir() if f.name.endswith(".parquet"))
    for path, name in ((f"{tmp_path}/t.parquet", "folder"), (str(one), "file")):
        q = (table_stream(spark, prefix + path).writeStream.format("memory").queryName(f"{name}_{bool(prefix)}")
             .trigger(availableNow=True).option("checkpointLocation", f"{tmp_path}/{name}{bool(prefix)}").start())
        q.awaitTermination()
        assert spark.table(f"{name}_{bool(prefix)}").count() == spark.read.parquet(path).count()


def test_near_points_over_the_meridian_and_far_ones_up_north(spark):
    points = spark.createDataFrame([(i, [lon, lat]) for i, (lon, lat) in enumerate(
        [(-179.9995, 0.0), (179.999, 0.0), (0.0, 0.0), (37.3, 62.0), (10.0, 89.9), (-150.0, 89.0)])], "id int, p array<double>")

    def near(center, metres):
        return sorted(r.id for r in geo_near(points, "p", center, metres).collect())

    assert near((179.9995, 0.0), 500) == [0, 1]
    assert near((0.0, 60.0), 2_000_000) == [3]
    assert near((100.0, 89.5), 200_000) == [4, 5]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_sequence_ids_are_dense_on_a_large_table(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(0, 1_000_000, 1, 7).select(F.xxhash64("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("payload"))
        out = assign_ids(rows, "X-", 1, [F.col("k").asc()])
        found = out.agg(F.count_distinct("seq"), F.min("seq"), F.max("seq")).first()
        assert tuple(found) == (1_000_000, 1, 1_000_000)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_clustered_write_keeps_every_column(spark, odd, tmp_path):
    telemetry_jobs.telemetry_clustered_write(spark, odd, out_dir=str(tmp_path))
    source = spark.read.parquet(os.path.join(odd, "telemetry.parquet"))
    written = spark.read.parquet(f"{tmp_path}/telemetry").select(*source.columns)
    assert written.exceptAll(source).isEmpty() and source.exceptAll(written).isEmpty()


def test_a_second_run_doesnt_double_the_claim_history(spark, sf, tmp_path):
    first = cdc_jobs.claim_history_tracking(spark, sf, out_dir=str(tmp_path)).count()
    assert cdc_jobs.claim_history_tracking(spark, sf, out_dir=str(tmp_path)).count() == first > 0


def test_upsert_replaces_a_null_key(spark):
    old, new = (spark.createDataFrame(r, "k int, v string") for r in ([(None, "a"), (1, "b")], [(None, "c"), (2, "d")]))
    assert sorted((tuple(r) for r in upsert(old, new, ["k"]).collect()), key=str) == [(1, "b"), (2, "d"), (None, "c")]


def test_preferred_child_and_roles(spark):
    parent = spark.createDataFrame([(1, 7, 8), (2, None, 7)], "k int, a int, b int")
    child = spark.createDataFrame([(1, None, 5), (1, 3, 1), (1, 3, 2), (1, 4, 9)], "k int, x int, y int")
    best = join_preferred(parent, child, "k", F.lit(True), (("x", True), ("y", False)), "best").orderBy("k").collect()
    assert tuple(best[0].best) == (3, 2) and best[1].best is None
    people = spark.createDataFrame([(7, "seven"), (8, "eight")], "id int, name string")
    got = join_roles(parent, people, "id", {"one": "a", "two": "b"}, {"name": F.col("name")}).orderBy("k").collect()
    assert [(r.one_name, r.two_name) for r in got] == [("seven", "eight"), (None, "seven")]


def test_an_empty_phrase_matches_nothing(spark):
    index = build_text_index(spark.createDataFrame([("1", "some text")], "id string, body string"), "id", ["body"])
    assert phrase_match(index, " - ", "body").count() == 0
