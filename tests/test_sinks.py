import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from docflow.operators.query import sample_n
from docflow.plans import telemetry_jobs as J
from docflow.sources import sinks


def test_large_sample_prefilter_is_exact(spark):
    df = spark.range(300_000).withColumnRenamed("id", "k")
    a = sample_n(df, 120_000, "k", 3, prefilter_above=100_000)
    b = sample_n(df, 120_000, "k", 3, prefilter_above=10 ** 9)
    assert a.count() == 120_000 and a.exceptAll(b).count() == 0


def test_clustered_write_keeps_rows_and_prunes(spark, odd, tmp_path):
    out = J.telemetry_clustered_write(spark, odd, out_dir=str(tmp_path))
    src = spark.read.parquet(os.path.join(odd, "telemetry.parquet"))
    assert out.count() == src.count()
    assert out.select("reading_id").exceptAll(src.select("reading_id")).count() == 0
    path = glob.glob(str(tmp_path / "telemetry"))[0]
    plan = spark.read.parquet(path).filter(F.col("reading_date") == "2024-06-01")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(reading_date" in plan
    for f in glob.glob(f"{path}/reading_date=*/*.parquet"):
        t = pq.read_table(f, columns=["device_id", "reading_ts"]).to_pylist()
        keys = [(r["device_id"] is not None, r["device_id"] or "", r["reading_ts"]) for r in t]
        assert keys == sorted(keys, key=lambda x: (x[0], x[1], x[2] is not None, x[2] or 0)) or len(keys) < 2


def test_readers_take_the_newest_whole_copy(spark, tmp_path):
    path = str(tmp_path / "t")
    assert sinks.read_table(spark, path) is None
    sinks.write_snapshot(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), path)
    (tmp_path / "t" / "version=0000000002").mkdir()  # a write that was broken off
    out = sinks.upsert_table(spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string"), path, ["k"])
    got = sorted(map(tuple, sinks.read_table(spark, path).collect()))
    assert got == sorted(map(tuple, out.collect())) == [(1, "a"), (2, "c"), (3, "d")]
    assert sinks.current_snapshot(spark, path).endswith("version=0000000003")


def test_a_batch_that_comes_again_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "b")
    assert sinks.read_batches(spark, path) is None
    (tmp_path / "b" / "batch=0" / "try=broken").mkdir(parents=True)
    for batch_id, rows in ((0, [1, 2]), (1, [2]), (1, [2]), (10, []), (0, [1, 2])):
        sinks.write_batch(spark.createDataFrame([(k,) for k in rows], "k int"), path, batch_id)
    assert sorted(r.k for r in sinks.read_batches(spark, path).collect()) == [1, 2, 2]


def test_an_export_range_without_rows_has_a_file_with_its_header(spark, tmp_path):
    rows = spark.createDataFrame([(1, "x", 9), (100, "y", 9)], "k long, v string, _id int")
    out = sinks.export_csv(rows, "k", 4, str(tmp_path / "csv"))
    assert [(r.file_no, r.rows) for r in out.orderBy("file_no").collect()] == [(0, 1), (1, 0), (2, 0), (3, 1)]
    texts = [[open(f).read() for f in glob.glob(f"{tmp_path}/csv/file_no={i}/*.csv")] for i in range(4)]
    assert texts == [["k,v\n1,x\n"], ["k,v\n"], ["k,v\n"], ["k,v\n100,y\n"]]
