"""Results must not depend on bucket widths or partition counts."""

from pyspark.sql import functions as F

from docflow.operators import ordered as O
from docflow.operators import telemetry as T
from docflow.plans.common import load, readings


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_moving_average_bucket_width(spark, sf):
    r = (readings(spark, sf).filter(F.col("device_id").isNotNull() & F.col("reading_ts").isNotNull())
         .select("reading_id", "device_id", "reading_ts",
                 F.get_json_object("measures", "$.ambient_temperature").try_cast("double").alias("v")))
    span = 99 * 60_000_000
    wide = T.moving_average(r, "device_id", "reading_ts", "v", span, "avg", bucket_us=T.DAY_US)
    narrow = T.moving_average(r, "device_id", "reading_ts", "v", span, "avg", bucket_us=2 * 3_600_000_000)
    rnd = lambda df: df.withColumn("avg", F.round("avg", 9))
    assert _sorted(rnd(wide)) == _sorted(rnd(narrow))


def test_series_lag_and_ordinal_bucket_width(spark, sf):
    s = load(spark, sf, "collection_stats").dropDuplicates(["ns", "sample_ts"]).select(
        "host", "ns", "sample_ts", F.col("opcounters.insert").alias("insert"))
    a = T.series_lag(s, ["host", "ns"], "sample_ts", ["insert"], bucket_us=T.DAY_US)
    b = T.series_lag(s, ["host", "ns"], "sample_ts", ["insert"], bucket_us=3_600_000_000)
    assert _sorted(a) == _sorted(b)
    us = F.unix_micros("sample_ts")
    c = O.ordinal(s, ["ns"], "sample_ts", "n", F.floor(us / F.lit(T.DAY_US)))
    d = O.ordinal(s, ["ns"], "sample_ts", "n", F.floor(us / F.lit(600_000_000)))
    assert _sorted(c) == _sorted(d)
    e = O.last_before(s, ["ns"], "sample_ts", F.when(F.col("insert") % 3 == 0, F.col("insert")), "prev3",
                      F.floor(us / F.lit(T.DAY_US)))
    f = O.last_before(s, ["ns"], "sample_ts", F.when(F.col("insert") % 3 == 0, F.col("insert")), "prev3",
                      F.floor(us / F.lit(600_000_000)))
    assert _sorted(e) == _sorted(f)


def test_jobs_do_not_depend_on_shuffle_partitions(spark, odd):
    from docflow.plans import cdc_jobs, telemetry_jobs

    jobs = [telemetry_jobs.device_recent_readings, telemetry_jobs.device_current_state, cdc_jobs.change_audit_log,
            cdc_jobs.claim_timeline]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = [_sorted(j(spark, odd)) for j in jobs]
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = [_sorted(j(spark, odd)) for j in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_change_lookbacks_bucket_width(spark, odd):
    from docflow.operators import cdc as C
    from docflow.plans.cdc_jobs import claim_versions

    ev = C.events(load(spark, odd, "change_feed"))
    assert _sorted(C.audit_log(ev)) == _sorted(C.audit_log(ev, seq_bucket=7))
    v = claim_versions(spark, odd)
    a = C.field_changes(v, "claim_id", "sequence", ["claimStatus", "claimStatusText"])
    b = C.field_changes(v, "claim_id", "sequence", ["claimStatus", "claimStatusText"], seq_bucket=5)
    assert _sorted(a) == _sorted(b)
