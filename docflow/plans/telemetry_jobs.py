"""Device telemetry jobs: newest readings, state, buckets, profiles and clock repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.functions.json import json_entries, json_field_double, json_field_int
from docflow.operators.aggregate import profile_fields, sample_values
from docflow.operators import telemetry as T
from docflow.operators.query import page_from, time_slice, top_k
from docflow.plans.common import load, readings, run_dir, ts
from docflow.sources import sinks

ORDER = ("reading_ts", "arrival_ts", "reading_id")


def device_recent_readings(spark: SparkSession, folder: str, start: str = "2024-05-20T00:00:00Z",
                           end: str = "2024-06-10T00:00:00Z", n: int = 100, devices=None) -> DataFrame:
    """Per device, the newest n readings in ``(start, end]`` after dropping resent readings.

    Among rows sharing (device, reading time) the latest arrival wins, then the greatest
    reading id.  ``devices`` is a list or DataFrame of device ids; default all devices.
    """
    r = readings(spark, folder).select("device_id", "reading_ts", "reading_id", "arrival_ts", "server_ts", "measures")
    out = T.recent_readings(r, ts(start), ts(end), n=n, devices=devices)
    return out.select("device_id", F.col("rank").cast("int").alias("rank"), "reading_ts", "reading_id",
                      "arrival_ts", "server_ts", "measures")


def device_readings_in_range(spark: SparkSession, folder: str, start: str = "2024-05-20T00:00:00Z",
                             end: str = "2024-06-10T00:00:00Z", devices=None) -> DataFrame:
    """Every reading of the chosen devices in ``(start, end]``, newest first per device, no dedup."""
    r = readings(spark, folder)
    out = T.recent_readings(r, ts(start), ts(end), devices=devices, dedup=False)
    return out.select("device_id", "reading_ts", "reading_id", "arrival_ts", "measures")


def device_latest_as_of(spark: SparkSession, folder: str, since: str = "2024-06-01T00:00:00Z",
                        as_of: str = "2024-06-10T00:00:00Z") -> DataFrame:
    """Newest reading per device with ``since < reading_ts <= as_of``."""
    r = readings(spark, folder).select("device_id", *ORDER, "measures")
    out = T.latest_as_of(r, "device_id", "reading_ts", ts(since), ts(as_of), ORDER)
    return out.select("device_id", "reading_ts", "reading_id", "arrival_ts", "measures")


def telemetry_interval_counts(spark: SparkSession, folder: str, origin: str = "2024-05-01T00:00:00Z",
                              hours: int = 6, slices: int = 176) -> DataFrame:
    """Readings per consecutive ``(start, end]`` slice of device time; empty slices count 0."""
    r = load(spark, folder, "telemetry").select("reading_ts")
    return T.counts_by_interval(r, "reading_ts", ts(origin), hours * 3_600_000_000, slices)


def telemetry_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each (device, device time) seen more than once, with row count and the reading ids."""
    r = readings(spark, folder).filter(F.col("device_id").isNotNull() & F.col("reading_ts").isNotNull())
    return (r.groupBy("device_id", "reading_ts")
            .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_set("reading_id")).alias("reading_ids"))
            .filter(F.col("copies") > 1))


def measure_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per dynamic measure key: JSON types seen, readings carrying it, share of readings, current value."""
    t = load(spark, folder, "telemetry").select(*ORDER, "measures")
    return profile_fields(t, "measures", list(ORDER))


def measure_value_samples(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per dynamic measure key: its number of distinct non-null values, and ``k`` of them as JSON literals."""
    entries = load(spark, folder, "telemetry").select(F.explode(json_entries(F.col("measures"))).alias("e")).where("e.type <> 'null'")
    return sample_values(entries.select(F.col("e.key").alias("measure"), F.col("e.literal").alias("value")), ["measure"], "value", k)


def device_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of device types over all readings, largest first; unknown type is one group."""
    t = load(spark, folder, "telemetry").select(json_field_int(F.col("measures"), "device_type_id").alias("device_type_id"))
    return (t.groupBy("device_type_id").agg(F.count(F.lit(1)).alias("readings"))
            .orderBy(F.col("readings").desc(), F.col("device_type_id").asc_nulls_first()))


def telemetry_last_day(spark: SparkSession, folder: str, as_of: str = "2024-06-13T00:00:00Z") -> DataFrame:
    """Readings whose device time is within the 24 hours before ``as_of`` (no upper bound)."""
    r = readings(spark, folder)
    return (r.filter(F.col("reading_ts") > ts(as_of) - F.expr("INTERVAL 24 HOURS"))
            .select("reading_id", "device_id", "reading_ts", "arrival_ts"))


def device_keyset_page(spark: SparkSession, folder: str, start: str = "35000", size: int = 100) -> DataFrame:
    """Next page of distinct device ids at or after ``start``."""
    r = readings(spark, folder).select("device_id")
    return page_from(r, "device_id", start, size, pos="pos").select("device_id", F.col("pos").cast("int"))


def telemetry_newest_readings(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k newest readings by device time across all devices."""
    r = readings(spark, folder).filter(F.col("reading_ts").isNotNull())
    out = top_k(r.select("reading_id", "device_id", "reading_ts"),
                [F.col("reading_ts").desc(), F.col("reading_id").desc()], k, pos="pos")
    return out.select(F.col("pos").cast("int"), "reading_id", "device_id", "reading_ts")


def asset_readings_lookup(spark: SparkSession, folder: str, cutoff: str = "2024-06-12T00:00:00Z") -> DataFrame:
    """Each asset with its device's readings after the cut-off as a time-ordered array (``[]`` if none)."""
    r = (readings(spark, folder).filter((F.col("reading_ts") > ts(cutoff)) & F.col("device_id").isNotNull())
         .select("device_id", "reading_ts", "reading_id", "measures"))
    per_device = (r.groupBy("device_id")
                  .agg(F.array_sort(F.collect_set(F.struct("reading_ts", "reading_id", "measures"))).alias("__r"))
                  .select("device_id", F.transform("__r", lambda x: F.struct(
                      x["reading_id"].alias("reading_id"), x["reading_ts"].alias("reading_ts"),
                      x["measures"].alias("measures"))).alias("readings")))
    assets = load(spark, folder, "assets").select("asset_id", "device_id")
    empty = F.array().cast("array<struct<reading_id:string,reading_ts:timestamp,measures:string>>")
    return (assets.join(per_device, "device_id", "left")
            .select("asset_id", "device_id", F.coalesce("readings", empty).alias("readings")))


def device_catalog(spark: SparkSession, folder: str, start: str = "2024-05-01T00:00:00Z",
                   end: str = "2024-06-14T00:00:00Z") -> DataFrame:
    """One row per device from its first reading in ``(start, end]``: asset, tenant and device type."""
    r = time_slice(readings(spark, folder), "reading_ts", ts(start), ts(end)).filter(F.col("device_id").isNotNull())
    first = T.latest_by(r.select("device_id", "asset_id", "tenant", "measures", *ORDER), ["device_id"],
                        list(ORDER), ["asset_id", "tenant", "measures"], smallest=True)
    return first.select("device_id", "asset_id", "tenant",
                        json_field_int(F.col("measures"), "device_type_id").alias("device_type_id"))


def device_catalog_build(spark: SparkSession, folder: str, out_dir: str | None = None, **params) -> DataFrame:
    """Build the device catalog and write it as table ``devices``, replacing the previous copy in one step."""
    cat = device_catalog(spark, folder, **params)
    snap = sinks.write_snapshot(cat.orderBy("device_id"), f"{run_dir(spark, 'device_catalog', out_dir)}/devices")
    return spark.read.parquet(snap).orderBy("device_id")


def telemetry_timestamp_repair(spark: SparkSession, folder: str, floor: str = "2024-04-27T05:40:33Z",
                               max_skew_s: int = 10_000, out_dir: str | None = None,
                               write: bool = True) -> DataFrame:
    """Delete readings before the floor or with too much skew; fill bad server times from device time.

    With ``write`` the repaired table is written as a new snapshot and a one-row report of
    deleted rows and repaired server times goes beside it.
    """
    r = readings(spark, folder)
    out = T.repair_timestamps(r, "reading_ts", "server_ts", ts(floor), max_skew_s).select(
        "reading_id", "device_id", "reading_ts", "server_ts", "arrival_ts", "measures", "est_timestamp")
    if not write:
        return out
    base = run_dir(spark, "timestamp_repair", out_dir)
    snap = sinks.write_snapshot(out, f"{base}/telemetry_repaired")
    repaired = spark.read.parquet(snap)
    input_rows = r.count()
    report = (repaired.agg(F.count(F.lit(1)).alias("kept_rows"),
                           F.count(F.when(F.col("est_timestamp") == "yes", 1)).alias("repaired_server_ts"))
              .withColumn("input_rows", F.lit(input_rows))
              .withColumn("deleted_rows", F.col("input_rows") - F.col("kept_rows")))
    sinks.write_snapshot(report, f"{base}/repair_report")
    return repaired


def device_current_state(spark: SparkSession, folder: str, since: str | None = "2024-06-01T00:00:00Z") -> DataFrame:
    """Per (device, measure), the last non-null value as a JSON literal, its time, and the device's latest time."""
    r = readings(spark, folder).select("device_id", *ORDER, "measures")
    return T.current_state(r, since=ts(since) if since else None).select(
        "device_id", "measure", "value", "ts", "updated_at")


def device_state_as_of(spark: SparkSession, folder: str, as_of: str = "2024-06-10T00:00:00Z") -> DataFrame:
    """Per (device, measure), the newest non-null value with device time at or before ``as_of``.

    The state a device had at a past moment, to compare stored state with history.
    """
    r = readings(spark, folder).select("device_id", *ORDER, "measures").filter(F.col("reading_ts") <= ts(as_of))
    return T.current_state(r).select("device_id", "measure", "value", "ts", "updated_at")


def asset_state_merge(spark: SparkSession, folder: str, since: str = "2024-06-01T00:00:00Z",
                      out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Overlay each asset's stored state with its device's newer state; one row per (asset, measure).

    With ``write`` the assets table is written back with merged state, other columns unchanged.
    """
    assets = load(spark, folder, "assets")
    updates = T.state_map(device_current_state(spark, folder, since))
    merged = T.merge_state(assets, updates)
    if write:
        snap = sinks.write_snapshot(merged, f"{run_dir(spark, 'asset_state', out_dir)}/assets")
        merged = spark.read.parquet(snap)
    return (merged.select("asset_id", F.explode("current_state").alias("measure", "s"), "updated_at")
            .select("asset_id", "measure", F.col("s.value").alias("value"), F.col("s.ts").alias("ts"), "updated_at"))


def telemetry_moving_average(spark: SparkSession, folder: str, after: str = "2024-06-10T00:00:00Z",
                             device_type: int = 645, minutes: int = 99) -> DataFrame:
    """Per reading of the chosen device type, the mean freezer air temperature over the trailing window."""
    r = (readings(spark, folder)
         .filter((F.col("reading_ts") > ts(after)) & F.col("device_id").isNotNull())
         .filter(json_field_double(F.col("measures"), "device_type_id") == device_type)
         .select("reading_id", "device_id", "reading_ts",
                 json_field_double(F.col("measures"), "freezer_air_temperature").alias("temp")))
    return T.moving_average(r, "device_id", "reading_ts", "temp", minutes * 60_000_000, "avg_temp")


def telemetry_hour_buckets(spark: SparkSession, folder: str, measure: str = "battery_voltage") -> DataFrame:
    """Hourly buckets of a numeric measure per device: points, count, extremes and last value."""
    r = (readings(spark, folder)
         .filter(F.col("device_id").isNotNull() & F.col("reading_ts").isNotNull())
         .withColumn("v", json_field_double(F.col("measures"), measure))
         .filter(F.col("v").isNotNull())
         .select("device_id", *ORDER, "v"))
    return T.bucket_series(r, "device_id", "reading_ts", "v", "hour", ORDER)


def telemetry_clustered_write(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write telemetry partitioned by UTC reading date and sorted by device and time; read it back."""
    r = load(spark, folder, "telemetry").withColumn("device_id", F.col("metadata.device_id"))
    path = f"{run_dir(spark, 'telemetry_clustered', out_dir)}/telemetry"
    sinks.write_clustered(r, path, "reading_ts", ["device_id"])
    back = spark.read.parquet(path)
    return back.select("reading_id", "device_id", "reading_ts", "reading_date", "arrival_ts", "measures")


def telemetry_trends(spark: SparkSession, folder: str, floor: str = "2024-04-27T05:40:33Z",
                     max_skew_s: int = 10_000) -> DataFrame:
    """Daily trend of every numeric measure by asset model and by region (whole degrees), from repaired readings."""
    r = T.repair_timestamps(readings(spark, folder), "reading_ts", "server_ts", ts(floor), max_skew_s)
    r = T.latest_by(r.filter(F.col("device_id").isNotNull()), ["device_id", "reading_ts"], ["arrival_ts", "reading_id"],
                    ["asset_id", "measures"])
    xy = F.col("location.coordinates")
    degree = [F.floor(F.get(xy, i)).cast("string") for i in (0, 1)]
    group = F.explode(F.array(F.struct(F.lit("model").alias("grouping"), F.col("model").alias("group_name")),
                              F.struct(F.lit("region").alias("grouping"),
                                       F.concat(degree[0], F.lit(","), degree[1]).alias("group_name")))).alias("g")
    groups = (load(spark, folder, "assets").select("asset_id", group).select("asset_id", "g.*")
              .filter(F.col("group_name").isNotNull()))
    return T.measure_trends(r, groups, "asset_id", skip=("device_type_id", "alarm_code"))


def asset_health_report(spark: SparkSession, folder: str, as_of: str = "2024-06-13T00:00:00Z") -> DataFrame:
    """Every asset with the time its device last reported, whether it is active, and its alarms of the last 24 hours."""
    health = T.device_health(readings(spark, folder), ts(as_of))
    return (load(spark, folder, "assets").select("asset_id", "customer_id", "device_id")
            .join(health, "device_id", "left")
            .select("asset_id", "customer_id", "last_seen",
                    F.coalesce(F.col("last_seen") > ts(as_of) - F.expr("INTERVAL 24 HOURS"), F.lit(False)).alias("active"),
                    F.coalesce("alarms", F.array().cast("array<string>")).alias("alarms")))


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the jobs return.

DEVICE_RECENT_READINGS_SQL = """
WITH r AS (
  SELECT metadata.device_id AS device_id, reading_ts, reading_id, arrival_ts, server_ts, measures
  FROM telemetry
  WHERE metadata.device_id IS NOT NULL
    AND reading_ts > TIMESTAMPTZ '2024-05-20 00:00:00+00' AND reading_ts <= TIMESTAMPTZ '2024-06-10 00:00:00+00'
), d AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, reading_ts ORDER BY arrival_ts DESC, reading_id DESC) AS k
  FROM r
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY reading_ts DESC) AS rank FROM d WHERE k = 1
)
SELECT device_id, CAST(rank AS INTEGER) AS rank, reading_ts, reading_id, arrival_ts, server_ts, measures
FROM ranked WHERE rank <= 100
"""

DEVICE_READINGS_IN_RANGE_SQL = """
SELECT metadata.device_id AS device_id, reading_ts, reading_id, arrival_ts, measures
FROM telemetry
WHERE metadata.device_id IS NOT NULL
  AND reading_ts > TIMESTAMPTZ '2024-05-20 00:00:00+00' AND reading_ts <= TIMESTAMPTZ '2024-06-10 00:00:00+00'
"""

DEVICE_LATEST_AS_OF_SQL = """
SELECT device_id, reading_ts, reading_id, arrival_ts, measures FROM (
  SELECT metadata.device_id AS device_id, reading_ts, reading_id, arrival_ts, measures,
         row_number() OVER (PARTITION BY metadata.device_id ORDER BY reading_ts DESC, arrival_ts DESC, reading_id DESC) AS k
  FROM telemetry
  WHERE metadata.device_id IS NOT NULL
    AND reading_ts > TIMESTAMPTZ '2024-06-01 00:00:00+00' AND reading_ts <= TIMESTAMPTZ '2024-06-10 00:00:00+00'
) WHERE k = 1
"""

TELEMETRY_INTERVAL_COUNTS_SQL = """
WITH s AS (
  SELECT TIMESTAMPTZ '2024-05-01 00:00:00+00' + INTERVAL 6 HOUR * i AS slice_start,
         TIMESTAMPTZ '2024-05-01 00:00:00+00' + INTERVAL 6 HOUR * (i + 1) AS slice_end
  FROM range(176) t(i)
)
SELECT s.slice_start, s.slice_end, count(t.reading_ts) AS readings
FROM s LEFT JOIN telemetry t ON t.reading_ts > s.slice_start AND t.reading_ts <= s.slice_end
GROUP BY s.slice_start, s.slice_end
"""

TELEMETRY_DUPLICATE_REPORT_SQL = """
SELECT metadata.device_id AS device_id, reading_ts, count(*) AS copies, list_sort(list(DISTINCT reading_id)) AS reading_ids
FROM telemetry
WHERE metadata.device_id IS NOT NULL AND reading_ts IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
"""

TELEMETRY_LAST_DAY_SQL = """
SELECT reading_id, metadata.device_id AS device_id, reading_ts, arrival_ts
FROM telemetry WHERE reading_ts > TIMESTAMPTZ '2024-06-12 00:00:00+00'
"""

DEVICE_KEYSET_PAGE_SQL = """
SELECT device_id, CAST(row_number() OVER (ORDER BY device_id) AS INTEGER) AS pos FROM (
  SELECT DISTINCT metadata.device_id AS device_id FROM telemetry
  WHERE metadata.device_id IS NOT NULL AND metadata.device_id >= '35000'
) ORDER BY device_id LIMIT 100
"""

TELEMETRY_NEWEST_READINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY reading_ts DESC, reading_id DESC) AS INTEGER) AS pos,
       reading_id, metadata.device_id AS device_id, reading_ts
FROM telemetry WHERE reading_ts IS NOT NULL
ORDER BY reading_ts DESC, reading_id DESC LIMIT 20
"""

TELEMETRY_TIMESTAMP_REPAIR_SQL = """
WITH f AS (SELECT TIMESTAMPTZ '2024-04-27 05:40:33+00' AS fl)
SELECT reading_id, metadata.device_id AS device_id, reading_ts,
       CASE WHEN server_ts < fl THEN reading_ts ELSE server_ts END AS server_ts,
       arrival_ts, measures,
       CASE WHEN server_ts < fl THEN 'yes' END AS est_timestamp
FROM telemetry, f
WHERE reading_ts IS NOT NULL AND reading_ts >= fl
  AND NOT coalesce(server_ts >= fl
       AND epoch(date_trunc('second', server_ts)) - epoch(date_trunc('second', reading_ts)) > 10000, false)
"""

DEVICE_TYPE_COUNTS_SQL = """
WITH t AS (
  SELECT CASE WHEN json_valid(measures) AND json_type(measures, '$.device_type_id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(measures, '$.device_type_id') AS INTEGER) END AS device_type_id
  FROM telemetry
)
SELECT device_type_id, count(*) AS readings FROM t GROUP BY device_type_id
"""

DEVICE_CATALOG_BUILD_SQL = """
WITH r AS (
  SELECT metadata.device_id AS device_id, metadata.asset_id AS asset_id, metadata.tenant AS tenant, measures,
         row_number() OVER (PARTITION BY metadata.device_id ORDER BY reading_ts, arrival_ts, reading_id) AS k
  FROM telemetry
  WHERE metadata.device_id IS NOT NULL
    AND reading_ts > TIMESTAMPTZ '2024-05-01 00:00:00+00' AND reading_ts <= TIMESTAMPTZ '2024-06-14 00:00:00+00'
)
SELECT device_id, asset_id, tenant,
       CASE WHEN json_valid(measures) AND json_type(measures, '$.device_type_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(measures, '$.device_type_id') AS INTEGER) END AS device_type_id
FROM r WHERE k = 1
"""

TELEMETRY_HOUR_BUCKETS_SQL = """
WITH p AS (
  SELECT DISTINCT reading_id, metadata.device_id AS device_id, reading_ts, arrival_ts,
         CAST(json_extract(measures, '$.battery_voltage') AS DOUBLE) AS v
  FROM telemetry
  WHERE metadata.device_id IS NOT NULL AND reading_ts IS NOT NULL AND json_valid(measures)
    AND json_type(measures, '$.battery_voltage') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
), b AS (
  SELECT device_id, date_trunc('hour', reading_ts) AS bucket_start,
         list(struct_pack(t := reading_ts, v := v) ORDER BY reading_ts, arrival_ts, reading_id) AS pts
  FROM p GROUP BY 1, 2
), c AS (
  SELECT *, list_transform(pts, lambda x: x.v) AS vals FROM b
)
SELECT device_id, bucket_start, vals AS points, CAST(len(vals) AS INTEGER) AS point_count,
       CAST(list_position(vals, list_min(vals)) - 1 AS INTEGER) AS point_min,
       CAST(list_position(vals, list_max(vals)) - 1 AS INTEGER) AS point_max,
       list_min(vals) AS min_value, pts[list_position(vals, list_min(vals))].t AS min_ts,
       list_max(vals) AS max_value, pts[list_position(vals, list_max(vals))].t AS max_ts,
       vals[-1] AS last_value, pts[-1].t AS last_ts
FROM c
"""
