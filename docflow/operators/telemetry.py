"""Telemetry: deduplication, newest-n, current state, buckets and clock repair.

Readings are skewed (one device may hold a large share of all rows), so nothing here
partitions a whole table by device alone:

* "latest per key" is a hash aggregate (``max_by`` over a struct ordering) with map-side
  partial aggregation, not a window;
* newest-n per device is ``dense_rank``/``row_number`` with a filter, which Spark plans as
  a partial ``WindowGroupLimit`` before the shuffle, so each map task sends at most n rows
  per device;
* time-ordered windows (moving averages, lags) are partitioned by (device, time bucket),
  with the few rows a bucket needs from its predecessor copied in as context.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docflow.functions.json import json_entries, json_numbers
from docflow.operators.query import time_slice

DAY_US = 86_400_000_000


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str] | None = None,
              smallest: bool = False) -> DataFrame:
    """One row per key: the row with the greatest (or smallest) ``order`` tuple.

    ``max_by`` over a struct ordering runs as partial then final hash aggregation, so a hot
    key is combined map-side instead of landing whole in one task.
    """
    cols = [c for c in (cols or df.columns) if c not in keys]
    pick = F.min_by if smallest else F.max_by
    row = F.struct(*[F.col(c) for c in cols])
    ordering = F.struct(*[F.col(c) for c in order])
    return (df.groupBy(*keys).agg(pick(row, ordering).alias("__row"))
            .select(*keys, *[F.col("__row")[c].alias(c) for c in cols]))


def dedup_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the latest arrival for each key, e.g. (device, reading time)."""
    return latest_by(df, keys, order)


def top_n_per_key(df: DataFrame, key: str | Sequence[str], order_by: Sequence[Column], n: int,
                  rank_col: str = "rank") -> DataFrame:
    """The first n rows per key under ``order_by`` (give it a unique last key)."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def recent_readings(readings: DataFrame, start, end, n: int = 100, devices: DataFrame | Sequence[str] | None = None,
                    key: str = "device_id", time: str = "reading_ts", arrival: str = "arrival_ts",
                    tiebreak: str = "reading_id", dedup: bool = True, rank_col: str = "rank") -> DataFrame:
    """Select devices and a ``(start, end]`` time range, drop resent readings, newest n per device.

    The plan keeps only rows within each device's n newest distinct times (a ``dense_rank``
    limit that Spark applies partially before the shuffle), then removes resends inside the
    same partitioning, then ranks.  One shuffle, bounded per device.
    """
    df = time_slice(readings, time, start, end).filter(F.col(key).isNotNull() & F.col(time).isNotNull())
    if devices is not None:
        if isinstance(devices, DataFrame):
            df = df.join(devices.select(key), on=key, how="left_semi")
        else:
            df = df.filter(F.col(key).isin(list(devices)))
    if not dedup:
        return df.orderBy(F.col(key).asc(), F.col(time).desc())
    w_time = Window.partitionBy(key).orderBy(F.col(time).desc())
    near = df.withColumn("__dr", F.dense_rank().over(w_time)).filter(F.col("__dr") <= n).drop("__dr")
    kept = dedup_latest(near, [key, time], [arrival, tiebreak])
    return top_n_per_key(kept, key, [F.col(time).desc()], n, rank_col)


def latest_as_of(readings: DataFrame, key: str, time: str, since, as_of,
                 order: Sequence[str] = ("reading_ts", "arrival_ts", "reading_id")) -> DataFrame:
    """Newest reading per device with ``since < time <= as_of``."""
    df = time_slice(readings, time, since, as_of).filter(F.col(key).isNotNull())
    return latest_by(df, [key], list(order))


def counts_by_interval(df: DataFrame, time: str, origin, width_us: int, slices: int,
                       start_col: str = "slice_start", end_col: str = "slice_end",
                       count_col: str = "readings") -> DataFrame:
    """Count rows in consecutive ``(start, end]`` slices; every slice appears, empty ones with 0.

    Rows are counted per slice index with a hash aggregate; the slice list is generated
    from the parameters (``slices`` rows) and joined on the index.
    """
    origin_us = F.unix_micros(F.lit(origin).cast("timestamp"))
    t = F.unix_micros(F.col(time))
    idx = F.floor((t - origin_us - F.lit(1)) / F.lit(width_us)).cast("long")
    counted = (df.select(idx.alias("__i")).filter(F.col("__i").between(0, slices - 1))
               .groupBy("__i").agg(F.count(F.lit(1)).alias(count_col)))
    spark = df.sparkSession
    grid = spark.range(slices).withColumnRenamed("id", "__i")
    return (grid.join(F.broadcast(counted) if slices <= 100_000 else counted, "__i", "left")
            .select(F.timestamp_micros(origin_us + F.col("__i") * width_us).alias(start_col),
                    F.timestamp_micros(origin_us + (F.col("__i") + 1) * width_us).alias(end_col),
                    F.coalesce(F.col(count_col), F.lit(0)).cast("long").alias(count_col)))


def moving_average(df: DataFrame, key: str, time: str, value: str, span_us: int, out: str,
                   bucket_us: int = DAY_US) -> DataFrame:
    """Mean of ``value`` over ``[time - span, time]`` per key, both ends inclusive.

    Exact and skew-safe: windows are partitioned by (key, time bucket); rows within
    ``span`` of a bucket's start are copied into that bucket as context and not emitted.
    """
    if span_us >= bucket_us:
        raise ValueError("bucket must be wider than the span")
    t = F.unix_micros(F.col(time))
    b = F.floor(t / F.lit(bucket_us)).cast("long")
    base = df.withColumn("__t", t).withColumn("__b", b).withColumn("__ctx", F.lit(False))
    ctx = (base.filter(F.col("__t") >= (F.col("__b") + 1) * bucket_us - span_us)
           .withColumn("__b", F.col("__b") + 1).withColumn("__ctx", F.lit(True)))
    w = Window.partitionBy(key, "__b").orderBy("__t").rangeBetween(-span_us, 0)
    return (base.unionByName(ctx)
            .withColumn(out, F.avg(value).over(w))
            .filter(~F.col("__ctx")).drop("__t", "__b", "__ctx"))


def series_lag(df: DataFrame, keys: Sequence[str], time: str, cols: Sequence[str],
               bucket_us: int = DAY_US, prefix: str = "prev_") -> DataFrame:
    """Add the previous row's ``cols`` per series (``prev_<col>``), null on the first row.

    ``prev_exists`` tells a first row from a previous row whose values are null.

    Skew-safe ``lag``: rows are windowed per (series, time bucket); the first row of each
    bucket takes the last row of the series' previous non-empty bucket, found on a small
    per-bucket table.
    """
    keys = list(keys)
    b = F.floor(F.unix_micros(F.col(time)) / F.lit(bucket_us)).cast("long")
    base = df.withColumn("__b", b)
    w = Window.partitionBy(*keys, "__b").orderBy(time)
    prev = F.struct(*[F.col(c) for c in cols])
    inner = base.withColumn("__prev", F.lag(prev).over(w)).withColumn("__first", F.row_number().over(w) == 1)
    last = (base.groupBy(*keys, "__b").agg(F.max_by(prev, F.col(time)).alias("__last"))
            .withColumn("__carry", F.lag("__last").over(Window.partitionBy(*keys).orderBy("__b")))
            .select(*keys, "__b", "__carry"))
    joined = inner.join(last, [*keys, "__b"], "left")
    carried = F.when(F.col("__first"), F.col("__carry")).otherwise(F.col("__prev"))
    out = joined.withColumn("__p", carried).withColumn(prefix + "exists", F.col("__p").isNotNull())
    for c in cols:
        out = out.withColumn(prefix + c, F.col("__p")[c])
    return out.drop("__b", "__prev", "__first", "__carry", "__p")


def counter_deltas(df: DataFrame, keys: Sequence[str], time: str, cols: Sequence[str],
                   suffix: str = "_delta") -> DataFrame:
    """Cumulative counters to per-sample deltas.

    A series' first sample gets 0; a counter reset gives a negative delta, kept as is; a null
    counter, or a null previous counter, gives a null delta.
    """
    out = series_lag(df, keys, time, cols)
    for c in cols:
        out = out.withColumn(c + suffix, F.when(F.col("prev_exists"), F.col(c) - F.col("prev_" + c))
                             .otherwise(F.lit(0)).cast("long"))
    return out.drop("prev_exists", *["prev_" + c for c in cols])


def bucket_series(df: DataFrame, key: str, time: str, value: str, width: str = "hour",
                  order: Sequence[str] = ("reading_ts", "arrival_ts", "reading_id"),
                  dedup_on: str | None = "reading_id") -> DataFrame:
    """Pack points into (key, time bucket) rows: ordered points, count, extremes and last value.

    Exact copies (same ``dedup_on`` id) collapse in ``collect_set``, which also merges
    map-side; a bucket is bounded by the device's reading rate, not by table size.
    """
    point = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                     F.col(value).alias("v"), F.col(time).alias("t"))
    collect = F.collect_set if dedup_on else F.collect_list
    grouped = (df.withColumn("bucket_start", F.date_trunc(width, F.col(time)))
               .groupBy(key, "bucket_start").agg(F.array_sort(collect(point)).alias("__p")))
    vals = F.transform("__p", lambda p: p["v"])
    return (grouped
            .withColumn("points", vals)
            .withColumn("point_count", F.size("points").cast("int"))
            .withColumn("min_value", F.array_min("points"))
            .withColumn("max_value", F.array_max("points"))
            .withColumn("point_min", (F.array_position("points", F.col("min_value")) - 1).cast("int"))
            .withColumn("point_max", (F.array_position("points", F.col("max_value")) - 1).cast("int"))
            .withColumn("min_ts", F.element_at("__p", F.col("point_min") + 1)["t"])
            .withColumn("max_ts", F.element_at("__p", F.col("point_max") + 1)["t"])
            .withColumn("last_value", F.element_at("points", -1))
            .withColumn("last_ts", F.element_at("__p", -1)["t"])
            .select(key, "bucket_start", "points", "point_count", "point_min", "point_max", "min_value",
                    "min_ts", "max_value", "max_ts", "last_value", "last_ts"))


def measure_candidates(readings: DataFrame, key: str = "device_id", text: str = "measures",
                       order: Sequence[str] = ("reading_ts", "arrival_ts", "reading_id")) -> DataFrame:
    """One row per (reading, measure) with a non-null JSON value: key, measure, literal and ordering.

    ``entry_pos`` (the key's position in the object) breaks ties within one reading, so a
    repeated key resolves to its last occurrence.
    """
    return (readings.select(key, *order, F.posexplode(json_entries(F.col(text))).alias("entry_pos", "e"))
            .filter(F.col("e.type") != "null")
            .select(key, *order, "entry_pos", F.col("e.key").alias("measure"), F.col("e.literal").alias("value"),
                    F.col("e.type").alias("type")))


def current_state(readings: DataFrame, key: str = "device_id", time: str = "reading_ts", since=None,
                  text: str = "measures", order: Sequence[str] = ("reading_ts", "arrival_ts", "reading_id")) -> DataFrame:
    """Last non-null value and its time per (device, measure), plus the device's ``updated_at``.

    Decided per measure: a late reading only wins the measures it is newest for.
    """
    df = readings.filter(F.col(key).isNotNull())
    if since is not None:
        df = df.filter(F.col(time) > F.lit(since))
    cand = measure_candidates(df, key, text, order)
    best = (cand.groupBy(key, "measure")
            .agg(F.max_by(F.struct(F.col("value"), F.col(time).alias("ts")),
                          F.struct(*[F.col(c) for c in order], F.col("entry_pos"))).alias("b"))
            .select(key, "measure", F.col("b.value").alias("value"), F.col("b.ts").alias("ts")))
    return best.withColumn("updated_at", F.max("ts").over(Window.partitionBy(key)))


def state_map(state: DataFrame, key: str = "device_id") -> DataFrame:
    """Fold (key, measure, value, ts) rows into one ``map<measure, struct<value, ts>>`` per key."""
    return (state.groupBy(key)
            .agg(F.map_from_entries(F.collect_list(F.struct("measure", F.struct("value", "ts")))).alias("current_state"),
                 F.max("ts").alias("updated_at")))


def merge_state(assets: DataFrame, updates: DataFrame, asset_key: str = "device_id",
                update_key: str = "device_id") -> DataFrame:
    """Overlay an update map on the stored ``current_state`` only when strictly newer.

    ``updates`` holds ``(update_key, current_state, updated_at)``.  A null stored time is older
    than any update.  Right side wins on shared measures; other stored measures stay.
    """
    u = updates.select(F.col(update_key).alias("__k"), F.col("current_state").alias("__new"),
                       F.col("updated_at").alias("__new_at"))
    j = assets.join(u, assets[asset_key] == u["__k"], "left")
    newer = F.col("__new_at").isNotNull() & (F.col("updated_at").isNull() | (F.col("__new_at") > F.col("updated_at")))
    stored = F.coalesce(F.col("current_state"), F.create_map().cast(assets.schema["current_state"].dataType))
    merged = F.map_concat(F.map_filter(stored, lambda k, v: ~F.map_contains_key(F.col("__new"), k)), F.col("__new"))
    return (j.withColumn("current_state", F.when(newer, merged).otherwise(F.col("current_state")))
            .withColumn("updated_at", F.when(newer, F.col("__new_at")).otherwise(F.col("updated_at")))
            .drop("__k", "__new", "__new_at"))


def repair_timestamps(df: DataFrame, time: str, server_time: str, floor, max_skew_s: int,
                      flag: str = "est_timestamp") -> DataFrame:
    """Drop readings before ``floor`` or with server-minus-device skew over the limit; fill bad server times.

    A server time before the floor is replaced by the device time and flagged ``'yes'``.
    """
    fl = F.lit(floor).cast("timestamp")
    t, s = F.col(time), F.col(server_time)
    skew = F.unix_seconds(F.date_trunc("second", s)) - F.unix_seconds(F.date_trunc("second", t))
    too_skewed = (s >= fl) & (skew > max_skew_s)
    kept = df.filter(t.isNotNull() & (t >= fl)).filter(~F.coalesce(too_skewed, F.lit(False)))
    bad = F.coalesce(s < fl, F.lit(False))
    return (kept.withColumn(flag, F.when(bad, F.lit("yes")))
            .withColumn(server_time, F.when(bad, t).otherwise(s)))


def device_health(readings: DataFrame, as_of, window: str = "24 hours", code: str = "alarm_code",
                  key: str = "device_id", time: str = "reading_ts", text: str = "measures") -> DataFrame:
    """Per device: time of its last reading up to ``as_of`` and its distinct alarm codes within ``window`` before.

    Codes are numbers as written or texts; only readings inside the window are parsed.
    """
    recent = F.col(time) > F.lit(as_of) - F.expr(f"INTERVAL {window}")
    codes = F.filter(json_entries(F.col(text)), lambda e: (e["key"] == code) & e["type"].isin("number", "string"))
    texts = F.transform(codes, lambda e: F.when(e["type"] == "string", F.try_variant_get(e["value"], "$", "string"))
                        .otherwise(e["literal"]))
    seen = readings.filter(F.col(key).isNotNull() & (F.col(time) <= F.lit(as_of))).select(
        key, time, F.when(recent, texts).alias("__codes"))
    return seen.groupBy(key).agg(F.max(time).alias("last_seen"),
                                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("__codes")))).alias("alarms"))


def measure_trends(readings: DataFrame, groups: DataFrame, key: str, skip: Sequence[str] = (),
                   time: str = "reading_ts", text: str = "measures") -> DataFrame:
    """Daily count and mean of every numeric measure per group.

    ``groups`` holds ``(key, grouping, group_name)``; a key may lie in several groups.  Readings are
    summed per key and day first, so the join sees days instead of readings.
    """
    e = readings.filter(F.col(key).isNotNull()).select(
        key, F.to_date(time).alias("day"), F.explode(json_numbers(F.col(text))).alias("e"))
    daily = (e.filter(~F.col("e.key").isin(*skip)).groupBy(key, F.col("e.key").alias("measure"), "day")
             .agg(F.count(F.lit(1)).alias("__n"), F.sum("e.value").alias("__sum")))
    return (daily.join(groups, key).groupBy("grouping", "group_name", "measure", "day")
            .agg(F.sum("__n").alias("readings"), (F.sum("__sum") / F.sum("__n")).alias("average")))
