"""Per-measure device state and hourly buckets maintained as readings stream in.

Each micro-batch adds what it changes to a table; readers fold that to the newest values or to
whole buckets.  A late reading only wins when it is newer, and replays change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docflow.functions.json import json_field_double
from docflow.operators.telemetry import bucket_series, latest_by, measure_candidates
from docflow.sources import sinks

ORDER = ("reading_ts", "arrival_ts", "reading_id")


def flat_readings(telemetry: DataFrame) -> DataFrame:
    return telemetry.select("reading_id", F.col("metadata.device_id").alias("device_id"), "reading_ts", "arrival_ts",
                            "measures")


def state_updates(readings: DataFrame) -> DataFrame:
    """(device, measure) -> newest non-null value, by (reading time, arrival, id)."""
    cand = measure_candidates(readings.filter(F.col("device_id").isNotNull()), "device_id", "measures", ORDER)
    return latest_by(cand.select("device_id", "measure", "value", F.col("reading_ts").alias("ts"),
                                 F.struct(*ORDER, "entry_pos").alias("place")), ["device_id", "measure"], ["place"])


def read_state(spark, table_path: str) -> DataFrame | None:
    """The per-measure state that a ``track_state`` stream keeps."""
    updates = sinks.read_batches(spark, table_path)
    return None if updates is None else latest_by(updates, ["device_id", "measure"], ["place"]).drop("place")


def with_updated_at(state: DataFrame) -> DataFrame:
    return state.withColumn("updated_at", F.max("ts").over(Window.partitionBy("device_id")))


def track_state(readings: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None, tasks: int | None = None):
    """Start the stream that keeps each device's newest value of each measure, and writes those that change to ``table_path``.

    The state itself is the stream's own, in its checkpoint, with one row for each device and measure. There is no
    watermark: a late reading still counts for the measures that have no newer one.

    Spark sorts the values of all measures that a task reads. ``tasks`` deals the readings of a large batch by device over so many.
    """
    if tasks:
        readings = readings.repartition(tasks, "device_id")
    return (state_updates(readings).writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: sinks.write_batch(batch, table_path, batch_id))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def bucket_points(readings: DataFrame, measure: str = "battery_voltage") -> DataFrame:
    """The readings that have a numeric value of ``measure``, with that value."""
    return (readings.filter(F.col("device_id").isNotNull() & F.col("reading_ts").isNotNull())
            .select("device_id", *ORDER, json_field_double(F.col("measures"), measure).alias("v")).filter(F.col("v").isNotNull()))


def read_buckets(spark, table_path: str) -> DataFrame | None:
    """Hourly buckets of an ``append_buckets`` stream: ordered points, extremes and last value. A reading id counts once."""
    points = sinks.read_batches(spark, table_path)
    return None if points is None else bucket_series(points, "device_id", "reading_ts", "v", "hour", ORDER)


def append_buckets(readings: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None):
    """Start the stream that adds the points of each batch to the hourly buckets in ``table_path``, however late they are."""
    return (bucket_points(readings).writeStream.foreachBatch(lambda batch, batch_id: sinks.write_batch(batch, table_path, batch_id))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "10 seconds"})).start())
