"""Shared pieces of the named jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.session import ensure_utc, work_dir
from docflow.sources.tables import table


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return table(spark, folder, name)


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Folder for the tables a job writes: ``out_dir`` or a new run folder in the work folder."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def ts(text: str):
    """A UTC timestamp literal Column from ISO text."""
    return F.lit(text.replace("T", " ").replace("Z", "")).cast("timestamp")


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry with the device key lifted out of ``metadata``."""
    t = load(spark, folder, "telemetry")
    return t.select("reading_id", F.col("metadata.device_id").alias("device_id"),
                    F.col("metadata.asset_id").alias("asset_id"), F.col("metadata.tenant").alias("tenant"),
                    "reading_ts", "server_ts", "arrival_ts", "measures")
