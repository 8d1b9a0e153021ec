"""Streaming jobs run to completion over a table (``availableNow``), returning the final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docflow.plans.cdc_jobs import EXCLUDED
from docflow.plans.comm_jobs import comm_message_publish, comm_schema
from docflow.plans.common import load, run_dir
from docflow.streaming import state as St
from docflow.streaming.assembly import assemble_stream, read_claims
from docflow.streaming.files import ingest_messages, message_files, read_messages
from docflow.streaming.replication import read_audit, read_state, replicate
from docflow.streaming.sources import table_stream

#: Readings that one task takes, roughly.
TASK_READINGS = 100_000


def _table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _replicated(spark: SparkSession, folder: str, out_dir: str | None) -> str:
    load(spark, folder, "change_feed")
    base = run_dir(spark, "change_replication", out_dir)
    replicate(table_stream(spark, _table_path(folder, "change_feed")), f"{base}/targets", f"{base}/checkpoint", EXCLUDED,
              {"availableNow": True}).awaitTermination()
    return f"{base}/targets"


def change_replication_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The change feed replicated into one table for each namespace; the rows of all of them.

    A later run with the same ``out_dir`` resumes after the changes that it has applied.
    """
    rows = read_state(spark, _replicated(spark, folder, out_dir))
    columns = "ns string, doc_id string, document string, last_sequence long"
    return spark.createDataFrame([], columns) if rows is None else rows.select("ns", "doc_id", "document", "last_sequence")


def change_audit_log_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The log table that replication writes with its changes; a delete logs the removed document or its key."""
    log = read_audit(spark, _replicated(spark, folder, out_dir))
    columns = "sequence long, op string, ns string, coll string, document string"
    return spark.createDataFrame([], columns) if log is None else log.select("sequence", "op", "ns", "coll", "document")


def claim_assembly_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Nested claims kept up to date from the stream of relational change rows, honouring deletes."""
    load(spark, folder, "change_feed")
    base = run_dir(spark, "claim_assembly", out_dir)
    assemble_stream(table_stream(spark, _table_path(folder, "change_feed")), f"{base}/tables", f"{base}/checkpoint",
                    {"availableNow": True}).awaitTermination()
    claims = read_claims(spark, f"{base}/tables")
    columns = ("claim_id string, patient_id string, claimStatus string, serviceFromDate timestamp, modified_at timestamp, "
               "lines array<struct<claim_claimline_id: string, procedureCode: string, paidAmount: double>>")
    return spark.createDataFrame([], columns) if claims is None else claims


def message_ingest_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Communications published as messages, then taken from the stream, re-keyed and upserted; the stored rows."""
    base = run_dir(spark, "message_ingest", out_dir)
    comm_message_publish(spark, folder, f"{base}/published")
    ingest_messages(message_files(spark, f"{base}/published/messages"), comm_schema(spark, folder), f"{base}/store",
                    f"{base}/checkpoint", {"availableNow": True}).awaitTermination()
    store = read_messages(spark, f"{base}/store")
    columns = "taxonomy_id string, old_id string, constituent_identifier string, campaign_name string, messages long"
    return spark.createDataFrame([], columns) if store is None else store.select(
        "taxonomy_id", "old_id", "constituent_identifier", "campaign_name", "messages")


def device_state_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per-measure device state kept up to date from the telemetry stream; the final state table."""
    tasks = spark.sparkContext.defaultParallelism + load(spark, folder, "telemetry").count() // TASK_READINGS
    base = run_dir(spark, "device_state_stream", out_dir)
    readings = St.flat_readings(table_stream(spark, _table_path(folder, "telemetry")))
    q = St.track_state(readings, f"{base}/state", f"{base}/checkpoint", {"availableNow": True}, tasks)
    q.awaitTermination()
    state = St.read_state(spark, f"{base}/state")
    return St.with_updated_at(state).select("device_id", "measure", "value", "ts", "updated_at")


def telemetry_bucket_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Hourly battery-voltage buckets maintained from the telemetry stream; the final bucket table."""
    load(spark, folder, "telemetry")
    base = run_dir(spark, "bucket_stream", out_dir)
    readings = St.flat_readings(table_stream(spark, _table_path(folder, "telemetry")))
    q = St.append_buckets(readings, f"{base}/buckets", f"{base}/checkpoint", trigger={"availableNow": True})
    q.awaitTermination()
    return St.read_buckets(spark, f"{base}/buckets")
