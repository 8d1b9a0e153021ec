"""File-drop and message-topic streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.functions.scalar import parse_timestamp
from docflow.operators.messages import decode_messages
from docflow.operators.telemetry import latest_by
from docflow.plans.comm_jobs import rekey_messages, upsert_messages
from docflow.sources import sinks

DROP_SCHEMA = "claim_id string, claimStatus string, claimStatusText string, updated_at string"


def watch_drops(spark: SparkSession, drop_dir: str, archive_dir: str, claims: DataFrame, table_path: str,
                checkpoint: str, trigger: dict | None = None, path_column: str | None = None):
    """Pick up dropped claim-update CSV files every 10 seconds, apply them and archive each file.

    The file source reads each new file once (tracked in the checkpoint); processed files
    are moved to ``archive_dir`` by the source.  Per claim the greatest ``updated_at`` wins,
    then the later file, then the later line; unknown claims are ignored.  A file goes by
    its own path, or by the ``path_column`` that partitions the drop folder.
    """
    schema = f"{DROP_SCHEMA}, {path_column} string" if path_column else DROP_SCHEMA
    stream = (spark.readStream.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
              .option("cleanSource", "archive").option("sourceArchiveDir", archive_dir).csv(drop_dir)
              .withColumn("path", F.col(path_column) if path_column else F.input_file_name())
              .withColumn("updated_at", parse_timestamp(F.col("updated_at"))))
    known = claims.select("claim_id")

    def apply(batch: DataFrame, batch_id: int) -> None:
        # numbered before the join, which may deal the lines out anew
        b = batch.withColumn("line_no", F.monotonically_increasing_id()).join(known, "claim_id", "left_semi")
        sinks.write_batch(b.select("claim_id", "claimStatus", "claimStatusText", "updated_at", F.col("path").alias("source_path"),
                                   "line_no"), table_path, batch_id)

    return (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def read_statuses(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The newest status of each claim that ``watch_drops`` found updates for."""
    updates = sinks.read_batches(spark, table_path)
    return None if updates is None else latest_by(updates, ["claim_id"], ["updated_at", "source_path", "line_no"]).drop("line_no")


def message_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream of the messages that ``comm_message_publish`` writes to ``folder``."""
    return spark.readStream.schema("key string, value string, topic string").json(folder)


def ingest_messages(messages: DataFrame, schema: str, table_path: str, checkpoint: str, trigger: dict | None = None):
    """Consume a stream of JSON messages (a ``value`` column, as files or a broker give it), re-key and store them.

    A message counts as acknowledged once its batch is stored: the checkpoint commits the
    source offsets only after ``foreachBatch`` returns, so a restart resumes without loss.
    """
    rekeyed = rekey_messages(decode_messages(messages, schema))
    return (rekeyed.writeStream.foreachBatch(lambda batch, batch_id: sinks.write_batch(batch, table_path, batch_id))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def read_messages(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The newest message of each key that ``ingest_messages`` stored, with the number of its messages."""
    stored = sinks.read_batches(spark, table_path)
    return None if stored is None else upsert_messages(stored)
