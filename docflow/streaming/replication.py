"""Change-feed replication as a stream: a table for each namespace and a log of all changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.operators import cdc as C
from docflow.operators.telemetry import latest_by
from docflow.sources import sinks


def replicate(feed: DataFrame, target_root: str, checkpoint: str, excluded: Sequence[str] = (), trigger: dict | None = None):
    """Replicate a change stream into ``<target_root>/targets``, a folder for each namespace, and log it in ``<target_root>/log``.

    A batch adds the newest change of each document that it holds, deletes included, and its log rows. It reads nothing
    that earlier batches wrote, so its cost doesn't grow with the history. Readers fold the changes to each document's
    newest one. So events may arrive in any order and more than once. The checkpoint commits the stream
    position after these writes, and a batch that comes again is kept once.

    The default trigger flushes every 10 seconds. To flush after 100 changes or 10 seconds, whichever is first,
    read a broker topic with ``minOffsetsPerTrigger=100`` and ``maxTriggerDelay=10s`` and use a
    shorter trigger; ``maxFilesPerTrigger`` / ``maxOffsetsPerTrigger`` bound a batch.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        events = C.events(batch)
        if excluded:
            events = events.filter(~F.col("ns_name").isin(list(excluded)))
        events = events.select("sequence", "op", "ns_name", "doc_id", "fullDocument", "ns").persist()
        changed = C.replicate_state(C.applying(events)).withColumn("namespace", F.col("ns"))
        sinks.write_batch(events, f"{target_root}/log", batch_id)
        sinks.write_batch(changed, f"{target_root}/targets", batch_id, ["namespace"])
        events.unpersist()

    return (feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def read_state(spark: SparkSession, target_root: str) -> DataFrame | None:
    """Live replicated rows of every namespace."""
    changes = sinks.read_batches(spark, f"{target_root}/targets")
    return None if changes is None else C.live_rows(latest_by(changes.drop("namespace"), ["ns", "doc_id"], ["last_sequence"]))


def read_namespace(spark: SparkSession, target_root: str, ns: str) -> DataFrame | None:
    """Live rows of one namespace, read from its folders alone."""
    changes = sinks.read_batches(spark, f"{target_root}/targets")
    if changes is None:
        return None
    return C.live_rows(latest_by(changes.where(F.col("namespace") == ns).drop("ns", "namespace"), ["doc_id"], ["last_sequence"]))


def read_audit(spark: SparkSession, target_root: str) -> DataFrame | None:
    """A row for each logged change; a delete shows the document that it removed, whichever batch brought that."""
    log = sinks.read_batches(spark, f"{target_root}/log")
    return None if log is None else C.audit_log(log.dropDuplicates(["sequence"]))
