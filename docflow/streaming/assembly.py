"""Relational change rows re-nested into claim documents as a stream.

The stream keeps two states in its checkpoint: the newest change of each row, and for each claim its header and
its lines.  A batch touches only the claims that it changes, so its cost doesn't grow with the history.  A line
that arrives before its claim waits in that claim's state.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from docflow.functions.scalar import decode_epoch_micros
from docflow.operators import cdc as C
from docflow.operators.telemetry import latest_by
from docflow.plans.cdc_jobs import CLAIM_HEADER, CLAIM_LINE, relational_changes
from docflow.sources import sinks

# executors get the state processors by value, so they don't need this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE = "claim_id string, line_id string, body string"
NESTED = "claim_id string, header string, line_ids array<string>, line_bodies array<string>"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
#: Stands for a row without modified_at, which loses to all others.
NO_TIME = -(2**63)


def _changes(events: DataFrame) -> DataFrame:
    """Changes of claims (``line_id`` is blank) and lines in one form; ``body`` is null for a removed row."""
    def same_form(rows: DataFrame, line_id: Column, *columns: str) -> DataFrame:
        return rows.select(F.coalesce(line_id, "claim_id").alias("row_id"), "claim_id", line_id.isNotNull().alias("is_line"), "sequence",
                           F.coalesce("modified_at", F.lit(NO_TIME)).alias("at"),
                           F.when(~F.col("gone"), F.to_json(F.struct(*columns))).alias("body"))

    heads = relational_changes(events, "claim", CLAIM_HEADER, "claim_id")
    lines = relational_changes(events, "claim_claimline", CLAIM_LINE, "claim_claimline_id")
    return (same_form(heads, F.lit(None).cast("string"), "patient_id", "claimStatus", "serviceFromDate", "modified_at")
            .union(same_form(lines, F.col("claim_claimline_id"), "procedureCode", "paidAmount")))


class Newest(StatefulProcessor):
    """Pass on a row's change if it is newer than all before; a line that moved or went also leaves its former claim."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.newest = handle.getValueState("newest", "at long, sequence long, claim_id string")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        row_id, is_line = key
        at, sequence, former = self.newest.get() or (NO_TIME, NO_TIME, None)
        last = max(rows, key=lambda row: (row.at, row.sequence))
        if (last.at, last.sequence) <= (at, sequence):
            return
        self.newest.update((last.at, last.sequence, last.claim_id))
        line = row_id if is_line else None
        if last.claim_id is not None:
            yield Row(claim_id=last.claim_id, line_id=line, body=last.body)
        if former is not None and former != last.claim_id:
            yield Row(claim_id=former, line_id=line, body=None)


class Nest(StatefulProcessor):
    """Put changed pieces into their claim's state, and return the claim as it now stands."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.header = handle.getValueState("header", "body string")
        self.lines = handle.getMapState("lines", "line_id string", "body string")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        for row in rows:
            if row.line_id is None:
                self.header.update((row.body,))
            elif row.body is not None:
                self.lines.updateValue((row.line_id,), (row.body,))
            elif self.lines.containsKey((row.line_id,)):
                self.lines.removeKey((row.line_id,))
        lines = sorted((line_id, body) for (line_id,), (body,) in self.lines.iterator())
        yield Row(claim_id=key[0], header=(self.header.get() or (None,))[0], line_ids=[i for i, _ in lines], line_bodies=[b for _, b in lines])


def nested_claims(feed: DataFrame) -> DataFrame:
    """A stream of claims as they stand after each batch that changes them; ``live`` is false for those without a header."""
    rows = _changes(C.events(feed, dedup=False))
    pieces = rows.groupBy("row_id", "is_line").transformWithState(Newest(), PIECE, "Append", "None")
    claims = pieces.groupBy("claim_id").transformWithState(Nest(), NESTED, "Append", "None")
    head = F.from_json("header", CLAIM_HEADER)

    def line(line_id: Column, body: Column) -> Column:
        parsed = F.from_json(body, CLAIM_LINE)
        return F.struct(line_id.alias("claim_claimline_id"), parsed["procedureCode"].alias("procedureCode"), parsed["paidAmount"].alias("paidAmount"))

    return (claims.withColumn("head", head)
            .select("claim_id", "head.patient_id", "head.claimStatus", "head.serviceFromDate", "head.modified_at",
                    F.zip_with("line_ids", "line_bodies", line).alias("lines"), F.col("header").isNotNull().alias("live"))
            .withColumn("serviceFromDate", decode_epoch_micros("serviceFromDate"))
            .withColumn("modified_at", decode_epoch_micros("modified_at")))


def assemble_stream(feed: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    """Keep the nested claims under ``root`` current from a relational change stream; read them with ``read_claims``.

    State is kept by Spark's RocksDB provider, on disk instead of in memory; the session's own setting stays as it was.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch.withColumn("batch_id", F.lit(batch_id)), f"{root}/claims", batch_id)

    conf = feed.sparkSession.conf
    before = conf.get(PROVIDER, None)
    conf.set(PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:  # a stream takes over the settings that hold when it starts
        return (nested_claims(feed).writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "10 seconds"})).start())
    finally:
        conf.unset(PROVIDER) if before is None else conf.set(PROVIDER, before)


def read_claims(spark: SparkSession, root: str) -> DataFrame | None:
    """The nested claims that ``assemble_stream`` keeps."""
    docs = sinks.read_batches(spark, f"{root}/claims")
    return None if docs is None else latest_by(docs, ["claim_id"], ["batch_id"]).where("live").drop("live", "batch_id")
