"""Change data capture: replication, audit logs, lag, versions and re-nesting.

Each operator is a batch function over a DataFrame of change events; the streaming
wrappers in ``docflow.streaming`` apply the same functions to each micro-batch.

A change event has ``sequence``, ``operationType``, ``ns`` (db, coll), ``documentKey._id``,
``fullDocument`` (JSON text) and ``clusterTime``.  Rows repeating a sequence are copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflow.functions.json import json_entries
from docflow.operators.ordered import last_before
from docflow.operators.telemetry import latest_by

UPSERTS = ("insert", "update", "replace")
SEQ_BUCKET = 1 << 20


def events(feed: DataFrame, dedup: bool = True) -> DataFrame:
    """Events with flat ``ns`` (db.coll), ``doc_id`` and ``op``.

    Rows repeating a sequence are copies.  Operators that keep the latest event per key
    are unaffected by copies and pass ``dedup=False`` to skip the shuffle; counting and
    logging need ``dedup=True``.
    """
    out = feed.dropDuplicates(["sequence"]) if dedup else feed
    return (out
            .withColumn("ns_name", F.concat_ws(".", F.col("ns.db"), F.col("ns.coll")))
            .withColumn("doc_id", F.col("documentKey._id"))
            .withColumn("op", F.col("operationType")))


def applying(ev: DataFrame, excluded: Sequence[str] = ()) -> DataFrame:
    """Events that change a target: deletes, and upserts that carry a document."""
    out = ev.filter(~F.col("ns_name").isin(list(excluded))) if excluded else ev
    return out.filter((F.col("op") == "delete") | (F.col("op").isin(*UPSERTS) & F.col("fullDocument").isNotNull()))


def replicate_state(changes: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Fold applying events into the target state ``(ns, doc_id, document, last_sequence, deleted)``.

    The last event per key wins by sequence.  Deletes stay as tombstones so that a replayed
    older event can never revive a row; ``live_rows`` drops them for readers.
    """
    ev = changes.select(F.col("ns_name").alias("ns"), "doc_id",
                        F.when(F.col("op") != "delete", F.col("fullDocument")).alias("document"),
                        F.col("sequence").alias("last_sequence"), (F.col("op") == "delete").alias("deleted"))
    if state is not None:
        ev = state.select("ns", "doc_id", "document", "last_sequence", "deleted").unionByName(ev)
    return latest_by(ev, ["ns", "doc_id"], ["last_sequence"])


def live_rows(state: DataFrame) -> DataFrame:
    return state.filter(~F.col("deleted")).drop("deleted")


def audit_log(ev: DataFrame, seq_bucket: int = SEQ_BUCKET) -> DataFrame:
    """One log row per event; a delete logs the document it removed, or its key if unknown.

    The prior document of a delete is the last upsert before it with no delete in between,
    found with a skew-safe ordered look-back per (ns, doc_id).
    """
    is_upsert = F.col("op").isin(*UPSERTS) & F.col("fullDocument").isNotNull()
    bucket = F.floor(F.col("sequence") / seq_bucket)
    keyed = ev.withColumn("__k", F.concat_ws("\u0000", "ns_name", "doc_id"))
    a = last_before(keyed, ["__k"], "sequence", F.when(is_upsert, F.struct("sequence", "fullDocument")),
                    "__up", bucket)
    b = last_before(a, ["__k"], "sequence", F.when(F.col("op") == "delete", F.col("sequence")), "__del", bucket)
    prior = F.when(F.col("__up").isNotNull() & (F.col("__del").isNull() | (F.col("__up.sequence") > F.col("__del"))),
                   F.col("__up.fullDocument"))
    key_doc = F.to_json(F.struct(F.col("doc_id").alias("_id")))
    document = (F.when(F.col("op") == "delete", F.coalesce(prior, key_doc))
                .otherwise(F.coalesce(F.col("fullDocument"), F.lit("ERROR Missing document"))))
    return b.select("sequence", F.col("op"), F.col("ns_name").alias("ns"), F.col("ns.coll").alias("coll"),
                    document.alias("document"))


def replication_lag(feed: DataFrame) -> DataFrame:
    """Per namespace: last change read, seconds behind the feed head, distinct changes."""
    per_ns = (feed.withColumn("ns_name", F.concat_ws(".", F.col("ns.db"), F.col("ns.coll")))
              .groupBy("ns_name").agg(F.max("clusterTime").alias("last_read"),
                                      F.count_distinct("sequence").alias("changes")))
    # the head is one value: compute it first and use it as a literal
    head = feed.agg(F.max("clusterTime").alias("h")).first()["h"]
    lag = (F.unix_micros(F.lit(head)) - F.unix_micros("last_read")) / F.lit(1_000_000.0)
    return per_ns.select(F.col("ns_name").alias("ns"), "last_read", lag.alias("lag_seconds"), "changes")


def versions(ev: DataFrame, ns: str) -> DataFrame:
    """Document versions of one namespace: events with a document, in sequence order."""
    return ev.filter((F.col("ns_name") == ns) & F.col("fullDocument").isNotNull())


def json_attrs(text: Column, drop: Sequence[str] = ("_id",)) -> Column:
    """Map of top-level key to JSON literal, without nulls and the dropped keys."""
    e = F.filter(json_entries(text), lambda x: (x["type"] != "null") & ~x["key"].isin(*drop))
    return F.map_from_entries(F.transform(e, lambda x: F.struct(x["key"], x["literal"])))


def field_changes(v: DataFrame, key: str, order: str, fields: Sequence[str], base: DataFrame | None = None,
                  base_key: str | None = None, seq_bucket: int = SEQ_BUCKET) -> DataFrame:
    """Old and new values of watched fields between consecutive versions of each key.

    The first version compares with the ``base`` row (or with nulls).  Differences are
    null-safe; one row per (key, version, field) that changed.
    """
    bucket = F.floor(F.col(order) / seq_bucket)
    prev = last_before(v, [key], order, F.struct(*[F.col(f) for f in fields], F.lit(True).alias("__x")), "__prev",
                       bucket)
    if base is not None:
        b = base.select(F.col(base_key).alias("__bk"), F.struct(*[F.col(f) for f in fields]).alias("__base"))
        prev = prev.join(b, F.col(key) == F.col("__bk"), "left").drop("__bk")
    else:
        prev = prev.withColumn("__base", F.lit(None))
    rows = []
    for f in fields:
        old = F.when(F.col("__prev").isNotNull(), F.col("__prev")[f]).otherwise(F.col("__base")[f] if base is not None else F.lit(None))
        rows.append(F.struct(F.lit(f).alias("field"), old.cast("string").alias("old_value"),
                             F.col(f).cast("string").alias("new_value")))
    return (prev.select("*", F.explode(F.array(*rows)).alias("__c"))
            .filter(~F.col("__c.old_value").eqNullSafe(F.col("__c.new_value")))
            .select("*", "__c.*").drop("__c", "__prev", "__base"))
