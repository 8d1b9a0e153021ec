"""Member-communication jobs: publishing, ingest with re-keying, view refresh, deliveries and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.operators.messages import decode_messages, encode_messages
from docflow.operators.telemetry import latest_by
from docflow.operators.updates import expire
from docflow.plans.common import load, run_dir, ts
from docflow.sources import sinks


def comm_topic(fmt_col: str = "taxonomy_cmnctn_format"):
    """One topic per communication format, case-folded: ``comm_email``; ``comm_unknown`` for null."""
    return F.concat(F.lit("comm_"), F.coalesce(F.lower(F.trim(F.col(fmt_col))), F.lit("unknown")))


def comm_message_publish(spark: SparkSession, folder: str, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Communications as JSON messages keyed by id, one topic per format; written to the message sink."""
    comms = load(spark, folder, "communications")
    msgs = encode_messages(comms, comm_topic(), "id")
    if write:
        path = f"{run_dir(spark, 'comm_publish', out_dir)}/messages"
        msgs.write.mode("errorifexists").partitionBy("topic").json(path)
        msgs = spark.read.json(path, schema="key string, value string, topic string").select("topic", "key", "value")
    return msgs


def comm_schema(spark: SparkSession, folder: str) -> str:
    """Declared message schema: ``_id`` plus the communications columns except ``id``."""
    schema = load(spark, folder, "communications").schema
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != "id")
    return f"`_id` string, {fields}"


def rekey_messages(decoded: DataFrame) -> DataFrame:
    """Keep the source id as ``old_id``; the new key is the sixth ``^`` field of the identifier (null if absent)."""
    m = F.col("__msg")
    return decoded.select(F.get(F.split(m["cmnctn_identifier"], r"\^", -1), 5).alias("taxonomy_id"),
                          m["_id"].alias("old_id"), m["constituent_identifier"].alias("constituent_identifier"),
                          m["campaign_name"].alias("campaign_name"),
                          m["cmnctn_last_updated_dt"].alias("cmnctn_last_updated_dt"))


def upsert_messages(rekeyed: DataFrame, store: DataFrame | None = None) -> DataFrame:
    """Latest message per taxonomy key (by update time, then source id); counts accumulate."""
    batch = rekeyed.withColumn("messages", F.lit(1).cast("long"))
    if store is not None:
        batch = store.unionByName(batch)
    counts = batch.groupBy("taxonomy_id").agg(F.sum("messages").alias("messages"))
    latest = latest_by(batch.drop("messages"), ["taxonomy_id"], ["cmnctn_last_updated_dt", "old_id"])
    return latest.join(counts, "taxonomy_id")


def comm_message_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Published messages decoded, re-keyed on the taxonomy identifier and upserted (batch form of the stream)."""
    msgs = encode_messages(load(spark, folder, "communications"), comm_topic(), "id")
    decoded = decode_messages(msgs, comm_schema(spark, folder))
    out = upsert_messages(rekey_messages(decoded))
    return out.select("taxonomy_id", "old_id", "constituent_identifier", "campaign_name", "messages")


VIEW_FIELDS = ("id", "constituent_identifier", "taxonomy_cmnctn_format", "campaign_name", "cmnctn_last_updated_dt")


def comm_view_refresh(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Non-Medicaid communications view refreshed by upsert on id into a new table snapshot."""
    comms = load(spark, folder, "communications")
    view = f"{run_dir(spark, 'comm_view', out_dir)}/non_medicaid"
    return sinks.refresh_view(comms, view, F.col("is_medicaid") == "N", ["id"], list(VIEW_FIELDS))


def comm_delivery_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries by channel and opened flag, with the number of communications having them."""
    comms = load(spark, folder, "communications").select("id", F.explode("distribution").alias("d"))
    return (comms.groupBy(F.col("d.stype").alias("stype"), F.col("d.opened").alias("opened"))
            .agg(F.count(F.lit(1)).alias("deliveries"), F.count_distinct("id").alias("communications")))


def comm_retention_expire(spark: SparkSession, folder: str, as_of: str = "2025-06-01T00:00:00Z",
                          ttl_seconds: int = 15_552_000, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Communications kept by the retention rule on archive date; the table is rewritten without expired rows."""
    comms = load(spark, folder, "communications")
    kept = expire(comms, "archive_date", ttl_seconds, ts(as_of))
    if write:
        kept = spark.read.parquet(sinks.write_snapshot(kept, f"{run_dir(spark, 'comm_retention', out_dir)}/communications"))
    return kept.select("id", "archive_date")


COMM_DELIVERY_COUNTS_SQL = """
SELECT d.stype AS stype, d.opened AS opened, count(*) AS deliveries, count(DISTINCT id) AS communications
FROM (SELECT id, unnest(distribution) AS d FROM communications) GROUP BY 1, 2
"""

COMM_RETENTION_EXPIRE_SQL = """
SELECT id, archive_date FROM communications
WHERE archive_date IS NULL OR NOT (archive_date + INTERVAL 15552000 SECOND < TIMESTAMPTZ '2025-06-01 00:00:00+00')
"""

COMM_VIEW_REFRESH_SQL = """
SELECT id, constituent_identifier, taxonomy_cmnctn_format, campaign_name, cmnctn_last_updated_dt
FROM communications WHERE is_medicaid = 'N'
"""
