"""Database monitoring jobs over collection samples: deltas, index sizes, growth alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.functions.scalar import clean_keys
from docflow.operators import telemetry as T
from docflow.plans.common import load, ts


def samples(spark: SparkSession, folder: str) -> DataFrame:
    """Collection samples; identical repeated samples (same ns and time) are one."""
    return load(spark, folder, "collection_stats").dropDuplicates(["ns", "sample_ts"])


def collection_counter_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Per (host, ns), cumulative operation counters turned into per-sample deltas."""
    s = samples(spark, folder).select("host", "ns", "sample_ts", F.col("opcounters.insert").alias("insert"),
                                      F.col("opcounters.update").alias("update"),
                                      F.col("opcounters.query").alias("query"))
    out = T.counter_deltas(s, ["host", "ns"], "sample_ts", ["insert", "update", "query"])
    return out.select("host", "ns", "sample_ts", "insert_delta", "update_delta", "query_delta")


def collection_first_last(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection, the first and last recorded size and their times."""
    s = samples(spark, folder)
    first = F.min_by(F.struct("sample_ts", "total_size"), F.col("sample_ts"))
    last = F.max_by(F.struct("sample_ts", "total_size"), F.col("sample_ts"))
    return (s.groupBy("ns").agg(first.alias("f"), last.alias("l"), F.count_distinct("sample_ts").alias("samples"))
            .select("ns", F.col("f.sample_ts").alias("first_ts"), F.col("f.total_size").alias("first_size"),
                    F.col("l.sample_ts").alias("last_ts"), F.col("l.total_size").alias("last_size"), "samples"))


def growth_alerts(df: DataFrame, as_of, lag_days: int = 7, width_minutes: int = 10,
                  min_size: int = 1_000_000_000, min_growth: float = 0.10) -> DataFrame:
    """Compare each collection's size now with a week earlier; return alert rows only.

    Samples come from two open windows ``(t - width, t)`` ending at ``as_of`` and at
    ``as_of - lag``; the first sample gives the earlier size, the last the current one.
    """
    now = F.lit(as_of) if not hasattr(as_of, "alias") else as_of
    prev = now - F.expr(f"INTERVAL {lag_days} DAYS")
    width = F.expr(f"INTERVAL {width_minutes} MINUTES")
    t = F.col("sample_ts")
    in_windows = ((t > now - width) & (t < now)) | ((t > prev - width) & (t < prev))
    row = F.struct("sample_ts", "total_size", F.col("meta.criticality").alias("criticality"),
                   F.col("meta.busyness").alias("busyness"))
    g = (df.filter(in_windows).groupBy("ns")
         .agg(F.min_by(row, t).alias("p"), F.max_by(row, t).alias("c")))
    growth = F.when(F.col("p.total_size") != 0,
                    (F.col("c.total_size") - F.col("p.total_size")) / F.col("p.total_size"))
    out = g.select("ns", F.col("p.sample_ts").alias("prev_ts"), F.col("p.total_size").alias("prev_size"),
                   F.col("c.sample_ts").alias("cur_ts"), F.col("c.total_size").alias("cur_size"),
                   growth.cast("double").alias("growth"), F.col("p.criticality").alias("criticality"),
                   F.col("c.busyness").alias("busyness"))
    return out.filter((F.col("cur_size") > min_size) & (F.col("growth") > min_growth))


def collection_growth_alerts(spark: SparkSession, folder: str, as_of: str = "2024-06-13T00:00:00Z") -> DataFrame:
    """Collections that are large and grew more than 10% in a week."""
    return growth_alerts(samples(spark, folder), ts(as_of))


def index_size_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row per index per sample with cleaned index names; names that clean alike add up."""
    s = samples(spark, folder).select("ns", "sample_ts", F.explode("index_sizes").alias("k", "size"))
    return (s.withColumn("index_name", clean_keys(F.col("k")))
            .groupBy("ns", "sample_ts", "index_name").agg(F.sum("size").alias("size_bytes")))


COLLECTION_FIRST_LAST_SQL = """
SELECT ns, min(sample_ts) AS first_ts, arg_min(total_size, sample_ts) AS first_size,
       max(sample_ts) AS last_ts, arg_max(total_size, sample_ts) AS last_size, count(DISTINCT sample_ts) AS samples
FROM collection_stats GROUP BY ns
"""

COLLECTION_COUNTER_DELTAS_SQL = """
WITH s AS (SELECT DISTINCT ON (ns, sample_ts) host, ns, sample_ts, opcounters FROM collection_stats),
l AS (
  SELECT host, ns, sample_ts,
         opcounters."insert" AS i, opcounters."update" AS u, opcounters."query" AS q,
         lag(opcounters."insert") OVER w AS pi, lag(opcounters."update") OVER w AS pu,
         lag(opcounters."query") OVER w AS pq, row_number() OVER w AS rn
  FROM s WINDOW w AS (PARTITION BY host, ns ORDER BY sample_ts)
)
SELECT host, ns, sample_ts,
       CASE WHEN rn = 1 THEN 0 ELSE i - pi END AS insert_delta,
       CASE WHEN rn = 1 THEN 0 ELSE u - pu END AS update_delta,
       CASE WHEN rn = 1 THEN 0 ELSE q - pq END AS query_delta
FROM l
"""

COLLECTION_GROWTH_ALERTS_SQL = """
WITH s AS (SELECT DISTINCT ON (ns, sample_ts) * FROM collection_stats),
w AS (
  SELECT * FROM s WHERE
    (sample_ts > TIMESTAMPTZ '2024-06-13 00:00:00+00' - INTERVAL 10 MINUTE AND sample_ts < TIMESTAMPTZ '2024-06-13 00:00:00+00')
    OR (sample_ts > TIMESTAMPTZ '2024-06-06 00:00:00+00' - INTERVAL 10 MINUTE AND sample_ts < TIMESTAMPTZ '2024-06-06 00:00:00+00')
), g AS (
  SELECT ns, arg_min(sample_ts, sample_ts) AS prev_ts, arg_min(total_size, sample_ts) AS prev_size,
         arg_max(sample_ts, sample_ts) AS cur_ts, arg_max(total_size, sample_ts) AS cur_size,
         arg_min(meta.criticality, sample_ts) AS criticality, arg_max(meta.busyness, sample_ts) AS busyness
  FROM w GROUP BY ns
)
SELECT ns, prev_ts, prev_size, cur_ts, cur_size,
       CASE WHEN prev_size = 0 THEN NULL ELSE (cur_size - prev_size) / prev_size END AS growth, criticality, busyness
FROM g WHERE cur_size > 1000000000 AND prev_size <> 0 AND (cur_size - prev_size) / prev_size > 0.10
"""

INDEX_SIZE_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT ON (ns, sample_ts) ns, sample_ts, index_sizes FROM collection_stats),
e AS (SELECT ns, sample_ts, unnest(map_entries(index_sizes)) AS kv FROM s)
SELECT ns, sample_ts,
       replace(replace(replace(replace(kv.key, ':', '-'), '.', '_'), '@', ''), ',', '') AS index_name,
       sum(kv.value) AS size_bytes
FROM e GROUP BY 1, 2, 3
"""
