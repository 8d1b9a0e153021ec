"""Skew-safe ordered look-backs.

A window partitioned by one key puts all of that key's rows in one task.  These helpers
split each key's rows into order buckets: the window runs per (key, bucket), and each
bucket's first rows take what they need from earlier buckets through a small per-bucket
aggregate (one row per key and bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def last_before(df: DataFrame, keys: Sequence[str], order: str, value: Column, out: str,
                bucket: Column) -> DataFrame:
    """For each row, the last non-null ``value`` among earlier rows of its key (by ``order``).

    ``order`` must be unique within a key; ``bucket`` must be monotone in ``order``.
    """
    keys = list(keys)
    base = df.withColumn("__b", bucket).withColumn("__v", value)
    w_in = Window.partitionBy(*keys, "__b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = base.withColumn("__in", F.last("__v", ignorenulls=True).over(w_in))
    # one row per (key, bucket): its last non-null value (max_by skips null orderings)
    per_bucket = base.groupBy(*keys, "__b").agg(
        F.max_by("__v", F.when(F.col("__v").isNotNull(), F.col(order))).alias("__bl"))
    w_b = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.withColumn("__carry", F.last("__bl", ignorenulls=True).over(w_b)).select(*keys, "__b", "__carry")
    return (inner.join(carry, [*keys, "__b"], "left")
            .withColumn(out, F.coalesce(F.col("__in"), F.col("__carry")))
            .drop("__b", "__v", "__in", "__carry"))


def ordinal(df: DataFrame, keys: Sequence[str], order: str, out: str, bucket: Column) -> DataFrame:
    """1-based position of each row within its key by ``order`` (unique within a key).

    Equivalent to ``row_number()`` over the key, computed per (key, bucket) plus the row
    counts of earlier buckets, so one hot key is spread over many tasks.
    """
    keys = list(keys)
    base = df.withColumn("__b", bucket)
    inner = base.withColumn("__rn", F.row_number().over(Window.partitionBy(*keys, "__b").orderBy(order)))
    counts = base.groupBy(*keys, "__b").agg(F.count(F.lit(1)).alias("__n"))
    w_b = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(w_b), F.lit(0))).select(*keys, "__b", "__off")
    return (inner.join(offsets, [*keys, "__b"], "left")
            .withColumn(out, (F.col("__off") + F.col("__rn")).cast("int"))
            .drop("__b", "__rn", "__off"))
