"""Table updates as functions from one snapshot to the next."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docflow.session import work_dir


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def update_where(df: DataFrame, where: Column, set: dict | None = None, unset: Sequence[str] = (),
                 inc: dict | None = None) -> DataFrame:
    """Bulk ``$set`` / ``$unset`` / ``$inc`` on the rows meeting ``where``; other rows unchanged."""
    hit = F.coalesce(where, F.lit(False))
    cols = {}
    for name, value in (set or {}).items():
        cols[name] = F.when(hit, _lit(value)).otherwise(F.col(name))
    for name in unset:
        cols[name] = F.when(hit, F.lit(None)).otherwise(F.col(name))
    for name, step in (inc or {}).items():
        cols[name] = F.when(hit, F.coalesce(F.col(name), F.lit(0)) + _lit(step)).otherwise(F.col(name))
    return df.withColumns(cols)


def delete_where(df: DataFrame, where: Column) -> DataFrame:
    """Delete rows meeting ``where``; rows where it is null stay."""
    return df.filter(~F.coalesce(where, F.lit(False)))


def expire(df: DataFrame, time: str, ttl_seconds: int, as_of) -> DataFrame:
    """Retention: drop rows whose ``time + ttl`` is before ``as_of``; null times never expire."""
    expires_us = F.unix_micros(F.col(time)) + F.lit(ttl_seconds * 1_000_000)
    return delete_where(df, expires_us < F.unix_micros(_lit(as_of)))


def apply_orders(stock: DataFrame, orders: DataFrame, key: str, qty: str, stock_col: str = "stock",
                 ordered_col: str = "ordered") -> DataFrame:
    """Subtract ordered quantities from stock: orders are summed per product, then left-joined."""
    totals = orders.groupBy(key).agg(F.sum(qty).alias(ordered_col))
    return (stock.join(totals, key, "left")
            .withColumn(ordered_col, F.coalesce(F.col(ordered_col), F.lit(0)))
            .withColumn(stock_col, F.col(stock_col) - F.col(ordered_col)))


def assign_ids(df: DataFrame, prefix: str, base: int, order_by: Sequence[Column], seq_col: str = "seq",
               id_col: str = "seq_id", range_partitions: int | None = None) -> DataFrame:
    """Dense prefixed ids in a global order, without a single-partition window.

    Rows are range-partitioned and sorted on the order (give it a unique last key).
    ``monotonically_increasing_id`` then holds (partition, index within partition); each
    partition's row count gives its offset from a table with one row per partition.  The
    rows are written once to the work folder with these numbers, since a second range
    partitioning could sample other bounds.
    """
    n = range_partitions or df.sparkSession.sparkContext.defaultParallelism
    low_bits = (1 << 33) - 1
    local = (df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
             .withColumn("__m", F.monotonically_increasing_id())
             .withColumn("__p", F.shiftright(F.col("__m"), 33))
             .withColumn("__i", F.col("__m").bitwiseAND(F.lit(low_bits)))
             .drop("__m"))
    path = f"{work_dir(df.sparkSession)}/assign_ids/{uuid.uuid4().hex}"
    local.write.parquet(path)
    local = df.sparkSession.read.schema(local.schema).parquet(path)
    counts = local.groupBy("__p").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(
        Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).select("__p", "__off")
    seq = (F.lit(base) + F.col("__off") + F.col("__i")).cast("long")
    return (local.join(F.broadcast(offsets), "__p")
            .withColumn(seq_col, seq)
            .withColumn(id_col, F.concat(F.lit(prefix), seq.cast("string")))
            .drop("__p", "__i", "__off"))


def patch_by_key(target: DataFrame, feed: DataFrame, key: str, field: str, mode: str = "subdoc",
                 order: Sequence[tuple[str, bool]] = (), as_of=None, by: str | None = None) -> DataFrame:
    """Apply a keyed feed to a table: as one sub-document (``mode='subdoc'``, one feed row per key)
    or as array additions (``mode='array'``: feed rows appended when not already present).

    Touched rows get ``updated_at`` / ``updated_by`` stamps when given; feed keys missing from
    the target are ignored.
    """
    from docflow.operators.query import add_to_set
    from docflow.operators.reshape import sort_structs

    payload = [c for c in feed.columns if c != key]
    body = F.struct(*payload)
    if mode == "subdoc":
        right = feed.groupBy(key).agg(F.max(body).alias("__new"))  # of several rows, the greatest
        merged = F.coalesce(F.col("__new"), F.col(field)) if field in target.columns else F.col("__new")
    elif mode == "array":
        arr = F.collect_set(body)
        right = feed.groupBy(key).agg((sort_structs(arr, order) if order else F.array_sort(arr)).alias("__new"))
        merged = F.when(F.col("__new").isNull(), F.col(field)).otherwise(add_to_set(F.col(field), F.col("__new"))) \
            if field in target.columns else F.coalesce(F.col("__new"), F.array().cast(right.schema["__new"].dataType))
    else:
        raise ValueError(mode)
    out = target.join(right, key, "left")
    touched = F.col("__new").isNotNull()
    out = out.withColumn(field, merged)
    if as_of is not None:
        out = out.withColumn("updated_at", F.when(touched, _lit(as_of)).otherwise(F.col("updated_at")))
    if by is not None:
        out = out.withColumn("updated_by", F.when(touched, F.lit(by)).otherwise(F.col("updated_by")))
    return out.drop("__new")


def replace_element(df: DataFrame, key: str, array: str, updates: DataFrame, element_key: str,
                    element_id: Column | None = None) -> DataFrame:
    """Positional update: array elements whose id matches an update row take its fields.

    ``updates`` holds ``(key, element id, field...)``; ``element_id`` computes an element's id
    from the element (default its ``element_key`` field).  Order and length are kept.
    """
    fields = [c for c in updates.columns if c not in (key, element_key)]
    upd = updates.groupBy(key).agg(F.map_from_entries(F.collect_list(
        F.struct(F.col(element_key), F.struct(*fields)))).alias("__u"))
    j = df.join(upd, key, "left")

    def fix(e: Column) -> Column:
        eid = element_id if element_id is not None else e[element_key]
        new = F.when(F.col("__u").isNotNull(), F.try_element_at(F.col("__u"), eid))
        patched = e
        for f in fields:
            patched = patched.withField(f, new[f])
        return F.when(new.isNotNull(), patched).otherwise(e)

    return j.withColumn(array, F.transform(array, fix)).drop("__u")
