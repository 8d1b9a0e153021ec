"""Aggregations: counts, groups, first/last, value sets, pivots, profiles and rollups.

All are hash aggregates with map-side partial aggregation; hot keys are combined before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """``$count``: one row, 0 on empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def group(df: DataFrame, keys: Sequence[str], **aggs: Column) -> DataFrame:
    """``$group`` with named aggregate Columns."""
    return df.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])


def count_by(df: DataFrame, key: str | Column, name: str = "count") -> DataFrame:
    """Frequency table, largest first; null is a group."""
    k = F.col(key) if isinstance(key, str) else key
    return df.groupBy(k).agg(F.count(F.lit(1)).alias(name)).orderBy(F.col(name).desc(), k.asc_nulls_first())


def count_elements(df: DataFrame, array: str, by: Sequence[str], id_col: str | None = None,
                   name: str = "count") -> DataFrame:
    """Count array elements by their fields; optionally the distinct rows holding them."""
    e = df.select(*([id_col] if id_col else []), F.explode(array).alias("__e"))
    e = e.select(*([id_col] if id_col else []), *[F.col("__e")[b].alias(b) for b in by])
    aggs = [F.count(F.lit(1)).alias(name)]
    if id_col:
        aggs.append(F.count_distinct(id_col).alias(f"{id_col}s"))
    return e.groupBy(*by).agg(*aggs)


def first_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """``$first`` / ``$last`` per group under a total order."""
    o = F.struct(*[F.col(c) for c in order_by])
    row = F.struct(*[F.col(c) for c in cols])
    return df.groupBy(*keys).agg(F.min_by(row, o).alias("first"), F.max_by(row, o).alias("last"))


def value_sets(df: DataFrame, keys: Sequence[str], cols: Sequence[str], suffix: str = "s") -> DataFrame:
    """``$addToSet``: sorted distinct non-null values each field has taken."""
    return df.groupBy(*keys).agg(*[F.sort_array(F.collect_set(c)).alias(c + suffix) for c in cols])


def distinct_values(df: DataFrame, path: Column, name: str = "value") -> DataFrame:
    """Distinct non-null values of a path, through arrays."""
    return df.select(F.explode(path).alias(name)).filter(F.col(name).isNotNull()).distinct()


def pivot_attributes(df: DataFrame, keys: Sequence[str], name: str, value: str, as_: str = "attrs") -> DataFrame:
    """Name/value rows to one map per key."""
    return df.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(name, value))).alias(as_))


def unpivot_map(df: DataFrame, map_col: str, ids: Sequence[str], key: str = "key", value: str = "value") -> DataFrame:
    """One row per map entry."""
    return df.select(*ids, F.explode(map_col).alias(key, value))


def duplicate_report(df: DataFrame, keys: Sequence[str], id_col: str, count_as: str = "copies",
                     ids_as: str = "ids") -> DataFrame:
    """Keys seen more than once, with row count and sorted distinct ids."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_as), F.sort_array(F.collect_set(id_col)).alias(ids_as))
            .filter(F.col(count_as) > 1))


def array_sum(array: str | Column, field=None) -> Column:
    """Sum of the non-null numbers of an array (or of a field of its structs); 0.0 when none."""
    arr = F.col(array) if isinstance(array, str) else array

    def value(x):
        if field is None:
            return x
        if callable(field):
            return field(x)
        return x[field]

    return F.aggregate(F.coalesce(arr, F.array()), F.lit(0.0).cast("double"),
                       lambda acc, x: acc + F.coalesce(value(x).cast("double"), F.lit(0.0)))


def rollup_totals(parents: DataFrame, children: DataFrame, parent_key: str, child_fk: str, amount: str,
                  count_as: str, total_as: str) -> DataFrame:
    """Recompute each parent's total over all of its children (0.0 and 0 when none)."""
    sums = children.filter(F.col(child_fk).isNotNull()).groupBy(child_fk).agg(
        F.count(F.lit(1)).alias(count_as), F.sum(amount).alias(total_as))
    return (parents.join(sums.withColumnRenamed(child_fk, "__fk"), F.col(parent_key) == F.col("__fk"), "left")
            .drop("__fk")
            .withColumn(count_as, F.coalesce(F.col(count_as), F.lit(0)).cast("long"))
            .withColumn(total_as, F.coalesce(F.col(total_as), F.lit(0.0)).cast("double")))


def invert_rankings(rankings: DataFrame, item: str, segment: str, rank: str, holder: str, cap: int = 100) -> DataFrame:
    """Holder -> ranked items becomes item -> best rank per segment, keeping the cap best segments per item."""
    from docflow.operators.reshape import top_n_rows

    best = rankings.groupBy(item, segment).agg(F.min(rank).alias("best_rank"),
                                               F.count_distinct(holder).alias(f"{holder}s"))
    return top_n_rows(best, [item], [F.col("best_rank").asc(), F.col(segment).asc()], cap)


def profile_fields(df: DataFrame, text: str, order: Sequence[str], name: str = "measure") -> DataFrame:
    """Profile the keys of a JSON-object column: types seen, rows carrying a non-null value,
    their share of all rows (half-even, 2 decimals) and the current value by ``order``.

    Every row counts toward the total, including rows whose text does not parse.
    """
    from docflow.functions.json import json_entries

    n_rows = df.count()
    e = (df.select(*order, F.posexplode(json_entries(F.col(text))).alias("entry_pos", "e"))
         .filter(F.col("e.type") != "null"))
    prof = (e.groupBy(F.col("e.key").alias(name))
            .agg(F.sort_array(F.collect_set("e.type")).alias("types"),
                 F.count(F.lit(1)).alias("readings"),
                 F.max_by(F.col("e.literal"), F.struct(*[F.col(c) for c in order], F.col("entry_pos"))).alias("current")))
    return prof.select(name, "types", "readings",
                       F.bround(F.lit(100.0) * F.col("readings") / F.lit(max(n_rows, 1)), 2).alias("pct"), "current")


def sample_values(df: DataFrame, keys: Sequence[str], value: str, k: int, name: str = "samples") -> DataFrame:
    """Up to ``k`` distinct non-null values of each key, and how many distinct ones there are.

    The values with the smallest hashes are taken: which ones doesn't depend on how the rows are
    partitioned, and each task passes on only its own ``k`` smallest of a key.
    """
    distinct = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("__v")).distinct()
    place = Window.partitionBy(*keys).orderBy(F.xxhash64("__v"), "__v")
    taken = (distinct.withColumn("__place", F.row_number().over(place)).where(F.col("__place") <= k)
             .groupBy(*keys).agg(F.array_sort(F.collect_list("__v")).alias(name)))
    counts = distinct.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"distinct_{name}"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in keys])  # a null key is a key as well
    return taken.join(counts.withColumnsRenamed({c: f"__{c}" for c in keys}), same).drop(*[f"__{c}" for c in keys])
