"""Relational <-> document reshaping: lookups, embeds, nesting and shredding.

Rules that keep these operators safe at scale:

* the many side is aggregated per key *before* the join, so sibling arrays never multiply;
* a per-key limit is applied before collecting (``row_number`` limit, planned as a partial
  ``WindowGroupLimit``), so arrays stay bounded when the caller asks for it;
* collected arrays are always sorted by an explicit total order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.window import Window

OrderSpec = Sequence[tuple[str, bool]]  # (field, ascending); nulls sort last either way


def _compare(order: OrderSpec):
    """Comparator for ``array_sort`` over structs, on the given fields."""

    def cmp(x: Column, y: Column) -> Column:
        out = F.lit(0)
        for field, asc in reversed(list(order)):
            a, b = x[field], y[field]
            lt, gt = (-1, 1) if asc else (1, -1)
            step = (F.when(a.isNull() & b.isNull(), 0).when(a.isNull(), 1).when(b.isNull(), -1)
                    .when(a < b, lt).when(a > b, gt).otherwise(0))
            out = F.when(step != 0, step).otherwise(out)
        return out

    return cmp


def sort_structs(array: Column, order: OrderSpec) -> Column:
    """Sort an array of structs by several fields with mixed directions."""
    return F.array_sort(array, _compare(order))


def collect_sorted(payload: Sequence[str], order: OrderSpec, name: str) -> Column:
    """``collect_list`` of struct(payload) sorted by ``order`` (fields must be in the payload)."""
    return sort_structs(F.collect_list(F.struct(*payload)), order).alias(name)


def top_n_rows(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= n).drop("__rn")


def order_columns(order: OrderSpec) -> list[Column]:
    return [F.col(f).asc_nulls_last() if asc else F.col(f).desc_nulls_last() for f, asc in order]


def lookup(df: DataFrame, other: DataFrame, local: str, foreign: str, as_: str,
           fields: Sequence[str] | None = None, order: OrderSpec = (), limit: int | None = None,
           where: Column | None = None, count_as: str | None = None) -> DataFrame:
    """``$lookup``: nest the matching rows of ``other`` as a sorted array; no match gives ``[]``.

    ``where`` filters, ``fields`` projects and ``order``/``limit`` cap the matches per key, as a
    correlated sub-pipeline would; ``count_as`` adds the number of matches before the limit.
    Null keys never match.
    """
    right = other.filter(F.col(foreign).isNotNull())
    if where is not None:
        right = right.filter(where)
    payload = list(fields or [c for c in other.columns if c != foreign])
    keep = list(dict.fromkeys([foreign, *payload, *[f for f, _ in order]]))
    right = right.select(*keep)
    aggs = []
    if count_as:
        counts = right.groupBy(foreign).agg(F.count(F.lit(1)).alias(count_as))
    if limit is not None:
        right = top_n_rows(right, [foreign], order_columns(order), limit)
    sort_payload = list(dict.fromkeys([*payload, *[f for f, _ in order]]))
    arr = sort_structs(F.collect_list(F.struct(*sort_payload)), order) if order else F.collect_list(F.struct(*sort_payload))
    aggs.append(arr.alias("__arr"))
    grouped = right.groupBy(foreign).agg(*aggs)
    if sort_payload != payload:
        grouped = grouped.withColumn("__arr", F.transform("__arr", lambda e: F.struct(*[e[p].alias(p) for p in payload])))
    if count_as:
        grouped = grouped.join(counts, foreign, "left")
    elem_type = grouped.schema["__arr"].dataType
    joined = df.join(grouped.withColumnRenamed(foreign, "__fk"), F.col(local) == F.col("__fk"), "left").drop("__fk")
    out = joined.withColumn(as_, F.coalesce(F.col("__arr"), F.array().cast(elem_type))).drop("__arr")
    if count_as:
        out = out.withColumn(count_as, F.coalesce(F.col(count_as), F.lit(0)).cast("long"))
    return out


def lookup_one(df: DataFrame, other: DataFrame, local: str, foreign: str, as_: str,
               fields: Sequence[str] | None = None) -> DataFrame:
    """``$lookup`` then ``$unwind``: inner equi-join with the match as a struct."""
    payload = list(fields or [c for c in other.columns if c != foreign])
    right = other.select(F.col(foreign).alias("__fk"), F.struct(*payload).alias(as_))
    return df.join(right, F.col(local) == F.col("__fk"), "inner").drop("__fk")


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a DataFrame's optimized plan (no job is run)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size if isinstance(size, int) else int(size.toString())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimated size is within the session's broadcast threshold."""
    limit = int(df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760").rstrip("b") or 0)
    return limit > 0 and estimated_bytes(df) <= limit


def join_roles(fact: DataFrame, dim: DataFrame, dim_key: str, roles: dict[str, str],
               fields: dict[str, Column], fact_key: Sequence[str] | None = None) -> DataFrame:
    """Join one dimension under several roles with prefixed columns.

    ``roles`` maps a prefix to the fact column holding that role's key; ``fields`` maps an
    output suffix to a Column over the dimension.  With ``fact_key`` (columns unique per
    fact row) the role keys are unpivoted into rows, joined to the dimension once and folded
    back per fact row: one join of the fact side whatever the number of roles.  Without it,
    one left join per role; Spark decides per join whether the dimension is small enough to
    broadcast (its size is checked against the threshold).
    """
    if fact_key:
        keys = list(fact_key)
        d = dim.select(F.col(dim_key).alias("__rk"), *[expr.alias(f"__f_{suffix}") for suffix, expr in fields.items()])
        long = fact.select(*keys, F.explode(F.array(*[F.struct(F.lit(p).alias("role"), F.col(fk).alias("__rk"))
                                                         for p, fk in roles.items()])).alias("__r"))
        long = long.select(*keys, "__r.role", "__r.__rk").filter(F.col("__rk").isNotNull())
        hits = long.join(d, "__rk")
        folded = hits.groupBy(*keys).agg(*[
            F.max(F.when(F.col("role") == p, F.col(f"__f_{suffix}"))).alias(f"{p}_{suffix}")
            for p in roles for suffix in fields])
        return fact.join(folded, keys, "left")
    out = fact
    for prefix, fk in roles.items():
        d = dim.select(F.col(dim_key).alias(f"__{prefix}_k"),
                       *[expr.alias(f"{prefix}_{suffix}") for suffix, expr in fields.items()])
        out = out.join(d, F.col(fk) == F.col(f"__{prefix}_k"), "left").drop(f"__{prefix}_k")
    return out


def flatten_children(parent: DataFrame, key: str, arrays: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Flat left join of a document to its child arrays; sibling arrays multiply rows.

    An empty or null array contributes a single null side with a null position.
    """
    out = parent.select(key, *keep, *arrays)
    for a in arrays:
        out = out.select(*[c for c in out.columns if c != a],
                         F.posexplode_outer(a).alias(f"{a}_pos", f"{a}_elem"))
        out = out.withColumn(f"{a}_pos", (F.col(f"{a}_pos") + 1).cast("int"))
    return out


def first_match(array: str | Column, predicate) -> Column:
    """The first element, in array order, meeting the predicate (``join_preferred`` on embedded children)."""
    arr = F.col(array) if isinstance(array, str) else array
    return F.get(F.filter(arr, predicate), 0)


def join_preferred(parent: DataFrame, child: DataFrame, key: str, where: Column, order: OrderSpec,
                   as_: str) -> DataFrame:
    """Attach one qualifying child per parent: the first under ``order`` (nulls last); null when none."""
    c = child.filter(where)
    fields = [x for x in c.columns if x != key]
    first = Window.partitionBy(key).orderBy(*order_columns(order))
    best = (c.withColumn("__n", F.row_number().over(first)).filter(F.col("__n") == 1)
            .select(key, F.struct(*fields).alias(as_)))
    return parent.join(best, key, "left")


def restrict_to(df: DataFrame, keys_df: DataFrame, on: str, other_on: str | None = None) -> DataFrame:
    """Keep rows whose key is in another result (semi-join; never duplicates rows)."""
    k = keys_df.select(F.col(other_on or on).alias("__k")).filter(F.col("__k").isNotNull())
    return df.join(k, F.col(on) == F.col("__k"), "left_semi")


def path_value(c: Column, path: str) -> Column:
    """Value at a dotted path where numeric parts index arrays: ``specialties.0.Type``."""
    out = c
    for part in path.split("."):
        out = F.get(out, int(part)) if part.isdigit() else out[part]
    return out


def path_name(path: str) -> str:
    """``a.0.b`` is named ``ab``."""
    parts = [p for p in path.split(".") if not p.isdigit()]
    return parts[0] + "".join(p[:1].upper() + p[1:] for p in parts[1:])


def embed_one(df: DataFrame, other: DataFrame, local: str, foreign: str, fields: Sequence[str], as_: str,
              drop_key: bool = False) -> DataFrame:
    """Embed a summary of one related row; unmatched rows keep a null summary.

    ``fields`` are dotted paths into ``other``; ``a.0.b`` indexes an array and is named ``aB``.
    """
    summary = F.struct(*[path_value(F.col(p.split(".")[0]), ".".join(p.split(".")[1:])).alias(path_name(p))
                         if "." in p else F.col(p).alias(p) for p in fields])
    right = (other.filter(F.col(foreign).isNotNull())
             .select(F.col(foreign).alias("__fk"), summary.alias(as_)))
    out = df.join(right, F.col(local) == F.col("__fk"), "left").drop("__fk")
    return out.drop(local) if drop_key else out


def embed_many(df: DataFrame, other: DataFrame, local: str, foreign: str, fields: Sequence[str], as_: str,
               order: OrderSpec = ()) -> DataFrame:
    """Embed a summary of every related row as a sorted array (``[]`` when none)."""
    return lookup(df, other, local, foreign, as_, fields=fields, order=order)


def embed_recent(parent: DataFrame, child: DataFrame, local: str, foreign: str, fields: Sequence[str],
                 order: OrderSpec, n: int, as_: str, count_as: str | None = None) -> DataFrame:
    """Embed the n first children under ``order`` (the full set stays in its own table)."""
    return lookup(parent, child, local, foreign, as_, fields=fields, order=order, limit=n, count_as=count_as)


def nest(parent: DataFrame, parent_key: str, children: Sequence[tuple[DataFrame, str, str, OrderSpec]]) -> DataFrame:
    """Assemble documents bottom-up: each child table is grouped per parent key, then joined.

    ``children`` holds (table, foreign key column, array name, order); a child table may
    itself be the result of ``nest``.  Every parent appears once, children or not.
    """
    out = parent
    for table, fk, name, order in children:
        fields = [c for c in table.columns if c != fk]
        out = lookup(out, table, parent_key, fk, name, fields=fields, order=order)
    return out


def shred(df: DataFrame, name: str, key: str, keep_struct_prefix: bool = False) -> dict[str, DataFrame]:
    """Inverse of ``nest``: each nested array becomes a ``parent_child`` table.

    A child row carries its parent's id and its own id ``<parent id>-<1-based position>``.
    Structs are flattened to their leaf names; arrays of scalars keep the value under the
    field name.  Null and empty arrays give no rows; null elements give rows of nulls.
    """
    tables: dict[str, DataFrame] = {}

    def flat_cols(schema: StructType, base: Column, prefix: str = ""):
        cols, arrays = [], []
        for f in schema.fields:
            c = base[f.name]
            if isinstance(f.dataType, ArrayType):
                arrays.append(f)
            elif isinstance(f.dataType, StructType):
                sub, _ = flat_cols(f.dataType, c, f"{prefix}{f.name}_" if keep_struct_prefix else prefix)
                cols += sub
            else:
                cols.append(c.alias(prefix + f.name))
        return cols, arrays

    def walk(frame: DataFrame, tname: str, id_col: str, schema: StructType, parent_cols: list[str]):
        cols, arrays = flat_cols(schema, F.col("__doc"))
        tables[tname] = frame.select(*[F.col(p) for p in parent_cols], *cols)
        for f in arrays:
            child = f"{tname}_{f.name.lower()}"
            cid = f"{child}_id"
            exploded = (frame.select(F.col(id_col).alias("__pid"), F.posexplode(F.col("__doc")[f.name]).alias("__pos", "__el"))
                        .select(F.concat(F.col("__pid"), F.lit("-"), (F.col("__pos") + 1).cast("string")).alias(cid),
                                F.col("__pid").alias(id_col), (F.col("__pos") + 1).cast("int").alias("position"),
                                F.col("__el")))
            et = f.dataType.elementType
            if isinstance(et, StructType):
                walk(exploded.withColumnRenamed("__el", "__doc"), child, cid, et, [cid, id_col, "position"])
            else:
                tables[child] = exploded.select(cid, id_col, "position", F.col("__el").alias(f.name))

    root = df.select(F.col(key), F.struct(*[F.col(c) for c in df.columns]).alias("__doc"))
    walk(root, name, key, df.schema, [])
    return tables


def copy_down(child: DataFrame, parent: DataFrame, local: str, foreign: str, as_: str, fields: Sequence[Column],
              version: str | None = None, keep_orphans: bool = False) -> DataFrame:
    """Copy parent fields into each child as a sub-document and stamp a version.

    The policy form (``keep_orphans=False``) drops children without a parent.
    """
    right = parent.select(F.col(foreign).alias("__fk"), F.struct(*fields).alias(as_))
    out = child.join(right, F.col(local) == F.col("__fk"), "left" if keep_orphans else "inner").drop("__fk")
    return out.withColumn("version", F.lit(version)) if version else out


def check_unique(df: DataFrame, key: Column, check: str) -> DataFrame:
    return (df.select(key.alias("key_value")).groupBy("key_value").agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1).select(F.lit(check).alias("check"), "key_value", "rows"))


def check_reference(df: DataFrame, ref: Column, target: DataFrame, target_key: str, check: str) -> DataFrame:
    """Orphans: non-null references with no matching key, with the number of referring rows."""
    refs = df.select(ref.alias("key_value")).filter(F.col("key_value").isNotNull())
    keys = target.select(F.col(target_key).alias("key_value"))
    return (refs.join(keys, "key_value", "left_anti").groupBy("key_value").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(check).alias("check"), "key_value", "rows"))


def check_constraints(checks: Sequence[DataFrame]) -> DataFrame:
    """Union of check results: one row per (check, key value) in violation."""
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out
