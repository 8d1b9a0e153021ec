"""Filters, projections, sorts, pages and unions over nested documents.

Every filter here is a plain Column predicate, so Catalyst pushes what it can into the
Parquet scan (``PushedFilters``) and prunes unread columns.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def col(path: str | Column) -> Column:
    return F.col(path) if isinstance(path, str) else path


def find(df: DataFrame, where: Column | None = None, fields: Sequence[str | Column] | None = None,
         limit: int | None = None) -> DataFrame:
    """Filter, project and optionally cap rows."""
    if where is not None:
        df = df.filter(where)
    if fields:
        df = df.select(*fields)
    if limit is not None:
        df = df.limit(limit)
    return df


def match(df: DataFrame, *conditions: Column) -> DataFrame:
    """Keep rows meeting every condition; a null condition drops the row."""
    for c in conditions:
        df = df.filter(c)
    return df


def ne(path: str | Column, value) -> Column:
    """Inequality that keeps rows where the path is null (document-store semantics)."""
    return ~col(path).eqNullSafe(F.lit(value))


def time_slice(df: DataFrame, time: str, start=None, end=None, closed: str = "right") -> DataFrame:
    """Rows whose ``time`` lies in the range; ``closed='right'`` means ``(start, end]``."""
    t = F.col(time)
    if start is not None:
        df = df.filter(t > F.lit(start) if closed in ("right", "neither") else t >= F.lit(start))
    if end is not None:
        df = df.filter(t <= F.lit(end) if closed in ("right", "both") else t < F.lit(end))
    return df


def matches(c: str | Column, pattern: str) -> Column:
    """Regular-expression match; a literal anchored prefix becomes ``startswith`` (pushed down)."""
    body = pattern[1:] if pattern.startswith("^") else None
    if body is not None and body and not any(ch in body for ch in r".^$*+?()[]{}|\\"):
        return col(c).startswith(body)
    return col(c).rlike(pattern)


def has_field(c: str | Column, key: str | None = None) -> Column:
    """``$exists``: a map holds the key, or a column is not null."""
    return F.map_contains_key(col(c), key) if key is not None else col(c).isNotNull()


def is_missing(c: str | Column) -> Column:
    return col(c).isNull()


def elem_match(array: str | Column, predicate) -> Column:
    """One element of the array satisfies every condition of ``predicate``; null arrays do not match."""
    return F.coalesce(F.exists(col(array), predicate), F.lit(False))


def any_equals(array: str | Column, field: str, value) -> Column:
    """A dotted path through an array matches when any element's field equals the value."""
    return F.coalesce(F.exists(col(array), lambda e: e[field] == F.lit(value)), F.lit(False))


def within_last(time: str | Column, interval: str, as_of) -> Column:
    """``time`` later than ``as_of`` minus an interval such as ``'24 hours'``."""
    return col(time) > F.lit(as_of) - F.expr(f"INTERVAL {interval}")


def project(df: DataFrame, include: Sequence[str] | None = None, exclude: Sequence[str] = (),
            rename: dict[str, str] | None = None) -> DataFrame:
    """Keep, drop or rename top-level paths."""
    out = df.select(*include) if include else df
    if exclude:
        out = out.drop(*exclude)
    for old, new in (rename or {}).items():
        out = out.withColumnRenamed(old, new)
    return out


def reshape_fields(source: DataFrame | Column, fields: dict) -> list[Column]:
    """Columns that keep and rename fields at every depth; whatever ``fields`` leaves out is dropped.

    A value is a dotted path, or ``(path, fields)`` for an array of structs whose elements are
    reshaped in turn.  Arrays keep length and order; null arrays and null elements stay null.
    """
    def at(path: str) -> Column:
        out = source
        for part in path.split("."):
            out = out[part]
        return out

    def column(spec) -> Column:
        if isinstance(spec, str):
            return at(spec)
        path, inner = spec
        return F.transform(at(path), lambda e: F.when(e.isNotNull(), F.struct(*reshape_fields(e, inner))))

    return [column(spec).alias(name) for name, spec in fields.items()]


def set_fields(df: DataFrame, **paths: Column) -> DataFrame:
    """``$set`` at any depth: dotted names go through ``withField``."""
    for path, value in paths.items():
        head, _, rest = path.partition(".")
        if rest:
            df = df.withColumn(head, F.col(head).withField(rest, value))
        else:
            df = df.withColumn(head, value)
    return df


def unset(df: DataFrame, *paths: str) -> DataFrame:
    """``$unset`` at any depth."""
    for path in paths:
        head, _, rest = path.partition(".")
        df = df.withColumn(head, F.col(head).dropFields(rest)) if rest else df.drop(head)
    return df


def wrap_root(df: DataFrame, name: str, keep: Sequence[str] = ()) -> DataFrame:
    """Move the whole row into a struct column, keeping some columns at the root."""
    return df.select(*keep, F.struct(*[F.col(c) for c in df.columns]).alias(name))


def replace_root(df: DataFrame, c: str) -> DataFrame:
    """Promote a struct column to the root."""
    return df.select(f"{c}.*")


def unwind(df: DataFrame, path: str, keep_empty: bool = False, index: str | None = None,
           as_: str | None = None) -> DataFrame:
    """One row per array element; null and empty arrays drop out unless ``keep_empty``."""
    out_name = as_ or path
    others = [c for c in df.columns if c != path]
    if index:
        fn = F.posexplode_outer if keep_empty else F.posexplode
        return df.select(*others, fn(path).alias(index, out_name))
    fn = F.explode_outer if keep_empty else F.explode
    return df.select(*others, fn(path).alias(out_name))


def sample_n(df: DataFrame, n: int, key: str, seed: int, prefilter_above: int = 100_000) -> DataFrame:
    """Exactly ``min(n, rows)`` rows chosen by a seeded hash of the key.

    Every row gets a uniform pseudo-random rank from ``xxhash64(seed, key)``; the n smallest
    ranks win.  ``orderBy().limit()`` plans as a per-partition top-n.  For a large n the
    rows are first cut to a hash range expected to hold about 1.2 n rows (checked, with a
    fall-back to the full ordering), so the final sort never sees the whole table.
    """
    r = F.xxhash64(F.lit(seed), F.col(key))
    ranked = df.withColumn("__r", r)
    if n > prefilter_above:
        total = df.count()
        if total > 2 * n:
            frac = min(1.0, 1.2 * n / total + 10.0 / total ** 0.5)
            cut = -(2 ** 63) + int(frac * 2 ** 64)
            near = ranked.filter(F.col("__r") < F.lit(cut))
            if near.count() >= n:
                ranked = near
    return ranked.orderBy("__r", key).limit(n).drop("__r")


def geo_distance_m(lon: Column, lat: Column, center_lon: float | Column, center_lat: float | Column,
                   radius_m: float = 6378100.0) -> Column:
    """Great-circle distance by the haversine formula."""
    lat1, lon1 = F.radians(F.lit(center_lat)), F.radians(F.lit(center_lon))
    lat2, lon2 = F.radians(lat), F.radians(lon)
    a = (F.pow(F.sin((lat2 - lat1) / 2), 2)
         + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2))
    return F.lit(2 * radius_m) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def geo_near(df: DataFrame, point: str, center: tuple[float, float], max_m: float,
             dist_col: str = "distance_m") -> DataFrame:
    """Rows whose ``[lon, lat]`` point lies within ``max_m`` metres, with the distance.

    A bounding-box pre-filter (cheap comparisons) runs before the trigonometry.
    """
    lon0, lat0 = center
    coords = F.col(point)
    valid = ((F.size(coords) == 2) & coords[0].isNotNull() & coords[1].isNotNull())
    angle = max_m / 6378100.0 * 1.01
    dlat = math.degrees(angle)
    lon, lat = coords[0], coords[1]
    box = lat.between(lat0 - dlat, lat0 + dlat)
    if abs(lat0) + dlat < 90:  # else the circle holds a pole, and with it every longitude
        # the widest longitude lies nearer the pole than the centre; 180 and -180 are the same meridian
        dlon = math.degrees(math.asin(min(1.0, math.sin(angle) / math.cos(math.radians(lat0)))))
        box = box & (F.abs(F.pmod(lon - lon0 + 180, F.lit(360.0)) - 180) <= dlon * 1.01)
    out = (df.filter(F.coalesce(valid, F.lit(False)))
           .filter(box)
           .withColumn(dist_col, geo_distance_m(lon, lat, lon0, lat0)))
    return out.filter(F.col(dist_col) <= max_m)


#: Pairs of points that one task compares, roughly.
TASK_PAIRS = 4_000_000


def near_pairs(df: DataFrame, key: str, point: str, max_m: float) -> DataFrame:
    """Each two rows whose ``[lon, lat]`` points lie within ``max_m`` metres, both ways round: key, neighbour, ``distance_m`` and ``rank``.

    The rank counts a key's neighbours, nearest first, then by neighbour; ``key`` is unique.

    Points fall into the cells of a grid whose bands of latitude are as high as the distance. A band has as many cells as
    fit, each as wide as the distance is at the band's end near the pole, and the bands at the poles have one. So a point's neighbours are
    in its own band and the next ones, at most one cell aside, across the date line too. Points that aren't on the globe take no part.

    Each point is sent to the cells around it, and those of a cell meet there, so that pairs are ranked where they are found and never
    move. Crowded cells are dealt over several tasks.
    """
    angle = max_m / 6378100.0 * 1.01
    high = math.degrees(angle)
    xy = df.select(key, F.col(point).alias("xy")).where(F.size("xy") == 2).select(key, F.col("xy")[0].alias("lon"), F.col("xy")[1].alias("lat"))
    xy = xy.where(F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90)).withColumn("band", F.floor((F.col("lat") + 90) / high))

    def cells(band: Column) -> Column:
        steepest = F.greatest(F.abs((band + 2) * high - 90), F.abs((band - 1) * high - 90))
        wide = F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(angle)) / F.cos(F.radians(steepest)))))
        return F.when(steepest + high < 90, F.greatest(F.floor(360 / wide), F.lit(1))).otherwise(1)

    def cell(band: Column) -> Column:
        return F.pmod(F.floor((F.col("lon") + 180) / 360 * cells(band)), cells(band))

    home = xy.withColumn("cell", cell(F.col("band")))
    around = xy.select(F.col(key).alias("neighbour"), "lon", "lat", F.explode(F.array(*[F.col("band") + i for i in (-1, 0, 1)])).alias("band"))
    around = around.withColumn("cell", F.explode(F.array_distinct(F.array(*[F.pmod(cell(F.col("band")) + i, cells(F.col("band"))) for i in (-1, 0, 1)]))))
    around = around.withColumnsRenamed({"lon": "other_lon", "lat": "other_lat"})

    met = home.groupBy("band", "cell").agg(F.count("*").alias("n")).join(around.groupBy("band", "cell").agg(F.count("*").alias("others")), ["band", "cell"])
    pairs = F.col("n") * F.col("others")
    crowded = met.where(pairs > TASK_PAIRS).select("band", "cell", F.least("n", F.ceil(pairs / TASK_PAIRS)).cast("int").alias("parts"))
    tasks = df.sparkSession.sparkContext.defaultParallelism + (met.agg(F.sum(pairs)).first()[0] or 0) // TASK_PAIRS
    parts, place = F.coalesce("parts", F.lit(1)), ["band", "cell", "part"]
    home = home.join(crowded, ["band", "cell"], "left").withColumn("part", F.pmod(F.xxhash64(key), parts).cast("int")).drop("parts")
    around = around.join(crowded, ["band", "cell"], "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")

    distance = geo_distance_m(F.col("other_lon"), F.col("other_lat"), F.col("lon"), F.col("lat"))
    near = (home.repartition(tasks, *place).join(around.repartition(tasks, *place).hint("merge"), place).where(F.col(key) != F.col("neighbour"))
            .select(*place, key, "neighbour", distance.alias("distance_m")).where(F.col("distance_m") <= max_m))
    nearest = Window.partitionBy(*place, key).orderBy("distance_m", "neighbour")
    return near.select(key, "neighbour", "distance_m", F.row_number().over(nearest).cast("int").alias("rank"))


def sort(df: DataFrame, *keys: Column) -> DataFrame:
    return df.orderBy(*keys)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, pos: str | None = None) -> DataFrame:
    """Sort then cap; planned as ``TakeOrderedAndProject`` (per-partition top-k)."""
    out = df.orderBy(*order_by).limit(k)
    if pos:
        w = Window.orderBy(*order_by)
        out = out.withColumn(pos, F.row_number().over(w))
    return out


def page(df: DataFrame, order_by: Sequence[Column], offset: int, size: int,
         pos: str | None = None) -> DataFrame:
    """``$skip`` / ``$limit`` paging over a total order."""
    out = df.orderBy(*order_by).limit(offset + size)
    if pos:
        out = out.withColumn(pos, F.row_number().over(Window.orderBy(*order_by)))
        return out.filter(F.col(pos) > offset)
    return out.offset(offset)


def page_from(df: DataFrame, key: str, start, size: int, pos: str | None = None) -> DataFrame:
    """Keyset page: the next ``size`` distinct keys at or after ``start``."""
    keys = df.select(key).filter(F.col(key).isNotNull() & (F.col(key) >= F.lit(start))).distinct()
    return top_k(keys, [F.col(key).asc()], size, pos)


def union_with(*dfs: DataFrame, tag: str | None = None, tags: Iterable[str] | None = None) -> DataFrame:
    """Bag union of differently shaped results, optionally tagged by source."""
    parts = list(dfs)
    if tag is not None:
        parts = [d.withColumn(tag, F.lit(t)) for d, t in zip(parts, list(tags))]
    out = parts[0]
    for d in parts[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def add_to_set(array: str | Column, values: str | Column) -> Column:
    """Append the values not yet present; existing duplicates stay as they are."""
    a = F.coalesce(col(array), F.array())
    v = F.coalesce(col(values), F.array())
    return F.concat(a, F.array_except(v, a))
