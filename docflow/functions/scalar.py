"""Scalar Column functions: dates, arithmetic, ids, map keys and dynamic values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def date_diff(start, end, unit: str) -> Column:
    """Unit boundaries crossed from ``start`` to ``end`` (``$dateDiff``), in UTC.

    Differences of truncated values: 31 Dec to 1 Jan is one year.
    """
    s, e = _c(start), _c(end)
    if unit == "year":
        return (F.year(e) - F.year(s)).cast("long")
    if unit == "month":
        return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("long")
    if unit == "day":
        return F.datediff(F.to_date(e), F.to_date(s)).cast("long")
    if unit in ("hour", "minute", "second"):
        us = {"hour": 3_600_000_000, "minute": 60_000_000, "second": 1_000_000}[unit]
        return (F.floor(F.unix_micros(e) / us) - F.floor(F.unix_micros(s) / us)).cast("long")
    raise ValueError(unit)


def date_shift(t, amount: int, unit: str) -> Column:
    """``$dateAdd`` / ``$dateSubtract`` (negative amount)."""
    return F.timestamp_add(unit.upper(), F.lit(amount), _c(t))


def decode_epoch_micros(c) -> Column:
    """Epoch microseconds to a timestamp at millisecond precision."""
    return F.timestamp_millis(F.floor(_c(c) / 1000).cast("long"))


def parse_timestamp(c, formats=("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
                                "yyyy-MM-dd'T'HH:mm:ssXXX", "yyyy-MM-dd'T'HH:mm:ss.SSS", "yyyy-MM-dd'T'HH:mm:ss",
                                "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")) -> Column:
    """Try ISO forms in order, with and without fraction and zone; null if none parse."""
    return F.coalesce(*[F.try_to_timestamp(_c(c), F.lit(f)) for f in formats])


def find_date(text, hour: int = 11, minute: int = 59) -> Column:
    """First ``m/d/y`` in a text at a fixed UTC time of day; years under 100 gain 2000; invalid gives null."""
    m = F.regexp_extract(_c(text), r"(\d{1,2})/(\d{1,2})/(\d{1,4})", 0)
    mo = F.regexp_extract(m, r"^(\d{1,2})/", 1).cast("int")
    d = F.regexp_extract(m, r"^\d{1,2}/(\d{1,2})/", 1).cast("int")
    y = F.regexp_extract(m, r"/(\d{1,4})$", 1).cast("int")
    year = F.when(y < 100, y + 2000).otherwise(y)
    text_ts = F.format_string("%04d-%02d-%02d %02d:%02d:00", year, mo, d, F.lit(hour), F.lit(minute))
    return F.when(m != "", F.try_to_timestamp(text_ts, F.lit("yyyy-MM-dd HH:mm:ss")))


def percent(n, total, digits: int = 2) -> Column:
    """``100 * n / total`` rounded half to even; null on a zero total."""
    return F.bround(F.try_divide(F.lit(100.0) * _c(n), _c(total)), digits)


def cond(test: Column, a, b=None) -> Column:
    """``$cond``; ``b=None`` plays the part of ``$$REMOVE``."""
    out = F.when(test, a)
    return out if b is None else out.otherwise(b)


def min_length(text, n: int = 25) -> Column:
    """Text of at least n code points."""
    return F.char_length(_c(text)) >= n


def derive_sku(name, model, id_) -> Column:
    """Short name (first 20 non-space characters plus ``_id``) and SKU ``<2 chars>-<model>-<id>``."""
    short = F.concat(F.substring(F.regexp_replace(_c(name), r"\s", ""), 1, 20), F.lit("_"), _c(id_).cast("string"))
    sku = F.concat_ws("-", F.substring(_c(name), 1, 2), _c(model).cast("string"), _c(id_).cast("string"))
    return F.struct(short.alias("short_name"), sku.alias("sku"))


def shift_id(c, delta: int, sep: str = "-") -> Column:
    """Arithmetic on the number after the separator: ``M-100`` shifted by -50 is ``M-50``."""
    head = F.split_part(_c(c), F.lit(sep), F.lit(1))
    num = F.split_part(_c(c), F.lit(sep), F.lit(2)).try_cast("long")
    return F.concat(head, F.lit(sep), (num + F.lit(delta)).cast("string"))


def bump_version(c) -> Column:
    """Raise the minor part of ``major.minor`` as an integer: ``1.9`` becomes ``1.10``."""
    major = F.split_part(_c(c), F.lit("."), F.lit(1))
    minor = F.split_part(_c(c), F.lit("."), F.lit(2)).cast("long")
    return F.concat(major, F.lit("."), (minor + 1).cast("string"))


def clean_keys(c) -> Column:
    """Index-name cleaning: ``:`` to ``-``, ``.`` to ``_``; ``@`` and ``,`` removed."""
    return F.translate(_c(c), ":.@,", "-_")


def clean_map_keys(c) -> Column:
    return F.transform_keys(_c(c), lambda k, v: clean_keys(k))


def clean_counter(c) -> Column:
    """Counters lose ``*`` and become integers (null when not a number)."""
    return F.regexp_replace(_c(c), r"\*", "").try_cast("long")


def merge_objects(a, b) -> Column:
    """Shallow map merge, right side wins on shared keys. A null side counts as empty; of two nulls nothing is left."""
    left = F.map_filter(_c(a), lambda k, v: ~F.map_contains_key(_c(b), k))
    return F.coalesce(F.map_concat(left, _c(b)), _c(a), _c(b))


def type_of(value) -> Column:
    """JSON type name of a variant value."""
    from docflow.functions.json import json_type

    return json_type(_c(value))


def strip(c) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` removes only spaces)."""
    return F.regexp_replace(_c(c), r"^\s+|\s+$", "")


def bind(fn, **values: Column) -> Column:
    """Evaluate ``values`` once per row and pass them to ``fn`` as fields of a struct.

    Expressions referenced from inside a higher-order function's lambda are evaluated
    again for every element; routing them through a one-element ``transform`` binds the
    computed values to a lambda variable instead.
    """
    bundle = F.array(F.struct(*[v.alias(k) for k, v in values.items()]))
    return F.element_at(F.transform(bundle, fn), 1)


def decode_epochs(df, suffixes=("date", "_at")):
    """Columns whose names end in one of ``suffixes`` hold epoch microseconds: make them timestamps (ms precision)."""
    cols = {c: decode_epoch_micros(F.col(c)) for c, t in df.dtypes
            if any(c.endswith(s) for s in suffixes) and t in ("bigint", "int")}
    return df.withColumns(cols) if cols else df


def to_entries(obj) -> Column:
    """``$objectToArray``: map to array of (key, value) structs."""
    return F.map_entries(_c(obj))


def from_entries(array) -> Column:
    """``$arrayToObject``: array of (key, value) structs to a map."""
    return F.map_from_entries(_c(array))


def zip_object(keys, values) -> Column:
    """``$zip`` into an object: two arrays to a map."""
    return F.map_from_arrays(_c(keys), _c(values))


def slice_first(array, n: int) -> Column:
    """``$slice``: the first n elements."""
    return F.slice(_c(array), 1, n)


def compact(array, field: str) -> Column:
    """``$filter`` dropping elements whose field is null."""
    return F.filter(_c(array), lambda e: e[field].isNotNull())
