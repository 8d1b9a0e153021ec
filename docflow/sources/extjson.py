"""Exchange documents as JSON text with typed wrappers (``{"$date": ...}``).

The wrapping is derived from the schema and applied as Column expressions, so export and
import stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DataType, MapType, StringType, StructField, StructType,
                               TimestampNTZType, TimestampType)

DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _is_ts(dt: DataType) -> bool:
    return isinstance(dt, (TimestampType, TimestampNTZType))


def wrapped_type(dt: DataType) -> DataType:
    """The JSON-side type: timestamps become ``struct<$date: string>``."""
    if _is_ts(dt):
        return StructType([StructField("$date", StringType())])
    if isinstance(dt, StructType):
        return StructType([StructField(f.name, wrapped_type(f.dataType), True) for f in dt.fields])
    if isinstance(dt, ArrayType):
        return ArrayType(wrapped_type(dt.elementType), True)
    if isinstance(dt, MapType):
        return MapType(dt.keyType, wrapped_type(dt.valueType), True)
    return dt


def _needs(dt: DataType) -> bool:
    return wrapped_type(dt) != dt


def wrap(c: Column, dt: DataType) -> Column:
    if not _needs(dt):
        return c
    if _is_ts(dt):
        return F.when(c.isNotNull(), F.struct(F.date_format(c, DATE_FORMAT).alias("$date")))
    if isinstance(dt, StructType):
        return F.when(c.isNotNull(), F.struct(*[wrap(c[f.name], f.dataType).alias(f.name) for f in dt.fields]))
    if isinstance(dt, ArrayType):
        return F.transform(c, lambda e: wrap(e, dt.elementType))
    if isinstance(dt, MapType):
        return F.transform_values(c, lambda k, v: wrap(v, dt.valueType))
    return c


def unwrap(c: Column, dt: DataType) -> Column:
    if not _needs(dt):
        return c
    if _is_ts(dt):
        return F.to_timestamp(c["$date"], DATE_FORMAT).cast(dt)
    if isinstance(dt, StructType):
        return F.when(c.isNotNull(), F.struct(*[unwrap(c[f.name], f.dataType).alias(f.name) for f in dt.fields]))
    if isinstance(dt, ArrayType):
        return F.transform(c, lambda e: unwrap(e, dt.elementType))
    if isinstance(dt, MapType):
        return F.transform_values(c, lambda k, v: unwrap(v, dt.valueType))
    return c


def to_extended_json(df: DataFrame, as_: str = "doc") -> Column:
    """One JSON object per row holding every column; timestamps wrapped, null fields left out."""
    return F.to_json(F.struct(*[wrap(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])).alias(as_)


def from_extended_json(text: Column, schema: StructType) -> Column:
    """Parse extended JSON back into ``schema``, unwrapping ``$date`` (millisecond precision)."""
    parsed = F.from_json(text, wrapped_type(schema))
    return unwrap(parsed, schema)
