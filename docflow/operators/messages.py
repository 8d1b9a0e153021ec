"""Messages on topics: encoding rows as JSON and decoding them back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def encode_messages(df: DataFrame, topic: Column, key: str, id_field: str = "_id") -> DataFrame:
    """Rows as ``(topic, key, value)`` with a UTF-8 JSON value: ``_id`` plus every other column.

    Timestamps are ISO-8601 UTC text with microseconds, so decoding gives the row back;
    null fields are left out.
    """
    body = F.struct(F.col(key).alias(id_field), *[F.col(c) for c in df.columns if c != key])
    value = F.to_json(body, {"timestampFormat": ISO_MICROS, "ignoreNullFields": "true"})
    return df.select(topic.alias("topic"), F.col(key).cast("string").alias("key"), value.alias("value"))


def decode_messages(messages: DataFrame, schema: str, value: str = "value", options: dict | None = None) -> DataFrame:
    """Decode JSON values with a declared schema into columns (``__msg.*``)."""
    opts = {"timestampFormat": ISO_MICROS, **(options or {})}
    return messages.withColumn("__msg", F.from_json(F.col(value).cast("string"), schema, opts))
