"""Scan tables of nested documents (Parquet by default)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_documents(spark: SparkSession, path: str, format: str = "parquet",
                   schema: StructType | str | None = None, **options: str) -> DataFrame:
    """Scan a collection of nested documents; filters and projections reach the scan."""
    reader = spark.read.format(format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, schema: StructType | str, **options: str) -> DataFrame:
    """Load CSV files whose header names the fields, with a declared schema (no inference pass)."""
    return spark.read.options(header="true", **options).schema(schema).csv(path)


def read_delimited(spark: SparkSession, path: str, sep: str, fields, glob: str = "*") -> tuple[DataFrame, DataFrame]:
    """Load headerless delimited files by position with types; returns (good rows, quarantined lines).

    ``fields`` is a list of ``(name, type, value for a blank field or None)``; see
    ``docflow.sources.landing.parse_delimited``.
    """
    from docflow.sources.landing import lines, parse_delimited, read_landing

    return parse_delimited(lines(read_landing(spark, path, glob)), sep, fields)
