"""Streaming sources over table folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table.

    ``path`` is a folder of Parquet files, or one ``<name>.parquet`` file (streamed from its
    folder with a file-name filter).  The schema comes from the files present at start.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.getFileStatus(place).isFile():
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
