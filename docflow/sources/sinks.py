"""Sinks: whole tables, stream batches, upserts, materialized views, range exports and JDBC loads.

A table is a folder of plain Parquet folders. Each write goes to a new one, and Spark marks it
with a ``_SUCCESS`` file once it is whole. Readers take marked folders only, so they never see a
half-written table, a job never overwrites the path it is reading, and nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match ``pattern`` (with ``*``), in order."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place)
    return sorted(status.getPath().toString() for status in found or ())


def _whole(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` and were written to the end."""
    return [path.removesuffix("/_SUCCESS") for path in _folders(spark, f"{pattern}/_SUCCESS")]


def current_snapshot(spark: SparkSession, table_path: str) -> str | None:
    """Path of the table's newest whole copy, or None for a table never written."""
    return next(reversed(_whole(spark, f"{table_path}/version=*")), None)


def read_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    snap = current_snapshot(spark, table_path)
    return spark.read.parquet(snap) if snap else None


def write_snapshot(df: DataFrame, table_path: str, partition_by: Sequence[str] = (),
                   sort_within: Sequence[str] = ()) -> str:
    """Write ``df`` as the table's new copy, which readers take once it is whole; returns its path.

    Of two jobs that write the same version at once, one fails.
    """
    last = next(reversed(_folders(df.sparkSession, f"{table_path}/version=*")), "=0")
    path = f"{table_path}/version={int(last.rpartition('=')[2]) + 1:010d}"
    if sort_within:
        df = df.sortWithinPartitions(*partition_by, *sort_within)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return path


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Keep the rows of one stream batch. A batch that is kept already changes nothing when it comes again."""
    if partition_by and df.isEmpty():  # Spark would store no file to tell the columns
        return
    if not _whole(df.sparkSession, f"{path}/batch={batch_id}/try=*"):
        df.write.partitionBy(*partition_by).parquet(f"{path}/batch={batch_id}/try={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of all batches that ``write_batch`` kept, each batch once; None if there are none."""
    kept = {folder.split("/")[-2]: folder for folder in _whole(spark, f"{path}/batch=*/try=*")}
    return spark.read.option("basePath", path).parquet(*kept.values()).drop("batch", "try") if kept else None


def write_documents(df: DataFrame, target: str, mode: str = "append", format: str = "parquet") -> str:
    """Append documents in bulk, or replace the target's contents with a result (``mode='replace'``).

    Replacing writes a new copy of the table (see ``write_snapshot``), so the previous contents
    are never deleted or overwritten in place.
    """
    if mode == "replace":
        return write_snapshot(df, target)
    if mode not in ("append", "errorifexists"):
        raise ValueError("mode must be 'append', 'errorifexists' or 'replace'")
    df.write.mode(mode).format(format).save(target)
    return target


def upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``$merge``: rows of ``source`` replace target rows with the same keys; the rest are inserted."""
    if target is None:
        return source
    new = source.select(*[F.col(k).alias(f"__{k}") for k in keys])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])  # a null key is a key as well
    kept = target.join(new, same, "left_anti")
    return kept.unionByName(source, allowMissingColumns=True)


def upsert_table(source: DataFrame, table_path: str, keys: Sequence[str]) -> DataFrame:
    """Upsert into a table and return its new copy as a DataFrame."""
    spark = source.sparkSession
    return spark.read.parquet(write_snapshot(upsert(read_table(spark, table_path), source, keys), table_path))


def refresh_view(source: DataFrame, view_path: str, predicate, keys: Sequence[str],
                 fields: Sequence[str] | None = None) -> DataFrame:
    """Materialize a filtered view by upsert; rows that stop matching stay in the view."""
    rows = source.filter(predicate)
    if fields:
        rows = rows.select(*fields)
    return upsert_table(rows, view_path, keys)


def define_view(name: str, df: DataFrame) -> DataFrame:
    """Name a filter or join for reuse from SQL."""
    df.createOrReplaceTempView(name)
    return df


def range_bounds(df: DataFrame, key: str, n_files: int) -> DataFrame:
    """``(lo, w)`` for n equal-width key ranges ``(lo + i*w, lo + (i+1)*w]`` (one aggregate row)."""
    return (df.agg((F.min(key) - 1).alias("lo"), F.max(key).alias("hi"))
            .withColumn("w", F.greatest(F.ceil((F.col("hi") - F.col("lo")) / F.lit(n_files)), F.lit(1)).cast("long")))


def export_csv(df: DataFrame, key: str, n_files: int, path: str, drop: Sequence[str] = ("_id",)) -> DataFrame:
    """Write ``n_files`` CSV files by equal-width key ranges, one header per file.

    The two bounds come from one aggregate; each row's file number is then a Column
    expression, and the data is partitioned by it so every file is written by one task
    with one header. A range without rows gets a file that holds only the header.
    Returns per-file counts and first and last keys.
    """
    b = range_bounds(df, key, n_files).first()
    if b["lo"] is None:
        lo, w = 0, 1
    else:
        lo, w = int(b["lo"]), int(b["w"])
    fno = F.least(F.greatest(F.ceil((F.col(key) - F.lit(lo)) / F.lit(w)) - 1, F.lit(0)), F.lit(n_files - 1)).cast("int")
    tagged = df.withColumn("file_no", fno)
    body = tagged.drop(*[c for c in drop if c in tagged.columns])
    (body.repartition(n_files, "file_no").sortWithinPartitions(key)
     .write.mode("errorifexists").option("header", True).partitionBy("file_no").csv(path))
    spark = df.sparkSession
    grid = spark.range(n_files).select(F.col("id").cast("int").alias("file_no"))
    stats = tagged.groupBy("file_no").agg(F.min(key).alias("first_card"), F.max(key).alias("last_card"),
                                          F.count(F.lit(1)).alias("rows"))
    columns = body.drop("file_no")
    for row in grid.join(stats, "file_no", "left_anti").collect():  # at most n_files
        columns.limit(0).coalesce(1).write.option("header", True).csv(f"{path}/file_no={row['file_no']}")
    return (grid.join(F.broadcast(stats), "file_no", "left")
            .select("file_no", "first_card", "last_card", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def write_clustered(df: DataFrame, path: str, time: str, keys: Sequence[str], date_col: str = "reading_date",
                    partitions: int | None = None) -> str:
    """Lay a table out by UTC date partitions, sorted within files by series key and time.

    Date partitions prune time-range scans; sorting by key then time gives tight Parquet
    min/max statistics so key filters skip row groups.  Rows are range-partitioned on
    (date, key, time), so a large day, or one device's share of it, spreads over many
    tasks and files instead of landing in one.
    """
    out = df.withColumn(date_col, F.to_date(F.col(time)))
    order = [date_col, *keys, time]
    parted = out.repartitionByRange(partitions, *order) if partitions else out.repartitionByRange(*order)
    parted.sortWithinPartitions(*order).write.mode("errorifexists").partitionBy(date_col).parquet(path)
    return path


def write_tables(tables: dict[str, DataFrame], url: str, order: Sequence[str],
                 primary_keys: dict[str, Sequence[str]] | None = None,
                 foreign_keys: dict[str, tuple[str, Sequence[str]]] | None = None,
                 batchsize: int = 10_000, properties: dict[str, str] | None = None) -> dict[str, str]:
    """Create and bulk-load a table family over JDBC, parents first.

    Tables are created by Spark with declared column types (an existing table is an error,
    never dropped), then primary and foreign keys are declared with plain DDL through the
    driver's own connection.  Returns the DDL run.
    """
    props = dict(properties or {})
    ddl = {}
    for name in order:
        tables[name].write.mode("errorifexists").option("batchsize", batchsize).jdbc(url, name, properties=props)
    spark = next(iter(tables.values())).sparkSession
    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url)
    try:
        stmt = conn.createStatement()
        for name in order:
            pk = (primary_keys or {}).get(name)
            if pk:
                sql = f"ALTER TABLE {name} ADD CONSTRAINT pk_{name} PRIMARY KEY ({', '.join(pk)})"
                stmt.executeUpdate(sql)
                ddl[f"pk_{name}"] = sql
        for name in order:
            fk = (foreign_keys or {}).get(name)
            if fk:
                parent, cols = fk
                sql = (f"ALTER TABLE {name} ADD CONSTRAINT fk_{name} FOREIGN KEY ({', '.join(cols)}) "
                       f"REFERENCES {parent} ({', '.join((primary_keys or {})[parent])})")
                stmt.executeUpdate(sql)
                ddl[f"fk_{name}"] = sql
        stmt.close()
    finally:
        conn.close()
    return ddl


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, num_partitions: int = 8,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a relational table with partition bounds; dates widen to timestamps."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    df = reader.load()
    for f in df.schema.fields:
        if f.dataType.typeName() == "date":
            df = df.withColumn(f.name, F.col(f.name).cast("timestamp"))
    return df
