"""docflow: Spark-native processing for nested documents, device telemetry and change feeds.

The package is a set of plain functions over DataFrames and Columns that compose with
``DataFrame.transform``.  Planning and execution are left to Spark: every operator is
declared with the DataFrame API so Catalyst can push filters and prune columns, and the
few Python paths (XML and HTML parsing, text embedding) run Arrow-batched inside tasks.

Layout:

* ``docflow.sources``   -- table readers, landing-file parsers and sinks (snapshots, upserts, JDBC, CSV).
* ``docflow.functions`` -- Column expressions (dates, JSON literals, ids, map cleaning).
* ``docflow.operators`` -- composable operators: queries, reshaping, aggregation, telemetry,
  updates, single view, change feeds, search and ingest.
* ``docflow.streaming`` -- Structured Streaming wrappers around the batch operators.
* ``docflow.plans``     -- named jobs that read a folder of tables and return a result.
"""

__version__ = "0.1.0"
