"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "docflow", **conf: str) -> SparkSession:
    """Return a session with the settings the operators assume (UTC session zone, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Calendar operators (hour buckets, UTC dates) are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (the folder the cluster shares with every executor).
    Only a local-mode session without that setting gets a fresh private folder, as tests do;
    a cluster session without it is a configuration error.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if conf_dir:
        if not current:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = _LOCAL_DIRS.get(sc.applicationId)
    if folder is None:
        folder = tempfile.mkdtemp(prefix="docflow-")
        _LOCAL_DIRS[sc.applicationId] = folder
        sc.setCheckpointDir(folder)
    return folder


_LOCAL_DIRS: dict[str, str] = {}
