"""Spark session settings and the shared working folder.

Jobs that write stored tables, extracts or checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``. On a local master with
no such setting (tests, a laptop) a fresh folder is made once per application.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "loanbook",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Session with the settings these jobs assume: AQE with skew-join
    splitting, UTC time, ANSI mode left on and the web UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """Folder under the cluster's shared checkpoint location.

    Reads ``spark.checkpoint.dir`` from the session. Only a local master may
    run without it; it then gets a fresh folder for the application.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            base = None
    if not base:
        app = sc.applicationId
        base = _LOCAL_DIRS.get(app)
        if base is None:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder all executors share")
            base = tempfile.mkdtemp(prefix="loanbook-")
            _LOCAL_DIRS[app] = base
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base.rstrip("/") + "/rdd-checkpoints")
    return "/".join([base.rstrip("/"), *parts])


def dataset_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder under the shared location for tables derived from ``data_dir``,
    so stored tables of different data folders never mix."""
    import hashlib
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return shared_dir(spark, "datasets", digest, *parts)
