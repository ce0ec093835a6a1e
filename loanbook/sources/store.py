"""Numbered versions and intermediate tables on storage that all executors share.

Versions are folders, ``<root>/v=00000000000000000007`` and so on. Readers take the
highest one whose write finished (Spark leaves a ``_SUCCESS`` marker after the job
commit). A failed write therefore never shows up half done, and writing the same
version number again replaces it, which makes a replayed streaming batch idempotent.

Listing goes through the Hadoop file system of the path, so the same code
works on a local folder and on the cluster's shared storage.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from loanbook.session import shared_dir

ROWS_A_CORE = 20_000  # fewer take less time to scan than a further task takes to start


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def intermediate(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to a fresh folder all executors share and reads it back."""
    path = shared_dir(df.sparkSession, "intermediate", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt_evenly(stored: DataFrame) -> DataFrame:
    """The rows of a stored table in equal shares for all cores. A fit scans its rows hundreds of times and each
    scan lasts as long as its largest task, but files seldom cut a table that way. Few rows stay as they are."""
    cores = stored.sparkSession.sparkContext.defaultParallelism
    return stored.repartition(cores) if stored.count() >= ROWS_A_CORE * cores else stored


def folder_state(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and times of the files in a folder, or of a single file."""
    fs, hpath = _fs_and_path(spark, path)
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(hpath)))


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return fs.exists(hpath)


def remove(spark: SparkSession, path: str) -> None:
    """Deletes a folder. Only for what the same run has written."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs_and_path(spark, path)
    return [s.getPath().toString() for s in fs.listStatus(hpath) if s.isDirectory()] if fs.exists(hpath) else []


def committed_parts(spark: SparkSession, root: str, name: str = "v") -> dict[int, str]:
    """Numbered sub-folders ``<name>=<n>`` of ``root`` whose write finished, by number."""
    pattern = re.compile(rf"^{re.escape(name)}=(\d+)$")
    fs, hroot = _fs_and_path(spark, root)
    if not fs.exists(hroot):
        return {}
    found = {}
    for status in fs.listStatus(hroot):
        m = pattern.match(status.getPath().getName())
        if m and status.isDirectory() and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found[int(m.group(1))] = status.getPath().toString()
    return dict(sorted(found.items()))


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers under ``root``, ascending."""
    return list(committed_parts(spark, root, "v"))


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:020d}"


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    """Highest committed version, or the highest below ``below`` when given."""
    vs = [v for v in versions(spark, root) if below is None or v < below]
    return vs[-1] if vs else None
