"""The stored loan book: numbered versions that each hold both tables.

A version is a folder ``v=<n>`` that every risk, exploration and training function
takes as its data folder. It holds a manifest of each table's buckets, and versions
share the buckets that don't differ. A version counts once its commit marker is
written, so all tables appear together or not at all.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanbook.sources import buckets
from loanbook.sources import tables as T
from loanbook.sources.store import _fs_and_path, remove

COMMIT_MARKER, BUCKETS = "_COMMITTED", "buckets"
KEYS = {"loans": "loan_id", "borrowers": "borrower_id", "quarantine": "loan_id"}


def _staged(spark: SparkSession, root: str) -> list[int]:
    fs, hroot = _fs_and_path(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(hroot)] if fs.exists(hroot) else []
    return sorted(int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit())


def _committed(spark: SparkSession, root: str) -> list[str]:
    """Folders of the committed versions, the newest last."""
    found = []
    for version in _staged(spark, root):
        path = f"{root.rstrip('/')}/v={version:020d}"
        fs, marker = _fs_and_path(spark, f"{path}/{COMMIT_MARKER}")
        if fs.exists(marker):
            found.append(path)
    return found


def committed_book(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed version, if any: the data folder to ask questions of."""
    return next(reversed(_committed(spark, root)), None)


def _tables(spark: SparkSession, path: str) -> dict[str, buckets.Table]:
    fs, hpath = _fs_and_path(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(hpath)]
    return {n.removesuffix(T.MANIFEST): buckets.read_manifest(spark, f"{path}/{n}") for n in names if n.endswith(T.MANIFEST)}


def stage_book(tables: dict[str, DataFrame], root: str,
               merge: Callable[[DataFrame | None, DataFrame, str], DataFrame] | None = None) -> str:
    """Puts ``tables`` (names as in KEYS) into a new version that isn't visible yet; returns its folder.

    They replace the present book's tables, or go into them by ``merge(stored rows, new
    rows, key)``. Either way only buckets whose rows differ are written.
    """
    root, spark = root.rstrip("/"), next(iter(tables.values())).sparkSession
    current, staged = committed_book(spark, root), _staged(spark, root)
    old = _tables(spark, current) if current else {}
    new = dict(old) if merge else {}
    for name, rows in tables.items():
        key, folder = KEYS[name], f"{root}/{BUCKETS}"
        new[name] = (buckets.upserted(old.get(name), rows, key, partial(merge, key=key), folder) if merge
                     else buckets.replaced(old.get(name), rows, key, folder))
    path = f"{root}/v={staged[-1] + 1 if staged else 0:020d}"
    for name, table in new.items():
        buckets.write_manifest(spark, table, f"{path}/{name}{T.MANIFEST}")
    return path


def same_rows(spark: SparkSession, one: str, other: str) -> bool:
    """Whether two versions hold the same tables with the same rows."""
    a, b = ({name: table.buckets for name, table in _tables(spark, path).items()} for path in (one, other))
    return a == b


def _drop_replaced(spark: SparkSession, root: str) -> None:
    """Keeps what the newest two versions use, as someone may still read the one before."""
    kept = [table for path in _committed(spark, root)[-2:] for table in _tables(spark, path).values()]
    buckets.drop_replaced(spark, f"{root}/{BUCKETS}", kept)


def publish(spark: SparkSession, path: str, summary: DataFrame) -> None:
    """Stores the load's summary beside the tables and makes the version visible."""
    summary.coalesce(1).write.parquet(f"{path}/summary.parquet")
    fs, marker = _fs_and_path(spark, f"{path}/{COMMIT_MARKER}")
    fs.create(marker, True).close()
    _drop_replaced(spark, path.rsplit("/", 1)[0])


def discard(spark: SparkSession, path: str) -> None:
    """Removes a version that this run staged and didn't publish."""
    remove(spark, path)
    _drop_replaced(spark, path.rsplit("/", 1)[0])
