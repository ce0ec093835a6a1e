"""Readers for the stored tables of a loan book.

Each table lives at ``<data_dir>/<name>.parquet``, or in buckets that a manifest in
``data_dir`` names (see ``loanbook.sources.book_store``). Readers select only the
columns a job needs, so the scan's ``ReadSchema`` stays narrow and filters
reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.sources import buckets, store

MANIFEST = ".buckets.parquet"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _manifest(spark: SparkSession, data_dir: str, name: str) -> str | None:
    path = f"{data_dir.rstrip('/')}/{name}{MANIFEST}"
    return path if store.table_exists(spark, path) else None


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    manifest = _manifest(spark, data_dir, name)
    df = buckets.read(spark, buckets.read_manifest(spark, manifest)) if manifest else spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def table_state(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Names, sizes and times of the files that make up a table; it changes when the table does."""
    return store.folder_state(spark, _manifest(spark, data_dir, name) or table_path(data_dir, name))


def loans(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "loans", columns)


def borrowers(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "borrowers", columns)


def loan_file(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "loan_file", columns)


def status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "status_updates")


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scores")
