"""Intermediate tables on storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.session import shared_dir
from loanbook.sources.store import remove

BROADCAST_ROWS = 100_000
_SAVED: list[str] = []


def saved(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to a fresh folder under the shared checkpoint location
    and reads it back. Later steps then start from files, so a lost executor
    costs no earlier work and nothing is computed twice."""
    spark = df.sparkSession
    path = shared_dir(spark, "intermediate", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    _SAVED.append(path)
    return spark.read.schema(df.schema).parquet(path)


def saved_tables() -> int:
    """How many tables this process has saved and not dropped."""
    return len(_SAVED)


def drop_all_but_last(spark: SparkSession, since: int) -> None:
    """Removes the tables that this process has saved since there were ``since`` of them,
    but for the newest. Nothing may read the others any more."""
    for path in _SAVED[since:-1]:
        remove(spark, path)
    del _SAVED[since:-1]


def small(df: DataFrame) -> DataFrame:
    """Marks a saved table for a broadcast join if it has at most
    BROADCAST_ROWS rows; a larger one is joined by a shuffle."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
