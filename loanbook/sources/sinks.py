"""Headed CSV extracts for dashboards.

Extracts are small aggregates, so each is written as a single part file:
``coalesce(1)`` after the final sort keeps the sorted order, because
coalescing concatenates the sorted partitions in order. A rerun replaces
the folder. Never call this on loan-level rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv_extract(df: DataFrame, path: str) -> int:
    """Writes ``df`` as one headed CSV under ``path`` and returns its row count."""
    small = df.persist()
    try:
        n = small.count()
        (small.coalesce(1).write.mode("overwrite")
         .option("header", True).option("escape", '"').option("lineSep", "\r\n").csv(path))
    finally:
        small.unpersist()
    return n
