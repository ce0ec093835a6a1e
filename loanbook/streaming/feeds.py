"""Streaming jobs: the status feed and quarterly raw files as they arrive.

Each job reads its source as a file stream with a fixed schema and applies
every micro-batch in ``foreachBatch``. Progress lives in the checkpoint
folder, so a restarted job resumes after the last committed batch. A batch
that is replayed after a failure writes to the same numbered folder as
before (``v=<batch id>`` or ``batch=<batch id>``), replacing any partial
write, so no row is lost or applied twice.

Upserts merge a batch into the previous version of a stored table with the
order-free "newest row per key" operators of ``loanbook.operators.feed``, so
late and repeated deliveries are applied in their own month and counted once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import clean as C
from loanbook.operators import feed as FD
from loanbook.schema import LOAN_COLUMNS, LOANS_SCHEMA, STATUS_FEED_SCHEMA
from loanbook.sources import buckets, store
from loanbook.sources.csv import stream_raw_csv


def read_feed_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(STATUS_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _run(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint_dir: str) -> None:
    """Processes everything available now, then stops."""
    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_upsert_stream(stream: DataFrame, table_root: str, checkpoint_dir: str,
                      merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
    """Merges each batch into the stored table as version ``<batch id>``. Only buckets
    with a changed loan are written."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        buckets.upsert(batch.select(FD.FEED_COLUMNS), table_root, "loan_id", merge, batch_id)

    _run(stream, apply, checkpoint_dir)


def stream_latest_status(spark: SparkSession, source_dir: str, table_root: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keeps the newest status per loan from feed files as they arrive and
    returns the stored table after everything available was applied."""
    run_upsert_stream(read_feed_stream(spark, source_dir, max_files_per_trigger), table_root,
                      checkpoint_dir, FD.upsert_latest)
    return buckets.read_latest(spark, table_root, STATUS_FEED_SCHEMA)


def stream_monthly_status_counts(spark: SparkSession, source_dir: str, table_root: str, checkpoint_dir: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Loans per snapshot month and status from feed files as they arrive.

    The stream keeps one row per loan and month (the one received last), so a
    late row lands in its own month and may change a loan's status there;
    counts are then a small aggregate over that stored table.
    """
    run_upsert_stream(read_feed_stream(spark, source_dir, max_files_per_trigger), table_root,
                      checkpoint_dir, FD.upsert_monthly)
    return FD.monthly_status_counts(buckets.read_latest(spark, table_root, STATUS_FEED_SCHEMA))


def read_stream_loans(spark: SparkSession, table_root: str) -> DataFrame:
    """Loan rows of every committed batch of the raw-file stream."""
    parts = list(store.committed_parts(spark, table_root, "batch").values())
    if not parts:
        return spark.createDataFrame([], LOANS_SCHEMA)
    return spark.read.schema(LOANS_SCHEMA).parquet(*parts).select(*LOAN_COLUMNS)


def stream_clean_loans(spark: SparkSession, source_dir: str, table_root: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = 1) -> DataFrame:
    """Cleans each new raw CSV file once and appends its loans to the stored
    table; returns all loans stored so far."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        C.clean_loans(batch).write.mode("overwrite").parquet(f"{table_root.rstrip('/')}/batch={batch_id}")

    _run(stream_raw_csv(spark, source_dir, max_files_per_trigger), apply, checkpoint_dir)
    return read_stream_loans(spark, table_root)
