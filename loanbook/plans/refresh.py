"""Whole refreshes of the stored book, with one row per loan.

Raw files repeat loans. Rows of a loan that agree in every cleaned column are stored
once; a loan whose rows disagree is quarantined beside the tables, with all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions import parsing as P
from loanbook.operators import clean as C
from loanbook.operators import feed as FD
from loanbook.operators.quality import check_constraints, load_summary
from loanbook.operators.segments import rates_by_dimension
from loanbook.plans.risk import read_book
from loanbook.schema import BORROWER_COLUMNS, LOAN_COLUMNS
from loanbook.session import dataset_dir
from loanbook.sources import tables as T
from loanbook.sources.book_store import committed_book, discard, publish, same_rows, stage_book
from loanbook.sources.csv import read_raw_csv
from loanbook.sources.store import intermediate

#: Raw columns that cleaning reads.
NEEDED_RAW_COLUMNS = ["id", "loan_amnt", "grade", "sub_grade", "int_rate", "purpose", "term", "issue_d", "loan_status", "annual_inc",
                      "emp_length", "home_ownership", "addr_state", "dti", "fico_range_low", "fico_range_high"]


def consistent_rows(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """One row for each key whose rows are all equal, and all rows of the other keys.

    A key's rows agree if the smallest equals the largest, which Spark combines
    before the shuffle, so an often repeated key is no hot spot.
    """
    row = F.struct(*rows.columns)
    ends = rows.groupBy(F.col(key).alias("key")).agg(F.min(row).alias("least"), F.max(row).alias("most"))
    others = ends.where("NOT least <=> most").select("key")
    return ends.where("least <=> most").select("least.*"), rows.join(others, F.col(key).eqNullSafe(F.col("key")), "left_semi")


def store_book(spark: SparkSession, cleaned: DataFrame, book_root: str) -> str:
    """Publishes cleaned rows (loan and borrower columns) as the new book; returns its folder.

    Quarantined rows are its table ``quarantine``. If nothing has changed since
    the last version, that one stays and its folder is returned.
    """
    cleaned = intermediate(cleaned, "cleaned")
    single, quarantined = consistent_rows(cleaned, "loan_id")
    single = intermediate(single, "single")
    current = committed_book(spark, book_root)
    path = stage_book({"loans": single.select(LOAN_COLUMNS), "borrowers": single.select(BORROWER_COLUMNS),
                       "quarantine": quarantined.select(cleaned.columns)}, book_root)
    loans, borrowers = T.loans(spark, path), T.borrowers(spark, path)
    broken = [r["constraint_name"] for r in check_constraints(loans, borrowers).where("n_violations > 0").collect()]
    if broken:
        discard(spark, path)
        raise ValueError(f"book not published, violated: {', '.join(broken)}")
    if current and same_rows(spark, current, path):
        discard(spark, path)
        return current
    publish(spark, path, load_summary(loans, borrowers))
    return path


def load_book_from_csv(spark: SparkSession, csv_dir: str, book_root: str) -> DataFrame:
    """Loads all headed raw CSV files under ``csv_dir`` into the book and returns it,
    one row per loan. Column order may differ between files."""
    raw = C.completed_rows(read_raw_csv(spark, csv_dir, NEEDED_RAW_COLUMNS))
    return read_book(spark, store_book(spark, raw.select(*C.book_columns()), book_root))


def with_feed_outcomes(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Cleaned rows of raw loans whose outcome is known: the newest one in the feed if
    final, else the file's own. Of equally new feed rows the first status in code-point order counts."""
    newest = [F.col("as_of").desc(), F.col("received_at").desc(), F.col("loan_status").asc_nulls_last()]
    latest = FD.newest_per_key(feed.select("loan_id", "as_of", "received_at", "loan_status"), ["loan_id"], newest)
    final = FD.completed_feed_status(latest).withColumnRenamed("status", "feed_status").withColumnRenamed("loan_id", "fed_id")
    own = F.when(C.is_completed("loan_status"), P.map_status("loan_status"))
    rows = raw.where(P.starts_with_digit("id")).select(*C.book_columns(own))
    joined = rows.join(final, rows["loan_id"] == final["fed_id"], "left")
    return joined.withColumn("status", F.coalesce("feed_status", "status")).where("status IS NOT NULL").select(rows.columns)


def refresh_book_report(spark: SparkSession, data_dir: str, book_root: str | None = None, min_purpose_loans: int = 1000,
                        min_state_loans: int = 5000) -> DataFrame:
    """Stores the raw file with the feed's outcomes as the book, then answers the grouped
    risk questions from it: loans and default rate by (dimension, value)."""
    cleaned = with_feed_outcomes(T.loan_file(spark, data_dir, NEEDED_RAW_COLUMNS), T.status_updates(spark, data_dir))
    stored = store_book(spark, cleaned, book_root or dataset_dir(spark, data_dir, "refreshed_book"))
    return rates_by_dimension(read_book(spark, stored), {"purpose": min_purpose_loans, "state": min_state_loans})
