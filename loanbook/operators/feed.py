"""Operators over the monthly status feed of open loans.

The feed (``loan_id, as_of, loan_status, total_pymnt, recoveries,
received_at``) arrives out of order and with repeated deliveries. Every
operator here is order-free: the newest snapshot is chosen by ``as_of`` and
then ``received_at``, never by arrival position, so replaying or reordering
the feed gives the same result.

All work is keyed by ``loan_id``, which holds one to three snapshots per loan,
so the shuffles are evenly spread. "Keep the newest row per key" is a
``row_number() == 1`` window, which Spark plans with a partial group limit
before the shuffle, so repeated rows are thinned map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import parsing as P
from loanbook.operators import clean as C
from loanbook.schema import COMPLETED_RAW_STATUSES, STATUS_FEED_SCHEMA

FEED_COLUMNS = [f.name for f in STATUS_FEED_SCHEMA.fields]
# Newest first; the trailing columns only make the choice among exact ties repeatable.
def newest_first() -> list[Column]:
    return [F.col("as_of").desc(), F.col("received_at").desc(), F.col("loan_status").desc(),
            F.col("total_pymnt").desc_nulls_last(), F.col("recoveries").desc_nulls_last()]


def newest_per_key(feed: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first row in ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (feed.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))


def latest_status(feed: DataFrame) -> DataFrame:
    """One row per loan: its snapshot with the latest ``as_of``, ties broken by
    the latest ``received_at``. Exact repeats collapse to one row."""
    return newest_per_key(feed.select(*FEED_COLUMNS), ["loan_id"], newest_first())


def upsert_latest(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merges feed rows into a latest-status table keyed by ``loan_id``.

    The newer row wins whichever side it comes from, so merging the same
    updates twice leaves the table unchanged.
    """
    rows = updates.select(*FEED_COLUMNS)
    if current is not None:
        rows = current.select(*FEED_COLUMNS).unionByName(rows)
    return latest_status(rows)


def monthly_snapshots(feed: DataFrame) -> DataFrame:
    """One row per loan and snapshot month: the one received last."""
    return newest_per_key(feed.select(*FEED_COLUMNS), ["loan_id", "as_of"], newest_first()[1:])


def upsert_monthly(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merges feed rows into a table keyed by ``(loan_id, as_of)``; idempotent."""
    rows = updates.select(*FEED_COLUMNS)
    if current is not None:
        rows = current.select(*FEED_COLUMNS).unionByName(rows)
    return monthly_snapshots(rows)


def monthly_status_counts(snapshots: DataFrame) -> DataFrame:
    """Distinct loans per snapshot month and status, from one row per
    ``(loan_id, as_of)``; the few (month, status) cells combine map-side."""
    return (snapshots.groupBy("as_of", "loan_status")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_loans")))


def status_transitions(feed: DataFrame) -> DataFrame:
    """Roll-rate counts between consecutive snapshots of each loan.

    One shuffle by ``loan_id``: rows are sorted by month and, within a month,
    newest arrival first. The first row of each month is that month's
    snapshot; the status of the previous kept snapshot is then a ``lag`` over
    the same partitioning and order, so no second shuffle or sort is needed.
    """
    w_all = Window.partitionBy("loan_id").orderBy(F.col("as_of"), *newest_first()[1:])
    firsts = (feed.select("loan_id", "as_of", "received_at", "loan_status", "total_pymnt", "recoveries")
              .withColumn("_prev_month", F.lag("as_of").over(w_all))
              .filter(F.col("_prev_month").isNull() | (F.col("_prev_month") != F.col("as_of"))))
    w_snap = Window.partitionBy("loan_id").orderBy("as_of")
    pairs = (firsts.select("loan_status", F.lag("loan_status").over(w_snap).alias("from_status"))
             .filter(F.col("from_status").isNotNull()))
    return (pairs.groupBy("from_status", F.col("loan_status").alias("to_status"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_transitions")))


def completed_feed_status(latest: DataFrame) -> DataFrame:
    """Loans whose newest snapshot is a completed outcome, with the typed status."""
    return (latest.filter(F.col("loan_status").isin(*COMPLETED_RAW_STATUSES))
            .select("loan_id", P.map_status("loan_status").alias("status")))


def newly_completed_loans(raw: DataFrame, latest: DataFrame) -> DataFrame:
    """Typed loan rows for raw loans the file shows as open but the feed has
    since closed. One row per matched raw row, repeats kept.

    Both sides grow with the book, so this is a shuffle join on ``loan_id``;
    adaptive execution turns it into a broadcast when the closed set is small.
    """
    open_rows = raw.filter(P.starts_with_digit("id") & ~C.is_completed("loan_status"))
    typed = open_rows.select(*C.loan_terms())
    joined = typed.join(completed_feed_status(latest), "loan_id", "inner")
    return joined.select("loan_id", "borrower_id", "amount", "grade", "sub_grade", "int_rate",
                         "purpose", "term", "issue_date", "status")


def upsert_rows(stored: DataFrame | None, new_rows: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: a new row where there is one, else the stored one. Of new
    rows that share a key and differ, the last in column order is taken."""
    rows = new_rows.withColumn("_new", F.lit(1))
    if stored is not None:
        rows = rows.unionByName(stored.withColumn("_new", F.lit(0)))
    order = [F.col("_new").desc(), *[F.col(c).desc_nulls_last() for c in new_rows.columns]]
    return newest_per_key(rows, [key], order).drop("_new")


LATEST_LOAN_STATUS_SQL = """
SELECT loan_id, as_of, loan_status, total_pymnt, recoveries, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY as_of DESC, received_at DESC,
                                   loan_status DESC, total_pymnt DESC NULLS LAST,
                                   recoveries DESC NULLS LAST) AS rn
      FROM status_updates)
WHERE rn = 1
"""

STATUS_TRANSITION_COUNTS_SQL = """
WITH snap AS (
  SELECT loan_id, as_of, loan_status
  FROM (SELECT *, row_number() OVER (PARTITION BY loan_id, as_of ORDER BY received_at DESC,
                                     loan_status DESC) AS rn
        FROM status_updates)
  WHERE rn = 1),
pairs AS (
  SELECT lag(loan_status) OVER (PARTITION BY loan_id ORDER BY as_of) AS from_status,
         loan_status AS to_status
  FROM snap)
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS n_transitions
FROM pairs WHERE from_status IS NOT NULL
GROUP BY from_status, to_status
"""

MONTHLY_STATUS_COUNTS_SQL = """
WITH snap AS (
  SELECT loan_id, as_of, loan_status
  FROM (SELECT *, row_number() OVER (PARTITION BY loan_id, as_of ORDER BY received_at DESC,
                                     loan_status DESC) AS rn
        FROM status_updates)
  WHERE rn = 1)
SELECT as_of, loan_status, CAST(count(*) AS BIGINT) AS n_loans
FROM snap GROUP BY as_of, loan_status
"""

NEWLY_COMPLETED_LOANS_SQL = f"""
WITH latest AS ({LATEST_LOAN_STATUS_SQL}),
open_rows AS (
  SELECT {C.LOAN_TERMS_SQL}
  FROM loan_file
  WHERE regexp_matches(id, '^[0-9]')
    AND (loan_status IS NULL OR loan_status NOT IN ('Fully Paid', 'Charged Off')))
SELECT o.*, CASE WHEN l.loan_status = 'Fully Paid' THEN 'paid' ELSE 'default' END AS status
FROM open_rows o JOIN latest l ON l.loan_id = o.loan_id
WHERE l.loan_status IN ('Fully Paid', 'Charged Off')
"""
