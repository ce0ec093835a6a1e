"""Jobs over the status feed: current status per loan, roll rates and the
incremental load of loans that closed after the raw file was cut.

Stored results live under the shared folder the session names in
``spark.checkpoint.dir``, one folder per data folder (see
``loanbook.session.dataset_dir``), in buckets by loan (see
``loanbook.sources.buckets``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.functions import parsing as P
from loanbook.operators import clean as C
from loanbook.operators import feed as FD
from loanbook.operators import outcomes as O
from loanbook.operators import reconciliation as R
from loanbook.operators.quality import load_summary
from loanbook.session import dataset_dir
from loanbook.sources import buckets, store
from loanbook.sources import tables as T
from loanbook.sources.book_store import committed_book, discard, publish, same_rows, stage_book
from loanbook.sources.sinks import write_csv_extract


def merge_latest_status(spark: SparkSession, updates: DataFrame, table_root: str) -> DataFrame:
    """Upserts feed rows into the stored latest-status table and returns it. Only
    buckets with a changed loan are written; merging the same rows again writes nothing."""
    return buckets.upsert(updates.select(FD.FEED_COLUMNS), table_root, "loan_id", FD.upsert_latest)


def latest_loan_status(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Current row per loan after merging the whole feed into the stored table."""
    table_root = table_root or dataset_dir(spark, data_dir, "latest_loan_status")
    return merge_latest_status(spark, T.status_updates(spark, data_dir), table_root)


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.status_transitions(T.status_updates(spark, data_dir))


def monthly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the streaming monthly counts, over the whole feed."""
    return FD.monthly_status_counts(FD.monthly_snapshots(T.status_updates(spark, data_dir)))


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.read_table(spark, data_dir, "principal_ledger")


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = T.loan_file(spark, data_dir, ["id", "issue_d", "loan_status"])
    return O.vintage_curves(raw, T.status_updates(spark, data_dir), _ledger(spark, data_dir))


def recovery_rate_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = T.loan_file(spark, data_dir, ["id", "grade"])
    return O.recovery_rate_by_grade(T.status_updates(spark, data_dir), _ledger(spark, data_dir), raw)


def recovery_time_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = T.loan_file(spark, data_dir, ["id", "grade"])
    return O.recovery_time_curve(_ledger(spark, data_dir), T.read_table(spark, data_dir, "recovery_payments"), raw)


def status_roll_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.status_roll_rate_matrix(T.status_updates(spark, data_dir), _ledger(spark, data_dir))


def expected_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.expected_loss(T.loan_file(spark, data_dir), T.status_updates(spark, data_dir), _ledger(spark, data_dir))


def newly_completed_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = T.loan_file(spark, data_dir, ["id", "loan_amnt", "grade", "sub_grade", "int_rate", "purpose",
                                        "term", "issue_d", "loan_status"])
    return FD.newly_completed_loans(raw, FD.latest_status(T.status_updates(spark, data_dir)))


def incremental_book_load(spark: SparkSession, data_dir: str, book_root: str | None = None) -> DataFrame:
    """Brings loans that the feed shows as closed into the stored book.

    Returns the typed rows of newly completed loans (one per matched raw row). The
    book that the load job published gets one row per such loan, and its borrower; an
    outcome that the feed has corrected since is replaced. A rerun that would change
    nothing writes nothing. Without a published book, one starts from these loans.
    """
    book_root = book_root or dataset_dir(spark, data_dir, "book")
    new_loans = store.intermediate(newly_completed_loans(spark, data_dir), "newly_completed")
    raw = T.loan_file(spark, data_dir).filter(P.starts_with_digit("id"))
    new_borrowers = raw.select(*C.borrower_columns()).join(new_loans.select("borrower_id"), "borrower_id", "left_semi")
    current = committed_book(spark, book_root)
    path = stage_book({"loans": new_loans, "borrowers": new_borrowers}, book_root, FD.upsert_rows)
    if current and same_rows(spark, current, path):
        discard(spark, path)
    else:
        publish(spark, path, load_summary(T.loans(spark, path), T.borrowers(spark, path)))
    return new_loans


def reconcile_loan_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lists every loan on which the sources contradict each other, with what is wrong, and
    writes the number of loans per problem as the headed CSV ``record_problems``."""
    out_dir = out_dir or dataset_dir(spark, data_dir, "reconciliation")
    problems = store.intermediate(R.record_problems(
        T.loan_file(spark, data_dir, ["id", "loan_status"]), T.status_updates(spark, data_dir), _ledger(spark, data_dir),
        T.read_table(spark, data_dir, "recovery_payments")), "record_problems")
    write_csv_extract(R.problem_counts(problems), f"{out_dir.rstrip('/')}/record_problems")
    return problems
