"""Status-feed jobs: oracles, idempotent upserts and the incremental load."""

import pytest
from pyspark.sql import functions as F

from loanbook.operators import feed as FD
from loanbook.plans import feed
from loanbook.schema import STATUS_FEED_SCHEMA
from loanbook.sources import buckets, store
from loanbook.sources import tables as T
from loanbook.sources.book_store import committed_book
from oracle import assert_matches, duck

CASES = {
    "latest_loan_status": (lambda s, d: feed.latest_loan_status(s, d, None), FD.LATEST_LOAN_STATUS_SQL),
    "status_transition_counts": (feed.status_transition_counts, FD.STATUS_TRANSITION_COUNTS_SQL),
    "monthly_status_counts": (feed.monthly_status_counts, FD.MONTHLY_STATUS_COUNTS_SQL),
    "newly_completed_loans": (feed.newly_completed_loans, FD.NEWLY_COMPLETED_LOANS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_query_matches_sql(spark, data_root, name, scale, scratch_dir):
    fn, sql = CASES[name]
    data_dir = f"{data_root}/{scale}"
    if name == "latest_loan_status":
        got = feed.latest_loan_status(spark, data_dir, f"{scratch_dir}/latest").toPandas()
    else:
        got = fn(spark, data_dir).toPandas()
    assert_matches(got, duck(data_dir, sql), ordered=False)


def test_merge_rerun_and_late_rows(spark, scratch_dir):
    root = f"{scratch_dir}/latest"
    early = spark.createDataFrame(
        [(1, "2019-02-01", "Current", 10.0, 0.0, "2019-03-02 00:00:00"),
         (1, "2019-02-01", "Current", 10.0, 0.0, "2019-03-02 00:00:00"),  # repeated delivery
         (2, "2019-03-01", "Charged Off", None, 5.0, "2019-04-02 00:00:00")],
        "loan_id long, as_of string, loan_status string, total_pymnt double, recoveries double, received_at string",
    ).select("loan_id", F.to_date("as_of").alias("as_of"), "loan_status", "total_pymnt", "recoveries",
             F.to_timestamp("received_at").alias("received_at"))
    first = sorted(feed.merge_latest_status(spark, early, root).collect())
    again = sorted(feed.merge_latest_status(spark, early, root).collect())
    assert first == again and len(first) == 2
    # A late row with a newer month wins; a late row with an older month never does.
    late = spark.createDataFrame(
        [(1, "2019-03-01", "Fully Paid", 20.0, 0.0, "2019-09-01 00:00:00"),
         (2, "2019-01-01", "Current", 1.0, 0.0, "2019-12-01 00:00:00")],
        "loan_id long, as_of string, loan_status string, total_pymnt double, recoveries double, received_at string",
    ).select("loan_id", F.to_date("as_of").alias("as_of"), "loan_status", "total_pymnt", "recoveries",
             F.to_timestamp("received_at").alias("received_at"))
    rows = {r["loan_id"]: r for r in feed.merge_latest_status(spark, late, root).collect()}
    assert rows[1]["loan_status"] == "Fully Paid" and rows[2]["loan_status"] == "Charged Off"
    assert rows[2]["total_pymnt"] is None
    assert store.versions(spark, f"{root}/manifest") == [0, 1]  # the rerun has written nothing
    assert sorted(buckets.read_latest(spark, root, STATUS_FEED_SCHEMA).collect()) == sorted(rows.values())


def test_transition_counts_ignore_arrival_order(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    base = sorted(feed.status_transition_counts(spark, data_dir).collect())
    feed_rows = spark.read.parquet(f"{data_dir}/status_updates.parquet")
    shuffled = FD.status_transitions(feed_rows.repartition(7).unionByName(feed_rows.limit(50)))
    assert sorted(shuffled.collect()) == base


def test_incremental_load_stores_one_row_per_loan(spark, data_root, scratch_dir):
    data_dir, root = f"{data_root}/sf0.01", f"{scratch_dir}/book"
    new_rows = feed.incremental_book_load(spark, data_dir, root)
    stored = T.loans(spark, committed_book(spark, root))
    ids = new_rows.select("loan_id").distinct().count()
    assert new_rows.count() > ids == stored.count() == stored.select("loan_id").distinct().count()
    assert {r["status"] for r in new_rows.select("status").distinct().collect()} <= {"paid", "default"}
