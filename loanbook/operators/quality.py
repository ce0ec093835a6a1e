"""Data-quality checks of the declared keys and rules, and the load summary.

Parquet enforces no constraint, so each declared rule becomes a count of
violating rows. Nothing is removed or repaired. Key checks pre-aggregate per
key before any shuffle-heavy step, so a key repeated in a large share of the
rows is combined map-side rather than sent to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.rates import n_defaults, pct
from loanbook.schema import LOAN_STATUSES

CONSTRAINTS = [
    "borrowers_pk_not_null", "borrowers_pk_unique", "loans_pk_not_null", "loans_pk_unique",
    "loans_borrower_not_null", "loans_status_not_null", "loans_status_domain", "loans_borrower_fk",
]


def _key_stats(df: DataFrame, key: str) -> DataFrame:
    """One row: NULL keys, and rows minus distinct non-NULL keys."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(key)).alias("dupes"))


def check_constraints(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """One row per constraint with its count of violating rows; all eight always present."""
    b = _key_stats(borrowers.select("borrower_id"), "borrower_id")
    lk = _key_stats(loans.select("loan_id"), "loan_id")
    lrow = loans.agg(
        F.count_if(F.col("borrower_id").isNull()).alias("borrower_nulls"),
        F.count_if(F.col("status").isNull()).alias("status_nulls"),
        F.count_if(F.col("status").isNotNull() & ~F.col("status").isin(*LOAN_STATUSES)).alias("bad_status"))
    # Loans per referenced borrower, then the keys with no borrower row.
    refs = loans.filter(F.col("borrower_id").isNotNull()).groupBy("borrower_id").agg(F.count(F.lit(1)).alias("n"))
    known = borrowers.select("borrower_id").filter(F.col("borrower_id").isNotNull()).distinct()
    orphans = refs.join(known, "borrower_id", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphans"))
    row = (b.select(F.col("nulls").alias("b_nulls"), F.col("dupes").alias("b_dupes"))
           .crossJoin(lk.select(F.col("nulls").alias("l_nulls"), F.col("dupes").alias("l_dupes")))
           .crossJoin(lrow).crossJoin(orphans))
    pairs = [
        ("borrowers_pk_not_null", "b_nulls"), ("borrowers_pk_unique", "b_dupes"),
        ("loans_pk_not_null", "l_nulls"), ("loans_pk_unique", "l_dupes"),
        ("loans_borrower_not_null", "borrower_nulls"), ("loans_status_not_null", "status_nulls"),
        ("loans_status_domain", "bad_status"), ("loans_borrower_fk", "orphans"),
    ]
    stacked = F.inline(F.array(*[
        F.struct(F.lit(name).alias("constraint_name"), F.col(c).cast("bigint").alias("n_violations"),
                 F.lit(i).alias("position"))
        for i, (name, c) in enumerate(pairs)]))
    return row.select(stacked).orderBy("position").drop("position")


def load_summary(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Both row counts and the overall default rate to two decimals."""
    nb = borrowers.agg(F.count(F.lit(1)).alias("n_borrowers"))
    nl = loans.agg(F.count(F.lit(1)).alias("n_loans"), n_defaults().alias("d"))
    return (nb.crossJoin(nl)
            .select("n_borrowers", "n_loans", pct(F.col("d"), F.col("n_loans"), 2).alias("default_rate_pct")))


CHECK_CONSTRAINTS_SQL = """
WITH c(constraint_name, position, n_violations) AS (
  SELECT 'borrowers_pk_not_null', 0, (SELECT count(*) FROM borrowers WHERE borrower_id IS NULL)
  UNION ALL SELECT 'borrowers_pk_unique', 1, (SELECT count(*) - count(DISTINCT borrower_id) FROM borrowers)
  UNION ALL SELECT 'loans_pk_not_null', 2, (SELECT count(*) FROM loans WHERE loan_id IS NULL)
  UNION ALL SELECT 'loans_pk_unique', 3, (SELECT count(*) - count(DISTINCT loan_id) FROM loans)
  UNION ALL SELECT 'loans_borrower_not_null', 4, (SELECT count(*) FROM loans WHERE borrower_id IS NULL)
  UNION ALL SELECT 'loans_status_not_null', 5, (SELECT count(*) FROM loans WHERE status IS NULL)
  UNION ALL SELECT 'loans_status_domain', 6,
        (SELECT count(*) FROM loans WHERE status IS NOT NULL AND status NOT IN ('paid', 'default'))
  UNION ALL SELECT 'loans_borrower_fk', 7,
        (SELECT count(*) FROM loans l WHERE l.borrower_id IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM borrowers b WHERE b.borrower_id = l.borrower_id)))
SELECT constraint_name, CAST(n_violations AS BIGINT) AS n_violations FROM c ORDER BY position
"""

LOAD_SUMMARY_SQL = """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM borrowers) AS n_borrowers,
       (SELECT CAST(count(*) AS BIGINT) FROM loans) AS n_loans,
       (SELECT round(100.0 * count_if(status = 'default') / NULLIF(count(*), 0), 2)::DOUBLE FROM loans)
           AS default_rate_pct
"""
