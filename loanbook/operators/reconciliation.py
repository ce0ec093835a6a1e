"""Loans on which the raw book, the status feed, the principal ledger and the payments disagree.

What a source says about a loan is a handful of flags. They are combined by loan and
month, then by loan, each time before rows are shuffled, so no join is needed and a loan
with very many rows does no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions import parsing as P

#: What can be wrong with a loan, as a condition on what the sources say about it.
PROBLEMS = {
    "unknown_loan": "NOT in_book",
    "missing_write_off": "charged_off AND NOT written_off",
    "unreported_write_off": "written_off AND NOT charged_off",
    "missing_entry": "lacks_entry",
    "unfounded_recovery": "recovered AND NOT written_off",
}


def _charged_off() -> Column:
    return F.lower("loan_status").endswith("charged off").alias("charged_off")


def record_problems(raw: DataFrame, feed: DataFrame, ledger: DataFrame, payments: DataFrame) -> DataFrame:
    """(loan_id, problem), once per loan and problem.

    ``unknown_loan``: not in the raw book. ``missing_write_off``: the book or the feed
    reports a charge-off, but the ledger writes nothing off; ``unreported_write_off`` is
    the reverse. ``missing_entry``: a snapshot month without a ledger entry.
    ``unfounded_recovery``: payments on a loan that was never written off.
    """
    yes = F.lit(True)
    sources = [
        raw.filter(P.starts_with_digit("id")).select(P.integer_prefix("id").alias("loan_id"), yes.alias("in_book"), _charged_off()),
        feed.select("loan_id", _charged_off(), "as_of", yes.alias("reported")),
        ledger.select("loan_id", (F.col("principal_charged_off") > 0).alias("written_off"), "as_of", yes.alias("entered")),
        payments.select("loan_id", yes.alias("recovered")),
    ]
    said = sources[0]
    for source in sources[1:]:
        said = said.unionByName(source, allowMissingColumns=True)
    flags = ["in_book", "charged_off", "written_off", "recovered"]
    months = said.groupBy("loan_id", "as_of").agg(*[F.bool_or(c).alias(c) for c in (*flags, "reported", "entered")])
    lacks_entry = F.col("reported") & F.col("entered").isNull()
    loans = (months.withColumn("lacks_entry", lacks_entry).groupBy("loan_id")
             .agg(*[F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in (*flags, "lacks_entry")]))
    found = F.array(*[F.when(F.expr(condition), F.lit(name)) for name, condition in PROBLEMS.items()])
    return loans.select("loan_id", F.explode(F.array_compact(found)).alias("problem"))


def problem_counts(problems: DataFrame) -> DataFrame:
    """Number of loans per problem, also of those that no loan has."""
    names = problems.sparkSession.createDataFrame([(name,) for name in PROBLEMS], "problem string")
    return (names.join(problems.groupBy("problem").agg(F.count("*").alias("n_loans")), "problem", "left")
            .select("problem", F.coalesce("n_loans", F.lit(0)).alias("n_loans")).orderBy("problem"))


RECORD_PROBLEMS_SQL = """
WITH book AS (SELECT CAST(regexp_extract(id, '^[0-9]+') AS BIGINT) AS loan_id, loan_status FROM loan_file WHERE regexp_matches(id, '^[0-9]')),
off AS (SELECT loan_id FROM (FROM book UNION ALL SELECT loan_id, loan_status FROM status_updates) WHERE loan_status ILIKE '%charged off'),
written AS (SELECT loan_id FROM principal_ledger WHERE principal_charged_off > 0)
SELECT loan_id, 'unknown_loan' AS problem
FROM (SELECT loan_id FROM status_updates UNION SELECT loan_id FROM principal_ledger UNION SELECT loan_id FROM recovery_payments)
WHERE loan_id NOT IN (SELECT loan_id FROM book)
UNION SELECT loan_id, 'missing_write_off' FROM off WHERE loan_id NOT IN (FROM written)
UNION SELECT loan_id, 'unreported_write_off' FROM written WHERE loan_id NOT IN (FROM off)
UNION SELECT loan_id, 'missing_entry' FROM status_updates ANTI JOIN principal_ledger USING (loan_id, as_of)
UNION SELECT loan_id, 'unfounded_recovery' FROM recovery_payments WHERE loan_id NOT IN (FROM written)
"""
