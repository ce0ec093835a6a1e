"""The loan book: each loan joined to its borrower.

Loans and borrowers grow together, so the join is a shuffle join on
``borrower_id`` (never a broadcast). A hot borrower key is split by AQE's
skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.rates import is_default, n_defaults, share
from loanbook.schema import BORROWER_COLUMNS, LOAN_COLUMNS, LOAN_STATUSES


def loan_book(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Inner join on ``borrower_id``: ten loan columns, then the borrower columns."""
    b_cols = [c for c in BORROWER_COLUMNS if c != "borrower_id" and c in borrowers.columns]
    l_cols = [c for c in LOAN_COLUMNS if c in loans.columns]
    joined = loans.alias("l").join(borrowers.alias("b"),
                                   F.col("l.borrower_id") == F.col("b.borrower_id"), "inner")
    return joined.select(*[F.col(f"l.{c}") for c in l_cols], *[F.col(f"b.{c}") for c in b_cols])


def completed(df: DataFrame, status_col: str = "status") -> DataFrame:
    """Rows whose status is exactly ``paid`` or ``default``."""
    return df.filter(F.col(status_col).isin(*LOAN_STATUSES))


def book_preview(book: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest loan_id, with a 0/1 default flag and issue year."""
    return (book.select("loan_id", "status", "grade", "int_rate",
                        F.coalesce(is_default("status"), F.lit(False)).cast("int").alias("default_flag"),
                        F.year("issue_date").alias("issue_year"))
            .orderBy("loan_id").limit(n))


def portfolio_summary(book: DataFrame) -> DataFrame:
    """Book size and its unrounded default share."""
    return book.agg(F.count(F.lit(1)).alias("n_loans"),
                    share(n_defaults(), F.count(F.lit(1))).alias("overall_rate"))


LOAN_BOOK_SQL = """
SELECT l.loan_id, l.borrower_id, l.amount, l.grade, l.sub_grade, l.int_rate, l.purpose, l.term,
       l.issue_date, l.status, b.annual_income, b.emp_length, b.home_ownership, b.state, b.dti, b.fico
FROM loans l JOIN borrowers b ON l.borrower_id = b.borrower_id
"""

BOOK_PREVIEW_SQL = f"""
SELECT loan_id, status, grade, int_rate, CAST(COALESCE(status = 'default', false) AS INTEGER) AS default_flag,
       CAST(year(issue_date) AS INTEGER) AS issue_year
FROM ({LOAN_BOOK_SQL}) ORDER BY loan_id LIMIT 5
"""

PORTFOLIO_SUMMARY_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS n_loans,
       CAST(count_if(status = 'default') AS DOUBLE) / NULLIF(COUNT(*), 0) AS overall_rate
FROM ({LOAN_BOOK_SQL})
"""
