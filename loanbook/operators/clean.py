"""Cleaning raw loan rows into typed borrower and loan rows.

A raw row is kept when its id starts with a digit and its ``loan_status`` is
exactly ``Fully Paid`` or ``Charged Off``. Both tables get one row per kept
raw row: repeats are kept so that the constraint check can report them.
Cleaning is a filter and a projection, so it never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions import parsing as P
from loanbook.schema import COMPLETED_RAW_STATUSES

REJECT_REASONS = ["junk_id", "not_completed", "kept"]


def is_completed(status: Column | str = "loan_status") -> Column:
    col = F.col(status) if isinstance(status, str) else status
    return F.coalesce(col.isin(*COMPLETED_RAW_STATUSES), F.lit(False))


def completed_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with a numeric id and a completed outcome."""
    return raw.filter(P.starts_with_digit("id") & is_completed("loan_status"))


def borrower_columns() -> list[Column]:
    return [
        P.integer_prefix("id").alias("borrower_id"),
        P.income_or_null("annual_inc").alias("annual_income"),
        P.parse_emp_length("emp_length").alias("emp_length"),
        F.col("home_ownership"),
        F.col("addr_state").alias("state"),
        P.decimal_prefix("dti").alias("dti"),
        P.fico_midpoint("fico_range_low", "fico_range_high").alias("fico"),
    ]


def loan_terms() -> list[Column]:
    """Typed loan columns other than the status."""
    return [
        P.integer_prefix("id").alias("loan_id"),
        P.integer_prefix("id").alias("borrower_id"),
        P.decimal_prefix("loan_amnt").alias("amount"),
        F.col("grade"),
        F.col("sub_grade"),
        P.parse_percent("int_rate").alias("int_rate"),
        F.col("purpose"),
        P.parse_term("term").alias("term"),
        P.parse_issue_month("issue_d").alias("issue_date"),
    ]


def loan_columns(status: Column | None = None) -> list[Column]:
    """Typed loan columns; ``status`` overrides the status taken from ``loan_status``."""
    return [*loan_terms(), (status if status is not None else P.map_status("loan_status")).alias("status")]


def book_columns(status: Column | None = None) -> list[Column]:
    """Typed loan columns, then the borrower's: a raw row holds both under one id."""
    return [*loan_columns(status), *borrower_columns()[1:]]


def clean_borrowers(raw: DataFrame) -> DataFrame:
    return completed_rows(raw).select(*borrower_columns())


def clean_loans(raw: DataFrame) -> DataFrame:
    return completed_rows(raw).select(*loan_columns())


def reject_reason(id_col: str = "id", status_col: str = "loan_status") -> Column:
    return (F.when(~P.starts_with_digit(id_col), F.lit("junk_id"))
            .when(~is_completed(status_col), F.lit("not_completed"))
            .otherwise(F.lit("kept")))


def load_rejects_report(raw: DataFrame) -> DataFrame:
    """Raw rows per load outcome; all three reasons always present."""
    spark = raw.sparkSession
    counts = raw.select(reject_reason().alias("reason")).groupBy("reason").count()
    reasons = spark.createDataFrame([(r, i) for i, r in enumerate(REJECT_REASONS)],
                                    "reason string, position int")
    return (F.broadcast(reasons).join(counts, "reason", "left")
            .select("reason", F.coalesce("count", F.lit(0)).cast("bigint").alias("n_rows"),
                    "position")
            .orderBy("position").drop("position"))


_PREFIX = r"'^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))'"
_INT_PREFIX = r"'^\s*([+-]?[0-9]+)'"

KEPT_RAW_ROWS_SQL = """
SELECT * FROM loan_file
WHERE regexp_matches(id, '^[0-9]') AND loan_status IN ('Fully Paid', 'Charged Off')
"""

CLEAN_BORROWERS_SQL = f"""
SELECT COALESCE(TRY_CAST(regexp_extract(COALESCE(id, ''), {_INT_PREFIX}, 1) AS BIGINT), 0) AS borrower_id,
       NULLIF(COALESCE(TRY_CAST(regexp_extract(COALESCE(annual_inc, ''), {_PREFIX}, 1) AS DOUBLE), 0), 0)
           AS annual_income,
       CASE WHEN emp_length = '10+ years' THEN 10
            WHEN emp_length = '< 1 year' THEN 0
            WHEN emp_length IS NULL OR emp_length IN ('', 'n/a') THEN NULL
            ELSE COALESCE(TRY_CAST(regexp_extract(substr(emp_length, 1, 2), {_INT_PREFIX}, 1) AS INTEGER), 0)
       END AS emp_length,
       home_ownership,
       addr_state AS state,
       COALESCE(TRY_CAST(regexp_extract(COALESCE(dti, ''), {_PREFIX}, 1) AS DOUBLE), 0) AS dti,
       (COALESCE(TRY_CAST(regexp_extract(COALESCE(fico_range_low, ''), {_PREFIX}, 1) AS DOUBLE), 0)
        + COALESCE(TRY_CAST(regexp_extract(COALESCE(fico_range_high, ''), {_PREFIX}, 1) AS DOUBLE), 0)) / 2.0
           AS fico
FROM ({KEPT_RAW_ROWS_SQL})
"""

LOAN_TERMS_SQL = f"""
COALESCE(TRY_CAST(regexp_extract(COALESCE(id, ''), {_INT_PREFIX}, 1) AS BIGINT), 0) AS loan_id,
       COALESCE(TRY_CAST(regexp_extract(COALESCE(id, ''), {_INT_PREFIX}, 1) AS BIGINT), 0) AS borrower_id,
       COALESCE(TRY_CAST(regexp_extract(COALESCE(loan_amnt, ''), {_PREFIX}, 1) AS DOUBLE), 0) AS amount,
       grade, sub_grade,
       COALESCE(TRY_CAST(regexp_extract(replace(trim(COALESCE(int_rate, ''), ' '), '%', ''), {_PREFIX}, 1)
                AS DOUBLE), 0) AS int_rate,
       purpose,
       COALESCE(TRY_CAST(regexp_extract(trim(replace(COALESCE(term, ''), 'months', ''), ' '), {_INT_PREFIX}, 1)
                AS INTEGER), 0) AS term,
       CASE WHEN TRY_CAST(right(issue_d, 4) AS INTEGER) BETWEEN 1 AND 9999 AND length(issue_d) >= 4
            THEN make_date(TRY_CAST(right(issue_d, 4) AS INTEGER),
                 CASE substr(issue_d, 1, 3)
                     WHEN 'Jan' THEN 1 WHEN 'Feb' THEN 2 WHEN 'Mar' THEN 3 WHEN 'Apr' THEN 4
                     WHEN 'May' THEN 5 WHEN 'Jun' THEN 6 WHEN 'Jul' THEN 7 WHEN 'Aug' THEN 8
                     WHEN 'Sep' THEN 9 WHEN 'Oct' THEN 10 WHEN 'Nov' THEN 11 WHEN 'Dec' THEN 12 END, 1)
       END AS issue_date
"""

CLEAN_LOANS_SQL = f"""
SELECT {LOAN_TERMS_SQL},
       CASE WHEN loan_status = 'Fully Paid' THEN 'paid' ELSE 'default' END AS status
FROM ({KEPT_RAW_ROWS_SQL})
"""

LOAD_REJECTS_REPORT_SQL = """
WITH reasons(reason, position) AS (VALUES ('junk_id', 0), ('not_completed', 1), ('kept', 2)),
tagged AS (
  SELECT CASE WHEN id IS NULL OR NOT regexp_matches(id, '^[0-9]') THEN 'junk_id'
              WHEN loan_status IS NULL OR loan_status NOT IN ('Fully Paid', 'Charged Off') THEN 'not_completed'
              ELSE 'kept' END AS reason
  FROM loan_file)
SELECT r.reason, CAST(COUNT(t.reason) AS BIGINT) AS n_rows
FROM reasons r LEFT JOIN tagged t ON t.reason = r.reason
GROUP BY r.reason, r.position ORDER BY r.position
"""
