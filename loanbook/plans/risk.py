"""Risk questions over a stored loan book, one function per question.

Each function takes a session and the folder that holds the stored tables
(``<data_dir>/loans.parquet`` and friends) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import book as B
from loanbook.operators import clean as C
from loanbook.operators import features as FX
from loanbook.operators import interactions as I
from loanbook.operators import quality as Q
from loanbook.operators import segments as S
from loanbook.sources import tables as T


def read_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.loan_book(T.loans(spark, data_dir), T.borrowers(spark, data_dir))


def clean_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_borrowers(T.loan_file(spark, data_dir))


def clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_loans(T.loan_file(spark, data_dir))


def load_rejects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.load_rejects_report(T.loan_file(spark, data_dir, ["id", "loan_status"]))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.check_constraints(T.loans(spark, data_dir), T.borrowers(spark, data_dir))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.load_summary(T.loans(spark, data_dir, ["status"]), T.borrowers(spark, data_dir, ["borrower_id"]))


def loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_book(spark, data_dir)


def book_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.book_preview(read_book(spark, data_dir))


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.portfolio_summary(read_book(spark, data_dir))


def rate_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.rate_by_grade(T.loans(spark, data_dir))


def rate_by_purpose(spark: SparkSession, data_dir: str, min_loans: int = 1000) -> DataFrame:
    return S.rate_by_purpose(T.loans(spark, data_dir), min_loans)


def rate_by_income_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.rate_by_income_band(read_book(spark, data_dir))


def cohort_cumulative_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.cohort_cumulative_rate(T.loans(spark, data_dir))


def pricing_vs_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.pricing_vs_risk(T.loans(spark, data_dir))


def top_risk_segments(spark: SparkSession, data_dir: str, min_loans: int = 5000, k: int = 10) -> DataFrame:
    return S.top_risk_segments(read_book(spark, data_dir), min_loans, k)


def rate_by_emp_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.rate_by_emp_length(read_book(spark, data_dir))


def top_risk_states(spark: SparkSession, data_dir: str, min_loans: int = 5000, k: int = 10) -> DataFrame:
    return S.top_risk_states(read_book(spark, data_dir), min_loans, k)


def term_risk_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.term_risk_pivot(T.loans(spark, data_dir))


def extract_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.extract_grade(T.loans(spark, data_dir))


def extract_state(spark: SparkSession, data_dir: str, min_loans: int = 5000) -> DataFrame:
    return S.extract_state(read_book(spark, data_dir), min_loans)


def extract_segment(spark: SparkSession, data_dir: str, min_loans: int = 5000) -> DataFrame:
    return S.extract_segment(read_book(spark, data_dir), min_loans)


def extract_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.extract_cohort(T.loans(spark, data_dir))


def segment_profile(spark: SparkSession, data_dir: str, min_purpose_loans: int = 1000) -> DataFrame:
    return S.segment_profile(read_book(spark, data_dir), min_purpose_loans)


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.population_stability(read_book(spark, data_dir))


def attribute_interactions(spark: SparkSession, data_dir: str, min_loans: int = 1000) -> DataFrame:
    return I.attribute_interactions(read_book(spark, data_dir), min_loans)
