"""Exploration tables over a stored loan book, one function per chart.

Each function takes a session and the folder holding ``loans.parquet`` and
``borrowers.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import binning as N
from loanbook.plans.risk import read_book


def rate_density_histogram(spark: SparkSession, data_dir: str, bins: int = N.HISTOGRAM_BINS) -> DataFrame:
    return N.rate_density_histogram(read_book(spark, data_dir), bins)


def lti_ntile_deciles(spark: SparkSession, data_dir: str, tiles: int = 10) -> DataFrame:
    return N.lti_ntile_deciles(read_book(spark, data_dir), tiles)


def lti_quantile_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.lti_quantile_deciles(read_book(spark, data_dir))


def lti_approx_deciles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    return N.lti_approx_deciles(read_book(spark, data_dir), accuracy)


def rate_by_fico_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.rate_by_fico_band(read_book(spark, data_dir))
