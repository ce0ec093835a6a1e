"""Metrics of stored model scores (``scores.parquet``: model, loan_id,
label, score), one function per table of the evaluation report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import metrics as M
from loanbook.session import dataset_dir
from loanbook.sources import tables as T
from loanbook.sources.sinks import write_csv_extract


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.scores(spark, data_dir)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_curve(_scores(spark, data_dir))


def roc_curve_thinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ROC curve ready to plot: the same area with far fewer points."""
    return M.roc_curve(_scores(spark, data_dir), thinned=True)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_auc(_scores(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.pr_curve(_scores(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.average_precision(_scores(spark, data_dir))


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.ks_statistic(_scores(spark, data_dir))


def ks_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.ks_threshold(_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return M.confusion_matrix(_scores(spark, data_dir), threshold)


def threshold_rates(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return M.threshold_rates(_scores(spark, data_dir), threshold)


def evaluate_scores(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return M.evaluate_scores(_scores(spark, data_dir), threshold)


def lender_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.lender_benchmark(_scores(spark, data_dir), T.loans(spark, data_dir, ["loan_id", "sub_grade"]))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.score_calibration(_scores(spark, data_dir))


def cutoff_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.cutoff_cost_curve(_scores(spark, data_dir), T.loans(spark, data_dir, ["loan_id", "amount", "int_rate", "term"]))


def model_metrics_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the metric table as ``model_metrics`` CSV (3 decimals, blank
    for NULL) and returns the written rows."""
    out_dir = out_dir or dataset_dir(spark, data_dir, "score_exports")
    text = M.metrics_as_text(M.evaluate_scores(_scores(spark, data_dir)))
    write_csv_extract(text, f"{out_dir.rstrip('/')}/model_metrics")
    return text


def model_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.model_drift_by_month(T.read_table(spark, data_dir, "score_runs"))
