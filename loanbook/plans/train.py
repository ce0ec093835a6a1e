"""Model matrix, split, fits, scores and comparison over a stored loan book.

Fitted models are kept per session and state of the tables, so the queries of one
training report (coefficients, drivers, scores, comparison) share four fits.
"""

from __future__ import annotations

from collections.abc import Callable
from multiprocessing.pool import ThreadPool
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import backtest as B
from loanbook.operators import features as FX
from loanbook.operators import metrics as M
from loanbook.operators import models as MD
from loanbook.plans.risk import read_book
from loanbook.session import dataset_dir
from loanbook.sources.sinks import write_csv_extract
from loanbook.sources.tables import table_state

BOOSTING_ROUNDS = 100
_CACHE: dict[tuple, object] = {}


def kept(spark: SparkSession, data_dir: str, name: tuple, make: Callable[[], Any]) -> Any:
    """What ``make`` gave for the present files of the book; changed tables are worked on anew."""
    state = tuple(table_state(spark, data_dir, t) for t in ("loans", "borrowers"))
    key = (spark.sparkContext.applicationId, data_dir, *name)
    if key not in _CACHE or _CACHE[key][0] != state:
        _CACHE[key] = (state, make())
    return _CACHE[key][1]


def prepared(spark: SparkSession, data_dir: str, borrower_only: bool = False) -> MD.Prepared:
    prep = kept(spark, data_dir, ("matrix",), lambda: MD.prepare(read_book(spark, data_dir)))
    return prep.borrower_only() if borrower_only else prep


def fitted(spark: SparkSession, data_dir: str, kind: str, borrower_only: bool):
    def fit():
        prep = prepared(spark, data_dir, borrower_only)
        return MD.fit_logistic(prep) if kind == MD.LOGISTIC else MD.fit_boosting(prep, rounds=BOOSTING_ROUNDS)
    return kept(spark, data_dir, (kind, borrower_only), fit)


def fit_all(spark: SparkSession, data_dir: str) -> None:
    """Fits all four models. Each round of boosting waits for its slowest task, so both boosted fits and one
    logistic fit run at once; a second logistic fit beside them would take much memory."""
    prepared(spark, data_dir)
    turns = [[(MD.BOOSTING, False)], [(MD.BOOSTING, True)], [(MD.LOGISTIC, False), (MD.LOGISTIC, True)]]
    with ThreadPool(len(turns)) as pool:
        pool.map(inheritable_thread_target(spark)(lambda turn: [fitted(spark, data_dir, *model) for model in turn]), turns, chunksize=1)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.feature_matrix(read_book(spark, data_dir))


def borrower_only_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.feature_matrix(read_book(spark, data_dir), borrower_only=True)


def feature_summary(spark: SparkSession, data_dir: str, borrower_only: bool = False) -> DataFrame:
    return FX.feature_summary(read_book(spark, data_dir), borrower_only)


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.medians_frame(spark, FX.exact_medians(FX.base_columns(read_book(spark, data_dir))))


def approx_feature_medians(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    return FX.medians_frame(spark, FX.approx_medians(FX.base_columns(read_book(spark, data_dir)),
                                                     accuracy=accuracy))


def subgrade_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    from loanbook.operators.book import completed
    from loanbook.sources import tables as T
    loans = completed(T.loans(spark, data_dir, ["loan_id", "sub_grade", "status"]))
    return loans.select("loan_id", "sub_grade", (F.col("status") == "default").cast("int").alias("label"),
                        M.subgrade_ordinal(F.col("sub_grade")).alias("lender_score"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(spark, data_dir).matrix.select("loan_id", "label", "is_test")


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = prepared(spark, data_dir)
    return FX.scaling_stats(prep.matrix, prep.names)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return FX.class_weights(FX.base_columns(read_book(spark, data_dir)))


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return MD.coefficients(prepared(spark, data_dir), fitted(spark, data_dir, MD.LOGISTIC, False))


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = prepared(spark, data_dir)
    model = fitted(spark, data_dir, MD.BOOSTING, False)
    return MD.score_test(prep, model, MD.model_name(MD.BOOSTING, False), scaled=False)


def boosting_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss of the fitted and of the held-out training loans after every round of boosting
    that was kept."""
    _, losses = stopped_boosting(spark, data_dir)
    return spark.createDataFrame(losses, "round int, train_loss double, validation_loss double")


def stopped_boosting(spark: SparkSession, data_dir: str):
    """The model whose rounds ended when held-out training loans stopped improving, and its losses."""
    return kept(spark, data_dir, ("stopped boosting",), lambda: MD.fit_boosting_until_flat(prepared(spark, data_dir), BOOSTING_ROUNDS))


def backtest_by_year(spark: SparkSession, data_dir: str, rounds: int = BOOSTING_ROUNDS) -> DataFrame:
    return B.backtest_by_year(read_book(spark, data_dir), rounds)


def score_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    fit_all(spark, data_dir)
    out = None
    for borrower_only in (False, True):
        prep = prepared(spark, data_dir, borrower_only)
        for kind in (MD.LOGISTIC, MD.BOOSTING):
            scored = MD.score_test(prep, fitted(spark, data_dir, kind, borrower_only),
                                   MD.model_name(kind, borrower_only), scaled=kind == MD.LOGISTIC)
            out = scored if out is None else out.unionByName(scored)
    return out


def top_drivers(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    return MD.top_drivers(fit_logistic(spark, data_dir), k)


COMPARISON_ORDER = [MD.model_name(MD.LOGISTIC, False), MD.model_name(MD.BOOSTING, False),
                    MD.model_name(MD.LOGISTIC, True), MD.model_name(MD.BOOSTING, True), MD.BENCHMARK]


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = score_probability(spark, data_dir).unionByName(MD.benchmark_scores(prepared(spark, data_dir)))
    return M.evaluate_scores(scored, 0.5, unthresholded=(MD.BENCHMARK,), order=COMPARISON_ORDER)


def top_drivers_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or dataset_dir(spark, data_dir, "training_exports")
    drivers = top_drivers(spark, data_dir, 12)
    rows = (drivers.select("feature", F.round("coefficient", 3).alias("coefficient"),
                           F.abs("coefficient").alias("_mag"))
            .orderBy(F.col("_mag").desc(), "feature").drop("_mag"))
    write_csv_extract(rows, f"{out_dir.rstrip('/')}/top_default_drivers")
    return rows


def train_and_export_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or dataset_dir(spark, data_dir, "training_exports")
    comparison = model_comparison(spark, data_dir).persist()
    write_csv_extract(M.metrics_as_text(comparison), f"{out_dir.rstrip('/')}/model_metrics")
    top_drivers_export(spark, data_dir, out_dir)
    return comparison
