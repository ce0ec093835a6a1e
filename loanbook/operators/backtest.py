"""How the boosted model would have done in each past year, had it been fitted just before.

Years are independent of each other, so a few are fitted at once: the trees of an early
year have too few loans to keep a cluster busy.
"""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.operators import features as FX
from loanbook.operators import metrics as M
from loanbook.operators import models as MD
from loanbook.operators.book import completed
from loanbook.sources.store import intermediate


def fit_before(rows: DataFrame, year: int, rounds: int) -> DataFrame:
    """Scores of the loans issued in ``year`` by a model of the loans issued before.

    Medians, category levels and class weights come from the earlier loans too. A feature
    that none of them has is left out by filling it with zeros.
    """
    known = rows.where(F.col("issue_year") < year)
    levels = FX.fit_levels(known)
    medians = {c: 0.0 if m is None else m for c, m in FX.exact_medians(known).items()}
    weights = FX.class_weights(known).select("label", "weight")
    upto = rows.where(F.col("issue_year") <= year).withColumn("is_test", F.col("issue_year") == year)
    matrix = FX.apply_matrix(upto, levels, medians).join(F.broadcast(weights), "label")
    prep = MD.Prepared(matrix, FX.feature_names(levels), [], levels, medians)
    return MD.score_test(prep, MD.fit_boosting(prep, rounds), str(year), scaled=False)


def backtest_by_year(book: DataFrame, rounds: int = 100, at_once: int = 4) -> DataFrame:
    """One row per issue year: the model fitted on earlier years only, and the lender's own
    ranking, both measured on that year's loans. Years before which no loan was paid, or
    none defaulted, are left out. A metric is NULL if its loans share one label."""
    rows = intermediate(FX.model_columns(completed(book).where("issue_date IS NOT NULL"), F.year("issue_date").alias("issue_year")), "backtest")
    spark = rows.sparkSession
    years, before = [], {0: 0, 1: 0}
    for r in rows.groupBy("issue_year").agg(F.count_if(F.col("label") == 0).alias("paid"), F.count_if(F.col("label") == 1).alias("bad")).orderBy("issue_year").collect():
        if all(before.values()):
            years.append((r["issue_year"], sum(before.values()), r["paid"] + r["bad"]))
        before = {0: before[0] + r["paid"], 1: before[1] + r["bad"]}
    sizes = spark.createDataFrame(years, "issue_year int, n_train bigint, n_test bigint")
    with ThreadPool(at_once) as pool:
        scored = pool.map(inheritable_thread_target(spark)(lambda year: fit_before(rows, year, rounds)), [year for year, _, _ in years])

    year = F.col("issue_year").cast("string")
    lender = rows.where("lender_score IS NOT NULL").select(year.alias("model"), "loan_id", "label", F.col("lender_score").cast("double").alias("score"))
    own = intermediate(reduce(DataFrame.union, scored, lender.limit(0)), "backtest_scores")
    measured = sizes
    for scores, prefix in ((own, ""), (lender, "lender_")):
        metrics = M.evaluate_scores(scores).select(F.col("model").cast("int").alias("issue_year"), F.col("roc_auc").alias(f"{prefix}roc_auc"),
                                                   F.col("ks").alias(f"{prefix}ks"))
        measured = measured.join(metrics, "issue_year", "left")
    return measured.orderBy("issue_year")
