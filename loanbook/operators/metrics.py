"""Ranking metrics of scored loans: ROC and precision-recall curves, AUC,
average precision, KS and threshold tables.

Input is a long table ``(model, loan_id, label, score)``. Rows are first
grouped by model and distinct score (a partial aggregate, so a heavily tied
score is combined on the map side), then running true- and false-positive
counts in descending score order come from ``ordering.running_totals``,
which spreads each model's scores over many tasks. Every metric is then a
plain aggregate over that per-score table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.operators.feed import newest_per_key
from loanbook.operators.ordering import running_totals

MODEL_ORDER = ["logistic_all", "boosting_all", "logistic_borrower", "boosting_borrower", "lender_subgrade"]
UNTHRESHOLDED = ("lender_subgrade",)


def _checked_score(score: str = "score") -> Column:
    """The score, failing the job on NaN (NaN compares above every threshold)."""
    return F.when(F.isnan(score), F.raise_error(F.lit("NaN score found")).cast("double")).otherwise(F.col(score))


def class_totals(scored: DataFrame) -> DataFrame:
    """P (label 1) and N (label 0) per model."""
    return scored.groupBy("model").agg(F.count_if(F.col("label") == 1).alias("P"),
                                       F.count_if(F.col("label") == 0).alias("N"))


def score_steps(scored: DataFrame) -> DataFrame:
    """One row per model and distinct score, with its 0-based ``rank`` from the highest:
    ``pos`` and ``neg`` at that score, running ``tp`` and ``fp`` over scores at least as high, and the
    class totals ``P`` and ``N``."""
    per_score = (scored.select("model", _checked_score().alias("score"), "label")
                 .groupBy("model", "score")
                 .agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")))
    running = running_totals(per_score, [-F.col("score")], partition=["model"],
                             sums={"tp": "pos", "fp": "neg"})
    return running.join(F.broadcast(class_totals(scored)), "model")


def _ends_of_straight_parts(per_score: DataFrame) -> DataFrame:
    """Rows of ``score_steps`` but for those whose next lower score has the same counts of
    both labels: such a point lies between its neighbours on a straight line. The highest
    and the lowest score of a model stay."""
    following = per_score.select("model", (F.col("rank") - 1).alias("rank"), F.col("pos").alias("next_pos"), F.col("neg").alias("next_neg"))
    straight = (F.col("rank") > 0) & (F.col("pos") == F.col("next_pos")) & (F.col("neg") == F.col("next_neg"))
    return per_score.join(following, ["model", "rank"], "left").where(~F.coalesce(straight, F.lit(False)))


def roc_curve(scored: DataFrame, thinned: bool = False) -> DataFrame:
    """False- and true-positive rate at every distinct score. ``thinned`` drops inner points
    of straight stretches, which leaves the area as it is and far fewer points to plot."""
    steps = score_steps(scored)
    if thinned:
        steps = _ends_of_straight_parts(steps)
    points = steps.select("model", F.col("score").alias("threshold"),
                          F.try_divide(F.col("fp").cast("double"), F.col("N")).alias("fpr"),
                          F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("tpr"))
    start = class_totals(scored).select("model", F.lit(float("inf")).alias("threshold"),
                                        F.try_divide(F.lit(0.0), F.col("N")).alias("fpr"),
                                        F.try_divide(F.lit(0.0), F.col("P")).alias("tpr"))
    return start.unionByName(points).orderBy("model", F.col("threshold").desc())


def pr_curve(scored: DataFrame) -> DataFrame:
    steps = score_steps(scored)
    base = F.try_divide(F.col("P").cast("double"), (F.col("P") + F.col("N")).cast("double"))
    points = steps.select("model", F.col("score").alias("threshold"),
                          F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
                          .alias("precision"),
                          F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("recall"),
                          base.alias("base_rate"))
    end = class_totals(scored).select("model", F.lit(None).cast("double").alias("threshold"),
                                      F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"),
                                      base.alias("base_rate"))
    return points.unionByName(end).orderBy("model", F.col("threshold").desc_nulls_last())


def _curve_metrics(steps: DataFrame) -> DataFrame:
    """ROC AUC (ties count one half), average precision and KS per model."""
    sep = F.col("tp").cast("decimal(38,0)") * F.col("N") - F.col("fp").cast("decimal(38,0)") * F.col("P")
    return steps.groupBy("model").agg(
        F.first("P").alias("P"), F.first("N").alias("N"),
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("_auc_num"),
        F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_ap_num"),
        F.max(F.try_divide("tp", "P") - F.try_divide("fp", "N")).alias("_ks"),
        F.max_by(F.struct(F.col("score"), F.col("tp"), F.col("fp")), F.struct(sep, F.col("score"))).alias("_at"),
    ).select(
        "model",
        F.when((F.col("P") > 0) & (F.col("N") > 0),
               F.col("_auc_num") / (F.col("P").cast("double") * F.col("N"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("_ap_num") / F.col("P")).alias("pr_auc"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.greatest(F.col("_ks"), F.lit(0.0))).alias("ks"),
        "_at", "P", "N")


def roc_auc(scored: DataFrame) -> DataFrame:
    return _curve_metrics(score_steps(scored)).select("model", "roc_auc").orderBy("model")


def average_precision(scored: DataFrame) -> DataFrame:
    return _curve_metrics(score_steps(scored)).select("model", "pr_auc").orderBy("model")


def ks_statistic(scored: DataFrame) -> DataFrame:
    return _curve_metrics(score_steps(scored)).select("model", "ks").orderBy("model")


def ks_threshold(scored: DataFrame) -> DataFrame:
    """The highest threshold reaching the maximum of tpr - fpr, compared
    exactly as tp * N - fp * P."""
    m = _curve_metrics(score_steps(scored)).filter((F.col("P") > 0) & (F.col("N") > 0))
    tpr = F.col("_at.tp") / F.col("P")
    fpr = F.col("_at.fp") / F.col("N")
    return m.select("model", F.col("_at.score").alias("threshold"), tpr.alias("tpr"), fpr.alias("fpr"),
                    (tpr - fpr).alias("ks")).orderBy("model")


def confusion_matrix(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    flagged = _checked_score() >= F.lit(threshold)
    pos = F.col("label") == 1
    return (scored.groupBy("model")
            .agg(F.count_if(~pos & ~flagged).alias("tn"), F.count_if(~pos & flagged).alias("fp"),
                 F.count_if(pos & ~flagged).alias("fn"), F.count_if(pos & flagged).alias("tp"))
            .orderBy("model"))


def _d(c: str) -> Column:
    return F.col(c).cast("double")


def _rates() -> list[Column]:
    d = _d
    return [F.try_divide(d("tp"), d("tp") + d("fp")).alias("precision"),
            F.try_divide(d("tp"), d("tp") + d("fn")).alias("recall"),
            F.try_divide(d("fp"), d("fp") + d("tn")).alias("fpr")]


def threshold_rates(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    return confusion_matrix(scored, threshold).select("model", *_rates())


def model_order(model: Column, order: list[str]) -> Column:
    expr = F.lit(len(order))
    for i, name in reversed(list(enumerate(order))):
        expr = F.when(model == name, F.lit(i)).otherwise(expr)
    return expr


def evaluate_scores(scored: DataFrame, threshold: float = 0.5,
                    unthresholded: tuple[str, ...] = UNTHRESHOLDED,
                    order: list[str] | None = None) -> DataFrame:
    """One metric row per model; precision and recall only for thresholded models."""
    order = MODEL_ORDER if order is None else order
    curve = _curve_metrics(score_steps(scored)).select("model", "roc_auc", "pr_auc", "ks")
    counts = confusion_matrix(scored, threshold)
    rates = counts.select("model", *_rates()[:2])
    skip = F.col("model").isin(*unthresholded) if unthresholded else F.lit(False)
    return (curve.join(rates, "model", "left")
            .select("model", "roc_auc", "pr_auc", "ks",
                    F.when(~skip, F.col("precision")).alias("precision"),
                    F.when(~skip, F.col("recall")).alias("recall"))
            .orderBy(model_order(F.col("model"), order), "model"))


def fixed3(c: Column) -> Column:
    """Text with exactly three decimals; NULL stays NULL."""
    return F.when(c.isNotNull(), F.format_string("%.3f", F.round(c, 3)))


def metrics_as_text(metrics: DataFrame) -> DataFrame:
    cols = ["roc_auc", "pr_auc", "ks", "precision", "recall"]
    return metrics.select("model", *[fixed3(F.col(c)).alias(c) for c in cols])


WELL_FORMED_SUBGRADE = "^[A-G][1-5]$"


def subgrade_ordinal(sub_grade: Column) -> Column:
    """A1 = 1 ... G5 = 35; NULL unless one letter A-G and one digit 1-5."""
    ok = sub_grade.rlike(WELL_FORMED_SUBGRADE)
    return F.when(ok, (F.ascii(sub_grade) - 65) * 5 + F.substring(sub_grade, 2, 1).cast("int")).cast("int")


def lender_benchmark_scores(scores: DataFrame, loans: DataFrame, test_model: str = "logistic_all",
                            name: str = "lender_subgrade") -> DataFrame:
    """The test rows of ``test_model`` scored by the sub-grade ordinal of the
    smallest well-formed sub-grade recorded for the loan."""
    test = scores.filter(F.col("model") == test_model).select("loan_id", "label").distinct()
    grades = (loans.filter(F.col("sub_grade").rlike(WELL_FORMED_SUBGRADE))
              .groupBy("loan_id").agg(F.min("sub_grade").alias("sub_grade")))
    return (test.join(grades, "loan_id")
            .select(F.lit(name).alias("model"), "loan_id", "label",
                    subgrade_ordinal(F.col("sub_grade")).cast("double").alias("score")))


def lender_benchmark(scores: DataFrame, loans: DataFrame) -> DataFrame:
    bench = lender_benchmark_scores(scores, loans)
    return evaluate_scores(bench, unthresholded=("lender_subgrade",))


_STEPS_SQL = """
WITH s AS (SELECT model, score, count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM scores GROUP BY ALL),
t AS (SELECT model, count_if(label = 1) AS P, count_if(label = 0) AS N FROM scores GROUP BY ALL),
steps AS (
  SELECT s.model, score, pos, neg,
         sum(pos) OVER (PARTITION BY s.model ORDER BY score DESC) AS tp,
         sum(neg) OVER (PARTITION BY s.model ORDER BY score DESC) AS fp, P, N
  FROM s JOIN t USING (model))
"""

ROC_CURVE_SQL = _STEPS_SQL + """
SELECT model, threshold, fpr, tpr FROM (
  SELECT model, 'Infinity'::DOUBLE AS threshold, CASE WHEN N > 0 THEN 0.0 END AS fpr,
         CASE WHEN P > 0 THEN 0.0 END AS tpr FROM t
  UNION ALL
  SELECT model, score, CASE WHEN N > 0 THEN fp / N END, CASE WHEN P > 0 THEN tp / P END FROM steps)
ORDER BY model, threshold DESC
"""

ROC_CURVE_THINNED_SQL = _STEPS_SQL + """
SELECT model, threshold, fpr, tpr FROM (
  SELECT model, 'Infinity'::DOUBLE AS threshold, CASE WHEN N > 0 THEN 0.0 END AS fpr,
         CASE WHEN P > 0 THEN 0.0 END AS tpr FROM t
  UNION ALL
  SELECT model, score, CASE WHEN N > 0 THEN fp / N END, CASE WHEN P > 0 THEN tp / P END
  FROM (SELECT *, lag(score) OVER down IS NOT NULL AND pos = lead(pos) OVER down AND neg = lead(neg) OVER down AS straight
        FROM steps WINDOW down AS (PARTITION BY model ORDER BY score DESC))
  WHERE straight IS NOT TRUE)
ORDER BY model, threshold DESC
"""

PR_CURVE_SQL = _STEPS_SQL + """
SELECT model, threshold, precision, recall, base_rate FROM (
  SELECT model, score AS threshold, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall,
         P / (P + N) AS base_rate FROM steps
  UNION ALL
  SELECT model, NULL::DOUBLE, 1.0, 0.0, P / (P + N) FROM t)
ORDER BY model, threshold DESC NULLS LAST
"""

ROC_AUC_SQL = _STEPS_SQL + """
SELECT model, CASE WHEN max(P) > 0 AND max(N) > 0
                   THEN sum(neg * (tp - pos / 2.0)) / (max(P)::DOUBLE * max(N)) END AS roc_auc
FROM steps GROUP BY model ORDER BY model
"""

AVERAGE_PRECISION_SQL = _STEPS_SQL + """
SELECT model, CASE WHEN max(P) > 0 THEN sum(pos * tp / (tp + fp)) / max(P) END AS pr_auc
FROM steps GROUP BY model ORDER BY model
"""

KS_STATISTIC_SQL = _STEPS_SQL + """
SELECT model, CASE WHEN max(P) > 0 AND max(N) > 0 THEN greatest(0.0, max(tp / P - fp / N)) END AS ks
FROM steps GROUP BY model ORDER BY model
"""

KS_THRESHOLD_SQL = _STEPS_SQL + """
SELECT model, arg_max(score, (tp::HUGEINT * N - fp::HUGEINT * P, score)) AS threshold,
       arg_max(tp / P, (tp::HUGEINT * N - fp::HUGEINT * P, score)) AS tpr,
       arg_max(fp / N, (tp::HUGEINT * N - fp::HUGEINT * P, score)) AS fpr,
       arg_max(tp / P - fp / N, (tp::HUGEINT * N - fp::HUGEINT * P, score)) AS ks
FROM steps WHERE P > 0 AND N > 0 GROUP BY model ORDER BY model
"""

CONFUSION_MATRIX_SQL = """
SELECT model, count_if(label = 0 AND score < 0.5)::BIGINT AS tn, count_if(label = 0 AND score >= 0.5)::BIGINT AS fp,
       count_if(label = 1 AND score < 0.5)::BIGINT AS fn, count_if(label = 1 AND score >= 0.5)::BIGINT AS tp
FROM scores GROUP BY model ORDER BY model
"""

THRESHOLD_RATES_SQL = f"""
WITH c AS ({CONFUSION_MATRIX_SQL})
SELECT model, tp / NULLIF(tp + fp, 0) AS precision, tp / NULLIF(tp + fn, 0) AS recall,
       fp / NULLIF(fp + tn, 0) AS fpr FROM c ORDER BY model
"""


def score_band(score: Column) -> Column:
    """Band 0 to 9 of equal width of a score from 0 to 1, which is in the last one."""
    return sum((F.when(score >= b / 10, 1).otherwise(0) for b in range(1, 10)), F.lit(0)).cast("int")


def model_drift_by_month(runs: DataFrame, least_share: float = 0.0001) -> DataFrame:
    """How far each issue month's scores have moved from those of the training loans, per
    model: shares of ten score bands, and their stability index.

    Only a loan's newest score counts. Without training loans there is nothing to compare with (NULL).
    """
    newest = newest_per_key(runs, ["model", "loan_id"], [F.col("scored_at").desc()]).filter("score BETWEEN 0 AND 1")
    counts = (newest.filter("in_training OR issue_month IS NOT NULL")
              .groupBy("model", F.when(~F.col("in_training"), F.col("issue_month")).alias("issue_month"), score_band(F.col("score")).alias("band"))
              .agg(F.count("*").alias("n")))
    # One row a model and month, with the rows of each band side by side; the training loans have no month.
    bands = [F.sum(F.when(F.col("band") == b, F.col("n")).otherwise(0)).alias(f"n{b}") for b in range(10)]
    wide = counts.groupBy("model", "issue_month").agg(F.array(*bands).alias("n"), F.sum("n").alias("total"))
    training = wide.filter("issue_month IS NULL").select("model", F.col("n").alias("trained"), F.col("total").alias("all_trained"))
    rows = (wide.filter("issue_month IS NOT NULL").join(training, "model", "left")
            .select("model", "issue_month", "total", "trained", "all_trained", F.posexplode("n").alias("band", "n_loans"))
            .withColumn("share", F.col("n_loans") / F.col("total")).withColumn("training_share", F.col("trained")[F.col("band")] / F.col("all_trained")))
    now, then = (F.when(F.col(c).isNotNull(), F.greatest(F.col(c), F.lit(least_share))) for c in ("share", "training_share"))
    psi = F.sum((now - then) * F.log(now / then)).over(Window.partitionBy("model", "issue_month"))
    return rows.select("model", "issue_month", "band", "n_loans", "share", "training_share", psi.alias("psi"))


def score_calibration(scores: DataFrame, not_probabilities: tuple[str, ...] = UNTHRESHOLDED) -> DataFrame:
    """Mean score against observed default rate in ten bands of equal width per model.
    Scores outside [0, 1] form a band of their own, NULL."""
    score = F.col("score")
    return (scores.filter(~F.col("model").isin(*not_probabilities))
            .groupBy("model", F.when((score >= 0) & (score <= 1), score_band(score)).alias("band"))
            .agg(F.count(F.lit(1)).alias("n_loans"), F.avg("score").alias("mean_score"),
                 F.avg((F.col("label") == 1).cast("double")).alias("default_rate"))
            .withColumn("gap", F.col("mean_score") - F.col("default_rate")))


def cutoff_cost_curve(scores: DataFrame, loans: DataFrame) -> DataFrame:
    """What each cut-off costs: principal of accepted defaults and interest of rejected good loans.

    Interest is what level monthly instalments pay beyond the amount. Money is summed
    as decimals, so neither side of the curve ever turns back by rounding.
    """
    rate = F.col("int_rate") / 1200
    instalment = F.try_divide(F.col("amount") * rate, 1 - F.pow(1 + rate, -F.col("term")))
    interest = F.when(F.col("int_rate") == 0, 0.0).otherwise(F.col("term") * instalment - F.col("amount"))
    worth = loans.groupBy("loan_id").agg(F.max("amount").alias("principal"), F.max(interest).alias("interest"))

    def money(column: str, label: int) -> Column:
        return F.sum(F.when(F.col("label") == label, F.coalesce(column, F.lit(0.0))).otherwise(0.0).cast("decimal(28,8)"))

    steps = (scores.filter("score IS NOT NULL").join(worth, "loan_id", "left").groupBy("model", "score")
             .agg(money("principal", 1).alias("lost"), money("interest", 0).alias("missed")))
    running = running_totals(steps, [-F.col("score")], partition=["model"], sums={"rejected": "lost", "interest": "missed"}, rank_col=None)
    totals = steps.groupBy("model").agg(F.sum("lost").alias("all_lost"))
    start = totals.select("model", F.lit(float("inf")).alias("threshold"), F.col("all_lost").cast("double").alias("missed_principal"),
                          F.lit(0.0).alias("lost_interest"))
    curve = start.union(running.join(F.broadcast(totals), "model").select(
        "model", "score", (F.col("all_lost") - F.col("rejected")).cast("double"), F.col("interest").cast("double")))
    curve = curve.withColumn("total_cost", F.col("missed_principal") + F.col("lost_interest"))
    best = curve.groupBy(F.col("model").alias("best_model")).agg(F.min(F.struct("total_cost", -F.col("threshold"))).alias("best"))
    is_best = F.struct("total_cost", -F.col("threshold")) == F.col("best")
    return curve.join(F.broadcast(best), F.col("model") == F.col("best_model")).select(
        "model", "threshold", "missed_principal", "lost_interest", "total_cost", is_best.alias("is_cheapest"))


SCORE_CALIBRATION_SQL = """
SELECT model, CASE WHEN score BETWEEN 0 AND 1 THEN len(list_filter(range(1, 10), lambda b: score >= b / 10)) END::INTEGER AS band,
       count(*) AS n_loans, avg(score) AS mean_score, avg((label = 1)::INTEGER) AS default_rate,
       avg(score) - avg((label = 1)::INTEGER) AS gap
FROM scores WHERE model <> 'lender_subgrade' GROUP BY 1, 2
"""

MODEL_DRIFT_BY_MONTH_SQL = """
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model, loan_id ORDER BY scored_at DESC) AS nth FROM score_runs)
           WHERE nth = 1 AND score >= 0 AND score <= 1),
b AS (SELECT *, CAST(len(list_filter(range(1, 10), lambda b: score >= b / 10)) AS INTEGER) AS band FROM r),
m AS (SELECT model, issue_month, count(*) AS total FROM b WHERE NOT in_training AND issue_month IS NOT NULL GROUP BY 1, 2),
s AS (SELECT m.model, m.issue_month, CAST(x.band AS INTEGER) AS band, total,
             (SELECT count(*) FROM b WHERE b.model = m.model AND b.issue_month = m.issue_month AND NOT in_training AND b.band = x.band) AS n_loans,
             (SELECT count(*) FROM b WHERE b.model = m.model AND in_training AND b.band = x.band)
             / nullif((SELECT count(*) FROM b WHERE b.model = m.model AND in_training), 0) AS training_share
      FROM m, (SELECT unnest(range(0, 10)) AS band) x)
SELECT model, issue_month, band, n_loans, n_loans / total AS share, training_share,
       sum((greatest(n_loans / total, 0.0001) - CASE WHEN training_share IS NOT NULL THEN greatest(training_share, 0.0001) END)
           * ln(greatest(n_loans / total, 0.0001) / CASE WHEN training_share IS NOT NULL THEN greatest(training_share, 0.0001) END))
       OVER (PARTITION BY model, issue_month) AS psi
FROM s
"""
