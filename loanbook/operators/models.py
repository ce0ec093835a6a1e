"""Class-weighted default models on the model matrix, as models of ``pyspark.ml``.

The logistic model minimises the weighted log-loss plus half the squared
norm of the coefficients (inverse strength ``C``) on standardised columns;
in Spark's scaling of the objective that is ``regParam = 1 / (C * sum of
weights)`` with ``standardization=False``, since columns arrive already
standardised. Gradient boosting runs on unscaled columns with the same
class weights. The matrix is written once to the shared folder before the
iterative fits, in equal shares for all cores, so a lost executor reads it
again and computes nothing anew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.operators import boosting
from loanbook.operators import features as FX
from loanbook.sources.store import dealt_evenly, intermediate

LOGISTIC = "Logistic regression"
BOOSTING = "Gradient boosting"
BENCHMARK = "LC sub-grade benchmark"

HOLD_OUT_ABOVE = 10_000  # training rows
PATIENCE, LEAST_GAIN = 10, 1e-7


def model_name(kind: str, borrower_only: bool) -> str:
    return f"{kind} ({'borrower-only' if borrower_only else 'all features'})"


@dataclass
class Prepared:
    """A split, imputed matrix with its feature names and their (mean, scale), and the
    category levels and medians it was built with."""
    matrix: DataFrame
    names: list[str]
    stats: list[tuple[float, float]]
    levels: dict[str, list[str]]
    medians: dict[str, float | None]

    def borrower_only(self) -> Prepared:
        """The same rows and split without the lender's own signals."""
        kept = [i for i, n in enumerate(self.names) if n != "int_rate" and not n.startswith("grade_")]
        return Prepared(self.matrix.withColumn("features", F.array(*[F.col("features")[i] for i in kept])),
                        [self.names[i] for i in kept], [self.stats[i] for i in kept], self.levels, self.medians)


def prepare(book: DataFrame, test_size: float = 0.2, seed: int = 42, fit_on_training: bool = False) -> Prepared:
    """Matrix of all features with ``is_test`` and ``weight``, written once and
    used by every fit, so all models share one split.

    Medians and category levels come from all rows, or with ``fit_on_training`` from the
    training rows alone, so that nothing of the test rows gets into a model.
    """
    base = FX.stratified_split(intermediate(FX.base_columns(book), "base"), test_size, seed)
    known = base.where("NOT is_test") if fit_on_training else base
    levels, medians = FX.fit_levels(known), FX.exact_medians(known)
    weights = FX.class_weights(base).select("label", "weight")
    split = intermediate(FX.apply_matrix(dealt_evenly(base), levels, medians).join(F.broadcast(weights), "label"), "matrix")
    names = FX.feature_names(levels)
    return Prepared(split, names, [(r["mean"], r["scale"]) for r in FX.scaling_stats(split, names).collect()], levels, medians)


def _assembled(prep: Prepared, rows: DataFrame, scaled: bool) -> DataFrame:
    values = F.col("features")
    if scaled:
        values = F.array(*[(F.col("features")[i] - m) / s for i, (m, s) in enumerate(prep.stats)])
    return rows.select("loan_id", "label", "weight", array_to_vector(values).alias("features"))


def fit_logistic(prep: Prepared, C: float = 1.0, max_iter: int = 1000, tol: float = 1e-10):
    train = _assembled(prep, prep.matrix.filter(~F.col("is_test")), scaled=True)
    total_weight = train.agg(F.sum("weight")).collect()[0][0]
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            regParam=1.0 / (C * total_weight), elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=max_iter, tol=tol)
    return lr.fit(train)


def coefficients(prep: Prepared, model) -> DataFrame:
    spark = prep.matrix.sparkSession
    rows = [(n, float(c)) for n, c in zip(prep.names, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def _fit_boosting(prep: Prepared, rows: DataFrame, rounds: int, step: float, depth: int, seed: int, **more):
    """``boosting.fit`` on ``rows`` of the matrix, which have ``held_out``."""
    dummies = [[i for i, n in enumerate(prep.names) if n.startswith(f"{c}_")] for c in FX.CATEGORICAL]
    return boosting.fit(rows, len(prep.names), dummies, rounds, step, depth, seed, **more)


def fit_boosting(prep: Prepared, rounds: int = 100, step: float = 0.1, depth: int = 5, seed: int = 42) -> GBTClassificationModel:
    train = prep.matrix.where("NOT is_test").withColumn("held_out", F.lit(False))
    return _fit_boosting(prep, train, rounds, step, depth, seed)[0]


def first_flat_round(losses: list[float], patience: int = PATIENCE, least_gain: float = LEAST_GAIN) -> int:
    """The round at which ``patience`` rounds in a row have not brought the loss more than
    ``least_gain`` below its value before them; the last round if that never happens."""
    for end in range(patience + 1, len(losses) + 1):
        if min(losses[end - patience:end]) >= losses[end - patience - 1] - least_gain:
            return end
    return len(losses)


def fit_boosting_until_flat(prep: Prepared, rounds: int = 100, step: float = 0.1, depth: int = 5, seed: int = 42,
                            hold_out_above: int = HOLD_OUT_ABOVE) -> tuple[GBTClassificationModel, list[tuple[int, float, float | None]]]:
    """Boosted trees up to the round where held-out training rows stop improving, and
    (round, training loss, held-out loss) of every round kept.

    With more than ``hold_out_above`` training rows, a tenth of them, with equal class
    shares, takes no part in the fit; with fewer, all rounds are kept and there is no
    held-out loss. Losses are class-weighted means of -ln(probability of the true label).
    """
    train = prep.matrix.where("NOT is_test").drop("is_test")
    if train.count() > hold_out_above:
        rows = FX.stratified_split(train, 0.1, seed + 1).withColumnRenamed("is_test", "held_out")
    else:
        rows = train.withColumn("held_out", F.lit(False))
    model, losses = _fit_boosting(prep, rows, rounds, step, depth, seed, last_round=first_flat_round)
    return model, [(i, *loss) for i, loss in enumerate(losses, 1)]


def score_test(prep: Prepared, model, name: str, scaled: bool) -> DataFrame:
    test = _assembled(prep, prep.matrix.filter(F.col("is_test")), scaled)
    return (model.transform(test)
            .select(F.lit(name).alias("model"), "loan_id", "label",
                    vector_to_array("probability")[1].alias("score")))


def decline_reasons(prep: Prepared, model: LogisticRegressionModel, rows: DataFrame, threshold: float = 0.5, most: int = 4) -> DataFrame:
    """Why the logistic model flags a row: up to ``most`` features that raise its score most.

    ``rows`` has loan and borrower columns. A feature contributes its coefficient times
    its standardised value, the dummies of a category together. All contributions and the
    intercept add up to the log-odds of ``score``. One row per reason, ranked from 1; ties
    go to the first feature name. Rows scored below ``threshold`` have none.
    """
    matrix = FX.apply_matrix(FX.model_columns(rows), prep.levels, prep.medians)
    parts: dict[str, Column] = {}
    for i, (feature, weight, (mean, scale)) in enumerate(zip(FX.source_features(prep.levels), model.coefficients.toArray(), prep.stats)):
        part = float(weight) * (F.col("features")[i] - mean) / scale
        parts[feature] = parts[feature] + part if feature in parts else part
    summed = matrix.select("loan_id", F.array(*[F.struct((-part).alias("lowers"), F.lit(feature).alias("feature"))
                                                for feature, part in parts.items()]).alias("parts"))
    log_odds = F.aggregate("parts", F.lit(float(model.intercept)), lambda total, part: total - part["lowers"])
    flagged = summed.withColumn("score", 1 / (1 + F.exp(-log_odds))).where(F.col("score") >= threshold)
    reasons = F.slice(F.array_sort(F.filter("parts", lambda part: part["lowers"] < 0)), 1, most)
    return (flagged.select("loan_id", "score", F.posexplode(reasons).alias("place", "reason"))
            .select("loan_id", "score", (F.col("place") + 1).alias("reason_rank"), "reason.feature", (-F.col("reason.lowers")).alias("contribution")))


def top_drivers(coefs: DataFrame, k: int = 8) -> DataFrame:
    return (coefs.filter(F.col("feature") != "intercept")
            .orderBy(F.abs("coefficient").desc(), "feature").limit(k))


def benchmark_scores(prep: Prepared) -> DataFrame:
    """The lender's sub-grade ordinal as a score on the test rows."""
    return (prep.matrix.filter(F.col("is_test") & F.col("lender_score").isNotNull())
            .select(F.lit(BENCHMARK).alias("model"), "loan_id", "label",
                    F.col("lender_score").cast("double").alias("score")))
