"""The model matrix: label, lender score, numeric features, derived ratios
and one-hot dummies, with gaps filled by exact medians.

Fitting (dummy levels, medians, scaling statistics) is separate from
applying, and each fit is one aggregate whose result is small: a handful of
category levels, one median per feature, one mean and scale per column.
Exact medians rank distinct (feature, value) pairs with distributed running
counts, so a value repeated in a third of the rows is a single row by the
time anything is ordered.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.operators.book import completed
from loanbook.operators.metrics import subgrade_ordinal
from loanbook.operators.ordering import running_totals, values_at_ranks
from loanbook.operators.segments import income_band
from loanbook.sources.store import intermediate

NUMERIC_FEATURES = ["amount", "int_rate", "term", "emp_length", "dti", "fico", "loan_to_income", "log_income"]
CATEGORICAL = ["grade", "purpose", "home_ownership"]
LENDER_SIGNALS = ["int_rate", "grade"]
MAX_LEVELS = 10_000


def finite_or_null(c: Column) -> Column:
    """NULL for NaN and for positive or negative infinity."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def base_columns(book: DataFrame) -> DataFrame:
    """``model_columns`` of the completed book rows, which models learn from."""
    return model_columns(completed(book))


def model_columns(book: DataFrame, *more: Column) -> DataFrame:
    """Label, lender score, the raw features and ``more`` of every row."""
    income = F.col("annual_income")
    return book.select(
        "loan_id",
        (F.col("status") == "default").cast("int").alias("label"),
        subgrade_ordinal(F.col("sub_grade")).alias("lender_score"),
        *[finite_or_null(F.col(c).cast("double")).alias(c)
          for c in ["amount", "int_rate", "term", "emp_length", "dti", "fico"]],
        finite_or_null(F.try_divide(F.col("amount").cast("double"), income)).alias("loan_to_income"),
        F.when(income > -1, finite_or_null(F.log1p(income))).alias("log_income"),
        *CATEGORICAL, *more)


def fit_levels(rows: DataFrame, columns: list[str] = CATEGORICAL) -> dict[str, list[str]]:
    """Distinct non-NULL levels per categorical column, in code-point order.
    Fails beyond MAX_LEVELS in all: such a column is no category."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in columns])
    got = rows.select(F.inline(pairs)).where("level IS NOT NULL").distinct().limit(MAX_LEVELS + 1).collect()
    if len(got) > MAX_LEVELS:
        raise ValueError(f"{', '.join(columns)} have more than {MAX_LEVELS} levels")
    return {c: sorted(r["level"] for r in got if r["column"] == c) for c in columns}


def dummy_names(levels: dict[str, list[str]], borrower_only: bool = False) -> list[str]:
    names = []
    for c in CATEGORICAL:
        if borrower_only and c in LENDER_SIGNALS:
            continue
        names += [f"{c}_{v}" for v in levels[c][1:]]
    return names


def feature_names(levels: dict[str, list[str]], borrower_only: bool = False) -> list[str]:
    nums = [c for c in NUMERIC_FEATURES if not (borrower_only and c in LENDER_SIGNALS)]
    return nums + dummy_names(levels, borrower_only)


def source_features(levels: dict[str, list[str]]) -> list[str]:
    """The feature that each of ``feature_names`` comes from: dummies count as their category."""
    return NUMERIC_FEATURES + [c for c in CATEGORICAL for _ in levels[c][1:]]


def exact_medians(rows: DataFrame, columns: list[str] = NUMERIC_FEATURES) -> dict[str, float | None]:
    """Median of the non-NULL values of each column (mean of the two middle
    values for an even count)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    counts = (rows.select(F.inline(pairs)).filter(F.col("value").isNotNull())
              .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n")))
    run = running_totals(counts, ["value"], partition=["feature"], sums={"cum": "n"}, rank_col=None)
    totals = counts.groupBy("feature").agg(F.sum("n").alias("total"))
    lo = F.floor((F.col("total") - 1) / 2)
    hi = F.floor(F.col("total") / 2)

    def covers(r: Column) -> Column:
        return (F.col("cum") - F.col("n") <= r) & (r < F.col("cum"))

    got = (run.join(F.broadcast(totals), "feature")
           .groupBy("feature")
           .agg(F.max(F.when(covers(lo), F.col("value"))).alias("a"),
                F.max(F.when(covers(hi), F.col("value"))).alias("b"))
           .collect())
    out: dict[str, float | None] = {c: None for c in columns}
    for r in got:
        out[r["feature"]] = r["a"] if r["a"] == r["b"] else (r["a"] + r["b"]) / 2.0
    return out


def approx_medians(rows: DataFrame, columns: list[str] = NUMERIC_FEATURES,
                   accuracy: int = 10_000) -> dict[str, float | None]:
    """``percentile_approx`` medians, one mergeable aggregate for all columns."""
    got = rows.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in columns]).collect()[0]
    return {c: got[c] for c in columns}


def apply_matrix(base: DataFrame, levels: dict[str, list[str]], medians: dict[str, float | None],
                 borrower_only: bool = False) -> DataFrame:
    """``features`` holds the values of ``feature_names`` in that order: numbers with
    gaps filled by the medians, then 0/1 dummies. A NULL or unseen category is all
    zeros. As one array, levels that differ in case only don't clash as column names.
    ``is_test`` is kept if there."""
    dropped = LENDER_SIGNALS if borrower_only else []
    numbers = [F.coalesce(F.col(c), F.lit(medians.get(c))).cast("double") for c in NUMERIC_FEATURES if c not in dropped]
    dummies = [F.when(F.col(c) == v, 1.0).otherwise(0.0) for c in CATEGORICAL if c not in dropped for v in levels[c][1:]]
    kept = [c for c in ("loan_id", "label", "lender_score", "is_test") if c in base.columns]
    return base.select(*kept, F.array(*numbers, *dummies).alias("features"))


def feature_matrix(book: DataFrame, borrower_only: bool = False) -> DataFrame:
    base = base_columns(book)
    return apply_matrix(base, fit_levels(base), exact_medians(base), borrower_only)


def medians_frame(spark, medians: dict[str, float | None]) -> DataFrame:
    return spark.createDataFrame([(c, medians[c]) for c in NUMERIC_FEATURES], "feature string, median double")


def feature_summary(book: DataFrame, borrower_only: bool = False) -> DataFrame:
    base = base_columns(book)
    names = feature_names(fit_levels(base), borrower_only)
    return base.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.bround(F.avg("label"), 4).alias("default_rate")).select(
        "n_rows", F.lit(len(names)).alias("n_features"), "default_rate",
        F.array(*[F.lit(n) for n in names]).alias("features"))


def scaling_stats(matrix: DataFrame, names: list[str]) -> DataFrame:
    """Mean and population standard deviation (1.0 when zero) per column, in order."""
    spark = matrix.sparkSession
    got = matrix.agg(*[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(len(names))],
                     *[F.stddev_pop(F.col("features")[i]).alias(f"s{i}") for i in range(len(names))]).collect()[0]
    rows = [(c, got[f"m{i}"], got[f"s{i}"] if got[f"s{i}"] else 1.0) for i, c in enumerate(names)]
    return spark.createDataFrame(rows, "feature string, mean double, scale double")


def class_weights(rows: DataFrame) -> DataFrame:
    """``all rows / (2 * rows of the class)`` per label present."""
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))
    total = rows.agg(F.count(F.lit(1)).alias("_all"))
    return (counts.crossJoin(F.broadcast(total))
            .select("label", "n_rows", (F.col("_all") / (2.0 * F.col("n_rows"))).alias("weight"))
            .orderBy("label"))


def stratified_split(rows: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``is_test`` to rows with loan_id and label: exactly ceil(test_size * rows)
    test rows, shared by class by largest remainder.

    The test rows of a class are those with the smallest seeded hashes of ``loan_id``,
    so the split doesn't depend on partitioning. Where the cut falls is looked up in
    the hashes alone; ``rows`` are only filtered. Of rows that repeat the loan at the
    cut, as many as needed are taken.
    """
    label = F.col("label")
    place = F.xxhash64(F.lit(f"split:{seed}"), F.col("loan_id"))
    narrow = intermediate(rows.select("label", place.alias("place")), "places")
    counts = {r["label"]: r["n"] for r in narrow.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    n_test = math.ceil(round(test_size * total, 9))
    exact = {k: n_test * v / total for k, v in counts.items()} if total else {}
    quota = {k: math.floor(x) for k, x in exact.items()}
    left = n_test - sum(quota.values())
    for k in sorted(exact, key=lambda k: (-(exact[k] - quota[k]), k))[:left]:
        quota[k] += 1

    is_test, parts = F.lit(False), []
    for k, n in quota.items():
        if not n:
            continue
        own = narrow.where(label == k)
        cut = values_at_ranks(own, "place", [n - 1], counts[k])[n - 1]
        upto, at_cut = own.agg(F.count_if(F.col("place") <= cut), F.count_if(F.col("place") == cut)).first()
        is_test = F.when(label == k, place <= cut).otherwise(is_test)
        if upto > n:
            at = (label == k) & (place == cut)
            ranked = running_totals(rows.where(at), [F.lit(0)], rank_col="_nth")
            parts.append(ranked.withColumn("is_test", F.col("_nth") < at_cut - (upto - n)).drop("_nth"))
            rows = rows.where(~at)
    return reduce(DataFrame.union, parts, rows.withColumn("is_test", is_test))


STABILITY_FEATURES = ["grade", "purpose", "term", "home_ownership", "emp_length", "income_band"]


def population_stability(book: DataFrame, least_share: float = 0.0001) -> DataFrame:
    """Stability index per feature: how far the newest year's loans differ from earlier ones.

    Rows are first counted by all features together, so only few combinations are spread out.
    """
    income = F.col("annual_income")
    rows = completed(book).filter("issue_date IS NOT NULL").withColumn("income_band", F.when(income.isNotNull(), income_band(income)))
    counts = rows.groupBy(F.year("issue_date").alias("year"), *STABILITY_FEATURES).agg(F.count(F.lit(1)).alias("n"))
    newest = counts.agg(F.max("year").alias("newest"))
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level")) for c in STABILITY_FEATURES])
    levels = (counts.crossJoin(F.broadcast(newest)).select("n", (F.col("year") == F.col("newest")).alias("new"), F.inline(pairs))
              .groupBy("feature", "level").agg(F.sum(F.when(F.col("new"), F.col("n")).otherwise(0)).alias("new"),
                                               F.sum(F.when(F.col("new"), 0).otherwise(F.col("n"))).alias("old")))
    every = Window.partitionBy("feature")
    new, old = (F.greatest(F.try_divide(F.col(c), F.sum(c).over(every)), F.lit(least_share)) for c in ("new", "old"))
    shares = levels.select("feature", new.alias("new"), old.alias("old"), F.sum("old").over(every).alias("rows")).filter("rows > 0")
    return shares.groupBy("feature").agg(F.sum((F.col("new") - F.col("old")) * F.log(F.col("new") / F.col("old"))).alias("psi"))


BALANCED_CLASS_WEIGHTS_SQL = """
WITH m AS (SELECT CAST(l.status = 'default' AS INTEGER) AS label
           FROM loans l JOIN borrowers b ON l.borrower_id = b.borrower_id WHERE l.status IN ('paid', 'default'))
SELECT label, CAST(count(*) AS BIGINT) AS n_rows, (SELECT count(*) FROM m) / (2.0 * count(*)) AS weight
FROM m GROUP BY label ORDER BY label
"""

SUBGRADE_ORDINAL_SQL = """
SELECT loan_id, sub_grade, CAST(status = 'default' AS INTEGER) AS label,
       CASE WHEN regexp_full_match(sub_grade, '[A-G][1-5]')
            THEN CAST((ascii(sub_grade) - 65) * 5 + CAST(substr(sub_grade, 2, 1) AS INTEGER) AS INTEGER) END
           AS lender_score
FROM loans WHERE status IN ('paid', 'default')
"""

FEATURE_MEDIANS_SQL = """
WITH m AS (
  SELECT l.amount, l.int_rate, CAST(l.term AS DOUBLE) AS term, CAST(b.emp_length AS DOUBLE) AS emp_length,
         b.dti, b.fico,
         CASE WHEN b.annual_income <> 0 AND isfinite(l.amount / b.annual_income) THEN l.amount / b.annual_income END
             AS loan_to_income,
         CASE WHEN b.annual_income > -1 THEN ln(1 + b.annual_income) END AS log_income
  FROM loans l JOIN borrowers b ON l.borrower_id = b.borrower_id WHERE l.status IN ('paid', 'default'))
SELECT * FROM (
  SELECT 'amount' AS feature, median(amount) AS median FROM m UNION ALL
  SELECT 'int_rate', median(int_rate) FROM m UNION ALL
  SELECT 'term', median(term) FROM m UNION ALL
  SELECT 'emp_length', median(emp_length) FROM m UNION ALL
  SELECT 'dti', median(dti) FROM m UNION ALL
  SELECT 'fico', median(fico) FROM m UNION ALL
  SELECT 'loan_to_income', median(loan_to_income) FROM m UNION ALL
  SELECT 'log_income', median(log_income) FROM m)
"""
