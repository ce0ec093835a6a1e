"""Deciles, bands and histograms behind the exploration charts.

Two kinds of decile are offered because they answer different questions:
equal-count tiles (rows split evenly, equal ratios may straddle tiles) and
quantile-edge deciles (equal ratios stay together, tiles may differ in
size). Exact edges are looked up by distributed selection (``ordering``), so
no row is ranked; the approximate variant uses Spark's mergeable
``percentile_approx`` sketch alone.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.rates import n_defaults, pct, share
from loanbook.operators.book import completed
from loanbook.operators.ordering import keys_at_ranks, values_at_ranks
from loanbook.sources.store import intermediate

HISTOGRAM_BINS = 40
FICO_LOW, FICO_HIGH, FICO_STEP = 660, 840, 20


def loan_to_income(book: DataFrame) -> DataFrame:
    """Book rows with a usable ratio: non-NULL amount and income above zero."""
    return (book.filter(F.col("amount").isNotNull() & (F.col("annual_income") > 0))
            .withColumn("ratio", F.col("amount") / F.col("annual_income")))


def _narrow(rows: DataFrame) -> DataFrame:
    """What deciles need of the book, written once: selection looks at it several times."""
    return intermediate(loan_to_income(rows).select("ratio", F.coalesce("loan_id", F.lit(0)).alias("loan_id"), "status"), "ratios")


def lti_ntile_deciles(book: DataFrame, tiles: int = 10) -> DataFrame:
    """Equal-count tiles of loan-to-income over completed loans, ordered by ratio, then loan id.

    Only the first row of each tile is looked up, and no row is ranked. What lies
    between two of these is counted whole. Rows that equal one in ratio and loan id
    may belong to both tiles, and are divided by their number.
    """
    rows = _narrow(completed(book))
    n = rows.count()
    edges = [t * (n // tiles) + min(t, n % tiles) for t in range(tiles + 1)]
    spans = [(t, low, high) for t, (low, high) in enumerate(zip(edges, edges[1:]), 1) if low < high]
    firsts = keys_at_ranks(rows, "ratio", "loan_id", [low for _, low, _ in spans[1:]], n).values()
    ratio, loan = F.col("ratio"), F.col("loan_id")
    part = F.lit(0)
    for r, i in firsts:
        part += F.when((ratio > r) | ((ratio == r) & (loan > i)), 2).when((ratio == r) & (loan == i), 1).otherwise(0)
    counts = rows.groupBy(part.alias("part"), "status").agg(F.count("*").alias("n"), F.min("ratio").alias("least"), F.max("ratio").alias("most"))
    upto = F.sum("n").over(Window.orderBy("part", "status").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spans = book.sparkSession.createDataFrame(spans, "lti_decile int, low long, high long")
    placed = counts.withColumn("upto", upto).join(F.broadcast(spans), (F.col("upto") > F.col("low")) & (F.col("upto") - F.col("n") < F.col("high")))
    placed = placed.withColumn("n", F.least("upto", "high") - F.greatest(F.col("upto") - F.col("n"), "low"))
    return (placed.groupBy("lti_decile")
            .agg(F.round(F.min("least"), 3).alias("lti_from"), F.round(F.max("most"), 3).alias("lti_to"), F.sum("n").alias("n_loans"),
                 F.sum(F.when(F.col("status") == "default", F.col("n")).otherwise(0)).alias("defaults"))
            .select("lti_decile", "lti_from", "lti_to", "n_loans", pct(F.col("defaults"), F.col("n_loans")).alias("default_rate_pct"))
            .orderBy("lti_decile"))


def exact_quantiles(values: DataFrame, column: str, probs: list[float]) -> list[float | None]:
    """Linearly interpolated quantiles at position p * (rows - 1). Positions are worked out
    in whole numbers, as 0.7 * 90 is a hair below 63 in doubles."""
    n = values.filter(F.col(column).isNotNull()).count()
    if n == 0:
        return [None] * len(probs)
    places = [divmod(Fraction(str(p)) * (n - 1), 1) for p in probs]
    ranks = sorted({min(low + up, n - 1) for low, _ in places for up in (0, 1)})
    at = values_at_ranks(values, column, ranks, n)
    pairs = [(at[low], at[min(low + 1, n - 1)], float(part)) for low, part in places]
    return [a if part == 0 or a == b else a + (b - a) * part for a, b, part in pairs]


def count_below(value: Column, edges: list[float]) -> Column:
    """Number of edges strictly below the value (edges sorted ascending)."""
    expr = F.lit(0)
    for e in edges:
        expr = expr + F.when(value > F.lit(e), 1).otherwise(0)
    return expr


def lti_quantile_deciles(book: DataFrame) -> DataFrame:
    """Default rate by right-closed quantile-edge decile of loan-to-income.

    Raises ``ValueError`` when two decile edges coincide, as equal edges
    would leave an empty, ill-defined bin.
    """
    rows = _narrow(book)
    probs = [i / 10 for i in range(11)]
    edges = exact_quantiles(rows, "ratio", probs)
    if edges[0] is not None and len(set(edges)) < len(edges):
        raise ValueError(f"decile edges are not unique: {edges}")
    inner = edges[1:-1] if edges[0] is not None else []
    return (rows.withColumn("lti_decile", (count_below(F.col("ratio"), inner) + 1).cast("int"))
            .groupBy("lti_decile")
            .agg(pct(n_defaults(), F.count(F.lit(1)), None).alias("default_rate_pct"))
            .orderBy("lti_decile"))


def lti_approx_deciles(book: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Deciles from ``percentile_approx`` edges: one mergeable aggregate, then
    a per-row comparison with nine literal edges. Rates are exact for the
    edges returned; the edges are within 1/accuracy of the true ranks."""
    rows = loan_to_income(book).select("ratio", "status")
    probs = [i / 10 for i in range(1, 10)]
    got = rows.agg(F.percentile_approx("ratio", probs, accuracy).alias("e")).collect()[0]["e"]
    edges = list(got) if got else []
    decile = (count_below(F.col("ratio"), edges) + 1).cast("int")
    upper_edges = F.array(*[F.lit(float(e)) for e in edges], F.lit(None).cast("double"))
    counts = (rows.withColumn("lti_decile", decile)
              .groupBy("lti_decile")
              .agg(F.count(F.lit(1)).alias("n_loans"), n_defaults().alias("_d"), F.max("ratio").alias("_max")))
    return (counts.select("lti_decile",
                          F.coalesce(F.element_at(upper_edges, F.col("lti_decile")),
                                     F.col("_max")).alias("lti_to"),
                          "n_loans", pct(F.col("_d"), F.col("n_loans"), None).alias("default_rate_pct"))
            .orderBy("lti_decile"))


def rate_density_histogram(book: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Density of ``int_rate`` for paid and defaulted loans on shared bins.

    Bin ``i`` spans [lo + (i-1)·w, lo + i·w); the last bin also holds the
    maximum. The range comes from one aggregate, so no row is sorted.
    """
    spark = book.sparkSession
    rows = completed(book).filter(F.col("int_rate").isNotNull()).select("status", "int_rate")
    rng = rows.agg(F.min("int_rate").alias("_min"), F.max("int_rate").alias("_max"))
    rng = rng.select(
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    v = F.col("int_rate")
    guess = F.floor((v - F.col("lo")) / F.col("w"))

    def edge(i: Column) -> Column:
        return F.col("lo") + i * F.col("w")

    fixed = (F.when(v < edge(guess), guess - 1)
             .when(v >= edge(guess + 1), guess + 1).otherwise(guess))
    binned = (rows.crossJoin(F.broadcast(rng))
              .withColumn("bin", (F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)) + 1).cast("int")))
    counts = binned.groupBy("status", "bin").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("status").agg(F.sum("n").alias("_total"))
    grid = (spark.createDataFrame([(s,) for s in ("paid", "default")], "status string")
            .crossJoin(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))))
    return (grid.crossJoin(F.broadcast(rng))
            .join(counts, ["status", "bin"], "left")
            .join(totals, "status", "left")
            .select("status", "bin",
                    (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_from"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_to"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n_loans"),
                    F.try_divide(F.coalesce("n", F.lit(0)).cast("double"),
                                 F.col("_total") * F.col("w")).alias("density"))
            .orderBy("status", "bin"))


def fico_band_label(band: Column) -> Column:
    lo = F.lit(FICO_LOW) + (band - 1) * FICO_STEP
    return F.format_string("(%d, %d]", lo, lo + FICO_STEP)


def rate_by_fico_band(book: DataFrame) -> DataFrame:
    """Unrounded default share per right-closed 20-point band of ``fico``."""
    rows = book.filter((F.col("fico") > FICO_LOW) & (F.col("fico") <= FICO_HIGH))
    band = F.ceil((F.col("fico") - FICO_LOW) / FICO_STEP).cast("int")
    return (rows.groupBy(band.alias("band"))
            .agg(share(n_defaults(), F.count(F.lit(1))).alias("default_rate"), F.count(F.lit(1)).alias("n_loans"))
            .select(fico_band_label(F.col("band")).alias("fico_band"), "default_rate", "n_loans", "band")
            .orderBy("band").drop("band"))


_BOOK_SQL = """(SELECT l.*, b.annual_income, b.emp_length, b.home_ownership, b.state, b.dti, b.fico
               FROM loans l JOIN borrowers b ON l.borrower_id = b.borrower_id)"""

LTI_NTILE_DECILES_SQL = f"""
WITH r AS (
  SELECT amount / annual_income AS ratio, status,
         ntile(10) OVER (ORDER BY amount / annual_income, loan_id) AS tile
  FROM {_BOOK_SQL} WHERE status IN ('paid', 'default') AND amount IS NOT NULL AND annual_income > 0)
SELECT CAST(tile AS INTEGER) AS lti_decile, round(min(ratio), 3) AS lti_from, round(max(ratio), 3) AS lti_to,
       CAST(count(*) AS BIGINT) AS n_loans,
       round(100.0 * count_if(status = 'default') / count(*), 1)::DOUBLE AS default_rate_pct
FROM r GROUP BY tile ORDER BY tile
"""

LTI_QUANTILE_DECILES_SQL = f"""
WITH r AS (SELECT amount / annual_income AS ratio, status FROM {_BOOK_SQL}
           WHERE amount IS NOT NULL AND annual_income > 0),
e AS (SELECT quantile_cont(ratio, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS q FROM r)
SELECT CAST(1 + len(list_filter(e.q, lambda x: x < r.ratio)) AS INTEGER) AS lti_decile,
       100.0 * count_if(status = 'default') / count(*) AS default_rate_pct
FROM r, e GROUP BY 1 ORDER BY 1
"""

RATE_BY_FICO_BAND_SQL = f"""
WITH r AS (SELECT CAST(ceil((fico - 660) / 20) AS INTEGER) AS band, status FROM {_BOOK_SQL}
           WHERE fico > 660 AND fico <= 840)
SELECT printf('(%d, %d]', 660 + (band - 1) * 20, 680 + (band - 1) * 20) AS fico_band,
       CAST(count_if(status = 'default') AS DOUBLE) / count(*) AS default_rate,
       CAST(count(*) AS BIGINT) AS n_loans
FROM r GROUP BY band ORDER BY band
"""

RATE_DENSITY_HISTOGRAM_SQL = f"""
WITH r AS (SELECT status, int_rate FROM {_BOOK_SQL} WHERE status IN ('paid', 'default') AND int_rate IS NOT NULL),
g AS (SELECT CASE WHEN min(int_rate) = max(int_rate) THEN min(int_rate) - 0.5 ELSE min(int_rate) END AS lo,
             CASE WHEN min(int_rate) = max(int_rate) THEN max(int_rate) + 0.5 ELSE max(int_rate) END AS hi
      FROM r),
w AS (SELECT lo, hi, (hi - lo) / 40 AS w FROM g),
b AS (SELECT r.status,
             CAST(least(40, greatest(1, 1 + (SELECT count(*) FROM range(1, 41) t(i)
                                              WHERE w.lo + t.i * w.w <= r.int_rate))) AS INTEGER) AS bin
      FROM r, w),
c AS (SELECT status, bin, count(*) AS n FROM b GROUP BY ALL),
t AS (SELECT status, sum(n) AS total FROM c GROUP BY ALL),
grid AS (SELECT s.status, CAST(i.bin AS INTEGER) AS bin FROM (VALUES ('paid'), ('default')) s(status),
         (SELECT range AS bin FROM range(1, 41)) i)
SELECT grid.status, grid.bin, w.lo + (grid.bin - 1) * w.w AS bin_from, w.lo + grid.bin * w.w AS bin_to,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_loans,
       coalesce(c.n, 0) / (t.total * w.w) AS density
FROM grid CROSS JOIN w LEFT JOIN c USING (status, bin) LEFT JOIN t USING (status)
ORDER BY grid.status, grid.bin
"""
