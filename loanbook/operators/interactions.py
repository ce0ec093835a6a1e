"""Combinations of two loan or borrower attributes that default more often than either explains.

Every loan counts once for each of its attribute values and once for each pair of them.
There are a few thousand such cells whatever the size of the book, so they are combined
before the shuffle and only cells are joined.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.rates import n_defaults, share
from loanbook.operators.book import completed
from loanbook.operators.segments import income_band
from loanbook.sources.store import intermediate

ATTRIBUTES = ["emp_length", "grade", "home_ownership", "income_band", "purpose", "state", "term"]


def _cell(first: str, second: str | None = None) -> Column:
    value = F.col(second).cast("string") if second else F.lit(None).cast("string")
    return F.struct(F.lit(first).alias("attribute_1"), F.col(first).cast("string").alias("value_1"),
                    F.lit(second).cast("string").alias("attribute_2"), value.alias("value_2"))


def attribute_interactions(book: DataFrame, min_loans: int = 1000) -> DataFrame:
    """Default rate of each pair of values that ``min_loans`` loans share, riskiest against its parts first.

    ``lift`` is that rate over the higher one of the two values alone: above 1, the
    combination is riskier than both. A NULL is no value of its attribute.
    """
    income = F.col("annual_income")
    rows = completed(book).withColumn("income_band", F.when(income.isNotNull(), income_band(income)))
    cells = F.array(*[_cell(a) for a in ATTRIBUTES], *[_cell(a, b) for a, b in combinations(ATTRIBUTES, 2)])
    counted = intermediate(
        rows.select("status", F.inline(cells)).where("value_1 IS NOT NULL AND (attribute_2 IS NULL OR value_2 IS NOT NULL)")
        .groupBy("attribute_1", "value_1", "attribute_2", "value_2")
        .agg(F.count("*").alias("n_loans"), share(n_defaults(), F.count("*")).alias("default_rate")), "attribute_cells")

    def alone(i: int) -> DataFrame:
        return counted.where("attribute_2 IS NULL").select(F.col("attribute_1").alias(f"attribute_{i}"), F.col("value_1").alias(f"value_{i}"),
                                                           F.col("default_rate").alias(f"rate_{i}"))

    pairs = counted.where((F.col("attribute_2").isNotNull()) & (F.col("n_loans") >= min_loans))
    return (pairs.join(alone(1), ["attribute_1", "value_1"]).join(alone(2), ["attribute_2", "value_2"])
            .select("attribute_1", "value_1", "attribute_2", "value_2", "n_loans", "default_rate", "rate_1", "rate_2",
                    F.try_divide("default_rate", F.greatest("rate_1", "rate_2")).alias("lift"))
            .orderBy(F.col("lift").desc_nulls_last(), "attribute_1", "value_1", "attribute_2", "value_2"))


_ATTRIBUTES_SQL = """
SELECT CAST(emp_length AS VARCHAR) AS emp_length, grade, home_ownership, purpose, state, CAST(term AS VARCHAR) AS term,
       CASE WHEN annual_income < 40000 THEN '1. under $40k' WHEN annual_income < 80000 THEN '2. $40k-$80k'
            WHEN annual_income < 120000 THEN '3. $80k-$120k' WHEN annual_income IS NOT NULL THEN '4. $120k+' END AS income_band,
       row_number() OVER () AS row, CAST(status = 'default' AS INTEGER) AS bad
FROM loans JOIN borrowers USING (borrower_id) WHERE status IN ('paid', 'default')
"""

ATTRIBUTE_INTERACTIONS_SQL = f"""
WITH v AS MATERIALIZED (UNPIVOT ({_ATTRIBUTES_SQL}) ON emp_length, grade, home_ownership, income_band, purpose, state, term
                        INTO NAME attribute VALUE value),
one AS (SELECT attribute, value, avg(bad) AS rate FROM v GROUP BY ALL),
two AS (SELECT a.attribute AS attribute_1, a.value AS value_1, b.attribute AS attribute_2, b.value AS value_2,
               count(*) AS n_loans, avg(a.bad) AS default_rate
        FROM v a JOIN v b ON a.row = b.row AND a.attribute < b.attribute GROUP BY ALL HAVING count(*) >= 1000)
SELECT two.*, p.rate AS rate_1, q.rate AS rate_2, default_rate / nullif(greatest(p.rate, q.rate), 0) AS lift
FROM two JOIN one p ON p.attribute = attribute_1 AND p.value = value_1 JOIN one q ON q.attribute = attribute_2 AND q.value = value_2
"""
