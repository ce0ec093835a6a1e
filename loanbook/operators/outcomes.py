"""What loans turn into: cohort curves, roll rates, recoveries and expected loss.

The status feed and the principal ledger are keyed by loan and month, a few rows
each, so every step is a group-by or join on evenly spread keys. Grades, months
and statuses are only summed over at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import parsing as P
from loanbook.functions.rates import share
from loanbook.operators.clean import clean_loans
from loanbook.operators.feed import newest_per_key


def _month_number(day: Column | str) -> Column:
    return F.year(day) * 12 + F.month(day)


def ledger_entries(ledger: DataFrame) -> DataFrame:
    """The ledger without repeated deliveries: one row per loan and month."""
    return ledger.dropDuplicates(["loan_id", "as_of"])


def current_status(feed: DataFrame) -> DataFrame:
    """Each loan's newest row; ties go to the first status, then the largest recoveries."""
    return newest_per_key(feed, ["loan_id"], [F.col("as_of").desc(), F.col("received_at").desc(), F.col("loan_status"),
                                              F.coalesce("recoveries", F.lit(0.0)).desc()])


def loan_grades(raw: DataFrame) -> DataFrame:
    """(loan_id, grade) from raw rows, completed or not; the first grade if they differ."""
    rows = raw.filter(P.starts_with_digit("id"))
    return rows.groupBy(P.integer_prefix("id").alias("loan_id")).agg(F.min("grade").alias("grade"))


def vintage_curves(raw: DataFrame, feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Cumulative default rate by months since issue, per quarter of issue.

    A loan defaults in the first month that the feed or the ledger shows it charged
    off. One that only the raw file shows as charged off has no known month and is left out.
    """
    loans = (raw.filter(P.starts_with_digit("id"))
             .groupBy(P.integer_prefix("id").alias("loan_id"))
             .agg(F.min(P.parse_issue_month("issue_d")).alias("issued"),
                  F.max(F.coalesce(F.col("loan_status") == "Charged Off", F.lit(False))).alias("off_in_file"))
             .filter("issued IS NOT NULL"))
    charged = (feed.filter(F.col("loan_status") == "Charged Off").select("loan_id", "as_of")
               .union(ledger.filter("principal_charged_off > 0").select("loan_id", "as_of"))
               .groupBy("loan_id").agg(F.min("as_of").alias("charged_off")))
    aged = (loans.join(charged, "loan_id", "left").filter("charged_off IS NOT NULL OR NOT off_in_file")
            .groupBy(F.trunc("issued", "quarter").alias("issue_quarter"),
                     F.greatest(_month_number("charged_off") - _month_number("issued"), F.when(F.col("charged_off").isNotNull(), 0))
                     .alias("months_since_issue"))
            .agg(F.count(F.lit(1)).alias("n")))
    last = feed.agg(F.max("as_of").alias("last"))
    cohorts = aged.groupBy("issue_quarter").agg(F.sum("n").alias("n_loans")).crossJoin(F.broadcast(last))
    months = _month_number("last") - _month_number("issue_quarter") - 2
    grid = cohorts.filter(months >= 0).select("issue_quarter", "n_loans", F.explode(F.sequence(F.lit(0), months)).alias("months_since_issue"))
    upto = Window.partitionBy("issue_quarter").orderBy("months_since_issue")
    return (grid.join(aged, ["issue_quarter", "months_since_issue"], "left")
            .withColumn("n_defaults", F.sum(F.coalesce("n", F.lit(0))).over(upto))
            .select("issue_quarter", "months_since_issue", "n_loans", "n_defaults",
                    share(F.col("n_defaults"), F.col("n_loans")).alias("default_rate")))


def recovery_rate_by_grade(feed: DataFrame, ledger: DataFrame, raw: DataFrame) -> DataFrame:
    """Recoveries over charged-off principal of the loans that are charged off now."""
    charged = (ledger_entries(ledger).groupBy("loan_id").agg(F.sum("principal_charged_off").alias("principal"))
               .filter("principal > 0"))
    rows = current_status(feed).filter(F.col("loan_status") == "Charged Off").join(charged, "loan_id")
    return (rows.join(loan_grades(raw), "loan_id", "left").groupBy("grade")
            .agg(F.count(F.lit(1)).alias("n_loans"), F.coalesce(F.sum("recoveries"), F.lit(0.0)).alias("recoveries"),
                 F.sum("principal").alias("charged_off_principal"))
            .withColumn("recovery_rate", F.col("recoveries") / F.col("charged_off_principal")))


def recovery_time_curve(ledger: DataFrame, payments: DataFrame, raw: DataFrame) -> DataFrame:
    """What comes back of charged-off principal by months since the charge-off, per grade.

    A month counts only loans that were charged off at least that long before the last
    payment month, so young charge-offs don't dilute later months. Payments before the
    charge-off count in month 0.
    """
    off = (ledger_entries(ledger).filter("principal_charged_off > 0").groupBy("loan_id")
           .agg(F.min("as_of").alias("off"), F.sum("principal_charged_off").alias("principal")))
    last = payments.agg(F.max(_month_number("paid_on")).alias("last"))
    loans = (off.join(loan_grades(raw), "loan_id", "left").crossJoin(F.broadcast(last))
             .withColumn("age", F.col("last") - _month_number("off")).filter("age >= 0"))
    paid = payments.dropDuplicates(["loan_id", "paid_on"]).join(loans.select("loan_id", "grade", "off"), "loan_id")
    month = F.greatest(_month_number("paid_on") - _month_number("off"), F.lit(0))
    recovered = paid.groupBy("grade", month.alias("month")).agg(F.sum("amount").alias("recovered"))
    aged = loans.groupBy("grade", "age").agg(F.count("*").alias("n"), F.sum("principal").alias("principal"))
    observed = aged.select("grade", F.explode(F.sequence(F.lit(0), "age")).alias("month"), "n", "principal", F.lit(0.0).alias("recovered"))
    curve = (observed.union(recovered.select("grade", "month", F.lit(0), F.lit(0.0), "recovered")).groupBy("grade", "month")
             .agg(F.sum("n").alias("n_loans"), F.sum("principal").alias("charged_off_principal"), F.round(F.sum("recovered"), 2).alias("recovered"))
             .withColumn("recovery_rate", F.col("recovered") / F.col("charged_off_principal")))
    upto = Window.partitionBy("grade").orderBy("month")
    return curve.select("grade", F.col("month").cast("int").alias("months_since_charge_off"), "n_loans", "charged_off_principal", "recovered",
                        "recovery_rate", F.sum("recovery_rate").over(upto).alias("cumulative_rate"))


def status_roll_rate_matrix(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Share of loans, and of principal, that moves from each status to the next, per month."""
    snapshots = newest_per_key(feed.select("loan_id", "as_of", "loan_status", "received_at"), ["loan_id", "as_of"],
                               [F.col("received_at").desc(), F.col("loan_status")])
    by_month = Window.partitionBy("loan_id").orderBy("as_of")
    moves = (snapshots.select("loan_id", "as_of", F.col("loan_status").alias("from_status"),
                              F.lead("loan_status").over(by_month).alias("to_status"), F.lead("as_of").over(by_month).alias("next"))
             .filter("next IS NOT NULL"))
    cells = (moves.join(ledger_entries(ledger).select("loan_id", "as_of", "principal_outstanding"), ["loan_id", "as_of"], "left")
             .groupBy("as_of", "from_status", "to_status")
             .agg(F.count(F.lit(1)).alias("n_transitions"), F.coalesce(F.sum("principal_outstanding"), F.lit(0.0)).alias("principal")))
    start = Window.partitionBy("as_of", "from_status")
    return cells.select("as_of", "from_status", "to_status", "n_transitions",
                        share(F.col("n_transitions"), F.sum("n_transitions").over(start)).alias("share"), "principal",
                        share(F.col("principal"), F.sum("principal").over(start)).alias("principal_share"))


def expected_loss(raw: DataFrame, feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Exposure of open loans per grade times the grade's past default rate and unrecovered share."""
    final = F.coalesce(F.col("loan_status").isin("Fully Paid", "Charged Off"), F.lit(False))
    owed = (ledger.filter("principal_outstanding IS NOT NULL").groupBy("loan_id")
            .agg(F.max_by("principal_outstanding", "as_of").alias("owed")))
    exposed = (current_status(feed).filter(~final).select("loan_id").join(owed, "loan_id", "left")
               .join(loan_grades(raw), "loan_id", "left").groupBy("grade")
               .agg(F.count(F.lit(1)).alias("n_loans"), F.coalesce(F.sum("owed"), F.lit(0.0)).alias("exposure")))
    past = clean_loans(raw).groupBy(F.col("grade").alias("past_grade")).agg(
        F.avg((F.col("status") == "default").cast("double")).alias("default_rate"))
    recovered = recovery_rate_by_grade(feed, ledger, raw).select(F.col("grade").alias("recovered_grade"), "recovery_rate")
    return (exposed.join(past, F.col("grade").eqNullSafe(F.col("past_grade")), "left")
            .join(recovered, F.col("grade").eqNullSafe(F.col("recovered_grade")), "left")
            .select("grade", "n_loans", "exposure", "default_rate", "recovery_rate",
                    (F.col("exposure") * F.col("default_rate") * (1 - F.col("recovery_rate"))).alias("expected_loss")))


_LEDGER = "(SELECT DISTINCT ON (loan_id, as_of) * FROM principal_ledger)"
_CURRENT = """(SELECT * FROM status_updates QUALIFY row_number() OVER (
    PARTITION BY loan_id ORDER BY as_of DESC, received_at DESC, loan_status, coalesce(recoveries, 0) DESC) = 1)"""
_FILE = """(SELECT CAST(regexp_extract(id, '^[0-9]+') AS BIGINT) AS loan_id, grade, loan_status,
    CASE WHEN regexp_matches(issue_d, '^[A-Z][a-z][a-z]')
         THEN try_strptime('01-' || left(issue_d, 3) || right(issue_d, 5), '%d-%b-%Y')::DATE END AS issued
    FROM loan_file WHERE regexp_matches(id, '^[0-9]'))"""

VINTAGE_CURVES_SQL = f"""
WITH l AS (SELECT loan_id, min(issued) AS issued, bool_or(coalesce(loan_status = 'Charged Off', false)) AS off FROM {_FILE} GROUP BY 1),
c AS (SELECT loan_id, min(as_of) AS d FROM (SELECT loan_id, as_of FROM status_updates WHERE loan_status = 'Charged Off'
      UNION ALL SELECT loan_id, as_of FROM principal_ledger WHERE principal_charged_off > 0) GROUP BY 1),
r AS (SELECT date_trunc('quarter', issued)::DATE AS q, date_diff('month', issued, d) AS m
      FROM l LEFT JOIN c USING (loan_id) WHERE issued IS NOT NULL AND (d IS NOT NULL OR NOT off)),
g AS (SELECT q, unnest(range(0, date_diff('month', q, (SELECT max(as_of) FROM status_updates)) - 1)) AS k FROM (SELECT DISTINCT q FROM r))
SELECT g.q AS issue_quarter, CAST(k AS INTEGER) AS months_since_issue, count(*) AS n_loans, count_if(coalesce(m <= k, false)) AS n_defaults,
       count_if(coalesce(m <= k, false)) / count(*) AS default_rate
FROM g JOIN r ON r.q = g.q GROUP BY g.q, k
"""

RECOVERY_RATE_BY_GRADE_SQL = f"""
SELECT grade, count(*) AS n_loans, coalesce(sum(recoveries), 0) AS recoveries, sum(p) AS charged_off_principal,
       coalesce(sum(recoveries), 0) / sum(p) AS recovery_rate
FROM {_CURRENT} JOIN (SELECT loan_id, sum(principal_charged_off) AS p FROM {_LEDGER} GROUP BY 1) USING (loan_id)
LEFT JOIN (SELECT loan_id, min(grade) AS grade FROM {_FILE} GROUP BY 1) USING (loan_id)
WHERE loan_status = 'Charged Off' AND p > 0 GROUP BY grade
"""

STATUS_ROLL_RATE_MATRIX_SQL = f"""
WITH s AS (SELECT * FROM status_updates QUALIFY row_number() OVER (PARTITION BY loan_id, as_of ORDER BY received_at DESC, loan_status) = 1),
t AS (SELECT loan_id, as_of, loan_status AS f, lead(loan_status) OVER w AS t, lead(as_of) OVER w AS n
      FROM s WINDOW w AS (PARTITION BY loan_id ORDER BY as_of)),
c AS (SELECT t.as_of, f, t, count(*) AS k, coalesce(sum(principal_outstanding), 0) AS p
      FROM t LEFT JOIN {_LEDGER} e ON e.loan_id = t.loan_id AND e.as_of = t.as_of WHERE n IS NOT NULL GROUP BY ALL)
SELECT as_of, f AS from_status, t AS to_status, k AS n_transitions, k / sum(k) OVER w AS share, p AS principal,
       p / nullif(sum(p) OVER w, 0) AS principal_share
FROM c WINDOW w AS (PARTITION BY as_of, f)
"""

EXPECTED_LOSS_SQL = f"""
WITH o AS (SELECT grade, count(*) AS n, coalesce(sum(p), 0) AS e FROM {_CURRENT}
           LEFT JOIN (SELECT loan_id, arg_max(principal_outstanding, as_of) AS p FROM principal_ledger
                      WHERE principal_outstanding IS NOT NULL GROUP BY 1) USING (loan_id)
           LEFT JOIN (SELECT loan_id, min(grade) AS grade FROM {_FILE} GROUP BY 1) USING (loan_id)
           WHERE loan_status IS NULL OR loan_status NOT IN ('Fully Paid', 'Charged Off') GROUP BY grade),
d AS (SELECT grade, avg(CAST(loan_status = 'Charged Off' AS INTEGER)) AS r FROM {_FILE}
      WHERE loan_status IN ('Fully Paid', 'Charged Off') GROUP BY grade),
v AS ({RECOVERY_RATE_BY_GRADE_SQL})
SELECT o.grade, n AS n_loans, e AS exposure, r AS default_rate, recovery_rate, e * r * (1 - recovery_rate) AS expected_loss
FROM o LEFT JOIN d ON d.grade IS NOT DISTINCT FROM o.grade LEFT JOIN v ON v.grade IS NOT DISTINCT FROM o.grade
"""

RECOVERY_TIME_CURVE_SQL = """
WITH off AS (SELECT loan_id, min(as_of) AS off, sum(principal_charged_off) AS principal
             FROM (SELECT DISTINCT loan_id, as_of, principal_charged_off FROM principal_ledger WHERE principal_charged_off > 0) GROUP BY 1),
g AS (SELECT CAST(regexp_extract(id, '^[0-9]+') AS BIGINT) AS loan_id, min(grade) AS grade
      FROM loan_file WHERE regexp_matches(id, '^[0-9]') GROUP BY 1),
l AS (SELECT off.*, grade, date_diff('month', off, (SELECT max(paid_on) FROM recovery_payments)) AS age FROM off LEFT JOIN g USING (loan_id)),
p AS (SELECT l.loan_id, greatest(0, date_diff('month', off, paid_on)) AS m, sum(amount) AS amount
      FROM (SELECT DISTINCT * FROM recovery_payments) JOIN l USING (loan_id) GROUP BY 1, 2),
c AS (SELECT grade, m, count(*) AS n_loans, sum(principal) AS principal, round(coalesce(sum(p.amount), 0), 2) AS recovered
      FROM (SELECT l.*, unnest(range(0, age + 1)) AS m FROM l) LEFT JOIN p USING (loan_id, m) GROUP BY 1, 2)
SELECT grade, CAST(m AS INTEGER) AS months_since_charge_off, n_loans, principal AS charged_off_principal, recovered,
       recovered / principal AS recovery_rate, sum(recovered / principal) OVER (PARTITION BY grade ORDER BY m) AS cumulative_rate
FROM c
"""
