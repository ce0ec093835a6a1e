"""Exact global ranks, running sums and order statistics without a single-partition window.

A window ordered over a whole table (or over one of a handful of groups, such as
a model or a class label) runs in one task. ``running_totals`` has Spark cut the
rows into key ranges instead, totals every range, and adds the totals of the
earlier ranges to a window that runs inside each range. How many ranges there
are follows from the session's shuffle partitions and the size of the data.

Ties in the order keys are broken by the later keys (for example a ratio, then
``loan_id``), so a value held by a large share of the rows still spreads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.sources.store import intermediate

_ACCURACY = 10_000
_FEW = 10_000


def running_totals(df: DataFrame, order: Sequence[Column | str], partition: Sequence[str] = (),
                   sums: dict[str, Column | str] | None = None, rank_col: str | None = "rank") -> DataFrame:
    """Adds a 0-based ``rank_col`` and an inclusive running sum per entry of
    ``sums``, in ascending ``order`` within each ``partition`` group.

    Order keys must be non-NULL; negate a numeric key for descending order. The
    ranges are written once, as a second look at them must find the same cuts.
    """
    sums, partition = sums or {}, list(partition)
    keys = [f"_order{i}" for i in range(len(order))]
    keyed = df.select("*", *[(F.col(o) if isinstance(o, str) else o).alias(k) for o, k in zip(order, keys)],
                      *[(F.col(e) if isinstance(e, str) else e).alias(f"_v_{name}") for name, e in sums.items()])
    ranged = intermediate(keyed.repartitionByRange(*partition, *keys).withColumn("_range", F.spark_partition_id()), "ranges")

    totals = ranged.groupBy(*partition, "_range").agg(
        F.count(F.lit(1)).alias("_n_in"), *[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums])
    before = Window.partitionBy(*partition).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*partition, "_range", F.coalesce(F.sum("_n_in").over(before), F.lit(0)).alias("_off_rank"),
                            *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_off_{n}") for n in sums])
    # No more rows than there are ranges and groups together, so they are broadcast.
    out = ranged.join(F.broadcast(offsets), [*partition, "_range"])
    inside = Window.partitionBy(*partition, "_range").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if rank_col:
        out = out.withColumn(rank_col, F.row_number().over(inside) - 1 + F.col("_off_rank"))
    for n in sums:
        out = out.withColumn(n, F.sum(f"_v_{n}").over(inside) + F.col(f"_off_{n}"))
    return out.drop(*keys, "_range", "_off_rank", *[f"_v_{n}" for n in sums], *[f"_off_{n}" for n in sums])


def values_at_ranks(df: DataFrame, column: str, ranks: Sequence[int], rows: int) -> dict[int, float]:
    """The value at each 0-based rank of ``column``, which has ``rows`` non-NULL values.

    An approximate quantile on either side brackets each rank. Rows below the
    bracket are only counted, and of those inside it only distinct values are ordered.
    """
    around = [min(1.0, max(0.0, r / max(1, rows - 1) + side * 2 / _ACCURACY)) for r in ranks for side in (-1, 1)]
    edges = df.agg(F.percentile_approx(column, around, _ACCURACY)).first()[0]
    # The sketch holds doubles, which are off by a little for whole numbers beyond 53 bits.
    off = [abs(e) >> 50 if isinstance(e, int) else 0 for e in edges]
    brackets = list(zip(ranks, (e - o for e, o in zip(edges[::2], off[::2])), (e + o for e, o in zip(edges[1::2], off[1::2]))))
    below = df.agg(*[F.count_if(F.col(column) < low) for _, low, _ in brackets]).first()
    wanted = F.array(*[F.when(F.col(column).between(low, high), F.struct(F.lit(r).alias("at"), F.lit(n).alias("below")))
                       for (r, low, high), n in zip(brackets, below)])
    counts = (df.select(F.col(column).alias("value"), F.inline(F.filter(wanted, lambda w: w.isNotNull())))
              .groupBy("at", "below", "value").agg(F.count(F.lit(1)).alias("n")))
    upto = running_totals(counts, ["value"], partition=["at"], sums={"upto": "n"}, rank_col=None)
    place = F.col("at") - F.col("below")
    return {r["at"]: r["value"] for r in upto.where((place < F.col("upto")) & (place >= F.col("upto") - F.col("n"))).collect()}


def keys_at_ranks(df: DataFrame, first: str, second: str, ranks: Sequence[int], rows: int) -> dict[int, tuple]:
    """The (``first``, ``second``) of the row at each 0-based rank, in the order of both.

    The rank is looked up in ``first`` alone, then in ``second`` among the rows that
    share that value. Few such rows are looked through at once.
    """
    if not ranks:
        return {}
    values = values_at_ranks(df, first, ranks, rows)
    shared = sorted(set(values.values()))
    counts = df.agg(*[F.count_if(F.col(first) < v) for v in shared], *[F.count_if(F.col(first) == v) for v in shared]).first()
    below, size = dict(zip(shared, counts)), dict(zip(shared, counts[len(shared):]))
    found: dict[int, tuple] = {}
    few = [v for v in shared if size[v] <= _FEW]
    if few:
        ties: dict[float, list] = {}
        for value, key in df.where(F.col(first).isin(few)).select(first, second).collect():
            ties.setdefault(value, []).append(key)
        found = {r: (v, sorted(ties[v])[r - below[v]]) for r, v in values.items() if v in ties}
    for value in set(shared) - set(few):
        inside = {r - below[value]: r for r, v in values.items() if v == value}
        keys = values_at_ranks(df.where(F.col(first) == value), second, list(inside), size[value])
        found |= {inside[r]: (value, key) for r, key in keys.items()}
    return found
