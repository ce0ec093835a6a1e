"""Rate and rounding expressions shared by the risk questions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_default(status: Column | str = "status") -> Column:
    col = F.col(status) if isinstance(status, str) else status
    return col == F.lit("default")


def n_defaults(status: Column | str = "status") -> Column:
    """Count of rows whose status is exactly ``default``."""
    return F.count_if(F.coalesce(is_default(status), F.lit(False)))


def pct(numerator: Column, denominator: Column, decimals: int | None = 1) -> Column:
    """100 * numerator / denominator in doubles, NULL on a zero denominator,
    rounded half away from zero when ``decimals`` is given."""
    value = F.try_divide(F.lit(100.0) * numerator.cast("double"), denominator.cast("double"))
    return F.round(value, decimals) if decimals is not None else value


def share(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator in doubles, NULL on a zero denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
