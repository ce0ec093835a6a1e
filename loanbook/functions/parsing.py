"""Lenient text-to-value expressions for raw loan fields.

Raw fields are read as text. Numbers are taken by *numeric prefix*: leading
spaces are skipped and the longest leading number is used, so ``12abc`` is
12, ``12000.0`` is 12000 and a blank field or plain text is 0. Every helper
is a built-in column expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PREFIX = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))"
_INTEGER_PREFIX = r"^\s*([+-]?[0-9]+)"

# Three-letter English month abbreviations and their month numbers.
MONTHS = {
    "Jan": 1, "Feb": 2, "Mar": 3, "Apr": 4, "May": 5, "Jun": 6,
    "Jul": 7, "Aug": 8, "Sep": 9, "Oct": 10, "Nov": 11, "Dec": 12,
}


def _text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(""))


def decimal_prefix(c: Column | str) -> Column:
    """Numeric prefix as a double; 0.0 when there is none."""
    digits = F.regexp_extract(_text(c), _DECIMAL_PREFIX, 1)
    return F.coalesce(digits.try_cast("double"), F.lit(0.0))


def integer_prefix(c: Column | str, type_name: str = "bigint") -> Column:
    """Integer prefix (the digits before any decimal point); 0 when there is none."""
    digits = F.regexp_extract(_text(c), _INTEGER_PREFIX, 1)
    return F.coalesce(digits.try_cast(type_name), F.lit(0).cast(type_name))


def starts_with_digit(c: Column | str) -> Column:
    """True when the text starts with a digit; footers, headers and blank ids fail."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.rlike("^[0-9]"), F.lit(False))


def income_or_null(c: Column | str) -> Column:
    """Annual income by numeric prefix, with zero (and so blank) as NULL; negatives stay."""
    value = decimal_prefix(c)
    return F.when(value != 0.0, value)


def parse_emp_length(c: Column | str) -> Column:
    """``10+ years`` -> 10, ``< 1 year`` -> 0, blank or ``n/a`` -> NULL,
    otherwise the integer prefix of the first two characters."""
    text = _text(c)
    return (F.when(text == "10+ years", F.lit(10))
            .when(text == "< 1 year", F.lit(0))
            .when(text.isin("", "n/a"), F.lit(None).cast("int"))
            .otherwise(integer_prefix(F.substring(text, 1, 2), "int")))


def fico_midpoint(low: Column | str, high: Column | str) -> Column:
    return (decimal_prefix(low) + decimal_prefix(high)) / 2.0


def parse_percent(c: Column | str) -> Column:
    """``' 13.56%'`` -> 13.56; a percent, not a fraction."""
    return decimal_prefix(F.replace(F.trim(_text(c)), F.lit("%"), F.lit("")))


def parse_term(c: Column | str) -> Column:
    """``' 36 months'`` -> 36."""
    return integer_prefix(F.trim(F.replace(_text(c), F.lit("months"), F.lit(""))), "int")


def parse_issue_month(c: Column | str) -> Column:
    """First day of the month named by the first three characters (exact case)
    in the year given by the last four; NULL when either is not recognised."""
    text = _text(c)
    month_map = F.create_map(*[x for k, v in MONTHS.items() for x in (F.lit(k), F.lit(v))])
    month = F.element_at(month_map, F.substring(text, 1, 3))
    year = F.when(F.length(text) >= 4, F.substring(text, -4, 4)).try_cast("int")
    valid = month.isNotNull() & year.between(1, 9999)
    return F.when(valid, F.make_date(year, month, F.lit(1)))


def map_status(c: Column | str) -> Column:
    """``Fully Paid`` -> paid, anything else -> default (applied to completed rows only)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == "Fully Paid", F.lit("paid")).otherwise(F.lit("default"))
