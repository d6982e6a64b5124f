"""Shares and display labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column, whole: Column) -> Column:
    """part / whole * 100, unrounded; null when whole is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def count_label(value: Column) -> Column:
    """An integer with ',' between thousands, e.g. '1,234'; '0' for null."""
    return F.format_number(F.coalesce(value.cast("long"), F.lit(0)), 0)


def percent_label(pct: Column) -> Column:
    """A share with one decimal and a '%' sign, e.g. '12.3%'.

    Rounding follows the exact binary value with halves to even, so 6.25 gives '6.2'.
    """
    digits = F.regexp_replace(F.format_number(pct, 1), ",", "")
    return F.concat(digits, F.lit("%"))
