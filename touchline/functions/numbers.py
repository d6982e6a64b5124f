"""Strict integer parsing and the match clock."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+$"
_CLOCK = r"^([0-9]+)(?:\+([0-9]+))?$"


def is_integer_text(value: Column) -> Column:
    """True for an optionally signed decimal integer string."""
    return value.rlike(_INTEGER)


def parse_int(value: Column) -> Column:
    """The integer written in a decimal string; null when null, empty or unparsable."""
    return F.when(is_integer_text(value), value.try_cast("int"))


def clock_is_valid(time: Column) -> Column:
    """True when a goal time reads 'm' or 'm+s'."""
    return F.coalesce(time.rlike(_CLOCK), F.lit(False))


def clock_minute(time: Column) -> Column:
    """The minute before any '+' ('90+3' gives 90), null when the time is malformed."""
    return F.when(clock_is_valid(time), F.regexp_extract(time, _CLOCK, 1).try_cast("int"))


def clock_stoppage(time: Column) -> Column:
    """The stoppage minutes after '+', 0 when there are none, null when malformed."""
    extra = F.regexp_extract(time, _CLOCK, 2)
    return F.when(
        clock_is_valid(time), F.when(extra == "", F.lit(0)).otherwise(extra.try_cast("int"))
    )
