"""Tweet time parsing and UTC calendar buckets, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The capture format is 'EEE MMM dd HH:mm:ss Z yyyy', for example
# 'Sun Jun 14 15:00:00 +0000 2026'. The weekday is ignored, whatever the first word is.
_WEEKDAY_PREFIX = r"^\S+ (.+)$"
_REST_PATTERN = "MMM dd HH:mm:ss Z yyyy"

_SECONDS_PER_DAY = 86400
_SECONDS_PER_HOUR = 3600


def parse_tweet_time(created_at: Column) -> Column:
    """The instant a tweet was created, or null when the string does not parse.

    The offset in the string fixes the instant, so the result does not depend on the
    session time zone. Failures give null instead of an ANSI error.
    """
    rest = F.regexp_extract(created_at, _WEEKDAY_PREFIX, 1)
    return F.try_to_timestamp(F.nullif(rest, F.lit("")), F.lit(_REST_PATTERN))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant as 'yyyy-MM-dd', null for a null instant."""
    days = F.floor(F.unix_seconds(ts) / F.lit(_SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def utc_hour(ts: Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    hours = F.floor(F.unix_seconds(ts) / F.lit(_SECONDS_PER_HOUR))
    return F.timestamp_seconds(hours * F.lit(_SECONDS_PER_HOUR))
