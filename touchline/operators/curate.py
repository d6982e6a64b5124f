"""From capture lines to curated tweets, and the lines that give none.

Parsing uses an explicit schema, so a file with no retweets or no hashtags parses the
same as any other, and a malformed line becomes nulls instead of failing the job. The
schema holds only the fields the curated table needs, and each line is parsed once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from touchline.functions.time import parse_tweet_time, utc_day
from touchline.schemas import (
    CURATED_COLUMNS,
    DELETION_NOTICE,
    INGEST_LANGUAGES,
    RAW_TWEET,
    RETWEETED_AUTHOR,
    TWEET_LANGUAGE,
)
from touchline.sources.capture import eligible_file

PROVENANCE_COLUMNS = ["file_name", "line_no", "arrived_at"]


def _parsed(lines: DataFrame, schema: StructType = RAW_TWEET) -> DataFrame:
    """Eligible lines with the parsed tweet in ``_tweet``, null for anything but one object.

    A line is parsed as the only element of an array, so text after the object, a second
    object and single-quoted strings all make it malformed.

    The parse sits in a one-row generator so that it runs once per line: a filter on
    the parsed fields cannot be pushed below it, where it would parse the line again
    for every field it tests.
    """
    array = F.concat(F.lit("["), F.col("line"), F.lit("]"))
    parsed = F.struct(F.from_json(array, ArrayType(schema), {"allowSingleQuotes": "false"}).alias("_all"))
    rows = lines.where(eligible_file(F.col("file_name"))).select("*", F.inline(F.array(parsed)))
    return rows.withColumn("_tweet", F.when(F.size("_all") == 1, F.col("_all")[0])).drop("_all")


def _is_curated(langs) -> F.Column:
    keep = F.col("_tweet.text").isNotNull() & F.col("_tweet.lang").isin(*langs)
    return F.coalesce(keep, F.lit(False))


def _flatten():
    t = "_tweet."
    ts = parse_tweet_time(F.col(t + "created_at"))
    return [
        F.col(t + "id_str").alias("tweet_id"),
        F.col(t + "created_at").alias("created_at"),
        F.col(t + "user.screen_name").alias("user_handle"),
        F.col(t + "user.followers_count").alias("followers"),
        F.col(t + "user.location").alias("user_location"),
        F.col(t + "text").alias("text"),
        F.col(t + "lang").alias("lang"),
        F.col(t + "source").alias("source"),
        F.col(t + "entities.hashtags.text").alias("hashtags"),
        F.col(t + "retweet_count").alias("retweet_count"),
        F.col(t + "favorite_count").alias("favorite_count"),
        F.col(t + "retweeted_status.id_str").alias("is_retweet_id"),
        F.col(t + "timestamp_ms").alias("timestamp_ms"),
        ts.alias("timestamp"),
        utc_day(ts).alias("date_only"),
    ]


def curate_tweets(
    lines: DataFrame, langs=INGEST_LANGUAGES, with_provenance: bool = False, carry=()
) -> DataFrame:
    """Curated tweets: one row per eligible line that is a tweet with text in ``langs``.

    Only files named '*.json' and not hidden are read. Repeated lines give repeated
    rows; nothing is deduplicated. ``timestamp`` is the UTC instant of ``created_at``
    (null if it does not parse) and ``date_only`` its UTC day. With
    ``with_provenance`` the line's ``file_name, line_no, arrived_at`` are kept too,
    and ``carry`` names further columns of ``lines`` to keep (such as ``line``).
    """
    names = (PROVENANCE_COLUMNS if with_provenance else []) + list(carry)
    extra = [F.col(c) for c in names]
    return _parsed(lines).where(_is_curated(langs)).select(*_flatten(), *extra)


def retweeted_authors(lines: DataFrame, langs=INGEST_LANGUAGES) -> DataFrame:
    """``user_handle, retweeted_handle`` of every curated tweet; the second is null unless it is a retweet."""
    return _parsed(lines, RETWEETED_AUTHOR).where(_is_curated(langs)).select(
        F.col("_tweet.user.screen_name").alias("user_handle"),
        F.col("_tweet.retweeted_status.user.screen_name").alias("retweeted_handle"),
    )


def tweet_languages(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, tweet_id, text, lang, is_retweet`` of every tweet with text, in any language or none."""
    return _parsed(lines, TWEET_LANGUAGE).where(F.col("_tweet.text").isNotNull()).select(
        "file_name", "line_no", F.col("_tweet.id_str").alias("tweet_id"), F.col("_tweet.text").alias("text"),
        F.col("_tweet.lang").alias("lang"), F.col("_tweet.retweeted_status").isNotNull().alias("is_retweet"),
    )


def deletion_times(lines: DataFrame) -> DataFrame:
    """Each ``tweet_id`` that lines of eligible files give notice of, with ``deleted_at``, the first notice's arrival."""
    notices = _parsed(lines, DELETION_NOTICE).select(F.col("_tweet.delete.status.id_str").alias("tweet_id"), "arrived_at")
    return notices.where("tweet_id IS NOT NULL").groupBy("tweet_id").agg(F.min("arrived_at").alias("deleted_at"))


def deletion_notices(lines: DataFrame) -> DataFrame:
    """The distinct ``tweet_id`` of all deletion notices among the lines of eligible files."""
    return deletion_times(lines).select("tweet_id")


def reject_lines(lines: DataFrame, langs=INGEST_LANGUAGES) -> DataFrame:
    """Eligible lines that give no curated tweet, with the first reason that applies.

    Reasons, in order: 'malformed' (empty, blank or not a JSON object), 'notice' (a
    top-level delete or limit field), 'no_text', 'language'. Together with
    ``curate_tweets`` this accounts for every line of an eligible file.
    """
    keys = F.json_object_keys("line")
    reason = (
        F.when(F.col("_tweet").isNull() | keys.isNull(), F.lit("malformed"))
        .when(
            F.array_contains(keys, "delete") | F.array_contains(keys, "limit"),
            F.lit("notice"),
        )
        .when(F.col("_tweet.text").isNull(), F.lit("no_text"))
        .otherwise(F.lit("language"))
    )
    return (
        _parsed(lines)
        .where(~_is_curated(langs))
        .select("file_name", "line_no", reason.alias("reason"))
    )


def curated_columns(df: DataFrame) -> DataFrame:
    """Project a curated table to its 15 columns, in order."""
    return df.select(*CURATED_COLUMNS)
