"""A dataset of tweets fit for sharing: accounts and mentions under pseudonyms, rare places withheld."""

import hashlib
import hmac
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A place is only told if at least so many accounts declare it.
LEAST_ACCOUNTS = 10
MENTION = re.compile(r"(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)")


def pseudonym(handle: str, key: bytes) -> str:
    """32 hexadecimal digits that only the key ties to the handle, whose case does not matter."""
    return hmac.new(key, handle.lower().encode(), hashlib.sha256).hexdigest()[:32]


def _mapped(column: str, change) -> Column:
    """``change`` applied to each text that is not null. As Python code, it keeps the key out of query plans and their logs."""

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(change, na_action="ignore")

    return run(F.col(column))


def released_tweets(tweets: DataFrame, key: bytes, least_accounts: int = LEAST_ACCOUNTS) -> DataFrame:
    """``author, text, lang, date_only, hashtags, retweet_count, is_retweet, place`` of every tweet.

    The same key gives the same pseudonyms in every run, so releases can be joined; another key gives
    others. ``place`` is the declared location, null if fewer than ``least_accounts`` accounts share it.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    by_place = tweets.where("user_location IS NOT NULL").groupBy("user_location")
    shared = by_place.agg(F.count_distinct(F.lower("user_handle")).alias("n")).where(F.col("n") >= least_accounts)
    rows = tweets.join(shared.select(F.col("user_location").alias("place")), F.col("user_location") == F.col("place"), "left")
    return rows.select(
        _mapped("user_handle", lambda handle: pseudonym(handle, key)).alias("author"),
        _mapped("text", lambda text: MENTION.sub(lambda m: "@" + pseudonym(m[1], key), text)).alias("text"),
        "lang", "date_only", "hashtags", "retweet_count", F.col("is_retweet_id").isNotNull().alias("is_retweet"), "place",
    )
