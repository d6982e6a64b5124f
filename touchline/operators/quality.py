"""Data-quality reports over capture lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.curate import curate_tweets


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Tweets delivered more than once and how their versions differ.

    Per non-null tweet_id with more than one curated row: the deliveries, the
    distinct raw lines among them (exact text) and the distinct non-null retweet
    counts. Redeliveries of one id are few, so the aggregation is not skewed. Lines are
    compared by their SHA-256, so the shuffle moves no raw text.
    """
    rows = curate_tweets(lines, carry=["line"]).where(F.col("tweet_id").isNotNull()).select(
        "tweet_id", "retweet_count", F.unhex(F.sha2("line", 256)).alias("line_digest")
    )
    return (
        rows.groupBy("tweet_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("line_digest").alias("distinct_lines"),
            F.count_distinct("retweet_count").alias("retweet_counts"),
        )
        .where(F.col("deliveries") > 1)
    )
