"""How published daily figures change once late tweets and deletions come in."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PUBLICATION_DELAY_HOURS = 24


def figures_revised(tweets: DataFrame, notices: DataFrame, delay_hours: int = PUBLICATION_DELAY_HOURS) -> DataFrame:
    """``date_only, published, added, removed, current``: each day's tweet count, as published and now.

    A day's figure is published ``delay_hours`` after the day ends in UTC. ``tweets`` are curated
    ones with ``arrived_at``; ``notices`` has the ``tweet_id`` of each deleted tweet and
    ``deleted_at``, when its first notice came. A notice also deletes the retweets of its tweet.
    ``current`` is ``published`` with the tweets ``added`` late, without those ``removed``.
    """
    rows = tweets.where("date_only IS NOT NULL").select("date_only", "arrived_at", "tweet_id", "is_retweet_id")
    # Tweets without an original get keys of their own, or they would all meet in one task.
    original = F.coalesce("is_retweet_id", F.concat(F.lit("none "), F.xxhash64("tweet_id", "arrived_at").cast("string")))
    for key, name in ((F.col("tweet_id"), "_own"), (original, "_original")):
        rows = rows.withColumn("_key", key).join(notices.select(F.col("tweet_id").alias("_key"), F.col("deleted_at").alias(name)), "_key", "left")
    deleted = F.least("_own", F.when(F.col("is_retweet_id").isNotNull(), F.col("_original")))
    ends = (F.unix_date(F.to_date("date_only")) + 1).cast("long") * 86_400
    published_at = F.timestamp_seconds(ends + int(delay_hours * 3600))
    rows = rows.select("date_only", deleted.alias("deleted"), F.col("arrived_at").alias("arrived"), published_at.alias("at"))
    return rows.groupBy("date_only").agg(
        F.count_if(F.expr("arrived <= at AND coalesce(deleted > at, true)")).alias("published"),
        F.count_if(F.expr("arrived > at AND deleted IS NULL")).alias("added"),
        F.count_if(F.expr("arrived <= at AND deleted > at")).alias("removed"),
        F.count_if(F.expr("deleted IS NULL")).alias("current"),
    )
