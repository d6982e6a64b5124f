"""Honouring deletions: deleted tweets, and retweets that carry their text, leave the tweet store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.curate import deletion_notices
from touchline.plans.etl import load_tweet_store
from touchline.schemas import CURATED_COLUMNS, CURATED_TWEET
from touchline.sources.staging import stage
from touchline.sources.store import STORE_PARTITION, read_store, store_exists


def without_deleted(tweets: DataFrame, deleted: DataFrame) -> DataFrame:
    """``tweets`` but those that, or whose original, ``deleted`` (``tweet_id``) names.

    New deliveries pass through this too, as a tweet may arrive after its notice. Most tweets have
    no original; they get a key of their own, so that they do not all meet in one task.
    """
    gone = deleted.select(F.col("tweet_id").alias("_gone"))
    spread = F.coalesce("is_retweet_id", F.concat(F.lit("none "), F.xxhash64("tweet_id", "text").cast("string")))
    is_gone = (F.col("_original") == F.col("_gone")) & F.col("is_retweet_id").isNotNull()
    kept = tweets.join(gone, F.col("tweet_id") == F.col("_gone"), "left_anti")
    return kept.withColumn("_original", spread).join(gone, is_gone, "left_anti").drop("_original")


def purge_store(spark: SparkSession, store: str, deleted: DataFrame) -> None:
    """Take deleted tweets out of the store's files.

    Only the languages that hold some are rewritten. Their remaining rows are staged in full before
    they replace the old ones, so if that last step fails they are still there to be written again.
    A store without deleted tweets is left alone, so running this again changes nothing.
    """
    if not store_exists(spark, store):
        return
    tweets = spark.read.schema(CURATED_TWEET).parquet(store)
    ids = F.explode(F.array("tweet_id", "is_retweet_id")).alias("tweet_id")
    named = tweets.select(STORE_PARTITION, ids).where("tweet_id IS NOT NULL").join(deleted, "tweet_id", "left_semi")
    touched = [row[0] for row in named.select(STORE_PARTITION).distinct().collect()]  # a few languages
    if not touched:
        return
    affected = tweets.where(F.col(STORE_PARTITION).isin(touched))
    kept = stage(without_deleted(affected, deleted).select(*CURATED_COLUMNS))
    emptied = set(touched) - {row[0] for row in kept.select(STORE_PARTITION).distinct().collect()}
    # A partition is replaced by the rows written to it; one that loses all its tweets keeps an empty file.
    kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(STORE_PARTITION).parquet(store)
    for lang in emptied:
        nothing = kept.where("false").drop(STORE_PARTITION)
        nothing.write.mode("overwrite").parquet(f"{store}/{STORE_PARTITION}={lang}")


def load_and_purge(spark: SparkSession, lines: DataFrame, store: str) -> DataFrame:
    """Load the curated tweets of ``lines``, purge those that its notices name, and read the store back."""
    load_tweet_store(spark, lines, store)
    purge_store(spark, store, stage(deletion_notices(lines)))
    return read_store(spark, store)
