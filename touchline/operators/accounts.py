"""Account behaviour: automated-account flags and retweet cascades."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.text import client_name
from touchline.functions.time import utc_day, utc_hour


def retweet_cascades(curated: DataFrame) -> DataFrame:
    """Per retweeted original: retweets, distinct retweeters, whether it was captured.

    Each curated row is keyed twice, as a retweet of its original and as a possible
    original itself, and one aggregation over those keys gives both the cascade and
    the presence flag, so the tweets are read once and meet in a single shuffle.
    """
    roles = F.array(
        F.struct(F.col("is_retweet_id").alias("key"), F.lit(True).alias("is_retweet")),
        F.struct(F.col("tweet_id").alias("key"), F.lit(False).alias("is_retweet")),
    )
    keyed = curated.select("user_handle", "timestamp", F.inline(roles)).where(
        F.col("key").isNotNull()
    )
    retweet = F.col("is_retweet")
    cascades = keyed.groupBy(F.col("key").alias("original_id")).agg(
        F.count(F.when(retweet, F.lit(1))).alias("retweets"),
        F.count_distinct(F.when(retweet, F.col("user_handle"))).alias("retweeters"),
        F.max(~retweet).alias("original_present"),
        F.min(F.when(retweet, F.col("timestamp"))).alias("first_retweet_at"),
    )
    return cascades.where(F.col("retweets") > 0).select(
        "original_id", "retweets", "retweeters", "original_present", "first_retweet_at"
    )


def retweet_propagation(curated: DataFrame) -> DataFrame:
    """How each original spreads through retweets over time.

    One aggregation keys every retweet by (original, UTC hour) and every original
    tweet by (its id, no hour), so a viral original shrinks to at most one row per
    hour plus one for its author, and the tweets are read once. A running sum over
    each original's rows then gives the spread: first and last retweet hour, the
    busiest hour, and the hours it took to reach half and 90% of the captured
    retweets. Retweets without a readable time count in ``retweets`` alone.
    """
    is_retweet = F.col("is_retweet_id").isNotNull()
    keyed = curated.select(
        F.when(is_retweet, F.col("is_retweet_id")).otherwise(F.col("tweet_id")).alias("original_id"),
        F.when(is_retweet, utc_hour(F.col("timestamp"))).alias("hour"),
        F.when(is_retweet, F.lit(1)).otherwise(F.lit(0)).alias("n"),
        F.when(~is_retweet, F.col("user_handle")).alias("author"),
        F.when(~is_retweet, F.col("timestamp")).alias("posted"),
    ).where(F.col("original_id").isNotNull())
    hourly = keyed.groupBy("original_id", "hour").agg(
        F.sum("n").alias("n"), F.min("author").alias("author"), F.min("posted").alias("posted")
    )
    per_original = Window.partitionBy("original_id")
    dated = F.when(F.col("hour").isNotNull(), F.col("n"))
    running = hourly.withColumn("cum", F.sum(dated).over(per_original.orderBy("hour"))).withColumn(
        "total", F.sum(dated).over(per_original)
    )
    active = dated > 0

    def first_hour_reaching(share):
        return F.min(F.when(active & (F.col("cum") >= F.col("total") * F.lit(share)), F.col("hour")))

    spread = running.groupBy("original_id").agg(
        F.sum("n").alias("retweets"),
        F.min(F.when(active, F.col("hour"))).alias("first_hour"),
        F.max(F.when(active, F.col("hour"))).alias("last_hour"),
        F.count(F.when(active, F.lit(1))).alias("active_hours"),
        F.max(F.when(active, F.struct("n", (-F.unix_seconds("hour")).alias("neg"), "hour"))).alias("_peak"),
        first_hour_reaching(0.5).alias("_half"),
        first_hour_reaching(0.9).alias("_p90"),
        F.min("author").alias("original_author"),
        F.min("posted").alias("posted_at"),
    )

    def hours_since_first(c):
        return ((F.unix_seconds(c) - F.unix_seconds("first_hour")) / 3600).cast("int")

    return spread.where(F.col("retweets") > 0).select(
        "original_id",
        "original_author",
        "posted_at",
        F.col("retweets").cast("long").alias("retweets"),
        "first_hour",
        "last_hour",
        "active_hours",
        F.col("_peak.hour").alias("peak_hour"),
        F.col("_peak.n").cast("long").alias("peak_hour_retweets"),
        hours_since_first(F.col("_half")).alias("hours_to_half"),
        hours_since_first(F.col("_p90")).alias("hours_to_90pct"),
    )


# Words in client names that mark automated relays: whole, or as in "AutoRelay".
AUTOMATION_CLIENT_PATTERN = (
    r"(?<![A-Za-z])(?i:bot|relay|auto|feed|api)(?![a-z])|(?<=[a-z])(?:Bot|Relay|Auto|Feed|Api|API)(?![a-z])"
)


def bot_accounts(
    curated: DataFrame,
    min_tweets: int = 20,
    retweet_share: float = 0.8,
    hourly_peak: int = 10,
    daily_rate: float = 50.0,
) -> DataFrame:
    """Per-author behaviour features and an automated-account flag with its reasons.

    Signals: posting through an automation client; a high share of retweets with a
    high volume; bursts of ``hourly_peak`` or more tweets in one UTC hour; more than
    ``daily_rate`` tweets per active day. An account is flagged when it posts through
    an automation client, or when it mostly retweets and is also bursty or
    hyperactive; heavy posting alone (a busy media account) is not enough.

    The tweets are read once: they are reduced to one row per (author, hour) with
    partial aggregation, and those rows to one per author, so a hyperactive account
    costs no more than any other key.
    """
    client = client_name(F.col("source"))
    hourly = (
        curated.where(F.col("user_handle").isNotNull())
        .groupBy("user_handle", utc_hour(F.col("timestamp")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("is_retweet_id").isNotNull(), F.lit(1))).alias("rt"),
            F.collect_set(client).alias("clients"),
            F.max(client.rlike(AUTOMATION_CLIENT_PATTERN).cast("int")).alias("auto"),
        )
    )
    features = hourly.groupBy("user_handle").agg(
        F.sum("n").alias("tweets"),
        F.sum("rt").alias("retweets"),
        F.count_distinct(utc_day(F.col("hour"))).alias("active_days"),
        F.size(F.array_distinct(F.flatten(F.collect_list("clients")))).alias("clients"),
        F.max("n").alias("max_tweets_per_hour"),
        F.max("auto").alias("_auto"),
    )
    scored = features.withColumn("retweet_share", F.col("retweets") / F.col("tweets"))
    per_day = F.try_divide(F.col("tweets").cast("double"), F.col("active_days").cast("double"))
    signals = {
        "automation_client": F.col("_auto") == 1,
        "retweet_heavy": (F.col("tweets") >= min_tweets) & (F.col("retweet_share") >= retweet_share),
        "bursty": F.col("max_tweets_per_hour") >= hourly_peak,
        "hyperactive": (F.col("tweets") >= min_tweets) & F.coalesce(per_day > daily_rate, F.lit(False)),
    }
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in signals.items()]),
        lambda r: r.isNotNull(),
    )
    return scored.select(
        "user_handle",
        F.col("tweets").cast("long").alias("tweets"),
        F.col("retweets").cast("long").alias("retweets"),
        F.round("retweet_share", 4).alias("retweet_share"),
        "active_days",
        "clients",
        "max_tweets_per_hour",
        reasons.alias("reasons"),
        (
            F.array_contains(reasons, "automation_client")
            | (
                F.array_contains(reasons, "retweet_heavy")
                & (F.array_contains(reasons, "bursty") | F.array_contains(reasons, "hyperactive"))
            )
        ).alias("is_bot"),
    )
