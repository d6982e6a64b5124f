"""The dashboard's serving table: every panel for every choice of languages and retweets.

The choices overlap, so the store is not read once for each. A tweet belongs to a *slice*: its
language, and whether it is a retweet. One pass per panel counts by slice; a choice then adds up
its slices. Distinct users and locations do not add up across slices, so each one keeps the set of
slices it was seen in, and counts for a choice if it was seen in one of the choice's.
"""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.labels import percent
from touchline.functions.text import client_name
from touchline.operators import tweet_metrics as tm
from touchline.operators.topk import top_k_per_group
from touchline.plans.etl import load_tweet_store
from touchline.schemas import INGEST_LANGUAGES
from touchline.sources.staging import stage

CHOICE = ["choice", "include_retweets"]
COLUMNS = [*CHOICE, "panel", "position", "item", "value", "pct"]


def dashboard_choices(spark: SparkSession, langs=INGEST_LANGUAGES) -> DataFrame:
    """``choice, include_retweets, slice``: the slices of every non-empty set of languages, with and without retweets."""
    codes = sorted(langs)
    rows = [
        (",".join(chosen), retweets, slice_)
        for size in range(1, len(codes) + 1)
        for chosen in combinations(codes, size)
        for retweets in (False, True)
        for code in chosen
        for slice_ in ((code, f"{code}+") if retweets else (code,))
    ]
    return spark.createDataFrame(rows, "choice string, include_retweets boolean, slice string")


def serving_table(store: DataFrame, langs=INGEST_LANGUAGES) -> DataFrame:
    """``choice, include_retweets, panel, position, item, value, pct`` for every choice and panel row."""
    choices = F.broadcast(stage(dashboard_choices(store.sparkSession, langs)))
    slices = F.concat("lang", F.when(F.col("is_retweet_id").isNull(), F.lit("")).otherwise(F.lit("+"))).alias("slice")
    tweets = store.where(F.col("lang").isin(*langs)).select("*", slices)

    def by_choice(rows: DataFrame, value: str = "n") -> DataFrame:
        """Counts by slice and ``item``, added up for each choice."""
        return rows.join(choices, "slice").groupBy(*CHOICE, "item").agg(F.sum(value).alias("value"))

    def counted(rows: DataFrame, item) -> DataFrame:
        return by_choice(rows.groupBy("slice", item.alias("item")).agg(F.count(F.lit(1)).alias("n")))

    def distinct(column: str) -> DataFrame:
        """How many values of ``column`` each choice has, each counted once."""
        seen = tweets.where(F.col(column).isNotNull()).groupBy(column).agg(F.array_sort(F.collect_set("slice")).alias("slices"))
        sets = seen.groupBy("slices").agg(F.count(F.lit(1)).alias("n"))  # one row for each set of slices
        chosen = choices.groupBy(*CHOICE).agg(F.collect_set("slice").alias("chosen"))
        return sets.join(F.broadcast(chosen), F.arrays_overlap("slices", "chosen")).groupBy(*CHOICE).agg(F.sum("n").alias("value"))

    sums = tweets.groupBy("slice").agg(F.count(F.lit(1)).alias("tweets"), F.sum("retweet_count").alias("retweets"))
    sums = stage(sums)
    totals = stage(sums.join(choices, "slice").groupBy(*CHOICE).agg(F.sum("tweets").alias("tweets"), F.sum("retweets").alias("retweets")))
    figures = {
        "tweets": totals.select(*CHOICE, F.col("tweets").alias("value")), "retweets": totals.select(*CHOICE, F.col("retweets").alias("value")),
        "users": distinct("user_handle"), "locations": distinct("user_location"),
    }
    every = choices.select(*CHOICE).distinct()
    headline = None
    for item, found in figures.items():
        rows = every.join(found, CHOICE, "left").select(*CHOICE, F.lit(item).alias("item"), F.coalesce("value", F.lit(0)).alias("value"))
        headline = rows if headline is None else headline.unionByName(rows)

    whole = totals.select(*CHOICE, F.col("tweets").alias("whole"))
    of_all = lambda rows: rows.join(F.broadcast(whole), CHOICE).withColumn("pct", percent(F.col("value"), F.col("whole")))
    top = lambda rows, k: top_k_per_group(rows, k, CHOICE, [F.desc("value"), F.asc("item")])

    # The most retweeted tweets of a choice are among those of its slices.
    best = [F.desc_nulls_last("retweet_count"), F.asc_nulls_last("tweet_id")]
    leaders = top_k_per_group(tweets.select("slice", "tweet_id", "retweet_count", "user_handle"), 10, ["slice"], best).drop("position")
    leaders = top_k_per_group(leaders.join(choices, "slice"), 10, CHOICE, best)
    impact = leaders.groupBy(*CHOICE, F.col("user_handle").alias("item")).agg(F.coalesce(F.sum("retweet_count"), F.lit(0)).alias("value"))

    clients = top(counted(tweets, client_name(F.col("source"))), 8)
    kept = F.sum("value").over(Window.partitionBy(*CHOICE))
    panels = {
        "kpis": headline,
        "daily_volume": counted(tweets.where("date_only IS NOT NULL"), F.col("date_only")),
        "language_distribution": of_all(counted(tweets, F.col("lang"))),
        "hashtag_share": of_all(top(counted(tm.hashtag_occurrences(tweets, ["slice"]), F.col("hashtag")), 15)),
        "keywords_word_runs": top(counted(tm.word_run_words(tweets, ["slice"]), F.col("word")), 20),
        "source_top_share": clients.withColumn("pct", percent(F.col("value"), kept)),
        "retweet_impact": impact,
        "top_locations": top(counted(tweets.where("user_location IS NOT NULL"), F.col("user_location")), 10),
    }
    stacked = None
    for name, rows in panels.items():
        missing = {"position": F.lit(None).cast("int"), "pct": F.lit(None).cast("double")}
        rows = rows.withColumns({c: v for c, v in missing.items() if c not in rows.columns} | {"panel": F.lit(name)})
        rows = rows.withColumn("position", F.col("position").cast("int")).withColumn("value", F.col("value").cast("long")).select(*COLUMNS)
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked


def refresh_serving_table(spark: SparkSession, lines: DataFrame, store: str, output: str) -> DataFrame:
    """Load the capture lines into the store, compute every panel from it, write the table and read it back."""
    table = serving_table(load_tweet_store(spark, lines, store))
    table.write.mode("errorifexists").parquet(output)
    return spark.read.schema(table.schema).parquet(output)
