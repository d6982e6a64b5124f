"""Where tweets come from: free-text locations brought to countries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.labels import percent
from touchline.functions.text import strip_space


def located_tweets(tweets: DataFrame, countries: DataFrame) -> DataFrame:
    """``user_location, user_handle, n, country``: tweets by location and account, with the location's country.

    A location's country is the last of its comma-separated parts that names one, whatever its case.
    Tweets are first added up by location and account, so each location is looked up once for each
    account, and tweets without a location spread over the tasks like others.
    """
    names = countries.groupBy(F.lower("Country").alias("_folded")).agg(F.min("Country").alias("country"))
    by_account = tweets.groupBy("user_location", "user_handle").agg(F.count(F.lit(1)).alias("n"))
    parts = by_account.select("*", F.posexplode_outer(F.split("user_location", ",")).alias("at", "part"))
    known = parts.join(names, F.lower(strip_space(F.col("part"))) == F.col("_folded"), "left")
    last = F.max_by("country", F.when(F.col("country").isNotNull(), F.col("at"))).alias("country")
    return known.groupBy("user_location", "user_handle").agg(F.max("n").alias("n"), last)


def tweets_by_country(tweets: DataFrame, countries: DataFrame) -> DataFrame:
    """``country, tweets, users, pct`` of each country that tweets come from, null if unknown."""
    placed = located_tweets(tweets, countries)
    found = placed.groupBy("country").agg(F.sum("n").alias("tweets"), F.count_distinct("user_handle").alias("users"))
    everything = F.sum("tweets").over(Window.partitionBy(F.lit(0)))  # over one row for each country
    return found.select("country", "tweets", "users", percent(F.col("tweets"), everything).alias("pct"))
