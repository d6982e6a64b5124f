"""Who comes back, and whose fans they are: reports on accounts over time and by team."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.labels import percent
from touchline.operators.mentions import named_teams
from touchline.operators.places import located_tweets


def audience_retention(tweets: DataFrame) -> DataFrame:
    """``first_week, weeks_later, accounts, pct``: how many accounts first seen in a week tweet again later.

    Weeks begin on Monday. ``pct`` is the share of the accounts first seen in that week. An account
    leaves each task as the set of its weeks, however many tweets it has.
    """
    week = F.trunc(F.to_date("date_only"), "week")
    known = tweets.where("user_handle IS NOT NULL AND date_only IS NOT NULL")
    seen = known.groupBy("user_handle").agg(F.collect_set(week).alias("weeks"))
    first = F.array_min("weeks").alias("first_week")
    later = seen.select(first, F.explode("weeks").alias("week"))
    weeks_later = (F.date_diff("week", "first_week") / 7).cast("int").alias("weeks_later")
    counts = later.groupBy("first_week", weeks_later).agg(F.count(F.lit(1)).alias("accounts"))
    everyone = F.max("accounts").over(Window.partitionBy("first_week"))  # all are seen in their first week
    return counts.select("first_week", "weeks_later", "accounts", percent(F.col("accounts"), everyone).alias("pct"))


def team_fans(tweets: DataFrame, countries: DataFrame) -> DataFrame:
    """``team, country, fans, pct``: accounts by the team they name most often and the country they tweet from.

    An account that names several teams equally often at the top, or none, is nobody's fan. Its
    country is the one most of its located tweets give, the first by name if several do.
    """
    known = tweets.where("user_handle IS NOT NULL")
    named = named_teams(known, countries.select(F.col("Country").alias("team")), keep=["user_handle"])
    votes = named.select("user_handle", F.explode("teams").alias("team")).groupBy("user_handle", "team").agg(F.count(F.lit(1)).alias("n"))
    ranked = votes.groupBy("user_handle").agg(F.sort_array(F.collect_list(F.struct("n", "team")), asc=False).alias("r"))  # one entry a team
    clear = (F.size("r") == 1) | (F.get("r", F.lit(0))["n"] > F.get("r", F.lit(1))["n"])
    fans = ranked.where(clear).select("user_handle", F.col("r")[0]["team"].alias("team"))

    homes = located_tweets(known, countries).where("country IS NOT NULL").groupBy("user_handle", "country").agg(F.sum("n").alias("n"))
    homes = homes.groupBy("user_handle").agg(F.min_by("country", F.struct(-F.col("n"), "country")).alias("country"))
    found = fans.join(homes, "user_handle", "left").groupBy("team", "country").agg(F.count(F.lit(1)).alias("fans"))
    return found.withColumn("pct", percent(F.col("fans"), F.sum("fans").over(Window.partitionBy("team"))))
