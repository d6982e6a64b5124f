"""One report for each match: result, winner, rankings, the score goal by goal, and the tweets about it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.numbers import parse_int
from touchline.operators.match_history import MatchHistory
from touchline.operators.matches import goals_per_match, match_winners
from touchline.operators.mentions import match_buzz, named_teams
from touchline.schemas import MATCH_KEY
from touchline.sources.matches import parse_date


def _score_by_goal(goals: DataFrame) -> DataFrame:
    """Each match's goals in clock order, with the score after each; ``goals`` have their match's date."""
    nested = goals_per_match(goals.withColumn("Date", F.col("match_date").cast("string")))
    so_far = lambda i, team: F.size(F.filter(F.slice("goals_detail", 1, i + 1), lambda g: g["Team_scored"] == F.col(team)))
    scored = F.transform("goals_detail", lambda g, i: F.struct(
        g["Time"].alias("minute"), g["Player_scored"].alias("player"), g["Team_scored"].alias("team"),
        so_far(i, "Home").alias("home_score"), so_far(i, "Away").alias("away_score"),
    ))
    return nested.select(*MATCH_KEY, scored.alias("goals"))


def _top_tweets(tweets: DataFrame, matches: DataFrame) -> DataFrame:
    """``day, team, top``: of the tweets that name a team on a day, the most retweeted one that is no retweet.

    Each day and team keeps one tweet, so matches never meet the tweets themselves.
    """
    order = F.struct(F.col("retweet_count").isNull().alias("last"), (-F.col("retweet_count")).alias("n"), F.col("text").alias("text"))
    own = tweets.where("is_retweet_id IS NULL AND date_only IS NOT NULL").withColumn("top", order)
    names = matches.select(F.explode(F.array("Home", "Away")).alias("team"))
    named = named_teams(own, names, keep=["date_only", "top"])
    return named.select("date_only", F.explode("teams").alias("team"), "top").groupBy("date_only", "team").agg(F.min("top").alias("top"))


def match_reports(history: MatchHistory, countries: DataFrame, tweets: DataFrame) -> DataFrame:
    """One row for each match of a repaired history, also without goals, rankings or tweets.

    ``goals`` lists minute, player, team and the score after each goal, ``tweets`` counts those that
    name either team on the day of the match, and ``top_tweet`` is the most retweeted original.
    """
    matches = history.matches
    ranks = countries.groupBy("Country").agg(F.min(parse_int(F.col("World_ranking"))).alias("rank"))
    rows = matches.select(*MATCH_KEY, "Stage", "Home_goals", "Away_goals")
    rows = rows.join(match_winners(matches).select(*MATCH_KEY, "winner"), MATCH_KEY, "left")
    rows = rows.join(_score_by_goal(history.goals), MATCH_KEY, "left")
    rows = rows.join(match_buzz(tweets, matches).select(*MATCH_KEY, "match_tweets"), MATCH_KEY, "left")
    top = _top_tweets(tweets, matches)
    for side in ("Home", "Away"):
        rows = rows.join(ranks.toDF(side, f"{side}_rank"), side, "left").join(top.toDF("Date", side, f"{side}_top"), ["Date", side], "left")
    return rows.select(
        parse_date(F.col("Date")).alias("match_date"), F.col("Stage").alias("stage"), F.col("Home").alias("home"), F.col("Away").alias("away"),
        parse_int(F.col("Home_goals")).alias("home_goals"), parse_int(F.col("Away_goals")).alias("away_goals"), "winner",
        F.col("Home_rank").alias("home_rank"), F.col("Away_rank").alias("away_rank"), "goals",
        F.coalesce("match_tweets", F.lit(0)).cast("long").alias("tweets"), F.least("Home_top", "Away_top")["text"].alias("top_tweet"),
    )
