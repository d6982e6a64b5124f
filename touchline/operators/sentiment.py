"""Sentiment of tweets towards the teams they mention.

Scoring happens inside each row with bounded word lists, so it needs no shuffle. Team
mentions are found by joining each tweet's candidate tokens with the countries table,
and a team's match by joining the tweet's day and the team with the match table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import word_runs
from touchline.operators.mood import NOTHING_LEARNT, Words, known_score, sentiment

def team_key(name) -> F.Column:
    """A team name lower-cased with white space removed, e.g. 'Harti Ve' -> 'hartive'."""
    return F.lower(F.regexp_replace(name, r"\s+", ""))


def _candidate_tokens(words, hashtags) -> F.Column:
    """Single words, consecutive word pairs joined, hashtags with and without a leading 'go', and ''."""
    pairs = F.transform(
        F.arrays_zip(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words))),
        lambda p: F.concat(p.getField("0"), p.getField("1")),
    )
    tags = F.transform(
        F.coalesce(hashtags, F.array().cast("array<string>")),
        lambda t: F.lower(t),
    )
    bare = F.transform(tags, lambda t: F.regexp_replace(t, "^go", ""))
    return F.array_distinct(F.concat(words, pairs, tags, bare, F.array(F.lit(""))))


def _match_of_team(matches: DataFrame) -> DataFrame:
    """``date_only, team, match``: each team's match of a day (the first by name, if several)."""
    match = F.struct("Home", "Away")
    sides = F.explode(F.array("Home", "Away")).alias("team")
    return matches.select(F.col("Date").alias("date_only"), match.alias("match"), sides).groupBy("date_only", "team").agg(F.min("match").alias("match"))


def tweet_sentiment(
    curated: DataFrame, countries: DataFrame, matches: DataFrame, learnt: dict[str, Words] = NOTHING_LEARNT
) -> DataFrame:
    """Each tweet's mood, by itself and towards the teams it mentions.

    ``score`` is the number of glad less that of sad known words and emoji, ``sentiment`` the mood
    from -1 to 1 with the ``learnt`` words of ``learn_mood``, and ``label`` its sign.

    Every tweet gives one row without a team, and one more for each team it mentions, with
    the match (``home``, ``away``) that the team played on the day of the tweet, if any. A team
    is mentioned when its name (case and spaces ignored) appears as a word, as
    two consecutive words, or as a hashtag, with or without a leading 'Go'. Each
    tweet's words are extracted once for all its mentions.
    """
    words = curated.where(F.col("text").isNotNull()).select(
        "tweet_id", "user_handle", "date_only", "lang", "hashtags",
        word_runs(F.col("text")).alias("_words"),
        "text",
    )
    keys = ["tweet_id", "user_handle", "date_only", "lang"]
    scored = F.col("text"), F.col("_words"), F.col("lang")
    # In a generator, so that the score is not computed again wherever it is used.
    words = words.select("*", F.explode(F.array(known_score(*scored))).alias("score"))
    per_tweet = words.select(
        *keys,
        "score",
        sentiment(*scored, learnt, F.col("score")).alias("sentiment"),
        _candidate_tokens(F.col("_words"), F.col("hashtags")).alias("_tokens"),
    )
    # explode_outer: a plain explode would push an inferred non-empty filter below
    # this projection and rebuild the token array; null tokens fail the join anyway.
    tokens = per_tweet.select(*keys, "score", "sentiment", F.explode_outer("_tokens").alias("_token"))
    teams = (
        countries.select(team_key(F.col("Country")).alias("_token"), F.col("Country").alias("team"))
        .where(F.col("_token") != "")
        .distinct()
    )
    label = (
        F.when(F.col("sentiment") > 0, F.lit("positive"))
        .when(F.col("sentiment") < 0, F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )
    # The empty token stands for the tweet itself: it names no team and is always there.
    towards = tokens.join(teams, "_token", "left").where(F.col("team").isNotNull() | (F.col("_token") == ""))
    return towards.join(_match_of_team(matches), ["date_only", "team"], "left").select(
        "tweet_id", "user_handle", "date_only", "lang", "team",
        F.col("match.Home").alias("home"), F.col("match.Away").alias("away"), "score", "sentiment", label.alias("label"),
    )


def team_sentiment(scored: DataFrame) -> DataFrame:
    """Per team: mentioning tweets, mean score and the count of each label."""
    return scored.where(F.col("team").isNotNull()).groupBy("team").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.avg("score").alias("avg_score"),
        F.count(F.when(F.col("label") == "positive", F.lit(1))).alias("positive"),
        F.count(F.when(F.col("label") == "negative", F.lit(1))).alias("negative"),
    )
