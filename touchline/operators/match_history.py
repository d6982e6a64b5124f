"""A repaired match history, and what was known of both teams before each match."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.numbers import parse_int
from touchline.functions.text import strip_space
from touchline.operators.matches import match_winners
from touchline.schemas import MATCH_KEY
from touchline.sources.matches import parse_date

FORM_LENGTH = 5


class MatchHistory(NamedTuple):
    """Every distinct row of the two tables is in one of the clean ones or set aside."""

    matches: DataFrame
    goals: DataFrame  # with ``match_date``, the date of the match they belong to
    unclear_matches: DataFrame  # with ``reason``
    unclear_goals: DataFrame


def _unified(df: DataFrame, columns, countries: DataFrame) -> DataFrame:
    """Team names without white space around them, spelt as in ``countries`` if one country fits.

    Repeated rows are merged afterwards, as only then do they look alike.
    """
    spelling = countries.groupBy(F.lower("Country").alias("_folded")).agg(F.min("Country").alias("_name"), F.max("Country").alias("_other"))
    spelling = spelling.where("_name = _other").drop("_other")
    order = df.columns
    for c in columns:
        df = df.withColumn(c, strip_space(F.col(c))).withColumn("_key", F.lower(c))
        df = df.join(spelling, F.col("_key") == F.col("_folded"), "left").withColumn(c, F.coalesce("_name", c)).select(*order)
    return df.distinct()


def repair_match_history(matches: DataFrame, goals: DataFrame, countries: DataFrame) -> MatchHistory:
    """Unify team names, merge repeated rows, re-date misfiled goals and set aside what stays unclear.

    A match is clean if no other row has its date and teams, its date is valid and both scores are
    integers. A goal belongs to the clean match of its date and teams; without one, to the only
    clean match of the same teams, home and away alike, a day earlier or later.
    """
    matches = _unified(matches, ["Home", "Away"], countries)
    same_key = F.count(F.lit(1)).over(Window.partitionBy(*MATCH_KEY))
    reason = (
        F.when(same_key > 1, F.lit("repeated_key"))
        .when(parse_date(F.col("Date")).isNull(), F.lit("date"))
        .when(parse_int(F.col("Home_goals")).isNull() | parse_int(F.col("Away_goals")).isNull(), F.lit("score"))
    )
    judged = matches.withColumn("reason", reason)
    clean = judged.where("reason IS NULL").drop("reason")

    goals = _unified(goals, ["Home", "Away", "Team_scored"], countries)
    # Where goals go is settled once for each date and pair of teams, then looked up for every goal.
    day = parse_date(F.col("Date"))
    keys = goals.select(*MATCH_KEY).distinct().select(*MATCH_KEY, F.explode(F.array(F.lit(0), F.lit(-1), F.lit(1))).alias("_off"))
    keys = keys.withColumn("_date", F.date_add(day, F.col("_off")))
    played = clean.select(day.alias("_date"), "Home", "Away")
    here = F.max(F.when(F.col("_off") == 0, F.col("_date")))
    near = F.when(F.count(F.lit(1)) == 1, F.max("_date"))
    owners = keys.join(played, ["_date", "Home", "Away"]).groupBy(*MATCH_KEY).agg(F.coalesce(here, near).alias("match_date"))
    goals = goals.join(owners, MATCH_KEY, "left").select(*goals.columns, "match_date")
    return MatchHistory(
        clean, goals.where("match_date IS NOT NULL"), judged.where("reason IS NOT NULL"), goals.where("match_date IS NULL").drop("match_date")
    )


def match_summaries(matches: DataFrame, goals: DataFrame) -> DataFrame:
    """Each clean match with how many of its goals are listed for either side, and how many were re-dated."""
    moved = F.col("match_date") != parse_date(F.col("Date"))
    listed = goals.groupBy("match_date", "Home", "Away").agg(
        F.count_if(F.col("Team_scored") == F.col("Home")).alias("home_listed"),
        F.count_if(F.col("Team_scored") == F.col("Away")).alias("away_listed"),
        F.count_if(moved).alias("redated_goals"),
    )
    typed = matches.select(
        parse_date(F.col("Date")).alias("match_date"), F.col("Stage").alias("stage"), "Home", "Away",
        parse_int(F.col("Home_goals")).alias("home_goals"), parse_int(F.col("Away_goals")).alias("away_goals"),
    )
    counts = (F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("home_listed", "away_listed", "redated_goals"))
    return typed.join(listed, ["match_date", "Home", "Away"], "left").select(
        "match_date", "stage", F.col("Home").alias("home"), F.col("Away").alias("away"), "home_goals", "away_goals", *counts
    )


def match_form_guide(matches: DataFrame) -> DataFrame:
    """Each match with both teams' last five results and their earlier meetings.

    Only matches of earlier days count. ``home_form`` and ``away_form`` have a letter for each
    result, the latest first: W won, D drawn, L lost. Rows are first reduced to one for each team
    and day, and for each pair of teams and day, so no history is longer than its days.
    """
    results = match_winners(matches).where(parse_date(F.col("Date")).isNotNull() & (F.col("Home") != F.col("Away")))
    letter = F.when(F.col("winner").isNull(), F.lit("D")).when(F.col("winner") == F.col("team"), F.lit("W")).otherwise(F.lit("L"))
    roles = results.select("*", F.explode(F.array("Home", "Away")).alias("team")).select("Date", "team", F.struct("Home", "Away", letter.alias("letter")).alias("r"))
    latest = F.slice(F.sort_array(F.collect_list("r"), asc=False), 1, FORM_LENGTH)
    days = roles.groupBy("team", "Date").agg(F.array_join(F.transform(latest, lambda r: r.letter), "").alias("results"))
    before = Window.partitionBy("team").orderBy("Date")
    earlier = [F.coalesce(F.lag("results", n).over(before), F.lit("")) for n in range(1, FORM_LENGTH + 1)]
    form = days.select("team", "Date", F.substring(F.concat(*earlier), 1, FORM_LENGTH).alias("form"))

    first, second = F.least("Home", "Away").alias("first"), F.greatest("Home", "Away").alias("second")
    met = results.groupBy(first, second, "Date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("winner") == F.least("Home", "Away")).alias("won"), F.count_if(F.col("winner") == F.greatest("Home", "Away")).alias("lost")
    )
    past = Window.partitionBy("first", "second").orderBy("Date").rowsBetween(Window.unboundedPreceding, -1)
    met = met.select("first", "second", "Date", *(F.coalesce(F.sum(c).over(past), F.lit(0)).alias(c) for c in ("n", "won", "lost")))

    rows = results.select(*MATCH_KEY, first, second)
    for side in ("home", "away"):
        rows = rows.join(form.toDF(side.title(), "Date", f"{side}_form"), [side.title(), "Date"])
    home_first = F.col("Home") == F.col("first")
    return rows.join(met, ["first", "second", "Date"]).select(
        *MATCH_KEY, "home_form", "away_form", F.col("n").alias("meetings"),
        F.when(home_first, F.col("won")).otherwise(F.col("lost")).alias("home_wins"),
        F.when(home_first, F.col("lost")).otherwise(F.col("won")).alias("away_wins"),
    )
