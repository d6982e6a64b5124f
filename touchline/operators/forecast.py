"""Chances of a home win, a draw and an away win, from earlier results alone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.matches import match_winners
from touchline.schemas import MATCH_KEY
from touchline.sources.matches import parse_date

#: A team's record counts as if it had also drawn so many matches, and a band as if it had so many average ones.
DRAWN_BEFORE, AVERAGE_BEFORE = 3.0, 30.0
#: Gaps between two records fall into bands of this width, the outer ones from ``OUTER_BAND`` widths on.
BAND_WIDTH, OUTER_BAND = 0.15, 3
OUTCOMES = ("home", "draw", "away")


def _earlier(rows: DataFrame, keys: list, columns) -> DataFrame:
    """``rows`` (one for each of ``keys`` and Date) with each column's sum over earlier dates."""
    past = Window.partitionBy(*keys).orderBy("Date").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select(*[k for k in keys if isinstance(k, str)], "Date", *(F.coalesce(F.sum(c).over(past), F.lit(0)).alias(c) for c in columns))


def match_forecast(matches: DataFrame) -> DataFrame:
    """``home_chance, draw_chance, away_chance`` of each match with a valid date and two different teams.

    A team's record is its share of points (1 for a win, a half for a draw) on earlier days. The gap
    between both records puts a match in a band, and the outcomes of earlier matches in that band,
    drawn towards those of all earlier matches, are its chances. So where records say nothing, the
    forecast stays with the general shares. Matches of the same day never count.

    Results are first added up by team and day and by band and day, so the running sums go over days.
    """
    results = match_winners(matches).where(parse_date(F.col("Date")).isNotNull() & (F.col("Home") != F.col("Away")))
    outcome = F.when(F.col("winner").isNull(), "draw").when(F.col("winner") == F.col("Home"), "home").otherwise("away")
    results = results.select(*MATCH_KEY, outcome.alias("outcome"))

    points = lambda won: F.when(F.col("outcome") == won, 1.0).when(F.col("outcome") == "draw", 0.5).otherwise(0.0)
    sides = F.inline(F.array(F.struct(F.col("Home").alias("team"), points("home").alias("points")), F.struct(F.col("Away").alias("team"), points("away").alias("points"))))
    days = results.select("Date", "outcome", sides).groupBy("team", "Date").agg(F.sum("points").alias("points"), F.count(F.lit(1)).alias("played"))
    record = (F.col("points") + DRAWN_BEFORE / 2) / (F.col("played") + DRAWN_BEFORE)
    records = _earlier(days, ["team"], ["points", "played"]).select("team", "Date", record.alias("record"))

    for side in ("Home", "Away"):
        results = results.join(records.toDF(side, "Date", f"{side}_record"), [side, "Date"])
    band = F.round((F.col("Home_record") - F.col("Away_record")) / BAND_WIDTH)
    results = results.withColumn("band", F.greatest(F.lit(-OUTER_BAND), F.least(F.lit(OUTER_BAND), band)).cast("int"))

    counts = [F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES]
    in_band = results.groupBy("band", "Date").agg(*counts)
    overall = _earlier(in_band.groupBy("Date").agg(*(F.sum(o).alias(o) for o in OUTCOMES)), [F.lit(0)], OUTCOMES)  # a row for each day
    in_band = _earlier(in_band, ["band"], OUTCOMES).join(overall.toDF("Date", *(f"all_{o}" for o in OUTCOMES)), "Date")
    total = lambda prefix: sum((F.col(prefix + o) for o in OUTCOMES), F.lit(0))
    general = {o: (F.col(f"all_{o}") + 1) / (total("all_") + len(OUTCOMES)) for o in OUTCOMES}
    chances = (((F.col(o) + general[o] * AVERAGE_BEFORE) / (total("") + AVERAGE_BEFORE)).alias(f"{o}_chance") for o in OUTCOMES)
    return results.join(in_band.select("band", "Date", *chances), ["band", "Date"]).select(*MATCH_KEY, *(f"{o}_chance" for o in OUTCOMES))
