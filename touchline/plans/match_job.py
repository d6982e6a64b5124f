"""Match jobs: CSV enrichment, typed load and the validation quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.match_history import MatchHistory, match_summaries, repair_match_history
from touchline.operators.match_reports import match_reports
from touchline.operators.matches import enrich_matches, rejected_match_rows
from touchline.sources.matches import (
    read_countries_csv,
    read_goals_csv,
    read_matches_csv,
    typed_countries,
    typed_goals,
    typed_matches,
)
from touchline.sources.staging import stage


def enrich_match_csv(
    spark: SparkSession, matches_csv: str, goals_csv: str, countries_csv: str, output: str
) -> DataFrame:
    """Read the three CSV files as strings, enrich the matches and write the result.

    Every match row is kept, with or without goals or known teams. Returns the
    written table read back.
    """
    enriched = enrich_matches(
        read_matches_csv(spark, matches_csv),
        read_goals_csv(spark, goals_csv),
        read_countries_csv(spark, countries_csv),
    )
    enriched.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def typed_match_tables(matches: DataFrame, goals: DataFrame, countries: DataFrame):
    """The three match tables with proper types: dates as dates, counts as integers."""
    return typed_matches(matches), typed_goals(goals), typed_countries(countries)


def load_typed_match_tables(
    spark: SparkSession, matches: DataFrame, goals: DataFrame, countries: DataFrame, output: str
) -> DataFrame:
    """Write the three match tables with proper types, and the match validation report.

    Tables go to ``output/matches``, ``output/goals`` and ``output/countries``; rows with
    unparsable values or repeated keys are listed in ``output/rejected``. Returns the
    typed matches read back.
    """
    typed = typed_match_tables(matches, goals, countries)
    for name, df in zip(("matches", "goals", "countries"), typed):
        df.write.mode("errorifexists").parquet(f"{output}/{name}")
    rejected_match_rows(matches).write.mode("errorifexists").parquet(f"{output}/rejected")
    return spark.read.parquet(f"{output}/matches")


def quarantine_match_rows(spark: SparkSession, matches: DataFrame, path: str) -> DataFrame:
    """Write the match validation report to a quarantine table; read it back."""
    rejected_match_rows(matches).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _written_history(history: MatchHistory, output: str) -> MatchHistory:
    """The history's tables, each written to a folder of ``output`` and read back."""
    written = {}
    for name, df in history._asdict().items():
        df.write.mode("errorifexists").parquet(f"{output}/{name}")
        written[name] = df.sparkSession.read.schema(df.schema).parquet(f"{output}/{name}")
    return MatchHistory(**written)


def load_match_history(
    spark: SparkSession, matches: DataFrame, goals: DataFrame, countries: DataFrame, output: str
) -> DataFrame:
    """Write the repaired match history; return its matches with their numbers of goals listed.

    Clean rows go to ``output/matches`` and ``output/goals``, each goal with the date of its match.
    Rows that stay unclear go to ``output/unclear_matches`` and ``output/unclear_goals``.
    """
    written = _written_history(repair_match_history(matches, goals, countries), output)
    return match_summaries(written.matches, written.goals)


def load_match_reports(
    spark: SparkSession, matches: DataFrame, goals: DataFrame, countries: DataFrame, tweets: DataFrame, output: str
) -> DataFrame:
    """Write the repaired match history and, to ``output/reports``, a report on each of its matches; return the reports."""
    history = _written_history(repair_match_history(matches, goals, countries), output)
    days = history.matches.select(F.col("Date").alias("date_only")).distinct()
    # Only tweets of match days count; they are read several times.
    tweets = stage(tweets.join(days, "date_only", "left_semi").select("date_only", "text", "hashtags", "retweet_count", "is_retweet_id"))
    match_reports(history, countries, tweets).write.mode("errorifexists").parquet(f"{output}/reports")
    return spark.read.parquet(f"{output}/reports")
