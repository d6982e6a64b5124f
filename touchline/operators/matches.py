"""Match results, goals and countries: nesting, enrichment and match reports.

Goals are aggregated per match before they meet the matches, so each match row is
joined once. Whether the countries table is broadcast is left to Spark, which goes by
its size in bytes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.numbers import (
    clock_is_valid,
    clock_minute,
    clock_stoppage,
    is_integer_text,
    parse_int,
)
from touchline.schemas import GOAL_COLUMNS, MATCH_COLUMNS, MATCH_COUNT_COLUMNS, MATCH_KEY

# --- goals --------------------------------------------------------------------------


def _goal_order_key() -> list[Column]:
    """Minute, then stoppage minutes, then player, then team, nulls and bad times last."""
    time = F.col("Time")
    return [
        (~clock_is_valid(time)).alias("k1"),
        clock_minute(time).alias("k2"),
        clock_stoppage(time).alias("k3"),
        F.col("Player_scored").isNull().alias("k4"),
        F.col("Player_scored").alias("k5"),
        F.col("Team_scored").isNull().alias("k6"),
        F.col("Team_scored").alias("k7"),
    ]


def goals_per_match(goals: DataFrame) -> DataFrame:
    """One row per exact (Date, Home, Away) with its goals nested in clock order.

    Each goal is a struct (Player_scored, Time, Team_scored); repeated goal rows stay.
    A match's list is bounded by the goals of one match.
    """
    detail = F.struct(
        *_goal_order_key(),
        F.struct("Player_scored", "Time", "Team_scored").alias("g"),
    )
    nested = goals.groupBy(*MATCH_KEY).agg(F.array_sort(F.collect_list(detail)).alias("_d"))
    return nested.select(
        *MATCH_KEY, F.transform("_d", lambda s: s.getField("g")).alias("goals_detail")
    )


def matches_with_goals(matches: DataFrame, goals: DataFrame) -> DataFrame:
    """Every match row with the nested goals of its exact key, null when it has none."""
    return matches.join(goals_per_match(goals), MATCH_KEY, "left").select(
        *MATCH_COLUMNS, "goals_detail"
    )


ENRICHED_COLUMNS = (
    ["Away", "Home", "Date", "Stage"]
    + [c for c in MATCH_COLUMNS if c not in ("Away", "Home", "Date", "Stage")]
    + ["goals_detail", "Home_Rank", "Home_Group", "Away_Rank"]
)


def enrich_matches(matches: DataFrame, goals: DataFrame, countries: DataFrame) -> DataFrame:
    """Matches with their goals, both teams' world rankings and the home team's group.

    Keeps every match row. Team names match ``Country`` exactly.
    """
    dim = countries.select("Country", "World_ranking", "Group")
    home = dim.select(
        F.col("Country").alias("Home"),
        F.col("World_ranking").alias("Home_Rank"),
        F.col("Group").alias("Home_Group"),
    )
    away = dim.select(F.col("Country").alias("Away"), F.col("World_ranking").alias("Away_Rank"))
    return (
        matches_with_goals(matches, goals)
        .join(home, "Home", "left")
        .join(away, "Away", "left")
        .select(*ENRICHED_COLUMNS)
    )


# Reference SQL (DuckDB): a goal's base minute and stoppage minutes, and the CTE
# ``nested`` holding each match key's goals in clock order.
GOAL_CLOCK_SQL = r"'^([0-9]+)(\+([0-9]+))?$'"
GOAL_MINUTE_SQL = f"""CASE WHEN regexp_matches("Time", {GOAL_CLOCK_SQL})
    THEN CAST(regexp_extract("Time", {GOAL_CLOCK_SQL}, 1) AS INTEGER) END"""
GOAL_STOPPAGE_SQL = f"""CASE WHEN regexp_matches("Time", {GOAL_CLOCK_SQL})
    THEN coalesce(TRY_CAST(NULLIF(regexp_extract("Time", {GOAL_CLOCK_SQL}, 3), '') AS INTEGER), 0) END"""
NESTED_GOALS_SQL = f"""
nested AS (
    SELECT "Date", "Home", "Away",
           list({{'Player_scored': "Player_scored", 'Time': "Time", 'Team_scored': "Team_scored"}}
                ORDER BY ({GOAL_MINUTE_SQL}) IS NULL, {GOAL_MINUTE_SQL}, {GOAL_STOPPAGE_SQL},
                         "Player_scored" NULLS LAST, "Team_scored" NULLS LAST) AS goals_detail
    FROM goal_events GROUP BY ALL
)
"""

# Reference SQL (DuckDB) for ``enrich_matches`` over views named after the tables.
ENRICHED_MATCHES_SQL = (
    "WITH "
    + NESTED_GOALS_SQL
    + """SELECT m."Away", m."Home", m."Date", m."Stage", m."Home_goals", m."Away_goals",
       m."Home_shots", m."Home_shots_on_target", m."Home_possession", m."Home_fouls",
       m."Home_yellow", m."Home_red", m."Home_offsides", m."Home_corners", m."Away_shots",
       m."Away_shots_on_target", m."Away_possession", m."Away_fouls", m."Away_yellow",
       m."Away_red", m."Away_offsides", m."Away_corners", m."Extra_time", m."Home_extra_goals",
       m."Away_extra_goals", m."Penalties", m."Home_PK_taken", m."Home_PK_made",
       m."Away_PK_taken", m."Away_PK_made", n.goals_detail,
       h."World_ranking" AS "Home_Rank", h."Group" AS "Home_Group", a."World_ranking" AS "Away_Rank"
       FROM match_results m
       LEFT JOIN nested n ON n."Date" = m."Date" AND n."Home" = m."Home" AND n."Away" = m."Away"
       LEFT JOIN countries h ON h."Country" = m."Home"
       LEFT JOIN countries a ON a."Country" = m."Away"
    """
)


# --- goal reports -------------------------------------------------------------------


def top_scorers(goals: DataFrame) -> DataFrame:
    """Goals and penalty goals per (player, team), own goals and unnamed scorers left out."""
    scored = goals.where(
        ~F.coalesce(F.col("Own_goal") == "Y", F.lit(False)) & F.col("Player_scored").isNotNull()
    )
    return scored.groupBy("Player_scored", "Team_scored").agg(
        F.count(F.lit(1)).alias("goals"),
        F.count(F.when(F.col("Penalty") == "Y", F.lit(1))).alias("penalties"),
    )


def team_goal_tally(goals: DataFrame) -> DataFrame:
    """Goals credited per team, with the own goals received and the penalties."""
    return goals.groupBy(F.col("Team_scored").alias("team")).agg(
        F.count(F.lit(1)).alias("goals"),
        F.count(F.when(F.col("Own_goal") == "Y", F.lit(1))).alias("own_goals"),
        F.count(F.when(F.col("Penalty") == "Y", F.lit(1))).alias("penalties"),
    )


def goal_minute_distribution(goals: DataFrame) -> DataFrame:
    """Goals per 15-minute band of the base minute; stoppage time stays in its band."""
    minute = clock_minute(F.col("Time"))
    band_start = F.floor((minute - 1) / 15) * 15 + 1
    band = F.when(
        minute.between(1, 120),
        F.concat(band_start.cast("string"), F.lit("-"), (band_start + 14).cast("string")),
    ).otherwise(F.lit("unknown"))
    stoppage = clock_is_valid(F.col("Time")) & F.col("Time").contains("+")
    return goals.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("goals"),
        F.count(F.when(stoppage, F.lit(1))).alias("stoppage_goals"),
    )


def duplicate_goal_rows(goals: DataFrame) -> DataFrame:
    """Goal rows that occur more than once (nulls equal), with their number of copies."""
    return (
        goals.groupBy(*GOAL_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def orphan_goals(goals: DataFrame, matches: DataFrame) -> DataFrame:
    """Goal rows whose exact key matches no match, with a match of the same teams a day off.

    Candidate dates are the goal date plus and minus one day; both are looked up with
    an equi-join on the full key, so the search never fans out over a team pair's
    history. The earlier candidate wins.
    """
    keys = matches.select(*MATCH_KEY).distinct()
    orphans = goals.join(keys, MATCH_KEY, "left_anti")
    day = F.when(
        F.col("Date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_date(F.col("Date"), "yyyy-MM-dd"),
    )
    shifted = (
        orphans.select(*MATCH_KEY)
        .distinct()
        .select(
            *MATCH_KEY,
            F.explode(
                F.array(F.date_add(day, -1), F.date_add(day, 1))
            ).alias("_candidate"),
        )
        .select(*MATCH_KEY, F.date_format("_candidate", "yyyy-MM-dd").alias("_cdate"))
        .where(F.col("_cdate").isNotNull())
    )
    match_keys = keys.select(F.col("Date").alias("_cdate"), "Home", "Away")
    found = (
        shifted.join(match_keys, ["_cdate", "Home", "Away"], "left_semi")
        .groupBy(*MATCH_KEY)
        .agg(F.min("_cdate").alias("candidate_date"))
    )
    return orphans.join(found, MATCH_KEY, "left").select(*GOAL_COLUMNS, "candidate_date")


# --- match reports ------------------------------------------------------------------


def distinct_matches(matches: DataFrame) -> DataFrame:
    """Match rows with identical repeats counted once."""
    return matches.select(*MATCH_COLUMNS).distinct()


def _scored(matches: DataFrame) -> DataFrame:
    return distinct_matches(matches).where(
        is_integer_text(F.col("Home_goals")) & is_integer_text(F.col("Away_goals"))
    )


def _team_roles(matches: DataFrame, stats) -> DataFrame:
    """One row per (match, side): the team, its goals, the opponent's, and ``stats``."""

    def side(me: str, other: str) -> Column:
        return F.struct(
            F.col(me).alias("team"),
            parse_int(F.col(f"{me}_goals")).alias("goals_for"),
            parse_int(F.col(f"{other}_goals")).alias("goals_against"),
            *[parse_int(F.col(f"{me}_{s}")).alias(s) for s in stats],
        )

    return matches.select(F.inline(F.array(side("Home", "Away"), side("Away", "Home"))))


def group_standings(matches: DataFrame, countries: DataFrame) -> DataFrame:
    """Group-stage table per team: played, won, drawn, lost, goals and points."""
    group_matches = _scored(matches).where(F.col("Stage").startswith("Group-"))
    roles = _team_roles(group_matches, [])
    won = F.col("goals_for") > F.col("goals_against")
    drawn = F.col("goals_for") == F.col("goals_against")
    table = roles.groupBy("team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(won, F.lit(1))).alias("won"),
        F.count(F.when(drawn, F.lit(1))).alias("drawn"),
        F.count(F.when(F.col("goals_for") < F.col("goals_against"), F.lit(1))).alias("lost"),
        F.sum("goals_for").cast("long").alias("goals_for"),
        F.sum("goals_against").cast("long").alias("goals_against"),
    )
    groups = (
        countries.select(F.col("Country").alias("team"), F.col("Group").alias("grp"))
    )
    return table.join(groups, "team", "left").select(
        "team",
        "grp",
        "played",
        "won",
        "drawn",
        "lost",
        "goals_for",
        "goals_against",
        (F.col("won") * 3 + F.col("drawn")).cast("long").alias("points"),
    )


def team_match_totals(matches: DataFrame) -> DataFrame:
    """Per-team totals over home and away roles: goals, shots, cards, mean possession."""
    stats = ["shots", "shots_on_target", "yellow", "red", "possession"]
    roles = _team_roles(distinct_matches(matches), stats)

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)

    return roles.groupBy("team").agg(
        F.count(F.lit(1)).alias("matches"),
        total("goals_for"),
        total("goals_against"),
        total("shots"),
        total("shots_on_target"),
        total("yellow"),
        total("red"),
        F.avg("possession").alias("avg_possession"),
    )


def match_winners(matches: DataFrame) -> DataFrame:
    """The winner of each match and how it was decided.

    Scores include extra time; a level score with a shoot-out goes to the side with
    more penalties made.
    """
    home = parse_int(F.col("Home_goals"))
    away = parse_int(F.col("Away_goals"))
    home_pk = parse_int(F.col("Home_PK_made"))
    away_pk = parse_int(F.col("Away_PK_made"))
    shootout = (home == away) & (F.col("Penalties") == "Y")
    winner = (
        F.when(home > away, F.col("Home"))
        .when(home < away, F.col("Away"))
        .when(shootout & (home_pk > away_pk), F.col("Home"))
        .when(shootout & (home_pk < away_pk), F.col("Away"))
    )
    decided = (
        F.when(F.col("winner").isNull(), F.lit("draw"))
        .when(F.col("_home") == F.col("_away"), F.lit("penalties"))
        .when(F.coalesce(F.col("Extra_time") == "Y", F.lit(False)), F.lit("extra_time"))
        .otherwise(F.lit("regular"))
    )
    return (
        _scored(matches)
        .select(*MATCH_KEY, "Extra_time", home.alias("_home"), away.alias("_away"), winner.alias("winner"))
        .select(*MATCH_KEY, "winner", decided.alias("decided_by"))
    )


def ranking_upsets(matches: DataFrame, countries: DataFrame) -> DataFrame:
    """Matches won by the team with the worse (larger) world ranking number."""
    ranks = (
        countries.select(
            F.col("Country").alias("_team"), parse_int(F.col("World_ranking")).alias("_rank")
        ).where(F.col("_rank").isNotNull())
    )
    decided = match_winners(matches).where(F.col("winner").isNotNull())
    loser = F.when(F.col("winner") == F.col("Home"), F.col("Away")).otherwise(F.col("Home"))
    with_loser = decided.withColumn("loser", loser)
    w = ranks.select(F.col("_team").alias("winner"), F.col("_rank").alias("winner_rank"))
    lo = ranks.select(F.col("_team").alias("loser"), F.col("_rank").alias("loser_rank"))
    return (
        with_loser.join(w, "winner")
        .join(lo, "loser")
        .where(F.col("winner_rank") > F.col("loser_rank"))
        .select(
            *MATCH_KEY,
            "winner",
            "winner_rank",
            "loser_rank",
            (F.col("winner_rank") - F.col("loser_rank")).alias("rank_gap"),
        )
    )


def score_reconciliation(matches: DataFrame, goals: DataFrame) -> DataFrame:
    """Each match's score next to the goals its goal rows list for each side.

    Goal rows are counted per key before the join, so a match meets one row.
    """
    scores = matches.select(
        *MATCH_KEY,
        parse_int(F.col("Home_goals")).alias("home_score"),
        parse_int(F.col("Away_goals")).alias("away_score"),
    ).distinct()
    listed = goals.groupBy(*MATCH_KEY).agg(
        F.count(F.when(F.col("Team_scored") == F.col("Home"), F.lit(1))).alias("home_listed"),
        F.count(F.when(F.col("Team_scored") == F.col("Away"), F.lit(1))).alias("away_listed"),
    )
    joined = scores.join(listed, MATCH_KEY, "left").select(
        *MATCH_KEY,
        "home_score",
        "away_score",
        F.coalesce(F.col("home_listed"), F.lit(0)).alias("home_listed"),
        F.coalesce(F.col("away_listed"), F.lit(0)).alias("away_listed"),
    )
    consistent = F.coalesce(
        (F.col("home_score") == F.col("home_listed")) & (F.col("away_score") == F.col("away_listed")),
        F.lit(False),
    )
    return joined.withColumn("consistent", consistent)


def unknown_teams(matches: DataFrame, countries: DataFrame) -> DataFrame:
    """Team names in match results with no exact countries entry, with their match rows."""
    teams = matches.select(F.explode(F.array_distinct(F.array("Home", "Away"))).alias("team"))
    counts = teams.where(F.col("team").isNotNull()).groupBy("team").agg(
        F.count(F.lit(1)).alias("matches")
    )
    known = countries.select(F.col("Country").alias("team"))
    return counts.join(known, "team", "left_anti")


def rejected_match_rows(matches: DataFrame) -> DataFrame:
    """Validation report: one row per (distinct input row, reason).

    Reasons: 'bad_date' (Date null or not a valid 'yyyy-MM-dd'), 'bad_integer' (a
    non-null count that is not an optionally signed decimal integer) and
    'duplicate_key' (another row has the same exact Date, Home, Away). ``copies`` is
    the number of identical input rows.
    """
    distinct_rows = matches.groupBy(*MATCH_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_key = distinct_rows.groupBy(*MATCH_KEY).agg(F.sum("copies").alias("_key_rows"))
    date_ok = F.col("Date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(
        F.col("Date"), "yyyy-MM-dd"
    ).isNotNull()
    bad_int = F.lit(False)
    for c in MATCH_COUNT_COLUMNS:
        bad_int = bad_int | (F.col(c).isNotNull() & ~is_integer_text(F.col(c)))
    reasons = F.filter(
        F.array(
            F.when(~F.coalesce(date_ok, F.lit(False)), F.lit("bad_date")),
            F.when(bad_int, F.lit("bad_integer")),
            F.when(F.col("_key_rows") > 1, F.lit("duplicate_key")),
        ),
        lambda r: r.isNotNull(),
    )
    return (
        distinct_rows.join(per_key, MATCH_KEY, "left")
        .select(*MATCH_KEY, "copies", F.explode_outer(reasons).alias("reason"))
        .where(F.col("reason").isNotNull())
        .select(*MATCH_KEY, "reason", "copies")
    )


def match_day_tweet_volume(selection: DataFrame, matches: DataFrame) -> DataFrame:
    """Tweets of each match day next to the number of distinct matches played that day."""
    per_day = (
        matches.select(*MATCH_KEY).distinct().groupBy(F.col("Date").alias("date_only"))
        .agg(F.count(F.lit(1)).alias("matches"))
    )
    tweets = (
        selection.where(F.col("date_only").isNotNull())
        .groupBy("date_only")
        .agg(F.count(F.lit(1)).alias("tweets"))
    )
    return per_day.join(tweets, "date_only").select("date_only", "matches", "tweets")


def match_day_hashtags(selection: DataFrame, matches: DataFrame) -> DataFrame:
    """Each hashtag's share of voice on match days against the other days.

    Days come from the selection's ``date_only``; match days are the dates of
    ``matches``. One pass counts, per (day, hashtag), the occurrences and the tweets
    that start there (``posexplode_outer`` marks each tweet once), and that daily
    table is checkpointed to the shared folder: both the per-hashtag sums and the
    match-day and other-day tweet totals read it, so the selection is read once.
    ``*_pct`` is occurrences over that side's tweets times 100; ``lift`` is the
    match-day share over the other-day share (null when a side has no tweets or the
    hashtag never occurs on other days).
    """
    exploded = selection.where(F.col("date_only").isNotNull()).select(
        "date_only", F.posexplode_outer("hashtags").alias("pos", "hashtag")
    )
    first = F.coalesce(F.col("pos") == 0, F.lit(True))
    calendar = (
        matches.select(F.col("Date").alias("date_only")).distinct().withColumn("_match", F.lit(True))
    )
    daily = (
        exploded.groupBy("date_only", "hashtag")
        .agg(F.count("hashtag").alias("n"), F.count(F.when(first, F.lit(1))).alias("rows"))
        .join(calendar, "date_only", "left")
        .select("hashtag", "n", "rows", F.coalesce(F.col("_match"), F.lit(False)).alias("_match"))
        .checkpoint()
    )
    on_match, on_other = F.col("_match"), ~F.col("_match")
    totals = daily.agg(
        F.sum(F.when(on_match, F.col("rows")).otherwise(0)).alias("_mt"),
        F.sum(F.when(on_other, F.col("rows")).otherwise(0)).alias("_ot"),
    )
    tags = (
        daily.where(F.col("n") > 0)
        .groupBy("hashtag")
        .agg(
            F.sum(F.when(on_match, F.col("n")).otherwise(0)).cast("long").alias("match_day_occurrences"),
            F.sum(F.when(on_other, F.col("n")).otherwise(0)).cast("long").alias("other_day_occurrences"),
        )
    )
    match_pct = F.try_divide(F.col("match_day_occurrences").cast("double"), F.col("_mt")) * 100
    other_pct = F.try_divide(F.col("other_day_occurrences").cast("double"), F.col("_ot")) * 100
    return tags.crossJoin(F.broadcast(totals)).select(
        "hashtag",
        "match_day_occurrences",
        "other_day_occurrences",
        match_pct.alias("match_day_pct"),
        other_pct.alias("other_day_pct"),
        F.try_divide(match_pct, other_pct).alias("lift"),
    )
