"""Match operators on small made-up match tables."""

from touchline.operators import matches as mt
from touchline.schemas import COUNTRY_COLUMNS, GOAL_COLUMNS, MATCH_COLUMNS, all_strings


def _match(date, home, away, hg, ag, stage="Group-1", **extra):
    row = {c: None for c in MATCH_COLUMNS}
    row.update(Date=date, Stage=stage, Home=home, Away=away, Home_goals=hg, Away_goals=ag)
    row.update(extra)
    return tuple(row[c] for c in MATCH_COLUMNS)


def _goal(date, home, away, team, player, time, own="N", pen="N"):
    return (date, "Group-1", home, away, team, player, time, own, pen)


def _country(name, rank, group=None):
    row = dict.fromkeys(COUNTRY_COLUMNS, "N")
    row.update(Country=name, World_ranking=rank, Tournament_ranking=None, Group=group,
               Group_score=None, Group_ranking=None)
    return tuple(row[c] for c in COUNTRY_COLUMNS)


def tables(spark):
    # Made-up teams and matches: a 0-0 draw, a goal dated a day off its match, a team
    # missing from countries, a knockout decided on penalties and a repeated row.
    matches = spark.createDataFrame(
        [
            _match("2026-06-11", "Aland", "Borea", "3", "1"),
            _match("2026-06-12", "Corvo", "Aland", "0", "0"),
            _match("2026-06-13", "Borea", "Dunmar", "1", "2"),
            _match("2026-06-13", "Borea", "Dunmar", "1", "2"),
            _match("2026-07-01", "Aland", "Corvo", "1", "1", stage="Last-16",
                   Extra_time="Y", Penalties="Y", Home_PK_made="4", Away_PK_made="3"),
            _match("2026-07-02", "Borea", "Corvo", "x", "1", stage="Last-16"),
        ],
        all_strings(MATCH_COLUMNS),
    )
    goals = spark.createDataFrame(
        [
            _goal("2026-06-11", "Aland", "Borea", "Aland", "Zed", "90+1"),
            _goal("2026-06-11", "Aland", "Borea", "Aland", "Ann", "45+1"),
            _goal("2026-06-11", "Aland", "Borea", "Borea", "Bo", "100"),
            _goal("2026-06-11", "Aland", "Borea", "Aland", "Cy", "9", pen="Y"),
            _goal("2026-06-11", "Aland", "Borea", "Aland", "Di", "90"),
            _goal("2026-06-12", "Borea", "Dunmar", "Dunmar", "Ed", "30", own="Y"),
            _goal("2026-06-13", "Borea", "Dunmar", "Borea", None, None),
        ],
        all_strings(GOAL_COLUMNS),
    )
    countries = spark.createDataFrame(
        [_country("Aland", "10", "A"), _country("Borea", "40", "A"), _country("Corvo", "5", "B")],
        all_strings(COUNTRY_COLUMNS),
    )
    return matches, goals, countries


def test_goals_are_nested_in_clock_order(spark):
    _, goals, _ = tables(spark)
    rows = {(r.Date, r.Home): r for r in mt.goals_per_match(goals).collect()}
    times = [g.Time for g in rows[("2026-06-11", "Aland")].goals_detail]
    assert times == ["9", "45+1", "90", "90+1", "100"]
    assert [g.Time for g in rows[("2026-06-13", "Borea")].goals_detail] == [None]


def test_enrichment_keeps_every_match_and_nulls_unknowns(spark):
    matches, goals, countries = tables(spark)
    rows = mt.enrich_matches(matches, goals, countries).collect()
    assert len(rows) == matches.count()
    by_key = {(r.Date, r.Home, r.Away): r for r in rows}
    draw = by_key[("2026-06-12", "Corvo", "Aland")]
    assert draw.goals_detail is None and draw.Home_Rank == "5" and draw.Home_Group == "B"
    unknown = by_key[("2026-06-13", "Borea", "Dunmar")]
    assert unknown.Away_Rank is None and unknown.Home_Rank == "40"
    assert list(mt.enrich_matches(matches, goals, countries).columns[:4]) == ["Away", "Home", "Date", "Stage"]


def test_orphan_goal_gets_the_match_a_day_away(spark):
    matches, goals, _ = tables(spark)
    rows = mt.orphan_goals(goals, matches).collect()
    assert [(r.Date, r.candidate_date) for r in rows] == [("2026-06-12", "2026-06-13")]


def test_winners_and_upsets(spark):
    matches, _, countries = tables(spark)
    winners = {(r.Date, r.Home): (r.winner, r.decided_by) for r in mt.match_winners(matches).collect()}
    assert winners[("2026-06-11", "Aland")] == ("Aland", "regular")
    assert winners[("2026-06-12", "Corvo")] == (None, "draw")
    assert winners[("2026-07-01", "Aland")] == ("Aland", "penalties")
    assert ("2026-07-02", "Borea") not in winners
    assert mt.ranking_upsets(matches, countries).count() == 1


def test_standings_count_repeated_rows_once(spark):
    matches, _, countries = tables(spark)
    table = {r.team: r for r in mt.group_standings(matches, countries).collect()}
    assert (table["Aland"].played, table["Aland"].points, table["Aland"].grp) == (2, 4, "A")
    assert (table["Dunmar"].won, table["Dunmar"].grp) == (1, None)


def test_rejected_rows_and_unknown_teams(spark):
    matches, _, countries = tables(spark)
    reasons = {(r.Date, r.reason, r.copies) for r in mt.rejected_match_rows(matches).collect()}
    assert reasons == {("2026-06-13", "duplicate_key", 2), ("2026-07-02", "bad_integer", 1)}
    assert {(r.team, r.matches) for r in mt.unknown_teams(matches, countries).collect()} == {("Dunmar", 2)}


def test_minute_bands_and_reconciliation(spark):
    matches, goals, _ = tables(spark)
    bands = {r.band: (r.goals, r.stoppage_goals) for r in mt.goal_minute_distribution(goals).collect()}
    assert bands["31-45"] == (1, 1) and bands["91-105"] == (1, 0) and bands["unknown"] == (1, 0)
    rec = {(r.Date, r.Home): r for r in mt.score_reconciliation(matches, goals).collect()}
    first = rec[("2026-06-11", "Aland")]
    assert (first.home_listed, first.away_listed, first.consistent) == (4, 1, False)
    assert rec[("2026-06-12", "Corvo")].consistent is True


def test_typed_load_writes_all_tables_and_the_report(spark, scratch):
    from touchline.plans.match_job import load_typed_match_tables

    matches, goals, countries = tables(spark)
    out = f"{scratch}/typed"
    typed = load_typed_match_tables(spark, matches, goals, countries, out)
    assert typed.count() == matches.count()
    assert dict(typed.dtypes)["Home_goals"] == "int" and dict(typed.dtypes)["Date"] == "date"
    assert [r.Home_goals for r in typed.where("Date = '2026-07-02'").collect()] == [None]
    assert dict(spark.read.parquet(f"{out}/countries").dtypes)["World_ranking"] == "int"
    assert dict(spark.read.parquet(f"{out}/goals").dtypes)["Date"] == "date"
    assert spark.read.parquet(f"{out}/rejected").count() == 2
