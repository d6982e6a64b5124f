"""Repair of the match history and the form guide, on made-up matches."""

from touchline.operators.match_history import match_form_guide, match_summaries, repair_match_history
from touchline.schemas import COUNTRY_COLUMNS, GOAL_COLUMNS, MATCH_COLUMNS, all_strings


def frame(spark, columns, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], all_strings(columns))


def match(date, home, away, score="1-0", **more):
    goals = dict(zip(("Home_goals", "Away_goals"), score.split("-")))
    return {"Date": date, "Stage": "Friendly", "Home": home, "Away": away} | goals | more


def goal(date, home, away, team, time="5"):
    return {"Date": date, "Home": home, "Away": away, "Team_scored": team, "Time": time}


def test_every_row_is_used_or_set_aside(spark):
    countries = frame(spark, COUNTRY_COLUMNS, [{"Country": c} for c in ("Harti Ve", "Ñora", "Twin", "TWIN", "Sele")])
    matches = [
        match("2026-06-10", " harti ve ", "ÑORA", "2-1"), match("2026-06-10", "Harti Ve", "Ñora", "2-1"),  # alike once repaired
        match("2026-06-12", "Sele", "twin", "0-0"), match("2026-06-14", "Sele", "twin", "1-0"),
        match("2026-06-20", "Sele", "Ñora", "1-0"), match("2026-06-20", "Sele", "Ñora", "2-0"),  # two scores
        match("2026-02-30", "Sele", "Ñora"), match("2026-06-21", "Sele", "Ñora", "x-0"), match("2026-06-22", "Elsewhere", "Ñora"),
    ]
    goals = [
        goal("2026-06-10", "Harti Ve ", "Ñora", "harti ve"), goal("2026-06-11", "Harti Ve", "Ñora", "Harti Ve", "9"),
        goal("2026-06-09", "Harti Ve", "Ñora", "Ñora"), goal("2026-06-09", "Harti Ve", "Ñora", "ñora "),  # alike once repaired
        goal("2026-06-13", "Sele", "twin", "Sele"),  # between two matches
        goal("2026-06-15", "Sele", "twin", "Sele"), goal("2026-06-15", "twin", "Sele", "Sele"), goal("bad", "Sele", "twin", "Sele"),
        goal("2026-06-20", "Sele", "Ñora", "Sele"),
    ]
    history = repair_match_history(frame(spark, MATCH_COLUMNS, matches), frame(spark, GOAL_COLUMNS, goals), countries)
    got = {(str(r.match_date), r.home, r.away): tuple(r)[4:] for r in match_summaries(history.matches, history.goals).collect()}
    assert got == {
        ("2026-06-10", "Harti Ve", "Ñora"): (2, 1, 2, 1, 2),
        ("2026-06-12", "Sele", "twin"): (0, 0, 0, 0, 0),
        ("2026-06-14", "Sele", "twin"): (1, 0, 1, 0, 1),
        ("2026-06-22", "Elsewhere", "Ñora"): (1, 0, 0, 0, 0),
    }
    assert sorted(r.reason for r in history.unclear_matches.collect()) == ["date", "repeated_key", "repeated_key", "score"]
    assert history.matches.count() + history.unclear_matches.count() == len(matches) - 1
    assert history.goals.count() == 4 and history.unclear_goals.count() == 4


def test_form_counts_only_earlier_days(spark):
    shootout = {"Penalties": "Y", "Home_PK_made": "3", "Away_PK_made": "4"}
    rows = [match(f"2026-06-0{d}", *teams, score) for d, teams, score in (
        (1, "AB", "1-0"), (2, "BA", "1-1"), (3, "AC", "0-2"), (3, "AB", "5-0"), (4, "CA", "0-1"), (6, "AD", "1-0"),
    )]
    rows += [match("2026-06-05", "A", "B", "2-2", **shootout), match("x", "A", "B"), match("2026-06-05", "A", "A"), match("2026-06-07", "B", "A", "?-1")]
    got = {(r.Date[-1], r.Home, r.Away): tuple(r)[3:] for r in match_form_guide(frame(spark, MATCH_COLUMNS, rows)).collect()}
    assert got == {
        ("1", "A", "B"): ("", "", 0, 0, 0),
        ("2", "B", "A"): ("L", "W", 1, 0, 1),
        ("3", "A", "C"): ("DW", "", 0, 0, 0),
        ("3", "A", "B"): ("DW", "DL", 2, 1, 0),
        ("4", "C", "A"): ("W", "LWDW", 1, 1, 0),
        ("5", "A", "B"): ("WLWDW", "LDL", 3, 2, 0),
        ("6", "A", "D"): ("LWLWD", "", 0, 0, 0),
    }
    later = rows + [match("2026-07-01", "A", "B", "9-0")]
    assert {(r.Date[-1], r.Home, r.Away): tuple(r)[3:] for r in match_form_guide(frame(spark, MATCH_COLUMNS, later)).where("Date < '2026-07'").collect()} == got
