"""Match reports and forecasts over made-up matches, goals and tweets."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from touchline.operators.forecast import match_forecast
from touchline.plans.match_job import load_match_reports
from touchline.schemas import GOAL_COLUMNS, MATCH_COLUMNS


def table(spark, columns, rows):
    return spark.createDataFrame([[row.get(c) for c in columns] for row in rows], ", ".join(f"`{c}` string" for c in columns))


def test_reports_join_result_goals_and_tweets(spark, scratch):
    match = lambda date, home, away, hg, ag: {"Date": date, "Stage": "Final", "Home": home, "Away": away, "Home_goals": hg, "Away_goals": ag}
    matches = table(spark, MATCH_COLUMNS, [match("2018-07-15", "france ", "Croatia", "2", "1"), match("2018-07-14", "Belgium", "Atlantis", "0", "0")])
    goal = lambda date, time, team: {"Date": date, "Home": "France", "Away": "Croatia", "Time": time, "Player_scored": f"p{time}", "Team_scored": team}
    goals = table(spark, GOAL_COLUMNS, [goal("2018-07-15", "90+1", "France"), goal("2018-07-15", "9", "France"), goal("2018-07-16", "28", "Croatia")])
    countries = spark.createDataFrame([("France", "7"), ("Croatia", "20"), ("Belgium", None)], "Country string, World_ranking string")
    tweets = spark.createDataFrame(
        [
            ("2018-07-15", "Go France!", 3, None), ("2018-07-15", "France v Croatia", 3, None), ("2018-07-15", "croatia", None, None),
            ("2018-07-15", "RT France", 99, "1"), ("2018-07-14", "France tomorrow", 50, None), ("2018-07-15", "nothing", 70, None),
        ],
        "date_only string, text string, retweet_count long, is_retweet_id string",
    ).withColumn("hashtags", F.array().cast("array<string>"))
    got = {r.home: r for r in load_match_reports(spark, matches, goals, countries, tweets, f"{scratch}/out").collect()}
    final, other = got["France"], got["Belgium"]
    assert (final.match_date, final.winner, final.home_rank, final.away_rank) == (dt.date(2018, 7, 15), "France", 7, 20)
    assert [tuple(g) for g in final.goals] == [("9", "p9", "France", 1, 0), ("28", "p28", "Croatia", 1, 1), ("90+1", "p90+1", "France", 2, 1)]
    assert (final.tweets, final.top_tweet) == (4, "France v Croatia")
    assert tuple(other)[6:] == (None, None, None, None, 0, None) and (other.home_goals, other.away_goals) == (0, 0)


def season(spark, days, result):
    """Ten matches a day among 20 made-up teams; ``result`` gives both scores."""
    rng, rows = random.Random(4), []
    for day in range(days):
        teams = rng.sample(range(20), 20)
        for home, away in zip(teams[::2], teams[1::2]):
            hg, ag = result(home, away, rng)
            rows.append({"Date": str(dt.date(2018, 1, 1) + dt.timedelta(day)), "Home": f"t{home}", "Away": f"t{away}", "Home_goals": str(hg), "Away_goals": str(ag)})
    return rows


def losses(spark, rows):
    """Mean loss of the forecast, and of the outcomes' shares among earlier matches, from the 200th match on."""
    got = {(r.Date, r.Home): r for r in match_forecast(table(spark, MATCH_COLUMNS, rows)).collect()}
    assert len(got) == len(rows)
    ours, plain, counts, today = [], [], [0, 0, 0], []
    for i, row in enumerate(rows):
        r = got[row["Date"], row["Home"]]
        chances = (r.home_chance, r.draw_chance, r.away_chance)
        assert min(chances) > 0 and sum(chances) == pytest.approx(1)
        hg, ag = int(row["Home_goals"]), int(row["Away_goals"])
        outcome = 0 if hg > ag else 1 if hg == ag else 2
        if i >= 200:
            ours.append(-math.log(chances[outcome]))
            plain.append(-math.log(counts[outcome] / sum(counts)))
        today.append(outcome)
        if i % 10 == 9:
            for o in today:
                counts[o] += 1
            today = []
    return sum(ours) / len(ours), sum(plain) / len(plain)


@pytest.mark.parametrize("days", [30, 100])
def test_forecasts_learn_strength_and_are_not_fooled_by_chance(spark, days):
    ours, plain = losses(spark, season(spark, days, lambda home, away, rng: (int(home > away), int(home < away))))
    assert ours < plain - 0.1
    ours, plain = losses(spark, season(spark, days, lambda home, away, rng: rng.choice([(1, 0), (1, 0), (0, 0), (0, 1)])))
    assert ours < plain + 0.02


def test_forecasts_only_use_earlier_days(spark):
    rows = season(spark, 12, lambda home, away, rng: (rng.randrange(3), rng.randrange(3)))
    changed = [dict(r, Home_goals="9") if r["Date"] >= "2018-01-10" else r for r in rows]
    before, after = ({tuple(r) for r in match_forecast(table(spark, MATCH_COLUMNS, x)).where("Date <= '2018-01-10'").collect()} for x in (rows, changed))
    assert before == after and len(before) == 100
