"""Automated-account flags, sentiment and retweet propagation on small made-up inputs."""

import datetime as dt


from touchline.operators.accounts import bot_accounts, retweet_propagation
from touchline.operators.sentiment import team_sentiment, tweet_sentiment
from touchline.schemas import COUNTRY_COLUMNS, CURATED_TWEET, all_strings

T0 = dt.datetime(2026, 6, 14, 12, 0, 0)


def _tweet(i, user, minutes, source="web", retweet_of=None, text="match today", tags=None):
    ts = T0 + dt.timedelta(minutes=minutes)
    return (
        str(i), None, user, 10, None, text, "en", source, tags, 0, 0, retweet_of, None, ts,
        ts.strftime("%Y-%m-%d"),
    )


def test_bot_flags_automation_and_retweet_bursts_not_busy_posters(spark):
    # Made-up accounts: a relay bot, a retweet burster, a busy human and quiet humans.
    rows = [_tweet(i, "relay", i, source='<a href="x">AutoRelay</a>') for i in range(3)]
    rows += [_tweet(50, "reader", 0, source='<a href="x">Rapid Reader</a>')]
    rows += [_tweet(100 + i, "burster", i, retweet_of="1") for i in range(30)]
    rows += [_tweet(200 + i, "busy", i * 90) for i in range(30)]
    rows += [_tweet(300 + i, f"quiet{i}", i) for i in range(20)]
    flags = {r.user_handle: r.is_bot for r in bot_accounts(spark.createDataFrame(rows, CURATED_TWEET), min_tweets=20).collect()}
    assert flags["relay"] and flags["burster"] and not flags["reader"]
    assert not flags["busy"] and not flags["quiet0"]


def test_sentiment_scores_every_tweet_and_its_teams_and_matches(spark):
    # Made-up tweets mentioning made-up teams by word, by word pair and by hashtag.
    rows = [
        _tweet(1, "a", 0, text="Great win for Aland tonight"),
        _tweet(2, "b", 1, text="Terrible defeat, Borea Mar", tags=["GoAland"]),
        _tweet(3, "c", 2, text="nothing to see"),
        _tweet(4, "d", 60 * 24, text="boring", tags=["Gove"]),
    ]
    row = dict.fromkeys(COUNTRY_COLUMNS, "N")
    countries = spark.createDataFrame(
        [tuple({**row, "Country": name}[c] for c in COUNTRY_COLUMNS) for name in ("Aland", "Borea Mar", "Gove", "Gove")],
        all_strings(COUNTRY_COLUMNS),
    )
    matches = spark.createDataFrame(
        [("2026-06-14", "Aland", "Borea Mar"), ("2026-06-14", "Aland", "Borea Mar"), ("2026-06-14", "Gove", None)],
        "Date string, Home string, Away string",
    )
    scored = tweet_sentiment(spark.createDataFrame(rows, CURATED_TWEET), countries, matches)
    got = sorted((r.tweet_id, r.team or "", r.home or "", r.score, r.label) for r in scored.collect())
    assert got == [
        ("1", "", "", 2, "positive"),
        ("1", "Aland", "Aland", 2, "positive"),
        ("2", "", "", -2, "negative"),
        ("2", "Aland", "Aland", -2, "negative"),
        ("2", "Borea Mar", "Aland", -2, "negative"),
        ("3", "", "", 0, "neutral"),
        ("4", "", "", -1, "negative"),
        ("4", "Gove", "", -1, "negative"),
    ]
    assert {r.team: r.tweets for r in team_sentiment(scored).collect()} == {"Aland": 2, "Borea Mar": 1, "Gove": 1}


def test_propagation_reports_the_spread_of_each_original(spark):
    rows = [_tweet(1, "author", 0)]
    rows += [_tweet(10 + i, f"r{i}", 60 * h, retweet_of="1") for i, h in enumerate([0, 0, 0, 1, 5])]
    out = retweet_propagation(spark.createDataFrame(rows, CURATED_TWEET)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.original_author, r.retweets, r.active_hours) == ("author", 5, 3)
    assert (r.peak_hour_retweets, r.hours_to_half, r.hours_to_90pct) == (3, 0, 5)
