"""Dashboard refreshes: every panel against its own report over the same selection."""

import os

import pytest

from touchline.operators import tweet_metrics as tm
from touchline.operators.selection import select_tweets
from touchline.plans import reports, tables

# The column that names a panel's items, the one that holds their values, and the report.
SHARED = {
    "daily_volume": ("date_only", "tweets", tm.daily_volume),
    "language_distribution": ("lang", "tweets", tm.language_distribution),
    "hashtag_share": ("hashtag", "occurrences", tm.hashtag_share),
    "source_top_share": ("client", "tweets", tm.source_top_share),
}
FIRST = {
    "dominant_language": ("lang", None, tm.dominant_language),
    "keywords": ("word", "frequency", tm.keywords_whitespace),
    "source_share": ("client", "tweets", tm.source_share),
}
SECOND = {
    "keywords": ("word", "frequency", tm.keywords_word_runs),
    "top_retweeted": ("tweet_id", "retweet_count", tm.top_retweeted),
    "top_tweet_captions": ("title", None, lambda sel: tm.top_tweet_captions(tm.top_retweeted(sel))),
    "retweet_impact": ("user_handle", "retweets", lambda sel: tm.retweet_impact(tm.top_retweeted(sel))),
    "top_locations": ("location", "tweets", tm.top_locations),
    "leading_location": ("location", "tweets", tm.leading_location),
}


def _check(refreshed, selected, panels):
    found = {}
    for r in refreshed.collect():
        found.setdefault(r.panel, []).append((r.item, r.value))
    head = tm.headline_figures(selected).first()
    assert dict(found.pop("headline")) == {c: head[c] for c in ("tweets", "users", "retweets", "locations")}
    assert found.keys() == panels.keys()
    for name, (item, value, report) in panels.items():
        want = [(str(r[item]), r[value] if value else None) for r in report(selected).collect()]
        assert sorted(found[name], key=str) == sorted(want, key=str), name


def _selected(spark, tables_dir, *choice):
    return select_tweets(tables.curated(spark, tables_dir), *choice, extra_columns=["tweet_id"])


@pytest.mark.parametrize("langs", [None, ["fr"]])
def test_first_dashboard(spark, data_root, langs):
    folder = os.path.join(data_root, "sf0.001")
    _check(reports.dashboard_v1_refresh(spark, folder, langs), _selected(spark, folder, langs), SHARED | FIRST)


@pytest.mark.parametrize("choice", [(None, True), (["en", "pt"], False)])
def test_second_dashboard(spark, data_root, choice):
    folder = os.path.join(data_root, "sf0.001")
    refreshed = reports.dashboard_v2_refresh(spark, folder, *choice)
    _check(refreshed, _selected(spark, folder, *choice), SHARED | SECOND)
    plan = refreshed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") <= 8  # the panels about top tweets and locations scan no store
