"""Physical plans: no Python evaluation, pushed-down scans and top-k without a full sort."""

import os

import pytest

from touchline.plans import reports

NAMES = [
    "kpis", "daily_kpis", "hashtag_share", "keywords_whitespace", "keywords_word_runs",
    "source_share", "top_retweeted", "user_summary", "hashtag_cooccurrence",
    "approx_top_hashtags", "goals_per_match", "group_standings", "orphan_goals",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_reports_stay_in_the_jvm(spark, data_root, name):
    plan = _plan(getattr(reports, name)(spark, os.path.join(data_root, "sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_top_k_is_take_ordered(spark, data_root):
    plan = _plan(reports.hashtag_share(spark, os.path.join(data_root, "sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_capture_scan_reads_only_needed_columns(spark, data_root):
    df = reports.daily_volume(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(df)
    assert "ReadSchema: struct<file_name:string,line:string>" in plan


def test_match_scan_pushes_filters(spark, data_root):
    plan = _plan(reports.group_standings(spark, os.path.join(data_root, "sf0.01")))
    scan = [line for line in plan.split("\n") if "match_results.parquet" in line][0]
    assert "StringStartsWith(Stage,Group-)" in scan


def test_each_line_is_parsed_once(spark, data_root):
    plan = _plan(reports.tweets_curated(spark, os.path.join(data_root, "sf0.01")))
    assert plan.count("from_json(") == 1


@pytest.mark.parametrize("name", ["keywords_word_runs", "keywords_by_language", "tweet_sentiment"])
def test_texts_are_tokenised_once(spark, data_root, name):
    plan = _plan(getattr(reports, name)(spark, os.path.join(data_root, "sf0.01")))
    assert plan.count("regexp_extract_all(") == 1


def test_per_group_top_k_limits_before_the_shuffle(spark, data_root):
    plan = _plan(reports.hashtag_daily_trend(spark, os.path.join(data_root, "sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize(
    "name",
    [
        "hashtag_share", "source_share", "source_top_share", "top_users_by_tweets",
        "language_distribution", "language_daily_volume", "kpis", "retweet_cascades",
        "rumour_propagation", "bot_account_detection",
    ],
)
def test_reports_read_the_capture_lines_once(spark, data_root, name):
    df = getattr(reports, name)(spark, os.path.join(data_root, "sf0.01"))
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("tweet_lines.parquet") == 1
