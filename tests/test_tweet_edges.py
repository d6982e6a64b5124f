"""Curation and dashboard reports on hand-written edge lines."""

import datetime as dt

from pyspark.sql import functions as F

from tests.fixtures import capture_frame, edge_lines
from touchline.operators import tweet_metrics as tm
from touchline.operators.curate import curate_tweets, reject_lines
from touchline.operators.selection import select_tweets


def _curated(spark):
    return curate_tweets(edge_lines(spark))


def test_curation_keeps_tweets_with_text_in_ingest_languages(spark):
    rows = _curated(spark).orderBy("tweet_id").collect()
    assert [r.tweet_id for r in rows] == ["1", "2", "3", "4"]
    first, second, third, fourth = rows
    assert first.hashtags == ["Final"] and third.hashtags == []
    assert third.is_retweet_id == "1" and third.retweet_count is None
    assert second.timestamp == dt.datetime(2018, 6, 15, 2, 30)
    assert second.date_only == "2018-06-15"
    assert fourth.timestamp is None and fourth.date_only is None
    assert first.user_location == "Paris" and second.user_location is None


def test_rejects_give_the_first_reason_and_complete_the_count(spark):
    lines = edge_lines(spark)
    rejects = {r.line_no: r.reason for r in reject_lines(lines).collect()}
    assert rejects == {5: "language", 6: "no_text", 7: "notice", 8: "malformed"}
    assert len(rejects) + curate_tweets(lines).count() == lines.count()


def test_files_outside_the_capture_rule_are_ignored(spark):
    tweet = '{"id_str":"9","text":"x","lang":"en"}'
    names = [".hidden.json", "a.json.tmp", "b.JSON", "notes_1.txt", "ok.json"]
    lines = capture_frame(spark, {name: [tweet] for name in names})
    assert [r.tweet_id for r in curate_tweets(lines).collect()] == ["9"]
    assert reject_lines(lines).count() == 0


def test_headline_figures(spark):
    row = tm.headline_figures(select_tweets(_curated(spark))).first()
    assert (row.tweets, row.users, row.retweets, row.locations) == (4, 3, 19, 2)
    assert row.retweets_label == "19"
    assert tm.dominant_language(select_tweets(_curated(spark))).first().lang == "EN"


def test_empty_selection_gives_zeros_and_empty_lists(spark):
    empty = select_tweets(_curated(spark), langs=[])
    row = tm.headline_figures(empty).first()
    assert (row.tweets, row.users, row.retweets, row.locations) == (0, 0, 0, 0)
    assert row.tweets_label == "0"
    assert tm.dominant_language(empty).first().lang is None
    assert tm.hashtag_share(empty).count() == 0
    assert tm.language_distribution(empty).count() == 0


def test_retweet_switch(spark):
    originals = select_tweets(_curated(spark), include_retweets=False)
    assert originals.count() == 3


def test_daily_volume_skips_undated_rows(spark):
    rows = tm.daily_volume(select_tweets(_curated(spark))).collect()
    assert [(r.date_only, r.tweets) for r in rows] == [("2018-06-14", 1), ("2018-06-15", 2)]


def test_hashtag_share_counts_occurrences_over_all_tweets(spark):
    rows = tm.hashtag_share(select_tweets(_curated(spark))).collect()
    assert [(r.position, r.hashtag, r.occurrences, r.pct, r.pct_label) for r in rows] == [
        (1, "Final", 3, 75.0, "75.0%"),
        (2, "final", 1, 25.0, "25.0%"),
    ]


def test_keywords_first_version(spark):
    rows = tm.keywords_whitespace(select_tweets(_curated(spark))).collect()
    got = {r.word: r.frequency for r in rows}
    assert got == {
        "goal": 3,
        "": 1,
        "2018": 1,
        "allez": 1,
        "https://t.co/abcd": 1,
        "seleção": 1,
        "that": 1,
        "équipe": 1,
    }
    assert rows[0].word == "goal" and rows[0].position == 1


def test_keywords_second_version(spark):
    rows = tm.keywords_word_runs(select_tweets(_curated(spark))).collect()
    got = {r.word: r.frequency for r in rows}
    assert got == {"goal": 3, "abcd": 1, "allez": 1, "final": 1, "seleção": 1, "équipe": 1}


def test_client_apps_and_locations(spark):
    sel = select_tweets(_curated(spark))
    clients = {r.client: r.tweets for r in tm.client_app_frequency(sel).collect()}
    assert clients == {"Phone": 2, "Unknown": 1, "web": 1}
    locations = {r.location: r.tweets for r in tm.location_frequency(sel).collect()}
    assert locations == {"Paris": 2, "paris": 1}
    assert tm.leading_location(sel).first().location == "Paris"


def test_most_retweeted_order_and_captions(spark):
    sel = select_tweets(_curated(spark), extra_columns=["tweet_id"])
    top = tm.top_retweeted(sel)
    assert [r.tweet_id for r in top.collect()] == ["4", "1", "2", "3"]
    captions = tm.top_tweet_captions(top).collect()
    assert captions[0].title == "\U0001f4e2 cy - 9 Retweets"
    assert captions[3].title == "\U0001f4e2 ana - 0 Retweets"
    assert captions[1].caption.endswith("Langue : FR | \U0001f4f1 Source : Phone")
    impact = [(r.user_handle, r.retweets) for r in tm.retweet_impact(top).collect()]
    assert impact == [("ana", 5), ("bob", 5), ("cy", 9)]


def test_user_summary(spark):
    rows = {r.user_handle: r for r in tm.user_summary(_curated(spark)).collect()}
    ana = rows["ana"]
    assert (ana.nb_tweets, ana.followers_count) == (2, 10)
    assert ana.all_hashtags == [["Final"], []]


def test_source_top_share_sums_to_100(spark):
    rows = tm.source_top_share(select_tweets(_curated(spark))).collect()
    assert abs(sum(r.pct for r in rows) - 100.0) < 1e-9


def test_percent_label_rounds_half_even_on_binary_value(spark):
    from touchline.functions.labels import percent_label

    values = [6.25, 0.05, 0.15, 12.345, 1234.56, 100.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(percent_label(F.col("v"))).collect()]
    assert got == [f"{v:.1f}%" for v in values]


def test_repartitioning_changes_no_result(spark):
    sel = select_tweets(_curated(spark))
    a = sorted(tm.hashtag_frequency(sel).collect())
    b = sorted(tm.hashtag_frequency(sel.repartition(7)).collect())
    assert a == b
