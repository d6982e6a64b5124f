"""Laws that tie reports together, checked on the sf0.01 tables."""

import os

import pytest
from pyspark.sql import functions as F

from touchline.__main__ import report_names
from touchline.operators import tweet_metrics as tm
from touchline.plans import reports, tables


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _sum(df, col):
    return df.agg(F.coalesce(F.sum(col), F.lit(0))).first()[0]


def test_counts_add_up_to_the_selection(spark, tables_dir):
    sel = tables.selection(spark, tables_dir)
    total = sel.count()
    dated = sel.where(F.col("date_only").isNotNull()).count()
    assert _sum(tm.daily_volume(sel), "tweets") == dated
    assert _sum(tm.language_distribution(sel), "tweets") == total
    assert _sum(tm.client_app_frequency(sel), "tweets") == total
    assert abs(_sum(tm.language_distribution(sel), "pct") - 100.0) < 1e-9
    assert tm.headline_figures(sel).first().tweets == total


def test_per_language_breakdowns_agree(spark, tables_dir):
    sel = tables.selection(spark, tables_dir)
    langs = {r.lang: r.tweets for r in tm.language_distribution(sel).collect()}
    by_client = tm.client_app_by_language(sel).groupBy("lang").agg(F.sum("tweets").alias("t"))
    assert {r.lang: r.t for r in by_client.collect()} == langs
    assert {r.lang: r.tweets for r in tm.headline_figures_by_language(sel).collect()} == langs


def test_daily_reports_agree(spark, tables_dir):
    sel = tables.selection(spark, tables_dir)
    days = {r.date_only: r.tweets for r in tm.daily_volume(sel).collect()}
    assert {r.date_only: r.tweets for r in tm.daily_figures(sel).collect()} == days
    shares = tm.language_daily_volume(sel).groupBy("date_only").agg(F.sum("pct_of_day").alias("p"))
    assert all(abs(r.p - 100.0) < 1e-9 for r in shares.collect())


def test_rejects_and_curated_cover_every_eligible_line(spark, tables_dir):
    lines = tables.capture_lines(spark, tables_dir)
    eligible = lines.where(
        F.col("file_name").endswith(".json") & ~F.col("file_name").startswith(".")
    ).count()
    rejects = reports.raw_line_rejects(spark, tables_dir).count()
    assert rejects + reports.tweets_curated(spark, tables_dir).count() == eligible


def test_enrichment_keeps_every_match_row(spark, tables_dir):
    matches = tables.match_results(spark, tables_dir).count()
    assert reports.matches_with_goals(spark, tables_dir).count() == matches


def test_top_reports_are_cuts_of_the_full_counts(spark, tables_dir):
    sel = tables.selection(spark, tables_dir)
    full = {r.location: r.tweets for r in tm.location_frequency(sel).collect()}
    top = tm.top_locations(sel).collect()
    assert all(full[r.location] == r.tweets for r in top)
    assert sorted(full.values(), reverse=True)[: len(top)] == [r.tweets for r in top]


@pytest.mark.parametrize("name", report_names())
def test_every_report_runs_on_the_odd_tables(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    df = getattr(reports, name)(spark, odd)
    assert df.columns and df.count() >= 0


def test_match_day_hashtags_split_every_occurrence(spark, tables_dir):
    sel = tables.selection(spark, tables_dir)
    dated = sel.where(F.col("date_only").isNotNull())
    split = reports.match_day_hashtags(spark, tables_dir)
    total = {r.hashtag: r.occurrences for r in tm.hashtag_frequency(dated).collect()}
    got = {r.hashtag: r.match_day_occurrences + r.other_day_occurrences for r in split.collect()}
    assert got == total


def test_dashboard_panels_agree_with_the_reports(spark, tables_dir):
    panels = reports.dashboard_v2_refresh(spark, tables_dir)
    head = {r.item: r.value for r in panels.where("panel = 'headline'").collect()}
    kpis = reports.kpis(spark, tables_dir).first()
    assert head == {"tweets": kpis.tweets, "users": kpis.users, "retweets": kpis.retweets, "locations": kpis.locations}
    top = [r.item for r in panels.where("panel = 'hashtag_share'").orderBy("position").collect()]
    assert top == [r.hashtag for r in reports.hashtag_share(spark, tables_dir).collect()]
