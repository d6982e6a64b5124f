"""Approximate reports against exact counts: estimates stay within the stated bounds."""

import os


from touchline.operators import approx
from touchline.operators import tweet_metrics as tm
from touchline.operators.selection import select_tweets
from touchline.plans import tables
from tests.fixtures import edge_lines
from touchline.operators.curate import curate_tweets


def _selection(spark, data_root):
    return tables.selection(spark, os.path.join(data_root, "sf0.01"))


def test_distinct_estimates_within_three_percent(spark, data_root):
    sel = _selection(spark, data_root)
    exact = tm.headline_figures(sel).first()
    est = approx.approx_distinct_users(sel).first()
    assert abs(est.users_estimate - exact.users) <= 0.03 * exact.users
    assert abs(est.locations_estimate - exact.locations) <= 0.03 * exact.locations


def test_daily_estimates_within_three_percent(spark, data_root):
    sel = _selection(spark, data_root)
    exact = {r.date_only: r for r in tm.daily_figures(sel).collect()}
    rows = approx.approx_daily_distinct_users(sel).collect()
    assert {r.date_only for r in rows} == set(exact)
    for r in rows:
        assert r.tweets == exact[r.date_only].tweets
        assert abs(r.users_estimate - exact[r.date_only].users) <= 0.03 * exact[r.date_only].users


def test_empty_selection_estimates_zero(spark):
    empty = select_tweets(curate_tweets(edge_lines(spark)), langs=[])
    row = approx.approx_distinct_users(empty).first()
    assert (row.users_estimate, row.locations_estimate) == (0, 0)
    assert approx.approx_top_hashtags(empty).count() == 0


def _check_heavy_hitters(top, exact, key, k):
    n = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    kth = ranked[k - 1] if len(ranked) >= k else 0
    assert len(top) <= k
    for r in top:
        assert r[key] in exact
        assert abs(r.estimate - exact[r[key]]) <= 0.001 * n
    must = {w for w, c in exact.items() if c > kth + 0.002 * n}
    assert must <= {r[key] for r in top}
    assert [r.position for r in top] == list(range(1, len(top) + 1))


def test_heavy_hitter_bounds(spark, data_root):
    sel = _selection(spark, data_root)
    tags = {r.hashtag: r.occurrences for r in tm.hashtag_frequency(sel).collect()}
    _check_heavy_hitters(approx.approx_top_hashtags(sel).collect(), tags, "hashtag", 15)
    words = {r.word: r.frequency for r in tm.keyword_frequency(tm.word_run_words(sel)).collect()}
    _check_heavy_hitters(approx.approx_top_keywords(sel).collect(), words, "word", 20)
