"""The serving table against a plain count of each choice's tweets."""

import os
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from touchline.functions.text import STOP_WORDS_V2
from touchline.plans import reports
from touchline.plans.serving import serving_table
from touchline.plans.tables import curated


def client(source):
    found = re.search(r">([^\n]*?)</a>", source or "")
    return found[1] if found else "Unknown" if source is None else source


def ranked(counts, k):
    return [(item, n, i + 1) for i, (item, n) in enumerate(sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:k])]


def panels(tweets):
    """``(panel, item): (value, position, pct)`` of a list of tweets."""
    n = len(tweets)
    out = {("kpis", "tweets"): (n, None, None)}
    out["kpis", "users"] = (len({t.user_handle for t in tweets} - {None}), None, None)
    out["kpis", "retweets"] = (sum(t.retweet_count or 0 for t in tweets), None, None)
    out["kpis", "locations"] = (len({t.user_location for t in tweets} - {None}), None, None)
    for day, c in Counter(t.date_only for t in tweets if t.date_only).items():
        out["daily_volume", day] = (c, None, None)
    for lang, c in Counter(t.lang for t in tweets).items():
        out["language_distribution", lang] = (c, None, 100 * c / n)
    for tag, c, i in ranked(Counter(h for t in tweets for h in t.hashtags or [] if h is not None), 15):
        out["hashtag_share", tag] = (c, i, 100 * c / n)
    words = Counter(w for t in tweets for w in re.findall(r"\w+", t.text.lower()) if len(w) > 3 and w not in STOP_WORDS_V2 and not w.isdigit())
    for word, c, i in ranked(words, 20):
        out["keywords_word_runs", word] = (c, i, None)
    clients = ranked(Counter(client(t.source) for t in tweets), 8)
    for name, c, i in clients:
        out["source_top_share", name] = (c, i, 100 * c / sum(x[1] for x in clients))
    best = sorted(tweets, key=lambda t: (t.retweet_count is None, -(t.retweet_count or 0), t.tweet_id is None, t.tweet_id or ""))[:10]
    for user in {t.user_handle for t in best}:
        out["retweet_impact", user] = (sum(t.retweet_count or 0 for t in best if t.user_handle == user), None, None)
    for place, c, i in ranked(Counter(t.user_location for t in tweets if t.user_location is not None), 10):
        out["top_locations", place] = (c, i, None)
    return out


@pytest.mark.parametrize("source", ["store", "empty"])
def test_every_choice_equals_a_plain_count(spark, data_root, source):
    tables_dir = os.path.join(data_root, "sf0.001")
    tweets = curated(spark, tables_dir)
    if source == "store":
        got, rows = reports.dashboard_serving_table(spark, tables_dir).collect(), tweets.collect()
    else:
        got, rows = serving_table(tweets.where("false")).collect(), []
    by_choice = defaultdict(dict)
    for r in got:
        assert (r.panel, r.item) not in by_choice[r.choice, r.include_retweets]
        by_choice[r.choice, r.include_retweets][r.panel, r.item] = (r.value, r.position, r.pct)
    assert len(by_choice) == 14
    for size in (1, 2, 3):
        for langs in combinations(("en", "fr", "pt"), size):
            for retweets in (True, False):
                chosen = [t for t in rows if t.lang in langs and (retweets or t.is_retweet_id is None)]
                want = panels(chosen)
                found = by_choice[",".join(langs), retweets]
                assert found.keys() == want.keys()
                for key, (value, position, pct) in want.items():
                    assert found[key] == (value, position, pct if pct is None else pytest.approx(pct)), key
