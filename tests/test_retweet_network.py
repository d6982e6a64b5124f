"""Influence and coordination of accounts against plain versions, on small made-up retweets."""

import datetime as dt
import json
import random
from collections import defaultdict
from itertools import combinations

import pytest

from touchline.operators import retweet_network
from touchline.operators.curate import retweeted_authors
from touchline.operators.retweet_network import account_influence, coordinated_accounts


def plain_influence(pairs, damping=0.85):
    links = {(a, b) for a, b in pairs if a and b and a != b}
    names = sorted({n for link in links for n in link})
    sent, received = defaultdict(list), defaultdict(int)
    for a, b in links:
        sent[a].append(b)
        received[b] += 1
    x = dict.fromkeys(names, 1 / len(names))
    for _ in range(400):
        idle = sum(x[n] for n in names if not sent[n])
        new = dict.fromkeys(names, (1 - damping + damping * idle) / len(names))
        for a in names:
            for b in sent[a]:
                new[b] += damping * x[a] / len(sent[a])
        x = new
    return {n: (received[n], x[n]) for n in names}


def graphs():
    rng = random.Random(8)
    mixed = [(f"u{rng.randrange(60)}", f"u{int(rng.random() ** 3 * 60)}") for _ in range(250)]
    hot = [("relay", f"u{i}") for i in range(130)] + [(f"u{i}", "relay") for i in range(0, 130, 9)]
    return {
        "mixed with one account behind a third of all links": mixed + hot + mixed[:40] + [(None, "u1"), ("u1", None), ("u2", "u2")],
        "a circle": [("a", "b"), ("b", "c"), ("c", "a"), ("C", "a")],
        "nobody does both": [("a", "star"), ("b", "star"), ("b", "other")],
        "two that only retweet each other": [("a", "b"), ("b", "a")],
    }


@pytest.mark.parametrize("name", graphs())
def test_influence_equals_a_plain_solver(spark, name):
    pairs = graphs()[name]
    want = plain_influence(pairs)
    rows = account_influence(spark.createDataFrame(pairs, "user_handle string, retweeted_handle string")).collect()
    assert len(rows) == len(want) and sum(r.influence for r in rows) == pytest.approx(1, abs=1e-9)
    for r in rows:
        assert r.retweeted_by == want[r.account][0]
        assert r.influence == pytest.approx(want[r.account][1], rel=0.001)


def test_no_links_give_no_accounts(spark):
    empty = spark.createDataFrame([("a", None), ("a", "a")], "user_handle string, retweeted_handle string")
    assert account_influence(empty).count() == 0


def test_accounts_are_never_sent_through_the_driver(spark, monkeypatch):
    plans, stage = [], retweet_network.stage

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df)

    monkeypatch.setattr(retweet_network, "stage", noted)
    pairs = graphs()["mixed with one account behind a third of all links"]
    account_influence(spark.createDataFrame(pairs, "user_handle string, retweeted_handle string"))
    assert any("SortMergeJoin" in plan for plan in plans) and not any("BroadcastHashJoin" in plan for plan in plans)


def test_links_come_from_curated_retweets_only(spark):
    from tests.fixtures import capture_frame

    line = lambda **more: json.dumps({"text": "x", "lang": "en", "user": {"screen_name": "ana"}} | more)
    retweet = {"retweeted_status": {"id_str": "7", "user": {"screen_name": "bob"}}}
    lines = [line(**retweet), line(), line(lang="es", **retweet), line(text=None, **retweet), line(retweeted_status={"user": 3}), "{broken"]
    found = retweeted_authors(capture_frame(spark, {"a.json": lines, "b.txt": lines}))
    assert sorted(map(tuple, found.collect()), key=str) == [("ana", "bob"), ("ana", None), ("ana", None)]


def test_coordination_equals_all_pairs(spark):
    """One original has a third of all retweets, and one account another third."""
    rng = random.Random(4)
    start = dt.datetime(2026, 6, 14, 15, 0)
    rows = [(f"u{rng.randrange(40)}", "viral", start + dt.timedelta(seconds=rng.randrange(1500))) for _ in range(150)]
    rows += [("relay", f"t{rng.randrange(30)}", start + dt.timedelta(seconds=rng.randrange(600))) for _ in range(150)]
    rows += [(f"u{rng.randrange(40)}", f"t{rng.randrange(30)}", start + dt.timedelta(seconds=rng.randrange(600))) for _ in range(150)]
    rows += [("a", o, start + dt.timedelta(seconds=s)) for o, s in (("p", 0), ("q", 59))]
    rows += [("B", o, start + dt.timedelta(seconds=s)) for o, s in (("p", 60), ("q", 120))]  # 60 and 61 seconds apart
    rows += rows[:30] + [(None, "p", start), ("a", None, start), ("a", "r", None)]
    times, originals = defaultdict(set), defaultdict(set)
    for who, what, at in rows:
        if who and what and at:
            times[who, what].add(at)
            originals[who].add(what)
    for least in (1, 2, 3):
        want = []
        for a, b in combinations(sorted(originals), 2):
            close = [o for o in originals[a] & originals[b] if any(abs((x - y).total_seconds()) <= 60 for x in times[a, o] for y in times[b, o])]
            if len(close) >= least:
                want.append((a, b, len(close), len(originals[a]), len(originals[b])))
        got = coordinated_accounts(spark.createDataFrame(rows, "user_handle string, is_retweet_id string, timestamp timestamp"), at_least=least)
        assert sorted(map(tuple, got.collect())) == sorted(want) and want


def test_busy_accounts_are_reduced_to_their_visits(spark, monkeypatch):
    """Two relays retweet one original every second for ten minutes, and another original once."""
    sizes, stage = [], retweet_network.stage

    def noted(df):
        staged = stage(df)
        sizes.append(staged.count())
        return staged

    monkeypatch.setattr(retweet_network, "stage", noted)
    start = dt.datetime(2026, 6, 14, 15, 0)
    rows = [(who, "viral", start + dt.timedelta(seconds=s)) for who in ("a", "b") for s in range(600)]
    rows += [("a", "calm", start), ("b", "calm", start + dt.timedelta(seconds=60)), ("c", "viral", start)]
    got = coordinated_accounts(spark.createDataFrame(rows, "user_handle string, is_retweet_id string, timestamp timestamp"))
    assert list(map(tuple, got.collect())) == [("a", "b", 2, 2, 2)]
    assert max(sizes) == 2 * 10 + 3
