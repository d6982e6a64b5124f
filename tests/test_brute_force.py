"""Store jobs against plain-Python versions of the same rules, on the sf0.01 tables."""

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq

from touchline.operators.curate import curate_tweets
from touchline.plans import etl
from touchline.plans.tables import capture_lines, curated

LANGS = ("en", "fr", "pt")


def _number(name):
    """The number in a capture file's name; all names in these tables are alike otherwise."""
    return int(re.sub(r"\D", "", name))


def _python_curated(tables_dir):
    rows = pq.read_table(os.path.join(tables_dir, "tweet_lines.parquet")).to_pylist()
    out = []
    for r in rows:
        name = r["file_name"]
        if not name.endswith(".json") or name.startswith("."):
            continue
        try:
            obj = json.loads(r["line"])
        except ValueError:
            continue
        if not isinstance(obj, dict) or obj.get("text") is None or obj.get("lang") not in LANGS:
            continue
        user = obj.get("user") or {}
        tags = (obj.get("entities") or {}).get("hashtags")
        out.append(
            {
                **r,
                "tweet_id": obj.get("id_str"),
                "retweet_count": obj.get("retweet_count"),
                "user_handle": user.get("screen_name"),
                "followers": user.get("followers_count"),
                "hashtags": None if tags is None else [t.get("text") for t in tags],
                "timestamp": _tweet_time(obj.get("created_at")),
            }
        )
    return out


def _tweet_time(created_at):
    try:
        return dt.datetime.strptime(created_at, "%a %b %d %H:%M:%S %z %Y")
    except (TypeError, ValueError):
        return None


def test_curated_ids_match_a_python_parse(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    want = sorted((r["file_name"], r["tweet_id"] or "") for r in _python_curated(tables_dir))
    got = sorted(
        (r.file_name, r.tweet_id or "")
        for r in curate_tweets(capture_lines(spark, tables_dir), with_provenance=True).collect()
    )
    assert got == want


def test_upsert_keeps_the_last_delivery(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "sf0.01")
    latest = {}
    for r in _python_curated(tables_dir):
        if r["tweet_id"] is None:
            continue
        key = (r["arrived_at"], _number(r["file_name"]), r["file_name"], r["line_no"])
        if r["tweet_id"] not in latest or key > latest[r["tweet_id"]][0]:
            latest[r["tweet_id"]] = (key, r["retweet_count"], r["file_name"], r["line_no"])
    want = sorted((k, v[1]) for k, v in latest.items())
    out = etl.upsert_tweets(spark, capture_lines(spark, tables_dir), f"{scratch}/store")
    got = sorted((r.tweet_id, r.retweet_count) for r in out.collect())
    assert got == want


def test_upsert_file_by_file_equals_all_at_once(spark, data_root, scratch):
    from pyspark.sql import functions as F

    tables_dir = os.path.join(data_root, "sf0.01")
    lines = capture_lines(spark, tables_dir)
    files = [r.file_name for r in lines.select("file_name", "arrived_at").distinct().orderBy("arrived_at").collect()]
    store = f"{scratch}/one_by_one"
    for name in files:
        etl.upsert_tweets(spark, lines.where(F.col("file_name") == name), store)
    a = etl.read_upsert_store(spark, store)
    b = etl.upsert_tweets(spark, lines, f"{scratch}/all")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_capped_load_takes_files_in_natural_order(spark, data_root, scratch):
    tables_dir = os.path.join(data_root, "sf0.01")
    parsed = _python_curated(tables_dir)
    rows = pq.read_table(os.path.join(tables_dir, "tweet_lines.parquet"), columns=["file_name"]).to_pylist()
    names = sorted(
        {r["file_name"] for r in rows if r["file_name"].endswith(".json") and not r["file_name"].startswith(".")},
        key=lambda n: (_number(n), n),
    )
    n = 3
    want = [(name, i + 1, sum(1 for c in parsed if c["file_name"] == name)) for i, name in enumerate(names[:n])]
    report = etl.capped_load(spark, capture_lines(spark, tables_dir), f"{scratch}/store", n)
    assert [(r.file_name, r.position, r.tweets) for r in report.collect()] == want
    from touchline.sources.store import read_store

    assert read_store(spark, f"{scratch}/store").count() == sum(w[2] for w in want)


def test_user_summary_matches_a_python_grouping(spark, data_root):
    from touchline.operators.tweet_metrics import user_summary

    tables_dir = os.path.join(data_root, "sf0.01")
    groups = {}
    for r in _python_curated(tables_dir):
        groups.setdefault(r["user_handle"], []).append(r)
    want = {}
    for user, rows in groups.items():
        rows.sort(
            key=lambda r: (
                r["timestamp"] is not None,
                r["timestamp"] or dt.datetime.min.replace(tzinfo=dt.timezone.utc),
                r["tweet_id"] is None,
                r["tweet_id"] or "",
            )
        )
        want[user] = (
            sum(1 for r in rows if r["tweet_id"] is not None),
            rows[0]["followers"],
            [r["hashtags"] for r in rows if r["hashtags"] is not None],
        )
    got = {
        r.user_handle: (r.nb_tweets, r.followers_count, r.all_hashtags)
        for r in user_summary(curated(spark, tables_dir)).collect()
    }
    assert got == want
