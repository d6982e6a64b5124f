"""Store writes, file-name rules and the upsert store, in fresh folders."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.fixtures import EDGE_LINES, capture_frame, edge_lines
from touchline.operators.curate import curate_tweets
from touchline.plans import etl
from touchline.sources.capture import read_capture_folder
from touchline.sources.store import read_store


def test_refresh_is_repeatable(spark, scratch):
    lines = edge_lines(spark)
    out = etl.refresh_store_twice(spark, lines, f"{scratch}/store")
    assert out.count() == curate_tweets(lines).count()
    assert etl.load_tweet_store(spark, lines, f"{scratch}/store").count() == 4


def test_append_keeps_rows_and_skips_empty_batches(spark, scratch):
    curated = curate_tweets(edge_lines(spark))
    store = f"{scratch}/store"
    out = etl.append_batches(spark, [curated, curated.limit(0), curated], store)
    assert out.count() == 8
    assert read_store(spark, f"{scratch}/never_written").count() == 0


def test_store_read_prunes_language_partitions(spark, scratch):
    store = f"{scratch}/store"
    etl.load_tweet_store(spark, edge_lines(spark), store)
    plan = read_store(spark, store).where(F.col("lang") == "fr")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(lang" in plan and "(lang" in plan


def test_folder_reader_applies_the_capture_file_rule(spark, scratch):
    folder = f"{scratch}/landing"
    os.makedirs(folder)
    # Made-up tweet lines, one per file; only the first file follows the capture rule.
    tweet = '{"id_str":"%s","text":"x","lang":"en"}'
    for name in ["tweets_1.json", ".hidden.json", "tweets_2.json.tmp", "tweets_3.JSON", "notes.txt"]:
        with open(os.path.join(folder, name), "w") as f:
            f.write(tweet % name + "\n")
    ids = [r.tweet_id for r in curate_tweets(read_capture_folder(spark, folder)).collect()]
    assert ids == ["tweets_1.json"]


def test_natural_file_order_and_capped_load(spark, scratch):
    names = ["tweets_10.json", "tweets_2.json", "Tweets_1.json", "tweets_002.json", "a.json", "9.json"]
    lines = capture_frame(spark, {n: [EDGE_LINES[0]] for n in names})
    taken = [r.file_name for r in etl.taken_files(lines, 10).orderBy("position").collect()]
    assert taken == ["9.json", "a.json", "Tweets_1.json", "tweets_002.json", "tweets_2.json", "tweets_10.json"]
    report = etl.capped_load(spark, lines, f"{scratch}/store", n=3).collect()
    assert [(r.file_name, r.position, r.tweets) for r in report] == [
        ("9.json", 1, 1), ("a.json", 2, 1), ("Tweets_1.json", 3, 1)
    ]
    assert read_store(spark, f"{scratch}/store").count() == 3


def _delivery(tweet_id, retweets):
    # A made-up tweet line for the upsert tests.
    return '{"id_str":"%s","text":"t","lang":"en","retweet_count":%d}' % (tweet_id, retweets)


def test_upsert_keeps_the_latest_delivery_and_is_idempotent(spark, scratch):
    store = f"{scratch}/upsert"
    first = capture_frame(spark, {"tweets_2.json": [_delivery("a", 1), _delivery("b", 1)]})
    second = capture_frame(spark, {"tweets_10.json": [_delivery("a", 5)]}).withColumn(
        "arrived_at", F.lit(dt.datetime(2018, 7, 1))
    )
    etl.upsert_tweets(spark, first, store)
    once = {r.tweet_id: r.retweet_count for r in etl.upsert_tweets(spark, second, store).collect()}
    assert once == {"a": 5, "b": 1}
    again = {r.tweet_id: r.retweet_count for r in etl.upsert_tweets(spark, second, store).collect()}
    assert again == once
    together = f"{scratch}/upsert_all"
    both = {r.tweet_id: r.retweet_count for r in etl.upsert_tweets(spark, first.unionByName(second), together).collect()}
    assert both == once


def test_folder_reader_numbers_lines_when_asked(spark, scratch):
    folder = f"{scratch}/numbered"
    os.makedirs(folder)
    # Made-up capture file with an empty line and Windows line endings.
    with open(os.path.join(folder, "tweets_1.json"), "w", newline="") as f:
        f.write('{"id_str":"a","text":"x","lang":"en"}\r\n\r\n{"id_str":"b","text":"y","lang":"fr"}\n')
    rows = read_capture_folder(spark, folder, with_line_numbers=True).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in rows] == [
        (1, '{"id_str":"a","text":"x","lang":"en"}'),
        (2, ""),
        (3, '{"id_str":"b","text":"y","lang":"fr"}'),
    ]
    plain = read_capture_folder(spark, folder)
    assert plain.count() == 3 and plain.where("line_no is not null").count() == 0


def test_upsert_runs_again_after_a_failed_merge(spark, scratch, monkeypatch):
    store = f"{scratch}/upsert-again"
    lines = capture_frame(spark, {"tweets_1.json": [_delivery("7", 1)]})

    def fail(*_):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(etl, "merge_latest", fail)
        with pytest.raises(RuntimeError):
            etl.upsert_tweets(spark, lines, store)
    assert etl.upsert_tweets(spark, lines, store).count() == 1


def test_upsert_finishes_a_merge_that_ended_while_replacing_partitions(spark, scratch, monkeypatch):
    store = f"{scratch}/upsert-cut"
    first = capture_frame(spark, {"tweets_1.json": [_delivery(i, 1) for i in "abcdefgh"]})
    second = capture_frame(spark, {"tweets_2.json": [_delivery("a", 2)]}).withColumn("arrived_at", F.lit(dt.datetime(2018, 7, 1)))
    etl.upsert_tweets(spark, first, store)

    def lose_partitions(rows, path):
        """Stands for a job that ends after the old partitions are gone and before the new ones are there."""
        for row in rows.select("part_key").distinct().collect():
            shutil.rmtree(f"{path}/part_key={row[0]}")
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(etl, "_replace_partitions", lose_partitions)
        with pytest.raises(RuntimeError):
            etl.upsert_tweets(spark, second, store)
    other = capture_frame(spark, {"tweets_3.json": [_delivery("z", 3)]})
    got = {r.tweet_id: r.retweet_count for r in etl.upsert_tweets(spark, other, store).collect()}
    assert got == {"a": 2, **dict.fromkeys("bcdefgh", 1), "z": 3}
    assert {name.split("=")[0] for name in os.listdir(store) if name[0] not in "._"} == {"part_key"}


def test_short_numeric_ids_are_spread_over_buckets(spark):
    ids = spark.range(1, 1000).select(F.col("id").cast("string").alias("tweet_id"))
    parts = {r[0] for r in ids.select(etl.upsert_partition(F.col("tweet_id"))).collect()}
    assert len(parts) == etl.UPSERT_HASH_BUCKETS
