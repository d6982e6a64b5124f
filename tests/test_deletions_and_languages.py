"""Purging deleted tweets from the store, and languages learnt from labelled tweets. All tweets are made up."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.fixtures import capture_frame
from touchline.operators.curate import curate_tweets, deletion_notices
from touchline.operators.languages import recover_languages
from touchline.operators.text_classes import plain_words
from touchline.plans.deletions import load_and_purge, purge_store, without_deleted
from touchline.plans.tables import capture_lines
from touchline.sources.store import read_store


def tweet(number, lang="en", text="hello", **more):
    return json.dumps({"id_str": number, "text": text, "lang": lang} | more)


def notice(number):
    return json.dumps({"delete": {"status": {"id_str": number}}})


def test_deleted_tweets_leave_the_store_for_good(spark, scratch):
    retweet = {"retweeted_status": {"id_str": "1"}}
    lines = [tweet("1"), tweet("1"), tweet("2", "fr"), tweet("3", "fr"), tweet(None), tweet("4", **retweet), tweet("5", "pt"), tweet("01")]
    notices = [notice("1"), notice("1"), notice("5"), notice("77"), notice(None), '{"delete":{}}', notice("2")[:-1]]
    first = capture_frame(spark, {"a.json": lines[:4] + notices, "b.json": lines[4:], "c.txt": [notice("3")]})
    store = f"{scratch}/store"
    ids = lambda df: sorted(str(r.tweet_id) for r in df.collect())
    left = ["01", "2", "3", "None"]
    assert ids(load_and_purge(spark, first, store)) == left

    french = f"{store}/lang=fr"
    files = {f: os.stat(f"{french}/{f}").st_mtime_ns for f in os.listdir(french)}
    purge_store(spark, store, deletion_notices(first))
    assert ids(read_store(spark, store)) == left
    purge_store(spark, store, spark.createDataFrame([("01",)], "tweet_id string"))
    assert ids(read_store(spark, store)) == left[1:]
    assert {f: os.stat(f"{french}/{f}").st_mtime_ns for f in os.listdir(french)} == files  # other languages stay untouched

    again = without_deleted(curate_tweets(capture_frame(spark, {"d.json": lines})), deletion_notices(first))
    assert ids(again) == left
    purge_store(spark, f"{scratch}/no-store", deletion_notices(first))


def test_languages_of_held_out_tweets(spark, data_root):
    """A fifth of the labelled tweets lose their language and get it back."""
    lines = capture_lines(spark, os.path.join(data_root, "sf0.01"))
    hidden = F.pmod(F.xxhash64("file_name", "line_no"), F.lit(5)) == 0
    own = ~F.col("line").contains("retweeted_status") & F.col("line").contains('"lang":')
    truth = lines.where(hidden & own).select("file_name", "line_no", F.get_json_object("line", "$.lang").alias("lang")).where("lang <> 'und'")
    blind = lines.withColumn("line", F.when(hidden & own, F.regexp_replace("line", '"lang":', '"was":')).otherwise(F.col("line")))
    found = recover_languages(blind).where(F.size(plain_words(F.col("text"))) >= 5).join(truth, ["file_name", "line_no"])
    right, n = found.agg(F.count_if(F.col("lang") == F.col("lang_guess")), F.count(F.lit(1))).first()
    assert n > 500 and right >= 0.95 * n


def test_no_tweet_without_a_language_is_left_out(spark):
    retweet = {"retweeted_status": {"id_str": "9"}}
    labelled = [tweet("1", "en", "the match was great"), tweet("2", "en", "what a goal"), tweet("3", "sv", "vilken match det var")]
    labelled += [tweet("4", "sv", "what the goal was", **retweet), tweet("5", "da", "hvilken kamp", **retweet), tweet("6", "und", "😂")]
    lost = [tweet("7", None, "The GOAL was great"), tweet("8", None, "vilken match"), tweet("9", None, "hvilken kamp"), tweet("10", None, "⚽ #match @var"), tweet("11", None, "")]
    lost += [lost[0], json.dumps({"text": "vilken match"}), json.dumps({"lang": None})]
    got = recover_languages(capture_frame(spark, {"a.json": labelled, "b.json": lost})).collect()
    assert {(r.line_no, r.tweet_id): r.lang_guess for r in got} == {
        (1, "7"): "en", (2, "8"): "sv", (3, "9"): "da", (4, "10"): "en", (5, "11"): "en", (6, "7"): "en", (7, None): "sv",
    }
    alone = recover_languages(capture_frame(spark, {"b.json": lost})).collect()
    assert len(alone) == 7 and {r.lang_guess for r in alone} == {None}


@pytest.mark.parametrize("text, words", [("RT @ana: Olá! https://x.y/z #Gol", ["olá"]), ("", []), (None, None), ("a_b c3d naïve", ["a", "b", "c", "d", "naïve"])])
def test_plain_words(spark, text, words):
    assert spark.createDataFrame([(text,)], "t string").select(plain_words(F.col("t"))).first()[0] == words
