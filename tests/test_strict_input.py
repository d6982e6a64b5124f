"""Lines that are not one JSON object, late files and empty strings; all inputs are made up."""

import os


def _line(text, more=""):
    return '{"id_str": "1", "text": "%s", "lang": "en"%s}' % (text, more)


def test_only_one_json_object_is_a_tweet(spark):
    from touchline.operators.curate import curate_tweets, reject_lines

    bad = [_line("a") + " more", _line("a") + _line("b"), _line("a") + ", " + _line("b"), _line("a").replace('"', "'"), _line("a\tb"), "null", "1", "", "  ", "[" + _line("a") + "]"]
    good = [_line("x"), " " + _line("y") + " ", _line("z", ', "retweet_count": "many"'), _line("u", ', "user": {"followers_count": "x", "screen_name": "me"}')]
    lines = spark.createDataFrame([("t.json", i, v, None) for i, v in enumerate(bad + good)], "file_name string, line_no long, line string, arrived_at timestamp")
    assert sorted(r.text for r in curate_tweets(lines).collect()) == ["u", "x", "y", "z"]
    assert sorted((r.line_no, r.reason) for r in reject_lines(lines).collect()) == [(i, "malformed") for i in range(len(bad))]


def test_a_file_older_than_a_month_is_ingested(spark, scratch):
    from touchline.streaming.ingest import capture_stream

    os.mkdir(f"{scratch}/landing")
    for name, age in (("new.json", 0), ("old.json", 30 * 86400)):
        path = f"{scratch}/landing/{name}"
        with open(path, "w") as f:
            f.write(_line(name) + "\n")
        os.utime(path, (1.78e9 - age, 1.78e9 - age))
        query = capture_stream(spark, f"{scratch}/landing").writeStream.format("parquet").option("checkpointLocation", f"{scratch}/at").option("path", f"{scratch}/out").trigger(availableNow=True).start()
        query.awaitTermination(60)
    assert spark.read.parquet(f"{scratch}/out").count() == 2


def test_the_empty_string_counts_as_a_value(spark):
    from touchline.operators.approx import distinct_estimate

    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "v string")
    assert df.agg(distinct_estimate("v")).first()[0] == 3
