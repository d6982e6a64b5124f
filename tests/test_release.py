"""The dataset for sharing, over tweets made up for the test."""

import re

import pytest

from touchline.operators.release import released_tweets


def test_released_tweets_hide_accounts_and_rare_places(spark):
    rows = [(f"Fan{i}", "Hi @fan3, @FAN3: mail a@fan3 @@fan4 @é", "Paris", None) for i in range(10)]
    rows += [("fan3", None, "Attic", "9"), ("FAN3", "@", "Attic", None), (None, "x", None, None)]
    rows += [(f"{case}", "x", "Cellar", None) for case in ("abc", "ABC", *"defghijk")]  # ten spellings of nine accounts
    df = spark.createDataFrame(rows, "user_handle string, text string, user_location string, is_retweet_id string")
    df = df.selectExpr("*", "'en' AS lang", "'2018-07-01' AS date_only", "array('a') AS hashtags", "5L AS retweet_count")
    got = released_tweets(df, b"made-up key").collect()
    assert len(got) == len(rows) and {r.place for r in got} == {"Paris", None}
    assert sum(r.place == "Paris" for r in got) == 10 and sum(r.is_retweet for r in got) == 1
    fan3 = next(r.author for r in got if r.is_retweet)
    assert sum(r.author == fan3 for r in got) == 3 and re.fullmatch("[0-9a-f]{32}", fan3)
    assert len({r.author for r in got}) == 10 + 9 + 1
    text = next(r.text for r in got if r.place)
    fan4 = re.search("@@([0-9a-f]{32})", text)[1]
    assert text == f"Hi @{fan3}, @{fan3}: mail a@fan3 @@{fan4} @é" and fan4 in {r.author for r in got}
    again, other = ({r.author for r in released_tweets(df, key).collect()} for key in (b"made-up key", b"another"))
    assert again == {r.author for r in got} and again & other == {None}
    with pytest.raises(ValueError):
        released_tweets(df, b"")
