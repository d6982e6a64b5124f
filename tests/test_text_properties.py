"""Tokenisers and the client-name rule against Python's own string handling."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchline.functions.text import (
    client_name,
    strip_edge_punctuation,
    whitespace_tokens,
    word_runs,
)

# Python's str.split() white space, as the first dashboard version splits text.
PY_WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

alphabet = st.sampled_from(
    list("abcXYZ019_.,!?:;#@<>/a\"'é") + ["ç", "ß", "İ", " ", " ", "　", "\n", "\t", "\u0085", "²", "٣", "́", "😀", "​"]
)
texts = st.lists(st.text(alphabet=alphabet, max_size=30), min_size=1, max_size=40)


def _column(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


@settings(max_examples=8, deadline=None)
@given(texts)
def test_whitespace_tokens_match_python_split(spark, values):
    got = _column(spark, values, whitespace_tokens)
    assert got == [v.lower().split() for v in values]


@settings(max_examples=8, deadline=None)
@given(texts)
def test_word_runs_match_python_word_regex(spark, values):
    got = _column(spark, values, word_runs)
    assert got == [re.findall(r"\w+", v.lower()) for v in values]


@settings(max_examples=8, deadline=None)
@given(texts)
def test_edge_punctuation_matches_python_strip(spark, values):
    got = _column(spark, values, strip_edge_punctuation)
    assert got == [v.strip(".,!?:;") for v in values]


CLIENTS = [
    (None, "Unknown"),
    ("", ""),
    ("Plain name", "Plain name"),
    ('<a href="http://x.example" rel="nofollow">Phone App</a>', "Phone App"),
    ("<a></a>", ""),
    ("<a>left > right</a>", "left > right"),
    ("<a>first</a><a>second</a>", "first"),
    ("<a>never closed", "<a>never closed"),
    ("<a>two\nlines</a>", "<a>two\nlines</a>"),
]


def test_client_name_is_the_anchor_text(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CLIENTS)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(client_name(F.col("v"))).collect()]
    assert got == [name for _, name in CLIENTS]
