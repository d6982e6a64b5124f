"""Dashboard refreshes: every panel of the two dashboard versions from the tweet store.

A panel reads only the columns it needs, from the partitions of the chosen languages. The
ten top tweets and the ten top locations are computed once and written to the checkpoint
folder, and every panel about them starts from those rows. ``panels_table`` stacks the panels into one
long table (panel, position, item, value, share, label) for a single write or
display.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators import tweet_metrics as tm
from touchline.operators.selection import select_tweets

PANEL_COLUMNS = ["panel", "position", "item", "value", "share", "label"]


def _panel(name: str, df: DataFrame, item, value=None, share=None, label=None, position=None):
    return df.select(
        F.lit(name).alias("panel"),
        (position if position is not None else F.lit(None)).cast("int").alias("position"),
        item.cast("string").alias("item"),
        (value if value is not None else F.lit(None)).cast("long").alias("value"),
        (share if share is not None else F.lit(None)).cast("double").alias("share"),
        (label if label is not None else F.lit(None)).cast("string").alias("label"),
    )


def _figures(kpis: DataFrame, names) -> DataFrame:
    stacked = kpis.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(n).alias("n"), F.col(n).alias("v"), F.col(n + "_label").alias("l"))
                    for n in names
                ]
            )
        )
    )
    return _panel("headline", stacked, F.col("n"), F.col("v"), label=F.col("l"))


def dashboard_v1(store: DataFrame, langs=None) -> dict:
    """Panels of the first dashboard version for a language choice."""
    sel = select_tweets(store, langs)
    return {
        "headline": tm.headline_figures(sel),
        "dominant_language": tm.dominant_language(sel),
        "daily_volume": tm.daily_volume(sel),
        "language_distribution": tm.language_distribution(sel),
        "hashtag_share": tm.hashtag_share(sel),
        "keywords": tm.keywords_whitespace(sel),
        "source_share": tm.source_share(sel),
        "source_top_share": tm.source_top_share(sel),
    }


def dashboard_v2(store: DataFrame, langs=None, include_retweets: bool = True) -> dict:
    """Panels of the second dashboard version, with the retweet switch."""
    sel = select_tweets(store, langs, include_retweets)
    top = tm.top_retweeted(select_tweets(store, langs, include_retweets, ["tweet_id"])).checkpoint()
    locations = tm.top_locations(sel).checkpoint()
    return {
        "headline": tm.headline_figures(sel),
        "daily_volume": tm.daily_volume(sel),
        "language_distribution": tm.language_distribution(sel),
        "hashtag_share": tm.hashtag_share(sel),
        "keywords": tm.keywords_word_runs(sel),
        "source_top_share": tm.source_top_share(sel),
        "top_retweeted": top,
        "top_tweet_captions": tm.top_tweet_captions(top),
        "retweet_impact": tm.retweet_impact(top),
        "top_locations": locations,
        "leading_location": locations.where("position = 1").select("location", "tweets"),
    }


def panels_table(panels: dict) -> DataFrame:
    """Stack a refresh's panels into one long table."""
    parts = []
    for name, df in panels.items():
        cols = set(df.columns)
        pos = F.col("position") if "position" in cols else None
        if name == "headline":
            names = [c for c in ("tweets", "users", "retweets", "locations") if c in cols]
            parts.append(_figures(df, names))
        elif name == "dominant_language":
            parts.append(_panel(name, df, F.col("lang")))
        elif name == "daily_volume":
            parts.append(_panel(name, df, F.col("date_only"), F.col("tweets")))
        elif name == "language_distribution":
            parts.append(_panel(name, df, F.col("lang"), F.col("tweets"), F.col("pct")))
        elif name == "hashtag_share":
            parts.append(_panel(name, df, F.col("hashtag"), F.col("occurrences"), F.col("pct"), F.col("pct_label"), pos))
        elif name == "keywords":
            parts.append(_panel(name, df, F.col("word"), F.col("frequency"), position=pos))
        elif name in ("source_share", "source_top_share"):
            label = F.col("pct_label") if "pct_label" in cols else None
            parts.append(_panel(name, df, F.col("client"), F.col("tweets"), F.col("pct"), label, pos))
        elif name == "top_retweeted":
            parts.append(_panel(name, df, F.col("tweet_id"), F.col("retweet_count"), label=F.col("text"), position=pos))
        elif name == "top_tweet_captions":
            parts.append(_panel(name, df, F.col("title"), label=F.col("caption"), position=pos))
        elif name == "retweet_impact":
            parts.append(_panel(name, df, F.col("user_handle"), F.col("retweets")))
        elif name in ("top_locations", "leading_location"):
            parts.append(_panel(name, df, F.col("location"), F.col("tweets"), position=pos))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
