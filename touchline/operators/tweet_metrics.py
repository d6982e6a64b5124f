"""Dashboard figures over the selection of curated tweets.

Every report is an aggregation with map-side partial aggregation, so a hot key (one
bot account, one dominant hashtag, one match day) is combined on each task before the
shuffle. Top-k cuts are TakeOrderedAndProject plans. A share of the whole selection
comes either from the grouped counts themselves (a one-row broadcast total, when every
row lands in exactly one kept group) or from ``top_k_with_total``, which computes the
top keys and the grand total in the same pass, so the selection is read once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.labels import count_label, percent, percent_label
from touchline.functions.text import (
    client_name,
    keep_whitespace_token,
    keep_word_run,
    strip_edge_punctuation,
    whitespace_tokens,
    word_runs,
)
from touchline.functions.time import utc_hour
from touchline.operators.topk import top_k, top_k_per_group, top_k_with_total


def _with_total(rows: DataFrame, counts: DataFrame, column: str, name: str = "_total") -> DataFrame:
    """Attach the sum of ``counts[column]`` to ``rows`` as a one-row broadcast column."""
    total = counts.agg(F.coalesce(F.sum(column), F.lit(0)).alias(name))
    return rows.crossJoin(F.broadcast(total))


# --- headline figures -------------------------------------------------------------


def headline_figures(selection: DataFrame) -> DataFrame:
    """One row: tweets, distinct users, total retweets, distinct locations, and labels."""
    figures = selection.agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count_distinct("user_handle").alias("users"),
        F.coalesce(F.sum("retweet_count"), F.lit(0)).cast("long").alias("retweets"),
        F.count_distinct("user_location").alias("locations"),
    )
    return figures.select(
        "tweets",
        "users",
        "retweets",
        "locations",
        *[count_label(F.col(c)).alias(c + "_label") for c in ("tweets", "users", "retweets", "locations")],
    )


def headline_figures_by_language(selection: DataFrame) -> DataFrame:
    """Headline figures per language."""
    return selection.groupBy("lang").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count_distinct("user_handle").alias("users"),
        F.coalesce(F.sum("retweet_count"), F.lit(0)).cast("long").alias("retweets"),
        F.count_distinct("user_location").alias("locations"),
    )


def daily_figures(selection: DataFrame) -> DataFrame:
    """Headline figures per UTC day; rows without a date are left out."""
    return (
        selection.where(F.col("date_only").isNotNull())
        .groupBy("date_only")
        .agg(
            F.count(F.lit(1)).alias("tweets"),
            F.count(F.when(F.col("is_retweet_id").isNull(), F.lit(1))).alias("originals"),
            F.count_distinct("user_handle").alias("users"),
            F.coalesce(F.sum("retweet_count"), F.lit(0)).cast("long").alias("retweets"),
            F.count_distinct("user_location").alias("locations"),
        )
    )


def dominant_language(selection: DataFrame) -> DataFrame:
    """One row: the most frequent language, upper-cased; ties go to the smallest code.

    Counts per language first, then picks the best of those few rows, so no single
    group holds the whole selection. Null for an empty selection.
    """
    counts = selection.where(F.col("lang").isNotNull()).groupBy("lang").count()
    best = counts.agg(F.min(F.struct((-F.col("count")).alias("neg"), F.col("lang"))).alias("b"))
    return best.select(F.upper(F.col("b.lang")).alias("lang"))


def language_domain(curated: DataFrame) -> DataFrame:
    """Every distinct non-null language of the curated tweets, ascending."""
    return (
        curated.select("lang").where(F.col("lang").isNotNull()).distinct().orderBy("lang")
    )


def language_distribution(selection: DataFrame) -> DataFrame:
    """Tweets per language and each language's share of the selection."""
    counts = selection.groupBy("lang").agg(F.count(F.lit(1)).alias("tweets"))
    return _with_total(counts, counts, "tweets").select(
        "lang", "tweets", percent(F.col("tweets"), F.col("_total")).alias("pct")
    )


def daily_volume(selection: DataFrame) -> DataFrame:
    """Tweets per UTC day in date order; undated rows and empty days are absent."""
    return (
        selection.where(F.col("date_only").isNotNull())
        .groupBy("date_only")
        .agg(F.count(F.lit(1)).alias("tweets"))
        .orderBy("date_only")
    )


def hourly_volume(selection: DataFrame) -> DataFrame:
    """Tweets per UTC hour; needs the selection's ``timestamp`` column."""
    return (
        selection.where(F.col("timestamp").isNotNull())
        .groupBy(utc_hour(F.col("timestamp")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("tweets"))
        .orderBy("hour")
    )


def language_daily_volume(selection: DataFrame) -> DataFrame:
    """Tweets per (day, language) and each language's share of the day."""
    counts = (
        selection.where(F.col("date_only").isNotNull())
        .groupBy("date_only", "lang")
        .agg(F.count(F.lit(1)).alias("tweets"))
    )
    days = counts.groupBy("date_only").agg(F.sum("tweets").alias("_day"))
    return counts.join(days, "date_only").select(
        "date_only", "lang", "tweets", percent(F.col("tweets"), F.col("_day")).alias("pct_of_day")
    )


# --- hashtags -----------------------------------------------------------------------


def hashtag_occurrences(selection: DataFrame, extra=()) -> DataFrame:
    """One row per hashtag occurrence; null arrays and null tags add nothing."""
    return selection.select(*extra, F.explode("hashtags").alias("hashtag")).where(
        F.col("hashtag").isNotNull()
    )


def hashtag_frequency(selection: DataFrame) -> DataFrame:
    """Occurrences per hashtag, case-sensitive; a tag repeated in one tweet counts again."""
    return hashtag_occurrences(selection).groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def hashtag_share(selection: DataFrame, k: int = 15) -> DataFrame:
    """Top ``k`` hashtags with their share of voice over all selected tweets.

    ``posexplode_outer`` gives every tweet exactly one element at position 0 (or a null
    position for a null or empty array), so counting those marks gives the number of
    selected tweets in the same pass that counts the occurrences.
    """
    exploded = selection.select(F.posexplode_outer("hashtags").alias("pos", "hashtag"))
    first = F.coalesce(F.col("pos") == 0, F.lit(True))
    top = top_k_with_total(
        exploded, "hashtag", k, F.count("hashtag"), F.count(F.when(first, F.lit(1)))
    )
    pct = percent(F.col("n"), F.col("_total"))
    return top.select(
        "position",
        "hashtag",
        F.col("n").alias("occurrences"),
        pct.alias("pct"),
        percent_label(pct).alias("pct_label"),
    ).orderBy("position")


def hashtag_daily_trend(selection: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags of each day."""
    counts = (
        hashtag_occurrences(selection.where(F.col("date_only").isNotNull()), ["date_only"])
        .groupBy("date_only", "hashtag")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    ranked = top_k_per_group(
        counts, k, ["date_only"], [F.desc("occurrences"), F.asc("hashtag")]
    )
    return ranked.select(
        "date_only", F.col("position").cast("int"), "hashtag", "occurrences"
    ).orderBy("date_only", "position")


def hashtag_cooccurrence(selection: DataFrame) -> DataFrame:
    """Selected tweets carrying each unordered pair of different hashtags.

    Each tweet's distinct tags are sorted and paired inside the row (a tweet holds a
    handful of tags), then pairs are counted with partial aggregation.
    """
    tags = F.array_sort(F.array_distinct(F.filter("hashtags", lambda t: t.isNotNull())))
    with_tags = selection.select(tags.alias("tags")).where(F.size("tags") >= 2)
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size("tags") - 1),
            lambda i: F.transform(
                F.slice("tags", i + 1, F.size("tags")),
                lambda b: F.struct(F.element_at("tags", i).alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )
    return (
        with_tags.select(F.explode_outer(pairs).alias("p"))
        .where(F.col("p").isNotNull())
        .groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
        .agg(F.count(F.lit(1)).alias("tweets"))
    )


# --- keywords -----------------------------------------------------------------------


# Token arrays are exploded with ``explode_outer``: a plain ``explode`` makes Catalyst
# infer a non-empty-array filter and push it below the projection, which tokenises
# every text a second time. The null rows ``explode_outer`` adds for empty arrays fail
# the word filters that follow.


def whitespace_words(selection: DataFrame, extra=()) -> DataFrame:
    """First-version keywords: whitespace tokens filtered raw, then edge punctuation stripped."""
    tokens = selection.select(
        *extra, F.explode_outer(whitespace_tokens(F.col("text"))).alias("token")
    )
    return tokens.where(keep_whitespace_token(F.col("token"))).select(
        *extra, strip_edge_punctuation(F.col("token")).alias("word")
    )


def word_run_words(selection: DataFrame, extra=()) -> DataFrame:
    """Second-version keywords: word-character runs, length, stop-word and digit filters."""
    words = selection.select(*extra, F.explode_outer(word_runs(F.col("text"))).alias("word"))
    return words.where(keep_word_run(F.col("word")))


def keyword_frequency(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("frequency"))


def top_keywords(words: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by word."""
    top = top_k(keyword_frequency(words), k, [F.desc("frequency"), F.asc("word")])
    return top.select(F.col("position").cast("int"), "word", "frequency").orderBy("position")


def keywords_whitespace(selection: DataFrame, k: int = 20) -> DataFrame:
    return top_keywords(whitespace_words(selection), k)


def keywords_word_runs(selection: DataFrame, k: int = 20) -> DataFrame:
    return top_keywords(word_run_words(selection), k)


def keywords_by_language(selection: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent second-version words of each language."""
    counts = (
        word_run_words(selection, ["lang"])
        .groupBy("lang", "word")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )
    ranked = top_k_per_group(counts, k, ["lang"], [F.desc("frequency"), F.asc("word")])
    return ranked.select("lang", F.col("position").cast("int"), "word", "frequency").orderBy(
        "lang", "position"
    )


# --- client applications ------------------------------------------------------------


def client_app_frequency(selection: DataFrame) -> DataFrame:
    """Tweets per client application named in the source anchor ('Unknown' for none)."""
    return selection.groupBy(client_name(F.col("source")).alias("client")).agg(
        F.count(F.lit(1)).alias("tweets")
    )


def client_app_by_language(selection: DataFrame) -> DataFrame:
    return selection.groupBy("lang", client_name(F.col("source")).alias("client")).agg(
        F.count(F.lit(1)).alias("tweets")
    )


def source_share(selection: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` clients with their share of all selected tweets (taken before the cut)."""
    clients = selection.select(client_name(F.col("source")).alias("client"))
    top = top_k_with_total(clients, "client", k, F.count(F.lit(1)), F.count(F.lit(1)))
    pct = percent(F.col("n"), F.col("_total"))
    return top.select(
        "position",
        "client",
        F.col("n").alias("tweets"),
        pct.alias("pct"),
        percent_label(pct).alias("pct_label"),
    ).orderBy("position")


def source_top_share(selection: DataFrame, k: int = 8) -> DataFrame:
    """Top ``k`` clients, each one's share among those ``k`` only (the pie chart).

    The shares divide by a sum over the ``k`` kept rows, a window over ``k`` rows.
    """
    top = top_k(client_app_frequency(selection), k, [F.desc("tweets"), F.asc("client")])
    kept = F.sum("tweets").over(Window.partitionBy())
    return top.select(
        F.col("position").cast("int"),
        "client",
        "tweets",
        percent(F.col("tweets"), kept).alias("pct"),
    ).orderBy("position")


# --- most retweeted -----------------------------------------------------------------


def top_retweeted(selection: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most retweeted tweets; needs the selection's ``tweet_id`` column.

    Ordered by retweet_count descending with nulls last, then tweet_id. Repeated
    deliveries are not merged.
    """
    order = [F.desc_nulls_last("retweet_count"), F.asc_nulls_last("tweet_id")]
    top = top_k(selection, k, order)
    return top.select(
        F.col("position").cast("int"),
        "tweet_id",
        "user_handle",
        "retweet_count",
        "text",
        "date_only",
        "lang",
        client_name(F.col("source")).alias("client"),
    ).orderBy("position")


def top_tweet_captions(top: DataFrame) -> DataFrame:
    """Display title and caption of each top tweet."""

    def part(c):
        return F.coalesce(c, F.lit(""))

    title = F.concat(
        F.lit("📢 "),
        part(F.col("user_handle")),
        F.lit(" - "),
        count_label(F.col("retweet_count")),
        F.lit(" Retweets"),
    )
    caption = F.concat(
        F.lit("📅 Date : "),
        part(F.col("date_only")),
        F.lit(" | 🌍 Langue : "),
        part(F.upper(F.col("lang"))),
        F.lit(" | 📱 Source : "),
        part(F.col("client")),
    )
    return top.select(
        "position", title.alias("title"), part(F.col("text")).alias("body"), caption.alias("caption")
    ).orderBy("position")


def retweet_impact(top: DataFrame) -> DataFrame:
    """Retweets per author among the top tweets, smallest first."""
    return (
        top.groupBy("user_handle")
        .agg(F.coalesce(F.sum("retweet_count"), F.lit(0)).cast("long").alias("retweets"))
        .orderBy("retweets", "user_handle")
    )


# --- locations ----------------------------------------------------------------------


def location_frequency(selection: DataFrame) -> DataFrame:
    """Tweets per declared location, raw strings compared exactly."""
    return (
        selection.where(F.col("user_location").isNotNull())
        .groupBy(F.col("user_location").alias("location"))
        .agg(F.count(F.lit(1)).alias("tweets"))
    )


def top_locations(selection: DataFrame, k: int = 10) -> DataFrame:
    top = top_k(location_frequency(selection), k, [F.desc("tweets"), F.asc("location")])
    return top.select(F.col("position").cast("int"), "location", "tweets").orderBy("position")


def leading_location(selection: DataFrame) -> DataFrame:
    """The single most represented location; no row when no location is declared."""
    return top_locations(selection, 1).select("location", "tweets")


def location_distinct_users(selection: DataFrame) -> DataFrame:
    return (
        selection.where(F.col("user_location").isNotNull())
        .groupBy(F.col("user_location").alias("location"))
        .agg(F.count(F.lit(1)).alias("tweets"), F.count_distinct("user_handle").alias("users"))
    )


# --- accounts -----------------------------------------------------------------------


def top_users_by_tweets(selection: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most active accounts and their share of all selected tweets."""
    top = top_k_with_total(
        selection, "user_handle", k, F.count("user_handle"), F.count(F.lit(1))
    )
    return top.select(
        "position",
        "user_handle",
        F.col("n").alias("tweets"),
        percent(F.col("n"), F.col("_total")).alias("pct"),
    ).orderBy("position")


def top_users_by_followers(curated: DataFrame, k: int = 20) -> DataFrame:
    """Accounts with the largest follower count seen, over all curated tweets."""
    per_user = (
        curated.where(F.col("user_handle").isNotNull())
        .groupBy("user_handle")
        .agg(F.max("followers").alias("followers"), F.count(F.lit(1)).alias("tweets"))
        .where(F.col("followers").isNotNull())
    )
    top = top_k(per_user, k, [F.desc("followers"), F.asc("user_handle")])
    return top.select(F.col("position").cast("int"), "user_handle", "followers", "tweets").orderBy(
        "position"
    )


def user_summary(curated: DataFrame, with_hashtags: bool = True) -> DataFrame:
    """Per-user tweet count, followers at the earliest tweet and hashtag lists in time order.

    Rows are ordered by timestamp (nulls first), then tweet_id (nulls last).
    ``followers_count`` is the first row's value, the smallest non-null one among tied
    rows. ``all_hashtags`` keeps one array per row (null arrays left out). Its size
    grows with the author's activity, so ``with_hashtags=False`` drops it for very
    prolific accounts.
    """
    order_key = [
        F.col("timestamp").isNotNull().alias("k1"),
        F.col("timestamp").alias("k2"),
        F.col("tweet_id").isNull().alias("k3"),
        F.col("tweet_id").alias("k4"),
    ]
    first = F.min(
        F.struct(*order_key, F.col("followers").isNull().alias("k5"), F.col("followers").alias("f"))
    )
    aggs = [
        F.count("tweet_id").alias("nb_tweets"),
        first.getField("f").alias("followers_count"),
    ]
    if with_hashtags:
        tagged = F.when(
            F.col("hashtags").isNotNull(), F.struct(*order_key, F.col("hashtags").alias("h"))
        )
        aggs.append(F.array_sort(F.collect_list(tagged)).alias("_h"))
    out = curated.groupBy("user_handle").agg(*aggs)
    if with_hashtags:
        out = out.withColumn("all_hashtags", F.transform("_h", lambda s: s.getField("h"))).drop("_h")
    return out
