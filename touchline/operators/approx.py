"""Approximate reports for captures too large to count exactly.

Distinct counts use the DataSketches HyperLogLog sketch (``hll_sketch_agg``): it is
exact-sized for small sets, then switches to a fixed array of 2^lg_k registers that
merges across tasks, and the sketch itself can be stored and unioned later (for
example per day, then per month). Heavy hitters use Spark's frequent-items sketch
(``approx_top_k``): each task keeps at most ``max_items`` counters and the merged
sketch bounds every estimate's error by a small fraction of the total count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.tweet_metrics import hashtag_occurrences, word_run_words

# Log2 of the distinct-count sketch's register count. 14 gives a relative standard
# error of about 0.8%, so estimates stay within 3% with overwhelming probability.
DISTINCT_LG_K = 14

# Counters kept by the frequent-items sketch. The error of each estimate is at most
# about 3.5 / (0.75 * next power of two) of the total: under 0.03% for 10,000.
SKETCH_ITEMS = 10_000


def distinct_estimate(column: str, lg_k: int = DISTINCT_LG_K) -> F.Column:
    """Aggregate: estimated number of distinct non-null strings of ``column``; 0 if none.

    The sketch ignores the empty string, so every value gets a first character.
    """
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), F.col(column)), lg_k)
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long")


def approx_distinct_users(selection: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """One row: approximate distinct accounts and distinct locations (0 when empty)."""
    return selection.agg(
        distinct_estimate("user_handle", lg_k).alias("users_estimate"),
        distinct_estimate("user_location", lg_k).alias("locations_estimate"),
    )


def approx_daily_distinct_users(selection: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Approximate distinct active accounts per UTC day, with the day's exact tweets."""
    return (
        selection.where(F.col("date_only").isNotNull())
        .groupBy("date_only")
        .agg(
            distinct_estimate("user_handle", lg_k).alias("users_estimate"),
            F.count(F.lit(1)).alias("tweets"),
        )
    )


def _sketch_top(values: DataFrame, column: str, k: int, max_items: int) -> DataFrame:
    """Top ``k`` values of one column by estimated count, from one mergeable sketch."""
    sketch = values.where(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k(`{column}`, {int(k)}, {int(max_items)})").alias("_top")
    )
    # Order by estimate descending, then by value, so ties rank the same way every run.
    ranked = F.array_sort(
        F.transform(
            F.coalesce(F.col("_top"), F.array()),
            lambda e: F.struct((-e["count"]).alias("neg"), e["item"].alias("item"), e["count"].alias("count")),
        )
    )
    items = sketch.select(F.posexplode(ranked).alias("_p", "_e"))
    return items.select(
        (F.col("_p") + 1).cast("int").alias("position"),
        F.col("_e.item").alias(column),
        F.col("_e.count").cast("long").alias("estimate"),
    ).orderBy("position")


def approx_top_hashtags(selection: DataFrame, k: int = 15, max_items: int = SKETCH_ITEMS) -> DataFrame:
    """Approximate top ``k`` hashtags by occurrences."""
    return _sketch_top(hashtag_occurrences(selection), "hashtag", k, max_items)


def approx_top_keywords(selection: DataFrame, k: int = 20, max_items: int = SKETCH_ITEMS) -> DataFrame:
    """Approximate top ``k`` second-version keywords."""
    return _sketch_top(word_run_words(selection), "word", k, max_items)
