"""Top-k helpers with a total order, so that ties are deterministic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order) -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k in ``position``.

    Planned as a TakeOrderedAndProject: each task keeps its own k best rows and only
    those k rows per task meet in one place, never the whole input. The numbering
    window then runs over k rows only.
    """
    cut = df.orderBy(*order).limit(k)
    return cut.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, k: int, group, order) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered in ``position``.

    Feed it aggregated rows: Spark's window group limit keeps only k rows per group
    on each task before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)


def top_k_with_total(df: DataFrame, key: str, k: int, count: Column, total: Column) -> DataFrame:
    """Top ``k`` keys by ``count`` with the grand ``total`` of the input, in one pass.

    One rollup aggregation produces a row per key and a grand-total row; one
    TakeOrderedAndProject keeps the grand-total row and the ``k`` best keys; a window
    over those ``k + 1`` rows copies the total onto each key. The input is read once
    and no window spans more than ``k + 1`` rows. Keys whose ``count`` is 0 (such as a
    null key counted with ``F.count(key)``) are left out. Returns ``key, position, n,
    _total`` where ``n`` is the key's count.
    """
    grand = F.col("_grand") == 1
    agg = df.rollup(key).agg(
        count.alias("n"), total.alias("_t"), F.grouping_id().alias("_grand")
    )
    order = [F.desc("_grand"), F.desc("n"), F.asc(key)]
    head = agg.where(grand | (F.col("n") > 0)).orderBy(*order).limit(k + 1)
    everything = Window.partitionBy()
    return (
        head.withColumn("_total", F.max(F.when(grand, F.col("_t"))).over(everything))
        .withColumn("position", F.row_number().over(Window.orderBy(*order)) - 1)
        .where(~grand)
        .select(key, F.col("position").cast("int").alias("position"), "n", "_total")
    )
