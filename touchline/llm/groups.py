"""Connected components, and work on the rows of a key without one task holding a hot key."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.shared import staged


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of 0..n-1 is connected to by the links a-b."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while not np.array_equal(root, up := root[root]):
            root = up
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def connect(links: DataFrame) -> DataFrame:
    """``node, root`` of every node of ``links`` (``a``, ``b`` long) that is not its root.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014) until nothing changes; a node's neighbours are never
    gathered in one row. The root is the component's smallest node.
    """

    def ordered(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        return staged(pairs.distinct(), "links")

    def mark(pairs: DataFrame):
        return pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    pairs, before = ordered(links), None
    while before != (before := mark(pairs)):
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        pairs = ordered(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = pairs.groupBy("a").agg(F.min("b").alias("low"))
        pairs = ordered(pairs.join(low, "a").select("b", "low").toDF("a", "b").unionByName(low.toDF("a", "b")))
    return pairs.toDF("node", "root")


def deal_cells(rows: DataFrame, key: str, node: str, block: int) -> DataFrame:
    """``rows`` with ``cell`` and ``side``: cells in which any two rows of a key meet once.

    A key with up to ``block`` rows is one cell. A hotter one is dealt into blocks by the
    hash of ``node``, with a cell for each pair of blocks, so no task gets the whole key and
    no pair is lost. ``side`` is 0 or 1 where two blocks meet and 2 where a block meets itself.
    """
    hot = rows.groupBy(F.col(key).alias("__hot")).count().where(F.col("count") > block)
    hot = staged(hot.select("__hot", F.ceil(F.col("count") / block).cast("int").alias("__blocks")), "hot-keys")
    rows = rows.join(hot, F.col(key) == F.col("__hot"), "left")
    cold = rows.where("__hot IS NULL").select("*", F.col(key).alias("cell"), F.lit(2).alias("side"))
    mine = F.pmod(F.xxhash64(F.col(node), F.lit(7)), F.col("__blocks")).cast("int")
    met = rows.where("__hot IS NOT NULL").withColumn("__mine", mine).withColumn(
        "__other", F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1))
    ).select(
        *rows.columns, F.xxhash64(key, F.least("__mine", "__other"), F.greatest("__mine", "__other")).alias("cell"),
        F.when(F.col("__mine") == F.col("__other"), 2).otherwise((F.col("__mine") > F.col("__other")).cast("int")).alias("side"),
    )
    return cold.unionByName(met).drop("__hot", "__blocks")


def linked_in_cells(cells: DataFrame, node: str, find: Callable[[pa.Table, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Links ``a``, ``b`` found within cells, thinned to a spanning forest per batch.

    ``find`` gets rows sorted by cell, with each row's cell number, and returns the row
    numbers of linked pairs.
    """

    def run(batches) -> Iterator[pa.RecordBatch]:
        def links(table: pa.Table) -> pa.RecordBatch:
            cell = table["cell"].to_numpy()
            number = np.cumsum(np.diff(cell, prepend=cell[:1]) != 0)
            a, b = find(table, number)
            names, index = np.unique(table[node].to_numpy(), return_inverse=True)
            root = local_roots(len(names), index[a], index[b])
            child = np.flatnonzero(root != np.arange(len(names)))
            return pa.RecordBatch.from_arrays([pa.array(names[child]), pa.array(names[root[child]])], names=["a", "b"])

        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            cell = held["cell"].to_numpy()
            if len(cell) and cell[0] != cell[-1]:  # the last cell may go on in the next batch
                cut = int(np.flatnonzero(cell != cell[-1])[-1]) + 1
                yield links(held.slice(0, cut).combine_chunks())
                held = held.slice(cut)
        if held is not None and held.num_rows:
            yield links(held.combine_chunks())

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")
