"""Nearest neighbours by cosine, through few-dimensional projections and kd-trees.

After Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional
Euclidean Space with a Tiny Index" (2014). Unit vectors are projected onto 8 random normal
directions. A squared projected distance is then the squared distance times a chi-square
variable. Each block of vectors has a kd-tree over its projections; a query visits leaves by
growing projected distance and verifies their vectors in full, until a vector nearer than
the k-th found so far would have been met with probability ``CERTAINTY``.

Vectors that are null, empty, of length zero, or hold null or non-finite components take no
part, as queries or as candidates. Of equal vectors only the smallest ids can be among the
nearest, so each block holds a vector once with its ``k + 1`` smallest ids. A row is never its
own neighbour; rows that repeat a query's id are taken for the query itself.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.shared import staged

DIRECTIONS, CERTAINTY, SEED = 8, 0.98, 20
LEAF, BLOCK_ROWS, QUERY_ROWS = 64, 25_000, 5_000


def chi_square_cdf(x: np.ndarray, freedom: int = DIRECTIONS) -> np.ndarray:
    """P(chi-square <= x) for an even number of degrees of freedom."""
    half = np.minimum(np.asarray(x, dtype=np.float64) / 2, 700)
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(freedom // 2))


def _leaves(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A kd-tree's leaves: point numbers leaf by leaf, and the borders between leaves."""
    order, borders, todo = [], [0], [np.arange(len(points))]
    while todo:
        at = todo.pop()
        if len(at) > LEAF:
            axis = int(np.argmax(np.ptp(points[at], axis=0)))
            at = at[np.argpartition(points[at, axis], len(at) // 2)]
            todo += [at[len(at) // 2 :], at[: len(at) // 2]]
        else:
            order.append(at)
            borders.append(borders[-1] + len(at))
    return np.concatenate(order), np.array(borders)


class Block:
    """Some unit vectors with a kd-tree over their projections."""

    def __init__(self, vectors: np.ndarray, ids: list):
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.directions = np.random.default_rng(SEED).standard_normal((vectors.shape[1], DIRECTIONS))
        projected = unit @ self.directions
        order, self.borders = _leaves(projected)
        self.unit, self.ids, projected = unit[order], [ids[i] for i in order], projected[order]
        self.low = np.minimum.reduceat(projected, self.borders[:-1])
        self.high = np.maximum.reduceat(projected, self.borders[:-1])

    def nearest(self, query: np.ndarray, own, k: int) -> list[tuple]:
        """``(score, id)`` of the k nearest, nearest first, without the id ``own``."""
        query = query / np.linalg.norm(query)
        at = query @ self.directions
        gap = (np.maximum(np.maximum(self.low - at, at - self.high), 0) ** 2).sum(axis=1)
        leaves = np.argsort(gap, kind="stable")
        rows, scores, done, step = [], [], 0, 4
        while done < len(leaves):
            met = np.concatenate([np.arange(self.borders[i], self.borders[i + 1]) for i in leaves[done : done + step]])
            rows.append(met)
            scores.append(self.unit[met] @ query)
            done, step = done + step, min(2 * step, 64)
            every = np.concatenate(scores)
            if done < len(leaves) and len(every) > k:
                kth = max(2 - 2 * np.partition(every, -k - 1)[-k - 1], 1e-12)
                if chi_square_cdf(gap[leaves[done]] / kth) >= CERTAINTY:
                    break
        rows, scores = np.concatenate(rows), np.concatenate(scores)
        if len(scores) > k + 1:
            best = scores >= np.partition(scores, -k - 1)[-k - 1]
            rows, scores = rows[best], scores[best]
        found = [(s, i) for s, r in zip(scores.tolist(), rows) for i in self.ids[r] if i != own]
        return sorted(found, key=lambda x: (-x[0], x[1]))[:k]


def usable(vectors: DataFrame) -> DataFrame:
    """``id, vector`` (double) of the vectors that take part."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return vectors.where(F.col("vector").isNotNull() & F.col("id").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0))


def search(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k nearest of ``vectors`` for each query.

    Both tables have ``id`` and ``vector`` (array of double). Blocks of bounded size meet
    portions of the queries; the best of all blocks are then ranked.
    """
    same = Window.partitionBy("vector").orderBy("id")
    lowest = usable(vectors).distinct().withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
    index = staged(lowest.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")), "vectors")
    asked = staged(usable(queries).distinct(), "queries")
    blocks, portions = max(1, math.ceil(index.count() / BLOCK_ROWS)), max(1, math.ceil(asked.count() / QUERY_ROWS))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = index.withColumn("block", F.pmod(F.xxhash64("vector"), F.lit(blocks)).cast("int")).withColumn("portion", every(portions))
    asked = asked.withColumn("portion", F.pmod(F.xxhash64("id"), F.lit(portions)).cast("int")).withColumn("block", every(blocks))

    def meet(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        for width, some in rows.groupby(rows["vector"].str.len()):
            block = Block(np.stack(some["vector"].to_numpy()).astype(np.float64), [x.tolist() for x in some["ids"]])
            for own, vector in zip(wanted["id"].tolist(), wanted["vector"]):
                if len(vector) == width:
                    out += [(own, i, s) for s, i in block.nearest(np.asarray(vector, np.float64), own, k)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    found = asked.groupBy("block", "portion").cogroup(index.groupBy("block", "portion")).applyInPandas(
        lambda wanted, rows: meet(rows, wanted), "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector")
    )
    return search(rows.where("id % 50 = 0"), rows)
