"""Centroid clustering of vectors in whole numbers, with an equal-average equal-variance search.

The centroids are sorted by the sum of their components. For each vector the search starts at its
own sum and goes outward, to the nearer of the next centroid below and the next above (Guan and
Kamel, "Equal-average hyperplane partitioning method for vector quantization of image data", 1992;
Lee and Chen, "Fast closest codeword search algorithms for vector quantisation", 1994). With ``d``
components, sums ``S`` and deviations ``V`` from the mean, a squared distance is at least
``(Sx - Sc)^2 / d + (Vx - Vc)^2``. The first term alone ends the scan, both together skip a
centroid; only for the rest is the distance computed, exactly.

Components are scaled and rounded down to integers, so sums, means and distances are exact and do
not depend on how the rows are spread. Vectors take no part if they are null, have another number
of components, or hold one that is null, not finite or 2^24 or more when scaled. Repeated rows
count again; a null ``vec_id`` is an id like others. Columns other than the two named are ignored.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.shared import staged

LIMIT = 1 << 24  # larger components could overflow 64 bits


def whole_vectors(column: pa.Array, dims: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the vectors that take part, and their integer components."""
    lengths = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == dims)
    flat = column.take(pa.array(rows)).flatten().cast(pa.float64())
    values = np.floor(scale * flat.to_numpy(zero_copy_only=False).reshape(-1, dims))  # null: not a number
    sound = (np.abs(values) < LIMIT).all(axis=1)
    return rows[sound], values[sound].astype(np.int64)


class Centroids:
    """Centroids in the order of their sums; finds the nearest one of each vector."""

    def __init__(self, values: np.ndarray):
        sums = values.sum(axis=1)
        self.number = np.argsort(sums, kind="stable")
        self.values, self.sums = values[self.number], sums[self.number]
        self.spread = self._spread(self.values, self.sums)

    @staticmethod
    def _spread(values: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Square root of the summed squares of the distances from the mean."""
        squares = np.einsum("ij,ij->i", values, values)
        return np.sqrt(np.maximum(squares - sums.astype(float) ** 2 / values.shape[1], 0))

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Number of each vector's nearest centroid (ties: the smallest), squared distances, and how many were computed."""
        k, dims = self.values.shape
        sums = x.sum(axis=1)
        spread = self._spread(x, sums)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        best = np.full(len(x), np.iinfo(np.int64).max)
        found = np.full(len(x), k)
        open_, computed = np.arange(len(x)), 0
        far = np.iinfo(np.int64).max
        while len(open_):
            low, high = below[open_], above[open_]
            down = np.where(low >= 0, sums[open_] - self.sums[low], far)
            up = np.where(high < k, self.sums[np.minimum(high, k - 1)] - sums[open_], far)
            gap = np.minimum(down, up)
            near = (gap < far) & (gap**2 <= best[open_].astype(float) * dims)
            open_, at, gap = open_[near], np.where(down <= up, low, high)[near], gap[near]
            went_down = (down <= up)[near]
            below[open_[went_down]] -= 1
            above[open_[~went_down]] += 1
            bound = gap.astype(float) ** 2 / dims + (spread[open_] - self.spread[at]) ** 2
            close = bound * (1 - 1e-6) - 1 <= best[open_]  # room for rounding
            rows, at = open_[close], at[close]
            difference = x[rows] - self.values[at]
            distance = np.einsum("ij,ij->i", difference, difference)
            computed += len(rows)
            number = self.number[at]
            better = (distance < best[rows]) | ((distance == best[rows]) & (number < found[rows]))
            best[rows[better]], found[rows[better]] = distance[better], number[better]
        return found, best, computed


def _first_centroids(vectors: DataFrame, k: int, dims: int, scale: float, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes."""

    def whole(batches):
        for batch in batches:
            rows, values = whole_vectors(batch.column(1), dims, scale)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), dims).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), lists], names=["key", "values"])

    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    chosen = vectors.select(key, "embedding").mapInArrow(whole, "key string, values array<long>").orderBy("key", "values").limit(k)
    return np.array([row["values"] for row in chosen.collect()], dtype=np.int64).reshape(-1, dims)


def _moved(vectors: DataFrame, centroids: np.ndarray, scale: float) -> np.ndarray:
    """Each centroid replaced by the mean, rounded down, of the vectors nearest to it."""
    k, dims = centroids.shape

    def add_up(batches):
        search, counts, sums = Centroids(centroids), np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for batch in batches:
            _, x = whole_vectors(batch.column(0), dims, scale)
            cluster, _, _ = search.nearest(x)
            counts += np.bincount(cluster, minlength=k)
            np.add.at(sums, cluster, x)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(filled), pa.array(counts[filled]), pa.array(list(sums[filled]), pa.list_(pa.int64()))], names=["cluster", "n", "sums"]
        )

    parts = vectors.select("embedding").mapInArrow(add_up, "cluster long, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(dims))).alias("sums"))
    moved = centroids.copy()
    for row in totals.collect():  # one row per centroid
        moved[row.cluster] = np.array(row.sums) // row.n
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 16, dims: int = 64, scale: float = 64.0, rounds: int = 3, seed: int = 1) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid`` for each vector that takes part.

    Distances are squared. The inertia is their sum, over the cluster and over all. With fewer than
    ``k`` vectors there are as many clusters; without any the result is empty. The centroids, a
    fixed number of short rows, are all that passes through the driver.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    centroids = _first_centroids(vectors, k, dims, scale, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(vectors, centroids, scale)

    def assign(batches):
        search = Centroids(centroids)
        for batch in batches:
            rows, x = whole_vectors(batch.column(1), dims, scale)
            cluster, distance, _ = search.nearest(x)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(cluster, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"]
            )

    assigned = staged(vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(c, inertia[c], sum(inertia.values()), centroids[c].tolist()) for c in inertia]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster, with a digest of the cluster's centroid."""
    found = cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid", digest).withColumnRenamed("centroid", "centroid_sha256")
