"""Clusters of vectors around centroids, with distances kept up to date instead of computed anew.

Components are integers, so every sum is exact. Each vector keeps its inner product
with each centroid. When a centroid moves, only its components that changed are
multiplied again and added to the stored product; distances and the nearest centroid
follow from the products. The state is written to the shared folder in each round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickledger.session import scratch_dir

#: Components are held within this size, so that differences of two fit a long.
LARGEST = 2**61
FURTHEST = 2**63 - 1
_STATE = "id bigint, vector array<bigint>, products array<bigint>, cluster int, distance bigint"


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, size: int, scale: int) -> DataFrame:
    """(id, vector) with components floor(scale * x), of the vectors with size components, all of them finite."""
    values = F.col(vector_column).cast("array<double>")
    scaled = F.transform("vector", lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    # A comparison with null is null and NaN is above infinity, so neither passes.
    finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), values.alias("vector"))
    return rows.where((F.size("vector") == size) & finite).select("id", scaled.alias("vector"))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def distances(vectors: np.ndarray, products: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to each centroid, from their inner products; FURTHEST from 2^62 on.

    Products may wrap around beyond 64 bits. A shorter distance is right all the same.
    """
    found = (vectors * vectors).sum(1)[:, None] - 2 * products + (centroids * centroids).sum(1)
    most = np.abs(vectors).max(initial=0).astype(float) + np.abs(centroids).max(initial=0)
    if most * most * vectors.shape[1] >= 2**62:
        for number, centroid in enumerate(centroids):
            found[((vectors - centroid).astype(float) ** 2).sum(1) >= 2**62, number] = FURTHEST
    return found


def _follow(old: np.ndarray, new: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task that adds to the products what changed from the old centroids to the new and finds the nearest."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), new.shape[1])
            products = _matrix(batch.column("products"), len(new)).copy()
            for number, change in enumerate(new - old):
                moved = np.flatnonzero(change)
                products[:, number] += vectors[:, moved] @ change[moved]
            away = distances(vectors, products, new)
            nearest = away.argmin(1)
            kept = pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1) * len(new), pa.int32()), pa.array(products.ravel()))
            found = [pa.array(nearest, pa.int32()), pa.array(away[np.arange(len(vectors)), nearest])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), kept, *found], ["id", "vector", "products", "cluster", "distance"])

    return follow


def _centres(state: DataFrame, before: np.ndarray) -> np.ndarray:
    """Componentwise floor(sum / count) of each cluster; an empty one keeps its centroid."""
    sums = [F.sum(F.col("vector")[i].cast("decimal(20,0)")).alias(f"s{i}") for i in range(before.shape[1])]
    after = before.copy()
    for cluster, n, *totals in state.groupBy("cluster").agg(F.count(F.lit(1)), *sums).collect():
        after[cluster] = [int(total) // n for total in totals]
    return after


def cluster_vectors(vectors: DataFrame, first: list[list[int]], rounds: int) -> tuple[DataFrame, np.ndarray]:
    """(id, cluster, distance) for each row (id, vector), and the centroids after some rounds.

    Clusters are numbered as the first centroids are. Each round assigns every vector to the nearest
    centroid, the smaller number on a tie, and then moves the centroids to the middle of
    their vectors; vectors are assigned once more at the end. A component beyond LARGEST
    counts as LARGEST, and a squared distance of 2^62 or more as FURTHEST.
    Repeated rows count each time.
    """
    spark = vectors.sparkSession
    root = scratch_dir(spark, "clusters")
    new = np.array(first, np.int64)
    old = np.zeros_like(new)
    state = vectors.select("id", "vector", F.array_repeat(F.lit(0).cast("bigint"), len(new)).alias("products"))
    for number in range(rounds + 1):
        path = f"{root}/{number}"
        state.select("id", "vector", "products").mapInArrow(_follow(old, new), _STATE).write.parquet(path)
        state = spark.read.schema(_STATE).parquet(path)
        if number < rounds:
            old, new = new, _centres(state, new)
    return state.select("id", "cluster", "distance"), new


def first_centroids(vectors: DataFrame, count: int, seed: int) -> list[list[int]]:
    """The vectors whose id has the smallest hashes with the seed, in the order of these."""
    by = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return [r.vector for r in vectors.orderBy(by.asc_nulls_last(), "vector").limit(count).select("vector").collect()]


def clustered_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each embedding's cluster of forty, its distance, and the sums of distances and centroid of the cluster."""
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    vectors = whole_vectors(table, "vec_id", "embedding", size=64, scale=256)
    first = first_centroids(vectors, count=40, seed=2)
    if not first:
        names = "vec_id bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
        return spark.createDataFrame([], names)
    found, centroids = cluster_vectors(vectors, first, rounds=5)
    # One number for each cluster, at most forty.
    sums = dict(found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)"))).collect())
    by_cluster = [min(int(sums.get(i, 0)), FURTHEST) for i in range(len(centroids))]
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return found.select(
        F.col("id").alias("vec_id"),
        "cluster",
        "distance",
        F.get(F.array(*[F.lit(s).cast("bigint") for s in by_cluster]), F.col("cluster")).alias("cluster_inertia"),
        F.lit(min(int(sum(sums.values())), FURTHEST)).cast("bigint").alias("inertia"),
        F.get(F.array(*[F.lit(h) for h in hashes]), F.col("cluster")).alias("centroid_sha256"),
    )
