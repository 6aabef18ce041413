"""Exact top-k search by inner product over integer vectors.

Vectors are kept in ranges of a few thousand rows, each with small blocks. The
components are the terms: from a block's largest and smallest value of each, a
query gets an upper bound of any score in the block. Blocks are scored in the
order of these bounds until the next bound lies below the k-th best score.
Queries go to the ranges in packs, so each range is read once for a whole pack.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RANGE_ROWS = 8192
BLOCK_ROWS = 128
#: Queries that go to a range at once.
PACK_ROWS = 4096
SCALE = 1024
#: Components are held within this size after scaling, and scores within that of a long.
LARGEST = float(2**62)
MOST = 2**63 - 1
_PACKED = "size int, ids binary, vectors binary"


def _whole_vectors(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(number of components, rows, integer vectors) of the usable vectors, by number of components."""
    lists = column.cast(pa.list_(pa.float64()))
    first = lists.offsets.to_numpy()
    values = lists.values.to_numpy(zero_copy_only=False)
    scaled = np.clip(np.floor(values * float(SCALE)), -LARGEST, LARGEST)
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    size = np.diff(first)
    good = lists.is_valid().to_numpy(zero_copy_only=False) & (bad[first[1:]] == bad[first[:-1]]) & (size > 0)
    for n in np.unique(size[good]):
        rows = np.flatnonzero(good & (size == n))
        yield int(n), rows, scaled[first[rows][:, None] + np.arange(n)].astype(np.int64)


def _pack_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for n, rows, vectors in _whole_vectors(batch.column(1)):
            if np.abs(vectors).max() < 2**31:
                vectors = vectors.astype(np.int32)
            for lo in range(0, len(rows), RANGE_ROWS):
                own = slice(lo, lo + RANGE_ROWS)
                yield pa.RecordBatch.from_arrays([pa.array([n], pa.int32()), pa.array([ids[rows[own]].astype(np.int64).tobytes()]), pa.array([vectors[own].tobytes()])], ["size", "ids", "vectors"])


def _unpacked(row: dict) -> np.ndarray:
    """Vectors of a range, one a row; they take four bytes a component where that is enough."""
    width = len(row["vectors"]) // (len(row["ids"]) // 8 * row["size"])
    return np.frombuffer(row["vectors"], f"i{width}").reshape(-1, row["size"]).astype(np.int64)


def _within_long(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, -MOST, MOST) if scores.dtype == object else scores


def _best(query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of a query's k best rows but row own, best first, ties by smaller id."""
    best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for block in np.argsort(-bounds, kind="stable"):
        if len(best) == k and bounds[block] < best[-1]:
            break
        rows = np.arange(block * BLOCK_ROWS, min((block + 1) * BLOCK_ROWS, len(ids)))
        rows = rows[rows != own]
        scores = np.concatenate([best, _within_long(vectors[rows] @ query).astype(np.int64)])
        found = np.concatenate([best_ids, ids[rows]])
        order = np.lexsort([found, -scores])[:k]
        best_ids, best = found[order], scores[order]
    return best_ids, best


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                whole = _unpacked(row)
                queries = np.frombuffer(row["queries"], np.int64).reshape(-1, whole.shape[1])
                # Float products are exact, and fast, as long as no sum can pass 2^53. Beyond a long only Python's integers are.
                most = float(np.abs(whole).max()) * float(np.abs(queries).max()) * whole.shape[1]
                kind = np.float64 if most < 2**53 else np.int64 if most < 2**62 else object
                vectors, queries = whole.astype(kind), queries.astype(kind)
                starts = np.arange(0, len(ids), BLOCK_ROWS)
                high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
                bounds = _within_long(np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T)
                whose = np.frombuffer(row["whose"], np.int64).reshape(-1, 3)
                for (query_id, part, at), query, bound in zip(whose, queries, bounds, strict=True):
                    found, scores = _best(query, at if part == row["part"] else -1, ids, vectors, bound, k)
                    columns = [np.full(len(found), x) for x in (part, at, query_id)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, found, scores)], ["part", "at", "query_id", "vec_id", "score"])

    return search


def search_vectors(vectors: DataFrame, id_column: str, vector_column: str, every: int, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best rows for each row whose id is a multiple of every.

    Components are floor(1024 x); a score is the inner product. A row is no
    candidate for itself, but other rows with its id are. Ties go to the smaller
    id. Null vectors, those with null, infinite or NaN components, empty ones, and
    rows without an id take no part. Only vectors of equal length are compared. A
    component beyond LARGEST counts as LARGEST, a score beyond a long as the largest long.
    """
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>")).where("id is not null")
    ranges = rows.mapInArrow(_pack_ranges, _PACKED).withColumn("part", F.monotonically_increasing_id()).checkpoint()
    n_queries = rows.where(F.col("id") % every == 0).count()

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                own = np.flatnonzero(ids % every == 0)
                whose = np.stack([ids[own], np.full(len(own), row["part"]), own], 1)
                whole = _unpacked(row)[own]
                yield pa.RecordBatch.from_arrays([pa.array([row["size"]] * len(own), pa.int32()), pa.array([x.tobytes() for x in whose], pa.binary()), pa.array([x.tobytes() for x in whole], pa.binary())], ["size", "whose", "queries"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(0).to_numpy()
            for n in np.unique(sizes):
                own = batch.filter(pa.array(sizes == n))
                yield pa.RecordBatch.from_arrays([pa.array([n], pa.int32()), *(pa.array([b"".join(own.column(i).to_pylist())], pa.binary()) for i in (1, 2))], ["size", "whose", "queries"])

    single = ranges.mapInArrow(take, "size int, whose binary, queries binary")
    packs = single.repartition(1 + n_queries // PACK_ROWS).mapInArrow(pack, "size int, whose binary, queries binary")
    parts = ranges.groupBy("size").agg(F.collect_list("part").alias("part"))
    sent = packs.join(parts, "size").select("whose", "queries", F.explode("part").alias("part"))
    found = ranges.join(sent, "part").select("part", "size", "ids", "vectors", "whose", "queries").mapInArrow(_search(k), "part bigint, at bigint, query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("part", "at").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best partners of every hundredth embedding among all others."""
    return search_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id", "embedding", every=100, k=10)
