"""Cluster integer vectors around centroids, comparing a vector only with centroids that may be its nearest.

Each vector keeps its last exact distance to every centroid and the round in which it was taken. By the
triangle inequality that distance has changed by at most the way from where the centroid stood then to
where it stands now. This way is the norm of the whole displacement, which the centroids' history gives,
so a centroid that moves to and fro loosens no bound. Only vectors whose bounds leave a doubt are measured
again, exactly, so the result is that of comparing every vector with every centroid.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

_LARGEST = 1 << 24  # components up to this size have squared distances that fit 64 bits
_SLACK = 1e-6  # more than the rounding error of any bound
_STATE = "vec_id long, vector array<int>, cluster int, squared array<long>, seen array<int>"


class Clusters(NamedTuple):
    """``members``: ``vec_id, cluster, distance`` per vector; ``centroids``: ``cluster, centroid`` (integers)."""

    members: DataFrame
    centroids: DataFrame


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _lists(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel(), kind))


def reassign(
    vectors: np.ndarray, cluster: np.ndarray, squared: np.ndarray, seen: np.ndarray, history: np.ndarray
) -> np.ndarray:
    """Nearest centroid of each vector (ties: the smaller number), given the one of the round before.

    ``history`` holds the centroids of all rounds up to this one. ``squared`` has the last exact squared
    distance of each vector to each centroid and ``seen`` its round; both are brought up to date for the
    centroids that are measured again.
    """
    now, row = len(history) - 1, np.arange(len(vectors))
    if now:
        moved = np.sqrt(((history - history[-1]) ** 2).sum(axis=2).astype(float))[seen, np.arange(squared.shape[1])]
        known = np.sqrt(squared.astype(float))
        lower, upper = known - moved, (known + moved)[row, cluster]
        near = lower <= upper[:, None] + _SLACK
        near[row, cluster] = False
        doubtful = near.any(axis=1)
        own = np.sqrt(((vectors - history[-1][cluster]) ** 2).sum(axis=1).astype(float), where=doubtful, out=upper)
        near &= doubtful[:, None] & (lower <= own[:, None] + _SLACK)
        near[row, cluster] = doubtful
    else:
        doubtful, near = np.ones(len(vectors), dtype=bool), np.ones(squared.shape, dtype=bool)
    for number, centroid in enumerate(history[-1]):
        again = np.flatnonzero(near[:, number])
        squared[again, number] = ((vectors[again] - centroid) ** 2).sum(axis=1)
        seen[again, number] = now
    measured = np.where(near, squared, np.iinfo(np.int64).max)
    return np.where(doubtful, measured.argmin(axis=1), cluster)


def _round(history: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The task of one round: read vectors with their state and put out both, the state renewed."""
    count, width = history.shape[1:]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), width)
            if len(history) == 1:
                cluster = np.zeros(len(vectors), dtype=np.int64)
                squared, seen = np.zeros((2, len(vectors), count), dtype=np.int64)
            else:
                cluster = batch.column("cluster").to_numpy()
                squared, seen = _matrix(batch.column("squared"), count), _matrix(batch.column("seen"), count)
            cluster = reassign(vectors, cluster, squared, seen, history)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(cluster, pa.int32()),
                 _lists(squared, pa.int64()), _lists(seen, pa.int32())],
                names=["vec_id", "vector", "cluster", "squared", "seen"],
            )

    return rows


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Componentwise floor of each cluster's mean; a cluster without vectors keeps its centroid."""
    width = centroids.shape[1]
    sums = state.groupBy("cluster").agg(F.count("*").alias("n"), *(F.sum(F.col("vector")[i]).alias(f"s{i}") for i in range(width)))
    moved = centroids.copy()
    for row in sums.collect():  # one row per centroid
        moved[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(width)]
    return moved


def cluster_vectors(
    embeddings: DataFrame, count: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, seed: int = 1
) -> Clusters:
    """Assign each vector of ``embeddings`` (``vec_id, embedding``) to the nearest of ``count`` centroids.

    Components are scaled and rounded down to integers, so all sums are exact and reruns agree. The first
    centroids are the vectors whose ids, joined to ``seed``, have the smallest hashes. Each round assigns all
    vectors and moves the centroids to the means; a last assignment follows.

    Vectors of another width, or with a component that is null, not finite or beyond 2**24 after scaling,
    are left out. A null ``vec_id`` is clustered too but starts no centroid while others can. Repeated rows
    are vectors of their own. With fewer vectors than ``count`` there are fewer centroids; without any, both
    results are empty. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    scaled = F.transform(embeddings["embedding"], lambda x: F.floor(x.cast("double") * scale))
    unfit = F.exists(embeddings["embedding"], lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double") * scale) >= _LARGEST))
    vectors = embeddings.where((F.size(embeddings["embedding"]) == width) & ~unfit).select(
        embeddings["vec_id"].cast("long").alias("vec_id"), scaled.cast("array<int>").alias("vector")
    )
    turn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(turn.asc_nulls_last(), "vector").limit(count).collect()
    history = np.array([[row["vector"] for row in first]], dtype=np.int64).reshape(1, len(first), width)
    if not first:
        members = vectors.selectExpr("vec_id", "0 as cluster", "0L as distance").where("false")
        return Clusters(members, spark.createDataFrame([], "cluster int, centroid array<long>"))

    state = stored(vectors.mapInArrow(_round(history), _STATE), "vector-clusters")
    for _ in range(rounds):
        history = np.append(history, _means(state, history[-1])[None], axis=0)
        state = stored(state.mapInArrow(_round(history), _STATE), "vector-clusters")

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _matrix(batch.column("vector"), width) - history[-1][batch.column("cluster").to_numpy()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("cluster"), pa.array((apart**2).sum(axis=1))],
                names=["vec_id", "cluster", "distance"],
            )

    members = state.select("vec_id", "vector", "cluster").mapInArrow(distances, "vec_id long, cluster int, distance long")
    centroids = spark.createDataFrame(list(enumerate(history[-1].tolist())), "cluster int, centroid array<long>")
    return Clusters(members, centroids)
