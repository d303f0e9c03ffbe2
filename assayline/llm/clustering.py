"""Exact k-means on integer vectors, using PCA lower bounds to prune most candidate centroids.

Each vector is stored with its *sketch*: its projection onto the leading principal axes, followed by the residual norm.
Rotation preserves distances, and the distance between two residuals is at least the difference of their norms, so the
squared distance between two sketches is a lower bound on that between their vectors. Exact integer distances are
computed only for centroids that this bound cannot prune. The axes therefore affect performance, but never the result.

Each pass scans the stored vectors once. Vectors are never shuffled: each task emits one partial sum per centroid.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.llm.bounded import share
from assayline.llm.integer_vectors import (
    to_integer_matrix,
    is_finite,
    to_list_array,
    quantise,
)
from assayline.scratch import materialize

# Tolerance relative to the squared norms. Storing sketches in single precision shifts a bound by far less than this.
_EPSILON = 1e-6
_MAX_BATCH_ELEMENTS = 2_000_000

_BatchAggregator = Callable[[pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class PrincipalAxes:
    mean: np.ndarray
    axes: np.ndarray
    """Orthonormal columns, in descending order of variance."""

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        centred = vectors - self.mean
        projected = centred @ self.axes
        return np.column_stack(
            [projected, np.linalg.norm(centred - projected @ self.axes.T, axis=1)]
        )


@dataclass(frozen=True)
class Clustering:
    members: DataFrame
    """``vec_id``, ``cluster``, squared ``distance`` to the centroid, and exact distance count (``verified``)."""
    centroids: np.ndarray

    def clusters(self) -> DataFrame:
        """Return one row per centroid: ``cluster``, ``centroid``, its checksum, ``size`` and ``cluster_inertia``."""
        digests = [
            hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()
            for row in self.centroids.tolist()
        ]
        columns = {
            "cluster": np.arange(len(digests), dtype=np.int32),
            "centroid": to_list_array(self.centroids),
            "centroid_sha256": pa.array(digests, pa.string()),
        }
        metrics = F.count("*").alias("size"), F.sum("distance").alias("cluster_inertia")
        centroids = self.members.sparkSession.createDataFrame(pa.table(columns))
        return centroids.join(
            self.members.groupBy("cluster").agg(*metrics), "cluster", "left"
        ).fillna(0)


def cluster_vectors(
    embeddings: DataFrame,
    clusters: int,
    passes: int,
    dimensions: int,
    scale: int = 256,
    seed: int = 0,
    explained: float = 0.9,
) -> Clustering:
    """Cluster every ``embedding`` that has exactly ``dimensions`` components, all non-null and finite.

    Each component ``x`` is quantised to ``floor(scale * x)``. Centroids are initialised from the vectors with the
    smallest SHA-256 of ``<seed>:<vec_id>``. Each pass assigns every vector to its nearest centroid, breaking ties by
    lowest index, and updates each centroid to the floored mean of its vectors. Empty clusters keep their centroid.
    A final assignment follows the last pass. Sketches use enough axes to capture the fraction ``explained`` of the
    total variance.

    Duplicate rows are counted and preserved, rows with a null id are chosen last as initial centroids, and other
    columns are ignored. With fewer vectors than ``clusters``, each vector initialises a centroid. Empty input yields
    no members or centroids. Components too large for exact 64-bit distances raise an error.
    """
    if clusters < 1 or passes < 0 or dimensions < 1 or not 0 <= explained <= 1:
        raise ValueError(
            "clusters and dimensions must be positive, passes not negative, and explained a share"
        )
    valid = embeddings.select("vec_id", "embedding").filter(
        is_finite("embedding") & (F.size("embedding") == dimensions)
    )
    vectors = valid.select("vec_id", quantise("embedding", scale).alias("vector"))
    axes = fit_principal_axes(vectors, dimensions, explained)
    sketched = materialize(_with_sketches(vectors, axes))

    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    initial_rows = (
        sketched.orderBy(sample_key.asc_nulls_last(), "vector")
        .limit(clusters)
        .select("vector")
        .collect()
    )
    centroids = np.array([row.vector for row in initial_rows], np.int64).reshape(
        -1, dimensions
    )
    for _ in range(passes):
        centroids, previous = _update_centroids(sketched, centroids, axes), centroids
        if np.array_equal(centroids, previous):
            break
    return Clustering(
        materialize(_assign_clusters(sketched, centroids, axes)), centroids
    )


def fit_principal_axes(
    vectors: DataFrame, dimensions: int, explained: float
) -> PrincipalAxes:
    """Fit the leading principal axes of ``vector``. Tasks emit only counts, sums and sums of products."""

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack(
            [to_integer_matrix(batch["vector"], dimensions), np.ones(len(batch))]
        )
        return augmented.T @ augmented

    totals = _sum_batch_matrices(
        vectors.select("vector"),
        lambda: compute_moments,
        np.zeros((dimensions + 1, dimensions + 1)),
    )
    means = totals / max(totals[-1, -1], 1)
    variances, axes = np.linalg.eigh(
        means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
    )
    cum_var = np.cumsum(np.maximum(variances[::-1], 0))
    return PrincipalAxes(
        means[-1, :-1],
        axes[:, ::-1][:, : np.searchsorted(cum_var, explained * cum_var[-1]) + 1],
    )


def nearest_centroids(
    vectors: np.ndarray,
    sketches: np.ndarray,
    centroids: np.ndarray,
    centroid_sketches: np.ndarray,
) -> np.ndarray:
    """Return three rows: each vector's nearest centroid, squared distance, and number of exact distances computed."""

    def squared_distances(
        vector_idx: np.ndarray, centroid_idx: np.ndarray
    ) -> np.ndarray:
        diffs = vectors[vector_idx] - centroids[centroid_idx]
        return np.einsum("ij,ij->i", diffs, diffs)

    squared_norms = (sketches**2).sum(axis=1)[:, None] + (centroid_sketches**2).sum(
        axis=1
    )
    lower_bounds = (1 - _EPSILON) * squared_norms - 2 * sketches @ centroid_sketches.T
    row_idx = np.arange(len(vectors))
    best_guess = lower_bounds.argmin(axis=1)
    distances = np.full(lower_bounds.shape, np.iinfo(np.int64).max)
    distances[row_idx, best_guess] = squared_distances(row_idx, best_guess)
    is_candidate = lower_bounds <= distances[row_idx, best_guess, None]
    is_candidate[row_idx, best_guess] = False
    distances[is_candidate] = squared_distances(*np.nonzero(is_candidate))
    return np.array(
        [distances.argmin(axis=1), distances.min(axis=1), is_candidate.sum(axis=1) + 1]
    )


def _with_sketches(vectors: DataFrame, axes: PrincipalAxes) -> DataFrame:
    load_axes = share(vectors.sparkSession, axes)

    def add_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_axes = load_axes()
        for batch in batches:
            sketches = local_axes.sketches(
                to_integer_matrix(batch["vector"], len(local_axes.mean))
            )
            yield batch.append_column(
                "sketch", to_list_array(sketches.astype(np.float32))
            )

    return vectors.mapInArrow(
        add_sketches, f"{vectors.schema.toDDL()}, sketch array<float>"
    )


def _assign_batch(
    batch: pa.RecordBatch, centroids: np.ndarray, centroid_sketches: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the batch's vectors, followed by the three rows from :func:`nearest_centroids`."""
    vectors = to_integer_matrix(batch["vector"], centroids.shape[1])
    sketches = np.asarray(batch["sketch"].flatten(), np.float64).reshape(
        -1, centroid_sketches.shape[1]
    )
    chunks = np.array_split(
        np.arange(len(batch)),
        min(len(batch) * centroids.size // _MAX_BATCH_ELEMENTS, len(batch)) + 1,
    )
    results = [
        nearest_centroids(vectors[chunk], sketches[chunk], centroids, centroid_sketches)
        for chunk in chunks
    ]
    return vectors, *np.hstack(results)


def _update_centroids(
    sketched: DataFrame, centroids: np.ndarray, axes: PrincipalAxes
) -> np.ndarray:
    load_model = share(sketched.sparkSession, (centroids, axes.sketches(centroids)))
    shape = len(centroids), centroids.shape[1] + 1

    def make_aggregator() -> _BatchAggregator:
        model = load_model()

        def sum_by_cluster(batch: pa.RecordBatch) -> np.ndarray:
            (vectors, nearest, *_), sums = _assign_batch(batch, *model), np.zeros(
                shape, np.int64
            )
            np.add.at(
                sums, nearest, np.pad(vectors, ((0, 0), (0, 1)), constant_values=1)
            )
            return sums

        return sum_by_cluster

    sums, sizes = np.hsplit(
        _sum_batch_matrices(
            sketched.drop("vec_id"), make_aggregator, np.zeros(shape, np.int64)
        ),
        [-1],
    )
    return np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids)


def _assign_clusters(
    sketched: DataFrame, centroids: np.ndarray, axes: PrincipalAxes
) -> DataFrame:
    load_model = share(sketched.sparkSession, (centroids, axes.sketches(centroids)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model()
        for batch in batches:
            _, nearest, distance, verified = _assign_batch(batch, *model)
            columns = [
                batch["vec_id"],
                nearest.astype(np.int32),
                distance,
                verified.astype(np.int32),
            ]
            yield pa.record_batch(
                columns, ["vec_id", "cluster", "distance", "verified"]
            )

    id_ddl = sketched.select("vec_id").schema.toDDL()
    return sketched.mapInArrow(
        assign, f"{id_ddl}, cluster int, distance long, verified int"
    )


def _sum_batch_matrices(
    df: DataFrame, make_aggregator: Callable[[], _BatchAggregator], zero: np.ndarray
) -> np.ndarray:
    """Sum per-batch matrices within each task, then element-wise in Spark, so only one matrix reaches the driver."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.ravel(sum(map(make_aggregator(), batches)))
        if total.any():
            yield pa.record_batch(
                {"cell": np.flatnonzero(total), "value": total[total != 0]}
            )

    cells = df.mapInArrow(
        sum_partition,
        f"cell long, value {'double' if zero.dtype.kind == 'f' else 'long'}",
    )
    summed = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = zero.copy()
    total.flat[summed["cell"].to_numpy()] = summed["value"].to_numpy()
    return total
