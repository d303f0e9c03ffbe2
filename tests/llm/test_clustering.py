import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from assayline.llm.clustering import (
    PrincipalAxes,
    cluster_vectors,
    nearest_centroids,
    fit_principal_axes,
)
from assayline.llm.queries import embedding_clusters
from tests.builders import collect_sorted_rows
from tests.llm.corpus import create_df, with_clashing_columns


def create_embeddings_df(spark, rows):
    return with_clashing_columns(
        create_df(spark, rows, "vec_id long, embedding array<double>")
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_k_means(rows, num_clusters, passes, seed=0):
    """Run brute-force k-means with Python integers. Return ``(vec_id, cluster, distance)`` rows and the centroids."""
    points = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in rows
    ]
    centroids = [
        vector
        for _, vector in sorted(
            (sha256(f"{seed}:{vec_id}"), vector) for vec_id, vector in points
        )
    ][:num_clusters]

    def find_nearest_centroid(vector):
        return min(
            (sum((a - b) ** 2 for a, b in zip(vector, centroid)), i)
            for i, centroid in enumerate(centroids)
        )[::-1]

    for _ in range(passes):
        assignments = [find_nearest_centroid(vector)[0] for _, vector in points]
        for cluster in set(assignments):
            members = [
                vector
                for (_, vector), assigned_cluster in zip(points, assignments)
                if assigned_cluster == cluster
            ]
            centroids[cluster] = [
                sum(components) // len(members) for components in zip(*members)
            ]
    return (
        sorted((vec_id, *find_nearest_centroid(vector)) for vec_id, vector in points),
        centroids,
    )


def make_blobs(count: int) -> list[tuple]:
    """Generate 12 tight clusters in 24 dimensions, with centres in a 3-dimensional subspace that is not axis-aligned."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 3)) @ rng.normal(size=(3, 24)) + 5
    return list(
        enumerate(
            (
                centres[rng.integers(12, size=count)] + rng.normal(0, 0.05, (count, 24))
            ).tolist()
        )
    )


@pytest.mark.parametrize("explained", [0, 0.9, 1])
def test_explained_variance_affects_pruning_but_not_results(spark, explained):
    rows = make_blobs(400)
    result = cluster_vectors(
        create_embeddings_df(spark, rows),
        12,
        passes=3,
        dimensions=24,
        explained=explained,
    )
    members, centroids = reference_k_means(rows, 12, passes=3)
    assert (
        collect_sorted_rows(result.members.drop("verified")) == members
        and result.centroids.tolist() == centroids
    )
    assert (
        np.mean(collect_sorted_rows(result.members, "verified"))
        < {0: 6, 0.9: 3, 1: 1.1}[explained]
    )


def test_principal_axes_match_svd_of_full_dataset(spark):
    vectors = np.floor(
        256 * np.array([vector for _, vector in make_blobs(300)])
    ).astype(int)
    result = fit_principal_axes(
        create_df(spark, zip(vectors.tolist()), "vector array<long>"),
        24,
        explained=0.99,
    )
    expected = np.linalg.svd(vectors - vectors.mean(axis=0), full_matrices=False).Vh[:3]
    assert result.mean == pytest.approx(vectors.mean(axis=0))
    assert np.abs(expected @ result.axes) == pytest.approx(np.eye(3), abs=1e-6)


@pytest.mark.parametrize("offset", [0, 10**7])
def test_float32_sketches_preserve_tie_breaking(offset):
    rng = np.random.default_rng(4)
    vectors, centroids = (
        rng.integers(-2, 3, (count, 4)) + offset for count in (3000, 30)
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    for num_axes in (1, 4):
        axes = PrincipalAxes(
            np.full(4, 0.3), np.linalg.qr(rng.normal(size=(4, 4))).Q[:, :num_axes]
        )
        rounded_sketches = axes.sketches(vectors).astype(np.float32).astype(float)
        cluster, distance, _ = nearest_centroids(
            vectors, rounded_sketches, centroids, axes.sketches(centroids)
        )
        assert (cluster == distances.argmin(axis=1)).all() and (
            distance == distances.min(axis=1)
        ).all()


def test_handles_ties_duplicates_empty_clusters_and_invalid_rows(spark):
    valid_rows = [(vec_id, [-0.01, 0.0]) for vec_id in range(6)] + [
        (6, [0.0, 0.0]),
        *[(7, [-0.5, -0.013])] * 2,
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    result = cluster_vectors(
        create_embeddings_df(spark, valid_rows + list(enumerate(invalid_vectors, 8))),
        5,
        passes=2,
        dimensions=2,
    )
    members, centroids = reference_k_means(valid_rows, 5, passes=2)
    sizes = Counter(cluster for _, cluster, _ in members)
    assert (
        collect_sorted_rows(result.members.drop("verified")) == members
        and len(sizes) < 5
    )
    assert collect_sorted_rows(result.clusters(), "cluster", "centroid", "size") == [
        (n, centroids[n], sizes[n]) for n in range(5)
    ]


def test_handles_fewer_vectors_than_clusters_and_null_id(spark):
    result = cluster_vectors(
        create_embeddings_df(spark, [(None, [1.0]), (1, [2.0])]),
        40,
        passes=1,
        dimensions=1,
    )
    assert collect_sorted_rows(result.members.drop("verified")) == [
        (None, 1, 0),
        (1, 0, 0),
    ]


def test_empty_input_returns_empty_output(spark):
    result = cluster_vectors(create_embeddings_df(spark, []), 3, passes=2, dimensions=4)
    assert result.members.isEmpty() and result.clusters().isEmpty()


def test_raises_on_components_that_would_overflow(spark):
    with pytest.raises(Exception, match="lower the scale"):
        cluster_vectors(
            create_embeddings_df(spark, [(1, [1e30])]), 1, passes=1, dimensions=1
        )


def test_stored_embedding_clusters_match_reference(spark, stored):
    rows = zip(
        *pq.read_table(f"{stored}/embeddings.parquet", columns=["vec_id", "embedding"])
        .to_pydict()
        .values()
    )
    members, centroids = reference_k_means(rows, 40, passes=5, seed=2)
    inertia = [
        sum(
            distance
            for _, assigned_cluster, distance in members
            if assigned_cluster == cluster
        )
        for cluster in range(40)
    ]
    assert collect_sorted_rows(embedding_clusters(spark, stored)) == [
        (
            vec_id,
            cluster,
            distance,
            inertia[cluster],
            sum(inertia),
            sha256(",".join(map(str, centroids[cluster]))),
        )
        for vec_id, cluster, distance in members
    ]
