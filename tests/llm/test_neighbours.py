from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from assayline.llm.kmeans_tree import KMeansTree
from assayline.llm.neighbours import build_index, calibrate_visits, nearest_neighbours
from assayline.llm.queries import embedding_neighbours
from tests.builders import collect_sorted_rows
from tests.llm.corpus import create_df, with_clashing_columns


def create_embeddings_df(spark, rows):
    return with_clashing_columns(
        create_df(spark, rows, "vec_id long, embedding array<double>")
    )


def make_clustered_vectors(count):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 12))[rng.integers(30, size=count)] + rng.normal(
        scale=0.3, size=(count, 12)
    )
    return points * rng.uniform(0.5, 2, size=(count, 1))


def check_and_compute_recall(result_df, vectors, query_ids, k):
    """Validate neighbour ordering and scores, then return recall@k."""
    neighbours_by_query, hits = defaultdict(list), 0
    for query_id, rank, vec_id, score in collect_sorted_rows(result_df):
        assert (
            score == np.cumsum(vectors[query_id] * vectors[vec_id])[-1]
            and rank == len(neighbours_by_query[query_id]) + 1
        )
        neighbours_by_query[query_id].append((-score, vec_id))
    assert list(neighbours_by_query) == list(query_ids)
    for query_id, neighbours in neighbours_by_query.items():
        assert neighbours == sorted(neighbours) and len(neighbours) == k
        ranking = np.argsort(-(vectors * vectors[query_id]).sum(axis=1), kind="stable")
        hits += len(
            set(ranking[ranking != query_id][:k]) & {vec_id for _, vec_id in neighbours}
        )
    return hits / (k * len(neighbours_by_query))


def test_traversal_visits_each_leaf_once_and_best_leaf_early():
    points = make_clustered_vectors(2000)
    tree = KMeansTree(points, branching=4, leaf_points=20)
    leaves, best_leaf_ranks = tree.assign(points), []
    assert set(leaves) == set(range(tree.leaves))
    for query in points[:50]:
        visit_order = list(tree.best_bins(query))
        assert sorted(visit_order) == list(range(tree.leaves))
        best_leaf_ranks.append(visit_order.index(leaves[(points @ query).argmax()]))
    assert np.mean(best_leaf_ranks) < tree.leaves / 20


def test_batch_threshold_search_matches_per_query_traversal():
    points = make_clustered_vectors(2000)
    tree = KMeansTree(points, branching=4, leaf_points=20)
    traversals = [list(tree.promises(query)) for query in points[:20]]
    thresholds = np.array(
        [traversal[3 * i][1] - 1e-9 for i, traversal in enumerate(traversals)]
    )
    actual = {
        (row, leaf)
        for leaf, rows, _ in tree.bins_above(points[:20], thresholds)
        for row in rows.tolist()
    }
    assert actual == {
        (row, leaf)
        for row, traversal in enumerate(traversals)
        for leaf, priority in traversal
        if priority >= thresholds[row]
    }


def test_bins_stay_small_when_input_far_exceeds_sample_size(spark):
    vectors = make_clustered_vectors(20_000)
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df, leaf_size=16, sample_size=200)
    group_keys = ["leaf"], ["leaf", "shard", "twig"]
    leaf_sizes, bin_sizes = (
        collect_sorted_rows(index.members.groupBy(key).count(), "count")
        for key in group_keys
    )
    assert np.median(leaf_sizes) > 300 and np.max(bin_sizes) <= 32
    result_df = nearest_neighbours(index, embeddings_df.filter("vec_id % 50 = 0"), k=10)
    assert check_and_compute_recall(result_df, vectors, range(0, 20_000, 50), 10) >= 0.9
    low_recall_df = nearest_neighbours(
        index, embeddings_df.filter("vec_id < 30"), k=100, recall=0.01
    )
    assert check_and_compute_recall(low_recall_df, vectors, range(30), 100) >= 0.01


def test_visit_count_increases_with_target_recall(spark):
    embeddings_df = create_embeddings_df(
        spark, enumerate(make_clustered_vectors(3000).tolist())
    )
    index = build_index(embeddings_df, leaf_size=16)
    probes = embeddings_df.limit(200).toArrow()
    visits_at_50, visits_at_95, visits_at_100 = (
        calibrate_visits(index, probes, 10, recall) for recall in (0.5, 0.95, 1)
    )
    assert (
        visits_at_50 < visits_at_95 < index.tree.leaves / 5
        and visits_at_100 == index.tree.leaves
    )


def test_skewed_vectors_keep_shards_bounded_and_recall_high(spark):
    vectors = make_clustered_vectors(3000)
    vectors[::3] = 3 * vectors[0]
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df, leaf_size=16, sample_size=1000, shard_size=200)
    shard_sizes = [size for _, size in index.members.groupBy("shard").count().collect()]
    assert sum(shard_sizes) == 3000 and max(shard_sizes) < 260
    result_df = nearest_neighbours(
        index, embeddings_df.filter("vec_id % 10 = 0"), k=10, probes=100, block_size=40
    )
    assert check_and_compute_recall(result_df, vectors, range(0, 3000, 10), 10) >= 0.9


def test_handles_edge_case_rows_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (4, [-1.0, 1.0]),
    ]
    embeddings_df = create_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    )
    result_df = nearest_neighbours(
        build_index(embeddings_df), embeddings_df.filter("vec_id NOT IN (2, 3)"), k=20
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, 2),
        (1, 2, 3, 2),
        (1, 3, 4, -1),
        (4, 1, 3, 3),
        (4, 2, 1, -1),
        (4, 3, 2, -2),
    ]


def test_returns_k_neighbours_when_best_leaves_are_nearly_empty(spark):
    vectors = make_clustered_vectors(300)
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = nearest_neighbours(
        build_index(embeddings_df, leaf_size=2),
        embeddings_df.filter("vec_id < 30"),
        k=20,
        recall=0.05,
    )
    assert check_and_compute_recall(result_df, vectors, range(30), 20) >= 0.05


def test_empty_tables(spark):
    empty_df = create_embeddings_df(spark, [])
    single_row_df = create_embeddings_df(spark, [(1, [1.0, 2.0])])
    assert nearest_neighbours(build_index(empty_df), single_row_df, k=3).isEmpty()
    assert nearest_neighbours(build_index(single_row_df), empty_df, k=3).isEmpty()


def test_recall_on_stored_embeddings(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    result_df = embedding_neighbours(spark, str(data_root / "sf0.1"))
    assert (
        check_and_compute_recall(result_df, vectors, range(0, len(vectors), 20), 20)
        >= 0.9
    )
