"""Tests for the skew-handling operators against plain Python reference implementations, on data with a hot key."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from assayline.operators import graph, ordering
from assayline.operators.components import connected_components
from assayline.operators.keyed import (
    get_max_row_per_key,
    get_min_row_per_key,
    filter_new_rows,
    upsert,
)
from assayline.operators.medians import compute_exact_medians
from tests.builders import collect_sorted_rows


def group_pairs(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


@pytest.mark.parametrize("span_length", [None, 1, 50])
def test_scan_matches_one_window_per_group(spark, settings, span_length):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 6 + ["a", "b", None]),
            position,
            rng.choice([None] * 9 + [position]),
        )
        for position in rng.sample(range(-500, 1500), 400)
    ]
    position, mark = F.col("position"), F.col("mark")
    result_df = ordering.scan(
        spark.createDataFrame(rows, "key string, position int, mark int"),
        by=["key"],
        order=["position"],
        span=span_length and ordering.position_bucket(position, span_length),
        number=ordering.count_before(),
        total=ordering.sum_before(mark),
        last=ordering.last_before(mark),
        next=ordering.first_after(mark),
        recent=ordering.values_before(position, 3),
    )
    expected = []
    for group in map(
        sorted,
        group_pairs((key, (position, mark)) for key, position, mark in rows).values(),
    ):
        for index, (position, _) in enumerate(group):
            preceding, following = (
                [m for _, m in part if m is not None]
                for part in (group[:index], group[index + 1 :])
            )
            recent = [prev_position for prev_position, _ in group[:index][-3:]]
            expected.append(
                (
                    position,
                    index,
                    sum(preceding),
                    (preceding or [None])[-1],
                    (following or [None])[0],
                    recent,
                )
            )
    assert collect_sorted_rows(result_df.drop("key", "mark")) == sorted(expected)


def test_range_spans_split_hot_key_evenly(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(8000).select(
        F.lit("hot").alias("key"), F.lit("same.txt").alias("name"), "id"
    )
    span_sizes_df = (
        ordering.with_range_spans(df, ["key"], ["name", "id"], "span")
        .groupBy("span")
        .count()
    )
    assert max(size for _, size in collect_sorted_rows(span_sizes_df)) < 2000


@pytest.mark.parametrize("max_values", [0, 10, 1000])
def test_medians_are_exact_above_and_below_size_limit(spark, max_values):
    rng = random.Random(2)
    rows = [
        (size, float(rng.randrange(12)))
        for size in (1, 2, 3, 10, 11, 12, 300, 301)
        for _ in range(size)
    ]
    medians_df = compute_exact_medians(
        spark.createDataFrame(rows, "key int, x double"),
        ["key"],
        "x",
        "median",
        max_values,
    )
    assert collect_sorted_rows(medians_df) == [
        (key, len(xs), statistics.median(xs)) for key, xs in group_pairs(rows).items()
    ]


def reference_components(edges):
    neighbours = group_pairs(
        pair for a, b in edges if a != b for pair in ((a, b), (b, a))
    )
    visited = {}
    for root in sorted(neighbours):
        queue = [] if root in visited else [(root, 0)]
        for node, distance in queue:
            if node not in visited:
                visited[node] = (node, root, distance)
                queue += [(neighbour, distance + 1) for neighbour in neighbours[node]]
    return sorted(visited.values())


def track_calls(monkeypatch, *names):
    calls = []
    for name in names:
        monkeypatch.setattr(
            graph,
            name,
            lambda *dfs, original=getattr(graph, name): calls.append(1)
            or original(*dfs),
        )
    return calls


def test_rooted_components_on_cycle_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(130)]
    edges += [(200 + step, 200 + (step + 1) % 31) for step in range(31)]
    edges += (
        [(leaf, 400) for leaf in range(300, 500)]
        + [(600, 601)] * 3
        + [(601, 600), (700, 700)]
    )
    result_df = graph.rooted_components(
        spark.createDataFrame(edges, "source int, target int")
    )
    assert collect_sorted_rows(result_df) == reference_components(edges)


def test_long_chain_converges_quickly_regardless_of_node_order_and_edge_direction(
    spark, monkeypatch
):
    rng = random.Random(4)
    nodes = rng.sample(range(500), 500)
    edges = [tuple(rng.sample(pair, 2)) for pair in zip(nodes, nodes[1:])]
    iterations = track_calls(monkeypatch, "_doubled", "_offers")
    result_df = graph.rooted_components(
        spark.createDataFrame(edges, "source int, target int")
    )
    assert collect_sorted_rows(result_df) == reference_components(edges)
    assert len(iterations) <= 11


@pytest.mark.parametrize("twig_length", [1, 3])
def test_long_chain_with_branch_at_every_node_converges_quickly(
    spark, monkeypatch, twig_length
):
    node_ids = random.Random(5).sample(range(2004), 2004)
    edges = [(node_ids[node], node_ids[node + 1]) for node in range(500)]
    edges += [
        (node_ids[node], node_ids[node + 501]) for node in range(501 * twig_length)
    ]
    materialize_calls = track_calls(monkeypatch, "materialize")
    result_df = graph.rooted_components(
        spark.createDataFrame(edges, "source int, target int")
    )
    assert collect_sorted_rows(result_df) == reference_components(edges)
    assert len(materialize_calls) <= 25


def test_distances_in_grid_graph_with_distant_root(spark):
    edges = [
        (10 * row + col, 10 * row + col + step)
        for row in range(1, 5)
        for col in range(4)
        for step in (1, 10)
    ]
    edges += [(0, 1), (1, 2), (2, 10), (2, 43)]
    result_df = graph.rooted_components(
        spark.createDataFrame(edges, "source int, target int")
    )
    assert collect_sorted_rows(result_df) == reference_components(edges)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(110)]
    edges += [(node, node + 1) for node in range(200, 300)] + [
        (leaf, 400) for leaf in range(310, 500)
    ] * 2
    labels_df = connected_components(
        spark.createDataFrame(edges, "source int, target int")
    )
    actual = group_pairs(collect_sorted_rows(labels_df, "component", "node"))
    expected = group_pairs(
        (root, node) for node, root, _ in reference_components(edges)
    )
    assert sorted(actual.values()) == sorted(expected.values())


def test_min_and_max_row_per_key_rank_nulls_lowest(spark):
    df = spark.createDataFrame(
        [("k", "b", 1), ("k", None, 2), ("k", "a", 2), (None, "c", None)],
        "key string, x string, n int",
    )
    assert collect_sorted_rows(get_max_row_per_key(df, ["key"], ["n"])) == [
        (None, "c", None),
        ("k", "a", 2),
    ]
    assert collect_sorted_rows(get_min_row_per_key(df, ["key"], ["x"])) == [
        (None, "c", None),
        ("k", None, 2),
    ]


def test_null_keys_match_in_filter_new_rows_but_not_in_upsert(spark):
    current_df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 2), (None, 3)], "key string, n int"
    )
    incoming_df = spark.createDataFrame(
        [("a", 7), ("c", 8), (None, 9)], "key string, n int"
    )
    assert collect_sorted_rows(upsert(current_df, incoming_df, ["key"])) == [
        (None, 3),
        (None, 9),
        ("a", 7),
        ("b", 2),
        ("c", 8),
    ]
    assert collect_sorted_rows(filter_new_rows(incoming_df, current_df, ["key"])) == [
        ("c", 8)
    ]
