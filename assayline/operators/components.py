"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.scratch import materialize, materialize_with_count

_EDGES_PER_TASK = 500_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given undirected edges between ``source`` and ``target``.

    Each component is labelled with one of its nodes. Self-loops and edges with a null endpoint are ignored.

    In each iteration, every node merges into the node with the lowest seeded hash among itself and its neighbours.
    This removes a constant fraction of the nodes on any graph, including chains, so the iteration count is logarithmic
    and each iteration is cheaper than the last. Skew from high-degree nodes is limited to a partial aggregation and
    to joins that adaptive query execution can split.
    """
    mappings = []
    edges, edge_count = materialize_with_count(deduplicate_edges(input_edges))
    while edge_count:
        num_partitions = -(-edge_count // _EDGES_PER_TASK)
        mappings.append(
            materialize(
                _find_min_neighbours(edges, draw=len(mappings)).coalesce(num_partitions)
            )
        )
        edges, edge_count = materialize_with_count(
            deduplicate_edges(_relabel_edges(edges, mappings[-1])).coalesce(
                num_partitions
            )
        )
    labels = mappings.pop() if mappings else _find_min_neighbours(edges, draw=0)
    for mapping in reversed(mappings):
        final_labels = labels.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        labels = mapping.join(final_labels, "component", "left")
        labels = labels.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return materialize(labels)


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return distinct undirected edges, excluding self-loops and oriented so that ``source`` < ``target``."""
    endpoints = "source", "target"
    valid_edges = edges.filter(F.col("source") != F.col("target"))
    return valid_edges.select(
        F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
    ).distinct()


def _find_min_neighbours(edges: DataFrame, draw: int) -> DataFrame:
    source_hash, target_hash = (
        F.xxhash64(F.lit(draw), endpoint) for endpoint in ("source", "target")
    )
    candidates = edges.select(
        F.explode(F.array("source", "target")).alias("node"),
        F.when(source_hash < target_hash, F.col("source"))
        .otherwise(F.col("target"))
        .alias("winner"),
        F.least(source_hash, target_hash).alias("lot"),
    )
    return candidates.groupBy("node").agg(F.min_by("winner", "lot").alias("component"))


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = (
            edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
            .drop(endpoint)
            .withColumnRenamed("component", endpoint)
        )
    return edges
