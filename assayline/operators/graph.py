"""Connected components with shortest distances, for sparse graphs made of chains, trees and a few cycles.

The graph is stored as weighted edges with ``source``, ``target`` and ``length``, plus the ``best`` label (the smallest
root and its distance) known to the source through that edge. An edge with a null target only carries a label.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.operators.components import deduplicate_edges
from assayline.operators.stacking import union_tables
from assayline.scratch import materialize


def rooted_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a ``source``/``target`` edge list with its component ``root`` and ``distance`` to it.

    Edges are undirected, and the root is the smallest reachable node. Each pass contracts all nodes of degree two or
    less: a dangling path passes its best label to its branch node, and a chain between two branch nodes becomes one
    weighted edge. Chains are traversed by pointer doubling and each contraction halves a tree's leaves, so few passes
    are needed, and finished components drop out. The remaining branch nodes run label propagation to convergence.
    Contracted nodes are then labelled in reverse order. The result is exact for any graph, and no component is
    collected into a single task.
    """
    edges = materialize(_build_bidirectional_edges(input_edges))
    layers = []
    while (
        not (nodes := materialize(_summarize_nodes(edges)))
        .filter("NOT is_fork")
        .isEmpty()
    ):
        sources = nodes.withColumnRenamed("node", "source")
        paths = union_tables(
            _extend_paths(edges, nodes), sources.select("source", "best")
        )
        paths = paths.join(sources.select("source", "is_fork"), "source")
        layers.append(paths.filter("NOT is_fork"))
        branch_paths = paths.filter("is_fork").groupBy(
            "source", F.nullif("target", "source").alias("target")
        )
        edges = materialize(
            branch_paths.agg(
                F.min("length").alias("length"), F.min("best").alias("best")
            )
        )

    labels = frontier = nodes.select("node", "best")
    while not frontier.isEmpty():
        candidates = union_tables(
            labels, _offers(edges, frontier).withColumn("improved", F.lit(True))
        ).fillna({"improved": False})
        labels = materialize(
            candidates.groupBy("node").agg(
                F.min(F.struct("best", "improved")).alias("label")
            )
        )
        labels, frontier = labels.select("node", "label.best"), labels.filter(
            "label.improved"
        ).select("node", "label.best")
    for layer in reversed(layers):
        candidates = union_tables(
            layer.select(F.col("source").alias("node"), "best"), _offers(layer, labels)
        )
        labels = union_tables(
            labels,
            materialize(candidates.groupBy("node").agg(F.min("best").alias("best"))),
        )
    return labels.select("node", "best.*")


def _build_bidirectional_edges(input_edges: DataFrame) -> DataFrame:
    reverse_edge = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    edges = deduplicate_edges(input_edges).select(
        F.inline(F.array(F.struct("source", "target"), reverse_edge))
    )
    initial_label = F.struct(
        F.col("source").alias("root"), F.lit(0).cast("long").alias("distance")
    )
    return edges.withColumns({"length": F.lit(1).cast("long"), "best": initial_label})


def _summarize_nodes(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("source").alias("node")).agg(
        (F.count("target") > 2).alias("is_fork"),
        F.min("target").alias("first"),
        F.max("target").alias("second"),
        F.min("best").alias("best"),
    )


def _extend_paths(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Extend each edge to the next branch node or leaf, keeping the best label of the nodes it traverses."""
    is_chain_node = ~F.col("is_fork")
    next_node = F.when(F.col("first") != F.col("source"), F.col("first")).otherwise(
        F.col("second")
    )
    next_edge = F.struct(F.col("target").alias("source"), next_node.alias("target"))
    paths = materialize(
        edges.drop("best")
        .join(nodes, F.col("target") == F.col("node"))
        .select(
            F.struct("source", "target").alias("edge"),
            F.when(is_chain_node & (next_node != F.col("source")), next_edge).alias(
                "next"
            ),
            F.when(~is_chain_node, F.col("target")).alias("target"),
            "length",
            F.when(is_chain_node, _add_path_length(F.col("best"))).alias("best"),
            F.col("node").alias("lowest"),
        )
    )
    while not paths.filter("next IS NOT NULL").isEmpty():
        paths = materialize(_doubled(paths))
    return paths.select("edge.source", "target", "length", "best")


def _doubled(paths: DataFrame) -> DataFrame:
    """Extend each unfinished path with its successor (pointer doubling). A node in both halves indicates a cycle."""
    successors = paths.select(F.col("edge").alias("next"), F.struct("*").alias("rest"))
    extended_paths = paths.join(successors, "next").select(
        "edge",
        F.when(F.col("lowest") != F.col("rest.lowest"), F.col("rest.next")).alias(
            "next"
        ),
        "rest.target",
        (F.col("length") + F.col("rest.length")).alias("length"),
        F.least("best", _add_path_length(F.col("rest.best"))).alias("best"),
        F.least("lowest", "rest.lowest").alias("lowest"),
    )
    return union_tables(paths.filter("next IS NULL"), extended_paths)


def _offers(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return candidate labels for each edge's source: its target's label with the edge length added."""
    labelled_edges = edges.select("source", "target", "length").join(
        labels, F.col("target") == F.col("node")
    )
    return labelled_edges.select(
        F.col("source").alias("node"), _add_path_length(F.col("best")).alias("best")
    )


def _add_path_length(label: Column) -> Column:
    return label.withField("distance", label["distance"] + F.col("length"))
