"""Propagate trust and distrust scores over the host link graph.

Trust is PageRank personalised to trusted seeds (Gyöngyi et al., 2004): hosts linked from a good host are probably
good. Distrust runs the same random walk from blocked seeds on the reversed graph (Krishnan and Raj, 2006): hosts that
link to a bad host are probably bad.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from assayline import storage
from assayline.llm.bounded import broadcast_if_small
from assayline.llm.urls import ascii_lower
from assayline.operators.stacking import union_tables
from assayline.scratch import (
    materialize,
    materialize_with_count,
    new_scoped_scratch_path,
    releasing_shuffles,
)
from assayline.sinks.catalog import write_bucketed

# Also match comments and scripts so that anchors inside them are skipped.
_ANCHOR = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<a\s[^<>]*)"
_LINKED_HOST = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s]+)"""
_NOFOLLOW_REL = r"""(?i)\srel\s*=\s*["']?[\w ]*\b(?:nofollow|ugc|sponsored)\b"""
_SCORE_KINDS = ("trust", "distrust")
_NODE_KEY = ["kind", "host"]
_TRANSITIONS_PER_BUCKET = 2_000_000


class Transitions(NamedTuple):
    """Outgoing transitions for each score ``kind`` and ``host``."""

    edges: DataFrame
    """The ``share`` of the weight sent to each ``next`` host, bucketed by kind, host and ``salt``."""
    hubs: DataFrame
    """The number of ``salts`` for each high-degree host whose edges need more than one."""


def extract_linked_hosts(html: Column | str) -> Column:
    """Extract the distinct hosts from a page's anchors, excluding nofollow, ugc and sponsored links."""
    anchors = F.regexp_extract_all(html, F.lit(_ANCHOR), 1)
    followable = F.filter(
        anchors, lambda anchor: anchor.contains("//") & ~anchor.rlike(_NOFOLLOW_REL)
    )
    hosts = F.transform(
        followable,
        lambda anchor: ascii_lower(F.regexp_extract(anchor, _LINKED_HOST, 1)),
    )
    return F.array_remove(F.array_distinct(hosts), "")


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from the seeds.

    ``links`` holds edges from ``source`` to ``target``. ``seeds`` has the same three columns as the output and gives
    each walk's restart weight per host. A score is the expected number of visits to a host (unnormalised personalised
    PageRank), so thresholds are independent of graph size. Links are deduplicated; self-loops and nulls are dropped.

    Both walks advance together, and each :func:`step` replaces the previous iteration's table. A step propagates at
    most ``damping`` of the residual weight, which bounds the remaining visits. Iteration stops when that bound, summed
    over all hosts, is at most ``tolerance``, regardless of the number of seeds.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    spark = links.sparkSession
    transitions = materialize_transitions(links, damping)
    previous_path = None
    weights = (
        seeds.dropna(subset="host")
        .unpivot("host", list(_SCORE_KINDS), "kind", "weight")
        .filter("weight > 0")
    )
    state = weights.withColumns(
        dict.fromkeys(("weight", "visits"), F.col("weight").cast("double"))
    )
    while True:
        residuals = Observation()
        path = new_scoped_scratch_path(spark, "walks")
        with releasing_shuffles(spark):
            state.observe(residuals, *_sum_by_kind("weight")).write.parquet(path)
        if previous_path:
            storage.remove_folder(previous_path)
        state = spark.read.schema(state.schema).parquet(path)
        previous_path = path
        if max(residuals.get.values()) * damping / (1 - damping) <= tolerance:
            return state.groupBy("host").agg(*_sum_by_kind("visits"))
        state = step(state, transitions)


def materialize_transitions(
    links: DataFrame, damping: float, hub_edges: int = 100_000
) -> Transitions:
    """Bucket the edges once so iterations do not reshuffle them. Salt hosts with more than ``hub_edges`` edges."""
    directions = (
        F.struct(
            F.lit(kind).alias("kind"),
            F.col(src_col).alias("host"),
            F.col(dst_col).alias("next"),
        )
        for kind, src_col, dst_col in zip(
            _SCORE_KINDS, ("source", "target"), ("target", "source")
        )
    )
    distinct_links = (
        links.select("source", "target")
        .filter(F.col("source") != F.col("target"))
        .distinct()
    )
    edges, count = materialize_with_count(
        distinct_links.select(F.inline(F.array(*directions)))
    )
    aggregations = (damping / F.count("*")).alias("share"), F.ceil(
        F.count("*") / hub_edges
    ).alias("salts")
    shares = materialize(edges.groupBy(_NODE_KEY).agg(*aggregations))
    hubs = broadcast_if_small(
        *materialize_with_count(shares.filter("salts > 1").drop("share"))
    )

    salted = _with_salt_counts(edges, hubs).withColumn(
        "salt", F.pmod(F.xxhash64("next"), "salts")
    )
    weighted = salted.join(_explode_salts(shares), [*_NODE_KEY, "salt"]).drop("salts")
    path = new_scoped_scratch_path(links.sparkSession, "routes")
    # Use at least two buckets: Spark ignores bucketing when there is only one.
    return Transitions(
        write_bucketed(
            weighted, path, [*_NODE_KEY, "salt"], count // _TRANSITIONS_PER_BUCKET + 2
        ),
        hubs,
    )


def step(state: DataFrame, transitions: Transitions) -> DataFrame:
    """Propagate each host's ``weight`` along its edges and add it to the destination hosts' ``visits``.

    The join shuffles only the weights; the bucketed edges are neither shuffled nor sorted.
    """
    outgoing = _explode_salts(
        _with_salt_counts(state.filter("weight > 0"), transitions.hubs)
    ).hint("shuffle_hash")
    updates = dict.fromkeys(("weight", "visits"), F.col("weight") * F.col("share")) | {
        "host": F.col("next")
    }
    incoming = (
        transitions.edges.join(outgoing, [*_NODE_KEY, "salt"])
        .withColumns(updates)
        .select(*state.columns)
    )
    totals = (F.sum(name).alias(name) for name in ("weight", "visits"))
    return (
        union_tables(state.withColumn("weight", F.lit(0.0)), incoming)
        .groupBy(_NODE_KEY)
        .agg(*totals)
    )


def _with_salt_counts(df: DataFrame, hubs: DataFrame) -> DataFrame:
    return df.join(hubs, _NODE_KEY, "left").fillna({"salts": 1})


def _explode_salts(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    ).drop("salts")


def _sum_by_kind(name: str) -> list[Column]:
    return [
        F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(name))), F.lit(0.0)).alias(
            kind
        )
        for kind in _SCORE_KINDS
    ]
