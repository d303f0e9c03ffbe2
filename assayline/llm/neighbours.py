"""Approximate maximum inner product search using a distributed k-means tree.

Only the top-level tree, which is fitted to a sample, is broadcast. Its leaves are packed into shards of bounded size,
and oversized leaves are split across several shards. When a leaf has too many rows, its shard's task fits a subtree to
all of them and stores it with the rows. Subtree leaves have the target size and are identified by the ``twig`` column.

Each query traverses the top-level tree in best-bin-first order and is routed to the shards of the leaves it visits.
There it searches subtree bins whose priority (``promise``) is at least that of the best unvisited top-level leaf, and
is scored exactly against their vectors. The number of leaves to visit is calibrated against brute-force search.
"""

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assayline.llm.bounded import (
    bounded_sample,
    broadcast_if_small,
    share,
    repartition_by_row_count,
)
from assayline.llm.kmeans_tree import KMeansTree
from assayline.llm.texts import segment_ids, concat_ranges, run_starts
from assayline.scratch import materialize, materialize_with_count

_MIN_LEAF_POINTS = 8
_MAX_BATCH_SCORES = 2_000_000
_QUERIES_AT_ONCE, _QUERIES_PER_TASK = 256, 2048
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class _ShardLayout:
    """The vector count, first shard id and number of consecutive shards for each leaf."""

    sizes: np.ndarray
    first: np.ndarray
    shards: np.ndarray


@dataclass(frozen=True)
class VectorIndex:
    tree: KMeansTree
    layout: _ShardLayout
    members: DataFrame
    """All valid vectors with their ``leaf``, ``shard`` and ``twig``. Each ``subtree`` is stored in one of its rows."""


class _SearchGroup(NamedTuple):
    """Row indices of the queries and members to compare in one subtree leaf, with its priority for each query."""

    asking: np.ndarray
    members: np.ndarray
    promises: np.ndarray


def build_index(
    vectors: DataFrame,
    branching: int = 16,
    leaf_size: int = 64,
    sample_size: int = 50_000,
    shard_size: int = 65_536,
) -> VectorIndex:
    """Index the ``embedding`` of each ``vec_id`` using a tree fitted to at most ``sample_size`` vectors.

    Rows with a null id are dropped, as are vectors that are null, zero or have a null or non-finite component.
    Duplicate ids keep the lexicographically smallest vector. Short vectors are zero-padded. Other columns are ignored,
    and empty input produces an empty index.
    """
    valid_df = materialize(_filter_valid_vectors(vectors))
    count, dimensions = valid_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    sample = _to_matrix(
        bounded_sample(valid_df, "vec_id", sample_size).toArrow()["embedding"],
        dimensions or 1,
    )
    tree = KMeansTree(
        sample,
        branching,
        max(leaf_size * len(sample) / max(count, 1), min(leaf_size, _MIN_LEAF_POINTS)),
    )
    get_tree = share(vectors.sparkSession, tree)

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = get_tree()
        for batch in batches:
            yield batch.append_column(
                "leaf",
                pa.array(
                    model.assign(_to_matrix(batch["embedding"], model.dimensions))
                ),
            )

    assigned = materialize(
        valid_df.mapInArrow(assign_leaves, f"{valid_df.schema.toDDL()}, leaf int")
    )
    per_core = count // vectors.sparkSession.sparkContext.defaultParallelism + leaf_size
    layout = _pack_leaves(
        dict(assigned.groupBy("leaf").count().collect()),
        tree.leaves,
        min(shard_size, per_core),
    )
    lookup = pa.table(
        {
            "leaf": np.arange(tree.leaves, dtype=np.int32),
            "first": layout.first,
            "shards": layout.shards,
        }
    )
    members = assigned.join(
        F.broadcast(vectors.sparkSession.createDataFrame(lookup)), "leaf"
    )
    shard = F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("shards"))
    members = members.select("vec_id", "embedding", "leaf", shard.alias("shard"))

    index_shard = partial(_build_subtrees, tree.dimensions, branching, leaf_size)
    schema = f"{members.schema.toDDL()}, twig int, subtree binary, reach double"
    indexed = materialize(
        members.groupBy("shard").applyInArrow(lambda table: index_shard(table), schema)
    )
    tree.extend_reach(
        dict(indexed.filter("reach > 0").groupBy("leaf").agg(F.max("reach")).collect())
    )
    return VectorIndex(tree, layout, indexed)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    probes: int = 256,
    block_size: int = 16_384,
) -> DataFrame:
    """Return the approximate top ``k`` neighbours of each query.

    The output has ``query_id``, one-based ``rank``, ``vec_id`` and the exact inner product ``score``. Queries use the
    same schema and validation as indexed vectors and never match their own id. Ties go to the smaller id. Up to
    ``probes`` queries are sampled to calibrate the search to the target ``recall``. Each task holds one shard and about
    ``block_size`` queries, so hot shards are replicated to avoid skew.
    """
    valid_queries, count = materialize_with_count(_filter_valid_vectors(queries))
    visits = calibrate_visits(
        index,
        bounded_sample(valid_queries, "vec_id", probes, seed=1).toArrow(),
        k,
        recall,
    )
    get_routing = share(queries.sparkSession, (index.tree, index.layout))
    schema = f"{valid_queries.schema.toDDL()}, shard long, leaves array<int>, floor double, must_fill boolean"
    query_df = repartition_by_row_count(valid_queries, count, _QUERIES_PER_TASK)
    routed = materialize(
        query_df.mapInArrow(
            lambda batches: _route_queries(batches, visits, k, *get_routing()), schema
        )
    )

    block_counts = routed.groupBy("shard").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    block_counts = broadcast_if_small(*materialize_with_count(block_counts))
    salted = routed.join(block_counts, "shard").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    )
    block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = index.members.join(block_counts, "shard").withColumn("block", block_ids)
    grouped = (
        salted.drop("blocks")
        .groupBy("shard", "block")
        .cogroup(members.drop("blocks").groupBy("shard", "block"))
    )
    candidates = grouped.applyInArrow(
        partial(_search_shard, k, index.tree.dimensions), _CANDIDATE_SCHEMA
    )
    return _rank_top_k(candidates, k).select("query_id", "rank", "vec_id", "score")


def calibrate_visits(
    index: VectorIndex, probes: pa.Table, k: int, recall: float
) -> int:
    """Increase the number of leaf visits until the probes' mean recall minus two standard errors reaches ``recall``.

    Visited subtree leaves are searched exactly, so one brute-force pass gives the recall for every visit count. A true
    neighbour is found once the search has visited its leaf and all leaves with higher priority than its subtree leaf.
    """
    tree = index.tree
    ids = probes["vec_id"].to_numpy()
    vectors = _to_matrix(probes["embedding"], tree.dimensions)
    get_probes = share(index.members.sparkSession, (ids, vectors))

    def search_exact(members: pa.Table) -> pa.Table:
        query_ids, queries = get_probes()
        queries_by_leaf = dict.fromkeys(
            members["leaf"].unique().to_pylist(), np.arange(len(queries))
        )
        groups = list(
            _iter_search_groups(
                members, queries_by_leaf, queries, np.full(len(queries), -np.inf)
            )
        )
        query_idx, member_idx, scores = _find_top_k_members(
            query_ids, queries, members, groups, k
        )
        group_ids = np.empty(len(members), np.int64)
        for group_id, group in enumerate(groups):
            group_ids[group.members] = group_id
        priorities = np.array(
            [
                groups[group_id].promises[i]
                for group_id, i in zip(group_ids[member_idx], query_idx)
            ]
        )
        candidates = {
            "query_id": query_ids[query_idx],
            "vec_id": members["vec_id"].take(member_idx),
            "score": scores,
        }
        return pa.table(
            candidates
            | {"leaf": members["leaf"].take(member_idx), "promise": priorities}
        )

    def get_visit_ranks(
        vector: np.ndarray, neighbours: list[tuple[int, float]]
    ) -> np.ndarray:
        order, leaf_priorities = map(np.array, zip(*tree.promises(vector)))
        leaves, priorities = map(np.array, zip(*neighbours))
        return np.maximum(
            np.argsort(order)[leaves],
            np.searchsorted(-leaf_priorities, -priorities) - 1,
        )

    ground_truth = _rank_top_k(
        index.members.groupBy("shard").applyInArrow(
            search_exact, f"{_CANDIDATE_SCHEMA}, leaf int, promise double"
        ),
        k,
    )
    targets = dict(
        ground_truth.groupBy("query_id")
        .agg(F.collect_list(F.struct("leaf", "promise")))
        .collect()
    )
    ranks = [
        get_visit_ranks(vector, targets[probe])
        for probe, vector in zip(ids.tolist(), vectors)
        if probe in targets
    ]
    visits = 1
    while visits < tree.leaves and ranks:
        # Add a pseudo-observation that misses one neighbour to avoid overconfidence when a few probes happen to agree.
        recalls = np.array(
            [1 - 1 / k, *((probe_ranks < visits).mean() for probe_ranks in ranks)]
        )
        stddev = max(recalls.std(), math.sqrt(recall * (1 - recall) / k))
        if recalls.mean() - 2 * stddev / math.sqrt(len(recalls)) >= recall:
            break
        visits = min(math.ceil(visits * 1.05), tree.leaves)
    return visits


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    return (
        vectors.select(F.col("vec_id").cast("long"), "embedding")
        .filter(
            F.col("vec_id").isNotNull()
            & is_finite
            & F.exists("embedding", lambda component: component != 0)
        )
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


def _pack_leaves(
    sizes: dict[int, int], num_leaves: int, shard_size: int
) -> _ShardLayout:
    """Pack consecutive leaves into shards. A leaf larger than ``shard_size`` is split across dedicated shards."""
    layout = _ShardLayout(*np.zeros((3, num_leaves), np.int64))
    total_shards = 0
    remaining_capacity = 0
    for leaf, size in sorted(sizes.items()):
        num_shards = math.ceil(size / shard_size)
        if size > remaining_capacity:
            total_shards = total_shards + num_shards
            remaining_capacity = shard_size
        layout.sizes[leaf], layout.first[leaf], layout.shards[leaf] = (
            size,
            total_shards - num_shards,
            num_shards,
        )
        remaining_capacity -= size
    return layout


def _build_subtrees(
    dimensions: int, branching: int, leaf_size: int, members: pa.Table
) -> pa.Table:
    members = members.sort_by("vec_id")
    vectors = _to_matrix(members["embedding"], dimensions)
    subtrees = [None] * len(members)
    subleaf_ids = np.zeros(len(members), np.int32)
    radii = np.zeros(len(members))
    for rows in _group_by_key(
        members["leaf"].to_numpy(), np.arange(len(members))
    ).values():
        if len(rows) > 2 * leaf_size:
            subtree = KMeansTree(vectors[rows], branching, leaf_size)
            subleaf_ids[rows], subtrees[rows[0]] = subtree.assign(
                vectors[rows]
            ), cloudpickle.dumps(subtree)
            radii[rows[0]] = subtree.reach_from(vectors[rows].mean(axis=0))
    new_cols = {
        "twig": subleaf_ids,
        "subtree": pa.array(subtrees, pa.binary()),
        "reach": radii,
    }
    return pa.table(
        [*members.columns, *new_cols.values()], [*members.column_names, *new_cols]
    )


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    visits: int,
    k: int,
    tree: KMeansTree,
    layout: _ShardLayout,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and shard, with the ``leaves`` to visit and the best unvisited priority as ``floor``.

    Traversal continues past the calibrated visit count until the leaves hold ``k`` vectors besides the query. Shards
    holding the first leaves needed to reach that count are flagged ``must_fill`` so the query gets ``k`` results.
    """

    def select_leaves(query: np.ndarray) -> tuple[list[tuple[int, bool]], float]:
        selected, num_candidates = [], 0
        for leaf, priority in tree.promises(query):
            if len(selected) >= visits and num_candidates > k:
                return sorted(selected), priority
            selected.append((leaf, num_candidates <= k))
            num_candidates += layout.sizes[leaf]
        return sorted(selected), -math.inf

    for batch in (
        chunk
        for input_batch in batches
        for chunk in pa.table(input_batch).to_batches(_QUERIES_AT_ONCE)
    ):
        selected, thresholds = zip(
            *map(select_leaves, _to_matrix(batch["embedding"], tree.dimensions))
        )
        leaves, is_required = np.concatenate(selected).T
        shards = concat_ranges(layout.first[leaves], layout.shards[leaves])
        leaf_idx = segment_ids(layout.shards[leaves])
        rows = segment_ids([len(query_leaves) for query_leaves in selected])[leaf_idx]
        starts = np.union1d(run_starts(rows), run_starts(shards))
        new_cols = {
            "shard": shards[starts],
            "leaves": pa.ListArray.from_arrays(
                np.append(starts, len(rows)), leaves[leaf_idx].astype(np.int32)
            ),
            "floor": np.array(thresholds)[rows[starts]],
            "must_fill": np.logical_or.reduceat(is_required[leaf_idx], starts),
        }
        yield pa.record_batch(
            [*batch.take(rows[starts]).columns, *new_cols.values()],
            [*batch.column_names, *new_cols],
        )


def _search_shard(
    k: int, dimensions: int, routed: pa.Table, members: pa.Table
) -> pa.Table:
    ids = routed["vec_id"].to_numpy()
    queries = _to_matrix(routed["embedding"], dimensions)
    leaves = routed["leaves"].combine_chunks()
    thresholds = routed["floor"].to_numpy()
    queries_by_leaf = _group_by_key(
        leaves.flatten().to_numpy(), leaves.value_parent_indices().to_numpy()
    )
    groups = list(_iter_search_groups(members, queries_by_leaf, queries, thresholds))
    counts = np.zeros(len(routed))
    for group in groups:
        counts[group.asking] += len(group.members)
    if (needs_more_candidates := routed["must_fill"].to_numpy() & (counts <= k)).any():
        groups = _iter_search_groups(
            members,
            queries_by_leaf,
            queries,
            np.where(needs_more_candidates, -np.inf, thresholds),
        )
    query_idx, member_idx, scores = _find_top_k_members(
        ids, queries, members, groups, k
    )
    return pa.table(
        {
            "query_id": ids[query_idx],
            "vec_id": members["vec_id"].take(member_idx),
            "score": scores,
        }
    )


def _iter_search_groups(
    members: pa.Table,
    queries_by_leaf: dict[int, np.ndarray],
    queries: np.ndarray,
    thresholds: np.ndarray,
) -> Iterator[_SearchGroup]:
    """Group each leaf's queries by the subtree leaves whose priority is at least the query's threshold."""
    subleaf_ids = members["twig"].to_numpy()
    subtree_rows = members.select(["leaf", "subtree"]).drop_null()
    subtrees = dict(zip(subtree_rows["leaf"].to_pylist(), subtree_rows["subtree"]))
    for leaf, rows in _group_by_key(
        members["leaf"].to_numpy(), np.arange(len(members))
    ).items():
        if (idx := queries_by_leaf.get(leaf)) is None:
            continue
        if leaf in subtrees:
            rows_by_subleaf = _group_by_key(subleaf_ids[rows], rows)
            for subleaf, matched, priorities in pickle.loads(
                subtrees[leaf].as_py()
            ).bins_above(queries[idx], thresholds[idx]):
                yield _SearchGroup(idx[matched], rows_by_subleaf[subleaf], priorities)
        else:
            yield _SearchGroup(idx, rows, np.full(len(idx), np.inf))


def _group_by_key(keys: np.ndarray, rows: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return dict(zip(keys[order][starts].tolist(), np.split(rows[order], starts[1:])))


def _find_top_k_members(
    query_ids: np.ndarray,
    queries: np.ndarray,
    members: pa.Table,
    groups: Iterable[_SearchGroup],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query row indices, member row indices and scores of each query's top ``k`` candidates.

    Matrix multiplication does not round consistently, so it is only used as a prefilter. Candidates above or within
    rounding error of the ``k``-th best score are rescored term by term, so identical vectors always get equal scores.
    """
    ids = members["vec_id"].to_numpy()
    vectors = _to_matrix(members["embedding"], queries.shape[1])
    # Among duplicate vectors only the k smallest ids can rank. Keep one extra in case one is the query itself.
    _, duplicate_groups = np.unique(
        vectors.view(f"V{8 * vectors.shape[1]}").ravel(), return_inverse=True
    )
    is_eligible = np.zeros(len(ids), bool)
    is_eligible[_leading(duplicate_groups, [ids], k + 1)] = True
    tolerance = (
        1e-9
        * np.linalg.norm(queries, axis=1)
        * np.linalg.norm(vectors, axis=1).max(initial=0)
    )
    top_k = np.full((len(queries), k), -np.inf)
    candidates = [np.empty((3, 0))]
    for query_rows, rows, _ in groups:
        rows = rows[is_eligible[rows]]
        for chunk in np.array_split(
            query_rows, len(query_rows) * len(rows) // _MAX_BATCH_SCORES + 1
        ):
            scores = np.where(
                query_ids[chunk, None] == ids[rows],
                -np.inf,
                queries[chunk] @ vectors[rows].T,
            )
            top_k[chunk] = np.partition(np.hstack([top_k[chunk], scores]), -k, axis=1)[
                :, -k:
            ]
            query_idx, member_idx = np.nonzero(
                scores > (top_k[chunk, 0] - tolerance[chunk])[:, None]
            )
            candidates.append(
                [chunk[query_idx], rows[member_idx], scores[query_idx, member_idx]]
            )
    *pairs, approx = np.hstack(candidates)
    query_idx, member_idx = np.array(pairs, np.int64)
    query_idx, member_idx = (
        idx[approx > (top_k[:, 0] - tolerance)[query_idx]]
        for idx in (query_idx, member_idx)
    )
    exact = sum(
        queries[query_idx, axis] * vectors[member_idx, axis]
        for axis in range(queries.shape[1])
    )
    best = _leading(query_idx, [-exact, ids[member_idx]], k)
    return query_idx[best], member_idx[best], exact[best]


def _leading(groups: np.ndarray, order: list[np.ndarray], count: int) -> np.ndarray:
    """Return the indices of the first ``count`` rows in each group, sorted ascending by ``order``."""
    rows = np.lexsort([*reversed(order), groups])
    return rows[
        np.arange(len(rows)) - np.searchsorted(groups[rows], groups[rows]) < count
    ]


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Pad or truncate embeddings into a float64 matrix. Components beyond the index width would only multiply zeros."""
    resized = pc.list_slice(embeddings, 0, dimensions, return_fixed_size_list=True)
    return np.asarray(pc.list_flatten(resized).fill_null(0), np.float64).reshape(
        -1, dimensions
    )
