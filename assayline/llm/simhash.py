"""Near-duplicate detection using SimHash and an anchor-point similarity join (Afrati et al., 2014).

The anchors are the 2^26 codewords of the Hamming code of length 31, which has covering radius 1. Each fingerprint is
XOR-folded to 31 bits, which never increases the Hamming distance between two fingerprints. Its *home* anchor is the
unique anchor within the covering radius, and it is replicated to every anchor within that radius plus the distance
threshold. By the triangle inequality, these include the home anchor of each of its near duplicates. All matches are
therefore found by comparing each fingerprint, on all 64 bits, with every fingerprint replicated to its home anchor.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from assayline.llm.bounded import (
    broadcast_if_small,
    salted_left_join,
    repartition_by_row_count,
)
from assayline.llm.texts import (
    NON_WHITESPACE,
    segment_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
    split_words,
    text_bytes,
    text_udf,
)
from assayline.operators.components import connected_components
from assayline.scratch import materialize, materialize_with_count

CODE_LENGTH = 31
COVERING_RADIUS = 1

_HASH_SEED = 42
_FINGERPRINTS_PER_TASK = 200_000
_MAX_BATCH_PAIRS = 1_000_000


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    The text is ASCII-lowercased and split on whitespace. Each shingle of ``shingle_words`` words, joined by spaces, is
    hashed with XXH64, and an output bit is set if it is set in more than half of the hashes. A shorter text forms a
    single shingle; a null text or one without words has fingerprint 0.
    """
    return text_udf(
        "long", lambda: partial(_compute_fingerprints, shingle_words=shingle_words)
    )(text)


def build_fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build ``source``-``target`` edges that connect distinct fingerprints into near-duplicate components.

    The components are the same as if every pair within ``max_distance`` had an edge. Each task reduces its pairs to a
    spanning forest, so a large cluster of near duplicates does not emit all its pairs. Each fingerprint is replicated
    to 16 anchors for a distance of 1, to 156 for 2 and to about 1,140 for 3.
    """
    flip_masks = _flip_masks_by_syndrome(COVERING_RADIUS + max_distance)
    mask_lookup = fingerprints.sparkSession.createDataFrame(
        pa.table(
            {
                "syndrome": list(flip_masks),
                "steps": pa.array(flip_masks.values(), pa.list_(pa.int32())),
            }
        )
    )
    return (
        fingerprints.select(
            "fingerprint", _xor_fold(F.col("fingerprint")).alias("point")
        )
        .withColumn("syndrome", _syndrome(F.col("point")))
        .join(F.broadcast(mask_lookup), "syndrome")
        .select("fingerprint", "point", F.explode("steps").alias("step"))
        .select(
            F.col("point").bitwiseXOR(F.col("step")).alias("anchor"),
            "fingerprint",
            (F.bit_count("step") <= COVERING_RADIUS).alias("at_home"),
        )
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_compare_per_anchor, max_distance=max_distance),
            "source long, target long",
        )
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its component) for each input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. They are deduplicated before the
    search, so exact duplicates add no search cost. Null and empty texts share fingerprint 0 and are matched like any
    other. A row with a null id is also matched, but never supplies the component id. Other columns are ignored. Memory
    use is proportional to text length. Empty input produces no rows.
    """
    hashes = materialize(
        documents.select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    return _assign_components(hashes, max_distance)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` group, preserving all columns.

    The row with the smallest ``doc_id`` is kept, nulls last. If several rows share that id, the tie is broken by text
    hash and a single row with that text is kept.
    """
    key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    hashes = materialize(
        documents.select(
            key.alias("doc_id"), fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    stats = _assign_components(hashes, max_distance).groupBy(
        F.col("doc_id").alias("key")
    )
    stats = stats.agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"),
        F.count("*").alias("rows"),
    )
    affected_keys, count = materialize_with_count(stats.filter("not stays or rows > 1"))
    keyed = documents.select(F.struct("*").alias("row"), key.alias("key"))
    deduped = keyed.join(
        broadcast_if_small(affected_keys.select("key"), count), "key", "left_anti"
    )
    duplicate_keys = affected_keys.filter("stays").select("key")
    if not duplicate_keys.isEmpty():
        duplicate_rows = keyed.join(
            broadcast_if_small(duplicate_keys, count), "key", "left_semi"
        )
        deduped = deduped.unionByName(
            duplicate_rows.groupBy("key").agg(
                F.min_by("row", F.to_json("row")).alias("row")
            )
        )
    return deduped.select("row.*")


def _assign_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    distinct, count = materialize_with_count(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    nodes = repartition_by_row_count(
        distinct.select("fingerprint"), count, _FINGERPRINTS_PER_TASK
    )
    components = connected_components(
        build_fingerprint_edges(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    labels = (
        components.join(distinct, "fingerprint")
        .groupBy("component")
        .agg(F.min("first_id").alias("component_id"))
    )
    labelled = distinct.join(
        salted_left_join(components, labels, "component", "fingerprint"),
        "fingerprint",
        "left",
    )
    groups = labelled.select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return salted_left_join(fingerprints, groups, "fingerprint", "doc_id")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts), NON_WHITESPACE)
    word_bytes, word_bounds = text_bytes(words.values)
    buffer = np.insert(word_bytes, word_bounds[1:], ord(" ")).tobytes()
    starts = segment_offsets(words.lengths + 1)
    n_words = np.diff(words.bounds)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    text_ids = segment_ids(n_shingles)
    first = concat_ranges(words.bounds[:-1], n_shingles)
    spans = zip(
        memoryview(starts[first]), memoryview(starts[first + widths[text_ids]] - 1)
    )
    hashes = np.fromiter(
        (xxh64_intdigest(buffer[start:end], _HASH_SEED) for start, end in spans),
        "<u8",
        len(first),
    )

    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(text_ids * 256 + byte_column, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte_column in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = np.packbits(
        2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority_bits.view("<i8").ravel())


def _xor_fold(bits: Column) -> Column:
    parts = (F.shiftrightunsigned(bits, shift) for shift in range(0, 64, CODE_LENGTH))
    return (
        reduce(lambda left, right: left.bitwiseXOR(right), parts)
        .bitwiseAND((1 << CODE_LENGTH) - 1)
        .cast("int")
    )


def _syndrome(point: Column) -> Column:
    """Compute the Hamming syndrome, the XOR of the 1-based positions of the set bits. Anchors have syndrome 0."""
    syndrome = F.lit(0)
    for parity_bit in range(CODE_LENGTH.bit_length()):
        parity_mask = sum(
            1 << bit for bit in range(CODE_LENGTH) if (bit + 1) >> parity_bit & 1
        )
        syndrome += F.shiftleft(
            F.bit_count(point.bitwiseAND(parity_mask)).bitwiseAND(1), parity_bit
        )
    return syndrome


def _flip_masks_by_syndrome(radius: int) -> dict[int, list[int]]:
    """Map each syndrome to all XOR masks of up to ``radius`` set bits that turn its points into anchors."""
    flip_masks = defaultdict(list)
    for weight in range(radius + 1):
        for positions in combinations(range(1, CODE_LENGTH + 1), weight):
            flip_masks[reduce(xor, positions, 0)].append(
                sum(1 << position - 1 for position in positions)
            )
    return flip_masks


def _compare_per_anchor(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    forest = np.empty((0, 2), np.int64)
    for batch in _rebatch_by_anchor(batches):
        for pairs in _find_close_pairs(
            *(col.to_numpy(zero_copy_only=False) for col in batch.columns), max_distance
        ):
            forest = _spanning_forest(np.concatenate([forest, pairs]))
            if len(forest) > _MAX_BATCH_PAIRS // 10:
                yield pa.record_batch(list(forest.T), ["source", "target"])
                forest = forest[:0]
    yield pa.record_batch(list(forest.T), ["source", "target"])


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by anchor so that no anchor spans two batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        anchors = combined["anchor"].to_numpy()
        last_anchor_start = int(np.searchsorted(anchors, anchors[-1]))
        yield combined[:last_anchor_start]
        pending = [combined[last_anchor_start:]]
    yield from pending


def _find_close_pairs(
    anchors: np.ndarray, hashes: np.ndarray, is_home: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Compare each fingerprint with all candidates at its home anchor in bounded batches, yielding matching pairs."""
    home_rows = np.flatnonzero(is_home)
    starts = np.searchsorted(anchors, anchors[home_rows])
    sizes = np.searchsorted(anchors, anchors[home_rows], side="right") - starts
    for idx in np.split(
        np.arange(len(sizes)),
        run_starts(segment_offsets(sizes)[:-1] // _MAX_BATCH_PAIRS)[1:],
    ):
        left = np.repeat(hashes[home_rows[idx]], sizes[idx])
        right = hashes[concat_ranges(starts[idx], sizes[idx])]
        is_match = (left < right) & (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        )
        if is_match.any():
            yield np.column_stack([left[is_match], right[is_match]])


def _spanning_forest(pairs: np.ndarray) -> np.ndarray:
    """Return edges that connect each node directly to the smallest node in its connected component."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    roots = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return np.column_stack([nodes[roots], nodes])[nodes[roots] != nodes]
