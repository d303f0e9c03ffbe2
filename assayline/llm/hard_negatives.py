"""Mine training triplets: an anchor, a same-label positive, and hard negatives from other labels with similar scores.

Every row is stored with its :mod:`~assayline.llm.bit_codes`. A search returns the top-k rows whose score falls within
a *band*. Each block of anchors is paired with each shard of rows. Both are bounded in size and hash-partitioned by id,
so frequent labels or vectors do not cause skew. Within a task, the codes bound every score, and exact integer scores
are computed only for rows whose bounds overlap a band. A band's lower bound rises as its top-k fills. The result is
exact, and the cost is proportional to the number of anchors times the number of rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.llm.bit_codes import BitCoder, BinaryCodes
from assayline.llm.bounded import share
from assayline.llm.integer_vectors import (
    to_integer_matrix,
    is_finite,
    to_list_array,
    quantise,
)
from assayline.llm.texts import segment_offsets, segment_ids, concat_ranges
from assayline.operators.keyed import get_min_row_per_key
from assayline.scratch import materialize, materialize_with_count

_ANCHORS_AT_ONCE, _ROWS_AT_ONCE = 64, 1024
# No score can reach this value, because vectors large enough to do so are rejected.
_UNBOUNDED = 1 << 62
_CANDIDATE_SCHEMA = (
    "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
)


@dataclass(frozen=True)
class EncodedVectors:
    coder: BitCoder
    rows: DataFrame
    """``vec_id``, ``label``, the integer ``vector``, and its ``bits``, ``alignments`` and ``norm``."""
    count: int


def encode_vectors(
    embeddings: DataFrame, scale: int = 256, n_codes: int = 3
) -> EncodedVectors:
    """Store each ``embedding`` with ``n_codes`` one-bit codes, quantising each component to ``floor(scale * x)``.

    Rows are dropped if their ``vec_id``, ``label`` or vector is null, or any component is null or non-finite. Rows are
    deduplicated by id, keeping the minimum by label and vector. Short, empty and zero vectors are kept and zero-padded,
    and other columns are ignored. Components too large for exact 64-bit scores raise an error.

    Code width follows the typical vector dimension, so that an oversized outlier does not widen every row's codes. Its
    extra components are not encoded. They only affect scores against other oversized vectors, and those few pairs are
    always scored exactly.
    """
    selected = embeddings.select(F.col("vec_id").cast("long"), "label", "embedding")
    valid = selected.dropna().filter(is_finite("embedding"))
    vectors = valid.select(
        "vec_id", "label", quantise("embedding", scale).alias("vector")
    )
    coder = BitCoder.random(_estimate_dimensions(valid), n_codes)
    load_coder = share(embeddings.sparkSession, coder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_coder = load_coder()
        for batch in batches:
            bits, alignments, norms = local_coder.encode(
                to_integer_matrix(batch["vector"], local_coder.dimensions)
            )
            code_cols = [
                to_list_array(bits.view(np.int64).reshape(len(batch), -1)),
                to_list_array(alignments),
                norms,
            ]
            yield pa.record_batch(
                [*batch.columns, *code_cols],
                [*batch.column_names, "bits", "alignments", "norm"],
            )

    deduped = get_min_row_per_key(vectors, ["vec_id"], ["label"])
    schema = f"{deduped.schema.toDDL()}, bits array<long>, alignments array<double>, norm double"
    return EncodedVectors(
        coder, *materialize_with_count(deduped.mapInArrow(encode, schema))
    )


def mine_hard_negatives(
    encoded: EncodedVectors,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    band_percent: tuple[int, int] = (80, 100),
    block_anchors: int = 32_768,
    shard_rows: int = 65_536,
) -> DataFrame:
    """Return ranked hard negatives for each anchor-positive pair.

    Columns: ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``is_anchor`` selects anchors by ``vec_id`` and ``label``. A row's score is its integer inner product with the
    anchor. Rows are ranked by descending score, breaking ties by smallest id. An anchor's positives are the top
    ``n_positives`` other rows with the same label. Each is paired with the top ``n_negatives`` rows from other labels
    that score within ``band_percent`` of it, inclusive. The upper bound excludes likely mislabelled positives.

    Positives without a matching negative are omitted, including all those with a score below zero. Empty input returns
    no rows. A task holds about ``block_anchors`` anchors and ``shard_rows`` rows; lower both for very wide vectors.
    """
    min_pct, max_pct = band_percent
    if (
        min(n_positives, n_negatives, block_anchors, shard_rows) < 1
        or not 0 <= min_pct < max_pct <= 200
    ):
        raise ValueError(
            "counts and sizes must be positive, and the band must rise within 0 to 200 percent"
        )
    anchors, n_anchors = materialize_with_count(
        encoded.rows.select("vec_id", "label", "vector").filter(is_anchor)
    )
    n_blocks = max(math.ceil(n_anchors / block_anchors), 1)
    parallelism = anchors.sparkSession.sparkContext.defaultParallelism
    grid = n_blocks, max(
        math.ceil(encoded.count / shard_rows), math.ceil(parallelism / n_blocks)
    )

    null_long = F.lit(None).cast("long")
    unbounded_bands = F.array(
        _score_band(null_long, null_long, F.lit(-_UNBOUNDED), F.lit(_UNBOUNDED))
    )
    positives = _search(
        encoded,
        anchors.withColumn("bands", unbounded_bands),
        grid,
        n_positives,
        same_label=True,
    )

    one_percent = F.col("score").cast("decimal(19, 0)") / 100
    bounds = F.ceil(one_percent * min_pct).cast("long"), F.floor(
        one_percent * max_pct
    ).cast("long")
    bands = F.collect_list(_score_band(F.col("vec_id"), F.col("score"), *bounds)).alias(
        "bands"
    )
    banded = anchors.join(
        positives.groupBy("anchor_id")
        .agg(bands)
        .withColumnRenamed("anchor_id", "vec_id"),
        "vec_id",
    )
    negatives = _search(
        encoded, materialize(banded), grid, n_negatives, same_label=False
    )
    triplets = negatives.withColumnsRenamed(
        {"vec_id": "negative_id", "score": "negative_score"}
    )
    return triplets.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _estimate_dimensions(embeddings: DataFrame) -> int:
    width = F.size("embedding")
    median, p999 = embeddings.filter(width > 0).agg(
        F.percentile_approx(width, [0.5, 0.999])
    ).first()[0] or (1, 1)
    return min(p999, 4 * median)


def _find_oversized_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Return a mask of vectors longer than ``dimensions``, and those vectors untruncated, keyed by row index."""
    widths = pc.list_value_length(vectors).to_numpy()
    is_wide = widths > dimensions
    return is_wide, {
        i: to_integer_matrix(vectors[i : i + 1], int(widths[i]))[0]
        for i in np.flatnonzero(is_wide)
    }


def _score_band(
    positive_id: Column, positive_score: Column, low: Column, high: Column
) -> Column:
    fields = {
        "positive_id": positive_id,
        "positive_score": positive_score,
        "low": low,
        "high": high,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _search(
    encoded: EncodedVectors,
    anchors: DataFrame,
    grid: tuple[int, int],
    k: int,
    same_label: bool,
) -> DataFrame:
    """Return the top ``k`` rows, ranked, within each of an anchor's ``bands``."""
    load_coder, (n_blocks, n_shards) = share(anchors.sparkSession, encoded.coder), grid

    def hash_bucket(n_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    def search_tile(tile_anchors: pa.Table, rows: pa.Table) -> pa.Table:
        # Sort by label so that most row chunks hold no positives for a given anchor batch and can be skipped.
        shard = Shard(load_coder(), rows.sort_by("label"))
        ordered = tile_anchors.sort_by("label").combine_chunks()
        results = (
            shard.best(batch, k, same_label)
            for batch in ordered.to_batches(_ANCHORS_AT_ONCE)
        )
        return pa.Table.from_batches(
            results,
            pa.schema(
                (column.split()[0], pa.int64())
                for column in _CANDIDATE_SCHEMA.split(",")
            ),
        )

    sides = (
        anchors.withColumn("block", hash_bucket(n_blocks)).withColumn(
            "shard", explode_buckets(n_shards)
        ),
        encoded.rows.withColumn("shard", hash_bucket(n_shards)).withColumn(
            "block", explode_buckets(n_blocks)
        ),
    )
    # A tile's size in bytes is a poor proxy for its cost, so set the partition count instead of relying on AQE.
    left, right = (
        df.repartition(2 * n_blocks * n_shards, "block", "shard").groupBy(
            "block", "shard"
        )
        for df in sides
    )
    rank = F.row_number().over(
        Window.partitionBy("anchor_id", "positive_id").orderBy(
            F.desc("score"), "vec_id"
        )
    )
    return (
        left.cogroup(right)
        .applyInArrow(search_tile, _CANDIDATE_SCHEMA)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k)
    )


class Shard:
    """Encoded rows searched by one task. ``scored`` counts the pairs that were not pruned by their score bounds."""

    def __init__(self, coder: BitCoder, rows: pa.Table):
        def to_ndarray(name: str, *shape: int) -> np.ndarray:
            return (
                pc.list_flatten(rows[name])
                .to_numpy()
                .reshape(len(rows), len(coder.rotations), *shape)
            )

        bits = to_ndarray("bits", math.ceil(coder.dimensions / 64)).view(np.uint64)
        self.coder = coder
        self.codes = BinaryCodes(
            bits, to_ndarray("alignments"), rows["norm"].to_numpy()
        )
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = to_integer_matrix(rows["vector"], coder.dimensions)
        self.is_wide, self.wide = _find_oversized_vectors(
            rows["vector"], coder.dimensions
        )
        self.known_labels = rows["label"].unique()
        self.labels = self._numbered(rows["label"])
        self.scored = 0

    def best(self, anchors: pa.RecordBatch, k: int, same_label: bool) -> pa.RecordBatch:
        ids = anchors["vec_id"].to_numpy()
        labels = self._numbered(anchors["label"])
        vectors = to_integer_matrix(anchors["vector"], self.coder.dimensions)
        is_wide, wide_vectors = _find_oversized_vectors(
            anchors["vector"], self.coder.dimensions
        )
        queries = self.coder.prepare(vectors)
        bands = anchors["bands"].flatten()
        band_counts = anchors["bands"].value_lengths().to_numpy()
        band_offsets = segment_offsets(band_counts)[:-1]
        lows = np.array(bands.field("low"))
        highs = bands.field("high").to_numpy()
        top_k = np.empty((3, 0), np.int64)
        for start in range(0, len(self.ids), _ROWS_AT_ONCE):
            chunk = slice(start, start + _ROWS_AT_ONCE)
            eligible = ((labels[:, None] == self.labels[chunk]) == same_label) & (
                ids[:, None] != self.ids[chunk]
            )
            if not eligible.any():
                continue
            lower_bounds, upper_bounds = self.coder.intervals(
                queries, BinaryCodes(*(arr[chunk] for arr in self.codes))
            )
            both_wide = np.ix_(is_wide, self.is_wide[chunk])
            lower_bounds[both_wide], upper_bounds[both_wide] = -np.inf, np.inf
            anchor, row = np.nonzero(
                eligible
                & (upper_bounds >= np.minimum.reduceat(lows, band_offsets)[:, None])
                & (lower_bounds <= np.maximum.reduceat(highs, band_offsets)[:, None])
            )
            scores = np.einsum("ij,ij->i", vectors[anchor], self.vectors[chunk][row])
            for i in np.flatnonzero(is_wide[anchor] & self.is_wide[chunk][row]):
                left = wide_vectors[anchor[i]]
                right = self.wide[row[i] + start]
                scores[i] = left[: len(right)] @ right[: len(left)]
            self.scored += len(scores)
            band, pair = concat_ranges(
                band_offsets[anchor], band_counts[anchor]
            ), segment_ids(band_counts[anchor])
            in_band = (lows[band] <= scores[pair]) & (scores[pair] <= highs[band])
            candidates = [
                band[in_band],
                row[pair[in_band]] + start,
                scores[pair[in_band]],
            ]
            top_k, ranks = self._leading(np.hstack([top_k, candidates]), k)
            lows[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
        band, row, score = top_k
        positive_cols = {
            name: bands.field(name).take(band)
            for name in ("positive_id", "positive_score")
        }
        anchor_ids = ids[segment_ids(band_counts)[band]]
        return pa.record_batch(
            {
                "anchor_id": anchor_ids,
                **positive_cols,
                "vec_id": self.ids[row],
                "score": score,
            }
        )

    def _leading(self, entries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` (band, row, score) columns per band, and their 0-based ranks within the band."""
        ordered = entries[
            :, np.lexsort([self.ids[entries[1]], -entries[2], entries[0]])
        ]
        ranks = np.arange(ordered.shape[1]) - np.searchsorted(ordered[0], ordered[0])
        return ordered[:, ranks < k], ranks[ranks < k]

    def _numbered(self, labels: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return pc.index_in(labels, self.known_labels).fill_null(-1).to_numpy()
