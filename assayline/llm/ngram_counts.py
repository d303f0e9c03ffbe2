"""Compute corpus-wide n-gram counts for every token position without requiring the model to fit in memory.

Documents are stored once as blocks of dictionary-encoded words. For each n-gram order, a block's distinct n-grams and
local counts are hash-partitioned into buckets. Each bucket sums the counts and returns the totals to each block in
request order. A block sends one row per bucket, and this pre-aggregation limits skew: even a very frequent n-gram is
sent only once per block.

Unigrams are keyed by the word itself and longer n-grams by a 128-bit hash. These keys are larger than the text, so the
buckets are processed in up to two passes, releasing the first pass's shuffle files before the second starts.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from assayline.llm.texts import (
    NON_WHITESPACE,
    binary_array,
    segment_offsets,
    map_text_batches,
    run_starts,
    split_words,
    text_bytes,
)
from assayline.operators.stacking import union_tables
from assayline.scratch import materialize, releasing_shuffles
from assayline.session import MAX_ARROW_BATCH_BYTES

# Token id of the empty word, which cannot occur in a text. It ends each text and pads the first word's context.
_EOS_TOKEN = 0
_PASSES = 2


@dataclass(frozen=True)
class DocumentBlock:
    """A batch of complete documents, each encoded as its word tokens followed by an EOS token."""

    doc_ids: pa.Array
    trains: np.ndarray
    lengths: np.ndarray
    words: pa.LargeBinaryArray
    tokens: np.ndarray
    """Indices into the block's vocabulary, ``words``."""

    @cached_property
    def word_hashes(self) -> np.ndarray:
        """Word hashes as two 64-bit rows: the high lane, which determines the bucket, and the low lane."""
        return _hashed(self.words)

    def preceding(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[segment_offsets(self.lengths)[:-1]] = fill_value
        return shifted

    def hashes(self, n: int, lane: int) -> np.ndarray:
        """Return one 64-bit lane of the hash of the n-gram ending at each token."""
        hashes = token_hashes = self.word_hashes[lane][self.tokens]
        for _ in range(n - 1):
            hashes = (
                _splitmix64_in_place(
                    self.preceding(hashes, self.word_hashes[lane][_EOS_TOKEN])
                )
                + token_hashes
            )
        return hashes

    def word_order(self) -> np.ndarray:
        return _argsort_hashes(self.word_hashes[0])

    def places(self, n: int) -> tuple[np.ndarray, int]:
        """Return the hash-ordered index of the n-gram ending at each token, and the number of distinct n-grams."""
        if n == 1:
            ranks = np.empty(len(self.words), np.int64)
            ranks[self.word_order()] = np.arange(len(ranks))
            return ranks[self.tokens], len(ranks)
        unique_idx, inverse = _unique_hashes(self.hashes(n, 0), self.hashes(n, 1))
        return inverse, len(unique_idx)


@dataclass(frozen=True)
class NgramCounts:
    """A block's n-gram counts for a single order."""

    places: np.ndarray
    """Index of the n-gram ending at each token among the block's distinct n-grams."""
    totals: np.ndarray
    """Count of the n-gram ending at each token across all training documents."""


@dataclass(frozen=True)
class TrainingSize:
    documents: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class CountedCorpus:
    blocks: DataFrame
    answers: DataFrame
    order: int
    training: TrainingSize

    def map_blocks(
        self,
        function: Callable[[DocumentBlock, list[NgramCounts]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``function`` to each block and its counts for every n-gram order, starting with unigrams."""
        order = self.order

        def process_block(encoded: pa.Table, responses: pa.Table) -> pa.Table:
            block = _decode_block(encoded.to_batches()[0])
            counts = []
            ordered = responses.sort_by([("n", "ascending"), ("bucket", "ascending")])
            totals = _from_varints(text_bytes(ordered["totals"].combine_chunks())[0])
            for ngram_ids, num_distinct in map(block.places, range(1, order + 1)):
                counts.append(NgramCounts(ngram_ids, totals[ngram_ids]))
                totals = totals[num_distinct:]
            return function(block, counts)

        return (
            self.blocks.groupBy("block")
            .cogroup(self.answers.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


def count_ngrams(
    documents: DataFrame, is_train: Column, order: int, bucket_tokens: int = 1_000_000
) -> CountedCorpus:
    """Count n-grams in the documents where ``is_train`` is true, and look up those counts for all documents."""
    schema = (
        f"doc_ids array<{documents.schema['doc_id'].dataType.simpleString()}>, trains array<boolean>, "
        "lengths array<long>, vocabulary binary, codes binary, tokens long, train_tokens long, train_documents long"
    )
    flagged = documents.select(
        "doc_id", "text", is_train.eqNullSafe(True).alias("trains")
    )
    encoded = map_text_batches(flagged, _encode_blocks, schema, MAX_ARROW_BATCH_BYTES)
    blocks = materialize(
        encoded.withColumn("block", F.monotonically_increasing_id()), compression="zstd"
    )
    sums = blocks.agg(
        *map(F.sum, ("tokens", "train_documents", "train_tokens"))
    ).first()
    num_tokens, *train_totals = (total or 0 for total in sums)

    buckets = num_tokens // bucket_tokens + 1
    passes = min(
        _PASSES,
        math.ceil(buckets / documents.sparkSession.sparkContext.defaultParallelism),
    )
    responses = [
        _shuffle_requests(
            blocks, 1, partial(_build_word_requests, buckets=buckets), _factorise_words
        )
    ]
    for n in range(2, order + 1):
        builders = (
            partial(_build_ngram_requests, n=n, buckets=buckets, turn=i, turns=passes)
            for i in range(passes)
        )
        responses += [
            _shuffle_requests(blocks, n, builder, _factorise_hashes)
            for builder in builders
        ]
    vocab_size = responses[0].agg(F.sum("seen")).first()[0] or 0
    return CountedCorpus(
        blocks,
        union_tables(*responses).drop("seen"),
        order,
        TrainingSize(*train_totals, vocab_size),
    )


def _shuffle_requests(
    blocks: DataFrame,
    n: int,
    build_requests: Callable[[DocumentBlock], dict],
    factorise: Callable[[pa.Array], tuple],
) -> DataFrame:
    """Shuffle each block's count requests to their buckets and materialize the aggregated responses."""

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            requests = build_requests(_decode_block(row))
            yield pa.record_batch(
                {
                    "block": pa.repeat(row["block"][0], len(requests["bucket"])),
                    **requests,
                }
            )

    def aggregate_bucket(requests: pa.Table) -> pa.Table:
        """Sum counts by key. The first row's ``seen`` holds the bucket's number of distinct training n-grams."""
        ids, offsets = factorise(requests["keys"].combine_chunks())
        totals = np.bincount(
            ids, _from_varints(text_bytes(requests["counts"].combine_chunks())[0])
        ).astype(np.int64)
        seen = np.count_nonzero(totals) * (np.arange(len(requests)) == 0)
        encoded = _to_varints(totals[ids], offsets)
        return pa.table(
            {
                "block": requests["block"],
                "bucket": requests["bucket"],
                "totals": encoded,
                "seen": seen,
            }
        )

    grouped = blocks.mapInArrow(
        emit_requests, "block long, bucket long, keys binary, counts binary"
    ).groupBy("bucket")
    responses = grouped.applyInArrow(
        aggregate_bucket, "block long, bucket long, totals binary, seen long"
    )
    with releasing_shuffles(blocks.sparkSession):
        return materialize(responses.withColumn("n", F.lit(n)), compression="zstd")


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = split_words(pc.ascii_lower(batch["text"]), NON_WHITESPACE)
        vocabulary, word_ids = words.encode()
        word_bytes, word_offsets = text_bytes(vocabulary)
        codes = np.insert(word_ids + 1, words.bounds[1:], _EOS_TOKEN).astype("<u4")
        lengths = np.diff(words.bounds) + 1
        is_train = batch["trains"].to_numpy(zero_copy_only=False)
        list_cols = {
            "doc_ids": batch["doc_id"],
            "trains": batch["trains"],
            "lengths": lengths,
        }
        yield pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(batch)], values)
                for name, values in list_cols.items()
            }
            | {
                "vocabulary": [
                    np.insert(word_bytes, word_offsets[:-1], ord(" ")).tobytes()
                ],
                # Split into byte planes for much better compression.
                "codes": [codes.view(np.uint8).reshape(-1, 4).T.tobytes()],
                "tokens": [lengths.sum()],
                "train_tokens": [lengths[is_train].sum()],
                "train_documents": [is_train.sum()],
            }
        )


def _decode_block(row: pa.RecordBatch) -> DocumentBlock:
    codes = (
        np.frombuffer(row["codes"][0].as_buffer(), np.uint8)
        .reshape(4, -1)
        .T.ravel()
        .view("<u4")
    )
    is_train, lengths = (
        row[name][0].values.to_numpy(zero_copy_only=False)
        for name in ("trains", "lengths")
    )
    delimited = np.frombuffer(row["vocabulary"][0].as_buffer(), np.uint8)
    ends = np.append(np.flatnonzero(delimited == ord(" ")), len(delimited))
    words = binary_array(
        delimited[delimited != ord(" ")], np.append(0, ends - np.arange(len(ends)))
    )
    return DocumentBlock(
        row["doc_ids"][0].values, is_train, lengths, words, codes.astype(np.intp)
    )


def _build_word_requests(block: DocumentBlock, buckets: int) -> dict:
    order = block.word_order()
    counts = np.bincount(
        block.tokens[np.repeat(block.trains, block.lengths)], minlength=len(order)
    )[order]
    bucket_ids, offsets = _split_by_bucket(block.word_hashes[0][order], buckets)
    keys = pc.binary_join(
        pa.ListArray.from_arrays(offsets, block.words.cast(pa.binary()).take(order)),
        b" ",
    )
    return {"bucket": bucket_ids, "keys": keys, "counts": _to_varints(counts, offsets)}


def _factorise_words(keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode word keys, returning their ids and the offsets of each request's keys."""
    words = pc.split_pattern(keys, " ")
    return (
        words.flatten().dictionary_encode().indices.to_numpy(),
        words.offsets.to_numpy(),
    )


def _build_ngram_requests(
    block: DocumentBlock, n: int, buckets: int, turn: int, turns: int
) -> dict:
    high = block.hashes(n, 0)
    selected = np.flatnonzero(_hash_to_bucket(high, buckets) * turns // buckets == turn)
    high = high[selected]
    low = block.hashes(n, 1)[selected]
    unique_idx, inverse = _unique_hashes(high, low)
    counts = np.bincount(
        inverse[np.repeat(block.trains, block.lengths)[selected]],
        minlength=len(unique_idx),
    )
    bucket_ids, offsets = _split_by_bucket(high[unique_idx], buckets)
    keys = binary_array(
        np.column_stack([high[unique_idx], low[unique_idx]]).astype("<u8").ravel(),
        2 * offsets,
    )
    return {
        "bucket": bucket_ids,
        "keys": keys.cast(pa.binary()),
        "counts": _to_varints(counts, offsets),
    }


def _factorise_hashes(keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = text_bytes(keys)
    return (
        _unique_hashes(*data.view("<u8").reshape(-1, 2).T.copy())[1],
        byte_offsets // 16,
    )


def _unique_hashes(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct hash, in hash order, and the inverse indices, like ``np.unique``.

    Sorting by the high lane alone is several times faster, and sufficient unless hashes differ only in the low lane.
    """

    def mark_run_starts(lane: np.ndarray) -> np.ndarray:
        ordered = lane[order]
        changed = np.ones(len(lane), bool)
        changed[1:] = ordered[1:] != ordered[:-1]
        return changed

    order = _argsort_hashes(high)
    is_first = mark_run_starts(high)
    if (mark_run_starts(low) & ~is_first).any():
        order = np.lexsort([low, high])
        is_first = mark_run_starts(high) | mark_run_starts(low)
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return order[is_first], inverse


def _argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort``. Presorting with indices packed into the low bits does most of it much faster."""
    bits = len(hashes).bit_length()
    packed = np.sort(hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64))
    approx_order = (packed & (1 << bits) - 1).view(np.int64)
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def _hash_to_bucket(high: np.ndarray, buckets: int) -> np.ndarray:
    """Map hashes to buckets by their top bits, so responses sorted by bucket are also sorted by hash."""
    return ((high >> 32) * buckets >> 32).view(np.int64)


def _split_by_bucket(
    sorted_hashes: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct bucket ids of sorted high-lane hashes and the offsets of each bucket's range."""
    bucket_ids = _hash_to_bucket(sorted_hashes, buckets)
    starts = run_starts(bucket_ids)
    return bucket_ids[starts], np.append(starts, len(sorted_hashes))


def _to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Encode segments of non-negative integers as LEB128: seven bits per byte, lowest first, top bit to continue."""
    sizes = np.ones(len(values), np.int64)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >> shift > 0
    byte_offsets = segment_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[positions] = values & 0x7F | has_more << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return binary_array(data, byte_offsets[offsets]).cast(pa.binary())


def _from_varints(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(data < 0x80)
    values = data[positions].astype(np.int64)
    rows = np.arange(len(positions))
    while (has_more := data[positions - 1] >= 0x80).any():
        rows = rows[has_more]
        positions = positions[has_more] - 1
        values[rows] = values[rows] << 7 | data[positions] & 0x7F
    return values


def _hashed(words: pa.Array) -> np.ndarray:
    """Hash words to 128 bits. Only words over 15 bytes need XXH3; others are packed with their length and mixed."""
    word_bytes, offsets = text_bytes(words)
    lengths = np.diff(offsets)
    keys = sliding_window_view(np.append(word_bytes, np.zeros(16, np.uint8)), 16)[
        offsets[:-1]
    ]
    keys *= np.tri(16, k=-1, dtype=np.uint8)[np.minimum(lengths, 15)]
    keys[:, -1], is_long = lengths, lengths > 15
    digests = b"".join(
        map(xxh3_128_digest, words.filter(is_long).to_numpy(zero_copy_only=False))
    )
    keys[is_long] = np.frombuffer(digests, np.uint8).reshape(-1, 16)
    # A Feistel network is invertible, so mixing introduces no collisions.
    high, low = keys.view("<u8").T
    for round_no in range(1, 5):
        high, low = low ^ _splitmix64_in_place(high + round_no), high
    return np.array([high, low])


def _splitmix64_in_place(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= factor
    hashes ^= hashes >> 31
    return hashes
