"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; escape method C).

Each language has a tree of byte contexts with the counts of the bytes that followed them. A byte is encoded in the
longest context in which it was observed, with an escape cost for each longer one, and bytes that a longer context
would have encoded are excluded. Counts are fixed after training, so a byte's code length depends only on the few
preceding bytes, and each distinct n-gram in a batch is scored once. The predicted language is the one whose model
encodes the text in the fewest bits.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.llm.bounded import MAX_MODEL_BYTES, broadcast_if_small, share
from assayline.llm.texts import (
    map_text_batches,
    run_starts,
    segment_sums,
    struct_array,
    text_bytes,
    text_udf,
)
from assayline.operators.ordering import number_rows
from assayline.scratch import materialize_with_count, releasing_scratch

UNDETERMINED = "und"

# Start-of-text padding. This byte never occurs in valid UTF-8.
_START_BYTE = 0xFF
_COUNTS_PER_FLUSH = 500_000
_BYTES_PER_NGRAM = 24
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, code_bits double, bits_per_byte double"
)


@dataclass(frozen=True)
class _ContextLevel:
    """Contexts of one length and their n-grams, both packed into integers with the last byte least significant."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    """Total number of bytes observed after each context."""
    escapes: np.ndarray
    """Escape count of each context: the number of distinct bytes observed after it."""
    excluded: np.ndarray
    """Total count of those bytes in the next shorter context, which is excluded after an escape."""


class ContextTree:
    """Static PPM statistics for one language. The suffix of every n-gram must also be present as an n-gram."""

    def __init__(self, depths: np.ndarray, ngrams: np.ndarray, counts: np.ndarray):
        self.levels: list[_ContextLevel] = []
        for depth in np.unique(depths).tolist():
            rows = np.flatnonzero(depths == depth)
            rows = rows[np.argsort(ngrams[rows])]
            contexts, context_ids, escapes = np.unique(
                ngrams[rows] >> 8, return_inverse=True, return_counts=True
            )
            parent_counts = np.zeros(len(rows))
            if depth:
                parent = self.levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, ngrams[rows] & _ngram_mask(depth - 1))
                ]
            totals = np.bincount(context_ids, counts[rows])
            excluded = np.bincount(context_ids, parent_counts)
            self.levels.append(
                _ContextLevel(
                    ngrams[rows], counts[rows], contexts, totals, escapes, excluded
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        probs = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.ones(len(ngrams), bool)
        for depth, level in reversed(list(enumerate(self.levels))):
            rows = np.flatnonzero(pending)
            context_ids, has_context = _search_sorted(
                level.contexts, (ngrams[rows] & _ngram_mask(depth)) >> 8
            )
            rows = rows[has_context]
            context_ids = context_ids[has_context]
            ngram_ids, has_ngram = _search_sorted(
                level.grams, ngrams[rows] & _ngram_mask(depth)
            )
            denominator = (
                level.totals[context_ids] - excluded[rows] + level.escapes[context_ids]
            )
            probs[rows] *= (
                np.where(has_ngram, level.counts[ngram_ids], level.escapes[context_ids])
                / denominator
            )
            excluded[rows], pending[rows] = level.excluded[context_ids], ~has_ngram
        probs[pending] /= 256 - len(self.levels[0].grams)
        return -np.log2(probs)


@dataclass(frozen=True)
class LanguageModels:
    """One context tree per language, with contexts of up to ``order`` bytes."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the exact code length in bits of each text (rows) under each language model (columns)."""
        ngrams, offsets = _pack_byte_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        ngram_ids = encoded.indices.to_numpy()
        sort_order = np.argsort(unique_ngrams)
        ngram_bits = np.empty(len(unique_ngrams))
        bits = np.empty((len(texts), len(self.trees)))
        for column, tree in enumerate(self.trees.values()):
            ngram_bits[sort_order] = tree.code_lengths(unique_ngrams[sort_order])
            bits[:, column] = segment_sums(ngram_bits[ngram_ids], offsets)
        return bits

    def judge(self, texts: pa.Array) -> pa.StructArray:
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        has_prediction = has_letter & bool(self.trees)
        bits = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        min_bits = bits.min(axis=1)
        byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
        return struct_array(
            lang_pred=pa.array([UNDETERMINED, *self.trees]).take(
                np.where(has_prediction, bits.argmin(axis=1) + 1, 0)
            ),
            score=has_prediction / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            code_bits=pa.array(min_bits, mask=~has_prediction),
            bits_per_byte=pa.array(
                min_bits / np.maximum(byte_lengths, 1), mask=~has_prediction
            ),
        )


@releasing_scratch()
def train_language_models(
    examples: DataFrame, order: int = 4, max_examples: int = 5000
) -> LanguageModels:
    """Train one model per ``lang`` by counting all byte n-grams in at most ``max_examples`` full texts.

    The sample consists of the distinct ``text`` values with the lowest hashes, so duplicates count once and each
    language is sampled independently. N-grams are not pruned: models too large to broadcast raise an error. Empty
    texts and rows with a null in either column contribute no counts, and empty input produces no models.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be between 0 and 6")
    sample = _sample_per_language(
        examples.select("lang", "text").dropna(), max_examples
    )
    partial_counts = map_text_batches(
        sample,
        partial(_count_ngrams, order=order),
        "lang string, gram long, count long",
    )
    suffixes = [
        F.struct(
            F.lit(depth).alias("depth"),
            F.col("gram").bitwiseAND(_ngram_mask(depth)).alias("gram"),
        )
        for depth in range(order + 1)
    ]
    total = F.sum("count").alias("count")
    suffix_counts = (
        partial_counts.groupBy("lang", "gram")
        .agg(total)
        .select("lang", "count", F.inline(F.array(*suffixes)))
    )
    counts, num_ngrams = materialize_with_count(
        suffix_counts.groupBy("lang", "depth", "gram").agg(total)
    )
    if num_ngrams * _BYTES_PER_NGRAM > MAX_MODEL_BYTES:
        raise ValueError(
            f"models of {num_ngrams} n-grams are too large to broadcast; lower max_examples or the order"
        )
    counts_table, trees = counts.toArrow(), {}
    for lang in sorted(counts_table["lang"].unique().to_pylist()):
        lang_counts = counts_table.filter(pc.field("lang") == lang)
        trees[lang] = ContextTree(
            *(lang_counts[name].to_numpy() for name in ("depth", "gram", "count"))
        )
    return LanguageModels(order, trees)


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``code_bits`` and ``bits_per_byte`` for each input row.

    The full ``text`` is classified in one pass without a shuffle; other columns are ignored. The score is the
    language's posterior probability under a uniform prior, and ties are broken by language name. Null texts, texts
    without letters, and all texts if there are no models, get ``und`` with score 0 and null bits. Memory use is
    proportional to text length, duplicate rows get identical predictions, and empty input returns no rows.
    """
    return documents.select(
        "doc_id", _predict_language(documents, models).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_by_language(
    documents: DataFrame,
    models: LanguageModels,
    languages: Sequence[str] | None = None,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep rows confidently classified as one of ``languages`` (default: any trained language), with all columns.

    Texts that exceed ``max_bits_per_byte`` under their best model are treated as an unknown language and dropped too.
    """
    allowed_langs = [
        lang
        for lang in (models.trees if languages is None else languages)
        if lang != UNDETERMINED
    ]

    def is_accepted(prediction: Column) -> Column:
        is_confident = (prediction["score"] >= min_score) & (
            prediction["bits_per_byte"] <= max_bits_per_byte
        )
        return prediction["lang_pred"].isin(allowed_langs) & is_confident

    return documents.filter(
        F.exists(F.array(_predict_language(documents, models)), is_accepted)
    )


def _predict_language(documents: DataFrame, models: LanguageModels) -> Column:
    get_models = share(documents.sparkSession, models)
    return text_udf(_PREDICTION_SCHEMA, lambda: get_models().judge)("text")


def _sample_per_language(labelled: DataFrame, size: int) -> DataFrame:
    """Sample the ``size`` distinct texts with the lowest hashes in each language.

    Only hashes are shuffled to find each language's cutoff; after that, only the sampled texts are shuffled.
    """
    text_hash = F.xxhash64("text")
    ranked = number_rows(
        labelled.select("lang", text_hash.alias("lot")).distinct(),
        ["lang"],
        ["lot"],
        "place",
    )
    cutoffs = (
        ranked.filter(F.col("place") < size)
        .groupBy("lang")
        .agg(F.max("lot").alias("last_lot"))
    )
    sample = labelled.join(
        broadcast_if_small(*materialize_with_count(cutoffs)), "lang"
    ).filter(text_hash <= F.col("last_lot"))
    return sample.select("lang", "text").distinct()


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per language, merging each batch into parallel arrays sorted by n-gram."""

    def flush() -> Iterator[pa.RecordBatch]:
        while counts_by_lang:
            lang, (ngrams, counts) = counts_by_lang.popitem()
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "count": counts}
            )

    counts_by_lang: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            batch_counts = np.unique(
                _pack_byte_ngrams(texts, order)[0], return_counts=True
            )
            combined = np.hstack(
                [counts_by_lang.get(lang, np.empty((2, 0), np.int64)), batch_counts]
            )
            ngrams, counts = combined[:, np.argsort(combined[0], kind="stable")]
            counts_by_lang[lang] = np.array(
                [
                    ngrams[run_starts(ngrams)],
                    np.add.reduceat(counts, run_starts(ngrams)),
                ]
            )
        if (
            sum(lang_counts.shape[1] for lang_counts in counts_by_lang.values())
            > _COUNTS_PER_FLUSH
        ):
            yield from flush()
    yield from flush()


def _pack_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte and its ``order`` preceding bytes into an integer; return these n-grams and the text offsets."""
    data, offsets = text_bytes(texts)
    padded = np.concatenate([np.zeros(7, np.uint8), data, np.zeros(1, np.uint8)])
    ngrams = np.ndarray(len(data), ">i8", padded, strides=1) & _ngram_mask(order)
    start_bytes = int.from_bytes(bytes([_START_BYTE]) * (order + 1))
    for position in range(order):
        ngrams[
            offsets[:-1][np.diff(offsets) > position] + position
        ] |= start_bytes & ~_ngram_mask(position)
    return ngrams, offsets


def _ngram_mask(depth: int) -> int:
    """Return a bitmask selecting the last byte and the ``depth`` bytes before it."""
    return (1 << 8 * (depth + 1)) - 1


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return indices, sorted_values[indices] == keys
