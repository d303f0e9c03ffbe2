"""Document scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates the uniform distribution and the maximum-likelihood estimates of each order. The
weights depend on the token's *bucket*: the longest context seen in training and the floored log2 of its count. They
are fitted by expectation-maximisation (EM) on leave-one-out counts. Each training document is held out in turn by
subtracting its counts from the totals, so every document contributes to both the weights and the final model.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.llm.ngram_counts import (
    DocumentBlock,
    CountedCorpus,
    NgramCounts,
    TrainingSize,
    count_ngrams,
)
from assayline.llm.texts import segment_offsets, segment_ids, run_starts, segment_sums
from assayline.scratch import materialize, releasing_shuffles

_BUCKETS_PER_ORDER = 64
# The weights depend only on the ratios between a token's estimates. Held-out tokens are binned by the fourth root of
# each estimate's ratio to the maximum, using 128 levels that are 3% apart at the top and cover ratios down to ~1e-9.
_QUANTISATION_LEVELS = 128
_MAX_ITERATIONS, _TOLERANCE = 1000, 1e-6


@dataclass(frozen=True)
class InterpolatedModel:
    corpus: CountedCorpus
    weights: np.ndarray
    """Per-bucket interpolation weights for the uniform distribution and each n-gram order."""

    def scores(self) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training) and two log10 probabilities per document.

        ``score`` comes from the interpolated model, and ``base_score`` from an add-one smoothed unigram baseline.
        """
        id_type = self.corpus.blocks.schema[
            "doc_ids"
        ].dataType.elementType.simpleString()
        schema = f"doc_id {id_type}, n_tokens long, n_known long, base_score double, score double"
        return self.corpus.map_blocks(
            partial(_score_block, size=self.corpus.training, weights=self.weights),
            schema,
        )


def fit_interpolated_model(
    documents: DataFrame, trains: Column, order: int = 3, bucket_tokens: int = 1_000_000
) -> InterpolatedModel:
    """Fit a model on the full ``text`` of the rows where ``trains`` is true. The model can then score all rows.

    Tokenisation lower-cases A-Z, splits on whitespace and appends an end token, which is the only token of a null or
    empty text. N-grams are not pruned, and only the weights are collected to the driver. Duplicate rows are counted
    and scored separately, and other columns are ignored. Without training rows, every token has probability 1, and
    empty input produces no scores. A very long text gets its own block and uses memory proportional to its length.
    """
    if not 1 <= order <= 6:
        raise ValueError("order must be between 1 and 6")
    corpus = count_ngrams(documents, trains, order, bucket_tokens)
    histograms = corpus.map_blocks(
        partial(_held_out_histogram, size=corpus.training),
        "bucket long, cell long, tokens long",
    )
    by_bucket = (
        histograms.groupBy("bucket", "cell")
        .agg(F.sum("tokens").alias("tokens"))
        .groupBy("bucket")
    )
    fitted = by_bucket.applyInArrow(
        lambda group: _fit_bucket_weights(group, order),
        "bucket long, weights array<double>",
    )
    weights = np.array(
        [
            _uniform_weights(bucket, order)
            for bucket in range((order + 1) * _BUCKETS_PER_ORDER)
        ]
    )
    with releasing_shuffles(documents.sparkSession):
        fitted = materialize(fitted)
    for bucket, bucket_weights in fitted.collect():
        weights[bucket] = bucket_weights
    return InterpolatedModel(corpus, weights)


def _estimate_probabilities(
    block: DocumentBlock,
    totals: list[np.ndarray],
    token_totals: np.ndarray,
    num_documents: int,
    vocab_size: int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its probability under the uniform distribution and each n-gram order."""
    context_counts = [
        token_totals,
        *(block.preceding(lower_order, num_documents) for lower_order in totals[:-1]),
    ]
    buckets = np.zeros(len(token_totals), np.int64)
    estimates = [np.full(len(token_totals), 1 / (vocab_size + 1))]
    for n, (count, context_count) in enumerate(zip(totals, context_counts), 1):
        estimates.append(
            np.minimum(count, context_count) / np.maximum(context_count, 1)
        )
        buckets = np.where(
            context_count > 0,
            n * _BUCKETS_PER_ORDER + np.frexp(context_count)[1] - 1,
            buckets,
        )
    return buckets, estimates


def _held_out_histogram(
    block: DocumentBlock, counts: list[NgramCounts], size: TrainingSize
) -> pa.Table:
    """Count training tokens by bucket and quantised estimates, holding each token's document out of the counts."""
    doc_indices = segment_ids(block.lengths)
    adjusted_totals = [
        ngrams.totals - _in_document_counts(ngrams.places, doc_indices)
        for ngrams in counts
    ]
    remaining_tokens = size.tokens - block.lengths[doc_indices]
    buckets, estimates = _estimate_probabilities(
        block, adjusted_totals, remaining_tokens, size.documents - 1, size.vocabulary
    )
    cell_ids = buckets
    max_estimate = reduce(np.maximum, estimates)
    for estimate in estimates:
        level = np.rint(
            np.sqrt(np.sqrt(estimate / max_estimate, dtype=np.float32))
            * (_QUANTISATION_LEVELS - 1)
        )
        cell_ids = cell_ids * _QUANTISATION_LEVELS + level.astype(np.int64)
    cell_ids, token_counts = np.unique(
        cell_ids[block.trains[doc_indices]], return_counts=True
    )
    return pa.table(
        [*np.divmod(cell_ids, _QUANTISATION_LEVELS ** len(estimates)), token_counts],
        ["bucket", "cell", "tokens"],
    )


def _in_document_counts(ngram_ids: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Count each token's n-gram within its document. Most n-grams occur once per block, so only repeats are sorted."""
    repeated = np.flatnonzero((np.bincount(ngram_ids) > 1)[ngram_ids])
    counts = np.ones(len(ngram_ids), np.int64)
    keys = np.sort(ngram_ids[repeated] << 32 | repeated)
    token_indices = keys & 0xFFFFFFFF
    run_lengths = np.diff(
        run_starts(keys - token_indices + doc_indices[token_indices]), append=len(keys)
    )
    counts[token_indices] = np.repeat(run_lengths, run_lengths)
    return counts


def _fit_bucket_weights(histogram: pa.Table, order: int) -> pa.Table:
    """Fit one bucket's weights with EM. A pseudocount of 1, split evenly, keeps every usable weight above zero."""
    histogram, bucket = histogram.sort_by("cell"), histogram["bucket"][0].as_py()
    levels = np.column_stack(
        np.unravel_index(
            histogram["cell"].to_numpy(), [_QUANTISATION_LEVELS] * (order + 1)
        )
    )
    estimates = (levels / (_QUANTISATION_LEVELS - 1)) ** 4
    token_counts = histogram["tokens"].to_numpy()
    weights = prior = _uniform_weights(bucket, order)
    for _ in range(_MAX_ITERATIONS):
        expected_counts = (
            weights * (token_counts / (estimates @ weights) @ estimates) + prior
        )
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return pa.table({"bucket": [bucket], "weights": [weights]})


def _uniform_weights(bucket: int, order: int) -> np.ndarray:
    is_usable = np.arange(order + 1) <= bucket // _BUCKETS_PER_ORDER
    return is_usable / is_usable.sum()


def _score_block(
    block: DocumentBlock,
    counts: list[NgramCounts],
    size: TrainingSize,
    weights: np.ndarray,
) -> pa.Table:
    totals = [ngrams.totals for ngrams in counts]
    offsets = segment_offsets(block.lengths)
    buckets, estimates = _estimate_probabilities(
        block,
        totals,
        np.full(offsets[-1], size.tokens),
        size.documents,
        size.vocabulary,
    )
    token_probs = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_tokens": block.lengths,
            "n_known": segment_sums(totals[0] > 0, offsets).astype(np.int64),
            "base_score": segment_sums(
                np.log10((totals[0] + 1) / (size.tokens + size.vocabulary + 1)), offsets
            ),
            "score": segment_sums(np.log10(token_probs), offsets),
        }
    )
