"""Toxicity scoring based on lexicon matches, including misspellings, and their context.

Every word that matches the lexicon is a hit. Its weight is scaled by its context window: up if it addresses someone,
down if it is quoted, reported or negated. Logistic regression converts a text's hits into a probability.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.llm.bounded import (
    bounded_sample,
    broadcast_if_small,
    share,
    repartition_by_row_count,
)
from assayline.llm.lexicon import Lexicon, learn_lexicon, normalise
from assayline.llm.texts import WordBatch, struct_array, text_bytes, text_udf
from assayline.scratch import materialize_with_count, releasing_scratch

# English cue words for direct address, reported or mentioned speech, and negation.
SECOND_PERSON_CUES = ("you", "your", "yours", "yourself", "yourselves", "u", "ur")
REPORTING_CUES = (
    "said",
    "says",
    "wrote",
    "writes",
    "called",
    "quoted",
    "quotes",
    "word",
    "words",
    "term",
    "slur",
    "insult",
)
NEGATION_CUES = ("not", "never", "nobody", "isn", "aren", "wasn", "weren")

# Words with at least this weight almost never appear in non-toxic text.
_UNAMBIGUOUS_WEIGHT = 0.95
_EXAMPLES_PER_TASK = 1000
_FEATURES = ("strongest", "evidence", "density", "unambiguous")
_ASSESSMENT_SCHEMA = (
    f"score double, {', '.join(f'{name} double' for name in _FEATURES)}, "
    "hits array<struct<word_no: long, word: string, term: string, quoted: boolean, score: double>>"
)


@dataclass(frozen=True)
class ContextWindow:
    """Multipliers applied to a hit's weight for each type of cue within ``words`` words of it."""

    words: int = 5
    quoted: float = 0.3
    """Applies to hits between quotation marks on the same line, or on a line that starts with ``>``."""
    reported: float = 0.5
    negated: float = 0.5
    addressed: float = 1.5
    """Applies only when no other multiplier does."""
    reporting: tuple[str, ...] = REPORTING_CUES
    negating: tuple[str, ...] = NEGATION_CUES
    addressing: tuple[str, ...] = SECOND_PERSON_CUES


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, context rules and logistic regression coefficients. The defaults suit a hand-curated lexicon."""

    lexicon: Lexicon
    context: ContextWindow = ContextWindow()
    coefficients: tuple[float, ...] = (-4.0, 2.0, 1.5, 1.5, 0.0)

    def assess(self, texts: pa.Array) -> pa.StructArray:
        normalised, words = normalise(texts)
        vocab, word_ids = words.encode()
        vocab = vocab.cast(pa.large_string())
        weights, term_ids = self.lexicon.weigh(vocab)
        hit_idx = np.flatnonzero((weights > 0)[word_ids])
        text_idx = np.searchsorted(words.bounds, hit_idx, side="right") - 1
        hit_word_ids = word_ids[hit_idx]
        text_starts = words.bounds[text_idx]
        text_ends = words.bounds[text_idx + 1]

        def has_cue(cues: tuple[str, ...], lookahead: int) -> np.ndarray:
            is_cue = pc.is_in(vocab, pa.array(cues, pa.large_string())).to_numpy(
                zero_copy_only=False
            )
            window_idx = hit_idx[:, None] + np.arange(
                -self.context.words, lookahead + 1
            )
            return is_cue[
                word_ids[
                    np.clip(window_idx, text_starts[:, None], text_ends[:, None] - 1)
                ]
            ].any(axis=1)

        context = self.context
        is_quoted = _is_quoted(normalised, words, hit_idx)
        multiplier = context.quoted**is_quoted * context.reported ** has_cue(
            context.reporting, context.words
        )
        multiplier *= context.negated ** has_cue(context.negating, 0)
        multiplier[(multiplier == 1) & has_cue(context.addressing, context.words)] = (
            context.addressed
        )
        scores = weights[hit_word_ids] * multiplier

        hit_keys = np.column_stack(
            [text_idx, hit_word_ids, word_ids[np.maximum(hit_idx - 1, text_starts)]]
        )
        features = _compute_features(
            scores, weights[hit_word_ids] >= _UNAMBIGUOUS_WEIGHT, hit_keys, words
        )
        hit_records = struct_array(
            word_no=hit_idx - text_starts,
            word=vocab.take(hit_word_ids).cast(pa.string()),
            term=pa.array(self.lexicon.terms, pa.string()).take(term_ids[hit_word_ids]),
            quoted=is_quoted,
            score=scores,
        )
        return struct_array(
            score=_sigmoid(
                self.coefficients[0] + np.dot(self.coefficients[1:], features)
            ),
            **dict(zip(_FEATURES, features)),
            hits=pa.ListArray.from_arrays(
                np.searchsorted(hit_idx, words.bounds), hit_records
            ),
        )


@releasing_scratch()
def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    known_terms: Mapping[str, float] | None = None,
    context: ContextWindow = ContextWindow(),
    max_examples: int = 30_000,
) -> ToxicityModel:
    """Fit the lexicon and coefficients on at most ``max_examples`` documents labelled 0 or 1 in ``labels.toxic``.

    Examples are sampled by the hash of ``doc_id``. Null labels and ids are ignored, and a document with conflicting
    labels counts as toxic. Unless both classes are present, the lexicon contains only ``known_terms``.
    """
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sample_with_count = materialize_with_count(
        bounded_sample(doc_labels, "doc_id", max_examples)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast_if_small(*sample_with_count), "doc_id")
        .drop("doc_id")
    )
    examples, count = materialize_with_count(examples)
    model = ToxicityModel(
        learn_lexicon(
            repartition_by_row_count(examples, count, _EXAMPLES_PER_TASK), known_terms
        ),
        context,
    )

    scored = examples.select(
        "toxic",
        F.xxhash64("text").alias("text"),
        _build_assessment_column(documents, model).alias("own"),
    )
    train_set = scored.select(
        "toxic", "text", *(f"own.{name}" for name in _FEATURES)
    ).distinct()
    train_set = train_set.orderBy("text", "toxic").limit(max_examples).toArrow()
    features = np.column_stack(
        [np.ones(len(train_set)), *(train_set[name].to_numpy() for name in _FEATURES)]
    )
    return replace(
        model,
        coefficients=_fit_logistic_regression(
            features, train_set["toxic"].to_numpy(), np.array(model.coefficients)
        ),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a toxicity ``score`` from 0 to 1, and the contributing ``hits`` for each input row.

    The full ``text`` is scored in a single pass without a shuffle; other columns are ignored. Null and empty texts
    score the same as any text without hits, and identical texts get identical scores. Memory use grows linearly with
    text length, and empty input yields no rows.
    """
    scored = documents.select(
        "doc_id", _build_assessment_column(documents, model).alias("own")
    )
    return scored.select("doc_id", "own.score", "own.hits")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return documents.filter(
        _build_assessment_column(documents, model)["score"] < threshold
    )


def _build_assessment_column(documents: DataFrame, model: ToxicityModel) -> Column:
    get_model = share(documents.sparkSession, model)
    return text_udf(_ASSESSMENT_SCHEMA, lambda: get_model().assess)("text")


def _is_quoted(texts: pa.Array, words: WordBatch, hit_idx: np.ndarray) -> np.ndarray:
    data, offsets = text_bytes(texts)
    line_starts = np.union1d(np.flatnonzero(data == ord("\n")) + 1, offsets)
    quote_offsets = np.flatnonzero(data == ord('"'))
    line_idx = np.searchsorted(line_starts, words.starts[hit_idx], side="right") - 1
    count_at_start, count_at_hit, count_at_end = (
        np.searchsorted(quote_offsets, pos)
        for pos in (
            line_starts[line_idx],
            words.starts[hit_idx],
            line_starts[line_idx + 1],
        )
    )
    return ((count_at_hit - count_at_start) % 2 == 1) & (
        count_at_end > count_at_hit
    ) | (data[line_starts[line_idx]] == ord(">"))


def _compute_features(
    scores: np.ndarray,
    is_unambiguous: np.ndarray,
    hit_keys: np.ndarray,
    words: WordBatch,
) -> np.ndarray:
    """Compute per-text features, deduplicating hits by (text, word, preceding word) so repeated lines count once.

    The highest unambiguous hit score is a separate feature: one such hit can be decisive, whereas words with benign
    uses need supporting evidence.
    """
    unique_keys, key_idx = np.unique(hit_keys, axis=0, return_inverse=True)
    n_words = np.diff(words.bounds)
    key_scores, (max_score, max_unambiguous_score) = np.zeros(
        len(unique_keys)
    ), np.zeros((2, len(n_words)))
    np.maximum.at(key_scores, key_idx.ravel(), scores)
    np.maximum.at(max_score, unique_keys[:, 0], key_scores)
    np.maximum.at(max_unambiguous_score, hit_keys[:, 0], scores * is_unambiguous)
    total = np.bincount(unique_keys[:, 0], key_scores, len(n_words))
    return np.array(
        [
            max_score,
            np.log1p(total),
            np.log1p(100 * total / (n_words + 50)),
            max_unambiguous_score,
        ]
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression using damped Newton steps, with L2 regularisation towards ``prior``.

    Feature coefficients are constrained to be non-negative so that a hit can never lower a score.
    """
    coefficients = prior
    for _ in range(200):
        probabilities = _sigmoid(features @ coefficients)
        gradient = features.T @ (labels - probabilities) + prior - coefficients
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        is_free = (np.arange(len(prior)) == 0) | (coefficients > 0) | (gradient > 0)
        step = np.zeros(len(prior))
        step[is_free] = np.linalg.solve(hessian[is_free][:, is_free], gradient[is_free])
        coefficients = coefficients + step / max(1, np.abs(step).max())
        coefficients[1:] = np.maximum(coefficients[1:], 0)
        if np.abs(step).max() < 1e-9:
            break
    return tuple(coefficients.tolist())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
