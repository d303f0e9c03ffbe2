"""A weighted lexicon of abusive terms, specified manually or learned from labelled texts."""

import math
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.llm.bounded import share
from assayline.llm.term_trie import MAX_EDITS, MAX_TERM_LENGTH, Term, TermTrie
from assayline.llm.texts import WordBatch, byte_class, map_text_batches, split_words
from assayline.scratch import materialize, materialize_with_count, releasing_shuffles

_WORD_BYTES = byte_class(rb"[0-9a-z\x80-\xff]")
_QUOTATION_MARKS = "[“”„«»]"
_NON_ASCII_SYMBOLS = r"[^\x00-\x7f\pL\pM\pN]"

# Minimum term lengths for edit distances 1 and 2. Each edit multiplies the weight by the discount.
_EDIT_LENGTH_THRESHOLDS = (5, 9)
_EDIT_DISCOUNT = 0.8
_STEM_LENGTHS = range(4, 13)
_MIN_STEM_FORMS = 3
_MIN_RELIABILITY, _MISSPELLED_SHARE = 0.25, 0.1
# Training also evaluates edit distance 1 for shorter terms, down to this length.
_MIN_FUZZY_CANDIDATE_LENGTH = 3


def normalise(texts: pa.Array) -> tuple[pa.Array, WordBatch]:
    """Return the lower-cased texts with ASCII quotation marks, and their words (runs of letters and digits)."""
    normalised = pc.replace_substring_regex(pc.utf8_lower(texts), _QUOTATION_MARKS, '"')
    normalised = pc.replace_substring_regex(normalised, _NON_ASCII_SYMBOLS, " ")
    return normalised, split_words(normalised, _WORD_BYTES)


class Lexicon:
    """Terms with weights from 0 to 1. A term that ends in ``*`` is a stem, and words in ``allowlist`` never match.

    ``reliability`` maps ``(term, edit distance)`` to a weight multiplier, where 0 disables the match.
    The multiplier defaults to 1 if the term is long enough for that edit distance, and 0 otherwise.
    """

    def __init__(
        self,
        terms: Mapping[str, float],
        allowlist: Iterable[str] = (),
        reliability: Mapping[tuple[str, int], float] | None = None,
    ):
        self.terms = list(terms)
        self.harmless = pa.array(sorted(allowlist), pa.large_string())
        self.weights = np.zeros((len(terms), MAX_EDITS + 1))
        entries = []
        for weights, (name, weight) in zip(self.weights, terms.items()):
            term = Term(name.lower().removesuffix("*"), 0, name.endswith("*"))
            for edits, min_length in enumerate((0, *_EDIT_LENGTH_THRESHOLDS)):
                scale = (reliability or {}).get(
                    (name, edits), len(term.text) >= min_length
                )
                weights[edits] = weight * _EDIT_DISCOUNT**edits * scale
            entries.append(
                replace(term, edits=int(np.flatnonzero(weights).max(initial=0)))
            )
        self.trie = TermTrie(entries)

    def weigh(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight and term index of each word's best match. Unmatched words have weight 0."""
        rows, term_ids, edits = self.trie.matches(words)
        sort_order = np.lexsort((term_ids, -self.weights[term_ids, edits]))
        matched, first_indices = np.unique(rows[sort_order], return_index=True)
        best = sort_order[first_indices]
        weights = np.zeros(len(words))
        best_term_ids = np.zeros(len(words), np.int64)
        weights[matched], best_term_ids[matched] = (
            self.weights[term_ids[best], edits[best]],
            term_ids[best],
        )
        weights[matched] *= pc.invert(
            pc.is_in(words.take(matched), self.harmless)
        ).to_numpy(zero_copy_only=False)
        return weights, best_term_ids


def learn_lexicon(
    examples: DataFrame,
    known_terms: Mapping[str, float] | None = None,
    min_lift: float = 8.0,
    max_terms: int = 50_000,
    max_harmless: int = 2_000_000,
) -> Lexicon:
    """Build a lexicon from ``known_terms`` and the words and stems in ``text`` that predict the ``toxic`` label.

    A term must be at least ``min_lift`` times as frequent in toxic texts as in clean ones, occur in at least two toxic
    texts, and be statistically significant given the vocabulary size. Longer forms are kept alongside their stem
    because they tolerate more edits, and a word too long for the automata is matched as a stem. False positives found
    in clean texts are allowlisted. The labels also determine each term's edit tolerance: fuzzy matching is disabled
    if its remaining fuzzy matches are mostly clean as well.

    Results are never truncated: exceeding ``max_terms`` terms or ``max_harmless`` allowlisted words raises an error.
    """
    with releasing_shuffles(examples.sparkSession):
        vocabulary = materialize(_count_distinct_contexts(examples))
    vocab_size, toxic_total, clean_total = vocabulary.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not (toxic_total and clean_total):
        return Lexicon(known_terms or {})
    # Weight of a toxic occurrence relative to a clean one.
    toxic_weight = clean_total / toxic_total / min_lift
    terms = _select_discriminative_terms(
        vocabulary,
        toxic_total / (toxic_total + clean_total),
        toxic_weight,
        math.log(vocab_size),
        max_terms,
    )
    terms |= known_terms or {}

    initial_reliability = {
        (term, 1): 1.0
        for term in terms
        if len(term.removesuffix("*")) >= _MIN_FUZZY_CANDIDATE_LENGTH
    }
    matches = materialize(
        _find_fuzzy_matches(vocabulary, Lexicon(terms, reliability=initial_reliability))
    )
    is_false_positive = (F.col("clean") >= 2) & (
        F.col("toxic") * toxic_weight < F.col("clean")
    )
    rates = materialize(
        _estimate_reliabilities(matches.filter(~is_false_positive), toxic_weight)
    )
    allowlist = (
        matches.filter(is_false_positive)
        .join(rates.filter("rate = 0"), ["term", "edits"], "left_anti")
        .select("word")
    )
    return Lexicon(
        terms,
        _collect_bounded(allowlist.distinct(), max_harmless, "max_harmless")[
            "word"
        ].to_pylist(),
        initial_reliability
        | {(term, edits): rate for term, edits, rate in rates.collect()},
    )


def _estimate_reliabilities(matches: DataFrame, toxic_weight: float) -> DataFrame:
    """Estimate the toxic ``rate`` of fuzzy matches per ``term`` and ``edits``, setting low rates to 0.

    Words that match any term exactly are not counted as misspellings of another. The labelled texts may contain no
    misspellings, so a fraction of the term's exact toxic matches is added as a prior, unless the term is too short.
    """
    exact_matches = matches.filter("edits = 0")
    is_long = F.length(F.rtrim("term", F.lit("*"))) >= _EDIT_LENGTH_THRESHOLDS[0]
    expected = (
        exact_matches.filter(is_long)
        .groupBy("term")
        .agg((F.sum("toxic") * _MISSPELLED_SHARE).alias("expected"))
    )
    fuzzy_groups = matches.join(exact_matches, "word", "left_anti").groupBy(
        "term", "edits"
    )
    counts = fuzzy_groups.agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    ).join(expected, "term", "left")
    support = (F.col("toxic") + F.coalesce("expected", F.lit(0))) * toxic_weight + 1
    rate = support / (support + F.col("clean"))
    return counts.select(
        "term",
        "edits",
        F.when(rate >= _MIN_RELIABILITY, rate).otherwise(0).alias("rate"),
    )


def _collect_bounded(df: DataFrame, limit: int, limit_name: str) -> pa.Table:
    materialized, count = materialize_with_count(df)
    if count > limit:
        raise ValueError(
            f"the examples give {count} entries for the lexicon; raise {limit_name}, or learn from fewer"
        )
    return materialized.toArrow()


def _count_distinct_contexts(examples: DataFrame) -> DataFrame:
    """Count each word's ``toxic`` and ``clean`` occurrences, deduplicated by previous word and then by next word.

    Duplicates, near-duplicates and repeated lines share at least one neighbour, so they cannot inflate a word's count.
    """
    schema = "word string, is_toxic boolean, before long, after long, first_text long, last_text long"
    grouped = map_text_batches(examples, _extract_word_contexts, schema).groupBy(
        "word", "is_toxic", "before"
    )
    # Materialize so that the largest shuffle is released before the next one is written.
    by_predecessor = materialize(
        grouped.agg(F.min("after").alias("after"), *_toxic_checksum_range()).drop(
            "before"
        ),
        "zstd",
    )
    is_toxic = F.col("is_toxic")
    return (
        by_predecessor.groupBy("word", "is_toxic", "after")
        .agg(*_toxic_checksum_range())
        .groupBy("word")
        .agg(
            F.count_if(is_toxic).alias("toxic"),
            F.count_if(~is_toxic).alias("clean"),
            *_toxic_checksum_range(),
        )
    )


def _toxic_checksum_range() -> list[Column]:
    """Return min and max aggregates of the toxic text checksums, which differ if there are multiple distinct texts."""
    return [
        F.min("first_text").alias("first_text"),
        F.max("last_text").alias("last_text"),
    ]


def _extract_word_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def compute_checksums(values: pa.Array) -> np.ndarray:
        return np.fromiter(
            map(zlib.crc32, values.cast(pa.large_binary()).fill_null(b"").to_pylist()),
            np.int64,
        )

    for batch in batches:
        _, words = normalise(batch["text"])
        (unique_words, word_ids), doc_indices = words.encode(), words.owners()
        word_checksums = compute_checksums(unique_words)[word_ids]
        same_text = doc_indices[1:] == doc_indices[:-1]
        before = np.zeros_like(word_checksums)
        after = np.zeros_like(word_checksums)
        before[1:], after[:-1] = (
            word_checksums[:-1] * same_text,
            word_checksums[1:] * same_text,
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
        text_checksums = pa.array(
            compute_checksums(batch["text"])[doc_indices], mask=~is_toxic
        )
        columns = [
            unique_words.cast(pa.string()).take(word_ids),
            is_toxic,
            before,
            after,
            text_checksums,
            text_checksums,
        ]
        yield pa.record_batch(
            columns, ["word", "is_toxic", "before", "after", "first_text", "last_text"]
        )


def _select_discriminative_terms(
    vocabulary: DataFrame,
    base_rate: float,
    toxic_weight: float,
    min_llr: float,
    limit: int,
) -> dict[str, float]:
    word = F.col("word")
    toxic = F.col("toxic")
    clean = F.col("clean")

    def extract_stem(length: int) -> Column:
        return F.when(
            F.length(word) >= length, F.concat(F.substring(word, 1, length), F.lit("*"))
        )

    full_term = F.when(F.length(word) <= MAX_TERM_LENGTH, word).otherwise(
        extract_stem(MAX_TERM_LENGTH)
    )
    candidates = F.array(full_term, *map(extract_stem, _STEM_LENGTHS))
    is_shared_stem = F.col("term").endswith("*") & (F.length("term") <= MAX_TERM_LENGTH)
    log_likelihood_ratio = sum(
        observed * F.log(F.greatest(observed, F.lit(1)) / (toxic + clean) / rate)
        for observed, rate in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    sums = F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    selected_terms = (
        vocabulary.withColumn("term", F.explode(candidates))
        .dropna(subset="term")
        .groupBy("term")
        .agg(*sums, F.count_if(toxic > 0).alias("forms"), *_toxic_checksum_range())
        .filter(
            (F.col("first_text") < F.col("last_text"))
            & (toxic * toxic_weight >= clean + 1)
            & (log_likelihood_ratio >= min_llr)
        )
        .filter(~is_shared_stem | (F.col("forms") >= _MIN_STEM_FORMS))
        .select(
            "term",
            (toxic * toxic_weight / (toxic * toxic_weight + clean + 1)).alias("weight"),
        )
    )
    return dict(
        sorted(
            zip(
                *_collect_bounded(selected_terms, limit, "max_terms")
                .to_pydict()
                .values()
            )
        )
    )


def _find_fuzzy_matches(vocabulary: DataFrame, lexicon: Lexicon) -> DataFrame:
    get_lexicon = share(vocabulary.sparkSession, lexicon)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_lexicon = get_lexicon()
        for batch in batches:
            rows, term_ids, edits = local_lexicon.trie.matches(batch["word"])
            matches = batch.take(rows).append_column(
                "term", pa.array(local_lexicon.terms, pa.string()).take(term_ids)
            )
            yield matches.append_column("edits", pa.array(edits))

    word_counts = vocabulary.select("word", "toxic", "clean")
    return word_counts.mapInArrow(
        match_batches, "word string, toxic long, clean long, term string, edits long"
    )
