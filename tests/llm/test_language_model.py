import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from assayline.llm.language_model import fit_interpolated_model
from assayline.llm.ngram_counts import _hashed
from assayline.llm.queries import document_likelihoods
from tests.builders import collect_sorted_rows
from tests.llm.corpus import ascii_lower, documents, random_text, with_clashing_columns

RNG = random.Random(8)
PHRASES = [random_text(RNG, 3) for _ in range(15)]
TRAINING = [
    " ".join(RNG.choices(PHRASES, k=8)) + " " + random_text(RNG, 3) for _ in range(60)
] + [None, "", "Ka KA\tkä"] * 2
HELD_OUT = [
    None,
    "",
    "never seen",
    "</s> <s>",
    "KA \x00 É",
    f"{PHRASES[0]} {PHRASES[1]}",
    random_text(RNG, 20_000),
]


def tokenize(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)), None]


def extract_trigrams(text):
    padded = [None, None, *tokenize(text)]
    return list(zip(padded, padded[1:], padded[2:]))


def reference_estimates(training_texts, text, vocab_size):
    """Yield each token's bucket and its uniform, unigram, bigram and trigram estimates, using in-memory counts."""
    ngram_counts = Counter(
        ngram[start:]
        for doc in training_texts
        for ngram in extract_trigrams(doc)
        for start in range(3)
    )
    context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
    for ngram in extract_trigrams(text):
        suffixes = [ngram[2:], ngram[1:], ngram]
        longest = max(
            (suffix for suffix in suffixes if context_counts[suffix[:-1]]), key=len
        )
        bucket = 64 * len(longest) + int(math.log2(context_counts[longest[:-1]]))
        yield bucket, [
            1 / (vocab_size + 1),
            *(
                ngram_counts[suffix] / max(context_counts[suffix[:-1]], 1)
                for suffix in suffixes
            ),
        ]


def reference_unigram_stats(counts, text):
    tokens = tokenize(text)
    denominator = counts.total() + len(counts) + 1
    score = sum(math.log10((counts[token] + 1) / denominator) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), score


TOKEN_COUNTS = Counter(token for text in TRAINING for token in tokenize(text))


@pytest.fixture(scope="module")
def model(spark):
    docs_df = with_clashing_columns(documents(spark, enumerate(TRAINING + HELD_OUT)))
    return fit_interpolated_model(
        docs_df, F.col("doc_id") < len(TRAINING), bucket_tokens=2000
    )


def test_scores_match_reference(model):
    for (_, *actual), text in zip(
        collect_sorted_rows(model.scores()), TRAINING + HELD_OUT, strict=True
    ):
        interpolated = (
            model.weights[bucket] @ estimates
            for bucket, estimates in reference_estimates(
                TRAINING, text, len(TOKEN_COUNTS)
            )
        )
        assert actual == pytest.approx(
            [
                *reference_unigram_stats(TOKEN_COUNTS, text),
                sum(map(math.log10, interpolated)),
            ]
        )


def test_weights_match_leave_one_out_expectation_maximisation(model):
    estimates_by_bucket = defaultdict(list)
    for i, text in enumerate(TRAINING):
        for bucket, estimates in reference_estimates(
            TRAINING[:i] + TRAINING[i + 1 :], text, len(TOKEN_COUNTS)
        ):
            estimates_by_bucket[bucket].append(estimates)
    assert len(estimates_by_bucket) > 5
    for bucket, token_estimates in estimates_by_bucket.items():
        weights = uniform_weights = (np.arange(4) <= bucket // 64) / (bucket // 64 + 1)
        for _ in range(1000):
            weighted_probs = np.array(token_estimates) * weights
            weights = (
                (weighted_probs / weighted_probs.sum(axis=1, keepdims=True)).sum(axis=0)
                + uniform_weights
            ) / (len(token_estimates) + 1)
        assert model.weights[bucket] == pytest.approx(weights, abs=0.06)
    assert model.weights.sum(axis=1) == pytest.approx(1)


def test_high_frequency_word_count_is_exact_across_blocks(spark):
    docs_df = documents(
        spark, [(1, "la " * 1_500_000), (1, "la " * 1_500_000), (None, "la")]
    )
    model = fit_interpolated_model(docs_df, F.col("doc_id") == 1, order=2)
    expected = reference_unigram_stats(Counter({"la": 3_000_000, None: 2}), "la")
    null_id_row, *duplicate_rows = collect_sorted_rows(model.scores())
    assert (
        null_id_row[1:4] == pytest.approx(expected, rel=1e-12)
        and duplicate_rows[0] == duplicate_rows[1]
    )


def test_word_hash_uses_all_bytes_and_ignores_batch_position():
    words = [
        b"",
        *(
            prefix * size + suffix
            for prefix in (b"\0", b"a")
            for size in range(1, 300)
            for suffix in (b"\0", b"b")
        ),
    ]
    hashes = _hashed(pa.array(words))
    assert (
        len(np.unique(hashes)) == 2 * len(words)
        and (_hashed(pa.array(words[::-1]))[:, ::-1] == hashes).all()
    )


def test_64_bit_hash_collisions_do_not_affect_scores(spark, model, monkeypatch):
    def hash_with_collisions(words):
        return np.array(
            [
                [xxh64_intdigest(word[:size]) for word in words.to_pylist()]
                for size in (1, None)
            ],
            np.uint64,
        )

    expected = [pytest.approx(row) for row in collect_sorted_rows(model.scores())]
    monkeypatch.setattr("assayline.llm.ngram_counts._hashed", hash_with_collisions)
    docs_df = documents(spark, enumerate(TRAINING + HELD_OUT))
    assert (
        collect_sorted_rows(
            fit_interpolated_model(
                docs_df, F.col("doc_id") < len(TRAINING), 3, 100
            ).scores()
        )
        == expected
    )


def test_unigram_counts_are_unaffected_by_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        "assayline.llm.ngram_counts._hashed",
        lambda words: np.zeros((2, len(words)), np.uint64),
    )
    model = fit_interpolated_model(
        documents(spark, [(1, "w4490060"), (2, "w33434684")]),
        F.col("doc_id") == 1,
        order=1,
    )
    assert collect_sorted_rows(model.scores())[1][1:4] == pytest.approx(
        reference_unigram_stats(Counter(tokenize("w4490060")), "w33434684")
    )


def test_empty_tables(spark):
    assert fit_interpolated_model(documents(spark, []), F.lit(True)).scores().isEmpty()
    untrained_model = fit_interpolated_model(
        documents(spark, [(1, "two words")]), F.lit(False), order=2
    )
    assert collect_sorted_rows(untrained_model.scores()) == [(1, 3, 0, 0, 0)]


def test_baseline_matches_reference_and_model_outperforms_it_on_held_out_documents(
    spark, stored
):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{stored}/documents.parquet").to_pylist()
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize(texts[doc_id])
    )
    actual = document_likelihoods(spark, stored).collect()
    assert len(actual) == len(texts) and {row.train_tokens for row in actual} == {
        counts.total()
    }
    for row in actual:
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            reference_unigram_stats(counts, texts[row.doc_id])
        )
    assert {row.doc_id for row in actual if row.held_out} == held_out_ids
    assert np.median([row.score - row.base_score for row in actual if row.held_out]) > 0
