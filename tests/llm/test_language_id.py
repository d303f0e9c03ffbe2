import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from assayline.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_models,
)
from assayline.llm.queries import document_languages
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    create_df,
    random_text,
    with_clashing_columns,
)

RNG = random.Random(1)
EXAMPLES = [
    (lang, random_text(RNG, 40, lang)) for lang in SYLLABLES for _ in range(20)
] + [("north", "k"), ("south", "")]


def create_examples_df(spark, rows=EXAMPLES):
    return with_clashing_columns(create_df(spark, rows, "lang string, text string"))


@pytest.fixture(scope="module")
def models(spark):
    return train_language_models(
        create_examples_df(spark, [*EXAMPLES, (None, "zzz"), ("west", None)])
    )


def reference_ppm_score(training_texts: list[str], text: str, order: int) -> float:
    """Return the code length of the text in bits, using textbook PPM (escape method C with exclusion)."""
    counts_by_context = defaultdict(Counter)
    for example in training_texts:
        data = b"\xff" * order + example.encode()
        for pos in range(order, len(data)):
            for depth in range(order + 1):
                counts_by_context[data[pos - depth : pos]][data[pos]] += 1
    bits, data = 0.0, b"\xff" * order + text.encode()
    for pos in range(order, len(data)):
        excluded = set()
        for byte_counts in filter(
            None,
            (
                counts_by_context[data[pos - depth : pos]]
                for depth in range(order, -1, -1)
            ),
        ):
            denominator = sum(
                count for byte, count in byte_counts.items() if byte not in excluded
            ) + len(byte_counts)
            bits -= math.log2(
                (byte_counts[data[pos]] or len(byte_counts)) / denominator
            )
            if data[pos] in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference(models):
    texts = [
        "",
        "k",
        "zzz 😀\x00",
        random_text(RNG, 30, "north"),
        random_text(RNG, 30, "south") + " kaQ",
    ]
    expected = [
        reference_ppm_score(
            [example for example_lang, example in EXAMPLES if example_lang == lang],
            text,
            models.order,
        )
        for text in texts
        for lang in SYLLABLES
    ]
    assert models.code_lengths(pa.array(texts)).ravel().tolist() == pytest.approx(
        expected
    )


def test_probabilities_sum_to_one_per_context(models):
    for context in (b"a ka", b"zzzz", b"\xff\xff\xff\xff"):
        ngrams = pa.array(
            [int.from_bytes(context) << 8 | byte for byte in range(256)]
        ).to_numpy()
        assert (
            0.5 ** models.trees["north"].code_lengths(ngrams)
        ).sum() == pytest.approx(1)


def test_trains_on_full_sample_per_language_despite_duplicates_and_rare_labels(spark):
    rare_label_rows = [(f"stray {i}", random_text(RNG, 5)) for i in range(170)]
    trained_models = train_language_models(
        create_examples_df(spark, EXAMPLES + EXAMPLES[:10] * 30 + rare_label_rows),
        max_examples=7,
    )
    text = random_text(RNG, 60, "north") + random_text(RNG, 60, "south")
    for lang, bits in zip(SYLLABLES, trained_models.code_lengths(pa.array([text]))[0]):
        sample_df = (
            create_examples_df(spark)
            .filter(F.col("lang") == lang)
            .orderBy(F.xxhash64("text"))
            .limit(7)
        )
        assert bits == pytest.approx(
            reference_ppm_score(
                [row.text for row in sample_df.collect()], text, trained_models.order
            )
        )


def test_oversized_models_raise_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr("assayline.llm.language_id.MAX_MODEL_BYTES", 10_000)
    with pytest.raises(ValueError, match="lower max_examples"):
        train_language_models(create_examples_df(spark))


def test_handles_edge_case_rows(spark, models):
    long_text = (
        random_text(RNG, 300, "north") + " " + random_text(RNG, 900, "south") * 1000
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 €"),
        (4, long_text),
        *[(5, "kakori manen")] * 2,
        (None, "ción"),
    ]
    actual = collect_sorted_rows(
        identify_languages(with_clashing_columns(documents(spark, rows)), models)
    )
    assert [row[:2] for row in actual] == [
        (None, "south"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "south"),
        (5, "north"),
        (5, "north"),
    ]
    assert all(
        row[2:] == (0, None, None) if row[1] == "und" else 0.99 < row[2] <= 1
        for row in actual
    )


def test_tie_predicts_first_language_and_fails_confidence_filter(spark):
    identical_models = train_language_models(
        create_examples_df(spark, [("b", "same words"), ("a", "same words")])
    )
    docs_df = documents(spark, [(1, "same")])
    assert collect_sorted_rows(
        identify_languages(docs_df, identical_models), "lang_pred", "score"
    ) == [("a", 0.5)]
    assert filter_by_language(docs_df, identical_models).isEmpty()


def test_empty_tables(spark, models):
    empty_models = train_language_models(create_examples_df(spark, []))
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "ka")]), empty_models), "lang_pred"
    ) == [("und",)]
    assert identify_languages(documents(spark, []), models).isEmpty()


def test_filter_keeps_requested_languages_and_preserves_columns(spark, models):
    texts = [
        random_text(RNG, 20, "north"),
        random_text(RNG, 20, "south"),
        "это другой язык",
        "1234",
        None,
    ]
    docs_df = with_clashing_columns(documents(spark, enumerate(texts)))
    assert (
        collect_sorted_rows(filter_by_language(docs_df, models))
        == collect_sorted_rows(docs_df)[:2]
    )
    assert collect_sorted_rows(
        filter_by_language(docs_df, models, ["south"]), "doc_id"
    ) == [(1,)]


def test_held_out_accuracy(spark, stored):
    predictions_df = document_languages(spark, stored).join(
        spark.read.parquet(f"{stored}/documents.parquet"), "doc_id"
    )
    is_correct = [
        row.lang == row.lang_pred
        for row in predictions_df.filter("held_out")
        .select("lang", "lang_pred")
        .collect()
    ]
    assert len(is_correct) > 200 and sum(is_correct) / len(is_correct) >= 0.98
