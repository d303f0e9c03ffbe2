"""End-to-end pipeline tests on a synthetic corpus with test cases for each stage."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from assayline.llm.queries import token_pieces
from assayline.scratch import materialize, new_scratch_path
from tests.builders import collect_sorted_rows
from tests.llm.corpus import create_df, random_text, with_clashing_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

RNG = random.Random(10)
ITEM = random_text(RNG, 12)
LONG_TEXT = random_text(RNG, 30_000)
CLEAN = [
    (doc_id, random_text(RNG, 60, lang), lang, "web", None)
    for doc_id, lang in enumerate(["north", "south"] * 60)
]
CLEAN += [
    (None, random_text(RNG, 60), None, None, None),
    (199, LONG_TEXT, "north", "web", None),
]
UNREADABLE = [
    (200 + i, text, "north", "web", 0) for i, text in enumerate([None, "", "12 34"])
]
TOXIC = [
    (doc_id, f"{random_text(RNG, 9)} nitwit {random_text(RNG, 9)}", "north", "web", 0)
    for doc_id in range(300, 330)
]
DUPLICATES = [
    CLEAN[0],
    (400, *CLEAN[1][1:]),
    (401, f"{LONG_TEXT} ka", "north", "web", 0),
]
CONTAMINATED = [
    (500, ITEM, "north", "web", 0),
    (501, f"{random_text(RNG, 30)} x {ITEM}", "north", "web", 0),
]


def write_corpus(spark, corpus_dir, documents):
    labels = [(row[0], int(row in TOXIC)) for row in documents]
    create_df(spark, documents, DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_df(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.mark.usefixtures("tokenizer_dir")
def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    corpus_dir = write_corpus(
        spark, tmp_path, CLEAN + UNREADABLE + TOXIC + DUPLICATES + CONTAMINATED
    )
    docs_df = with_clashing_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    decontaminated_text = CONTAMINATED[1][1].replace(ITEM, "\n")
    remaining_by_stage = [
        TOXIC + DUPLICATES + CONTAMINATED,
        DUPLICATES + CONTAMINATED,
        CONTAMINATED,
        [(501, decontaminated_text, "north", "web", len(decontaminated_text))],
    ]
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), remaining in zip(filter_stages, remaining_by_stage, strict=True):
        input_dtypes, docs_df = docs_df.dtypes, materialize(
            stage(spark, docs_df, corpus_dir)
        )
        assert docs_df.dtypes == input_dtypes
        assert sorted((row[:5] for row in docs_df.collect()), key=str) == sorted(
            CLEAN + remaining, key=str
        ), name

    packed_df = pack(spark, docs_df, corpus_dir)
    assert collect_sorted_rows(
        packed_df.drop("sequence_id", "offset")
    ) == collect_sorted_rows(token_pieces(docs_df))
    assert packed_df.agg(F.max(F.col("offset") + F.col("length"))).first()[0] == 2048


@pytest.mark.usefixtures("tokenizer_dir")
def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()


@pytest.mark.usefixtures("tokenizer_dir")
def test_keeps_corpus_without_language_labels_and_cleans_up_intermediate_files(
    spark, tmp_path
):
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [(doc_id, text, None, None, None) for doc_id, text, *_ in CLEAN[:20]],
    )
    scratch_dir = Path(new_scratch_path(spark, "any").removeprefix("file:")).parent
    existing_paths = set(scratch_dir.glob("*"))
    assert collect_sorted_rows(corpus_pipeline.run(spark, corpus_dir), "doc_id") == [
        (doc_id,) for doc_id in range(20)
    ]
    assert [
        path.name.partition("-")[0]
        for path in set(scratch_dir.glob("*")) - existing_paths
    ] == ["packing"]
