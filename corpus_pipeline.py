"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the input schema, including any extra
columns regardless of their names. In every stage, empty input yields empty output, nulls in columns other than ``text``
never cause a row to be dropped, and very long texts are processed in full, using memory proportional to their length.
"""

from pyspark.sql import DataFrame, SparkSession

from assayline import storage
from assayline.llm.decontamination import decontaminate, index_benchmark
from assayline.llm.language_id import filter_by_language, train_language_models
from assayline.llm.packing import place_pieces
from assayline.llm.queries import (
    CLASSIFIER_FOLDS,
    MAX_BIT_DISTANCE,
    SEQUENCE_TOKENS,
    SHINGLE_WORDS,
    TOXICITY_THRESHOLD,
    held_out,
    token_pieces,
)
from assayline.llm.simhash import drop_near_duplicates
from assayline.llm.tables import read_corpus_table, read_documents
from assayline.llm.toxicity import drop_toxic, train_toxicity_model
from assayline.scratch import releasing_scratch, new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that cannot be confidently classified as one of the corpus languages.

    Null texts, texts without letters and texts where two languages tie are dropped. Duplicate rows are kept or dropped
    together. If no training row has a ``lang``, no model can be trained and all documents are kept.
    """
    models = train_language_models(docs.filter(~held_out(CLASSIFIER_FOLDS)))
    return filter_by_language(docs, models) if models.trees else docs


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold.

    Null and empty texts are kept. Without labels, all documents are kept. Duplicate rows are kept or dropped together.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").filter(
        ~held_out(CLASSIFIER_FOLDS)
    )
    return drop_toxic(docs, train_toxicity_model(docs, labels), TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each group of near-duplicates.

    Exact duplicate rows are removed too. Null and empty texts form a single group.
    """
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items and drop documents that are mostly contaminated.

    Null and empty texts are kept. If the benchmark is empty, all documents are kept. Duplicate rows get the same edits,
    and overlapping passages are merged before removal.
    """
    return decontaminate(
        docs,
        index_benchmark(read_corpus_table(spark, sf_dir, "benchmark")),
        length_column="n_chars",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in the packed sequences.

    A null or empty text yields only the EOS token. Duplicate rows are each packed. Equal-length chunks have no set order.
    """
    return place_pieces(token_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet for the next stage.

    After each write, the stage's scratch tables and the previous output are deleted, so only the final output remains.
    """
    docs = read_documents(spark, sf_dir)
    previous_path = None
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with releasing_scratch():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(output_path)
        if previous_path:
            storage.remove_folder(previous_path)
        docs = spark.read.schema(result.schema).parquet(output_path)
        previous_path = output_path
    return docs
