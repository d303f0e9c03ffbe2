"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayline import storage
from assayline.llm.chat import format_conversations
from assayline.llm.clustering import cluster_vectors
from assayline.llm.decontamination import find_contamination, index_benchmark
from assayline.llm.hard_negatives import encode_vectors, mine_hard_negatives
from assayline.llm.language_id import identify_languages, train_language_models
from assayline.llm.language_model import fit_interpolated_model
from assayline.llm.licences import distinct_labels, scan_licences
from assayline.llm.neighbours import build_index, nearest_neighbours
from assayline.llm.packing import place_pieces
from assayline.llm.simhash import near_duplicate_groups
from assayline.llm.tables import read_corpus_table, read_documents
from assayline.llm.tokenizing import tokenize_into_chunks
from assayline.llm.toxicity import score_toxicity, train_toxicity_model
from assayline.llm.url_filter import ALLOW, BLOCK, Rule, classify_pages

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
CLASSIFIER_FOLDS, LANGUAGE_MODEL_FOLDS = 4, 7
TOXICITY_THRESHOLD = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 0
SEQUENCE_TOKENS = 2048
# The most common licence notices, whose positions are reported individually.
BASE_NOTICES = ("gnu general public license", "apache license", "cc by", "mit license")

# DuckDB reference queries for the output of :func:`benchmark_overlap` and the positions of the :data:`BASE_NOTICES`.
BENCHMARK_OVERLAP_SQL = (
    Path(__file__).with_name("benchmark_overlap.sql").read_text(encoding="utf-8")
)
BASE_NOTICES_SQL = (
    Path(__file__).with_name("base_notices.sql").read_text(encoding="utf-8")
)


def held_out(n_folds: int) -> Column:
    """Flag documents in the test fold, the one of ``n_folds`` folds that is excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds == 2).alias("held_out")


def token_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_file = storage.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_chunks(documents, tokenizer_file, SEQUENCE_TOKENS, END_ID)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product, excluding self-matches, for each id divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to its host's position in the link graph."""
    return classify_pages(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on six of seven folds."""
    model = fit_interpolated_model(
        read_documents(spark, data_dir), trains=~held_out(LANGUAGE_MODEL_FOLDS)
    )
    train_tokens = (
        F.lit(model.corpus.training.tokens).cast("long").alias("train_tokens")
    )
    return model.scores().select(
        "doc_id",
        held_out(LANGUAGE_MODEL_FOLDS),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and hash of the matching items."""
    index = index_benchmark(read_corpus_table(spark, data_dir, "benchmark"))
    return find_contamination(read_documents(spark, data_dir), index).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on three of four folds of the labels."""
    documents = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = train_toxicity_model(documents, labels.filter(~held_out(CLASSIFIER_FOLDS)))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out(CLASSIFIER_FOLDS),
        "score",
        predicted,
        F.size("hits").alias("n_hits"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and near-duplicate group (Hamming distance at most 2)."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece a position in a 2,048-token sequence, replacing its token ids with a checksum."""
    pieces = token_pieces(read_documents(spark, data_dir))
    return place_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render logged conversations as ChatML with training spans, dropping any that is a prefix of a longer one."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with models trained on three of four folds."""
    documents = read_documents(spark, data_dir)
    models = train_language_models(documents.filter(~held_out(CLASSIFIER_FOLDS)))
    predictions = identify_languages(documents, models)
    return predictions.select(
        "doc_id", held_out(CLASSIFIER_FOLDS), "lang_pred", "score", "bits_per_byte"
    )


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine training triples, using the embeddings whose id is divisible by 100 as anchors.

    Each anchor gets its top five positives, each with five hard negatives that score 80 to 100% as high.
    """
    return mine_hard_negatives(
        encode_vectors(embeddings), is_anchor=F.col("vec_id") % 100 == 0
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, the positions of the most common notices, and a restrictiveness ``score``."""
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_NOTICES)
    )
    return (
        scan_licences(read_documents(spark, data_dir))
        .withColumn("base", base_findings)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.word_no").alias("first_word"),
            F.array_max("base.word_no").alias("last_word"),
            F.array_join(distinct_labels(F.col("base")), ",").alias("base_labels"),
            F.array_join("labels", ",").alias("labels"),
            F.col("restriction").alias("score"),
            "expression",
            "deciding",
        )
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's k-means cluster (k=40, five iterations), with the cluster's inertia and the total."""
    clustering = cluster_vectors(
        read_corpus_table(spark, data_dir, "embeddings"),
        40,
        passes=5,
        dimensions=64,
        seed=2,
    )
    # There is one row per centroid, so the window and the broadcast are small.
    clusters = clustering.clusters().withColumn(
        "inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0)))
    )
    return clustering.members.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
