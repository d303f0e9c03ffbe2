"""Content-based feed classification for instrument files that cannot be routed by path."""

from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.feeds import PLATE, READER, TEXT_SUFFIX
from assayline.functions.paths import timestamp_literal
from assayline.plans.parsing.routing import path_matches_feed, with_suffix
from assayline.sources.tables import read_file_table

_FEED_NAMES = [PLATE.name, READER.name]
_NUM_HASH_FEATURES = 1 << 14


def predict_feeds(labelled_files: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``predicted_feed`` to ``files`` using a naive Bayes model trained on files with a known ``path_feed``.

    Digits and punctuation are ignored and each word counts once per file, so predictions depend on headers and record
    tags rather than the number of samples. Feature hashing keeps the model size fixed.
    """
    examples = labelled_files.select(
        "file_text", (F.col("path_feed") == READER.name).cast("long").alias("label")
    )
    # One empty example per feed smooths the class priors and keeps feeds with no training data in the model.
    smoothing_examples = labelled_files.sparkSession.range(
        len(_FEED_NAMES), numPartitions=1
    ).select(F.lit(""), "id")
    model = NaiveBayes().fit(_with_features(examples.union(smoothing_examples)))
    predicted = F.get(F.lit(_FEED_NAMES), F.col("prediction").cast("int"))
    return model.transform(_with_features(files)).select(
        *files.columns, predicted.alias("predicted_feed")
    )


def _with_features(files: DataFrame) -> DataFrame:
    words = F.array_distinct(F.regexp_extract_all("file_text", F.lit("[A-Za-z]+"), 0))
    hashing_tf = HashingTF(
        numFeatures=_NUM_HASH_FEATURES, inputCol="words", outputCol="features"
    )
    return hashing_tf.transform(files.withColumn("words", words))


def feed_classifier(
    spark: SparkSession,
    data_dir: str,
    training_cutoff: datetime = datetime(2024, 11, 1),
) -> DataFrame:
    """Train on the routed files that arrived before ``training_cutoff``, and predict the feed of all other files."""
    is_plate = path_matches_feed(PLATE)
    is_reader = path_matches_feed(READER)
    files = (
        with_suffix(read_file_table(spark, data_dir), TEXT_SUFFIX)
        .filter(F.col("file_text").contains("|") & ~(is_plate & is_reader))
        .withColumn(
            "path_feed", F.when(is_plate, PLATE.name).when(is_reader, READER.name)
        )
    )
    is_training = (is_plate | is_reader) & (
        F.col("arrived_at") < timestamp_literal(training_cutoff)
    )
    return predict_feeds(files.filter(is_training), files.filter(~is_training)).select(
        "file_id", "path_feed", "predicted_feed"
    )
