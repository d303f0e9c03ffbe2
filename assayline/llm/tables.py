"""Readers for corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from assayline import storage


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(storage.join(str(data_dir), f"{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning to the default parallelism if it has at most half that many partitions."""
    documents = read_corpus_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        documents.repartition(parallelism)
        if 2 * documents.rdd.getNumPartitions() <= parallelism
        else documents
    )
