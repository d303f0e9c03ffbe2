"""Discover deliveries in the watched folders and determine their processing order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayline.feeds import ENROLLMENT, PDF_SUFFIX, PLATE, READER, TEXT_SUFFIX
from assayline.functions.paths import file_name, folder_of
from assayline.functions.text import blank_to_null
from assayline.operators.keyed import filter_by_id_ranges
from assayline.operators.ordering import number_rows
from assayline.operators.stacking import union_tables
from assayline.plans.parsing.enrollment import decode_forms, extract_form_rows
from assayline.plans.parsing.instruments import UNROUTED
from assayline.plans.parsing.routing import path_matches_feed
from assayline.scratch import materialize
from assayline.sources.tables import read_table

SCAN_ORDER = ("folder_rank", "file_name", "delivery_id")


def filter_watched_deliveries(deliveries: DataFrame, folders: DataFrame) -> DataFrame:
    """Keep deliveries directly inside a drop folder that match its suffix, adding ``file_name`` and folder columns."""
    with_path_parts = deliveries.withColumns(
        {"folder_path": folder_of("file_path"), "file_name": file_name("file_path")}
    )
    return with_path_parts.join(folders, "folder_path").filter(
        F.col("file_path").endswith(F.col("suffix"))
    )


def load_all_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load text and PDF delivery metadata, with ``delivery_id`` and ``kind`` (the source format's suffix)."""
    text_files = (
        read_table(spark, data_dir, "text_files")
        .drop("file_text")
        .withColumnRenamed("file_id", "delivery_id")
    )
    pdf_files = (
        read_table(spark, data_dir, "pdf_files")
        .drop("pdf_bytes")
        .withColumnRenamed("doc_id", "delivery_id")
    )
    return union_tables(
        text_files.withColumn("kind", F.lit(TEXT_SUFFIX)),
        pdf_files.withColumn("kind", F.lit(PDF_SUFFIX)),
    )


def _load_watched_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    folders = read_table(spark, data_dir, "drop_folders")
    return filter_watched_deliveries(
        load_all_deliveries(spark, data_dir), folders
    ).filter(F.col("kind") == F.col("suffix"))


def scan_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files a run would ingest and their feeds, numbered in scan order per site and suffix."""
    matched_feeds = F.concat_ws(
        "+", *(F.when(path_matches_feed(feed), feed.name) for feed in (PLATE, READER))
    )
    text_feeds = F.coalesce(blank_to_null(matched_feeds), F.lit(UNROUTED))
    feeds = F.when(F.col("suffix") == PDF_SUFFIX, ENROLLMENT.name).otherwise(text_feeds)
    deliveries = _load_watched_deliveries(spark, data_dir).select(
        "site_code", "suffix", *SCAN_ORDER, "size_bytes", feeds.alias("feeds")
    )
    return number_rows(
        deliveries, ["site_code", "suffix"], SCAN_ORDER, "scan_no"
    ).select(
        "suffix",
        "delivery_id",
        "site_code",
        "file_name",
        "size_bytes",
        "scan_no",
        "feeds",
    )


def first_n_files(spark: SparkSession, data_dir: str, batch_size: int = 2) -> DataFrame:
    """Return the first ``batch_size`` forms per site, with their record counts and the remaining backlog size.

    The batch is selected by name alone, and only its documents are decoded. Spark applies the per-site limit
    within each task before the shuffle, so sites with many files do not cause skew.
    """
    candidates = _load_watched_deliveries(spark, data_dir).filter(
        F.col("kind") == PDF_SUFFIX
    )
    backlog = candidates.groupBy("site_code").agg(
        F.greatest(F.count("*") - batch_size, F.lit(0)).alias("waiting")
    )
    batch = materialize(
        candidates.withColumn(
            "place",
            F.row_number().over(Window.partitionBy("site_code").orderBy(*SCAN_ORDER)),
        )
        .filter(F.col("place") <= batch_size)
        .join(backlog, "site_code")
        .select(
            "site_code",
            (F.col("place") - 1).alias("batch_no"),
            F.col("delivery_id").alias("doc_id"),
            "file_path",
            "waiting",
        )
    )
    pruned_files = filter_by_id_ranges(
        read_table(spark, data_dir, "pdf_files"), batch, "doc_id"
    )
    batch_files = pruned_files.join(batch, "doc_id", "left_semi")
    counts = extract_form_rows(decode_forms(batch_files)).groupBy("doc_id").count()
    return batch.join(counts, "doc_id", "left").select(
        "site_code",
        "batch_no",
        "doc_id",
        "file_path",
        F.coalesce("count", F.lit(0)).alias("record_count"),
        "waiting",
    )
