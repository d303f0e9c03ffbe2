"""Data quality reports on rejected input, with line count reconciliation to verify that no other data is lost."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.feeds import (
    ENROLLMENT,
    FEEDS,
    FORM_REQUIRED_COLUMN,
    PLATE,
    PLATE_REPORT,
    READER,
    READER_EXPORT,
    Feed,
)
from assayline.functions.text import count_lines
from assayline.operators.profiling import profile_columns
from assayline.operators.records import exclude_record_types, read_tagged_records
from assayline.operators.reports import body_lines
from assayline.operators.stacking import union_tables
from assayline.operators.validation import explode_invalid_values
from assayline.plans.loading.working_copy import scratch_table
from assayline.plans.parsing.enrollment import (
    decode_forms,
    find_rejected_documents,
    extract_non_empty_lines,
)
from assayline.plans.parsing.instruments import rejected_text_files
from assayline.plans.parsing.plate import plate_rejection_reason, parse_plate_reports
from assayline.plans.parsing.reader import BLOCK_SIZE, reader_rejection_reason
from assayline.plans.parsing.reader_lines import find_rejected_exports
from assayline.plans.parsing.routing import route_by_path, with_lines
from assayline.plans.parsing.stored import SOURCE_ID, parsed_rows
from assayline.sinks.quarantine import build_file_quarantine_entries
from assayline.sources.tables import read_file_table, read_table


def rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unreadable, malformed or unroutable files and return them with their rejection reasons."""
    rejected_texts = rejected_text_files(read_file_table(spark, data_dir))
    rejected_forms = decode_forms(read_file_table(spark, data_dir, "pdf_files")).filter(
        F.col("reason").isNotNull()
    )
    entries = union_tables(
        build_file_quarantine_entries(rejected_texts, "file_id", "file_text"),
        build_file_quarantine_entries(
            rejected_forms.withColumn("feed", F.lit(ENROLLMENT.name)),
            "doc_id",
            "pdf_bytes",
        ),
    )
    quarantined = scratch_table(spark, "quarantine").append(entries)
    return quarantined.select(
        "feed", F.col("source").cast("long").alias("delivery_id"), "file_path", "reason"
    )


def rejected_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line-level reader exports and extracted PDF documents that yield no data, with rejection reasons."""
    exports = find_rejected_exports(read_table(spark, data_dir, "reader_lines"))
    documents = find_rejected_documents(read_table(spark, data_dir, "pdf_cells"))
    return union_tables(
        exports.select(
            F.lit(READER.name).alias("feed"),
            F.col("export_id").alias(SOURCE_ID),
            "reason",
        ),
        documents.select(
            F.lit(ENROLLMENT.name).alias("feed"),
            F.col("doc_id").alias(SOURCE_ID),
            "reason",
        ),
    )


def dropped_form_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return form lines with a sample ID but no age, which the load drops as empty without quarantining them."""
    lines = extract_non_empty_lines(read_table(spark, data_dir, "pdf_cells"))
    return lines.filter(
        F.col(FORM_REQUIRED_COLUMN).isNull()
        & F.col(ENROLLMENT.sample_column).isNotNull()
    )


def rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parsed value that fails schema validation, untruncated, with its location and rejection reason."""

    def find_invalid_values(feed: Feed) -> DataFrame:
        location_columns = (
            F.lit(feed.name).alias("feed"),
            SOURCE_ID,
            F.col(feed.item).alias("item_no"),
        )
        return parsed_rows(spark, data_dir, feed).select(
            *location_columns, explode_invalid_values(feed.fields)
        )

    return union_tables(*map(find_invalid_values, FEEDS))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each parsed column (counts, longest text, mode) to check widths and types before a load."""

    def profile_feed(feed: Feed) -> DataFrame:
        values = parsed_rows(spark, data_dir, feed).select(*feed.columns)
        return profile_columns(values).select(F.lit(feed.name).alias("feed"), "*")

    return union_tables(*map(profile_feed, FEEDS)).drop("column_no")


def line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each instrument file's line count into skipped, blank, filtered, rejected and used lines."""
    files = read_file_table(spark, data_dir)
    non_blank_lines = F.col("filled")
    data_lines = F.col("data")
    reports = (
        parse_plate_reports(files)
        .withColumnRenamed("table", "filled")
        .withColumn("data", body_lines(non_blank_lines, PLATE_REPORT))
        .withColumn("reason", plate_rejection_reason(non_blank_lines))
    )
    exports = (
        with_lines(route_by_path(files, READER))
        .withColumn("filled", read_tagged_records(F.col("lines"), READER_EXPORT))
        .withColumn(
            "data", exclude_record_types(non_blank_lines, READER_EXPORT.ignored_tags)
        )
        .withColumn("reason", reader_rejection_reason(data_lines))
    )
    return union_tables(
        _count_lines_by_class(
            reports, PLATE, PLATE_REPORT.preamble_lines, lines_per_row=1
        ),
        _count_lines_by_class(
            exports, READER, READER_EXPORT.skipped_lines, lines_per_row=BLOCK_SIZE
        ),
    )


def _count_lines_by_class(
    files: DataFrame, feed: Feed, preamble_lines: int, lines_per_row: int
) -> DataFrame:
    """Count lines from the arrays ``lines`` (all), ``filled`` (non-blank, after the preamble) and ``data``."""

    def size_or_zero(column_name: str) -> Column:
        return F.coalesce(F.array_size(column_name), F.lit(0)).cast("long")

    total_count = count_lines(F.col("lines")).cast("long")
    skipped_count = F.least(total_count, F.lit(preamble_lines))
    used_count = F.when(F.col("reason").isNull(), size_or_zero("data")).otherwise(0)
    return files.select(
        F.lit(feed.name).alias("feed"),
        "file_id",
        total_count.alias("total_lines"),
        skipped_count.alias("skipped_lines"),
        (total_count - skipped_count - size_or_zero("filled")).alias("blank_lines"),
        (size_or_zero("filled") - size_or_zero("data")).alias("filtered_lines"),
        (size_or_zero("data") - used_count).alias("rejected_lines"),
        used_count.alias("used_lines"),
        F.floor(used_count / lines_per_row).alias("result_rows"),
    )
