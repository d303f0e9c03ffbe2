"""Parse plate reports: a preamble of run metadata followed by one line per well."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.feeds import PLATE, PLATE_KIT_KEYS, PLATE_REPORT
from assayline.functions.text import na_tokens_to_null
from assayline.operators.reports import attach_header, read_report_body, table_lines
from assayline.plans.parsing.routing import (
    get_metadata_columns,
    route_by_path,
    with_lines,
)
from assayline.sources.tables import read_file_table

FULL_PREAMBLE_LAYOUT = replace(
    PLATE_REPORT,
    header_lines=range(PLATE_REPORT.preamble_lines),
    header_keys={**PLATE_REPORT.header_keys, **PLATE_KIT_KEYS},
)


def parse_plate_reports(files: DataFrame) -> DataFrame:
    """Return one row per plate report, with its ``lines``, ``table`` and header values."""
    reports = with_lines(route_by_path(files, PLATE))
    return attach_header(reports, PLATE_REPORT).withColumn(
        "table", table_lines(F.col("lines"), PLATE_REPORT)
    )


def plate_rejection_reason(table: Column) -> Column:
    """Return a report's rejection reason, or null if it is valid. A report with headings but no wells is valid."""
    return F.when(table.isNull(), "unreadable").when(
        F.array_size(table) == 0, "no_headings"
    )


def parse_plate_rows(files: DataFrame) -> DataFrame:
    """Return one row per well, with file metadata, ``line_no`` and the raw plate values.

    Rejected reports produce no rows. Supports batch and streaming input, without a shuffle.
    """
    wells = read_report_body(parse_plate_reports(files), PLATE_REPORT)
    return wells.select(*get_metadata_columns(files), PLATE.item, *PLATE.columns)


def plate_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wells of all plate reports, each with its report's instrument, time, date and operator."""
    return parse_plate_rows(read_file_table(spark, data_dir)).select(
        "file_id", PLATE.item, *PLATE.columns
    )


def report_preamble_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each plate report's preamble into one wide row, including the kit lot and cutoff."""
    reports = with_lines(route_by_path(read_file_table(spark, data_dir), PLATE))
    return attach_header(reports, FULL_PREAMBLE_LAYOUT).select(
        "file_id", *FULL_PREAMBLE_LAYOUT.header_keys
    )


def extra_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values outside the plate schema: those under an unknown or duplicate heading, or past the last one."""
    wells = read_report_body(
        parse_plate_reports(read_file_table(spark, data_dir)), PLATE_REPORT
    )
    heading = F.get("headings", F.col("field_no"))
    is_first_occurrence = F.array_position("headings", heading) == F.col("field_no") + 1
    is_known = F.coalesce(
        heading.isin(*PLATE_REPORT.headings.values()) & is_first_occurrence,
        F.lit(False),
    )
    return (
        wells.select(
            "file_id",
            "line_no",
            "headings",
            F.posexplode("fields").alias("field_no", "field_value"),
        )
        .filter(~is_known & na_tokens_to_null(F.col("field_value")).isNotNull())
        .select(
            "file_id", "line_no", "field_no", heading.alias("heading"), "field_value"
        )
    )
