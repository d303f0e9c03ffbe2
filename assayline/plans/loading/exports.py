"""Workbook exports of the parsed, unvalidated feeds. Each job reads its workbooks back and returns their rows."""

from pyspark.sql import DataFrame, SparkSession

from assayline.feeds import ENROLLMENT, PLATE, READER, Feed
from assayline.functions.paths import folder_of
from assayline.plans.parsing.enrollment import enrollment_records
from assayline.plans.parsing.plate import parse_plate_rows
from assayline.plans.parsing.reader import parse_reader_rows
from assayline.scratch import cached, new_scratch_path
from assayline.sinks.workbooks import export_workbooks, read_workbooks
from assayline.sources.tables import read_file_table


def _export_per_folder(df: DataFrame, feed: Feed, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or new_scratch_path(df.sparkSession, "workbooks")
    workbooks = export_workbooks(
        df, feed, "file_id", out_dir, series=folder_of("file_path")
    )
    return read_workbooks(workbooks, feed).withColumnRenamed("series", "folder_path")


def plate_workbook_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the plate results as one series of workbooks per drop folder."""
    return _export_per_folder(
        parse_plate_rows(read_file_table(spark, data_dir)), PLATE, out_dir
    )


def reader_workbook_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the reader results as one series of workbooks per drop folder."""
    return _export_per_folder(
        parse_reader_rows(read_file_table(spark, data_dir)), READER, out_dir
    )


def enrollment_workbook_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all enrollment records as one series of workbooks, each starting with the template row."""
    with cached(enrollment_records(spark, data_dir)) as records:
        workbooks = export_workbooks(
            records,
            ENROLLMENT,
            "doc_id",
            out_dir or new_scratch_path(spark, "workbooks"),
        )
    return read_workbooks(workbooks, ENROLLMENT).drop("series")
