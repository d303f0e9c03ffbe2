"""Upsert and append loads that preserve a table's history. All are safe to rerun."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.feeds import ENROLLMENT, PLATE, READER, WELL_KEY
from assayline.functions.values import barcode, format_year_month
from assayline.operators.keyed import (
    get_max_row_per_key,
    get_min_row_per_key,
    filter_new_rows,
    upsert,
)
from assayline.operators.validation import conform_schema, with_load_time
from assayline.plans import DEFAULT_RUN_AT
from assayline.plans.history import (
    get_latest_enrollments,
    load_enrollments,
    with_barcode,
)
from assayline.plans.loading.feed_load import table_rows
from assayline.plans.loading.working_copy import scratch_table, working_copy
from assayline.plans.parsing.enrollment import enrollment_records
from assayline.plans.parsing.plate import parse_plate_rows
from assayline.plans.parsing.reader import reader_results
from assayline.scratch import cached, materialize
from assayline.sinks.quarantine import quarantined_rows
from assayline.sinks.table import Table
from assayline.sources.tables import read_file_table, read_table

RUN_MONTH = "run_month"
BARCODE_RANGE = "barcode_range"
READING_KEY = ("sample_id", "well", "read_date")


def with_run_month(wells: DataFrame) -> DataFrame:
    """Add the plate table's partition column. It is derived from the merge key, so a well never changes partition."""
    return wells.withColumn(
        RUN_MONTH, F.coalesce(format_year_month(F.col("run_date")), F.lit("unknown"))
    )


def with_barcode_range(df: DataFrame) -> DataFrame:
    """Add the registry's partition column, so that a single change rewrites at most one range of 10,000 barcodes."""
    return df.withColumn(BARCODE_RANGE, F.substring("barcode", 1, 6))


def missing_barcode_error() -> Column:
    """Return the validation error for enrollment records without a barcode, which the registry requires."""
    return F.when(barcode("sample_id").isNull(), "sample_id: no_barcode")


def merge_plate_rows(
    df: DataFrame, table: Table, quarantine: Table, run_at: datetime
) -> None:
    """Upsert parsed wells into a plate table partitioned by :data:`RUN_MONTH`, rewriting only affected partitions.

    For each well in a run, the row from the most recently modified report replaces all existing rows.
    """
    missing_key_errors = [
        F.when(F.col(name).isNull(), f"{name}: missing_key") for name in WELL_KEY
    ]
    order_columns = ["modified_at", "file_id", PLATE.item]
    valid, invalid = conform_schema(
        df.select(*order_columns, *PLATE.columns), PLATE.fields, *missing_key_errors
    )
    quarantine.append(quarantined_rows(invalid, PLATE, "file_id"))
    updates = materialize(
        with_run_month(
            table_rows(
                get_max_row_per_key(valid, WELL_KEY, order_columns), PLATE, run_at
            )
        )
    )
    table.rewrite(updates, lambda current: upsert(current, updates, WELL_KEY))


def append_reader_rows(
    df: DataFrame, table: Table, quarantine: Table, run_at: datetime
) -> None:
    """Append the first row of each reading not already in the table. Existing rows are never modified."""
    valid, invalid = conform_schema(df, READER.fields)
    quarantine.append(quarantined_rows(invalid, READER, "file_id"))
    readings = materialize(
        table_rows(
            get_min_row_per_key(valid, READING_KEY, ["file_id", READER.item]),
            READER,
            run_at,
        )
    )
    table.append(filter_new_rows(readings, table.read(readings.schema), READING_KEY))


def merge_enrollment_rows(
    df: DataFrame, registry: Table, quarantine: Table, run_at: datetime
) -> DataFrame:
    """Upsert the last form row for each barcode into a registry partitioned by :data:`BARCODE_RANGE`.

    Returns the merged barcodes with their ``merge_action``, ``inserted`` or ``updated``.
    """
    with cached(df):
        valid, invalid = conform_schema(df, ENROLLMENT.fields, missing_barcode_error())
        quarantine.append(quarantined_rows(invalid, ENROLLMENT, "doc_id"))
        latest = get_max_row_per_key(
            with_barcode(valid), ["barcode"], ["doc_id", ENROLLMENT.item]
        )
        timestamped = with_load_time(
            latest.select("barcode", *ENROLLMENT.columns), run_at, ENROLLMENT.stamp_type
        )
        updates = materialize(with_barcode_range(timestamped))
    existing_barcodes = registry.read(updates.schema).select(
        "barcode", F.lit("updated").alias("merge_action")
    )
    registry.rewrite(updates, lambda current: upsert(current, updates, ["barcode"]))
    return (
        updates.select("barcode")
        .join(existing_barcodes, "barcode", "left")
        .fillna({"merge_action": "inserted"})
    )


def plate_history_upsert(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Return the plate history after upserting new and corrected reports."""
    table = working_copy(
        with_run_month(read_table(spark, data_dir, "plate_history")), RUN_MONTH
    )
    merge_plate_rows(
        parse_plate_rows(read_file_table(spark, data_dir)),
        table,
        scratch_table(spark, "quarantine"),
        run_at,
    )
    return table.read().drop(RUN_MONTH)


def reader_history_append(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Return the reader history after appending new readings."""
    table = working_copy(read_table(spark, data_dir, "reader_history"))
    append_reader_rows(
        reader_results(spark, data_dir),
        table,
        scratch_table(spark, "quarantine"),
        run_at,
    )
    return table.read()


def enrollment_upsert(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Return each sample's current enrollment and its ``merge_action`` after upserting new forms."""
    registry = working_copy(
        with_barcode_range(get_latest_enrollments(load_enrollments(spark, data_dir))),
        BARCODE_RANGE,
    )
    quarantine = scratch_table(spark, "quarantine")
    actions = merge_enrollment_rows(
        enrollment_records(spark, data_dir), registry, quarantine, run_at
    )
    return (
        registry.read()
        .drop(BARCODE_RANGE)
        .join(actions, "barcode", "left")
        .fillna({"merge_action": "kept"})
    )
