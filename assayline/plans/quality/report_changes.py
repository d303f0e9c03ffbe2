"""Change detection for plate reports: layout drift and corrections in reissued reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.feeds import PLATE_REPORT, RUN_KEY, WELL_KEY
from assayline.operators.keyed import get_max_row_per_key
from assayline.operators.ordering import (
    first_after,
    last_before,
    scan,
    sum_before,
    with_range_spans,
)
from assayline.operators.reports import heading_line
from assayline.operators.validation import filter_not_null
from assayline.plans.parsing.plate import parse_plate_reports, parse_plate_rows
from assayline.scratch import materialize
from assayline.sources.tables import read_file_table

STANDARD_HEADING_LINE = PLATE_REPORT.separator.join(PLATE_REPORT.headings.values())
REPORT_ORDER = ("modified_at", "file_id")
COMPARED_COLUMNS = ("patient_id", "od", "s_co", "well_result")


def report_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each instrument's consecutive reports had the same heading line."""
    reports = parse_plate_reports(read_file_table(spark, data_dir)).withColumn(
        "heading_line", heading_line(F.col("table"))
    )
    layouts = materialize(
        reports.select("instrument_id", *REPORT_ORDER, "heading_line")
    ).dropna()
    with_spans = with_range_spans(layouts, ["instrument_id"], REPORT_ORDER, "span")
    window_args = {
        "by": ["instrument_id"],
        "order": REPORT_ORDER,
        "span": F.col("span"),
    }

    with_previous = scan(
        with_spans, **window_args, previous=last_before(F.col("heading_line"))
    )
    change_flag = F.when(F.col("heading_line") != F.col("previous"), 1).otherwise(0)
    return (
        scan(with_previous, **window_args, earlier_changes=sum_before(change_flag))
        .groupBy(
            "instrument_id",
            (F.col("earlier_changes") + change_flag).alias("period_no"),
            "heading_line",
        )
        .agg(
            F.min("modified_at").alias("first_modified"),
            F.max("modified_at").alias("last_modified"),
            F.count("*").alias("report_count"),
        )
        .withColumn("is_standard", F.col("heading_line") == STANDARD_HEADING_LINE)
    )


def corrected_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wells that were added, removed or changed between successive reports of the same plate run.

    Previous and next versions are resolved at report level first, so wells are only compared for runs with
    multiple reports.
    """
    parsed = parse_plate_rows(read_file_table(spark, data_dir)).select(
        *REPORT_ORDER, "line_no", *WELL_KEY, *COMPARED_COLUMNS
    )
    rows = filter_not_null(materialize(parsed), *WELL_KEY)
    file_id = F.col("file_id")
    report_versions = scan(
        rows.select(*RUN_KEY, *REPORT_ORDER).distinct(),
        by=RUN_KEY,
        order=REPORT_ORDER,
        previous_id=last_before(file_id),
        next_id=first_after(file_id),
    ).select("file_id", "previous_id", "next_id")
    reissued = rows.join(
        report_versions.dropna(how="all", subset=["previous_id", "next_id"]), "file_id"
    )
    lines = reissued.select(
        *report_versions.columns,
        "well",
        "line_no",
        F.struct(*COMPARED_COLUMNS).alias("values"),
    )
    wells = get_max_row_per_key(lines, ["file_id", "well"], ["line_no"])
    new_wells = filter_not_null(wells, "previous_id").select(
        "file_id", "well", "previous_id", F.col("values").alias("new")
    )
    old_wells = filter_not_null(wells, "next_id").select(
        F.col("next_id").alias("file_id"),
        "well",
        file_id.alias("previous_id"),
        F.col("values").alias("old"),
    )
    old, new = F.col("old"), F.col("new")
    return (
        new_wells.join(old_wells, ["file_id", "well", "previous_id"], "full")
        .filter(~old.eqNullSafe(new))
        .select(
            "file_id",
            "well",
            "previous_id",
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_kind"),
            *(
                F.col(f"{side}.{name}").alias(f"{side}_{name}")
                for name in COMPARED_COLUMNS
                for side in ("old", "new")
            ),
        )
    )
