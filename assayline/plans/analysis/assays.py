"""Assay performance reports: reactive rates, retests, turnaround time and plate-reader agreement."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayline.feeds import PLATE
from assayline.functions.values import format_year_month
from assayline.operators.keyed import lookup_join, sort_merge_join
from assayline.operators.validation import LOAD_TIME_COLUMN, filter_not_null
from assayline.plans.history import (
    load_enrollments,
    load_plate_wells,
    load_reader_readings,
)

RUN_ORDER = ("run_date", "run_time", "instrument_id")
NOT_RETESTED = "not_retested"
CONFIRMED = "confirmed"
NOT_CONFIRMED = "not_confirmed"


def is_reactive() -> Column:
    return F.col("call") == "POS"


def reactive_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up tested well counts, sample counts and reactive rates by assay, instrument and month.

    Includes subtotals and a grand total. Wells loaded more than once are deduplicated.
    """
    dimensions = {
        "assay": F.col("assay"),
        "instrument_id": F.col("instrument_id"),
        "run_month": format_year_month(F.col("run_date")),
    }
    wells_df = filter_not_null(
        load_plate_wells(spark, data_dir), "barcode", "call"
    ).select(*PLATE.columns, "barcode", "call")
    return (
        wells_df.distinct()
        .withColumns(
            {
                name: F.coalesce(value, F.lit("(none)"))
                for name, value in dimensions.items()
            }
        )
        .rollup(*dimensions)
        .agg(
            F.count("*").alias("well_count"),
            F.count_distinct("barcode").alias("sample_count"),
            F.count_if(is_reactive()).alias("reactive_wells"),
            F.count_if(F.col("call") == "EQV").alias("equivocal_wells"),
        )
        .select(
            sum(F.col(name).isNotNull().cast("int") for name in dimensions).alias(
                "group_depth"
            ),
            "*",
            (F.col("reactive_wells") / F.col("well_count")).alias("reactive_rate"),
        )
        .fillna("(all)", list(dimensions))
    )


def find_initially_reactive(wells_df: DataFrame) -> DataFrame:
    """Return each barcode and assay whose ``first_run`` was reactive, with its retest outcome.

    Uses two aggregations instead of a ranking window, so the runs of a skewed barcode never all land in one task.
    """
    runs_df = (
        filter_not_null(wells_df, "barcode", "call", "assay", *RUN_ORDER)
        .groupBy("barcode", "assay", *RUN_ORDER)
        .agg(F.bool_or(is_reactive()).alias("reactive"), F.max("ratio").alias("ratio"))
        .withColumn("run", F.struct(*RUN_ORDER))
    )
    samples_df = runs_df.groupBy("barcode", "assay").agg(
        F.min(F.struct("run", "reactive", "ratio")).alias("first"),
        F.max(F.struct(-F.unix_date("run_date"), "run"))["run"].alias(
            "last_run_of_first_day"
        ),
        F.sort_array(F.collect_set("run_date")).alias("days"),
        (F.count("*") - 1).alias("retest_runs"),
        F.count_if("reactive").alias("reactive_runs"),
    )
    outcome = (
        F.when(F.col("retest_runs") == 0, NOT_RETESTED)
        .when(F.col("reactive_runs") > 1, CONFIRMED)
        .otherwise(NOT_CONFIRMED)
    )
    is_same_day_retest = F.col("last_run_of_first_day") != F.col("first.run")
    return samples_df.filter("first.reactive").select(
        "barcode",
        "assay",
        F.col("first.run").alias("first_run"),
        F.col("first.ratio").alias("first_s_co"),
        "retest_runs",
        outcome.alias("outcome"),
        F.when(is_same_day_retest, 0)
        .otherwise(F.datediff(F.get("days", 1), F.get("days", 0)))
        .alias("days_to_retest"),
    )


def retest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the retest outcome for each initially reactive sample."""
    reactive_df = find_initially_reactive(load_plate_wells(spark, data_dir)).withColumn(
        "first_run_date", F.col("first_run.run_date")
    )
    return reactive_df.select(
        "barcode",
        "assay",
        "first_run_date",
        "first_s_co",
        "retest_runs",
        "outcome",
        "days_to_retest",
    )


def turnaround_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days from collection to the first plate result, by assay and collection month.

    Exact percentiles are computed from a histogram of whole days, which stays small regardless of sample count.
    """
    collected_df = (
        load_enrollments(spark, data_dir)
        .groupBy("barcode")
        .agg(F.min("collect_date").alias("collected_on"))
    )
    tested_df = (
        filter_not_null(
            load_plate_wells(spark, data_dir), "barcode", "assay", "run_date"
        )
        .groupBy("barcode", "assay")
        .agg(F.min("run_date").alias("tested_on"))
    )
    histogram_df = (
        tested_df.join(filter_not_null(collected_df, "collected_on"), "barcode")
        .groupBy(
            "assay",
            format_year_month(F.col("collected_on")).alias("collect_month"),
            F.datediff("tested_on", "collected_on").alias("days"),
        )
        .count()
        .withColumn("usable", F.when(F.col("days") >= 0, F.col("count")).otherwise(0))
    )
    month_window = Window.partitionBy("assay", "collect_month")
    days = F.col("days")
    usable_count = F.col("usable")

    def compute_decile(decile: int) -> Column:
        return F.min(
            F.when(
                (usable_count > 0) & (F.col("reached") * 10 >= F.col("total") * decile),
                days,
            )
        )

    return (
        histogram_df.withColumns(
            {
                "reached": F.sum(usable_count).over(month_window.orderBy(days)),
                "total": F.sum(usable_count).over(month_window),
            }
        )
        .groupBy("assay", "collect_month")
        .agg(
            F.sum(usable_count).alias("sample_count"),
            F.sum(F.col("count") - usable_count).alias("negative_count"),
            F.try_divide(F.sum(days * usable_count), F.sum(usable_count)).alias(
                "mean_days"
            ),
            compute_decile(5).alias("median_days"),
            compute_decile(9).alias("p90_days"),
            compute_decile(10).alias("max_days"),
        )
    )


def _aggregate_sample_calls(wells_df: DataFrame) -> DataFrame:
    """Return one row per tested barcode and assay, flagged ``reactive`` if any of its wells was reactive."""
    calls_df = filter_not_null(wells_df, "barcode", "assay", "call")
    return calls_df.groupBy("barcode", "assay").agg(
        F.bool_or(is_reactive()).alias("reactive")
    )


def antibody_reactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reactive rates by antibody and assay, using the antibodies in each sample's latest enrollment."""
    enrollments_df = load_enrollments(spark, data_dir)
    latest_loads_df = enrollments_df.groupBy("barcode").agg(
        F.max(LOAD_TIME_COLUMN).alias(LOAD_TIME_COLUMN)
    )
    antibodies_df = (
        lookup_join(
            enrollments_df, latest_loads_df, ["barcode", LOAD_TIME_COLUMN], "left_semi"
        )
        .select(
            "barcode", F.explode(F.split("sample_antibodies", "[,;]")).alias("piece")
        )
        .select("barcode", F.trim("piece").alias("antibody"))
        .filter(F.col("antibody") != "")
        .distinct()
    )
    return (
        sort_merge_join(
            antibodies_df,
            _aggregate_sample_calls(load_plate_wells(spark, data_dir)),
            ["barcode"],
        )
        .groupBy("antibody", "assay")
        .agg(
            F.count("*").alias("tested_samples"),
            F.count_if("reactive").alias("reactive_samples"),
        )
        .withColumn(
            "reactive_rate", F.col("reactive_samples") / F.col("tested_samples")
        )
    )


def plate_reader_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agreement and Cohen's kappa between each plate assay and the reader, on samples tested by both."""
    is_conclusive = F.col("call").isin("POS", "NEG")
    reader_calls_df = (
        filter_not_null(
            load_reader_readings(spark, data_dir).filter(is_conclusive), "barcode"
        )
        .groupBy("barcode")
        .agg(F.bool_or(is_reactive()).alias("reader_reactive"))
    )
    plate_reactive = F.col("reactive")
    reader_reactive = F.col("reader_reactive")
    plate_rate, reader_rate, observed_agreement = (
        F.count_if(condition) / F.count("*")
        for condition in (
            plate_reactive,
            reader_reactive,
            plate_reactive == reader_reactive,
        )
    )
    expected_agreement = plate_rate * reader_rate + (1 - plate_rate) * (1 - reader_rate)
    return (
        sort_merge_join(
            _aggregate_sample_calls(
                load_plate_wells(spark, data_dir).filter(is_conclusive)
            ),
            reader_calls_df,
            ["barcode"],
        )
        .groupBy("assay")
        .agg(
            F.count_if(plate_reactive & reader_reactive).alias("both_positive"),
            F.count_if(plate_reactive & ~reader_reactive).alias("plate_only"),
            F.count_if(~plate_reactive & reader_reactive).alias("reader_only"),
            F.count_if(~plate_reactive & ~reader_reactive).alias("both_negative"),
            observed_agreement.alias("agreement"),
            F.try_divide(
                observed_agreement - expected_agreement, 1 - expected_agreement
            ).alias("kappa"),
        )
    )
