"""Maintenance jobs for the loaded result tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.concurrency import side_by_side
from assayline.feeds import PLATE, READER, WELL_KEY, Feed
from assayline.functions.values import barcode
from assayline.operators.keyed import get_max_row_per_key, lookup_join
from assayline.operators.stacking import union_tables
from assayline.operators.validation import LOAD_TIME_COLUMN
from assayline.plans.history import load_enrollments, excludes_all_tests
from assayline.plans.loading.merge import RUN_MONTH, with_run_month
from assayline.plans.loading.working_copy import working_copy
from assayline.scratch import materialize
from assayline.sinks.table import Table
from assayline.sources.tables import read_table


def deduplicate_wells(wells: DataFrame) -> DataFrame:
    """Keep the most recently loaded row per well. For rows with a null key column, drop only exact duplicates."""
    has_null_key = F.expr(" OR ".join(f"{name} IS NULL" for name in WELL_KEY))
    keyed = wells.withColumn(
        "whole_row", F.when(has_null_key, F.struct(*wells.columns))
    )
    return get_max_row_per_key(
        keyed, [*WELL_KEY, "whole_row"], [LOAD_TIME_COLUMN]
    ).drop("whole_row")


def plate_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the plate history to one row per well, in a new table with separately replaceable month partitions."""
    compacted = deduplicate_wells(read_table(spark, data_dir, "plate_history"))
    return working_copy(with_run_month(compacted), RUN_MONTH).read()


def get_excluded_barcodes(enrollments: DataFrame) -> DataFrame:
    """Return the barcodes excluded from all tests by any row in their latest load."""
    latest = F.max(
        F.struct(LOAD_TIME_COLUMN, excludes_all_tests().alias("excluded"))
    ).alias("latest")
    return (
        enrollments.groupBy("barcode")
        .agg(latest)
        .filter("latest.excluded")
        .select("barcode")
    )


def purge_samples(table: Table, feed: Feed, barcodes: DataFrame) -> None:
    """Delete the rows of the given barcodes from a result table. They stay on disk until :meth:`Table.expire`."""
    existing = table.read()
    # The many control rows have no barcode. Give them a hashed join key that never matches, to avoid null-key skew.
    join_key = F.coalesce(
        barcode(feed.sample_column), F.xxhash64(*existing.columns).cast("string")
    )
    table.replace(
        lookup_join(
            existing.withColumn("barcode", join_key), barcodes, ["barcode"], "left_anti"
        ).drop("barcode")
    )


def excluded_sample_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the results of withdrawn samples from both result tables, and report row counts for each load."""
    excluded = materialize(get_excluded_barcodes(load_enrollments(spark, data_dir)))

    def purge_feed(feed: Feed) -> DataFrame:
        table = working_copy(read_table(spark, data_dir, f"{feed.name}_history"))
        initial_counts = materialize(
            table.read().groupBy(LOAD_TIME_COLUMN).agg(F.count("*").alias("before"))
        )
        purge_samples(table, feed, excluded)
        table.expire()
        remaining_rows = table.read().select(
            LOAD_TIME_COLUMN, F.lit(True).alias("after")
        )
        return union_tables(initial_counts, remaining_rows).withColumn(
            "feed", F.lit(feed.name)
        )

    rows_before = F.sum("before")
    rows_after = F.count("after")
    return (
        union_tables(
            *side_by_side(
                spark, partial(purge_feed, PLATE), partial(purge_feed, READER)
            )
        )
        .groupBy("feed", LOAD_TIME_COLUMN)
        .agg(
            rows_before.alias("rows_before"),
            (rows_before - rows_after).alias("rows_deleted"),
            rows_after.alias("rows_after"),
        )
    )
