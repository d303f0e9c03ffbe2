"""Reports on duplicate, late and missing file deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.feeds import PLATE, READER
from assayline.functions.values import seconds_between
from assayline.operators.keyed import lookup_join
from assayline.operators.ordering import last_before, scan
from assayline.plans.parsing.instruments import parsed_row_count, with_outcomes
from assayline.plans.parsing.listing import (
    load_all_deliveries,
    filter_watched_deliveries,
)
from assayline.plans.parsing.routing import path_matches_feed
from assayline.scratch import materialize
from assayline.sources.tables import read_file_table, read_table


def is_late() -> Column:
    """Check whether a delivery arrived more than 24 hours after its modification time."""
    return F.col("arrived_at") > F.col("modified_at") + F.expr("INTERVAL 24 HOURS")


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instrument files that exactly duplicate an earlier delivery, and count the duplicate rows each would load.

    Files are compared by the SHA-256 digest of their text to avoid shuffling the text itself.
    """
    is_routed = path_matches_feed(PLATE) | path_matches_feed(READER)
    files = read_file_table(spark, data_dir).filter(
        is_routed & (F.col("file_text") != "")
    )
    fingerprints = materialize(
        with_outcomes(files).select(
            "file_id",
            "file_path",
            "arrived_at",
            F.unhex(F.sha2("file_text", 256)).alias("digest"),
            (parsed_row_count(PLATE) + parsed_row_count(READER)).alias("extra_rows"),
        )
    )
    originals = (
        fingerprints.groupBy("digest")
        .agg(
            F.min(F.struct("arrived_at", "file_id", "file_path")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    repeat_kind = F.when(
        F.col("file_path") == F.col("original.file_path"), "resent"
    ).otherwise("renamed")
    return (
        lookup_join(fingerprints, originals, ["digest"])
        .filter(F.col("file_id") != F.col("original.file_id"))
        .select(
            "file_id",
            F.col("original.file_id").alias("original_id"),
            repeat_kind.alias("repeat_kind"),
            seconds_between(F.col("original.arrived_at"), F.col("arrived_at")).alias(
                "delay_seconds"
            ),
            "extra_rows",
        )
    )


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report freshness per watched folder: delivery count, late count, last arrival and longest arrival gap."""
    folders = read_table(spark, data_dir, "drop_folders")
    arrivals = (
        filter_watched_deliveries(load_all_deliveries(spark, data_dir), folders)
        .groupBy("folder_path", "arrived_at")
        .agg(
            F.count("*").alias("delivery_count"),
            F.count_if(is_late()).alias("late_count"),
        )
    )
    arrived_at = F.col("arrived_at")
    gaps = scan(
        arrivals,
        ["folder_path"],
        ["arrived_at"],
        span=arrived_at.cast("date"),
        previous=last_before(arrived_at),
    )
    gap_start = F.coalesce("previous", F.when(F.col("delivery_count") > 1, arrived_at))
    negated_gap_seconds = -seconds_between(gap_start, arrived_at)
    gap = F.when(
        gap_start.isNotNull(),
        F.struct(negated_gap_seconds.alias("shortness"), gap_start.alias("opened_at")),
    )
    freshness = gaps.groupBy("folder_path").agg(
        F.sum("delivery_count").alias("delivery_count"),
        F.sum("late_count").alias("late_count"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.min(gap).alias("longest"),
    )
    return (
        folders.join(freshness, "folder_path", "left")
        .fillna(0, ["delivery_count", "late_count"])
        .select(
            "folder_path",
            "site_code",
            "delivery_count",
            "late_count",
            "last_arrived_at",
            (-F.col("longest.shortness")).alias("longest_gap_seconds"),
            F.col("longest.opened_at").alias("gap_started_at"),
        )
    )
