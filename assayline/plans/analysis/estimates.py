"""Approximate statistics from bounded-size sketches, where exact results would shuffle every distinct value."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayline.feeds import FEEDS
from assayline.functions.values import trim_upper, format_year_month
from assayline.operators.stacking import union_tables
from assayline.operators.validation import filter_not_null
from assayline.plans.history import load_plate_wells
from assayline.plans.loading.working_copy import working_copy
from assayline.scratch import materialize
from assayline.sources.tables import read_table

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# 2**14 buckets give a standard error of 0.8% in at most 16 KB.
_SKETCH_BITS = 14
# The relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# Frequent IDs are undercounted by at most this fraction of a feed's rows.
_COUNT_ERROR = 0.0005


def build_monthly_sketches(wells_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the barcodes and a row count for each assay and month."""
    return (
        filter_not_null(wells_df, "assay", "run_date", "barcode")
        .groupBy("assay", format_year_month(F.col("run_date")).alias("run_month"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("barcode", _SKETCH_BITS).alias("sketch"),
        )
    )


def approx_distinct_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct sample counts per assay from stored sketches."""
    sketches_df = working_copy(
        build_monthly_sketches(load_plate_wells(spark, data_dir))
    ).read()
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("assay").orderBy("run_month")
    )
    return sketches_df.select(
        "assay",
        "run_month",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("month_samples"),
        F.hll_sketch_estimate(cumulative_sketch).alias("samples_to_date"),
    )


def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of sample signal-to-cutoff ratios per assay, including the tails."""
    quantiles = F.percentile_approx(
        "ratio", [percentile / 100 for percentile in PERCENTILES], _RANK_ACCURACY
    )
    return (
        filter_not_null(load_plate_wells(spark, data_dir), "assay", "barcode", "ratio")
        .groupBy("assay")
        .agg(F.count("*").alias("value_count"), quantiles.alias("quantiles"))
        .select(
            "assay", "value_count", F.posexplode("quantiles").alias("position", "s_co")
        )
        .select(
            "assay",
            F.get(F.lit(list(PERCENTILES)), F.col("position")).alias("pct"),
            "value_count",
            "s_co",
        )
    )


def frequent_sample_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: IDs, such as controls and placeholders, that make up over 0.1% of a loaded table.

    Each batch emits only its locally frequent IDs, so rare IDs are never shuffled. This undercounts an ID
    by at most 0.05% of each batch, and therefore by at most 0.05% of the table.
    """
    partial_counts = (
        read_table(spark, data_dir, f"{feed.name}_history")
        .select(trim_upper(feed.sample_column).alias("sample_id"))
        .filter(F.col("sample_id") != "")
        .mapInArrow(_count_frequent, "sample_id string, count long")
        .withColumn("feed", F.lit(feed.name))
        for feed in FEEDS
    )
    estimated_rows = F.sum("count").alias("estimated_rows")
    counts_df = materialize(
        union_tables(*partial_counts).groupBy("feed", "sample_id").agg(estimated_rows)
    )
    totals_df = counts_df.groupBy("feed").agg(
        F.sum("estimated_rows").alias("feed_rows")
    )
    return (
        filter_not_null(counts_df, "sample_id")
        .join(totals_df, "feed")
        .filter(F.col("estimated_rows") > _COUNT_ERROR * F.col("feed_rows"))
        .select("feed", "sample_id", "feed_rows", "estimated_rows")
    )


def _count_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield counts of each batch's frequent IDs, with all remaining rows counted under a null ID."""
    for batch in batches:
        value_counts = pc.value_counts(batch["sample_id"])
        frequent = value_counts.filter(
            pc.greater(value_counts.field("counts"), _COUNT_ERROR * len(batch))
        )
        ids = frequent.field("values").to_pylist()
        counts = frequent.field("counts").to_pylist()
        remaining_count = len(batch) - sum(counts)
        yield pa.record_batch(
            {
                "sample_id": pa.array([*ids, None], pa.string()),
                "count": [*counts, remaining_count],
            }
        )
