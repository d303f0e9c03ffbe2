"""Well position effects. A plate has 96 wells, which bounds the size of everything collected per run."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.feeds import RUN_KEY
from assayline.functions.values import (
    PLATE_COLUMNS,
    PLATE_ROWS,
    is_well,
    well_column,
    well_name,
    well_row,
)
from assayline.operators.keyed import lookup_join
from assayline.operators.medians import compute_exact_medians
from assayline.operators.validation import filter_not_null
from assayline.plans.history import load_plate_wells
from assayline.scratch import materialize

MIN_CLUSTER_WELLS = 3
POLISH_SWEEPS = 10

_ZERO_TOLERANCE = 1e-9
# Wells are indexed in row-major order with a padding column, so adjacency does not wrap from one row to the next.
_ROW_STRIDE = PLATE_COLUMNS + 1


def filter_sample_wells(wells_df: DataFrame) -> DataFrame:
    """Keep wells with a sample barcode, a complete run key and a valid position."""
    return filter_not_null(wells_df, *RUN_KEY, "barcode").filter(is_well(F.col("well")))


def well_number(well: Column) -> Column:
    """Return the well's row-major index, which sorts by row letter, then by column."""
    return well_row(well) * _ROW_STRIDE + well_column(well)


def adjacent_wells(index: Column) -> Column:
    """Return the indices above, below, left and right of a well. Out-of-bounds indices match no well."""
    return F.array(index - _ROW_STRIDE, index + _ROW_STRIDE, index - 1, index + 1)


def well_position_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median optical density of negative samples per instrument and well, normalized by run median."""
    negatives_df = filter_sample_wells(load_plate_wells(spark, data_dir)).filter(
        (F.col("call") == "NEG") & (F.col("density") > 0)
    )
    readings_df = materialize(negatives_df.select(*RUN_KEY, "well", "density"))
    run_medians_df = compute_exact_medians(
        readings_df, RUN_KEY, "density", "run_median"
    )
    normalized_df = lookup_join(readings_df, run_medians_df, RUN_KEY, "left").select(
        "instrument_id",
        "well",
        (F.col("density") / F.col("run_median")).alias("relative"),
    )
    effects_df = compute_exact_medians(
        materialize(normalized_df),
        ["instrument_id", "well"],
        "relative",
        "median_relative_od",
    )
    return effects_df.withColumnRenamed("count", "reading_count")


def reactive_well_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of three or more adjacent reactive sample wells, which suggest splashes or carry-over."""

    def add_well(acc: Column, index: Column) -> Column:
        def is_adjacent(cluster: Column) -> Column:
            return F.arrays_overlap(cluster, adjacent_wells(index))

        merged_cluster = F.array_append(F.flatten(F.filter(acc, is_adjacent)), index)
        return F.array_append(
            F.filter(acc, lambda cluster: ~is_adjacent(cluster)), merged_cluster
        )

    clusters = F.aggregate("numbers", F.array().cast("array<array<int>>"), add_well)
    well_names = F.transform(
        F.sort_array("cluster"),
        lambda index: well_name(F.floor(index / _ROW_STRIDE), index % _ROW_STRIDE),
    )
    return (
        filter_sample_wells(
            load_plate_wells(spark, data_dir).filter(F.col("call") == "POS")
        )
        .groupBy(*RUN_KEY)
        .agg(F.collect_set(well_number(F.col("well"))).alias("numbers"))
        .filter(F.array_size("numbers") >= MIN_CLUSTER_WELLS)
        .select(*RUN_KEY, F.explode(clusters).alias("cluster"))
        .filter(F.array_size("cluster") >= MIN_CLUSTER_WELLS)
        .select(*RUN_KEY, well_names.alias("names"))
        .select(
            *RUN_KEY,
            F.get("names", 0).alias("first_well"),
            F.array_join("names", ",").alias("wells"),
            F.array_size("names").alias("well_count"),
        )
    )


def plate_median_polish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove row and column effects from each sample well's optical density using Tukey's median polish."""
    plates_df = (
        filter_not_null(
            filter_sample_wells(load_plate_wells(spark, data_dir)), "density"
        )
        .groupBy(*RUN_KEY, "well")
        .agg(F.avg("density").alias("raw_od"))
        .groupBy(*RUN_KEY)
        .agg(
            F.collect_list(
                F.struct("well", "raw_od", well_number(F.col("well")).alias("number"))
            ).alias("wells")
        )
    )
    corrected_od = F.arrow_udf(_median_polish_plates, "array<double>")(
        "wells.number", "wells.raw_od"
    )
    return (
        plates_df.withColumn("corrected_od", corrected_od)
        .select(*RUN_KEY, F.inline(F.arrays_zip("wells", "corrected_od")))
        .select(*RUN_KEY, "wells.well", "wells.raw_od", "corrected_od")
    )


def _median_polish_plates(numbers: pa.Array, densities: pa.Array) -> pa.Array:
    """Apply a vectorized median polish to a batch, as one (plate, row, column) array with NaN for missing wells."""
    well_counts = numbers.value_lengths().to_numpy()
    well_indices = (
        np.repeat(np.arange(len(well_counts)), well_counts),
        *np.divmod(numbers.flatten().to_numpy(), _ROW_STRIDE),
    )
    residuals = np.full((len(well_counts), len(PLATE_ROWS), PLATE_COLUMNS), np.nan)
    residuals[well_indices] = densities.flatten().to_numpy()
    plate_medians = _fast_nanmedian(residuals.reshape(len(well_counts), 1, -1), axis=2)
    for _ in range(POLISH_SWEEPS):
        residuals -= _fast_nanmedian(residuals, axis=2)
        residuals -= _fast_nanmedian(residuals, axis=1)
    corrected_od = (residuals + plate_medians)[well_indices]
    corrected_od[np.abs(corrected_od) <= _ZERO_TOLERANCE] = 0.0
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(well_counts)]), corrected_od
    )


def _fast_nanmedian(values: np.ndarray, axis: int) -> np.ndarray:
    """Like ``np.nanmedian``, but several times faster on short axes. Relies on NaN sorting last."""
    sorted_values = np.sort(values, axis=axis)
    valid_counts = np.count_nonzero(~np.isnan(values), axis=axis, keepdims=True)
    return (
        np.take_along_axis(sorted_values, (valid_counts - 1) // 2, axis)
        + np.take_along_axis(sorted_values, valid_counts // 2, axis)
    ) / 2
