"""Models of the log-transformed signal-to-cutoff ratio."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.operators.validation import filter_not_null
from assayline.plans.history import load_plate_wells, load_reader_readings
from assayline.scratch import materialize

MIN_PAIRS = 3
MIN_STDDEV = 0.01

_MAX_ITERATIONS = 500
_CONVERGENCE_TOLERANCE = 1e-12
_MIN_WEIGHT = 1e-12
# Ratios have at most nine digits on either side of the decimal point, so this width gives under 42,000 bins per assay.
_BIN_WIDTH = 0.001
# Means of identical log values may differ because of floating-point rounding.
_EQUALITY_TOLERANCE = 1e-12
_MIXTURE_COLUMNS = ("low_mean", "low_sd", "high_mean", "high_sd", "high_weight")


def _filter_positive_ratios(df: DataFrame, *required_columns: str) -> DataFrame:
    return filter_not_null(df, "barcode", *required_columns).where(F.col("ratio") > 0)


def reader_plate_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression per assay of each sample's mean plate log ratio on its mean reader log ratio."""
    mean_log_ratio = F.avg(F.log("ratio"))
    wells = load_plate_wells(spark, data_dir)
    readings = load_reader_readings(spark, data_dir)
    reader_means = (
        _filter_positive_ratios(readings)
        .groupBy("barcode")
        .agg(mean_log_ratio.alias("x"))
    )
    plate_means = (
        _filter_positive_ratios(wells, "assay")
        .groupBy("barcode", "assay")
        .agg(mean_log_ratio.alias("y"))
    )
    moments = (
        plate_means.join(reader_means, "barcode")
        .groupBy("assay")
        .agg(
            F.count("*").alias("pair_count"),
            F.least(F.max("x") - F.min("x"), F.max("y") - F.min("y")).alias(
                "least_range"
            ),
            F.avg("x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
            F.var_pop("x").alias("var_x"),
            F.var_pop("y").alias("var_y"),
            F.covar_pop("x", "y").alias("covariance"),
        )
    )
    slope = F.col("covariance") / F.col("var_x")
    explained_variance = slope * F.col("covariance")
    return moments.where(
        (F.col("pair_count") >= MIN_PAIRS)
        & (F.col("least_range") > _EQUALITY_TOLERANCE)
    ).select(
        "assay",
        "pair_count",
        slope.alias("slope"),
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        (explained_variance / F.col("var_y")).alias("r_squared"),
        F.sqrt(F.greatest(F.col("var_y") - explained_variance, F.lit(0.0))).alias(
            "rmse"
        ),
    )


def ratio_mixture_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component Gaussian mixture (negative and reactive populations) to each assay's log ratios.

    Spark aggregates each assay into a fine-grained histogram of bounded size, so expectation-maximization needs no
    further passes over the data. The reported log-likelihood is computed from the exact values.
    """
    ratio_counts = materialize(
        _filter_positive_ratios(load_plate_wells(spark, data_dir), "assay")
        .groupBy("assay", "ratio")
        .count()
        .withColumn("x", F.log("ratio"))
    )
    x, count = F.col("x"), F.col("count")
    mixtures = materialize(
        ratio_counts.groupBy("assay", F.floor(x / _BIN_WIDTH).alias("bin"))
        .agg(
            F.sum(count).alias("n"),
            F.sum(count * x).alias("sum_x"),
            F.sum(count * x * x).alias("sum_xx"),
            F.count("*").alias("ratios"),
        )
        .groupBy("assay")
        .applyInPandas(
            _fit_mixture,
            "assay string, " + ", ".join(f"{name} double" for name in _MIXTURE_COLUMNS),
        )
    )
    low_log_density = _log_density(
        x, F.col("low_mean"), F.col("low_sd"), 1 - F.col("high_weight")
    )
    high_log_density = _log_density(
        x, F.col("high_mean"), F.col("high_sd"), F.col("high_weight")
    )
    mixture_log_density = F.greatest(low_log_density, high_log_density) + F.log1p(
        F.exp(-F.abs(low_log_density - high_log_density))
    )
    return (
        ratio_counts.join(mixtures, "assay")
        .groupBy("assay", *_MIXTURE_COLUMNS)
        .agg(
            F.sum(count).alias("value_count"),
            (F.sum(count * mixture_log_density) / F.sum(count)).alias(
                "mean_log_likelihood"
            ),
        )
        .select("assay", "value_count", *_MIXTURE_COLUMNS, "mean_log_likelihood")
    )


def _log_density(x: Column, mean: Column, stddev: Column, weight: Column) -> Column:
    return (
        F.log(weight / (stddev * math.sqrt(2 * math.pi)))
        - ((x - mean) / stddev) ** 2 / 2
    )


def _fit_mixture(bins: pd.DataFrame) -> pd.DataFrame:
    """Fit one assay's mixture, initialized by splitting at the cutoff. Each side needs at least two distinct ratios."""
    bins = bins.sort_values("bin")
    responsibilities = np.array([bins["bin"] < 0, bins["bin"] >= 0], dtype=float)
    if (responsibilities @ bins["ratios"].to_numpy() < 2).any():
        return pd.DataFrame()
    sums = bins[["n", "sum_x", "sum_xx"]].to_numpy(dtype=float)
    n = sums[:, 0]
    mean_x = sums[:, 1] / sums[:, 0]
    mean_xx = sums[:, 2] / sums[:, 0]
    log_likelihood = -np.inf
    for _ in range(_MAX_ITERATIONS):
        counts, sum_x, sum_xx = (responsibilities @ sums).T[:, :, None]
        counts = np.maximum(counts, _MIN_WEIGHT * n.sum())
        weight = counts / counts.sum()
        mean = sum_x / counts
        variance = np.maximum(sum_xx / counts - mean**2, MIN_STDDEV**2)
        log_densities = np.log(weight / np.sqrt(variance)) - (
            mean_xx - 2 * mean * mean_x + mean**2
        ) / (2 * variance)
        mixture_log_density = np.logaddexp(*log_densities)
        responsibilities = np.exp(log_densities - mixture_log_density)
        prev_log_likelihood = log_likelihood
        log_likelihood = np.average(mixture_log_density, weights=n)
        if log_likelihood - prev_log_likelihood < _CONVERGENCE_TOLERANCE:
            break
    low, high = np.argsort(mean[:, 0])
    stddev = np.maximum(np.sqrt(variance[:, 0]), MIN_STDDEV)
    params = mean[low, 0], stddev[low], mean[high, 0], stddev[high], weight[high, 0]
    return pd.DataFrame(
        [(bins["assay"].iloc[0], *params)], columns=["assay", *_MIXTURE_COLUMNS]
    )
