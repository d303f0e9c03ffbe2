"""Predict whether an initially reactive result will be confirmed, to rank the pending retests."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.feeds import RUN_KEY
from assayline.functions.values import is_well
from assayline.operators.keyed import sort_merge_join
from assayline.operators.stacking import union_tables
from assayline.plans.analysis.assays import (
    CONFIRMED,
    NOT_RETESTED,
    find_initially_reactive,
    is_reactive,
)
from assayline.plans.analysis.plates import adjacent_wells, well_number
from assayline.plans.history import load_plate_wells
from assayline.scratch import materialize

FEATURES = ("log_ratio", "log_ratio_squared", "flagged", "log_neighbour_ratio")

# Retested samples whose barcode ends in one of these digits are held out of training.
_TEST_SPLIT_DIGITS = ("0", "1", "2")
_RATIO_RANGE = (0.1, 100.0)
_RIDGE_PENALTY = 1e-3
_MIN_PROBABILITY = 1e-6


def build_case_features(wells: DataFrame) -> DataFrame:
    """Return the ``outcome`` and first-run :data:`FEATURES` for each initially reactive barcode and assay.

    A weak signal, an instrument flag, or a strongly reactive adjacent well each suggests a false positive.
    """
    cases = (
        find_initially_reactive(wells)
        .filter(F.col("first_s_co").isNotNull())
        .select("*", "first_run.*")
    )
    well_no = F.when(is_well(F.col("well")), well_number(F.col("well"))).alias("number")
    reactive = materialize(
        wells.filter(is_reactive()).select(
            *RUN_KEY, "barcode", "assay", "flag", "ratio", well_no
        )
    )
    neighbour_ratios = (
        reactive.select(
            *RUN_KEY,
            "ratio",
            F.explode(adjacent_wells(F.col("number"))).alias("number")
        )
        .groupBy(*RUN_KEY, "number")
        .agg(F.max("ratio").alias("neighbour_ratio"))
    )
    flagged = F.bool_or(F.col("flag").isNotNull()).alias("flagged")
    sample_wells = reactive.groupBy(*RUN_KEY, "number", "barcode", "assay").agg(flagged)
    run_features = (
        sort_merge_join(sample_wells, neighbour_ratios, [*RUN_KEY, "number"], "left")
        .groupBy(*RUN_KEY, "barcode", "assay")
        .agg(
            F.bool_or("flagged").alias("flagged"),
            F.max("neighbour_ratio").alias("neighbour_ratio"),
        )
    )
    min_ratio, max_ratio = map(F.lit, _RATIO_RANGE)
    log_ratio = F.log(F.least(F.greatest("first_s_co", min_ratio), max_ratio))
    return sort_merge_join(cases, run_features, [*RUN_KEY, "barcode", "assay"]).select(
        "barcode",
        "assay",
        "outcome",
        log_ratio.alias("log_ratio"),
        (log_ratio * log_ratio).alias("log_ratio_squared"),
        F.col("flagged").cast("double"),
        F.log(F.least(F.greatest("neighbour_ratio", F.lit(1.0)), max_ratio)).alias(
            "log_neighbour_ratio"
        ),
    )


def predict_confirmation(training_cases: DataFrame, cases: DataFrame) -> DataFrame:
    """Fit a ridge logistic regression on ``training_cases`` and add the confirmation ``probability`` to ``cases``."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    examples = training_cases.select(
        *FEATURES, (F.col("outcome") == CONFIRMED).cast("long").alias("label")
    )
    # One all-zero example per class keeps the coefficients finite when the training set is small or has only one class.
    labels = training_cases.sparkSession.range(2, numPartitions=1).toDF("label")
    smoothing_examples = labels.withColumns(dict.fromkeys(FEATURES, F.lit(0.0)))
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_RIDGE_PENALTY, tol=1e-3
    )
    model = regression.fit(
        assembler.transform(union_tables(examples, smoothing_examples))
    )
    probability = F.least(
        F.greatest("prediction", F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    return model.transform(assembler.transform(cases)).select(
        *cases.columns, probability.alias("probability")
    )


def retest_confirmation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the confirmation probability for samples pending a retest and for a held-out test set."""
    is_held_out = F.right("barcode", F.lit(1)).isin(*_TEST_SPLIT_DIGITS)
    case_set = F.when(F.col("outcome") == NOT_RETESTED, "pending").when(
        is_held_out, "test"
    )
    cases = materialize(
        build_case_features(load_plate_wells(spark, data_dir)).withColumn(
            "case_set", case_set
        )
    )
    scored = predict_confirmation(
        cases.filter(F.col("case_set").isNull()),
        cases.filter(F.col("case_set").isNotNull()),
    )
    return scored.select("barcode", "assay", "case_set", "outcome", "probability")
