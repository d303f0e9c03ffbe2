"""Read the history tables and parse their string columns for use in reports and merges."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.feeds import ENROLLMENT
from assayline.functions.values import barcode, call, trim_upper, control_type, numeric
from assayline.operators.keyed import get_max_row_per_key
from assayline.operators.validation import LOAD_TIME_COLUMN, filter_not_null
from assayline.sources.tables import read_table


def load_plate_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plate history, adding ``barcode``, ``control``, ``call``, ``density`` and ``ratio`` (null if unparseable)."""
    return read_table(spark, data_dir, "plate_history").withColumns(
        {
            "barcode": barcode("patient_id"),
            "control": control_type("patient_id"),
            "call": call("well_result"),
            "density": numeric(F.col("od")),
            "ratio": numeric(F.col("s_co")),
        }
    )


def load_reader_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reader history, adding ``barcode``, ``call`` and ``ratio`` (null if unparseable)."""
    return read_table(spark, data_dir, "reader_history").withColumns(
        {
            "barcode": barcode("sample_id"),
            "call": call("cutoff_result"),
            "ratio": numeric(F.col("s_co")),
        }
    )


def with_barcode(df: DataFrame, sample_column: str = "sample_id") -> DataFrame:
    """Prepend a ``barcode`` column and drop rows without a valid barcode."""
    return filter_not_null(
        df.select(barcode(sample_column).alias("barcode"), "*"), "barcode"
    )


def load_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the enrollment history rows that have a valid ``barcode``."""
    return with_barcode(read_table(spark, data_dir, "enrollment_history"))


def get_latest_enrollments(df: DataFrame) -> DataFrame:
    """Return the most recently loaded row per barcode, breaking ties deterministically by greatest column values."""
    return get_max_row_per_key(df, ["barcode"], [LOAD_TIME_COLUMN, *ENROLLMENT.columns])


def excludes_all_tests() -> Column:
    """Return whether an enrollment row excludes its sample from all tests."""
    return trim_upper("all_tests_excluded").eqNullSafe("YES")
