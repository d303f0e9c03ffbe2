"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.operators.ordering import scan, sum_before
from assayline.operators.stacking import union_tables
from assayline.scratch import materialize

MAX_VALUES_IN_TASK = 100_000


def compute_exact_medians(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    output_col: str,
    max_values: int = MAX_VALUES_IN_TASK,
) -> DataFrame:
    """Return each group's ``count`` and median (``output_col``), averaging the two middle values for an even count.

    Spark's built-in median holds a group's values in one task's memory, so it is only used for groups of up to
    ``max_values`` rows. Larger groups are ranked across tasks. Keys and values must not be null.
    """
    large_groups = materialize(
        df.groupBy(*by).count().filter(F.col("count") > max_values)
    )
    if large_groups.isEmpty():
        return _compute_medians_in_memory(df, by, value_col, output_col)
    small_group_rows = df.join(large_groups, list(by), "left_anti")
    return union_tables(
        _compute_medians_in_memory(small_group_rows, by, value_col, output_col),
        _compute_medians_by_rank(
            df.join(large_groups, list(by)), by, value_col, output_col
        ),
    )


def _compute_medians_in_memory(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    return df.groupBy(*by).agg(
        F.count("*").alias("count"), F.median(value_col).alias(output_col)
    )


def _compute_medians_by_rank(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Average the middle values: those for which at most half of the group is smaller and at most half is greater."""
    frequencies = df.groupBy(*by, "count", value_col).agg(
        F.count("*").alias("frequency")
    )
    ranked_df = scan(
        frequencies, by, [value_col], smaller=sum_before(F.col("frequency"))
    )
    greater_count = F.col("count") - F.col("smaller") - F.col("frequency")
    middle_values = ranked_df.filter(
        2 * F.greatest("smaller", greater_count) <= F.col("count")
    )
    return middle_values.groupBy(*by, "count").agg(F.avg(value_col).alias(output_col))
