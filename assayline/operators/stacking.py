"""Union tables and add the template and placeholder rows that some downstream consumers expect."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def prepend_template_row(
    df: DataFrame, template: Mapping[str, str], position_col: str
) -> DataFrame:
    """Insert a ``template`` row at position -1 before each row whose ``position_col`` is 0. Does not shuffle."""
    overrides = {**template, position_col: -1}
    original_row = F.struct(*df.columns)
    template_row = F.struct(
        *(
            F.lit(overrides[name]).alias(name) if name in overrides else name
            for name in df.columns
        )
    )
    return df.select(
        F.inline(
            F.when(
                F.col(position_col) == 0, F.array(template_row, original_row)
            ).otherwise(F.array(original_row))
        )
    )


def with_placeholders(
    df: DataFrame, groups: DataFrame, key_cols: Sequence[str], fill_value: str = " "
) -> DataFrame:
    """Cast non-key columns to string and add a row of ``fill_value`` for each of the ``groups`` missing from ``df``."""
    value_cols = [name for name in df.columns if name not in key_cols]
    empty_groups = (
        groups.select(*key_cols)
        .distinct()
        .join(df.select(*key_cols).distinct(), list(key_cols), "left_anti")
    )
    return union_tables(
        df.withColumns({name: F.col(name).cast("string") for name in value_cols}),
        empty_groups.withColumns({name: F.lit(fill_value) for name in value_cols}),
    )


def placeholder_row(df: DataFrame, fill_value: str = " ") -> DataFrame:
    """Return a single row with every column of ``df`` set to the string ``fill_value``."""
    return df.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(fill_value).alias(name) for name in df.columns)
    )
