"""Deduplication, filtering and joins on keys that may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.operators.bloom import bloom_filter_rows
from assayline.operators.ordering import position_bucket

_NUM_ID_RANGES = 64


def get_max_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by ``order``, then by the other columns left to right. Nulls sort lowest."""
    return _get_extreme_row_per_key(df, key_cols, order, F.max)


def get_min_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the minimum row per key by ``order``, then by the other columns left to right. Nulls sort lowest."""
    return _get_extreme_row_per_key(df, key_cols, order, F.min)


def _get_extreme_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str], agg_func
) -> DataFrame:
    """Select one row per key. Uses an aggregate instead of a window, so each task shuffles at most one row per key."""
    sort_cols = [
        *order,
        *(name for name in df.columns if name not in key_cols and name not in order),
    ]
    selected_df = df.groupBy(*key_cols).agg(
        agg_func(F.struct(*sort_cols)).alias("_row")
    )
    return selected_df.select(*key_cols, "_row.*").select(*df.columns)


def sort_merge_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Force a sort-merge join of two DataFrames that both grow with the input, so neither is broadcast.

    Without the hint, the planner estimates size from the compressed source files and may mistake millions of keys
    for a few megabytes. The broadcast hash table would then be built in one process and held by every task.
    """
    return left_df.join(right_df.hint("merge"), list(join_keys), how)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    bounded: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key, but any number of keys.

    Adaptive query execution splits skewed partitions of ``df``, but only if both join sides come directly from a
    shuffle, which a lookup aggregated on the join key does not. Rebalancing the lookup restores that plan shape.

    A ``bounded`` lookup, which stays small regardless of input size, is broadcast instead.
    """
    if bounded:
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return sort_merge_join(df, lookup_df.hint("rebalance"), join_keys, how)


def repartition_and_aggregate(
    df: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a join result by a finer-grained key than the join key, forcing a separate shuffle.

    Spark would otherwise reuse the join's partitioning, which prevents it from splitting skewed join partitions.
    """
    return (
        df.groupBy(F.struct(*key_cols).alias("_key"))
        .agg(*aggregates)
        .select("_key.*", "*")
        .drop("_key")
    )


def upsert(
    current_df: DataFrame, incoming_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the incoming rows plus the unmatched current rows. Rows with a null key column are never replaced."""
    unmatched_df = lookup_join(
        current_df, incoming_df.select(*key_cols), key_cols, "left_anti"
    )
    return unmatched_df.unionByName(incoming_df).select(*current_df.columns)


def filter_new_rows(
    incoming_df: DataFrame, current_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``current_df``, using null-safe equality.

    A Bloom filter on the incoming keys drops nearly all non-matching current rows before the shuffle, so a small batch
    costs one narrow scan regardless of history size. ``incoming_df`` is read twice.
    """
    candidates = bloom_filter_rows(current_df.select(*key_cols), incoming_df, key_cols)
    existing_keys = candidates.select(
        *(F.col(name).alias(f"_seen_{name}") for name in key_cols)
    ).distinct()
    return incoming_df.join(
        existing_keys,
        [F.col(name).eqNullSafe(F.col(f"_seen_{name}")) for name in key_cols],
        "left_anti",
    )


def filter_by_id_ranges(
    df: DataFrame, selected_df: DataFrame, id_col: str
) -> DataFrame:
    """Filter on the integer ``id_col`` to a few dozen ranges that tightly cover the materialized ``selected_df``.

    Unlike a join, this predicate is pushed down to the scan, so the rest of a large table is never read.
    """
    min_id, max_id = selected_df.agg(F.min(id_col), F.max(id_col)).first()
    if min_id is None:
        return df.filter(F.lit(False))
    ranges = (
        selected_df.groupBy(
            position_bucket(id_col, (max_id - min_id) // _NUM_ID_RANGES + 1)
        )
        .agg(F.min(id_col), F.max(id_col))
        .collect()
    )
    return df.filter(
        " OR ".join(
            f"{id_col} >= {low} AND {id_col} <= {high}"
            for _, low, high in sorted(ranges)
        )
    )
