"""Window computations over ordered groups that are too large for one task.

A standard window sends a whole group to one task. :func:`scan` splits each group into *spans* of consecutive rows
and evaluates the window per span. A second window runs over one summary row per span, and its results are
joined back to each span's rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from assayline.functions.arrays import take_last_rows
from assayline.scratch import materialize

_SPAN = "_span"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows that can be merged from per-span partial aggregates."""

    over_rows: Callable[[WindowSpec], Column]
    """Computes the running aggregate within a span."""
    summary: Callable[[Column], Column]
    """Computes the partial aggregate of a whole span, given the rows' sort key."""
    over_spans: Callable[[Column, WindowSpec], Column]
    """Combines the partial aggregates of the preceding spans."""
    merge: Callable[[Column, Column], Column]
    """Merges the result within the span with that of the preceding spans (null if there are none)."""
    backwards: bool = False


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> RunningAggregate:
    """Sum ``value`` over the preceding rows of the group, returning 0 for the first row."""
    return RunningAggregate(
        over_rows=lambda window: F.sum(value).over(_preceding_frame(window)),
        summary=lambda _: F.sum(value),
        over_spans=lambda totals, window: F.sum(totals).over(_preceding_frame(window)),
        merge=lambda local, prefix: F.coalesce(local, F.lit(0))
        + F.coalesce(prefix, F.lit(0)),
    )


def count_before() -> RunningAggregate:
    """Count the preceding rows of the group, giving each row's zero-based position."""
    return sum_before(F.lit(1))


def last_before(value: Column) -> RunningAggregate:
    """Find the last non-null ``value`` in the preceding rows of the group."""
    return RunningAggregate(
        over_rows=lambda window: F.last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summary=lambda order: F.max_by(value, F.when(value.isNotNull(), order)),
        over_spans=lambda values, window: F.last(values, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        merge=F.coalesce,
    )


def first_after(value: Column) -> RunningAggregate:
    """Find the first non-null ``value`` in the following rows of the group."""
    return replace(
        last_before(value),
        summary=lambda order: F.min_by(value, F.when(value.isNotNull(), order)),
        backwards=True,
    )


def values_before(value: Column, count: int) -> RunningAggregate:
    """Collect the non-null ``value`` of up to ``count`` immediately preceding rows, earliest first."""

    def summarize_span(order: Column) -> Column:
        sorted_entries = F.sort_array(
            F.collect_list(F.struct(order.alias("order"), value.alias("value")))
        )
        return take_last_rows(sorted_entries["value"], count)

    return RunningAggregate(
        over_rows=lambda window: F.collect_list(value).over(
            window.rowsBetween(-count, -1)
        ),
        summary=summarize_span,
        over_spans=lambda tails, window: take_last_rows(
            F.flatten(F.collect_list(tails).over(window.rowsBetween(-count, -1))), count
        ),
        merge=lambda local, prefix: take_last_rows(
            F.concat(F.coalesce(prefix, F.array()), local), count
        ),
    )


def with_range_spans(
    df: DataFrame, by: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Range-partition the rows into spans of roughly equal size and add the partition ID as ``output_col``.

    Spark resamples the range boundaries for every plan, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*by, *order).withColumn(
            output_col, F.spark_partition_id()
        )
    )


def scan(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    span: Column | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, grouping on ``by`` and sorting ascending on the unique ``order``.

    ``span`` must be non-decreasing in ``order`` and cover a bounded number of a group's rows, such as a line number
    divided by a constant. If it is omitted, span boundaries are found by sampling.
    """
    bucketed_df = (
        with_range_spans(df, by, order, _SPAN)
        if span is None
        else df.withColumn(_SPAN, span)
    )
    key_cols = [*by, _SPAN]

    def build_window(
        partition_cols: Sequence[str], sort_cols: Sequence[str], agg: RunningAggregate
    ) -> WindowSpec:
        return Window.partitionBy(*partition_cols).orderBy(
            *map(F.desc if agg.backwards else F.asc, sort_cols)
        )

    summaries = bucketed_df.groupBy(*key_cols).agg(
        *(agg.summary(F.struct(*order)).alias(name) for name, agg in aggregates.items())
    )
    prefixes = summaries.select(
        *(F.col(name).alias(f"_key_{name}") for name in key_cols),
        *(
            agg.over_spans(F.col(name), build_window(by, [_SPAN], agg)).alias(
                f"_far_{name}"
            )
            for name, agg in aggregates.items()
        ),
    ).dropna(how="all", subset=[f"_far_{name}" for name in aggregates])
    joined_df = bucketed_df.join(
        prefixes,
        [F.col(name).eqNullSafe(F.col(f"_key_{name}")) for name in key_cols],
        "left",
    )
    return joined_df.select(
        *df.columns,
        *(
            agg.merge(
                agg.over_rows(build_window(key_cols, order, agg)), F.col(f"_far_{name}")
            ).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def number_rows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    output_col: str,
    span: Column | None = None,
) -> DataFrame:
    """Add consecutive, zero-based row numbers within each group."""
    return scan(df, by, order, span, **{output_col: count_before()})


def position_bucket(position: Column | str, bucket_size: int) -> Column:
    """Return the bucket index of ``position`` by integer division. Exact for any 64-bit integer."""
    return F.call_function("div", position, F.lit(bucket_size))
