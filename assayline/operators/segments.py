"""Process tagged records that arrive as unordered lines, in exports of arbitrary length.

A single shuffle groups the lines into *segments*: sorted arrays that each cover a fixed range of line numbers. This
distributes a long export across many tasks. Context from neighbouring segments is computed with a window
over one small summary row per segment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from assayline.functions.arrays import take_last_rows
from assayline.operators.ordering import position_bucket
from assayline.operators.records import (
    RecordLayout,
    chunk_records,
    misalignment_reason,
    has_periodic_tags,
)

SEGMENT_LINES = 8192


def group_into_segments(
    records: DataFrame, by: Sequence[str], segment_lines: int = SEGMENT_LINES
) -> DataFrame:
    """Collect the ``record`` column into one sorted ``records`` array per group and ``segment``.

    Lines are deduplicated before the shuffle, so a segment never exceeds ``segment_lines`` records.
    """
    # A non-nullable key stops a downstream join from pushing a null filter here, so all consumers reuse one shuffle.
    segment = F.coalesce(
        position_bucket(F.col("record.line_no"), segment_lines), F.lit(0)
    ).alias("segment")
    return records.groupBy(*by, segment).agg(
        F.sort_array(F.collect_set("record")).alias("records")
    )


def segment_window(export_col: str) -> WindowSpec:
    return Window.partitionBy(export_col).orderBy("segment")


def compute_segment_context(
    segments: DataFrame, export_col: str, layout: RecordLayout
) -> DataFrame:
    """Return each segment's context within its export; see :func:`with_segment_context`."""
    summaries = segments.withColumns(summarize_segment(F.col("records"), layout))
    return with_segment_context(summaries, export_col, layout).select(
        export_col, "segment", "offset", "before", "after", "reason"
    )


def summarize_segment(records: Column, layout: RecordLayout) -> dict[str, Column]:
    """Return a segment's compact summary columns, used to compute context across segments."""
    size = layout.block_size
    return {
        "count": F.array_size(records),
        "head": F.slice(records, 1, size),
        "tail": take_last_rows(records, size),
        "repeating": has_periodic_tags(records, size),
    }


def with_segment_context(
    summaries: DataFrame, export_col: str, layout: RecordLayout
) -> DataFrame:
    """Add context columns to segment summaries. Segments must not be empty.

    ``offset`` counts the preceding records, ``before`` and ``after`` hold up to one block of neighbouring records,
    and ``reason`` gives the misalignment reason for the whole export, or null if it is aligned.
    """
    size = layout.block_size
    window = segment_window(export_col)
    context_df = summaries.withColumns(
        {
            "offset": F.sum("count").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )
            - F.col("count"),
            "before": take_last_rows(
                F.flatten(F.collect_list("tail").over(window.rowsBetween(-size, -1))),
                size,
            ),
            "after": F.slice(
                F.flatten(F.collect_list("head").over(window.rowsBetween(1, size))),
                1,
                size,
            ),
        }
    )
    export_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_periodic = F.col("repeating") & has_periodic_tags(
        F.concat("before", "head"), size
    )
    reason = misalignment_reason(
        F.sum("count").over(export_window),
        F.bool_and(is_periodic).over(export_window),
        size,
    )
    return context_df.withColumn("reason", reason)


def explode_complete_blocks(segments: DataFrame, size: int) -> DataFrame:
    """Return one row for each block that ends in a segment's ``records``, adding ``block_no`` and ``block``.

    Requires the ``offset`` and ``before`` columns, since the first block may start in an earlier segment.
    """
    carryover_records = take_last_rows(
        F.col("before"), (F.col("offset") % size).cast("int")
    )
    blocks = chunk_records(F.col("_aligned"), size)
    return (
        segments.withColumn("_aligned", F.concat(carryover_records, "records"))
        .select(*segments.columns, F.posexplode(blocks).alias("block_no", "block"))
        .withColumn("block_no", position_bucket("offset", size) + F.col("block_no"))
    )
