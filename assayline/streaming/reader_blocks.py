"""Assemble reader samples from a stream of lines that may be late, duplicated or split across batches.

Keyed state would send all lines of an unbounded export to a single task, so state is stored in two tables instead:

* ``progress`` has one row per export: the number of completed blocks and the line where the next block can start;
* ``waiting`` buffers the remaining lines as segments. These belong to an incomplete block or follow a gap.

Lines are only shuffled by export and segment. Each batch uses segment sizes to determine which segments to process,
so the backlog after a gap is neither read nor rewritten until the gap may have been filled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from assayline.feeds import READER, READER_EXPORT
from assayline.functions.arrays import take_last_rows
from assayline.operators.keyed import get_max_row_per_key
from assayline.operators.ordering import position_bucket
from assayline.operators.records import is_block_record, pivot_blocks
from assayline.operators.segments import (
    SEGMENT_LINES,
    explode_complete_blocks,
    group_into_segments,
    segment_window,
)
from assayline.operators.stacking import union_tables
from assayline.plans.parsing.reader_lines import BLOCK_SIZE, parse_line_records
from assayline.scratch import materialize, releasing_scratch
from assayline.sinks.table import Table
from assayline.storage import join
from assayline.streaming.runner import batch_load_id

_SEGMENT_KEY = ["export_id", "segment"]
# State is partitioned by groups of adjacent export IDs. A ``shelf`` partition holds a few segments per export in a group.
_EXPORTS_PER_GROUP = 4096
_GROUPS = 64
_SEGMENTS_PER_SHELF = 16


@dataclass(frozen=True)
class BlockAssembly:
    """The job's output and state tables. ``blocks`` receives each sample once, with the ``last_line`` of its block."""

    blocks: Table
    progress: Table
    waiting: Table
    segment_lines: int = SEGMENT_LINES

    @classmethod
    def under(
        cls, spark: SparkSession, folder: str, segment_lines: int = SEGMENT_LINES
    ) -> "BlockAssembly":
        partition_columns = {
            "blocks": None,
            "progress": "export_group",
            "waiting": "shelf",
        }
        return cls(
            *(
                Table(spark, join(folder, name), column)
                for name, column in partition_columns.items()
            ),
            segment_lines,
        )

    def assemble(self, lines: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of ``export_id``, ``line_no`` and ``line_text``."""
        return parse_line_records(lines).writeStream.foreachBatch(self.add_batch)

    def add_batch(self, records: DataFrame, batch_id: int) -> None:
        """Process a batch. Each write only needs state that a later one replaces, so a replay can resume after any."""
        load_id = batch_load_id(records, batch_id)
        with releasing_scratch():
            incoming = materialize(
                _to_stored_segments(
                    group_into_segments(records, ["export_id"], self.segment_lines)
                )
            )
            work_list = materialize(self._work_list(incoming))
            partitions = self.waiting.partitions_of(work_list)
            grouped = union_tables(
                incoming, self.waiting.read(incoming.schema, partitions)
            ).groupBy(*_SEGMENT_KEY)
            merged = grouped.agg(
                F.sort_array(F.flatten(F.collect_list("records"))).alias("records")
            )
            pending = materialize(
                _deduplicate_pending_records(
                    merged.join(work_list, _SEGMENT_KEY, "left")
                )
            )

            completed_blocks = self.blocks.append(
                _get_complete_blocks(pending.filter("reachable")), load_id
            )
            new_progress = completed_blocks.groupBy(
                "export_id", _export_group().alias("export_group")
            ).agg(
                (F.max("last_line") + 1).alias("next_line"),
                (F.max("block_no") + 1).alias("next_block"),
            )
            self.progress.rewrite(
                new_progress,
                lambda existing: get_max_row_per_key(
                    union_tables(existing, new_progress), ["export_id"], ["next_line"]
                ),
                load_id,
            )
            segment_progress = work_list.select(*_SEGMENT_KEY).join(
                new_progress, "export_id"
            )
            remaining = _deduplicate_pending_records(
                pending.select(*_SEGMENT_KEY, "records").join(
                    segment_progress, _SEGMENT_KEY, "left"
                )
            )
            self.waiting.replace(
                _to_stored_segments(remaining).filter("lines > 0"), load_id, partitions
            )
        self.progress.expire()
        self.waiting.expire()

    def _work_list(self, incoming: DataFrame) -> DataFrame:
        """Return segments that have new lines or are ``reachable`` (no known gap), with their export's progress."""
        buffered = self.waiting.read(incoming.schema).join(
            incoming, "export_id", "left_semi"
        )
        grouped = union_tables(
            incoming.withColumn("is_new", F.lit(True)), buffered
        ).groupBy(*_SEGMENT_KEY, "shelf")
        progress = self.progress.read(
            "export_id bigint, next_line bigint, next_block bigint"
        )
        required_lines = F.col("segment") * self.segment_lines - F.col("next_line")
        capacity = F.greatest(
            F.least(required_lines, F.lit(0)) + self.segment_lines, F.lit(0)
        )
        preceding_window = segment_window("export_id").rowsBetween(
            Window.unboundedPreceding, -1
        )
        return (
            grouped.agg(
                F.sum("lines").alias("lines"), F.bool_or("is_new").alias("is_new")
            )
            .join(progress, "export_id", "left")
            .fillna(0, ["next_line", "next_block"])
            .withColumn(
                "reachable",
                F.coalesce(
                    F.sum(F.least("lines", capacity)).over(preceding_window), F.lit(0)
                )
                >= required_lines,
            )
            .filter("reachable OR is_new")
            .select(*_SEGMENT_KEY, "shelf", "next_line", "next_block", "reachable")
        )


def _export_group() -> Column:
    return F.pmod(position_bucket("export_id", _EXPORTS_PER_GROUP), F.lit(_GROUPS))


def _to_stored_segments(segments: DataFrame) -> DataFrame:
    partition_key = F.concat_ws(
        "_", _export_group(), position_bucket("segment", _SEGMENTS_PER_SHELF)
    )
    return segments.select(
        *_SEGMENT_KEY,
        "records",
        F.array_size("records").alias("lines"),
        partition_key.alias("shelf"),
    )


def _deduplicate_pending_records(segments: DataFrame) -> DataFrame:
    """Deduplicate the sorted records by line number and drop those before ``next_line``."""

    def should_keep(record: Column, index: Column) -> Column:
        is_duplicate = record["line_no"].eqNullSafe(
            F.get("records", index - 1)["line_no"]
        )
        return (record["line_no"] >= F.coalesce("next_line", F.lit(0))) & ~is_duplicate

    return segments.withColumn("records", F.filter("records", should_keep))


def _get_complete_blocks(segments: DataFrame) -> DataFrame:
    """Return the complete blocks in the contiguous lines starting at each export's ``next_line``."""
    summaries = segments.withColumn(
        "kept", _filter_block_records(F.col("records"))
    ).select(
        *_SEGMENT_KEY,
        F.array_size("records").alias("lines"),
        F.array_size("kept").alias("count"),
        take_last_rows(F.col("kept"), BLOCK_SIZE).alias("tail"),
    )
    running_window = segment_window("export_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    lookback_window = segment_window("export_id").rowsBetween(-BLOCK_SIZE, -1)
    context = (
        summaries.withColumn(
            "lines_before", F.sum("lines").over(running_window) - F.col("lines")
        )
        .filter(F.col("count") > 0)
        .withColumn(
            "records_before", F.sum("count").over(running_window) - F.col("count")
        )
        .withColumn(
            "before",
            take_last_rows(
                F.flatten(F.collect_list("tail").over(lookback_window)), BLOCK_SIZE
            ),
        )
    )
    first_line = F.col("next_line") + F.col("lines_before")
    contiguous_records = _filter_block_records(
        F.filter(
            "records", lambda record, index: record["line_no"] == first_line + index
        )
    )
    with_offsets = segments.join(context, _SEGMENT_KEY).withColumns(
        {
            "records": contiguous_records,
            "offset": F.col("next_block") * BLOCK_SIZE + F.col("records_before"),
        }
    )
    blocks = explode_complete_blocks(with_offsets, BLOCK_SIZE).select(
        "export_id", "block_no", "block"
    )
    last_line = F.element_at("block", -1)["line_no"].alias("last_line")
    return pivot_blocks(blocks, READER_EXPORT).select(
        "export_id", "block_no", *READER.columns, last_line
    )


def _filter_block_records(records: Column) -> Column:
    return F.filter(records, lambda record: is_block_record(record, READER_EXPORT))
