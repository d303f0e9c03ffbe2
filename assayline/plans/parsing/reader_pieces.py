"""Parse reader export files that may be too large for one task.

Files are read twice in chunks (see :mod:`~assayline.sources.pieces`), and their lines are never shuffled or persisted.
The first pass produces one small summary per chunk. Running sums over the summaries number the lines and records,
carry over the records that start each chunk's first block, and detect misaligned exports. The second pass parses the
valid exports. If quoted fields may contain line breaks, an extra initial pass aligns chunks to record boundaries.
"""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.feeds import READER, READER_EXPORT
from assayline.functions.arrays import pushdown_barrier
from assayline.functions.text import record_start_lines
from assayline.operators.records import (
    RecordLayout,
    is_block_record,
    pivot_blocks,
    build_tagged_record,
)
from assayline.operators.segments import (
    explode_complete_blocks,
    segment_window,
    summarize_segment,
    with_segment_context,
)
from assayline.operators.stacking import union_tables
from assayline.plans.parsing.routing import with_lines
from assayline.scratch import materialize
from assayline.sinks.quarantine import build_file_quarantine_entries
from assayline.sinks.table import Table
from assayline.sources.inbox import with_text
from assayline.sources.pieces import CHUNK_BYTES, split_files, read_chunks
from assayline.sources.quoted_pieces import split_files_on_records


class ParsedExports(NamedTuple):
    samples: DataFrame
    """One row per sample: file metadata, ``block_no``, the block's ``start_line`` and ``start_byte``, and values."""
    rejected: DataFrame
    """File metadata and the rejection ``reason`` for each rejected export."""


def parse_export_files(
    files: DataFrame,
    root: str,
    piece_bytes: int = CHUNK_BYTES,
    quoted_breaks: bool = False,
) -> ParsedExports:
    """Parse each listed file (``file_path``, ``size_bytes``) under ``root`` as a reader export, regardless of path.

    The result does not depend on ``piece_bytes``. Samples are read lazily, and evaluating them fails if a chunk has
    been modified since this call. With ``quoted_breaks``, double-quoted fields may contain line breaks; the header
    is then skipped by record count, while ``start_line`` still counts physical lines.
    """
    layout = replace(READER_EXPORT, quoted_breaks=quoted_breaks)
    if quoted_breaks:
        ranges = split_files_on_records(
            files, root, piece_bytes, layout.skipped_lines, layout.separator
        )
    else:
        ranges = split_files(files, root, piece_bytes, layout.skipped_lines)
    chunks = materialize(
        _with_split_context(_summarize_splits(ranges, root, layout), ranges.columns)
    )
    valid_chunks = read_chunks(chunks.filter("reason IS NULL").drop("reason"), root)
    checksum_error = F.raise_error(
        F.concat("file_path", F.lit(" changed while it was read"))
    )
    verified_content = F.when(
        F.crc32("content") == F.col("checksum"), F.col("content")
    ).otherwise(checksum_error)
    blocks = explode_complete_blocks(
        _with_records(valid_chunks.withColumn("content", verified_content), layout),
        layout.block_size,
    )
    first_record = F.get("block", 0)
    position_columns = first_record["line_no"].alias("start_line"), first_record[
        "byte"
    ].alias("start_byte")
    pivoted = pivot_blocks(blocks.select(*files.columns, READER.item, "block"), layout)
    samples = pivoted.select(
        *files.columns, READER.item, *position_columns, *READER.columns
    )
    return ParsedExports(
        samples,
        chunks.filter("reason IS NOT NULL").select(*files.columns, "reason").distinct(),
    )


def read_export_files(
    files: DataFrame,
    root: str,
    quarantine: Table,
    piece_bytes: int = CHUNK_BYTES,
    quoted_breaks: bool = False,
) -> DataFrame:
    """Return the samples from :func:`parse_export_files` and log rejected exports to ``quarantine`` without content."""
    samples, rejected = parse_export_files(files, root, piece_bytes, quoted_breaks)
    entries = rejected.withColumns({"feed": F.lit(READER.name), "content": F.lit(None)})
    quarantine.append(build_file_quarantine_entries(entries, "file_path"))
    return samples


def read_export_items(
    files: DataFrame,
    root: str,
    piece_bytes: int = CHUNK_BYTES,
    quoted_breaks: bool = False,
) -> DataFrame:
    """Read exports in the :func:`~assayline.plans.parsing.instruments.instrument_items` format, without ``content``."""
    samples, rejected = parse_export_files(files, root, piece_bytes, quoted_breaks)
    position_columns = ["start_line"] if quoted_breaks else []
    rows = samples.select(
        *files.columns,
        F.struct(READER.item, *READER.columns).alias(READER.name),
        *position_columns
    )
    return union_tables(rows, files.join(rejected, files.columns, "left")).withColumn(
        "feed", F.lit(READER.name)
    )


def _with_records(chunks: DataFrame, layout: RecordLayout) -> DataFrame:
    """Add the block ``records``, numbered from ``first_line``, or null if the chunk is unreadable."""
    records = F.transform(
        "lines",
        lambda line, index: build_tagged_record(
            F.col("first_line") + index, line, layout
        ).withField("byte", F.get("line_starts", index)),
    )
    block_records = F.filter(records, lambda record: is_block_record(record, layout))
    chunks_with_lines = with_lines(with_text(chunks), layout)
    if layout.quoted_breaks:
        chunks_with_lines = chunks_with_lines.withColumn(
            "first_lines", pushdown_barrier(record_start_lines(F.col("lines")))
        )
        block_records = F.transform(block_records, _with_physical_position)
    return chunks_with_lines.withColumn("records", pushdown_barrier(block_records))


def _with_physical_position(record: Column) -> Column:
    line_offset = F.get(
        "first_lines", (record["line_no"] - F.col("first_line")).cast("int")
    )
    return record.withField("line_no", F.col("first_line") + line_offset).withField(
        "byte", F.get("line_starts", line_offset)
    )


def _summarize_splits(chunks: DataFrame, root: str, layout: RecordLayout) -> DataFrame:
    """Compute each chunk's line count, checksum and segment summary.

    Chunk 0 contains all skipped lines, so a placeholder ``first_line`` is safe for the other chunks.
    """
    first_line = (
        F.when(F.col("piece_no") == 0, 0)
        .otherwise(READER_EXPORT.skipped_lines)
        .cast("long")
    )
    parsed_chunks = _with_records(
        read_chunks(chunks, root).withColumn("first_line", first_line), layout
    )
    summary_columns = {
        "line_count": F.array_size("line_starts"),
        "checksum": F.crc32("content"),
    }
    summary_columns |= summarize_segment(F.col("records"), layout)
    # Reduce shuffle size: head records are only compared by tag, and tail records are only needed by later chunks.
    summary_columns["head"] = F.transform(summary_columns["head"], _keep_tag_only)
    summary_columns["tail"] = F.when(
        F.col("end") < F.col("size_bytes"), summary_columns["tail"]
    )
    return parsed_chunks.withColumns(summary_columns).select(
        *chunks.columns, "first_line", *summary_columns
    )


def _keep_tag_only(record: Column) -> Column:
    return (
        record.withField("line_no", F.lit(None))
        .withField("line", F.lit(None))
        .withField("byte", F.lit(None))
    )


def _with_split_context(
    summaries: DataFrame, passthrough_columns: list[str]
) -> DataFrame:
    preceding_window = segment_window("file_path").rowsBetween(
        Window.unboundedPreceding, -1
    )
    line_offset = F.col("lines_before") - F.col("first_line")
    tail = F.transform(
        "tail",
        lambda record: record.withField("line_no", record["line_no"] + line_offset),
    )
    numbered = (
        summaries.withColumn("segment", F.col("piece_no"))
        .withColumn(
            "lines_before",
            F.coalesce(F.sum("line_count").over(preceding_window), F.lit(0)),
        )
        .withColumn("tail", tail)
        .withColumn("first_line", F.col("lines_before"))
        .filter(F.col("count").isNull() | (F.col("count") > 0))
    )
    is_unreadable = F.bool_or(F.col("count").isNull()).over(
        Window.partitionBy("file_path")
    )
    reason = (
        F.when(is_unreadable, "unreadable").otherwise(F.col("reason")).alias("reason")
    )
    context = with_segment_context(numbered, "file_path", READER_EXPORT)
    return context.select(
        *passthrough_columns, "first_line", "checksum", "offset", "before", reason
    )
