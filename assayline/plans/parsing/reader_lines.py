"""Parse reader exports delivered line by line: unordered, with duplicates, and possibly too large for one task."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.feeds import READER, READER_EXPORT, SEQUENCE_FIELD, VALUE_FIELD
from assayline.functions.arrays import pushdown_barrier, index_range
from assayline.operators.keyed import lookup_join
from assayline.operators.ordering import last_before, scan, position_bucket
from assayline.operators.records import (
    slice_block,
    is_block_record,
    pivot_blocks,
    record_field,
    build_tagged_record,
)
from assayline.operators.segments import (
    SEGMENT_LINES,
    explode_complete_blocks,
    group_into_segments,
    compute_segment_context,
)
from assayline.scratch import materialize
from assayline.sources.tables import read_table

BLOCK_SIZE = READER_EXPORT.block_size

# Record tags: a patient record starts a section, and an order record is followed by numbered results.
PATIENT = "P"
ORDER = "O"
RESULT = "R"
COMMENT = "C"


def parse_line_records(lines: DataFrame) -> DataFrame:
    """Parse each line into a tagged ``record``, keeping its ``export_id``."""
    record = build_tagged_record(F.col("line_no"), F.col("line_text"), READER_EXPORT)
    return lines.select("export_id", pushdown_barrier(record).alias("record"))


def _build_segments(lines: DataFrame, segment_lines: int) -> DataFrame:
    records = parse_line_records(lines).filter(
        is_block_record(F.col("record"), READER_EXPORT)
    )
    return group_into_segments(records, ["export_id"], segment_lines)


def build_export_segments(
    lines: DataFrame, segment_lines: int = SEGMENT_LINES
) -> DataFrame:
    """Group block records into segments and join each segment to its context within the export."""
    segments = _build_segments(lines, segment_lines)
    return segments.join(
        compute_segment_context(segments, "export_id", READER_EXPORT),
        ["export_id", "segment"],
    )


def find_rejected_exports(
    lines: DataFrame, segment_lines: int = SEGMENT_LINES
) -> DataFrame:
    """Return the exports that :func:`fold_lines` rejects, with the rejection reason."""
    context = compute_segment_context(
        _build_segments(lines, segment_lines), "export_id", READER_EXPORT
    )
    return context.select("export_id", "reason").dropna().distinct()


def fold_lines(lines: DataFrame, segment_lines: int = SEGMENT_LINES) -> DataFrame:
    """Return one row per sample from all aligned exports. The lines are shuffled once."""
    aligned = build_export_segments(lines, segment_lines).filter(
        F.col("reason").isNull()
    )
    samples = explode_complete_blocks(aligned, BLOCK_SIZE).select(
        "export_id", "block_no", "block"
    )
    return pivot_blocks(samples, READER_EXPORT).select(
        "export_id", "block_no", *READER.columns
    )


def salvage_lines(lines: DataFrame, segment_lines: int = SEGMENT_LINES) -> DataFrame:
    """Recover complete samples from misaligned exports by matching tag sequences instead of fixed offsets."""
    records_with_lookahead = F.col("nearby")
    starts = F.filter(
        index_range(F.array_size("records")),
        lambda start: _starts_complete_sample(records_with_lookahead, start),
    )
    blocks = F.transform(
        starts, lambda start: slice_block(records_with_lookahead, start, BLOCK_SIZE)
    )
    samples = (
        build_export_segments(lines, segment_lines)
        .filter(F.col("reason").isNotNull())
        .withColumn("nearby", F.concat("records", "after"))
        .select("export_id", F.explode(blocks).alias("block"))
    )
    line_no = F.get("block", 0)["line_no"].alias("line_no")
    return pivot_blocks(samples, READER_EXPORT).select(
        "export_id", line_no, *READER.columns
    )


def _starts_complete_sample(records: Column, start: Column) -> Column:
    """Check for an order record at ``start``, followed by results 1 to 5 and then another order or end of input."""

    def is_expected_result(slot: Column) -> Column:
        record = F.get(records, start + slot)
        sequence = record_field(record["line"], SEQUENCE_FIELD, READER_EXPORT)
        return (record["tag"] == RESULT) & (sequence == slot.cast("string"))

    next_record = F.get(records, start + BLOCK_SIZE)
    return F.when(
        F.get(records, start)["tag"] == ORDER,
        (next_record.isNull() | (next_record["tag"] == ORDER))
        & F.forall(F.sequence(F.lit(1), F.lit(BLOCK_SIZE - 1)), is_expected_result),
    )


def tie_comments(lines: DataFrame, segment_lines: int = SEGMENT_LINES) -> DataFrame:
    """Join each comment to its section's start line and the sample ID from the section's first result."""
    tag = F.col("record.tag")
    line = F.col("record.line")
    has_sample_id = (tag == RESULT) & (
        record_field(line, SEQUENCE_FIELD, READER_EXPORT) == "1"
    )
    relevant_records = parse_line_records(lines).filter(
        tag.isin(PATIENT, COMMENT) | has_sample_id
    )
    segments = group_into_segments(relevant_records, ["export_id"], segment_lines)
    pruned_records = materialize(
        segments.select(
            "export_id", F.inline(_drop_uncommented_sections(F.col("records")))
        )
        .withColumn("text", record_field(F.col("line"), VALUE_FIELD, READER_EXPORT))
        .drop("line")
    )
    records_with_section = scan(
        pruned_records,
        by=["export_id"],
        order=["line_no"],
        span=position_bucket("line_no", segment_lines),
        section_line=last_before(F.when(F.col("tag") == PATIENT, F.col("line_no"))),
    )
    samples = (
        records_with_section.filter(F.col("tag") == RESULT)
        .groupBy("export_id", "section_line")
        .agg(F.min_by("text", "line_no").alias("sample_id"))
    )
    comments = records_with_section.filter(F.col("tag") == COMMENT)
    return lookup_join(comments, samples, ["export_id", "section_line"], "left").select(
        "export_id",
        "line_no",
        "section_line",
        "sample_id",
        F.col("text").alias("comment_text"),
    )


def _drop_uncommented_sections(records: Column) -> Column:
    """Drop sections that end within this segment without a comment. Nearly all sections have no comments."""

    def in_uncommented_section(record: Column, index: Column) -> Column:
        start = F.when(record["tag"] == RESULT, index - 1).otherwise(index)
        return slice_block(records, start, 3)["tag"] == F.lit(
            [PATIENT, RESULT, PATIENT]
        )

    return F.filter(
        records, lambda record, index: ~in_uncommented_section(record, index)
    )


def reader_results_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all samples from the aligned exports delivered line by line."""
    return fold_lines(read_table(spark, data_dir, "reader_lines"))


def reader_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recoverable samples from exports rejected as misaligned."""
    return salvage_lines(read_table(spark, data_dir, "reader_lines"))


def reader_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comment records that the reader load drops, each joined to its sample."""
    return tie_comments(read_table(spark, data_dir, "reader_lines"))
