"""Parse reader exports delivered as whole files, with six tagged records per sample."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.feeds import (
    IDENTIFIER_FIELD,
    READER,
    READER_EXPORT,
    VALUE_FIELD,
    parse_identifier,
)
from assayline.functions.text import field_value, split_fields
from assayline.operators.records import (
    RecordLayout,
    chunk_records,
    exclude_record_types,
    has_tag,
    misalignment_reason,
    pivot_blocks,
    read_tagged_records,
    has_periodic_tags,
)
from assayline.plans.parsing.routing import (
    get_metadata_columns,
    route_by_path,
    with_lines,
)
from assayline.sources.tables import read_file_table

BLOCK_SIZE = READER_EXPORT.block_size


def block_records(lines: Column, layout: RecordLayout = READER_EXPORT) -> Column:
    """Return the records of an export that belong to sample blocks, excluding ignored record types."""
    return exclude_record_types(read_tagged_records(lines, layout), layout.ignored_tags)


def reader_rejection_reason(records: Column) -> Column:
    """Return an export's rejection reason, or null if it is valid. An export without samples is valid."""
    alignment_error = misalignment_reason(
        F.array_size(records), has_periodic_tags(records, BLOCK_SIZE), BLOCK_SIZE
    )
    return F.when(records.isNull(), "unreadable").otherwise(alignment_error)


def parse_reader_rows(files: DataFrame) -> DataFrame:
    """Return one row per sample, with file metadata, ``block_no`` and the reader values.

    Blocks are built per file, so a rejected export produces no rows and cannot misalign other exports. Supports
    batch and streaming input, without a shuffle.
    """
    metadata_columns = get_metadata_columns(files)
    records = F.col("records")
    blocks = F.when(
        reader_rejection_reason(records).isNull(), chunk_records(records, BLOCK_SIZE)
    )
    samples = (
        with_lines(route_by_path(files, READER))
        .withColumn("records", block_records(F.col("lines")))
        .select(*metadata_columns, F.posexplode(blocks).alias(READER.item, "block"))
    )
    return pivot_blocks(samples, READER_EXPORT).select(
        *metadata_columns, READER.item, *READER.columns
    )


def reader_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all samples from valid reader exports."""
    return parse_reader_rows(read_file_table(spark, data_dir)).select(
        "file_id", READER.item, *READER.columns
    )


def reader_record_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reader record with its normalized identifier, block and slot, for debugging misaligned exports."""
    records = F.col("records")
    ignored = F.filter(
        records, lambda record: has_tag(record, READER_EXPORT.ignored_tags)
    )
    # Move ignored records to the end so that each block record's array index is its record number.
    blocks_first = F.concat(
        exclude_record_types(records, READER_EXPORT.ignored_tags), ignored
    )
    record_no = F.when(
        ~has_tag(F.col("record"), READER_EXPORT.ignored_tags), F.col("position")
    )
    test_name, component = parse_identifier(
        field_value(F.col("fields"), IDENTIFIER_FIELD)
    )
    return (
        with_lines(route_by_path(read_file_table(spark, data_dir), READER))
        .select(
            "file_id",
            read_tagged_records(F.col("lines"), READER_EXPORT).alias("records"),
        )
        .select("file_id", F.posexplode(blocks_first).alias("position", "record"))
        .withColumn(
            "fields", split_fields(F.col("record.line"), READER_EXPORT.separator)
        )
        .select(
            "file_id",
            "record.line_no",
            field_value(F.col("fields"), 0).alias("tag"),
            test_name.alias("test_name"),
            component.alias("component"),
            field_value(F.col("fields"), VALUE_FIELD).alias("record_value"),
            F.floor(record_no / BLOCK_SIZE).cast("int").alias("block_no"),
            (record_no % BLOCK_SIZE).alias("slot"),
        )
    )
