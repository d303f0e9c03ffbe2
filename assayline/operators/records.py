"""Parse exports of tagged records, where a fixed-size block of consecutive records describes one item.

Records are processed as arrays of ``(line_no, line, tag)``, so no shuffle is needed. An array holds a whole file or,
for exports of arbitrary length, one segment (see :mod:`~assayline.operators.segments`).
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.arrays import (
    drop_leading_rows,
    drop_trailing_rows,
    index_range,
)
from assayline.functions.text import (
    DelimitedFormat,
    field_value,
    is_blank,
    na_tokens_to_null,
)


@dataclass(frozen=True)
class BlockFieldPosition:
    """The position of a value in a block: its record index (slot) and field index, both zero-based."""

    slot: int
    field: int
    clean: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class RecordLayout(DelimitedFormat):
    """Defines how an export's lines are grouped into blocks and pivoted into rows."""

    skipped_lines: int
    ignored_tags: Sequence[str]
    block_size: int
    values: Mapping[str, BlockFieldPosition]


def build_tagged_record(line_no: Column, line: Column, layout: RecordLayout) -> Column:
    """Build a ``(line_no, line, tag)`` struct, where the tag is the line's raw first field."""
    return F.struct(
        line_no.alias("line_no"),
        line.alias("line"),
        layout.first_field(line).alias("tag"),
    )


def has_tag(record: Column, tags: Sequence[str]) -> Column:
    return record["tag"].isin(*tags)


def is_record(record: Column, layout: RecordLayout) -> Column:
    """Return whether a line is non-blank and comes after the skipped leading lines."""
    return (record["line_no"] >= layout.skipped_lines) & ~is_blank(record["line"])


def is_block_record(record: Column, layout: RecordLayout) -> Column:
    """Return whether a line belongs in a block, meaning it is a record whose tag is not ignored."""
    return is_record(record, layout) & ~has_tag(record, layout.ignored_tags)


def read_tagged_records(lines: Column, layout: RecordLayout) -> Column:
    """Parse a file's lines into tagged records, keeping all record types."""
    numbered_records = F.transform(
        lines, lambda line, index: build_tagged_record(index, line, layout)
    )
    return F.filter(numbered_records, lambda record: is_record(record, layout))


def exclude_record_types(records: Column, tags: Sequence[str]) -> Column:
    """Filter out records whose tag is in ``tags``. Untagged records are kept."""
    return F.filter(records, lambda record: ~has_tag(record, tags))


def has_periodic_tags(records: Column, size: int) -> Column:
    """Return whether the tags repeat every ``size`` records. All NA tokens count as the same tag."""

    def is_periodic(tags: Column) -> Column:
        return drop_leading_rows(tags, size) == drop_trailing_rows(tags, size)

    # Fast path: nearly every export passes the first check, which skips NA normalization.
    return is_periodic(records["tag"]) | is_periodic(
        F.transform(records["tag"], lambda tag: na_tokens_to_null(tag))
    )


def misalignment_reason(record_count: Column, is_periodic: Column, size: int) -> Column:
    """Return the reason an export cannot be split into blocks, or null if it can.

    Either failure means a record was lost or added at an unknown position, so no block can be trusted.
    """
    return F.when(record_count % size != 0, "incomplete_block").when(
        ~is_periodic, "tags_differ"
    )


def slice_block(records: Column, start: Column, size: int) -> Column:
    """Return ``size`` records from index ``start``. Avoids ``slice``, which copies the whole array inside a lambda."""
    return F.array(*(F.get(records, start + slot) for slot in range(size)))


def chunk_records(records: Column, size: int) -> Column:
    """Split records into consecutive blocks of ``size``, dropping any incomplete final block."""
    block_count = F.floor(F.array_size(records) / size).cast("int")
    return F.transform(
        index_range(block_count),
        lambda block_no: slice_block(records, block_no * size, size),
    )


def pivot_blocks(blocks: DataFrame, layout: RecordLayout) -> DataFrame:
    """Extract the layout's values from each ``block`` into columns. Records are matched by slot, not by tag."""
    slots = sorted({position.slot for position in layout.values.values()})
    fields = {
        f"_slot_{slot}": layout.fields(F.get("block", slot)["line"]) for slot in slots
    }
    extracted_values = F.struct(
        *(
            F.get(f"_slot_{position.slot}", position.field).alias(name)
            for name, position in layout.values.items()
        )
    )
    return (
        blocks.withColumns(fields)
        .select(*blocks.columns, extracted_values.alias("_picked"))
        .select(*blocks.columns, F.inline(F.array("_picked")))
        .withColumns({name: na_tokens_to_null(F.col(name)) for name in layout.values})
        .withColumns(
            {
                name: position.clean(F.col(name))
                for name, position in layout.values.items()
                if position.clean
            }
        )
    )


def record_field(line: Column, position: int, layout: RecordLayout) -> Column:
    """Return one field of a record, or null if it is absent or an NA token."""
    return field_value(layout.fields(line), position)
