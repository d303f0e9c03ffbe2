"""Parse reports made of a key/value preamble, a table with a heading line, and a trailer.

Each report stays in one row, with its lines in an array, until its table is exploded. No shuffle is needed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.arrays import (
    drop_leading_rows,
    drop_trailing_rows,
    pushdown_barrier,
)
from assayline.functions.text import DelimitedFormat, field_value, is_blank


@dataclass(frozen=True)
class ReportLayout(DelimitedFormat):
    """Defines where values are located in a report. Line numbers are zero-based."""

    preamble_lines: int
    header_lines: Sequence[int]
    """The preamble lines whose values are added to every row."""
    header_keys: Mapping[str, str]
    """Maps each output column to its preamble key."""
    headings: Mapping[str, str]
    """Maps each output column to its table heading."""
    trailer_lines: int = 1


def table_lines(lines: Column, layout: ReportLayout) -> Column:
    """Return the non-blank lines after the preamble (headings, rows and trailer) as ``(line_no, line)`` structs."""
    numbered_lines = F.transform(
        drop_leading_rows(lines, layout.preamble_lines),
        lambda line, index: F.struct(
            (index + layout.preamble_lines).alias("line_no"), line.alias("line")
        ),
    )
    return F.filter(numbered_lines, lambda entry: ~is_blank(entry["line"]))


def heading_line(table: Column) -> Column:
    """Return the line of column headings, or null if the report has none."""
    return F.get(table, 0)["line"]


def body_lines(table: Column, layout: ReportLayout) -> Column:
    """Return the table's lines without the heading line and trailer."""
    return drop_leading_rows(drop_trailing_rows(table, layout.trailer_lines), 1)


def read_report_header(lines: Column, layout: ReportLayout) -> Column:
    """Split each of the layout's header lines into a key, its value and any extra fields."""
    header_indices = F.lit(list(layout.header_lines))
    leading_lines = F.slice(lines, 1, max(layout.header_lines) + 1)
    header_lines = F.filter(
        leading_lines, lambda _, index: F.array_contains(header_indices, index)
    )
    return F.transform(header_lines, layout.fields)


def pivot_key_values(pairs: Column, keys: Mapping[str, str]) -> dict[str, Column]:
    """Return one column per requested key. For a duplicate key, use the last occurrence even if it has no value."""
    reversed_pairs = F.reverse(pairs)
    reversed_keys = F.transform(reversed_pairs, lambda pair: F.get(pair, 0))
    return {
        name: field_value(F.get(reversed_pairs, _index_of(reversed_keys, key)), 1)
        for name, key in keys.items()
    }


def attach_header(reports: DataFrame, layout: ReportLayout) -> DataFrame:
    """Add the header values parsed from each report's ``lines``. Rows exploded later inherit them without a join."""
    pairs = read_report_header(F.col("lines"), layout)
    values = pivot_key_values(F.col("_pairs"), layout.header_keys)
    return reports.withColumn("_pairs", pairs).withColumns(values).drop("_pairs")


def read_report_body(
    reports: DataFrame, layout: ReportLayout, keep_empty: bool = False
) -> DataFrame:
    """Explode each report's ``table`` into one row per body line.

    Adds ``line_no``, the line's ``fields``, the report's ``headings`` and one column per heading in the layout.
    Headings may appear in any order and are resolved once per report, using the first of any duplicates. With
    ``keep_empty``, a report without body lines produces one row of nulls.
    """
    table = F.col("table")
    return (
        reports.withColumn("headings", layout.fields(heading_line(table)))
        .withColumn(
            "_places",
            F.array(
                *(
                    _index_of(F.col("headings"), heading)
                    for heading in layout.headings.values()
                )
            ),
        )
        .select(
            "*", (F.inline_outer if keep_empty else F.inline)(body_lines(table, layout))
        )
        .withColumn("fields", layout.fields(F.col("line")))
        .withColumn("fields", pushdown_barrier(F.col("fields")))
        .withColumns(
            {
                name: field_value(F.col("fields"), F.get("_places", index))
                for index, name in enumerate(layout.headings)
            }
        )
        .drop("_places", "line")
    )


def _index_of(values: Column, target: str) -> Column:
    """Return the zero-based index of the first occurrence of ``target``, or -1 if it is absent."""
    return (F.array_position(values, target) - 1).cast("int")
