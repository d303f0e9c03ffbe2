"""Parse delimited text into lines and fields, and handle missing values."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayline.functions.arrays import let

# Tokens that instruments and spreadsheets write for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Numbers of up to 308 digits cannot overflow a double.
_POSITIVE_INTEGER = r"^[1-9][0-9]{0,307}\z"
_DECIMAL_NUMBER = r"^[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]+))?\z"
_ROUNDS_UP = r"\.(?:[6-9]|50*+[1-9])|[13579]\.5"
_QUOTED = r'"(?:[^"]++|"")*+"'
_LINE_END = r"\r\n|\n|\r"


def split_lines(text: Column) -> Column:
    """Split on CRLF, LF or CR. A trailing newline leaves one empty element; see :func:`count_lines`."""
    normalised = F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    return F.split(F.when(text.contains("\r"), normalised).otherwise(text), "\n")


def split_records(text: Column, separator: str = "|") -> Column:
    """Split like :func:`split_lines`, but preserve line breaks verbatim inside fully double-quoted fields.

    The text is parsed left to right. A quote that is unterminated, or closed before the end of the field, is treated
    as a literal character, so it cannot consume subsequent lines.
    """
    escaped = re.escape(separator)
    field_pattern = rf"(?>{_QUOTED}(?=[{escaped}\r\n]|\z)|[^{escaped}\r\n]*+)"
    record_pattern = F.lit(
        rf"(?:{_LINE_END})({field_pattern}(?:{escaped}{field_pattern})*+)"
    )
    records = F.regexp_extract_all(F.concat(F.lit("\n"), text), record_pattern)
    return F.when(text.contains('"'), records).otherwise(split_lines(text))


def record_start_lines(records: Column) -> Column:
    """Return the zero-based physical line number on which each record from :func:`split_records` starts."""

    def flag_first_line(record: Column) -> Column:
        return F.array_prepend(
            F.array_repeat(F.lit(False), F.regexp_count(record, F.lit(_LINE_END))), True
        )

    start_flags = F.flatten(F.transform(records, flag_first_line))
    return F.array_compact(
        F.transform(start_flags, lambda is_start, line_no: F.when(is_start, line_no))
    )


def count_lines(lines: Column) -> Column:
    """Count the lines of a split text, ignoring the empty element after a trailing newline. Null input gives 0."""
    return F.coalesce(
        F.array_size(lines) - (F.element_at(lines, -1) == "").cast("int"), F.lit(0)
    )


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return F.ltrim(line, F.lit(" \t")) == ""


def split_fields(
    line: Column, separator: str = "|", quoted_breaks: bool = False
) -> Column:
    """Split a line into untrimmed fields. With ``quoted_breaks``, the input is a record from :func:`split_records`.

    A fully double-quoted field has its enclosing quotes removed, may contain the separator, and escapes a quote as
    ``""``. Any other quote is a literal character. Only lines containing a quote incur the cost of regex parsing.
    """
    if quoted_breaks:
        parsed_fields = _split_multiline_fields(line, separator)
    else:
        parsed_fields = F.split(_split_line_fields(line, separator), "\n")
    return F.when(line.contains('"'), parsed_fields).otherwise(
        F.split(line, re.escape(separator))
    )


def _split_line_fields(line: Column, separator: str) -> Column:
    """Unquote fields and delimit them with LF, without a lambda, which would disable whole-stage code generation.

    A line contains neither LF nor CR, so both can be used as sentinels. Each field is first rewritten as LF, its quoted
    text, CR and its unquoted text. Doubled quotes are then unescaped only in the part before the CR.
    """
    escaped = re.escape(separator)
    field_pattern = rf'{escaped}(?:"((?:[^"]++|"")*+)"(?={escaped}|\z)|([^{escaped}]*))'
    marked = F.regexp_replace(
        F.concat(F.lit(separator), line), field_pattern, "\n$1\r$2"
    )
    return F.regexp_replace(marked, r'\A\n|"(")|\r([^\n]*)', "$1$2")


def _split_multiline_fields(record: Column, separator: str) -> Column:
    def unquote(field: Column) -> Column:
        inner = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{_QUOTED}\z"), inner).otherwise(field)

    escaped = re.escape(separator)
    field_pattern = F.lit(rf"{escaped}({_QUOTED}(?={escaped}|\z)|[^{escaped}]*)")
    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(separator), record), field_pattern), unquote
    )


def first_field(
    line: Column, separator: str = "|", quoted_breaks: bool = False
) -> Column:
    """Return the first field of a line, avoiding a full split unless the line starts with a quote."""
    parsed_field = F.get(split_fields(line, separator, quoted_breaks), 0)
    return F.when(line.startswith('"'), parsed_field).otherwise(
        F.substring_index(line, separator, 1)
    )


@dataclass(frozen=True, kw_only=True)
class DelimitedFormat:
    """Options for splitting delimited text into lines and fields."""

    separator: str = "|"
    quoted_breaks: bool = False
    """Whether quoted fields may contain line breaks. If so, line skipping and numbering apply to whole records."""

    def lines(self, text: Column) -> Column:
        return (
            split_records(text, self.separator)
            if self.quoted_breaks
            else split_lines(text)
        )

    def fields(self, line: Column) -> Column:
        return split_fields(line, self.separator, self.quoted_breaks)

    def first_field(self, line: Column) -> Column:
        return first_field(line, self.separator, self.quoted_breaks)


def field_value(fields: Column, position: int | Column) -> Column:
    """Return the field at a zero-based position, or null if it is absent or a null marker."""
    return na_tokens_to_null(F.get(fields, position))


def na_tokens_to_null(value: Column, tokens: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    return F.when(~value.isin(*_literals(tuple(tokens))), value)


@cache
def _literals(values: tuple[str, ...]) -> list[Column]:
    """Build literal columns. Cached because each requires a JVM call and every field uses the same ones."""
    return [F.lit(value) for value in values]


def blank_to_null(value: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return F.when(value != "", value)


def strip_chars(value: Column, characters: str) -> Column:
    """Strip any of ``characters`` from both ends. They are treated as a set, not a prefix."""
    return F.btrim(value, F.lit(characters))


def split_components(
    value: Column, separator: str = "^", count: int = 2
) -> list[Column]:
    """Return the first ``count`` components of a compound field, with null for any that are missing."""
    parts = F.split(value, re.escape(separator))
    return [F.get(parts, position) for position in range(count)]


def format_whole_number(text: Column) -> Column:
    """Format a number in decimal or scientific notation as an integer string, rounding half to even.

    This restores timestamps that a spreadsheet has converted to ``2.0240102093E+13``. The decimal shift and rounding
    operate on the digit string, so the result is exact at any length. Returns null for non-numeric text and for numbers
    that overflow a double, which no instrument or spreadsheet could have written.
    """
    integer_part, fraction, exponent = (
        F.regexp_extract(text, _DECIMAL_NUMBER, group) for group in (1, 2, 3)
    )
    shift = F.coalesce(exponent.try_cast("double"), F.lit(0)) - F.length(fraction)

    def insert_decimal_point(digits: Column) -> Column:
        """Insert the decimal point, adding two leading zeros to allow for a carry and for values below 0.1."""
        padded = F.concat(F.lit("00"), digits)
        point_index = (
            F.when(digits == "", 1)
            .otherwise(F.greatest(F.length(padded) + shift, F.lit(1)))
            .cast("int")
        )
        return let(
            point_index,
            lambda i: F.concat_ws(".", F.rpad(padded, i, "0"), F.substr(padded, i + 1)),
        )

    rounded = let(
        let(
            F.ltrim(F.concat(integer_part, fraction), F.lit("0")), insert_decimal_point
        ),
        _round_half_even,
    )
    signed = F.concat(F.when(text.startswith("-"), "-").otherwise(""), rounded)
    is_number = text.rlike(_DECIMAL_NUMBER) & (
        F.abs(text.try_cast("double")) < float("inf")
    )
    normalised = F.regexp_replace(signed, r"^-?0*(0)$|^(-?)0+", "$1$2")
    return F.when(text.rlike(_POSITIVE_INTEGER), text).when(is_number, normalised)


def _round_half_even(number: Column) -> Column:
    """Round a decimal string half to even.

    The input must have a decimal point and a leading zero. When rounding up, the carry turns trailing nines into zeros.
    """
    integer_part = F.substring_index(number, ".", 1)
    prefix = F.rtrim(integer_part, F.lit("9"))
    incremented = F.overlay(
        prefix,
        F.translate(F.right(prefix, F.lit(1)), "012345678", "123456789"),
        F.length(prefix),
    )
    return F.when(
        number.rlike(_ROUNDS_UP), F.rpad(incremented, F.length(integer_part), "0")
    ).otherwise(integer_part)
