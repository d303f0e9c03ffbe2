"""Strict parsers for laboratory values stored as text. Each returns null for invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BARCODE_PATTERN = r"^S[0-9]{9}\z"
CONTROLS = ("NC", "PC")
CALLS = ("POS", "NEG", "EQV")
PLATE_ROWS = "ABCDEFGH"
PLATE_COLUMNS = 12

_NUMERIC = r"^-?[0-9]{1,9}(\.[0-9]{1,9})?\z"
_INTEGER = r"^[+-]?[0-9]+\z"
_SLASH_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
_TIMESTAMP_DATE = r"(?s)^(?!0000)([0-9]{4})([0-9]{2})([0-9]{2}).*"
_WELL = r"^[A-H]([1-9]|1[0-2])\z"


def trim_upper(value: Column | str) -> Column:
    """Trim surrounding spaces and convert to upper case."""
    return F.upper(F.trim(value))


def barcode(sample_id: Column | str) -> Column:
    """Parse a sample barcode (``S`` followed by nine digits), the join key across the three feeds."""
    normalised = trim_upper(sample_id)
    return F.when(normalised.rlike(BARCODE_PATTERN), normalised)


def control_type(sample_id: Column | str) -> Column:
    """Return ``NC`` for a negative control well or ``PC`` for a positive control well."""
    normalised = trim_upper(sample_id)
    return F.when(normalised.isin(*CONTROLS), normalised)


def call(result: Column | str) -> Column:
    """Parse a result as ``POS``, ``NEG`` or ``EQV`` (equivocal)."""
    normalised = trim_upper(result)
    return F.when(normalised.isin(*CALLS), normalised)


def is_numeric(measurement: Column | str) -> Column:
    """Check whether a measurement is a plain decimal number, unlike ``0,052``, ``>15.00`` or ``OVER``."""
    return F.rlike(measurement, F.lit(_NUMERIC))


def numeric(measurement: Column) -> Column:
    """Parse a plain decimal number as a double."""
    return F.when(is_numeric(measurement), measurement.try_cast("double"))


def integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_datetime(
    text: Column | str, pattern: str, iso_template: str, data_type: str
) -> Column:
    """Parse a date or time by rearranging the capture groups of ``pattern`` into ISO order.

    Unlike a format string, this depends on neither the session's time zone nor its parser policy.
    """
    return F.when(
        F.rlike(text, F.lit(pattern)),
        F.regexp_replace(text, pattern, iso_template).try_cast(data_type),
    )


def slash_date(text: Column | str, day_first: bool = False) -> Column:
    """Parse a valid month/day/year date, or day/month/year with ``day_first``. The year must have four digits."""
    return parse_datetime(
        text, _SLASH_DATE, "$3-$2-$1" if day_first else "$3-$1-$2", "date"
    )


def stamp_day(timestamp: Column | str) -> Column:
    """Extract the date from a timestamp string that starts with a valid yyyyMMdd."""
    return parse_datetime(timestamp, _TIMESTAMP_DATE, "$1-$2-$3", "date")


def format_year_month(date: Column) -> Column:
    """Format a date as yyyy-MM."""
    return F.substring(date.cast("string"), 1, 7)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, both ``timestamp_ntz`` values."""
    return (end - start).cast("long")


def is_well(well: Column) -> Column:
    """Check whether a value exactly matches a well position from ``A1`` to ``H12``."""
    return well.rlike(_WELL)


def well_row(well: Column) -> Column:
    """Return the zero-based row index of a well (0 for row A)."""
    return F.ascii(well) - ord(PLATE_ROWS[0])


def well_column(well: Column) -> Column:
    """Return the zero-based column index of a well (0 for column 1)."""
    return F.substring(well, 2, 2).try_cast("int") - 1


def well_name(row: Column, column: Column) -> Column:
    """Build a well name from zero-based indices. The inverse of :func:`well_row` and :func:`well_column`."""
    return F.concat(F.char(row + ord(PLATE_ROWS[0])), (column + 1).cast("string"))
