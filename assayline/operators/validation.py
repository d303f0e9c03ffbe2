"""Validate parsed strings against the target table's data types and length limits before writing."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.functions.arrays import pushdown_barrier
from assayline.functions.paths import timestamp_literal
from assayline.functions.values import integer, slash_date

LOAD_TIME_COLUMN = "dateinsert"

_ERROR_CODES_BY_TYPE = {"string": "too_long", "int": "bad_integer", "date": "bad_date"}


@dataclass(frozen=True)
class Field:
    """A column definition in a target table's schema."""

    name: str
    stored_name: str
    """Column name used in workbooks and databases."""
    data_type: str = "string"
    """``string``, ``int`` or ``date``."""
    width: int = 50
    """Maximum string length, in code points."""
    day_first: bool = False
    """Whether dates use the day/month/year format."""

    def typed(self) -> Column:
        """Convert the parsed string to the field's data type, returning null if conversion fails."""
        raw_value = F.col(self.name)
        if self.data_type == "date":
            return slash_date(raw_value, self.day_first)
        return integer(raw_value) if self.data_type == "int" else raw_value

    def fault(self) -> Column:
        """Return the validation error code, or null if the value is valid or null."""
        raw_value = F.col(self.name)
        if self.data_type == "string":
            is_invalid = F.length(raw_value) > self.width
        else:
            is_invalid = raw_value.isNotNull() & self.typed().isNull()
        return F.when(is_invalid, _ERROR_CODES_BY_TYPE[self.data_type])


class ValidationResult(NamedTuple):
    valid: DataFrame
    """Rows that passed validation, converted to the target types."""
    invalid: DataFrame
    """Rows that failed validation, as parsed, with a ``reason`` listing every invalid column."""


def row_validation_errors(fields: Sequence[Field], *extra_checks: Column) -> Column:
    """Concatenate a row's errors, e.g. ``od: too_long, run_date: bad_date``. Valid rows get an empty string."""
    return F.concat_ws(
        ", ",
        *(F.concat(F.lit(f"{field.name}: "), field.fault()) for field in fields),
        *extra_checks,
    )


def conform_schema(
    df: DataFrame, fields: Sequence[Field], *extra_checks: Column
) -> ValidationResult:
    """Split rows into valid and invalid according to ``fields``, without truncating values or dropping rows.

    Each expression in ``extra_checks`` evaluates to a rejection reason, or null if the row passes.
    """
    checked_df = df.withColumn(
        "reason", pushdown_barrier(row_validation_errors(fields, *extra_checks))
    )
    typed_columns = {
        field.name: field.typed() for field in fields if field.data_type != "string"
    }
    is_valid = F.col("reason") == ""
    return ValidationResult(
        valid=checked_df.filter(is_valid).drop("reason").withColumns(typed_columns),
        invalid=checked_df.filter(~is_valid),
    )


def explode_invalid_values(fields: Sequence[Field]) -> Column:
    """Explode a row into one ``(column_name, reason, raw_value)`` row per invalid value."""
    checks = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            field.fault().alias("reason"),
            F.col(field.name).alias("raw_value"),
        )
        for field in fields
    )
    failed_checks = F.filter(
        F.array(*checks), lambda check: check["reason"].isNotNull()
    )
    return F.inline(F.when(row_validation_errors(fields) != "", failed_checks))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def with_load_time(df: DataFrame, run_at: datetime, data_type: str) -> DataFrame:
    """Add a constant load time column, cast to ``date`` or ``timestamp_ntz``."""
    return df.withColumn(LOAD_TIME_COLUMN, timestamp_literal(run_at).cast(data_type))
