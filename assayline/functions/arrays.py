"""Positional array helpers. A file's rows are held in one array, which preserves their order without a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# More elements than a Spark array can hold.
_MAX_SLICE_LENGTH = 1 << 30


def drop_leading_rows(rows: Column, count: int | Column) -> Column:
    """Drop the first ``count`` elements."""
    return F.slice(rows, count + 1, _MAX_SLICE_LENGTH)


def drop_trailing_rows(rows: Column, count: int = 1) -> Column:
    """Drop the last ``count`` elements, regardless of their values."""
    return F.slice(rows, 1, F.greatest(F.array_size(rows) - count, F.lit(0)))


def take_last_rows(rows: Column, count: int | Column) -> Column:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return F.reverse(F.slice(F.reverse(rows), 1, count))


def index_range(count: Column) -> Column:
    """Return the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return F.slice(F.sequence(F.lit(0), count), 1, count)


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator to block predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the projected expression at every reference. It cannot
    push the filter below a generator, so an expensive expression wrapped this way is evaluated once per row.
    """
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]
