"""The common quarantine schema, which stores rejected files and rows in full for manual review."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.feeds import Feed

_COLUMN_TYPES = {
    "feed": "string",
    "source": "string",
    "reason": "string",
    "item_no": "bigint",
    "record": "string",
    "file_path": "string",
    "content": "binary",
}


def quarantined_rows(
    rows: DataFrame, feed: Feed, source_column: str, also: Sequence[str] = ()
) -> DataFrame:
    """Build quarantine entries for rejected rows, with their ``reason``, source file, position and values as JSON."""
    record = F.to_json(F.struct(*feed.columns), {"ignoreNullFields": "false"})
    return _entries(
        rows,
        also,
        feed=F.lit(feed.name),
        source=F.col(source_column),
        item_no=F.col(feed.item),
        record=record,
    )


def build_file_quarantine_entries(
    files: DataFrame,
    source_column: str,
    content_column: str = "content",
    also: Sequence[str] = (),
) -> DataFrame:
    """Build quarantine entries for files with a ``reason``, with their ``feed`` and raw ``content_column`` bytes."""
    column_map = {
        "feed": "feed",
        "source": source_column,
        "file_path": "file_path",
        "content": content_column,
    }
    return _entries(
        files.filter("reason IS NOT NULL"),
        also,
        **{name: F.col(column) for name, column in column_map.items()}
    )


def _entries(rows: DataFrame, also: Sequence[str], **values: Column) -> DataFrame:
    values["reason"] = F.col("reason")
    columns = (
        values.get(name, F.lit(None)).cast(data_type).alias(name)
        for name, data_type in _COLUMN_TYPES.items()
    )
    return rows.select(*columns, *also)
