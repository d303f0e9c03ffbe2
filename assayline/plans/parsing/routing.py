"""Route text files to feeds by path."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.feeds import INSTRUMENT_BY_FEED, TEXT_SUFFIX, Feed
from assayline.functions.arrays import pushdown_barrier
from assayline.functions.text import DelimitedFormat


def with_suffix(files: DataFrame, suffix: str) -> DataFrame:
    """Filter to files whose path ends in ``suffix`` (case-sensitive)."""
    return files.filter(F.col("file_path").endswith(suffix))


def path_matches_feed(feed: Feed) -> Column:
    """Check whether the full path contains the feed's instrument name. A path may match both feeds or neither."""
    return F.col("file_path").contains(INSTRUMENT_BY_FEED[feed.name])


def route_by_path(files: DataFrame, feed: Feed) -> DataFrame:
    """Filter to the text files of one feed. Both predicates are pushed down to the scan."""
    return with_suffix(files, TEXT_SUFFIX).filter(path_matches_feed(feed))


def with_lines(
    files: DataFrame, layout: DelimitedFormat = DelimitedFormat()
) -> DataFrame:
    """Add each file's ``lines``, or null if the file is unreadable."""
    return files.withColumn("lines", pushdown_barrier(layout.lines(F.col("file_text"))))


def get_metadata_columns(files: DataFrame) -> list[str]:
    """Return the file metadata columns propagated to parsed rows: all except the content columns."""
    return [
        name
        for name in files.columns
        if name not in ("file_text", "pdf_bytes", "content")
    ]
