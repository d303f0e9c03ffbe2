"""Export a feed as numbered series of Excel workbooks and read them back.

Rows are numbered and repartitioned by workbook, so each workbook (at most one full sheet) is written by a single
task. Large series are therefore written in parallel.
"""

import hashlib
import re
from collections.abc import Iterator, Mapping
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.feeds import Feed
from assayline.operators.ordering import scan, position_bucket, sum_before
from assayline.operators.stacking import prepend_template_row
from assayline.scratch import materialize
from assayline.session import limit_arrow_batch_size
from assayline.sinks.xlsx import MAX_SHEET_ROWS, read_workbook, write_workbook
from assayline.storage import create_file, join, open_file, qualify_path

_WORKBOOK_KEY = ("series", "book_no")
_ROWS_PER_CHUNK = 65_536
_MAX_LABEL_LENGTH = 60


def export_workbooks(
    df: DataFrame,
    feed: Feed,
    source: str,
    folder: str | Mapping[str, str],
    series: Column | None = None,
    sheet_rows: int = MAX_SHEET_ROWS,
) -> DataFrame:
    """Write a feed's text rows to ``folder``, ordered by the ``source`` column and position in the source file.

    Each ``series`` value gets its own workbooks, numbered from 0. Every workbook starts with a header of the stored
    column names and the feed's template row, if any. Each workbook is written atomically and named only by its
    series and number, so the export is idempotent. ``folder`` may also map each series to its own folder.

    Returns one row per workbook: ``path``, ``series``, ``book_no`` and ``row_count`` (data rows only).
    """
    template_rows = 1 if feed.template_row else 0
    rows_per_workbook = sheet_rows - 1 - template_rows
    headings = list(feed.stored_names.values())
    columns = feed.columns

    numbered_df = _number_rows_in_series(
        df.withColumn("series", F.lit("") if series is None else series),
        source,
        feed.item,
    )
    bucketed_df = numbered_df.select(
        "series",
        position_bucket("number", rows_per_workbook).alias("book_no"),
        (F.col("number") % rows_per_workbook).alias("position"),
        *columns,
    )
    if feed.template_row:
        bucketed_df = prepend_template_row(bucketed_df, feed.template_row, "position")

    folders = {None: folder} if isinstance(folder, str) else folder
    prefixes = {
        series_name: join(qualify_path(df.sparkSession, path), feed.name)
        for series_name, path in folders.items()
    }

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for workbook_key, workbook_batches in groupby(
            _split_batches_by_workbook(batches), key=_get_workbook_key
        ):
            path = _build_workbook_path(
                prefixes.get(None) or prefixes[workbook_key["series"]], **workbook_key
            )
            with create_file(path) as sink:
                rows_written = write_workbook(
                    sink,
                    headings,
                    (batch.select(columns).columns for batch in workbook_batches),
                )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "path": path,
                        **workbook_key,
                        "row_count": rows_written - template_rows,
                    }
                ]
            )

    limit_arrow_batch_size(df.sparkSession)
    workbooks_df = (
        bucketed_df.repartition(*_WORKBOOK_KEY)
        .sortWithinPartitions(*_WORKBOOK_KEY, "position")
        .mapInArrow(
            write_partition, "path string, series string, book_no long, row_count long"
        )
    )
    return materialize(workbooks_df)


def read_workbooks(workbooks_df: DataFrame, feed: Feed) -> DataFrame:
    """Read exported workbooks, skipping headers, as ``series``, ``book_no``, ``sheet_row`` and the feed's columns."""
    columns = feed.columns

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for workbook in (
            workbook for batch in batches for workbook in batch.to_pylist()
        ):
            with open_file(workbook["path"]) as source:
                first_row = 1
                for data_columns in read_workbook(source, len(columns)):
                    row_count = len(data_columns[0])
                    key_columns = [
                        pa.repeat(workbook["series"], row_count),
                        pa.repeat(workbook["book_no"], row_count).cast(pa.int32()),
                        pa.arange(first_row, first_row + row_count).cast(pa.int32()),
                    ]
                    yield pa.record_batch(
                        key_columns + data_columns,
                        ["series", "book_no", "sheet_row", *columns],
                    )
                    first_row += row_count

    schema = "series string, book_no int, sheet_row int, " + ", ".join(
        f"{name} string" for name in columns
    )
    partitioned_df = workbooks_df.repartitionByRange(
        max(workbooks_df.count(), 1), F.desc("row_count"), "path"
    )
    return partitioned_df.mapInArrow(read_partition, schema).filter(
        F.col("sheet_row") > 1
    )


def _number_rows_in_series(df: DataFrame, source: str, item: str) -> DataFrame:
    """Add a zero-based row ``number`` within each series, using per-chunk offsets to avoid a global sort."""
    chunk_key = ["series", source, "piece"]
    chunked_df = df.withColumn("piece", position_bucket(item, _ROWS_PER_CHUNK))
    counts_df = chunked_df.groupBy(*chunk_key).count()
    offsets_df = scan(
        counts_df, ["series"], [source, "piece"], start=sum_before(F.col("count"))
    )
    index_in_chunk = (
        F.row_number().over(Window.partitionBy(*chunk_key).orderBy(item)) - 1
    )
    return chunked_df.join(offsets_df, chunk_key).withColumn(
        "number", F.col("start") + index_in_chunk
    )


def _build_workbook_path(prefix: str, series: str, book_no: int) -> str:
    """Build a workbook path with a readable series label and a hash that disambiguates identical labels."""
    if not series:
        return f"{prefix}_{book_no}.xlsx"
    label = re.sub("[^A-Za-z0-9]+", "-", series).strip("-")[-_MAX_LABEL_LENGTH:]
    return f"{prefix}_{label}_{hashlib.blake2b(series.encode(), digest_size=8).hexdigest()}_{book_no}.xlsx"


def _split_batches_by_workbook(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_ends = sorted(
            {
                end
                for name in _WORKBOOK_KEY
                for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
            }
        )
        yield from (batch[start:end] for start, end in pairwise([0, *run_ends]))


def _get_workbook_key(batch: pa.RecordBatch) -> dict:
    return {name: batch[name][0].as_py() for name in _WORKBOOK_KEY}
