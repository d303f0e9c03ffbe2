"""List and read files delivered to drop folders."""

import math
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayline.operators.stacking import union_tables
from assayline.scratch import materialize
from assayline.storage import describe, join, qualify_path, read_bytes, scan_folder

FILE_VERSION_KEY = ("file_path", "size_bytes", "modified_at")
# Holds the originals of files that were archived on another volume. It is never scanned.
ORIGINALS_FOLDER = ".archived"

LISTING_ARROW_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("size_bytes", pa.int64()),
        ("modified_at", pa.timestamp("us")),
    ]
)
LISTING_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp_ntz"
FILE_SCHEMA = f"{LISTING_SCHEMA}, content binary"

_BYTES_PER_BATCH = 32 << 20
_FILES_PER_TASK = 10_000


def modified_at(entry: fs.FileInfo) -> datetime:
    """Return the file's modification time as a naive UTC datetime."""
    return entry.mtime.astimezone(UTC).replace(tzinfo=None)


def list_inbox(
    folders_df: DataFrame, suffix: str, root: str, recursive: bool = False
) -> DataFrame:
    """List the files ending in ``suffix`` directly inside each ``folder_path`` under ``root``.

    Returns ``file_path`` (relative to the root), ``size_bytes`` and ``modified_at``. Listing runs on the executors
    because Spark's file sources collect it on the driver and skip empty files and names starting with ``_`` or ``.``.
    A single task lists and filters each folder's file names. Fetching file metadata is much slower, so the names are
    first repartitioned across all tasks to avoid skew from large folders.

    With ``recursive``, subfolders are listed breadth-first, and the input folders should not be nested in each other.
    """
    root, num_partitions = (
        qualify_path(folders_df.sparkSession, root),
        folders_df.sparkSession.sparkContext.defaultParallelism,
    )

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folders = (
            folder for batch in batches for folder in batch["file_path"].to_pylist()
        )
        return _to_record_batches(
            entry
            for folder in folders
            for entry in list_matching_entries(root, folder, suffix, recursive)
        )

    def fetch_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            with_file_metadata(
                root, (entry for batch in batches for entry in batch.to_pylist())
            )
        )

    def list_level(level_df: DataFrame) -> DataFrame:
        distinct_folders_df = (
            level_df.select("file_path")
            .repartition(num_partitions, "file_path")
            .distinct()
        )
        entries_df = distinct_folders_df.mapInArrow(
            list_entries, LISTING_SCHEMA
        ).repartition(num_partitions, "file_path")
        return materialize(entries_df.mapInArrow(fetch_metadata, LISTING_SCHEMA))

    is_folder = F.col("size_bytes").isNull()
    level_dfs = [
        list_level(
            folders_df.select(ensure_trailing_slash("folder_path").alias("file_path"))
        )
    ]
    while recursive and not level_dfs[-1].filter(is_folder).isEmpty():
        level_dfs.append(list_level(level_dfs[-1].filter(is_folder)))
    return union_tables(*level_dfs).filter(~is_folder)


def list_matching_entries(
    root: str, folder: str, suffix: str, recursive: bool
) -> Iterator[dict]:
    """Yield files ending in ``suffix`` (metadata may be null) and, if ``recursive``, slash-terminated subfolders."""
    for entry in scan_folder(join(root, folder)):
        if entry.type != fs.FileType.Directory:
            if entry.base_name.endswith(suffix):
                yield _get_file_version(folder + entry.base_name, entry)
        elif recursive and entry.base_name != ORIGINALS_FOLDER:
            yield _get_file_version(f"{folder}{entry.base_name}/", entry)


def with_file_metadata(root: str, entries: Iterable[dict]) -> Iterator[dict]:
    """Look up missing file sizes and modification times, skipping files that the lookup no longer finds."""
    for entry in entries:
        if entry["size_bytes"] is not None or entry["file_path"].endswith("/"):
            yield entry
        elif (file_info := describe(join(root, entry["file_path"]))).is_file:
            yield _get_file_version(entry["file_path"], file_info)


def _get_file_version(path: str, entry: fs.FileInfo) -> dict:
    return dict(
        zip(
            FILE_VERSION_KEY,
            (
                (path, entry.size, modified_at(entry))
                if entry.is_file
                else (path, None, None)
            ),
        )
    )


def _to_record_batches(entries: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while rows := list(islice(entries, _FILES_PER_TASK)):
        yield pa.RecordBatch.from_pylist(rows, LISTING_ARROW_SCHEMA)


def ensure_trailing_slash(path: Column | str) -> Column:
    """Append a trailing slash to the path if it is missing."""
    return F.regexp_replace(path, r"(?<!/)\z", "/")


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition a materialized file listing by path so that large folders are spread across all tasks."""
    num_partitions = max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        files_df.count() // _FILES_PER_TASK,
    )
    return files_df.repartition(num_partitions, "file_path")


def read_inbox(listing_df: DataFrame, root: str) -> DataFrame:
    """Add each listed file's ``content``, or null if read permission is denied.

    Files that were deleted or modified since listing (for example, files still being written) are skipped and left
    for the next run.
    """
    root = qualify_path(listing_df.sparkSession, root)
    return repartition_files(listing_df).mapInArrow(
        lambda batches: read_listed_files(root, batches), FILE_SCHEMA
    )


def read_listed_files(
    root: str, listing: Iterable[pa.RecordBatch], max_file_bytes: float = math.inf
) -> Iterator[pa.RecordBatch]:
    """Read one partition for :func:`read_inbox` in small batches. Files over ``max_file_bytes`` are not opened."""

    def read_content(file: dict) -> bytes | None:
        try:
            return (
                read_bytes(join(root, file["file_path"]))
                if file["size_bytes"] <= max_file_bytes
                else None
            )
        except (FileNotFoundError, PermissionError):
            return None

    for batch in listing:
        bucket_ids = batch["size_bytes"].to_numpy().cumsum() // _BYTES_PER_BATCH
        for sub_batch in (
            batch.filter(bucket_ids == bucket_id) for bucket_id in np.unique(bucket_ids)
        ):
            content_batch = sub_batch.append_column(
                "content",
                pa.array(map(read_content, sub_batch.to_pylist()), pa.binary()),
            )
            yield _filter_unchanged_batch(root, content_batch)


def filter_unchanged_files(listing_df: DataFrame, root: str) -> DataFrame:
    """Return the files that have not been deleted or modified since listing."""
    root = qualify_path(listing_df.sparkSession, root)
    return materialize(
        listing_df.mapInArrow(
            lambda batches: (_filter_unchanged_batch(root, batch) for batch in batches),
            listing_df.schema,
        )
    )


def _filter_unchanged_batch(root: str, batch: pa.RecordBatch) -> pa.RecordBatch:
    listed_files = batch.select(FILE_VERSION_KEY).to_pylist()
    is_unchanged = [
        _get_file_version(file["file_path"], describe(join(root, file["file_path"])))
        == file
        for file in listed_files
    ]
    return batch.filter(pa.array(is_unchanged, pa.bool_()))


def with_text(files_df: DataFrame) -> DataFrame:
    """Add ``file_text``: the content decoded as UTF-8, or null if it is not valid UTF-8."""
    return files_df.withColumn(
        "file_text", F.try_validate_utf8(F.col("content").cast("string"))
    )
