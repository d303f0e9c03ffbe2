"""Read text files of any size in parallel by splitting them into chunks.

A chunk is a byte range that contains the lines starting within it. The reader skips any partial line at the start and
reads past the end to finish the last line, so chunk boundaries never split a line, a CRLF or a multibyte character.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.scratch import materialize
from assayline.sources.inbox import repartition_files
from assayline.storage import join, open_file, qualify_path

CHUNK_BYTES = 4 << 20

_LINE_END = re.compile(rb"\r\n|\n|\r")
_PROBE_BYTES = 1 << 12
_BYTES_PER_BATCH = 4 << 20
_BYTES_PER_TASK = 128 << 20
_BYTES_TO_OPEN = 1 << 14
_CONTENT_TYPE = pa.struct({"content": pa.binary(), "line_starts": pa.list_(pa.int64())})


def split_files(
    files_df: DataFrame, root: str, chunk_bytes: int = CHUNK_BYTES, head_lines: int = 0
) -> DataFrame:
    """Split each ``file_path`` under ``root`` into one row per chunk, with ``piece_no``, ``start`` and ``end``.

    Chunk 0 holds only the first ``head_lines`` lines; the others span up to ``chunk_bytes`` each. The chunks cover
    the listed ``size_bytes``, so data appended after listing is left for a later run.
    """
    if chunk_bytes < 1:
        raise ValueError("a piece must have at least one byte")
    root = qualify_path(files_df.sparkSession, root)

    def get_header_size(file: dict) -> int:
        size, offset = file["size_bytes"], 0
        try:
            with open_file(join(root, file["file_path"])) as source:
                for _ in range(head_lines if source.size() >= size else 0):
                    offset = _find_line_start(source, offset + 1, size, size)
        except (FileNotFoundError, PermissionError):
            return size
        return offset

    def add_header_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "head_bytes",
                pa.array(map(get_header_size, batch.to_pylist()), pa.int64()),
            )

    header_size = F.col("head_bytes")
    size = F.col("size_bytes")
    chunk_index = F.col("piece_no")
    start = F.when(chunk_index == 0, 0).otherwise(
        header_size + (chunk_index - 1) * chunk_bytes
    )
    return materialize(
        repartition_files(files_df)
        .mapInArrow(add_header_sizes, f"{files_df.schema.toDDL()}, head_bytes long")
        .withColumn(
            "piece_no",
            F.explode(F.sequence(F.lit(0), F.ceil((size - header_size) / chunk_bytes))),
        )
        .withColumns(
            {
                "start": start,
                "end": F.least(header_size + chunk_index * chunk_bytes, size),
            }
        )
        .drop("head_bytes")
    )


def read_chunks(chunks_df: DataFrame, root: str) -> DataFrame:
    """Add ``content`` and ``line_starts`` (byte offsets from the start of the file) to each materialized chunk.

    Both are null if the file is missing or truncated, or read permission is denied. Individual chunks are distributed
    across tasks, and each task holds only a few megabytes in memory at a time.
    """
    root = qualify_path(chunks_df.sparkSession, root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket_ids = (
                batch["end"].to_numpy() - batch["start"].to_numpy()
            ).cumsum() // _BYTES_PER_BATCH
            for sub_batch in (
                batch.filter(bucket_ids == bucket_id)
                for bucket_id in np.unique(bucket_ids)
            ):
                contents = pa.array(
                    (_read_chunk(root, chunk) for chunk in sub_batch.to_pylist()),
                    _CONTENT_TYPE,
                )
                yield pa.record_batch(
                    sub_batch.columns + contents.flatten(),
                    sub_batch.column_names + _CONTENT_TYPE.names,
                )

    read_cost_bytes = (
        chunks_df.agg(F.sum(F.col("end") - F.col("start") + _BYTES_TO_OPEN)).first()[0]
        or 0
    )
    num_partitions = max(
        chunks_df.sparkSession.sparkContext.defaultParallelism,
        read_cost_bytes // _BYTES_PER_TASK,
    )
    schema = f"{chunks_df.schema.toDDL()}, content binary, line_starts array<long>"
    return chunks_df.repartition(num_partitions, "file_path", "piece_no").mapInArrow(
        read_partition, schema
    )


def _read_chunk(root: str, chunk: dict) -> tuple[bytes, np.ndarray] | None:
    end, size = chunk["end"], chunk["size_bytes"]
    try:
        with open_file(join(root, chunk["file_path"])) as source:
            if source.size() < size:
                return None
            start = _find_line_start(source, chunk["start"], end, size)
            content = (
                source.read_at(_find_line_start(source, end, size, size) - start, start)
                if start < end
                else b""
            )
    except (FileNotFoundError, PermissionError):
        return None
    data = np.frombuffer(content, np.uint8)
    is_line_start = np.ones(len(data), bool)
    is_line_start[1:] = (data[:-1] == ord("\n")) | (data[:-1] == ord("\r")) & (
        data[1:] != ord("\n")
    )
    return content, start + np.flatnonzero(is_line_start)


def _find_line_start(
    source: pa.NativeFile, offset: int, search_end: int, size: int
) -> int:
    """Return the first line start at or after ``offset``, or at least ``search_end`` if none occurs before it."""
    if offset == 0:
        return 0
    for probe_offset in range(offset - 1, search_end, _PROBE_BYTES):
        # Read one extra byte to detect a CRLF that spans the probe boundary.
        match = _LINE_END.search(
            source.read_at(min(_PROBE_BYTES + 1, size - probe_offset), probe_offset)
        )
        if match and match.start() < _PROBE_BYTES:
            return probe_offset + match.end()
    return size
