"""Read WARC web archives (ISO 28500) into a DataFrame of records."""

import re
import zlib
from collections.abc import Iterator
from functools import partial
from io import BufferedReader
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from assayline import storage

_RAW_RECORD_SCHEMA = pa.schema(
    {
        "warc_file": pa.string(),
        "record_no": pa.int64(),
        "warc_head": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)
_BATCH_BYTES = 8 << 20
_CHUNK_BYTES = 1 << 20
_PACKED_BYTES = 1 << 15
# Maximum row size supported by Spark and Arrow.
_MAX_ROW_BYTES = (1 << 31) - 2 * _BATCH_BYTES
_GZIP_MAGIC = b"\x1f\x8b\x08"

_NON_WHITESPACE = re.compile(rb"\S")
_RECORD_START = re.compile(rb"WARC/\d\.\d\d?\r?\n")
_HEADER_END = re.compile(rb"\n\r?\n")
_RECORD_END = re.compile(rb"\r?\n\r?\n|\s*(?:WARC/|\Z)")
# Enough lookahead to match any of the patterns above.
_LOOKAHEAD_BYTES = 16
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*0*(\d+)\s*$")
_HTTP_HEADER = re.compile(rb"(?s)HTTP/.*?(?:\n\r?\n|\Z)")


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``input_dir``, streaming each file in a single task.

    Records containing an HTTP response include its ``status`` and ``headers`` (lowercased ``name`` with its ``value``,
    in original order). ``payload`` is the rest of the content block, unmodified.

    After corrupt data, including gzip corruption, parsing resumes at the next record. Each skipped range yields one
    row with the error in ``problem``, as does a record that exceeds Spark's 2 GB row limit.
    """
    files = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    raw_records = files.select("path").mapInArrow(
        _parse_warc_files, from_arrow_schema(_RAW_RECORD_SCHEMA)
    )

    def extract_field(name: str) -> Column:
        return F.nullif(
            F.trim(F.regexp_extract("warc_head", rf"(?i)\nWARC-{name}:([^\r\n]*)", 1)),
            F.lit(""),
        )

    def parse_header(line: Column) -> Column:
        name, value = (
            F.btrim(F.split(line, ":", 2)[index], F.lit(" \t")) for index in (0, 1)
        )
        return F.struct(F.lower(name).alias("name"), value.alias("value"))

    unfolded_headers = F.regexp_replace("http_head", r"\r?\n[ \t]+", " ")
    return raw_records.select(
        "warc_file",
        "record_no",
        extract_field("Record-ID").alias("record_id"),
        extract_field("Type").alias("record_type"),
        extract_field("Target-URI").alias("url"),
        F.try_to_timestamp(extract_field("Date")).alias("captured_at"),
        extract_field("Profile").alias("profile"),
        extract_field("Payload-Digest").alias("payload_digest"),
        extract_field("(?:Truncated|Segment-Number)").isNotNull().alias("partial"),
        F.regexp_extract("http_head", r"^\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        F.transform(
            F.regexp_extract_all(unfolded_headers, F.lit(r"\n([^:\r\n]+:[^\r\n]*)")),
            parse_header,
        ).alias("headers"),
        "payload",
        "problem",
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the value of the last header matching ``name``, or null if absent. ``name`` must be lowercase."""
    return F.try_element_at(
        F.filter(headers, lambda header: F.lower(header["name"]) == name), F.lit(-1)
    )["value"]


def _parse_warc_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for row in (
        row
        for batch in batches
        for path in batch["path"].to_pylist()
        for row in _parse_warc_file(path)
    ):
        rows.append(row)
        size += sum(
            len(row.get(name) or "") for name in ("warc_head", "http_head", "payload")
        )
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RAW_RECORD_SCHEMA)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RAW_RECORD_SCHEMA)


def _parse_warc_file(path: str) -> Iterator[dict]:
    with BufferedReader(storage.open_file(path), _CHUNK_BYTES) as stream:
        chunks = (
            _decompress_gzip_members(stream)
            if path.endswith(".gz")
            else iter(partial(stream.read, _CHUNK_BYTES), b"")
        )
        segments = (
            (
                [{"problem": "the compression is damaged"}]
                if is_corrupt
                else _RecordParser(segment_chunks)
            )
            for is_corrupt, segment_chunks in groupby(
                chunks, lambda chunk: chunk is None
            )
        )
        runs = groupby(
            (row for segment in segments for row in segment),
            lambda row: "problem" in row,
        )
        rows = (
            row
            for is_error, run in runs
            for row in islice(run, 1 if is_error else None)
        )
        for record_no, row in enumerate(rows):
            yield {"warc_file": path, "record_no": record_no, **row}


def _decompress_gzip_members(stream: BufferedReader) -> Iterator[bytes | None]:
    """Yield decompressed chunks from each gzip member, with ``None`` marking a corrupt or truncated member."""
    size = stream.raw.size()
    while stream.tell() < size:
        start = stream.tell()
        decompressor = zlib.decompressobj(wbits=31)
        try:
            while not decompressor.eof:
                compressed = decompressor.unconsumed_tail or stream.read(_PACKED_BYTES)
                chunk = decompressor.decompress(compressed, _CHUNK_BYTES)
                if not (compressed or chunk):
                    raise EOFError
                yield chunk
            stream.seek(stream.tell() - len(decompressor.unused_data))
        except (zlib.error, EOFError):
            yield None
            stream.seek(start + 1)
            while len(compressed := stream.read(_PACKED_BYTES)) >= len(_GZIP_MAGIC):
                magic_pos = compressed.find(_GZIP_MAGIC)
                stream.seek(
                    stream.tell()
                    - (
                        len(compressed) - magic_pos
                        if magic_pos >= 0
                        else len(_GZIP_MAGIC) - 1
                    )
                )
                if magic_pos >= 0:
                    break


class _RecordParser:
    """Parses WARC records from a stream of byte chunks.

    Bytes stay in the ``ahead`` buffer until a record is validated, so an incorrect Content-Length does not cause
    subsequent records to be lost.
    """

    def __init__(self, chunks: Iterator[bytes]):
        self.chunks, self.ahead = chunks, bytearray()

    def __iter__(self) -> Iterator[dict]:
        while self._skip_to(_NON_WHITESPACE):
            try:
                yield self._take_record()
            except ValueError as error:
                yield {"problem": str(error)}
                del self.ahead[:1]
                self._skip_to(_RECORD_START)

    def _take_record(self) -> dict:
        self._holds(_LOOKAHEAD_BYTES)
        if not self.ahead.startswith(b"WARC/"):
            raise ValueError("not the head of a record")
        while not (header_end_match := _HEADER_END.search(self.ahead)):
            bytes_searched = len(self.ahead)
            self._holds(min(2 * bytes_searched, _MAX_ROW_BYTES))
            if len(self.ahead) == bytes_searched:
                raise ValueError("the head has no end")
        start = header_end_match.end()
        length_match = _CONTENT_LENGTH.search(self.ahead, 0, header_end_match.end())
        if not length_match or _RECORD_START.search(self.ahead, 1, start):
            raise ValueError("the head is incomplete")
        end = start + int(length_match[1])
        if end > _MAX_ROW_BYTES:
            raise ValueError(f"a record of {end} bytes does not fit a row")
        self._holds(end + _LOOKAHEAD_BYTES)
        if len(self.ahead) < end or not _RECORD_END.match(self.ahead, end):
            raise ValueError("the record does not end where its length says")
        http_match = _HTTP_HEADER.match(self.ahead, start, end)
        record = {
            "warc_head": self.ahead[:start].decode(errors="replace"),
            "http_head": http_match and http_match[0].decode("latin-1"),
            "payload": self.ahead[http_match.end() if http_match else start : end],
        }
        del self.ahead[:end]
        return record

    def _holds(self, size: int) -> bool:
        """Fill the buffer to at least ``size`` bytes. Return False if the input ends first."""
        while len(self.ahead) < size and (chunk := next(self.chunks, None)) is not None:
            self.ahead += chunk
        return len(self.ahead) >= size

    def _skip_to(self, pattern: re.Pattern) -> bool:
        while not (match := pattern.search(self.ahead)):
            del self.ahead[:-_LOOKAHEAD_BYTES]
            if not self._holds(len(self.ahead) + 1):
                self.ahead.clear()
                return False
        del self.ahead[: match.start()]
        return True
