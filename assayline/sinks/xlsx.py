"""Read and write single-sheet XLSX workbooks of text cells, streaming them to limit memory use per task."""

import re
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain
from tempfile import SpooledTemporaryFile
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc

MAX_SHEET_ROWS = 1_048_576

_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats"
_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SHEET_PATH = "xl/worksheets/sheet1.xml"


def _build_relationship_xml(kind: str, target: str) -> str:
    return (
        f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships"><Relationship Id="rId1" '
        f'Type="{_SCHEMA_BASE_URL}/officeDocument/2006/relationships/{kind}" Target="{target}"/></Relationships>'
    )


# Package parts that every workbook requires in addition to the worksheet.
_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_MEDIA_TYPE_PREFIX}-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.sheet.main+xml"/>'
        f'<Override PartName="/{_SHEET_PATH}" ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": _build_relationship_xml("officeDocument", "xl/workbook.xml"),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_SCHEMA_BASE_URL}/spreadsheetml/2006/main" xmlns:r="{_SCHEMA_BASE_URL}/officeDocument/2006/relationships">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": _build_relationship_xml(
        "worksheet", "worksheets/sheet1.xml"
    ),
}

# Characters that must be escaped in XML text. Characters that are illegal in XML are encoded as _xHHHH_.
_CHAR_TO_ENTITY = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_ENTITY_TO_CHAR = {entity: character for character, entity in _CHAR_TO_ENTITY.items()}
_TO_ESCAPE = re.compile("[&<>\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})")
_MAY_NEED_ESCAPES = r"[&<>\x00-\x08\x0b-\x1f\x{fffe}\x{ffff}]|_x"
_ESCAPED = re.compile("&amp;|&lt;|&gt;|&#13;|_x([0-9A-Fa-f]{4})_")
_CELL_TEXT = re.compile('<c [^>]*+>(?:<is><t xml:space="preserve">([^<]*+))?+')
_CHUNK_BYTES = 4 << 20
_BATCH_XML_BYTES = 2 << 20
_CELL_MARKUP_BYTES = 72
_LARGE_SHEET_BYTES = 128 << 20
_MAX_LOOKAHEAD_MEMORY_BYTES = 1 << 20


def write_workbook(
    sink: BinaryIO, headings: Sequence[str], batches: Iterable[Sequence[pa.Array]]
) -> int:
    """Write a header row followed by batches of string columns, and return the row count excluding the header.

    The output is byte-for-byte deterministic.
    """
    row_count = 0

    def iter_sheet_xml() -> Iterator[bytes | pa.Buffer]:
        nonlocal row_count
        yield f'{_XML_DECLARATION}<worksheet xmlns="{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"><sheetData>'.encode()
        yield _rows_xml([pa.array([heading]) for heading in headings], first_row=1)
        for columns in chain.from_iterable(map(_split_batch, batches)):
            yield _rows_xml(columns, first_row=row_count + 2)
            row_count += len(columns[0])
        yield b"</sheetData></worksheet>"

    # Older applications cannot open ZIP64 entries, so enable ZIP64 only if the sheet exceeds the size threshold.
    with (
        _peek_exceeds_limit(iter_sheet_xml(), _LARGE_SHEET_BYTES) as (is_large, chunks),
        zipfile.ZipFile(sink, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as package,
    ):
        for name, xml in _STATIC_PARTS.items():
            package.writestr(
                zipfile.ZipInfo(name), _XML_DECLARATION + xml, zipfile.ZIP_DEFLATED
            )
        with package.open(_SHEET_PATH, "w", force_zip64=is_large) as sheet:
            sheet.writelines(chunks)
    return row_count


def read_workbook(source: BinaryIO, width: int) -> Iterator[list[pa.Array]]:
    """Yield batches of string columns from :func:`write_workbook` output, header first. Empty cells become null."""
    with zipfile.ZipFile(source) as package, package.open(_SHEET_PATH) as sheet:
        remainder = b""
        while chunk := sheet.read(_CHUNK_BYTES):
            rows_xml, _, remainder = (remainder + chunk).rpartition(b"</row>")
            raw_values = pa.array(_CELL_TEXT.findall(rows_xml.decode()), pa.string())
            cells = pc.if_else(
                pc.equal(raw_values, ""),
                None,
                _substitute(raw_values, "&|_x", _ESCAPED, _unescape_match),
            )
            yield [cells[column_index::width] for column_index in range(width)]


def _split_batch(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    """Split a batch into small row slices, since building a slice's XML holds several copies of it in memory."""
    row_count = len(columns[0])
    xml_bytes = sum(
        column.nbytes + row_count * _CELL_MARKUP_BYTES for column in columns
    )
    step = row_count * _BATCH_XML_BYTES // max(xml_bytes, 1) + 1
    return (
        [column[start : start + step] for column in columns]
        for start in range(0, row_count, step)
    )


@contextmanager
def _peek_exceeds_limit(
    chunks: Iterator[bytes | pa.Buffer], limit: int
) -> Iterator[tuple[bool, Iterator[bytes | pa.Buffer]]]:
    """Yield whether the chunks total more than ``limit`` bytes, along with an iterator over all of them.

    Lookahead chunks are buffered compressed. Free text compresses poorly, so the buffer spills to disk above 1 MiB.
    """
    codec = pa.Codec("zstd")
    chunk_sizes = []
    total_bytes = 0
    with SpooledTemporaryFile(_MAX_LOOKAHEAD_MEMORY_BYTES) as buffer:
        while total_bytes <= limit and (chunk := next(chunks, None)) is not None:
            chunk_sizes.append(
                (buffer.write(codec.compress(chunk, asbytes=True)), len(chunk))
            )
            total_bytes += len(chunk)
        buffer.seek(0)
        yield total_bytes > limit, chain(
            (
                codec.decompress(buffer.read(compressed_size), raw_size)
                for compressed_size, raw_size in chunk_sizes
            ),
            chunks,
        )


def _rows_xml(columns: Sequence[pa.Array], first_row: int) -> pa.Buffer:
    def concat(*parts: pa.Array | str) -> pa.Array:
        return pc.binary_join_element_wise(*parts, "")

    row_numbers = pa.arange(first_row, first_row + len(columns[0])).cast(pa.string())
    parts = ['<row r="', row_numbers, '">']
    for index, column in enumerate(columns):
        escaped_text = _substitute(
            column.cast(pa.string()), _MAY_NEED_ESCAPES, _TO_ESCAPE, _escape_match
        )
        value_xml = concat(
            '" t="inlineStr"><is><t xml:space="preserve">',
            escaped_text,
            "</t></is></c>",
        )
        parts += [
            f'<c r="{_column_letters(index)}',
            row_numbers,
            value_xml.fill_null('"/>'),
        ]
    rows = concat(*parts, "</row>")
    return pc.binary_join(pa.ListArray.from_arrays([0, len(rows)], rows), "")[
        0
    ].as_buffer()


def _substitute(
    values: pa.Array,
    prefilter: str,
    pattern: re.Pattern,
    replacement: Callable[[re.Match], str],
) -> pa.Array:
    """Apply a Python regex substitution only to the values that match ``prefilter``, which are typically few."""
    mask = pc.match_substring_regex(values, prefilter).fill_null(False)
    replaced = [
        pattern.sub(replacement, text) for text in values.filter(mask).to_pylist()
    ]
    return (
        pc.replace_with_mask(values, mask, pa.array(replaced, pa.string()))
        if replaced
        else values
    )


def _escape_match(found: re.Match) -> str:
    return _CHAR_TO_ENTITY.get(found[0]) or f"_x{ord(found[0]):04X}_"


def _unescape_match(found: re.Match) -> str:
    return _ENTITY_TO_CHAR.get(found[0]) or chr(int(found[1], 16))


def _column_letters(index: int) -> str:
    quotient, remainder = divmod(index, 26)
    return (_column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )
