"""Default PDF decoder, which extracts ruling lines and positioned text from each page.

Supports machine-generated forms without object streams. Other files are rejected; to read them, pass a :data:`Decoder`
backed by a full PDF library, or by OCR for scans. Text in a custom font encoding is passed through undecoded.
"""

import math
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

Matrix = tuple[float, float, float, float, float, float]
Rule = tuple[float, float, float, float]
Objects = dict[int, tuple[bytes, bytes]]
"""Maps each PDF object number to its dictionary and raw stream."""


class PageMarks(NamedTuple):
    """The lines and text on a page, in upright coordinates with y increasing downward."""

    rules: list[Rule]
    """Line segments from ``(x0, y0)`` to ``(x1, y1)``."""
    strings: list[tuple[float, float, str]]
    """Text strings with their ``(x, y)`` start positions, in drawing order."""
    font_of: tuple[int | None, ...] = ()
    """Index into ``fonts`` for each string that holds hexadecimal character codes instead of decoded text."""
    fonts: tuple[str, ...] = ()
    """Raw definitions of the fonts referenced by ``font_of``."""


Decoder = Callable[[bytes, int | None], list[PageMarks]]
"""Takes PDF bytes and the last page to decode (``None`` for all); raises ``ValueError`` if the file is unreadable."""

# Transforms from page space to upright, y-down coordinates, keyed by clockwise /Rotate angle.
_ROTATION_MATRICES = {
    0: (1, 0, 0, -1, 0, 0),
    90: (0, 1, 1, 0, 0, 0),
    180: (-1, 0, 0, 1, 0, 0),
    270: (0, -1, -1, 0, 0, 0),
}

# In points, with a small tolerance for rounding errors from rotation.
_MAX_RULE_THICKNESS = 2.01

_STRING = r"\((?:[^\\()]++|\\.|\([^\\()]*\))*+\)|<[0-9A-Fa-f\s]*>"
_STRINGS = re.compile(_STRING, re.S)
_ANY_OPERATION = rf"((?:[-+.\d\s\[\]]++|{_STRING}|/[^\s/\[(<]*+)*+)([A-Za-z'\"*]+|.?)"
# Fast path: forms consist mostly of text objects with one plain string. Matching each in one step halves decoding time.
_PLAIN_TEXT = (
    r"\s*BT /(\w+) [\d.]+ Tf ([-\d.]+) ([-\d.]+) Td \(([^\\()\x80-\x9f]*)\) Tj ET"
)
_OPERATIONS = re.compile(f"{_PLAIN_TEXT}|{_ANY_OPERATION}", re.S | re.A)
_ESCAPE = re.compile(r"\\([0-7]{1,3}|\r\n|.)", re.S)
_ESCAPED = {
    "n": "\n",
    "r": "\r",
    "t": "\t",
    "b": "\b",
    "f": "\f",
    "\n": "",
    "\r": "",
    "\r\n": "",
}
_OBJECT = re.compile(rb"(\d+)\s+\d+\s+obj\b(.*?)(endobj|stream\r?\n)", re.S)
_CUSTOM_ENCODING = re.compile(rb"/Differences|/Identity-|/Type[03]\b")
_NAMED_REFERENCE = re.compile(rb"/([^\s/]+)\s+(\d+)\s+\d+\s+R")
_REFERENCE = re.compile(rb"(\d+)\s+\d+\s+R")


def decode_pages(data: bytes, last_page: int | None = None) -> list[PageMarks]:
    """Decode a PDF into per-page marks. Raise ``ValueError`` if the file is corrupt, even beyond ``last_page``."""
    if not data.startswith(b"%PDF-") or not data.rstrip().endswith(b"%%EOF"):
        raise ValueError("not a complete PDF file")
    try:
        objects = _read_objects(data)
        catalog = objects[_get_references(data[data.rindex(b"/Root") :], b"Root")[0]][0]
        pages = list(_walk_pages(objects, _get_references(catalog, b"Pages")[0], b""))
        return [_read_page(objects, *page) for page in pages[:last_page]]
    except (LookupError, TypeError, RecursionError, zlib.error) as error:
        raise ValueError(f"damaged PDF file: {error!r}") from error


def _read_objects(data: bytes) -> Objects:
    objects, offset = {}, 0
    while match := _OBJECT.search(data, offset):
        stream_length = (
            0
            if match[3] == b"endobj"
            else int(re.search(rb"/Length\s+(\d++)(?!\s+\d+\s+R)", match[2])[1])
        )
        offset = match.end() + stream_length
        objects[int(match[1])] = match[2], data[match.end() : offset]
    return objects


def _get_references(dictionary: bytes, key: bytes) -> list[int]:
    """Return the object numbers referenced by ``key`` in a PDF dictionary."""
    match = re.search(rb"/%s\s*(\[[^\]]*\]|\d+\s+\d+\s+R)" % key, dictionary)
    return [int(number) for number in _REFERENCE.findall(match[1])] if match else []


def _decode_stream(dictionary: bytes, raw: bytes) -> bytes:
    return zlib.decompress(raw) if b"/Filter" in dictionary else raw


def _walk_pages(
    objects: Objects, object_number: int, inherited: bytes
) -> Iterator[tuple[bytes, str]]:
    """Traverse a page tree node, yielding each page's dictionary (prefixed with its ancestors') and content stream."""
    node = objects[object_number][0]
    if b"/Kids" in node:
        for child in _get_references(node, b"Kids"):
            yield from _walk_pages(objects, child, inherited + node)
    else:
        content = b"\n".join(
            _decode_stream(*objects[number])
            for number in _get_references(node, b"Contents")
        )
        yield inherited + node, content.decode("latin-1")


def _read_page(objects: Objects, page: bytes, content: str) -> PageMarks:
    for key in (b"Resources", b"Font", b"XObject"):
        page += b"".join(objects[number][0] for number in _get_references(page, key))
    resources = {
        name.decode("latin-1"): objects.get(int(number), (b"", b""))
        for name, number in _NAMED_REFERENCE.findall(page)
    }
    angle = int([0, *re.findall(rb"/Rotate\s+(-?\d+)", page)][-1])
    rules, text_runs = _read_marks(content, _ROTATION_MATRICES[angle % 360], resources)

    custom_fonts = {}
    for name in {run[3] for run in text_runs} & resources.keys():
        font = resources[name][0]
        font += b"".join(
            objects[number][0] for number in _get_references(font, b"Encoding")
        )
        if _CUSTOM_ENCODING.search(font) or (
            b"/ToUnicode" in font and b"/WinAnsi" not in font
        ):
            font += b"".join(
                _decode_stream(*objects[number])
                for number in _get_references(font, b"ToUnicode")
            )
            custom_fonts[name] = font.decode("latin-1")
    if not custom_fonts:
        return PageMarks(
            rules,
            [
                (x, y, raw if raw.isascii() else _decode_win_ansi(raw))
                for x, y, raw, _ in text_runs
            ],
        )
    font_indices = {name: index for index, name in enumerate(custom_fonts)}
    strings = [
        (
            x,
            y,
            (
                raw.encode("latin-1").hex()
                if font in font_indices
                else _decode_win_ansi(raw)
            ),
        )
        for x, y, raw, font in text_runs
    ]
    string_font_indices = tuple(font_indices.get(font) for *_, font in text_runs)
    return PageMarks(rules, strings, string_font_indices, tuple(custom_fonts.values()))


def _read_marks(
    content: str, ctm: Matrix, resources: dict[str, tuple[bytes, bytes]]
) -> tuple[list, list]:
    """Parse ruling lines and ``(x, y, codes, font)`` text runs, merging consecutive strings that share an origin."""
    rules = []
    text_runs = []
    path = []
    fill_rules = []
    state_stack = []
    text_matrix = ctm
    leading = 0.0
    font = ""
    continues_run = False
    current_point = subpath_start = (0.0, 0.0)
    for font_name, x, y, text, operands, operator in _OPERATIONS.findall(content):
        if operator in ("h", "s", "b", "b*") and current_point != subpath_start:
            path.append(current_point + subpath_start)
            current_point = subpath_start
        match operator:
            case "" if x:
                font = font_name
                text_runs.append(
                    (*_transform_point(ctm, float(x), float(y)), text, font)
                )
            case "BT":
                text_matrix, continues_run = ctm, False
            case "Td" | "TD":
                x, y = map(float, operands.split())
                text_matrix = text_matrix[:4] + _transform_point(text_matrix, x, y)
                continues_run = False
                leading = -y if operator == "TD" else leading
            case "Tj" | "TJ" | "T*" | "'":
                if operator in ("T*", "'"):
                    text_matrix = text_matrix[:4] + _transform_point(
                        text_matrix, 0, -leading
                    )
                    continues_run = False
                if operator != "T*":
                    prefix = (
                        text_runs.pop()[2]
                        if continues_run and text_runs[-1][3] == font
                        else ""
                    )
                    text_runs.append(
                        (
                            *text_matrix[4:],
                            prefix
                            + "".join(
                                map(_parse_string_token, _STRINGS.findall(operands))
                            ),
                            font,
                        )
                    )
                    continues_run = True
            case "m":
                current_point = subpath_start = _transform_point(
                    ctm, *map(float, operands.split())
                )
            case "l":
                path.append(
                    current_point + _transform_point(ctm, *map(float, operands.split()))
                )
                current_point = path[-1][2:]
            case "re":
                corners = _transform_rectangle(ctm, *map(float, operands.split()))
                path += [corners[side - 1] + corners[side] for side in range(4)]
                fill_rules += _bar_to_rules(corners)
            case "S" | "s" | "B" | "B*" | "b" | "b*":
                rules += path
                path = []
                fill_rules = []
                subpath_start = current_point
            case "f" | "F" | "f*" | "n":
                rules += fill_rules if operator != "n" else []
                path = []
                fill_rules = []
                subpath_start = current_point
            case "Do":
                for box in _iter_painted_rectangles(
                    *resources.get(operands.strip()[1:], (b"", b""))
                ):
                    rules += _bar_to_rules(_transform_rectangle(ctm, *box))
            case "Tf":
                font = operands.split()[0][1:]
            case "TL":
                leading = float(operands)
            case "Tm":
                text_matrix = _compose_matrices(operands, ctm)
                continues_run = False
            case "cm":
                ctm = _compose_matrices(operands, ctm)
            case "q":
                state_stack.append((ctm, font))
            case "Q":
                ctm, font = state_stack.pop()
    return rules, text_runs


def _transform_point(matrix: Matrix, x: float, y: float) -> tuple[float, float]:
    a, b, c, d, e, f = matrix
    return a * x + c * y + e, b * x + d * y + f


def _transform_rectangle(
    matrix: Matrix, x: float, y: float, width: float, height: float
) -> list[tuple[float, float]]:
    return [
        _transform_point(matrix, *corner)
        for corner in ((x, y), (x + width, y), (x + width, y + height), (x, y + height))
    ]


def _bar_to_rules(corners: list[tuple[float, float]]) -> list[Rule]:
    """Return the centre line of a long, thin filled rectangle. Other rectangles are ignored as shading or logos."""
    a, b, c, d = corners
    if math.dist(a, b) > math.dist(b, c):
        a, b, c, d = b, c, d, a
    centre_line = tuple((start + end) / 2 for start, end in zip(a + c, b + d))
    return (
        [centre_line]
        if math.dist(a, b) <= _MAX_RULE_THICKNESS < math.dist(b, c)
        else []
    )


def _iter_painted_rectangles(
    dictionary: bytes, raw: bytes
) -> Iterator[tuple[float, float, float, float]]:
    """Yield an image's painted unit-square rectangles: zero-bit runs in identical mask rows, else the whole square."""
    if not re.search(rb"/ImageMask\s+true", dictionary) or re.search(
        rb"CCITT|JBIG", dictionary
    ):
        yield 0, 0, 1, 1
        return
    width, height = (
        int(re.search(rb"/%s\s+(\d+)" % key, dictionary)[1])
        for key in (b"Width", b"Height")
    )
    pixels = _decode_stream(dictionary, raw)
    stride = (width + 7) // 8
    bottom = 1.0
    for row, identical_rows in groupby(
        pixels[offset : offset + stride]
        for offset in range(0, min(stride * height, len(pixels)), stride)
    ):
        band_height = len(list(identical_rows)) / height
        bottom -= band_height
        for run in re.finditer("0+", f"{int.from_bytes(row):0{8 * len(row)}b}"[:width]):
            yield run.start() / width, bottom, len(run[0]) / width, band_height


def _compose_matrices(operands: str, outer: Matrix) -> Matrix:
    a, b, c, d, e, f = map(float, operands.split())
    linear = outer[:4] + (0, 0)
    return (
        _transform_point(linear, a, b)
        + _transform_point(linear, c, d)
        + _transform_point(outer, e, f)
    )


def _parse_string_token(token: str) -> str:
    """Parse a literal or hexadecimal PDF string, returning one character per byte."""
    return (
        bytes.fromhex(token[1:-1]).decode("latin-1")
        if token[0] == "<"
        else _ESCAPE.sub(_unescape, token[1:-1])
    )


def _decode_win_ansi(codes: str) -> str:
    return codes.encode("latin-1").decode("cp1252", "replace")


def _unescape(found: re.Match) -> str:
    code = found[1]
    return (
        chr(int(code, 8) % 256) if code[0] in "01234567" else _ESCAPED.get(code, code)
    )
