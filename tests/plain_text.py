"""Naive reference parser for delimited text with quoted line breaks.

It shares no code with the library, so tests can compare the two.
"""

import re
import tempfile

import pyarrow as pa
from tests.builders import write_tables

# Two Unicode private-use characters replace CR and LF while SQL reads one record per line.
_MASKED = str.maketrans("\r\n", "")
_UNMASKED = str.maketrans("", "\r\n")


def records_by_hand(text: str) -> list[tuple[int, str, list[str]]]:
    """Return each record's first physical line index, raw text and fields. A trailing newline adds an empty record."""
    records, start, pos, fields = [], 0, 0, []
    while True:
        end = _end_of_quoted_field(text, pos)
        if end:
            fields.append(text[pos + 1 : end - 1].replace('""', '"'))
        else:
            end = pos
            while text[end : end + 1] not in ("", "|", "\r", "\n"):
                end += 1
            fields.append(text[pos:end])
        pos = end + (2 if text[end : end + 2] == "\r\n" else 1)
        if text[end : end + 1] != "|":
            records.append(
                (len(re.findall(r"\r\n|\n|\r", text[:start])), text[start:end], fields)
            )
            start, fields = pos, []
        if end == len(text):
            return records


def _end_of_quoted_field(text: str, pos: int) -> int | None:
    if text[pos : pos + 1] != '"':
        return None
    while (pos := text.find('"', pos + 1) + 1) and text[pos : pos + 1] == '"':
        pass
    return pos if pos and text[pos : pos + 1] in ("", "|", "\r", "\n") else None
