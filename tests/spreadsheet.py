"""Read an XLSX workbook as a spreadsheet application would, by parsing its XML and following its relationships."""

import re
import zipfile
from pathlib import Path
from xml.etree import ElementTree


def read_sheet_rows(path: Path) -> list[list[str | None]]:
    with zipfile.ZipFile(path) as package:
        parts = {
            name: ElementTree.fromstring(package.read(name))
            for name in package.namelist()
        }
    folder, _, workbook_name = parts["_rels/.rels"][0].get("Target").rpartition("/")
    sheet_path = (
        f"{folder}/{parts[f'{folder}/_rels/{workbook_name}.rels'][0].get('Target')}"
    )
    assert f"/{sheet_path}" in {
        part.get("PartName") for part in parts["[Content_Types].xml"]
    }
    rows = parts[sheet_path].findall("{*}sheetData/{*}row")
    for row_no, row in enumerate(rows, 1):
        assert [cell.get("r") for cell in row] == [
            f"{chr(ord('A') + index)}{row_no}" for index in range(len(row))
        ]
    return [[_unescape(cell.findtext("{*}is/{*}t")) for cell in row] for row in rows]


def _unescape(text: str | None) -> str | None:
    return text and re.sub(
        "_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
