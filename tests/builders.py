"""Test data builders. All reports, forms, samples and people are synthetic."""

import zlib
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from assayline.sources.tables import SCHEMAS

START = datetime(2024, 6, 1)
RUN_AT = datetime(2024, 1, 2, 3, 4, 5)
HEADINGS = "Patient ID|Assay|Well|Flag|OD|S/CO|Result"
FORM_HEADINGS = [
    "Row|Sample|Subject||Sample|||||Enrollment|||".split("|"),
    "|ID|Age|Sex|Antibodies|Type|Anticoagulant|Collected|Storage|Date|By|Comments|Excluded".split(
        "|"
    ),
]
CELL_WIDTH, CELL_HEIGHT = 40, 12

_ARROW_TYPES = {
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in columns),
    )


def write_tables(data_dir: Path, **rows_by_table: Iterable[dict]) -> str:
    for table_name in SCHEMAS:
        pq.write_table(
            arrow_table(table_name, rows_by_table.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def create_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows), SCHEMAS[table_name])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def code(number: int) -> str:
    return f"S{number:09d}"


def well_line(
    number: int, well: str = "A1", od: str = "0.100", result: str = "NEG"
) -> str:
    return f"{code(number)}|IgG|{well}||{od}|0.21|{result}"


def plate_report(
    *body: str,
    headings: str = HEADINGS,
    instrument: str = "INS-1",
    day: str = "1/2/2024",
    preamble: dict[int, str] | None = None,
    trailer: Sequence[str] = ("End of report",),
    line_end: str = "\n",
) -> str:
    metadata_lines = {
        1: f"Instrument ID:|{instrument}",
        2: "Time:|09:30:00",
        3: f"DATE:|{day}",
        5: "Operator:|op1",
    }
    metadata_lines |= preamble or {}
    preamble_lines = [
        metadata_lines.get(line_no, f"filler {line_no}") for line_no in range(23)
    ]
    return line_end.join([*preamble_lines, headings, *body, *trailer]) + line_end


def reader_sample(
    number: int,
    well: str = "A1",
    timestamp: str = "20240102093000",
    result: str = "NEG",
) -> list[str]:
    return [
        f"P|{number}",
        f"O|1|order{number}||||{timestamp}",
        f"R|1|^^^BRSARStID^{well}|{code(number)}",
        "R|2|^^^BRSARStLayout|T1",
        "R|3|^^^BRSARStOD|0.052",
        "R|4|^^^BRSARStCO|0.21",
        f"R|5|^^^BRSARStCall|{result}",
    ]


def export_lines(*samples: Sequence[str]) -> list[str]:
    return ["H|export", *(line for sample in samples for line in sample), "L|1|N"]


def reader_export(*samples: Sequence[str]) -> str:
    return "\n".join(export_lines(*samples)) + "\n"


def export_line_rows(export_id: int, lines: Sequence[str], step: int = 1) -> list[dict]:
    return [
        {
            "export_id": export_id,
            "line_no": index * step,
            "line_text": line,
            "written_at": START,
        }
        for index, line in enumerate(lines)
    ]


def _file_metadata(number: int, path: str, content: str | bytes | None) -> dict:
    written_at = START + timedelta(hours=number)
    return {
        "file_path": path,
        "size_bytes": len(content or ""),
        "modified_at": written_at,
        "arrived_at": written_at,
    }


def text_file(file_id: int, path: str, text: str | None, **other) -> dict:
    return {
        "file_id": file_id,
        **_file_metadata(file_id, path, text),
        "file_text": text,
        **other,
    }


def plate_file(file_id: int, text: str | None, **other) -> dict:
    return text_file(file_id, f"/lab/Evolis/plate{file_id}.txt", text, **other)


def reader_file(file_id: int, text: str | None, **other) -> dict:
    return text_file(file_id, f"/lab/PR4100/read{file_id}.txt", text, **other)


def pdf_file(doc_id: int, data: bytes | None, **other) -> dict:
    return {
        "doc_id": doc_id,
        **_file_metadata(doc_id, f"/lab/forms/form{doc_id}.pdf", data),
        "pdf_bytes": data,
        **other,
    }


def form_line(number: int, **values: str) -> list[str]:
    defaults = {
        "row_id": str(number),
        "sample_id": code(number),
        "subj_age": "34",
        "subj_sex": "F",
        "sample_antibodies": "anti-K",
        "samp_type": "plasma",
        "anticoagulant": "EDTA",
        "collect_date": "1/2/2024",
        "storage_temp": "-20C",
        "enroll_date": "1/3/2024",
        "enrolled_by": "op1",
        "comments": "",
        "all_tests_excluded": "No",
    }
    return list((defaults | values).values())


def form(*lines: Sequence[str]) -> list[Sequence[str]]:
    return [*FORM_HEADINGS, *lines]


def table_cells(
    doc_id: int,
    grid: Sequence[Sequence[str | None]],
    page_no: int = 1,
    table_no: int = 0,
) -> list[dict]:
    table_key = {"doc_id": doc_id, "page_no": page_no, "table_no": table_no}
    return [
        {**table_key, "row_no": row_no, "col_no": col_no, "cell_text": text}
        for row_no, row in enumerate(grid)
        for col_no, text in enumerate(row)
    ]


def mark(
    doc_id: int,
    kind: str,
    bbox: Sequence[float | None],
    word: str | None = None,
    **other,
) -> dict:
    coordinates = dict(zip(("x0", "y0", "x1", "y1"), bbox))
    return {
        "doc_id": doc_id,
        "page_no": 1,
        "table_no": 0,
        "mark_kind": kind,
        **coordinates,
        "word": word,
        **other,
    }


def table_marks(doc_id: int, grid: Sequence[Sequence[str]], **other) -> list[dict]:
    """Build layout rows for a table of 100 x 20 cells, with each cell's words laid out left to right."""
    width, height = 100 * len(grid[0]), 20 * len(grid)
    marks = [
        mark(doc_id, "vrule", (x, 0, x, height), **other)
        for x in range(0, width + 1, 100)
    ]
    marks += [
        mark(doc_id, "hrule", (0, y, width, y), **other)
        for y in range(0, height + 1, 20)
    ]
    for row_no, row in enumerate(grid):
        for col_no, text in enumerate(row):
            for index, word in enumerate(text.split()):
                x, y = 100 * col_no + 5 + 10 * index, 20 * row_no + 5
                marks.append(mark(doc_id, "word", (x, y, x + 8, y + 8), word, **other))
    return marks


def draw_rule(x0: float, y0: float, x1: float, y1: float) -> str:
    return f"{x0} {y0} m {x1} {y1} l S"


def draw_string(x: float, y: float, text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("(", "\\(").replace(")", "\\)")
    return f"BT /F1 5 Tf {x} {y} Td ({escaped}) Tj ET"


def drawn_table(
    grid: Sequence[Sequence[str]], left: float = 20, top: float = 580
) -> list[str]:
    right = left + CELL_WIDTH * len(grid[0])
    bottom = top - CELL_HEIGHT * len(grid)
    xs = [left + CELL_WIDTH * col_no for col_no in range(len(grid[0]) + 1)]
    ys = [top - CELL_HEIGHT * row_no for row_no in range(len(grid) + 1)]
    rules = [draw_rule(left, y, right, y) for y in ys] + [
        draw_rule(x, top, x, bottom) for x in xs
    ]
    return rules + [
        draw_string(x + 3, y - 8, text)
        for y, row in zip(ys, grid)
        for x, text in zip(xs, row)
        if text
    ]


def pdf(
    *pages: Sequence[str],
    compressed: bool = True,
    rotate: int = 0,
    font: str = "/Subtype /Type1 /BaseFont /Courier /Encoding /WinAnsiEncoding",
    extra: tuple[str, bytes] = ("", b""),
) -> bytes:
    """Build a PDF with its page objects stored in reverse, so page order must be read from the page tree.

    ``extra`` is an additional stream's dictionary and data, referenced as ``/Extra`` in pages and ``{extra}`` in ``font``.
    """
    extra_ref = f"{4 + 2 * len(pages)} 0 R"
    page_object_ids = [4 + 2 * index for index in reversed(range(len(pages)))]
    kids = " ".join(f"{object_id} 0 R" for object_id in page_object_ids)
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        f"<< /Type /Pages /Count {len(pages)} /Kids [{kids}] /MediaBox [0 0 792 612] >>".encode(),
        f"<< /Type /Font {font.format(extra=extra_ref)} >>".encode(),
    ]
    for object_id, commands in sorted(zip(page_object_ids, pages)):
        content = "\n".join(commands).encode("cp1252")
        stream, stream_filter = (
            (zlib.compress(content), b" /Filter /FlateDecode")
            if compressed
            else (content, b"")
        )
        page = (
            f"/Type /Page /Parent 2 0 R /Rotate {rotate} /Contents {object_id + 1} 0 R"
        )
        objects.append(
            f"<< {page} /Resources << /Font << /F1 3 0 R >> /XObject << /Extra {extra_ref} >> >> >>".encode()
        )
        objects.append(
            b"<< /Length %d%s >>\nstream\n%s\nendstream"
            % (len(stream), stream_filter, stream)
        )
    objects.append(
        b"<< %s /Length %d >>\nstream\n%s\nendstream"
        % (extra[0].encode(), len(extra[1]), extra[1])
    )
    data = b"%PDF-1.4\n"
    xref = b"0000000000 65535 f \n"
    for object_id, body in enumerate(objects, 1):
        xref += b"%010d 00000 n \n" % len(data)
        data += b"%d 0 obj\n%s\nendobj\n" % (object_id, body)
    size = len(objects) + 1
    trailer = b"trailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % (
        size,
        len(data),
    )
    return data + b"xref\n0 %d\n" % size + xref + trailer


def loaded_well(patient_id: str | None, **values) -> dict:
    defaults = {
        "assay": "IgG",
        "well": "A1",
        "od": "0.100",
        "s_co": "0.21",
        "well_result": "NEG",
        "instrument_id": "INS-1",
        "run_time": "09:30:00",
        "run_date": date(2024, 1, 2),
        "operator_id": "op1",
        "dateinsert": date(2024, 1, 3),
    }
    return {"patient_id": patient_id, **defaults, **values}


def loaded_reading(sample_id: str | None, **values) -> dict:
    defaults = {
        "well": "A1",
        "s_co": "0.21",
        "cutoff_result": "NEG",
        "read_date": "20240102093000",
    }
    return {
        "sample_id": sample_id,
        **defaults,
        "dateinsert": date(2024, 1, 3),
        **values,
    }


def loaded_enrollment(sample_id: str | None, **values) -> dict:
    defaults = {
        "row_id": 1,
        "subj_age": "34",
        "collect_date": date(2024, 1, 1),
        "all_tests_excluded": "No",
    }
    return {
        "sample_id": sample_id,
        **defaults,
        "dateinsert": datetime(2024, 1, 3),
        **values,
    }


def quarantine_entry(entry_id: int, feed: str, values: Sequence[str | None]) -> dict:
    return {
        "entry_id": entry_id,
        "feed": feed,
        "quarantined_at": START,
        "row_values": list(values),
    }


def correction(
    correction_id: int,
    entry_id: int,
    column: str | None,
    value: str | None,
    corrected_at: datetime,
) -> dict:
    edit = {"column_name": column, "new_value": value, "corrected_at": corrected_at}
    return {"correction_id": correction_id, "entry_id": entry_id, **edit}
