import tracemalloc
from dataclasses import replace
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from assayline.feeds import Feed
from assayline.operators.validation import Field
from assayline.sinks import workbooks, xlsx
from assayline.sinks.workbooks import export_workbooks, read_workbooks
from assayline.storage import create_file
from tests.builders import plate_file, plate_report, collect_sorted_rows, well_line
from tests.spreadsheet import read_sheet_rows

NOTES_FEED = Feed(
    "notes",
    "line_no",
    "text",
    (Field("text", "Text & <more>"), Field("other", "Other:")),
    "date",
)
HEADINGS = ["Text & <more>", "Other:"]
EDGE_CASE_TEXTS = [
    " padded ",
    "007",
    "20240102093000",
    "=1+1",
    "&amp; </row>",
    "a\r\nb\t",
    "\0\x1f\uffff",
    "_x0041_",
    "_x0041\0",
    "夜😀",
    None,
]


def create_notes_df(spark, rows):
    return spark.createDataFrame(
        rows, "folder string, file_id long, line_no int, text string, other string"
    )


def test_edge_case_text_round_trips(spark, tmp_path):
    df = create_notes_df(
        spark,
        [("", 1, line_no, text, None) for line_no, text in enumerate(EDGE_CASE_TEXTS)],
    )
    workbooks_df = export_workbooks(df, NOTES_FEED, "file_id", str(tmp_path))
    assert read_sheet_rows(tmp_path / "notes_0.xlsx") == [
        HEADINGS,
        *([text, None] for text in EDGE_CASE_TEXTS),
    ]
    assert collect_sorted_rows(
        read_workbooks(workbooks_df, NOTES_FEED), "sheet_row", "text"
    ) == list(enumerate(EDGE_CASE_TEXTS, 2))


def test_workbooks_roll_over_at_row_limit_and_each_includes_template_row(
    spark, tmp_path
):
    feed = replace(NOTES_FEED, template_row={"text": "XXX", "other": "-1"})
    sort_keys = [(-3, 0), (5, 7), (5, 70_000), (5, 900_000), (2**62, 1)]
    df = create_notes_df(
        spark,
        [
            ("", *sort_key, str(number), None)
            for number, sort_key in reversed(list(enumerate(sort_keys)))
        ],
    )
    workbooks_df = export_workbooks(df, feed, "file_id", str(tmp_path), sheet_rows=4)
    assert collect_sorted_rows(workbooks_df, "book_no", "row_count") == [
        (0, 2),
        (1, 2),
        (2, 1),
    ]
    assert [
        [row[0] for row in read_sheet_rows(path)[1:]]
        for path in sorted(tmp_path.iterdir())
    ] == [
        ["XXX", "0", "1"],
        ["XXX", "2", "3"],
        ["XXX", "4"],
    ]


def test_similar_series_names_do_not_collide_and_export_is_idempotent(spark, tmp_path):
    folders = ["", "/a b/", "/a-b/", "/A-B/", "/../" + "é" * 300 + "/"]
    df = create_notes_df(
        spark, [(folder, 1, 0, folder + ".", None) for folder in folders]
    )
    contents = []
    for _ in range(2):
        workbooks_df = export_workbooks(
            df, NOTES_FEED, "file_id", str(tmp_path), series=F.col("folder")
        )
        contents.append({path.name: path.read_bytes() for path in tmp_path.iterdir()})
    assert contents[0] == contents[1] and len(contents[0]) == len(folders)
    assert collect_sorted_rows(
        read_workbooks(workbooks_df, NOTES_FEED), "series", "text"
    ) == sorted((folder, folder + ".") for folder in folders)


def test_workbook_preserves_row_order_across_batches(spark, tmp_path):
    df = spark.range(70_000).selectExpr(
        "id div 100 AS file_id",
        "id % 100 AS line_no",
        "string(id) AS text",
        "'é' AS other",
    )
    cells = read_workbooks(
        export_workbooks(df, NOTES_FEED, "file_id", str(tmp_path)), NOTES_FEED
    )
    assert (
        cells.count()
        == cells.where("sheet_row = int(text) + 2 AND other = 'é'").count()
        == 70_000
    )


def test_sheet_exceeding_lookahead_limit_is_fully_written(tmp_path, monkeypatch):
    monkeypatch.setattr(xlsx, "_LARGE_SHEET_BYTES", 1000)
    with create_file(str(tmp_path / "large.xlsx")) as sink:
        assert (
            xlsx.write_workbook(
                sink, ["n"], ([pa.array([str(number)])] for number in range(50))
            )
            == 50
        )
    assert read_sheet_rows(tmp_path / "large.xlsx") == [
        ["n"],
        *([str(number)] for number in range(50)),
    ]


def test_empty_input_writes_no_workbook(spark, tmp_path):
    assert export_workbooks(
        create_notes_df(spark, []), NOTES_FEED, "file_id", str(tmp_path)
    ).isEmpty()
    assert not list(tmp_path.iterdir())


def measure_write_memory(sink, headings, batches):
    """Return the written row count and peak memory. XML is copied out of Arrow so tracemalloc can track it."""
    original_rows_xml = xlsx._rows_xml
    # Arrow imports pandas when a process creates its first array; keep that import out of the measurement.
    pa.array(headings)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            xlsx,
            "_rows_xml",
            lambda columns, first_row: original_rows_xml(
                columns, first_row
            ).to_pybytes(),
        )
        tracemalloc.start()
        try:
            return (
                xlsx.write_workbook(sink, headings, batches),
                tracemalloc.get_traced_memory()[1],
            )
        finally:
            tracemalloc.stop()


def test_long_sheet_is_written_with_bounded_memory(tmp_path):
    batches = [
        [pa.array(map(str, range(start, start + 10_000)))] * 5
        for start in range(0, 100_000, 10_000)
    ]
    with create_file(str(tmp_path / "long.xlsx")) as sink:
        rows_written, peak_bytes = measure_write_memory(sink, list("abcde"), batches)
    assert rows_written == 100_000 and peak_bytes < 8 << 20
    with (tmp_path / "long.xlsx").open("rb") as source:
        last_column = [
            text
            for columns in xlsx.read_workbook(source, 5)
            for text in columns[4].to_pylist()
        ]
    assert last_column == ["e", *map(str, range(100_000))]


def test_row_exceeding_chunk_size_round_trips(spark, tmp_path):
    texts = ["a", "b" * (3 << 20), "c"]
    df = create_notes_df(
        spark, [("", 1, line_no, text, None) for line_no, text in enumerate(texts)]
    )
    cells = read_workbooks(
        export_workbooks(df, NOTES_FEED, "file_id", str(tmp_path)), NOTES_FEED
    )
    assert collect_sorted_rows(cells, "sheet_row", "text") == list(enumerate(texts, 2))


def test_poorly_compressible_sheet_is_written_with_bounded_memory(tmp_path):
    # Random hex strings simulate free text.
    texts = [Random(seed).randbytes(2000).hex() for seed in range(8000)]
    with create_file(str(tmp_path / "varied.xlsx")) as sink:
        rows_written, peak_bytes = measure_write_memory(
            sink, ["text"], [[pa.array(texts)]]
        )
    assert rows_written == 8000 and peak_bytes < 8 << 20
    assert read_sheet_rows(tmp_path / "varied.xlsx") == [
        ["text"],
        *([text] for text in texts),
    ]


def test_writer_batches_with_long_cells_are_bounded_in_bytes(
    spark, tmp_path, monkeypatch
):
    def spy_write_workbook(sink, headings, batches):
        batches = list(batches)
        (tmp_path / "largest").write_text(
            str(max(texts.nbytes for texts, _ in batches))
        )
        return xlsx.write_workbook(sink, headings, batches)

    monkeypatch.setattr(workbooks, "write_workbook", spy_write_workbook)
    untuned_session = spark.newSession()
    df = untuned_session.range(4000).selectExpr(
        "1 AS file_id",
        "id AS line_no",
        "rpad(string(id), 4000, '.') AS text",
        "string(id) AS other",
    )
    cells = read_workbooks(
        export_workbooks(df, NOTES_FEED, "file_id", str(tmp_path)), NOTES_FEED
    )
    assert int((tmp_path / "largest").read_text()) < 5 << 20
    assert (
        cells.count()
        == cells.where(
            "sheet_row = int(other) + 2 AND text = rpad(other, 4000, '.')"
        ).count()
        == 4000
    )
