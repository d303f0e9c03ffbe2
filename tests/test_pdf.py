"""Tests for PDF table extraction and enrollment forms. Generated PDFs, including corrupt ones, are synthetic."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from assayline.operators.grids import assemble_rows, explode_grid_cells
from assayline.plans.parsing.enrollment import (
    decode_forms,
    enrollment_all_pages,
    enrollment_from_pdfs,
    enrollment_records,
)
from assayline.plans.parsing.listing import first_n_files
from assayline.plans.parsing.pdf_tables import (
    TABLE_KEY,
    extract_pdf_tables,
    irregular_pdf_tables,
    pdf_cells,
    extract_irregular_pdf_cells,
)
from assayline.plans.quality.rejects import rejected_files
from assayline.plans.specifications import load_specification
from assayline.sources import pdf as pdf_source
from assayline.sources.pdf_marks import PageMarks, decode_pages
from assayline.sources.tables import read_table
from tests import builders as make
from tests.awkward_data import make_edge_case_tables
from tests.builders import (
    code,
    drawn_table,
    create_df,
    pdf,
    collect_sorted_rows,
    draw_rule,
    draw_string,
)
from tests.comparison import assert_matches, run_sql
from tests.plain_pdf import (
    flatten_cells,
    reference_cells,
    get_rejection_reason,
    read_documents,
)

SQUARE = [["a", "b"], ["c", ""]]
SQUARE_CELLS = [(0, 0, "a"), (0, 1, "b"), (1, 0, "c"), (1, 1, "")]


@pytest.fixture(params=["stored", "awkward"])
def data_dir(request, data_root, tables):
    return (
        str(data_root / "sf0.01")
        if request.param == "stored"
        else tables(**make_edge_case_tables())
    )


def extract_cell_rows(spark, data, *columns):
    cells = pdf_cells(create_df(spark, "pdf_files", [make.pdf_file(1, data)]))
    return collect_sorted_rows(cells, *(columns or ("row_no", "col_no", "cell_text")))


def test_cells_and_records_match_reference(spark, tables, data_dir):
    cells = flatten_cells(read_documents(data_dir))
    assert_matches(
        extract_pdf_tables(spark, data_dir), make.arrow_table("pdf_cells", cells)
    )
    records = run_sql(load_specification("enrollment_records"), tables(pdf_cells=cells))
    assert_matches(enrollment_from_pdfs(spark, data_dir), records)


def test_rejected_files_covers_all_feeds(spark, data_dir):
    outcomes = [
        tuple(row.values())
        for row in run_sql(load_specification("text_outcomes"), data_dir).to_pylist()
    ]
    outcomes += [
        ("enrollment", doc["doc_id"], doc["file_path"], get_rejection_reason(doc))
        for doc in read_documents(data_dir)
    ]
    assert collect_sorted_rows(rejected_files(spark, data_dir)) == sorted(
        outcome for outcome in outcomes if outcome[3]
    )


def test_batch_selects_first_two_forms_per_site(spark, tables, data_dir):
    documents = read_documents(data_dir)
    paths = {document["doc_id"]: document["file_path"] for document in documents}
    records = run_sql(
        load_specification("enrollment_records"),
        tables(pdf_cells=flatten_cells(documents)),
    )
    record_counts = Counter(records["doc_id"].to_pylist())
    scanned = run_sql(load_specification("scan_inbox"), data_dir).to_pylist()
    forms = [
        (row["site_code"], row["scan_no"], row["delivery_id"])
        for row in scanned
        if row["suffix"] == ".pdf"
    ]
    pending_counts = Counter(site for site, scan_no, _ in forms if scan_no >= 2)
    assert collect_sorted_rows(first_n_files(spark, data_dir)) == sorted(
        (
            site,
            scan_no,
            doc_id,
            paths[doc_id],
            record_counts[doc_id],
            pending_counts[site],
        )
        for site, scan_no, doc_id in forms
        if scan_no < 2
    )


def test_form_parses_identically_from_bytes_marks_and_cells(spark, tables):
    grid = make.form(
        make.form_line(1),
        make.form_line(2, subj_age=""),
        make.form_line(3, comments="tube (é) redrawn"),
        ["4"] + [""] * 12,
    )
    data_dir = tables(
        pdf_files=[make.pdf_file(1, pdf(drawn_table(grid)))],
        pdf_layout=make.table_marks(1, grid),
        pdf_cells=make.table_cells(1, grid),
    )
    common_values = (
        "34",
        "F",
        "anti-K",
        "plasma",
        "EDTA",
        "1/2/2024",
        "-20C",
        "1/3/2024",
        "op1",
    )
    for job in (enrollment_from_pdfs, enrollment_all_pages, enrollment_records):
        assert [row[-13:] for row in collect_sorted_rows(job(spark, data_dir))] == [
            ("1", code(1), *common_values, None, "No"),
            ("3", code(3), *common_values, "tube (é) redrawn", "No"),
        ]


def test_cells_are_independent_of_strip_height(spark, tables):
    data_dir = tables(pdf_layout=make_edge_case_tables()["pdf_layout"])
    rows = assemble_rows(
        read_table(spark, data_dir, "pdf_layout"), TABLE_KEY, strip_height=7
    )
    assert_matches(
        explode_grid_cells(rows, TABLE_KEY),
        run_sql(load_specification("assemble_table_cells"), data_dir),
    )


def test_tables_are_numbered_by_page_then_top_to_bottom_then_left_to_right(spark):
    first_page = (
        drawn_table([["low"]], 20, 100)
        + drawn_table([["right"]], 300)
        + drawn_table([["left"]])
    )
    first_page += [
        draw_rule(0, 10, 500, 10),
        draw_rule(0, 10, 0, 50),
        draw_rule(9, 9, 700, 600),
        draw_string(400, 300, "outside"),
    ]
    random.Random(3).shuffle(first_page)
    data = pdf(first_page, [], drawn_table([["last"]]), compressed=False)
    assert extract_cell_rows(spark, data, "table_no", "page_no", "cell_text") == [
        (0, 1, "left"),
        (1, 1, "right"),
        (2, 1, "low"),
        (3, 3, "last"),
    ]


def test_strings_are_assigned_by_start_position_and_concatenated_in_reading_order(
    spark,
):
    strings = [
        (50, 575, " z "),
        (25, 570, "1 2 m 3 4 l S endstream"),
        (25, 575, "(€\\)"),
        (60, 568, "corner"),
        (100, 575, "off"),
    ]
    data = pdf(
        drawn_table([["", ""], ["", ""]]) * 2
        + [draw_string(*entry) for entry in strings],
        compressed=False,
    )
    assert extract_cell_rows(spark, data) == [
        (0, 0, "(€\\)  z  1 2 m 3 4 l S endstream"),
        (0, 1, ""),
        (1, 0, ""),
        (1, 1, "corner"),
    ]


def test_decoder_handles_transforms_and_text_operators():
    commands = [
        "q 2 0 0 2 10 0 cm BT 1 0 0 1 5 50 Tm [(ca) -20 (f\\351)] TJ 0 -6 TD <4869> Tj T* (a(b)c) Tj ET Q"
    ]
    (page,) = decode_pages(
        pdf([*commands, "/Span <</MCID 0>> BDC 0 0 m 5 0 l 5 5 l S EMC"])
    )
    assert page == PageMarks(
        [(0, 0, 5, 0), (5, 0, 5, -5)],
        [(20, -100, "café"), (20, -88, "Hi"), (20, -76, "a(b)c")],
    )


def test_logos_shading_and_clipping_are_not_ruling_lines(spark):
    decoration = [
        "q 80 0 0 20 20 590 cm /Logo Do Q",
        "/Stamp Do",
        "20 560 50 20 re f",
        "0 0 792 612 re W n",
    ]
    assert (
        extract_cell_rows(spark, pdf(decoration + drawn_table(SQUARE))) == SQUARE_CELLS
    )


def test_invalid_files_are_rejected_with_reason(spark):
    grid = make.form(make.form_line(1))
    valid_pdf = pdf(drawn_table(grid), drawn_table(SQUARE))
    cases = [
        (valid_pdf, None),
        (None, "unreadable"),
        (valid_pdf[:-40], "unreadable"),
        (b"%PDF-1.4 nothing %%EOF", "unreadable"),
        (valid_pdf.replace(b"stream\nx", b"stream\ny", 1), "unreadable"),
        (valid_pdf.replace(b"/Kids [6", b"/Kids [2"), "unreadable"),
        (valid_pdf.replace(b"/WinAnsiEncoding", b"/Identity-H"), "unreadable"),
        (pdf(["1 m 2 l S"]), "unreadable"),
        (pdf([draw_string(9, 9, "cover")], drawn_table(grid)), "no_table"),
        (pdf(drawn_table(SQUARE) + drawn_table(grid, top=300)), "wrong_width"),
    ]
    files = create_df(
        spark,
        "pdf_files",
        [make.pdf_file(doc_id, data) for doc_id, (data, _) in enumerate(cases)],
    )
    assert [
        reason
        for _, reason in collect_sorted_rows(decode_forms(files), "doc_id", "reason")
    ] == [reason for _, reason in cases]


def test_randomly_corrupted_files_are_parsed_or_rejected_without_raising(spark, tables):
    rng, files = random.Random(11), []
    valid_pdf = pdf(
        ["q 1 0 0 1 0 0 cm", *drawn_table([["a (b)", "é"]]), "0 0 9 1 re f Q"],
        compressed=False,
    )
    for doc_id in range(3000):
        corrupted = bytearray(valid_pdf)
        for _ in range(3):
            corrupted[rng.randrange(len(corrupted))] = rng.choice(
                b"()<>[]\\/-. 09Rq\x81"
            )
        files.append(make.pdf_file(doc_id, bytes(corrupted)))
    data_dir = tables(pdf_files=files)
    assert len(extract_pdf_tables(spark, data_dir).collect()) > 2000
    assert (
        len({cell.doc_id for cell in irregular_pdf_tables(spark, data_dir).collect()})
        == 3000
    )


def random_page_marks(rng: random.Random, offsets: list[float]) -> PageMarks:
    """Generate random ruling lines on a coarse grid, jittered by ``offsets``, and strings well inside its cells."""

    def jitter_coordinate(grid_index: int) -> float:
        return 20 * grid_index + rng.choice(offsets)

    rules = []
    for _ in range(rng.randrange(40)):
        position = jitter_coordinate(rng.randrange(7))
        start = rng.randrange(6)
        start, end = jitter_coordinate(start), jitter_coordinate(
            start + rng.choice([1, 1, 2, 4])
        ) - rng.choice([0, 0, 0, 9, 10, 11])
        rules.append(
            rng.choice(
                [(position, start, position, end), (end, position, start, position)]
            )
        )
    points = (
        [20 * rng.randrange(7) + rng.choice([6, 7.5, 9, 12]) for _ in "xy"]
        for _ in range(60)
    )
    return PageMarks(
        rules, [(*point, str(number)) for number, point in enumerate(points)]
    )


@pytest.mark.parametrize("tolerance", [0, 2])
def test_cells_from_random_drawings_match_reference(spark, tolerance):
    rng = random.Random(tolerance)
    offsets = [0, 0, 0, -1.5, 0.75, 1.5] if tolerance else [0]
    drawings = [[random_page_marks(rng, offsets) for _ in range(2)] for _ in range(150)]
    files = create_df(
        spark,
        "pdf_files",
        [make.pdf_file(doc_id, b"%d" % doc_id) for doc_id in range(len(drawings))],
    )

    def decoder(data, last_page):
        return drawings[int(data)]

    expected = [
        (doc_id, *cell)
        for doc_id, pages in enumerate(drawings)
        for cell in reference_cells(pages, tolerance)
    ]
    if tolerance:
        actual = extract_irregular_pdf_cells(files, ["doc_id"], tolerance, decoder)
        assert collect_sorted_rows(
            actual.filter("reason IS NULL").drop("reason")
        ) == sorted(expected)
    else:
        assert collect_sorted_rows(pdf_cells(files, decoder)) == sorted(
            (*cell[:5], cell[-1]) for cell in expected
        )
    assert len(expected) > 500


def test_supports_custom_decoder(spark):
    def decoder(data, last_page):
        return [
            PageMarks(
                [(0, 0, 9, 0), (0, 9, 9, 9), (0, 0, 0, 9), (9, 0, 9, 9)],
                [(1, 1, data.decode())],
            )
        ]

    files = create_df(spark, "pdf_files", [make.pdf_file(1, b"scanned")])
    assert collect_sorted_rows(pdf_cells(files, decoder)) == [
        (1, 1, 0, 0, 0, "scanned")
    ]


def test_irregular_drawings_produce_same_cells(spark, tables):
    cos = math.cos(math.radians(3))
    sin = math.sin(math.radians(3))
    texts = [command for command in drawn_table(SQUARE) if command.startswith("BT")]
    bars = [(20, y, 80, 0.5) for y in (580, 568, 556)] + [
        (x, 556, 0.5, 24) for x in (20, 60, 100)
    ]
    files = [
        pdf(["0 1 -1 0 612 0 cm", *drawn_table(SQUARE)], rotate=90),
        pdf(["-1 0 0 -1 792 612 cm", *drawn_table(SQUARE)], rotate=180),
        pdf(["0 -1 1 0 0 612 cm", *drawn_table(SQUARE)], rotate=-90),
        pdf([f"{cos} {sin} {-sin} {cos} 30 0 cm", *drawn_table(SQUARE)]),
        pdf([f"{x} {y} {width} {height} re f" for x, y, width, height in bars] + texts),
        pdf(
            [
                f"q {width} 0 0 {height} {x} {y} cm /Im1 Do Q"
                for x, y, width, height in bars
            ]
            + texts
        ),
        pdf(
            [
                draw_rule(x + 0.9, y + 0.8, x + width - 0.7, y + height - 0.9)
                for x, y, width, height in bars
            ]
            + texts
        ),
    ]
    cells = irregular_pdf_tables(
        spark,
        tables(
            pdf_files=[
                make.pdf_file(*indexed_file) for indexed_file in enumerate(files)
            ]
        ),
    )
    expected = [
        (doc_id, *cell) for doc_id in range(len(files)) for cell in SQUARE_CELLS
    ]
    assert (
        collect_sorted_rows(cells, "doc_id", "row_no", "col_no", "cell_text")
        == expected
    )


def test_cells_without_separating_line_are_merged(spark, tables):
    rules = [
        "0 0 90 30 re S",
        draw_rule(0, 20, 90, 20),
        draw_rule(30, 10, 90, 10),
        draw_rule(30, 0, 30, 20),
        draw_rule(60, 0, 60, 30),
    ]
    texts = [
        (35, 25, "wide"),
        (5, 25, "very"),
        (5, 15, "quite"),
        (5, 5, "tall"),
        (65, 5, "plain"),
    ]
    data_dir = tables(
        pdf_files=[
            make.pdf_file(1, pdf(rules + [draw_string(*text) for text in texts]))
        ]
    )
    assert collect_sorted_rows(
        irregular_pdf_tables(spark, data_dir),
        "row_no",
        "col_no",
        "row_span",
        "col_span",
        "cell_text",
    ) == [
        (0, 0, 1, 2, "very wide"),
        (0, 2, 1, 1, ""),
        (1, 0, 2, 1, "quite tall"),
        (1, 1, 1, 1, ""),
        (1, 2, 1, 1, ""),
        (2, 1, 1, 1, ""),
        (2, 2, 1, 1, "plain"),
    ]


def test_text_is_decoded_correctly_or_file_is_rejected_with_reason(spark, tables):
    def make_cell_pdf(text_ops, **options):
        return pdf(
            ["0 0 m 90 0 l 90 20 l 0 20 l h S", f"BT /F1 5 Tf 5 5 Td {text_ops} ET"],
            **options,
        )

    to_unicode = "", b"2 beginbfchar <0021> <0053> <0122> <D83DDE00> endbfchar"
    composite_font = "/Subtype /Type0 /Encoding /Identity-H"
    remapped_font = "/Encoding << /Differences [65 /uni00E9 /uni0031 9 /g] >>"
    frame_mask = (
        "/ImageMask true /Width 16 /Height 16",
        b"\x00\x00" + b"\x7f\xfe" * 14 + b"\x00\x00",
    )
    cases = [
        (make_cell_pdf("(S000) Tj (000001) Tj"), "S000000001", None),
        (make_cell_pdf("(z) Tj 0 0 Td (a) Tj"), "a z", None),
        (
            make_cell_pdf(
                "<00210122> Tj",
                font=composite_font + " /ToUnicode {extra}",
                extra=to_unicode,
            ),
            "S😀",
            None,
        ),
        (make_cell_pdf("(BA) Tj", font=remapped_font), "1é", None),
        (
            pdf(
                [
                    "q 16 0 0 16 0 0 cm /Extra Do Q",
                    draw_string(5, 5, "x"),
                    draw_rule(5, 4, 11, 4),
                ],
                extra=frame_mask,
            ),
            "x",
            None,
        ),
        (make_cell_pdf("<0021> Tj", font=composite_font), None, "unreadable"),
        (make_cell_pdf("(A\\011) Tj", font=remapped_font), None, "unreadable"),
        (make_cell_pdf("(cut) Tj")[:200], None, "unreadable"),
        (pdf([draw_string(5, 5, "Title"), draw_rule(5, 4, 50, 4)]), None, "no_table"),
    ]
    files = [make.pdf_file(doc_id, data) for doc_id, (data, *_) in enumerate(cases)]
    actual = collect_sorted_rows(
        irregular_pdf_tables(spark, tables(irregular_pdfs=files)),
        "doc_id",
        "cell_text",
        "reason",
    )
    assert actual == [
        (doc_id, *expected) for doc_id, (_, *expected) in enumerate(cases)
    ]
    assert (
        collect_sorted_rows(
            decode_forms(create_df(spark, "pdf_files", files[2:4])), "reason"
        )
        == [("unreadable",)] * 2
    )


def test_extracts_headings_from_stored_irregular_forms(spark, data_root):
    cells = (
        irregular_pdf_tables(spark, str(data_root / "sf0.01"))
        .filter("origin = 'irregular_pdfs'")
        .collect()
    )
    assert {cell.reason for cell in cells} <= {None, "unreadable"}
    headings = {
        (cell.doc_id, cell.row_no, cell.col_no)
        for cell in cells
        if cell.cell_text == "Code"
    }
    assert headings == {(cell.doc_id, 1, 1) for cell in cells if cell.reason is None}
    assert any(cell.cell_text == "Enrolled" and cell.col_span == 3 for cell in cells)


def test_tolerant_extraction_matches_reference_for_regular_files(spark, data_dir):
    cells = irregular_pdf_tables(spark, data_dir).filter(
        "origin = 'pdf_files' AND row_span = 1 AND col_span = 1"
    )
    expected = make.arrow_table("pdf_cells", flatten_cells(read_documents(data_dir)))
    assert_matches(cells.drop("origin", "row_span", "col_span", "reason"), expected)


def test_page_marks_use_bounded_memory_per_task(spark):
    def decode_dense_page(data, last_page):
        strings = [
            (0.0, 0.0, data.decode()),
            (0.0, 0.0, str(pa.total_allocated_bytes())),
        ]
        return [PageMarks([(0.0, 0.0, 1.0, 0.0)] * 2000, strings)]

    pages = pdf_source.decode_pdf_pages(
        F.col("id").cast("string").cast("binary"), decoder=decode_dense_page
    )
    decoded = collect_sorted_rows(
        spark.range(300, numPartitions=1).withColumn(
            "texts", pages[0]["strings"]["text"]
        ),
        "id",
        "texts",
    )
    assert [int(texts[0]) for _, texts in decoded] == list(range(300))
    allocated_bytes = [int(texts[1]) for _, texts in decoded]
    assert max(allocated_bytes) - allocated_bytes[0] < 4 << 20


def test_form_input_batches_are_bounded_in_bytes(spark, tables, monkeypatch):
    original_batcher = pdf_source._in_small_batches

    def check_batch_size(documents):
        received = list(documents)
        if len(received) > 5:
            raise MemoryError(f"{len(received)} large files at once")
        return original_batcher(received)

    monkeypatch.setattr(pdf_source, "_in_small_batches", check_batch_size)
    large_pdf = pdf(
        drawn_table(make.form(make.form_line(1))), extra=("", bytes(1 << 20))
    )
    data_dir = tables(
        pdf_files=[make.pdf_file(doc_id, large_pdf) for doc_id in range(12)]
    )
    forms = decode_forms(
        read_table(spark.newSession(), data_dir, "pdf_files").coalesce(1)
    )
    assert collect_sorted_rows(forms, "doc_id", "reason") == [
        (doc_id, None) for doc_id in range(12)
    ]
