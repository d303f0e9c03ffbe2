"""Tests for plate report and reader export parsing against hand-computed rows. Malformed files are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assayline.feeds import PLATE, READER
from assayline.functions.text import NULL_MARKERS
from assayline.plans.parsing.plate import parse_plate_rows
from assayline.plans.parsing.reader import parse_reader_rows
from assayline.plans.parsing.reader_lines import (
    fold_lines,
    find_rejected_exports,
    salvage_lines,
    tie_comments,
)
from assayline.plans.specifications import load_specification
from assayline.sources.tables import read_table
from tests import builders as make
from tests.awkward_data import make_edge_case_tables
from tests.builders import code, create_df, collect_sorted_rows
from tests.comparison import assert_matches, run_sql

WELLS = ["P000001|assay1|A1||0.052|0.21|NEG", "P000002|assay1|B1|*|1.874|7.49|POS"]
HEADER = ("INS-1", "09:30:00", "1/2/2024", "op1")
PARSED_WELLS = [
    ("P000001", "assay1", "A1", None, "0.052", "0.21", "NEG", *HEADER),
    ("P000002", "assay1", "B1", "*", "1.874", "7.49", "POS", *HEADER),
]


def parse_plate(spark, text, *columns):
    return collect_sorted_rows(
        parse_plate_rows(create_df(spark, "text_files", [make.plate_file(1, text)])),
        *(columns or PLATE.columns)
    )


def create_reader_files_df(spark, *texts):
    return create_df(
        spark,
        "text_files",
        [make.reader_file(file_id, text) for file_id, text in enumerate(texts)],
    )


@pytest.mark.parametrize(
    "text",
    [
        make.plate_report(*WELLS),
        make.plate_report(*WELLS, line_end="\r\n"),
        make.plate_report(*WELLS, line_end="\r").rstrip(),
        make.plate_report(
            make.HEADINGS,
            WELLS[0],
            " \t",
            WELLS[1],
            headings="",
            trailer=["", "End", " ", ""],
        ),
        make.plate_report(
            *WELLS,
            preamble={
                1: "Operator:|op1|",
                5: "Instrument ID:|INS-1|x",
                6: "Time:|ignored",
            }
        ),
    ],
    ids=["plain", "crlf", "cr", "blank lines", "moved keys"],
)
def test_plate_wells_include_header_fields(spark, text):
    assert parse_plate(spark, text) == PARSED_WELLS


def test_last_line_is_dropped_regardless_of_content(spark):
    assert parse_plate(spark, make.plate_report(*WELLS, trailer=[])) == PARSED_WELLS[:1]


def test_plate_columns_are_matched_by_header_name(spark):
    text = make.plate_report(
        "NA|0.100|x|9|007", "*", headings="Flag|OD|New|OD|Patient ID"
    )
    assert parse_plate(spark, text, "line_no", "patient_id", "flag", "od", "well") == [
        (24, "007", None, "0.100", None),
        (25, None, "*", None, None),
    ]


def test_duplicate_header_key_uses_last_value_even_if_null(spark):
    text = make.plate_report(WELLS[0], preamble={5: "Time:|N/A"})
    assert parse_plate(spark, text, "instrument_id", "run_time", "operator_id") == [
        ("INS-1", None, None)
    ]


FIELD_TEXT = st.text(
    st.characters(codec="utf-8", exclude_characters="\r\n"), max_size=6
)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(*[FIELD_TEXT] * 7), min_size=20, max_size=20))
def test_plate_report_round_trip(spark, wells):
    lines = [
        "|".join('"' + value.replace('"', '""') + '"' for value in well)
        for well in wells
    ]
    parsed = parse_plate(
        spark, make.plate_report(*lines), "line_no", *PLATE.columns[:7]
    )
    assert [row[1:] for row in parsed] == [
        tuple(None if v in NULL_MARKERS else v for v in well) for well in wells
    ]


def test_reader_records_are_grouped_into_samples(spark):
    commented_sample = make.reader_sample(2, "B1", "2.02401020931E+13", "POS")
    commented_sample.insert(3, "C|1|note|rerun")
    files_df = create_reader_files_df(
        spark,
        make.reader_export(
            make.reader_sample(1), commented_sample, make.reader_sample(3, "", "")
        ),
    )
    assert collect_sorted_rows(
        parse_reader_rows(files_df), "block_no", *READER.columns
    ) == [
        (0, "A1", code(1), "T1", "0.052", "0.21", "NEG", "20240102093000"),
        (1, "B1", code(2), "T1", "0.052", "0.21", "POS", "20240102093100"),
        (2, None, code(3), "T1", "0.052", "0.21", "NEG", None),
    ]


@pytest.mark.parametrize("segment_lines", [1, 10])
@pytest.mark.parametrize(
    ("job", "name"),
    [
        (fold_lines, "reader_results_from_lines"),
        (salvage_lines, "reader_salvage"),
        (tie_comments, "reader_comments"),
    ],
)
def test_results_are_independent_of_segment_boundaries(
    spark, tables, job, name, segment_lines
):
    data_dir = tables(reader_lines=make_edge_case_tables()["reader_lines"])
    result_df = job(read_table(spark, data_dir, "reader_lines"), segment_lines)
    assert_matches(result_df, run_sql(load_specification(name), data_dir))


def test_any_invalid_tag_rejects_segmented_export_and_salvage_drops_one_sample(spark):
    lines = make.export_lines(*(make.reader_sample(number) for number in range(4)))
    result_indices = [index for index, line in enumerate(lines) if line.startswith("R")]
    corrupted_rows = [
        row
        for i in result_indices
        for row in make.export_line_rows(
            i, [*lines[:i], "X" + lines[i][1:], *lines[i + 1 :]]
        )
    ]
    random.Random(1).shuffle(corrupted_rows)
    lines_df = create_df(spark, "reader_lines", corrupted_rows)
    assert collect_sorted_rows(find_rejected_exports(lines_df, segment_lines=4)) == [
        (i, "tags_differ") for i in result_indices
    ]
    assert collect_sorted_rows(
        salvage_lines(lines_df, segment_lines=4).groupBy("export_id").count()
    ) == [(i, 3) for i in result_indices]
