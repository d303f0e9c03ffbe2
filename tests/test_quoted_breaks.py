"""Tests for line breaks inside quoted fields. All files, including malformed ones, are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from assayline import cli
from assayline.functions.text import DelimitedFormat, record_start_lines
from assayline.sinks.table import Table
from assayline.sources.tables import read_table
from tests import builders as make
from tests.builders import code, create_df, collect_sorted_rows
from tests.folders import drop
from tests.plain_text import records_by_hand

NOTE = 'two\r\n\r\nlines|\n"more"\r'
QUOTED_NOTE = '"' + NOTE.replace('"', '""') + '"'
REPORT = make.plate_report(
    f"{code(1)}|IgG|A1|{QUOTED_NOTE}|0.1|0.2|NEG",
    f'{code(2)}|IgG|B1|"never closed|0.1|0.2|NEG',
    make.well_line(3),
    preamble={0: 'Title|"a\nb"', 5: 'Operator:|"op\n1"'},
)
EXPORT = make.reader_export(
    ['C|1||"see\nR|9"'],
    make.reader_sample(1, result=QUOTED_NOTE),
    make.reader_sample(2),
)


def read_records(spark, texts, separator="|"):
    """Parse each text into a list of (start line, record text, fields) tuples."""
    text_format = DelimitedFormat(separator=separator, quoted_breaks=True)
    files = create_df(
        spark,
        "text_files",
        [make.plate_file(*indexed_text) for indexed_text in enumerate(texts)],
    )
    records_df = files.select(
        "file_id", text_format.lines(F.col("file_text")).alias("records")
    )
    parsed_df = records_df.select(
        "file_id",
        record_start_lines(F.col("records")),
        "records",
        F.transform("records", text_format.fields),
    )
    return [list(zip(*row[1:])) for row in collect_sorted_rows(parsed_df)]


@pytest.mark.parametrize("separator", ["|", ",", "^"])
def test_parsing_well_formed_files_matches_csv_module(spark, separator):
    rng, texts = random.Random(1), []
    for _ in range(300):
        rows = [
            ["".join(rng.choices('a é|,^"\r\n', k=rng.randrange(5))) for _ in range(3)]
            for _ in range(4)
        ]
        buffer = io.StringIO(newline="")
        csv.writer(
            buffer,
            delimiter=separator,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        ).writerows(rows)
        texts.append(buffer.getvalue())
    expected = [
        list(
            csv.reader(io.StringIO(text, newline=""), delimiter=separator, strict=True)
        )
        for text in texts
    ]
    assert [
        [fields for *_, fields in records[:-1]]
        for records in read_records(spark, texts, separator)
    ] == expected


def test_parsing_random_text_matches_reference(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices('aa😀 ||"""\r\n\n', k=rng.randrange(25)))
        for _ in range(3000)
    ]
    assert read_records(spark, texts) == list(map(records_by_hand, texts))


def test_long_fields_and_records_do_not_cause_stack_overflow(spark):
    field = 'a\n""|' * 200_000
    (records,) = read_records(
        spark, [f'"{field}"' + '|"b"' * 200_000 + '\n"open' + "\nc" * 3]
    )
    assert [(line, len(fields)) for line, _, fields in records] == [
        (0, 200_001),
        *((200_001 + n, 1) for n in range(4)),
    ]


@pytest.mark.parametrize(
    "pieces", [[], ["--piece-bytes", "20"]], ids=["whole", "in_pieces"]
)
@pytest.mark.parametrize("command", ["instruments", "backlog"])
def test_load_commands_support_quoted_breaks_option(spark, tmp_path, command, pieces):
    root = drop(
        tmp_path / "drop",
        {"in/Evolis.txt": REPORT.encode(), "in/PR4100.txt": EXPORT.encode()},
    )
    cli.main(
        [
            command,
            "--root",
            root,
            "--folders",
            "in",
            "--out",
            f"{tmp_path}/out",
            "--quoted-breaks",
            *pieces,
        ]
    )
    assert (NOTE,) in collect_sorted_rows(
        Table(spark, f"{tmp_path}/out/plate").read(), "flag"
    )
    assert collect_sorted_rows(
        Table(spark, f"{tmp_path}/out/reader").read(), "cutoff_result"
    ) == [("NEG",), (NOTE,)]
