import math
from datetime import date
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assayline.functions import arrays, paths, text, values
from tests.builders import RUN_AT


def apply(spark, function, inputs, data_type="string"):
    df = spark.range(1).select(
        F.explode(F.lit(list(inputs)).cast(f"array<{data_type}>")).alias("value")
    )
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_maps(spark, function, cases):
    assert dict(zip(cases, apply(spark, function, cases))) == cases


def fields_by_hand(line):
    """Split a pipe-delimited line, taking the shortest well-formed quoted field or else the raw token at each step."""
    tokens, fields = line.split("|"), []
    while tokens:
        for count in range(1, len(tokens) + 1):
            field = "|".join(tokens[:count])
            if (
                len(field) > 1
                and field[0] == field[-1] == '"'
                and '"' not in field[1:-1].replace('""', "")
            ):
                fields.append(field[1:-1].replace('""', '"'))
                tokens = tokens[count:]
                break
        else:
            fields.append(tokens.pop(0))
    return fields


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text('"""||a \\$é\u2028', max_size=12), min_size=60, max_size=60))
def test_split_fields_matches_reference_implementation(spark, lines):
    actual = apply(
        spark,
        lambda line: F.array_append(text.split_fields(line), text.first_field(line)),
        lines,
    )
    assert actual == [fields + fields[:1] for fields in map(fields_by_hand, lines)]


def test_split_fields_supports_custom_delimiter(spark):
    assert apply(spark, lambda line: text.split_fields(line, "^"), ['a|b^"c^d"^']) == [
        ["a|b", "c^d", ""]
    ]


def test_split_fields_preserves_very_long_quoted_field(spark):
    assert apply(spark, text.split_fields, ['x|"' + 'ab""|' * 50_000 + '"']) == [
        ["x", 'ab"|' * 50_000]
    ]


def test_split_lines_handles_cr_lf_and_crlf(spark):
    cases = {
        "": 0,
        None: 0,
        "\n": 1,
        "a": 1,
        "a\r\n": 1,
        "a\rb\nc\r\nd": 4,
        "a\n\r": 2,
        "a\u2028b\x0c": 1,
    }
    assert_maps(spark, lambda value: text.count_lines(text.split_lines(value)), cases)


def test_null_markers_require_exact_match(spark):
    unchanged = {value: value for value in ("None", " ", "NA ", "na", "0")}
    assert_maps(
        spark, text.na_tokens_to_null, dict.fromkeys(text.NULL_MARKERS) | unchanged
    )
    assert_maps(spark, text.blank_to_null, {"": None, " ": " ", "NA": "NA"})


def test_strip_chars_removes_character_set_from_both_ends(spark):
    def strip_and_split(value):
        return F.array(*text.split_components(text.strip_chars(value, "^BRSAt")))

    cases = {
        "^^^BRSARStID^A1": ["ID", "A1"],
        "^^^BRSARSt^A1": ["1", None],
        "x^y^zAt": ["x", "y"],
        "^^^": ["", None],
    }
    assert_maps(spark, strip_and_split, cases)


def test_format_whole_number(spark):
    cases = {
        "2.5": "2",
        "3.5": "4",
        "2.51": "3",
        "-0.4": "0",
        "-7.5": "-8",
        "007": "7",
        "+5": "5",
        ".5": "0",
        "6.": "6",
    }
    cases |= {
        "2.0240102093E+13": "20240102093000",
        "9007199254740993.0": "9007199254740993",
        "1e25": "1" + "0" * 25,
    }
    cases |= dict.fromkeys(
        ["pending", "1e999", "inf", "1d", " 1", "1\n", "1,5", None]
    ) | {"1e-999": "0"}
    cases |= {
        "2.5000000000000000001": "3",
        "3.4999999999999999999": "3",
        "2e00013": "20000000000000",
        "-99.5": "-100",
    }
    cases |= {
        "123456789012345678901.0": "123456789012345678901",
        "0e99999999999": "0",
        "7e-99999999999": "0",
    }
    cases |= {"1.7e308": "17" + "0" * 307} | dict.fromkeys(
        ["1.8e308", "2" + "0" * 308, "1e99999999999", ".", "e5"]
    )
    assert_maps(spark, text.format_whole_number, cases)


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.from_regex(
            r"\A[+-]?[0-59]{1,25}(\.[0459]{0,25})?([eE][+-]?0?[0-4]{1,3})?\Z"
        ),
        min_size=40,
    )
)
def test_format_whole_number_matches_decimal_rounding(spark, numbers):
    def round_half_even(number):
        return (
            str(int(Decimal(number).to_integral_value(ROUND_HALF_EVEN)))
            if math.isfinite(float(number))
            else None
        )

    assert apply(spark, text.format_whole_number, numbers) == list(
        map(round_half_even, numbers)
    )


@pytest.mark.parametrize(
    ("function", "accepted", "refused"),
    [
        (
            values.barcode,
            {" s000000001 ": "S000000001"},
            ["S00000001", "S000000001\n", "\tS000000001", "S00000000١"],
        ),
        (values.call, {" pos": "POS", "EQV": "EQV"}, ["POSITIVE", ""]),
        (
            values.numeric,
            {"0.100": 0.1, "-3": -3.0},
            ["0,052", ">15.00", "1.", ".5", "+1", "1e3", "1234567890"],
        ),
        (
            values.integer,
            {"007": 7, "-2147483648": -(2**31), "+" + "0" * 30: 0},
            ["3.0", " 3", "2147483648", "3\n"],
        ),
        (
            values.slash_date,
            {
                "1/2/2024": date(2024, 1, 2),
                "02/29/2024": date(2024, 2, 29),
                "10/10/1582": date(1582, 10, 10),
            },
            [
                "2/30/2024",
                "13/1/2024",
                "1/2/24",
                "1/2/2024 ",
                "1/2/2024\n",
                "1/1/0000",
                "001/2/2024",
            ],
        ),
        (
            values.stamp_day,
            {"20240102": date(2024, 1, 2), "20240102\nx": date(2024, 1, 2)},
            ["2024010", "20241301"],
        ),
    ],
)
def test_strict_parsers_accept_valid_values_and_return_null_otherwise(
    spark, function, accepted, refused
):
    assert_maps(spark, function, accepted | dict.fromkeys([*refused, None]))


def test_slash_date_supports_day_first_format(spark):
    assert_maps(
        spark,
        lambda value: values.slash_date(value, day_first=True),
        {"13/1/2024": date(2024, 1, 13)},
    )


def test_paths_split_at_last_slash(spark):
    cases = {
        "/a/b é.txt": ["/a/", "b é.txt"],
        "b.txt": ["", "b.txt"],
        "/a/": ["/a/", ""],
    }
    assert_maps(
        spark, lambda path: F.array(paths.folder_of(path), paths.file_name(path)), cases
    )


def test_format_run_timestamp(spark):
    timestamps = (
        paths.format_run_timestamp(paths.timestamp_literal(RUN_AT), style)
        for style in ("log", "text", "pdf")
    )
    assert spark.range(1).select(*timestamps).first() == (
        "20240102_03:04:05",
        "20240102_030405000000",
        "20240102_030405",
    )


def test_archive_name_is_idempotent(spark):
    def to_archive_name(name):
        return paths.archive_name(name, F.lit("20240102_030405"))

    cases = {
        "a.pdf": "arc_a_20240102_030405.pdf",
        "Arc $1 5%.b.xlsx": "arc_Arc $1 5%.b_20240102_030405.xlsx",
    }
    cases |= {name: name for name in ("arctic.pdf", "a.csv", "a.TXT")}
    assert_maps(spark, to_archive_name, cases)
    assert_maps(spark, lambda name: to_archive_name(to_archive_name(name)), cases)


def test_array_helpers_handle_short_arrays(spark):
    def build_slices(length):
        indices = arrays.index_range(length)
        return F.array(
            arrays.drop_leading_rows(indices, 2),
            arrays.drop_trailing_rows(indices, 2),
            arrays.take_last_rows(indices, 2),
        )

    assert apply(spark, build_slices, [0, 1, 3], "int") == [
        [[], [], []],
        [[], [], [0]],
        [[2], [0], [1, 2]],
    ]
