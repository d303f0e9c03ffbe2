"""Small synthetic test tables with many malformed values, ties, duplicates and hot keys."""

import random
from datetime import date, datetime, timedelta

from tests import builders as make

_IDS = [make.code(number) for number in range(1, 25)] + [make.code(1)] * 14
_IDS += [
    " s000000002 ",
    "NC",
    "nc ",
    "PC",
    "PC",
    "PC",
    "S00000003",
    "S0000000044",
    "S00000000X",
    "000000005",
    "",
    None,
]
_NUMERIC_VALUES = [
    "0.052",
    "0.100",
    "0.21",
    "0.7",
    "1.874",
    "3",
    "7.49",
    "-0.004",
    "0",
    "0,052",
    ">15.00",
    " 1.0",
    "1.",
    None,
]
_RESULTS = ["NEG", "NEG", "neg ", "POS", " pos", "POS", "EQV", "INVALID", None]
_WELLS = [
    "A1",
    "A2",
    "A3",
    "B1",
    "B2",
    "B3",
    "C2",
    "A12",
    "H12",
    "A9",
    "A10",
    "A11",
    "a1",
    "A01",
    "I1",
    None,
]
_FIELDS = [
    "NA",
    "None",
    "",
    " ",
    '"a|b"',
    '"say ""x"""',
    '"',
    '""',
    'x"y',
    '"a"b',
    '"NULL"',
    "é" * 50,
    "😀" * 51,
    "<&>",
]
_DATES = [
    "1/2/2024",
    "1/2/2024",
    "01/02/2024",
    "12/31/2024",
    "2/30/2024",
    "2024-01-02",
    "1/2/24",
    " 1/2/2024",
    "NA",
]
_TIMESTAMPS = [
    "20240102093000",
    "20240105",
    "2.0240102093E+13",
    "20240102093000.5",
    "3.5",
    "007",
    "pending",
    "",
    "nan",
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    text_files = _random_text_files(rng)
    forms = {doc_id: _random_grid(rng) for doc_id in range(14)}
    return {
        "drop_folders": [
            {
                "folder_path": path,
                "site_code": site,
                "suffix": suffix,
                "folder_rank": rank,
            }
            for rank, (path, site, suffix) in enumerate(
                [
                    ("/lab/PR4100/", "lab", ".txt"),
                    ("/lab/Evolis/", "lab", ".txt"),
                    ("/lab/forms/", "lab", ".pdf"),
                    ("/ward/", "ward", ".txt"),
                    ("/twins/", "ward", ".txt"),
                    ("/idle/", "idle", ".txt"),
                ]
            )
        ],
        "text_files": text_files,
        "pdf_files": [
            make.pdf_file(doc_id, make.pdf(make.drawn_table(grid)))
            for doc_id, grid in forms.items()
        ]
        + [
            make.pdf_file(20, None),
            make.pdf_file(21, b"<html>"),
            make.pdf_file(22, b"", file_path="/ward/a.txt"),
        ],
        "reader_lines": _with_duplicates(
            rng,
            [
                line
                for export_id in range(30)
                for line in make.export_line_rows(
                    export_id, _export(rng), rng.choice([1, 1, 1, 5000])
                )
            ],
        ),
        "pdf_cells": _with_duplicates(rng, _random_cells(rng, forms)),
        "pdf_layout": _with_duplicates(rng, _random_marks(rng, forms)),
        "plate_history": _with_duplicates(
            rng, [_random_well(rng) for _ in range(1500)]
        ),
        "reader_history": _with_duplicates(
            rng, [_random_reading(rng) for _ in range(120)]
        ),
        "enrollment_history": _with_duplicates(
            rng, [_random_enrollment(rng) for _ in range(90)]
        ),
        "load_manifest": [
            {
                **file,
                "run_at": make.START,
                "load_status": rng.choice(["archived", "failed"]),
            }
            | rng.choice([{}, {}, {"size_bytes": None}, {"modified_at": None}])
            for file in rng.choices(text_files, k=40)
        ],
        "run_log": [
            {
                "log_id": rng.choice([1, 1, 2]),
                "line_no": line_no * 9000,
                "line_text": _random_log_line(rng),
            }
            for line_no in range(600)
        ],
        "quarantined_rows": [
            _random_quarantine_entry(rng, entry_id) for entry_id in range(120)
        ],
        "corrections": _with_duplicates(
            rng,
            [_random_correction(rng, correction_id) for correction_id in range(900)],
        ),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(all_rows)
    return all_rows


def _random_report(rng: random.Random) -> str:
    def random_line() -> str:
        field_choices = [
            _IDS,
            ["IgG", "IgM"],
            _WELLS,
            _FIELDS,
            _NUMERIC_VALUES,
            _NUMERIC_VALUES,
            _RESULTS,
            _FIELDS,
            _FIELDS,
        ]
        return "|".join(
            rng.choice(choices) or ""
            for choices in field_choices[: rng.choice([7, 7, 7, 3, 9])]
        )

    body = [
        rng.choice(
            [
                random_line(),
                random_line(),
                random_line(),
                random_line(),
                " \t",
                "",
                "||||||",
            ]
        )
        for _ in range(rng.randrange(12))
    ]
    headings = [make.HEADINGS] * 3 + [
        'Well|"OD"|Result|OD||NA|Patient ID',
        make.HEADINGS + "|Dilution",
        "",
        "od|Flag",
    ]
    metadata_lines = [
        "Operator:|op2|",
        "Operator:",
        '"Time:"|"10|00"',
        "Kit lot:|K1",
        "Kit lot:|K2",
        "Instrument ID:|NA",
        "",
    ]
    preamble = {
        8: "Kit lot:|K1",
        9: f"Kit expiry:|{rng.choice(_DATES)}",
        rng.choice([0, 4, 5, 22]): rng.choice(metadata_lines),
    }
    text = make.plate_report(
        *body,
        headings=rng.choice(headings),
        instrument=rng.choice(["INS-1", "INS-1", "INS-2"]),
        day=rng.choice(_DATES),
        preamble=preamble,
        trailer=rng.choice([["End"], ["End", " ", ""], []]),
        line_end=rng.choice(["\n", "\r\n", "\r"]),
    )
    return text[: rng.choice([None] * 6 + [-1, 100])]


def _export(rng: random.Random) -> list[str]:
    samples = [
        make.reader_sample(
            rng.randrange(8),
            rng.choice(["A1", "B12", "H1^x", ""]),
            rng.choice(_TIMESTAMPS),
            rng.choice(_FIELDS),
        )
        for _ in range(rng.randrange(5))
    ]
    lines = make.export_lines(*samples)
    for _ in range(rng.randrange(3)):
        lines.insert(
            rng.randrange(len(lines)) + 1,
            rng.choice(["C|1|note|rerun", '"C"|1||NA', "", " ", "P", "L"]),
        )
    index = rng.randrange(len(lines))
    lines[index : index + 1] = rng.choice(
        [[lines[index]]] * 5 + [[], [lines[index]] * 2, [lines[index][1:]]]
    )
    return lines


def _random_text_files(rng: random.Random) -> list[dict]:
    files = [make.plate_file(file_id, _random_report(rng)) for file_id in range(60)]
    files += [
        make.reader_file(file_id, rng.choice(["\n", "\r\n"]).join(_export(rng)))
        for file_id in range(60, 100)
    ]
    paths = ["/lab/Evolis/export.txt"] * 4 + [
        "/lab/Evolis/vs PR4100 (5%).txt",
        "/lab/PR4100/arctic.txt",
        "/ward/é.txt",
    ]
    paths += [
        "/lab/Evolis/a.TXT",
        "/lab/Evolis/old/a.txt",
        "/lab/evolis/a.txt",
        "Evolis.txt",
        "/lab/PR4100/_a.txt",
    ]
    for file_id in range(100, 140):
        text = rng.choice(
            [rng.choice(files)["file_text"]] * 3
            + [files[0]["file_text"], None, "", "\n"]
        )
        arrived_at = make.START + timedelta(
            days=rng.choice([0, 1, 2, 200]), microseconds=rng.choice([0, 1])
        )
        files.append(
            make.text_file(
                file_id,
                rng.choice(paths),
                text,
                modified_at=make.START,
                arrived_at=arrived_at,
            )
        )
    return files + [
        make.text_file(file_id, "/twins/a.txt", "note", arrived_at=make.START)
        for file_id in (140, 141)
    ]


def _random_grid(rng: random.Random) -> list[list[str]]:
    edge_cases = {
        "row_id": ["007", "+3", "3.0", "x", "2147483648", "1\n", ""],
        "sample_id": [sample_id or "" for sample_id in _IDS],
        "subj_age": ["", " ", "NA"],
        "collect_date": _DATES,
        "comments": ["(two) words\\", "é" * 4000, "x" * 4001, "a\r\nb", "_x0041_ <&>"],
    }
    lines = [
        make.form_line(
            rng.randrange(1, 30),
            **{
                name: rng.choice(edge_cases[name])
                for name in rng.sample(sorted(edge_cases), 2)
            },
        )
        for _ in range(rng.randrange(9))
    ]
    num_columns = rng.choice([13, 13, 13, 13, 12, 14, 5])
    return [[*row, "extra"][:num_columns] for row in make.form(*lines)]


def _place_forms(
    rng: random.Random, forms: dict[int, list]
) -> list[tuple[int, list, dict]]:
    """Make each form the first table of its document, and add a random second table for some document ids."""
    first_tables = [
        (doc_id, grid, {"page_no": rng.choice([1] * 6 + [2]), "table_no": 0})
        for doc_id, grid in forms.items()
    ]
    return first_tables + [
        (doc_id, _random_grid(rng), {"page_no": 2, "table_no": 1})
        for doc_id in range(0, 16, 3)
    ]


def _random_cells(rng: random.Random, forms: dict[int, list]) -> list[dict]:
    cells = [
        cell
        for doc_id, grid, location in _place_forms(rng, forms)
        for cell in make.table_cells(doc_id, grid, **location)
    ]
    return [
        cell | {"cell_text": None} if rng.random() < 0.03 else cell
        for cell in cells
        if rng.random() > 0.03
    ]


def _random_marks(rng: random.Random, forms: dict[int, list]) -> list[dict]:
    marks = [
        mark
        for doc_id, grid, location in _place_forms(rng, forms)
        for mark in make.table_marks(doc_id, grid, **location)
    ]
    for doc_id in forms:
        bboxes = [
            (96, 36, 104, 44),
            (-20, 5, -10, 9),
            (5, 5000, 9, 5004),
            (5, 45, 13, 53),
            (5, 45, 14, 53),
            (1, 44, 90, 50),
        ]
        marks += [
            make.mark(doc_id, "word", bbox, rng.choice(["stray", "", "Z"]))
            for bbox in bboxes
        ]
    nullable_columns = ["table_no", "x0", "y0", "x1", "y1", "word"]
    return [
        mark | {rng.choice(nullable_columns): None} if rng.random() < 0.02 else mark
        for mark in marks
    ]


def _random_well(rng: random.Random) -> dict:
    day_offset = rng.choice([0, 0, 0, 1, 40, rng.randrange(60), None])
    return make.loaded_well(
        rng.choice(_IDS),
        assay=rng.choice(["IgG", "IgG", "IgG", "IgM", None]),
        well=rng.choice(_WELLS),
        flag=rng.choice([None, None, "CLOT"]),
        od=rng.choice(
            [rng.choice(_NUMERIC_VALUES), f"{rng.lognormvariate(0, 1.5):.3f}"]
        ),
        s_co=rng.choice(_NUMERIC_VALUES),
        well_result=rng.choice(_RESULTS),
        instrument_id=rng.choice(["INS-1"] * 6 + ["INS-2", None]),
        run_time=rng.choice(["09:30:00"] * 6 + ["9:45:00", None]),
        run_date=(
            None
            if day_offset is None
            else date(2024, 1, 2) + timedelta(days=day_offset)
        ),
        dateinsert=date(2024, 3, rng.randint(1, 3)),
    )


def _random_reading(rng: random.Random) -> dict:
    return make.loaded_reading(
        rng.choice(_IDS),
        well=rng.choice(["A1", "B12", None]),
        s_co=rng.choice(_NUMERIC_VALUES),
        cutoff_result=rng.choice(_RESULTS),
        read_date=rng.choice(
            [
                "20240102093000",
                "20240109",
                "20240110x",
                "20231226",
                "20240230",
                "2024011",
                None,
            ]
        ),
    )


def _random_enrollment(rng: random.Random) -> dict:
    comments = [
        None,
        "fine",
        f"Redraw of {make.code(rng.randrange(40)).lower()}.",
        "redraw of S0000000011, redraw of S000000030",
    ]
    return make.loaded_enrollment(
        rng.choice(_IDS + [make.code(50)]),
        row_id=rng.choice([1, 2, None]),
        subj_age=rng.choice(["34", "34", "34", ">89"]),
        sample_antibodies=rng.choice(
            ["anti-K", "anti-K", "anti-k; anti-K,, anti-K ", "none", None]
        ),
        collect_date=rng.choice(
            [date(2024, 1, 1), date(2024, 1, 1), date(2024, 2, 1), None]
        ),
        enrolled_by=rng.choice(["op1", "op2"]),
        comments=rng.choice(comments),
        all_tests_excluded=rng.choice(["No", "No", "No", " yes", None]),
        dateinsert=datetime(2024, 1, rng.randint(1, 4), rng.choice([0, 12])),
    )


def _random_log_line(rng: random.Random) -> str:
    timestamps = [f"20240102_09:{rng.randrange(60):02}:00"] * 9 + [
        "20240102_093000000000",
        "20240102_093000000001",
    ]
    timestamps += [
        "20240230_09:30:00",
        "20240102_25:00:00",
        "20240102_09:30",
        "20240102_09:30:00 again",
    ]
    field_choices = [
        ["Plate", "READER", "inbox", "plates"],
        ["workbook", "table", "archive"],
        ["written", "failed", "failed", "skipped"],
    ]
    entry = rng.choice([" ", " ", " ", "  ", "\t"]).join(
        map(rng.choice, [*field_choices, timestamps])
    )
    return rng.choice([entry] * 8 + [f" {entry} ", "", "a note"])


def _random_quarantine_entry(rng: random.Random, entry_id: int) -> dict:
    feed, num_columns = rng.choice(
        [("plate", 11), ("reader", 7), ("enrollment", 13)] * 3
        + [("plate", 0), ("PLATE", 11)]
    )
    return make.quarantine_entry(
        entry_id,
        feed,
        rng.choices([None, None, "1/2/2024", "7", "😀" * 51], k=num_columns),
    )


def _random_correction(rng: random.Random, correction_id: int) -> dict:
    column = rng.choice(
        [
            "well",
            "s_co",
            "sample_id",
            "run_date",
            "row_id",
            "subj_age",
            "collect_date",
            "Well",
            None,
        ]
    )
    value = rng.choice([None, "007", *_DATES[2:5]])
    corrected_at = make.START + timedelta(seconds=rng.randint(-1, 1))
    return make.correction(
        correction_id, rng.choice([0, rng.randrange(130)]), column, value, corrected_at
    )
