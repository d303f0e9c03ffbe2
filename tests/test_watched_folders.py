"""Tests for streaming from real drop folders. All files, including corrupt ones, are synthetic."""

import json
import os
import time
from pathlib import Path

import pytest

from assayline import cli
from assayline.sinks.table import Table
from tests import builders as make
from tests.builders import code
from tests.folders import drop, read_files_recursively, folders

EXPORT = make.reader_export(make.reader_sample(9)).encode()


def make_report(*sample_numbers: int) -> bytes:
    """Build a plate report with one valid well per sample number and one well that fails validation."""
    return make.plate_report(
        *map(make.well_line, sample_numbers), make.well_line(0, od="9" * 51)
    ).encode()


def site(folder: Path, name: str) -> dict:
    tables = {"plate": f"{name}_wells", "reader": f"{name}_readings"}
    return {
        "code": name,
        "folders": [f"{name}/in"],
        "tables": tables,
        "workbook_folder": str(folder / f"{name} books"),
    }


def test_service_runs_from_cli(spark, tmp_path, capsys):
    root = drop(tmp_path / "drop", {"east/in/PR4100.txt": EXPORT})
    (tmp_path / "sites.json").write_text(json.dumps([site(tmp_path, "east")]))
    options = (
        f"--sites {tmp_path}/sites.json --out {tmp_path}/out --archive {tmp_path}/old"
    )
    cli.main(["sites", "--root", root, *options.split()])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert (
        "|east_wells|0|false|0|0|0|" in stdout
        and "|east_readings|1|false|0|1|" in stdout
    )
    assert list(read_files_recursively(tmp_path / "old").values()) == [EXPORT]
