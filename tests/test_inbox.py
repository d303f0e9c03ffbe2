"""Tests for scheduled runs against real directories. All files, including the malformed ones, are synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from assayline import cli, storage
from assayline.scratch import get_shared_folder
from assayline.sinks import archive, workbooks
from assayline.sinks.table import Table
from assayline.sources.inbox import list_inbox, read_inbox
from tests import builders as make
from tests.builders import RUN_AT, code, collect_sorted_rows
from tests.folders import drop, read_files_recursively, folders

RUN_TIMESTAMP = "20240102_030405000000"
REPORT = make.plate_report(make.well_line(1), make.well_line(2, od="9" * 51)).encode()
EXPORT = make.reader_export(make.reader_sample(1)).encode()
FORM = make.pdf(
    make.drawn_table(
        make.form(make.form_line(1), make.form_line(2, enroll_date="soon"))
    )
)


def test_cli_applies_table_folder_and_placeholder_options_and_cleans_up_scratch(
    spark, tmp_path
):
    root = drop(tmp_path / "drop", {"Evolis/a.txt": REPORT})
    scratch_dir = Path(storage.resolve_filesystem(get_shared_folder(spark))[1])
    options = f"--out {tmp_path}/out --archive {tmp_path}/old --workbooks {tmp_path}/books --plate-table wells"
    initial_scratch_paths = set(scratch_dir.glob("*/*"))
    cli.main(
        [
            "instruments",
            "--root",
            root,
            "--folders",
            "Evolis",
            "--placeholder",
            *options.split(),
        ]
    )
    assert collect_sorted_rows(
        Table(spark, f"{tmp_path}/out/wells").read(), "patient_id"
    ) == [(code(1),)]
    assert collect_sorted_rows(Table(spark, f"{tmp_path}/out/reader").read()) == [
        (" ",) * 8
    ]
    assert (tmp_path / "books").is_dir() and len(
        read_files_recursively(tmp_path / "old")
    ) == 2
    assert set(scratch_dir.glob("*/*")) == initial_scratch_paths


def test_cli_lists_and_runs_jobs(spark, tables, tmp_path, capsys):
    cli.main(["jobs"])
    assert "plate_results" in capsys.readouterr().out
    data_dir = tables(text_files=[make.plate_file(1, REPORT.decode())])
    output_dir = str(tmp_path / "result")
    cli.main(["run", "plate_results", "--data-dir", data_dir, "--out", output_dir])
    assert spark.read.parquet(output_dir).count() == 2


@pytest.mark.parametrize("other_volume", [False, True])
def test_archiving_is_retryable_and_skips_files_modified_after_listing(
    spark, tmp_path, monkeypatch, other_volume
):
    def move_within_volume(source, destination):
        if not destination.startswith(root):
            raise storage.CrossDeviceError(destination)
        storage.move(source, destination)

    if other_volume:
        monkeypatch.setattr(archive, "move", move_within_volume)
    root = drop(
        tmp_path / "drop", dict.fromkeys(["in/same.txt", "in/rewritten.txt"], b"first")
    )
    listing_df = list_inbox(folders(spark, "/in/"), ".txt", root)
    late_files = {"in/rewritten.txt": b"second", "in/new.txt": b"third"}
    drop(Path(root), late_files)
    assert collect_sorted_rows(
        read_inbox(listing_df, root), "file_path", "content"
    ) == [("/in/same.txt", b"first")]

    archiver = archive.Archive.under(spark, str(tmp_path))
    archiver.plan(
        listing_df.withColumn("location", F.concat(F.lit(root), "file_path")),
        RUN_AT,
        "text",
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "_commit", lambda *_: 1 / 0)
        archiver.finish()
    assert archiver.is_open() and archiver.finish() == 1 and not archiver.is_open()
    assert collect_sorted_rows(
        archiver.manifest.read(), "file_path", "load_status"
    ) == [
        ("/in/rewritten.txt", "changed"),
        ("/in/same.txt", "archived"),
    ]
    originals = read_files_recursively(root, ".archived/*/*")
    assert (
        read_files_recursively(root) == late_files | originals
        and list(originals.values()) == [b"first"] * other_volume
    )
    assert list_inbox(folders(spark, "/"), ".txt", root, recursive=True).count() == len(
        late_files
    )
    (run_folder,) = (tmp_path / "archive").iterdir()
    assert read_files_recursively(run_folder) == {
        f"stamped/in/arc_same_{RUN_TIMESTAMP}.txt": b"first"
    }
