"""Tests for archive backfill and quarantine replay. All files and corrections are synthetic."""

from datetime import date, datetime

import pytest

from assayline.feeds import FEEDS
from assayline.plans.loading.backfill import Backfill
from assayline.plans.loading.corrections import QuarantineReplay, quarantine_replay
from assayline.plans.loading.working_copy import scratch_table, working_copy
from tests import builders as make
from tests.builders import (
    RUN_AT,
    code,
    correction,
    create_df,
    quarantine_entry,
    collect_sorted_rows,
)

MAY = datetime(2024, 5, 31, 23, 59)
JUNE = datetime(2024, 6, 1)
READING = ["A1", code(1), "T1", "0.052", "0.21", "NEG", None]
TOO_LONG = "x" * 51


def test_backfill_uses_first_load_dates_and_supports_single_day_rerun(spark, tmp_path):
    report = make.plate_report(
        make.well_line(1), make.well_line(1), make.well_line(2, od=TOO_LONG)
    )
    plate = make.plate_file(1, report)
    reader = make.reader_file(2, make.reader_export(make.reader_sample(1)))
    rejected = make.plate_file(3, None)
    failed = make.plate_file(4, report)
    loads = [
        (plate, 2),
        (plate, 1),
        (reader, 2),
        (rejected, 2),
        *[({**plate, "size_bytes": None}, 3)] * 2,
    ]
    entries = [
        {**file, "run_at": datetime(2024, 7, day, 12), "load_status": "archived"}
        for file, day in loads
    ]
    manifest = create_df(
        spark,
        "load_manifest",
        [*entries, {**failed, "run_at": JUNE, "load_status": "failed"}],
    )
    files = create_df(
        spark,
        "text_files",
        [plate, {**plate, "file_id": 9, "file_text": ""}, reader, rejected, failed],
    )
    july_1, july_2, july_3 = (date(2024, 7, day) for day in (1, 2, 3))

    backfill = Backfill.under(spark, str(tmp_path))
    backfill.rebuild(manifest, files.filter("file_id != 2"))
    assert collect_sorted_rows(backfill.missing.read(), "dateinsert") == [
        (july_2,),
        (july_3,),
    ]
    backfill.rebuild(manifest, files, july_2, july_2)
    assert collect_sorted_rows(backfill.account()) == [
        (july_1, 1, 0, 2, 0, 1),
        (july_2, 2, 0, 0, 1, 0),
        (july_3, 1, 1, 0, 0, 0),
    ]
    assert collect_sorted_rows(backfill.quarantine.read(), "source", "reason") == [
        ("1", "od: too_long"),
        ("3", "unreadable"),
    ]


def test_backfill_rerun_matches_fresh_backfill_after_file_version_changes_month(
    spark, tmp_path
):
    reports = [
        make.plate_file(
            n, make.plate_report(make.well_line(n), make.well_line(n, od=TOO_LONG))
        )
        for n in (1, 2)
    ]
    files = create_df(spark, "text_files", reports)

    def make_manifest(*loads):
        entries = [
            {
                **reports[n],
                "run_at": datetime(2024, month, 9),
                "load_status": "archived",
            }
            for n, month in loads
        ]
        return create_df(spark, "load_manifest", entries)

    backfill = Backfill.under(spark, str(tmp_path))
    backfill.rebuild(make_manifest((0, 7), (1, 9)), files)
    backfill.rebuild(make_manifest((0, 7), (0, 5)), files, last=date(2024, 9, 8))
    assert collect_sorted_rows(backfill.account()) == [
        (date(2024, month, 9), 1, 0, 1, 0, 1) for month in (5, 9)
    ]
    backfill.rebuild(make_manifest((0, 5), (1, 6)), files)
    assert collect_sorted_rows(backfill.account()) == [
        (date(2024, month, 9), 1, 0, 1, 0, 1) for month in (5, 6)
    ]


def test_entry_is_loaded_by_first_replay_where_it_passes_validation(spark, tables):
    entries = [
        quarantine_entry(entry_id, "reader", [TOO_LONG, *READING[1:]])
        for entry_id in (1, 2, 3)
    ]
    entries += [
        quarantine_entry(4, "reader", READING[:1]),
        quarantine_entry(5, "READER", READING),
    ]
    entries += [quarantine_entry(6, "enrollment", make.form_line(1))]
    corrections = [
        correction(9, 1, "well", None, MAY),
        correction(1, 1, "layout", TOO_LONG, JUNE),
        *[correction(3, 2, "well", "B2", JUNE)] * 2,
        correction(2, 2, "well", "loses the tie", JUNE),
        correction(4, 3, "Well", "A1", MAY),
        correction(5, 3, "s_co", TOO_LONG, MAY),
        correction(6, 4, "well", "ignored", MAY),
        correction(7, 6, "subj_age", None, MAY),
    ]
    data_dir = tables(
        quarantined_rows=entries,
        corrections=corrections,
        reader_history=[make.loaded_reading(code(7))],
    )
    actual = [
        (*row[2:4], row[4].split("|")[0], row[5])
        for row in collect_sorted_rows(quarantine_replay(spark, data_dir))
    ]
    assert actual == [
        (1, None, "(null)", 3),
        (2, None, "B2", 3),
        (None, "well", TOO_LONG, 3),
        (None, "malformed", "A1", 3),
        (None, "malformed", "A1", None),
        (None, "subj_age", "1", 0),
    ]


def test_replay_is_idempotent_after_failing_to_clear_quarantine(spark, monkeypatch):
    quarantine = working_copy(
        create_df(spark, "quarantined_rows", [quarantine_entry(1, "reader", READING)])
    )
    targets = {feed.name: scratch_table(spark, feed.name) for feed in FEEDS}
    replay = QuarantineReplay(
        quarantine,
        targets,
        scratch_table(spark, "judged"),
        scratch_table(spark, "released"),
    )
    no_corrections = create_df(spark, "corrections", [])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(quarantine, "replace", lambda *_: 1 / 0)
        replay.run(no_corrections, RUN_AT)
    assert quarantine.read().count() == 1
    for _ in range(2):
        replay.run(no_corrections, RUN_AT)
    assert (
        collect_sorted_rows(targets["reader"].read()) == [(*READING, RUN_AT.date())]
        and quarantine.read().isEmpty()
    )
