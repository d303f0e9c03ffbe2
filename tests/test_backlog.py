"""Tests for the drop-folder streaming source and backlog ingestion. All files are synthetic."""

import random
from pathlib import Path

import pytest

from assayline.sinks.table import Table
from assayline.sources.inbox_stream import ClaimStore, InboxReader, WatchConfig
from tests import builders as make
from tests.builders import code
from tests.folders import drop, folders


def reader(tmp_path: Path, batch_bytes: int) -> InboxReader:
    config = WatchConfig(
        str(tmp_path / "drop"),
        ["a/", "b/", "a/", "absent/"],
        ".txt",
        batch_bytes=batch_bytes,
    )
    return InboxReader(config, ClaimStore(str(tmp_path / "claims")), tasks=3)


def read_next_batch(source: InboxReader) -> dict[str, bytes]:
    partitions = source.partitions(source.initialOffset(), source.latestOffset())
    files = [
        file
        for partition in partitions
        for batch in source.read(partition)
        for file in batch.to_pylist()
    ]
    assert len({file["file_path"] for file in files}) == len(files)
    return {file["file_path"]: file["content"] for file in files}


def make_report(sample_number: int) -> bytes:
    """Build a plate report with one valid well and one that fails validation."""
    return make.plate_report(
        make.well_line(sample_number), make.well_line(0, od="9" * 51)
    ).encode()


@pytest.mark.parametrize("budget", [0, 100, 10_000])
def test_batches_fill_byte_limit_and_exceed_it_only_for_single_file(
    tmp_path, monkeypatch, budget
):
    monkeypatch.setattr("assayline.sources.inbox_stream._PORTION_FILES", 4)
    rng = random.Random(budget)
    source = reader(tmp_path, budget)
    pending_files = {
        f"{rng.choice('ab')}/_{n}.txt": b"x" * rng.choice([0, 1, 20, 45, 150])
        for n in range(60)
    }
    drop(tmp_path / "drop", pending_files | {"a/other.TXT": b"", "a/below/c.txt": b""})
    while batch := read_next_batch(source):
        assert batch == {path: pending_files.pop(path) for path in batch}
        batch_bytes = sum(map(len, batch.values()))
        assert batch_bytes <= budget or len(batch) == 1
        assert (
            not pending_files
            or batch_bytes + max(map(len, pending_files.values())) > budget
        )
        for path in batch:
            (tmp_path / "drop" / path).unlink()
        source.claims.release()
        source.commit(source.claims.latest()["offset"])
    assert not pending_files and len(list((tmp_path / "claims").glob("0*"))) == 1


def test_batch_is_stable_until_released_and_skips_modified_files(tmp_path):
    drop(tmp_path / "drop", {"a/1.txt": b"one", "a/2.txt": b"two"})
    offset = reader(tmp_path, 100).latestOffset()
    drop(tmp_path / "drop", {"a/2.txt": b"two and more", "b/3.txt": b"three"})
    restarted = reader(tmp_path, 100)
    assert restarted.latestOffset() == offset and read_next_batch(restarted) == {
        "a/1.txt": b"one"
    }
    (tmp_path / "drop/a/1.txt").unlink()
    restarted.claims.release()
    assert restarted.partitions(restarted.initialOffset(), offset) == []
    assert read_next_batch(restarted) == {
        "a/2.txt": b"two and more",
        "b/3.txt": b"three",
    }
