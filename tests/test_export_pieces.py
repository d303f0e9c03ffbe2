"""Tests for reading a file in parallel splits. All exports, including the malformed ones, are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F
from assayline.feeds import READER_EXPORT
from assayline.plans.parsing.reader import parse_reader_rows
from assayline.plans.parsing.reader_pieces import _summarize_splits, parse_export_files
from assayline.sources.inbox import list_inbox, read_inbox, with_text
from assayline.sources.pieces import split_files, read_chunks
from tests import builders as make
from tests.builders import collect_sorted_rows
from tests.folders import drop, folders

SAMPLES = [make.reader_sample(number, result="né😀") for number in range(5)]
VALID = {
    "crlf": "\r\n".join(make.export_lines(*SAMPLES)) + "\r\n",
    "cr": "\r".join(make.export_lines(*SAMPLES[:2])[:-1]),
    "spaced": "\n \n\r\nC|1||note\r".join(make.export_lines(*SAMPLES[:2])),
    "records in the head": "R|1\nO|1\n" + "\n".join(SAMPLES[0][1:]),
    "long line": make.reader_export(SAMPLES[0], ["C|" + "x" * 700], SAMPLES[1]),
    "no samples": "H|export\r",
    "empty": "",
}
REJECTED = {
    "incomplete_block": make.reader_export(*SAMPLES, SAMPLES[0][:-1]).encode(),
    "tags_differ": make.reader_export(*SAMPLES[:3], SAMPLES[3][::-1]).encode(),
    "unreadable": make.reader_export(*SAMPLES).encode() + b"C|\xe9\n",
    "unreadable head": b"\xff" + make.reader_export(*SAMPLES).encode(),
}
FILES = {
    f"PR4100/{name}.txt": data
    for name, data in ({n: t.encode() for n, t in VALID.items()} | REJECTED).items()
}


def list_export_files(spark, root, folder="PR4100"):
    return list_inbox(folders(spark, folder), ".txt", root)


def line_starts(data: bytes) -> list[int]:
    return [
        start
        for start in (0, *(match.end() for match in re.finditer(rb"\r\n|\n|\r", data)))
        if start < len(data)
    ]


@pytest.mark.parametrize("piece_bytes", [1, 2, 5])
def test_splits_contain_each_complete_line_exactly_once(
    spark, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr("assayline.sources.pieces._PROBE_BYTES", 3)
    rng = random.Random(piece_bytes)
    files = {
        f"in/{n}.txt": "".join(
            rng.choices("aé😀\r\r\n\n", k=rng.randrange(30))
        ).encode()
        for n in range(100)
    }
    root = drop(tmp_path, files)
    splits_df = read_chunks(
        split_files(
            list_export_files(spark, root, "in"), root, piece_bytes, head_lines=2
        ),
        root,
    )
    split_rows = collect_sorted_rows(
        splits_df, "file_path", "piece_no", "content", "line_starts"
    )
    for path, data in files.items():
        contents, starts = zip(*(row[2:] for row in split_rows if row[0] == path))
        assert b"".join(contents) == data and sum(starts, []) == line_starts(data)
        assert starts[0] == line_starts(data)[:2]


@pytest.mark.parametrize("piece_bytes", [1, 37, 400, 10**6])
def test_split_parsing_matches_whole_file_parsing_for_any_split_size(
    spark, tmp_path, piece_bytes
):
    root = drop(tmp_path, FILES)
    files_df = list_export_files(spark, root)
    samples_df, rejected_df = parse_export_files(files_df, root, piece_bytes)
    actual = collect_sorted_rows(samples_df.drop("size_bytes", "modified_at"))
    expected_df = parse_reader_rows(with_text(read_inbox(files_df, root))).drop(
        "size_bytes", "modified_at"
    )
    assert [row[:2] + row[4:] for row in actual] == collect_sorted_rows(
        expected_df
    ) and len(actual) == 12
    expected_reasons = sorted(
        (f"PR4100/{name}.txt", name.split()[0]) for name in REJECTED
    )
    assert collect_sorted_rows(rejected_df, "file_path", "reason") == expected_reasons
    for path, _, start_line, start_byte, _, sample_id, *_ in actual:
        assert line_starts(FILES[path])[start_line] == start_byte
        assert FILES[path].startswith(b"O|1|order%d|" % int(sample_id[1:]), start_byte)


def test_single_file_is_read_in_parallel_without_shuffling_lines(spark, tmp_path):
    root = drop(
        tmp_path,
        {
            "PR4100/a.txt": make.reader_export(
                *map(make.reader_sample, range(3000))
            ).encode()
        },
    )
    samples_df = parse_export_files(
        list_export_files(spark, root), root, piece_bytes=5000
    ).samples
    partition_counts = [
        count
        for _, count in samples_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 3000 and len(partition_counts) >= min(
        spark.sparkContext.defaultParallelism, 4
    )
    post_read_plan = (
        samples_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("MapInArrow")[0]
    )
    assert "Exchange" not in post_read_plan


def test_concurrent_appends_are_allowed_and_rewritten_files_are_never_partially_read(
    spark, tmp_path
):
    export = make.reader_export(*SAMPLES).encode()
    root = drop(
        tmp_path, {f"PR4100/{name}.txt": export for name in ("gone", "grown", "shrunk")}
    )
    files_df = list_export_files(spark, root)
    drop(
        tmp_path,
        {
            "PR4100/grown.txt": export + b"O|1|unfinished",
            "PR4100/shrunk.txt": export[:30],
        },
    )
    (tmp_path / "PR4100/gone.txt").unlink()
    samples_df, rejected_df = parse_export_files(files_df, root, piece_bytes=100)
    assert collect_sorted_rows(samples_df, "file_path") == [("PR4100/grown.txt",)] * 5
    expected_reasons = [
        ("PR4100/gone.txt", "unreadable"),
        ("PR4100/shrunk.txt", "unreadable"),
    ]
    assert collect_sorted_rows(rejected_df, "file_path", "reason") == expected_reasons
    drop(tmp_path, {"PR4100/grown.txt": export.replace(b"0.052", b"0.053")})
    with pytest.raises(Exception, match="grown.txt changed while it was read"):
        samples_df.collect()


@pytest.mark.parametrize("piece_bytes", [300, 1 << 20])
def test_split_summary_retains_record_text_only_for_later_splits(
    spark, tmp_path, piece_bytes
):
    root = drop(tmp_path, FILES)
    splits_df = split_files(
        list_export_files(spark, root), root, piece_bytes, READER_EXPORT.skipped_lines
    )
    summaries = _summarize_splits(splits_df, root, READER_EXPORT).collect()
    assert not any(
        record.line for summary in summaries for record in summary.head or []
    )
    assert all(
        bool(summary.tail) == (summary.end < summary.size_bytes)
        for summary in summaries
        if summary["count"]
    )

    samples_df, rejected_df = parse_export_files(
        list_export_files(spark, root), root, piece_bytes
    )
    expected_df = parse_reader_rows(
        with_text(read_inbox(list_export_files(spark, root), root))
    )
    columns = "file_path", "block_no", "sample_id", "cutoff_result"
    assert (
        collect_sorted_rows(samples_df, *columns)
        == collect_sorted_rows(expected_df, *columns)
        != []
    )
    assert collect_sorted_rows(rejected_df, "reason") == sorted(
        (name.split()[0],) for name in REJECTED
    )
