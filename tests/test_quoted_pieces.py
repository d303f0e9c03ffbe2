"""Tests for splitting files with quoted line breaks across tasks. All files, including malformed ones, are synthetic."""

import random

import pytest

from assayline.plans.parsing.listed_files import read_listed_items
from assayline.plans.parsing.reader_pieces import parse_export_files
from assayline.sources.quoted_pieces import split_files_on_records
from tests import builders as make
from tests.builders import collect_sorted_rows
from tests.folders import drop
from tests.plain_text import records_by_hand
from tests.test_export_pieces import FILES, line_starts, list_export_files
from tests.test_quoted_breaks import EXPORT, NOTE

SAMPLE = "\n".join(make.reader_sample(7))
QUOTED = {
    "noted": EXPORT,
    "head of many lines": f'H|"é\n\nR|1"\r\nR|"\n"\n{SAMPLE}',
    "a sample within a comment": make.reader_export(
        [f'C|"\n{SAMPLE}\n"'], make.reader_sample(1)
    ),
    "never closed": make.reader_export(
        ['C|"open'], make.reader_sample(1), make.reader_sample(2)
    ),
    "closed in mid field": make.reader_export(
        ['C|"open'], make.reader_sample(1), ['C|5" tube']
    ),
}
EXPORTS = FILES | {f"PR4100/{name}.txt": text.encode() for name, text in QUOTED.items()}


def reference_record_starts(text: str) -> list[int]:
    starts = [*line_starts(text.encode()), len(text.encode())]
    return [starts[line] for line, *_ in records_by_hand(text)]


@pytest.mark.parametrize(("piece_bytes", "head_records"), [(1, 2), (4, 0), (15, 3)])
def test_random_text_is_split_only_at_record_boundaries(
    spark, tmp_path, piece_bytes, head_records
):
    rng = random.Random(piece_bytes)
    tokens = [*'aé|""\r\n\n', '|"', '"|', '\n"', '"\n']
    texts = {
        f"in/{n}.txt": "".join(rng.choices(tokens, k=rng.randrange(50)))
        for n in range(300)
    }
    root = drop(tmp_path, {path: text.encode() for path, text in texts.items()})
    splits = split_files_on_records(
        list_export_files(spark, root, "in"), root, piece_bytes, head_records
    )
    actual = collect_sorted_rows(splits, "file_path", "piece_no", "start", "end")
    for path, text in texts.items():
        starts, ends = zip(*(row[2:] for row in actual if row[0] == path))
        boundaries = [*reference_record_starts(text), len(text.encode())]
        assert (
            starts == (0, *ends[:-1])
            and ends[-1] == boundaries[-1]
            and set(ends) <= set(boundaries)
        )
        assert ends[0] == boundaries[: head_records + 1][-1]
        assert piece_bytes > 1 or set(boundaries[head_records:]) <= set(ends)


def test_unclosed_quote_does_not_increase_split_size(spark, tmp_path):
    root = drop(tmp_path, {"in/a.txt": b'H|"open\n' + b'R|1|""|x\n' * 20_000})
    splits = split_files_on_records(
        list_export_files(spark, root, "in"), root, 10_000, head_records=2
    )
    lengths = [
        end - start for start, end in collect_sorted_rows(splits, "start", "end")
    ]
    assert sum(lengths) == 180_008 and max(lengths) < 10_010


def test_split_and_whole_file_reads_return_same_items(spark, tmp_path):
    root = drop(tmp_path, EXPORTS)
    files = list_export_files(spark, root)
    results = []
    for piece_bytes in (9, 10**6):
        items = read_listed_items(
            files, root, quoted_breaks=True, piece_bytes=piece_bytes
        )
        samples_and_rejects = items.filter(
            "reason IS NOT NULL OR reader.block_no IS NOT NULL"
        )
        results.append(
            collect_sorted_rows(
                samples_and_rejects.select(
                    "file_path", "reason", "start_line", "reader.*"
                )
            )
        )
    assert (
        results[0] == results[1]
        and len(results[0]) == 23
        and any(NOTE in row for row in results[0])
    )


def test_samples_have_correct_byte_offsets_and_missing_file_is_rejected(
    spark, tmp_path
):
    root = drop(tmp_path, EXPORTS)
    files = list_export_files(spark, root)
    (tmp_path / "PR4100/crlf.txt").unlink()
    samples, rejected = parse_export_files(
        files, root, piece_bytes=150, quoted_breaks=True
    )
    actual = collect_sorted_rows(
        samples, "file_path", "start_line", "start_byte", "sample_id"
    )
    assert len(actual) == 14 and (
        "PR4100/crlf.txt",
        "unreadable",
    ) in collect_sorted_rows(rejected, "file_path", "reason")
    for path, start_line, start_byte, sample_id in actual:
        assert line_starts(EXPORTS[path])[start_line] == start_byte
        assert EXPORTS[path].startswith(
            b"O|1|order%d|" % int(sample_id[1:]), start_byte
        )
