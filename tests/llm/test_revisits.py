"""Tests for WARC reading and revisit resolution. All archives, including the corrupt ones, are synthetic."""

import gzip
import random
import re
from datetime import UTC, datetime, timedelta

from assayline.llm.revisits import resolve_revisits
from assayline.llm.urls import canonical_url
from assayline.llm.warc import read_warc
from tests.builders import collect_sorted_rows
from tests.llm.corpus import create_df, with_clashing_columns

NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def make_warc_record(
    record_type, record_id, page, day, http_lines, body=b"", fields=()
):
    block = "\r\n".join([*http_lines, "", ""]).encode() + body
    warc_date = (
        "never"
        if day is None
        else f"{datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=day):%FT%TZ}"
    )
    header_lines = [
        "WARC/1.1",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"warc-date: {warc_date}",
        *fields,
    ]
    header_lines += [f"WARC-Target-URI: http://site.test/{page}"] if page else []
    return (
        "\r\n".join([*header_lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def make_response(record_id, page, day, *headers, status=200, body=None, fields=()):
    return make_warc_record(
        "response",
        record_id,
        page,
        day,
        [f"HTTP/1.1 {status} OK", *headers],
        body or record_id.encode(),
        fields,
    )


def make_revisit(record_id, page, day, *headers, fields=(NOT_MODIFIED,)):
    return make_warc_record(
        "revisit",
        record_id,
        page,
        day,
        ["HTTP/1.1 304 Not Modified", *headers],
        fields=fields,
    )


def read_and_resolve_revisits(spark, directory, records):
    (directory / "a.warc").write_bytes(b"".join(records[::2]))
    (directory / "b 5%.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1::2]))
    )
    return resolve_revisits(with_clashing_columns(read_warc(spark, str(directory))))


def test_canonical_url_normalizes_variants(spark):
    cases = {
        "HTTP://Site.TEST:80?b=2&utm_source=x&a=%c3%a9b#top": "http://site.test/?a=%C3%A9b&b=2",
        "<https://site.test:443/A%2fb%zz>": "https://site.test/A%2Fb%zz",
        "https://Me@site.test:80/?": "https://Me@site.test:80/",
        "/relative": None,
        "": None,
        None: None,
    }
    urls_df = create_df(spark, [(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonical_url("url")).collect()) == cases


def test_reads_complete_records_and_reports_corruption(spark, tmp_path):
    body = b"\xff\x00\r\n\r\nWARC/1.1\r\n" * 300_000
    valid_record = make_response(
        "a", "p", 0, "X-Long: one", "\ttwo", "Empty:", "Link: <http://x>", body=body
    )
    files = {
        "cut.warc": make_response("b", "p", 0) + valid_record[:999],
        "cut.warc.gz": gzip.compress(valid_record)[:99],
        "sound.warc.gz": gzip.compress(valid_record),
        "text.warc": b"no archive",
        "ignored.txt": valid_record,
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    rows = read_warc(spark, str(tmp_path)).orderBy("warc_file", "record_no").collect()
    assert [(row.record_id, row.problem is None) for row in rows] == [
        ("b", True),
        (None, False),
        (None, False),
        ("a", True),
        (None, False),
    ]
    assert (rows[3].status, rows[3].payload) == (200, body)
    assert rows[3].headers == [
        ("x-long", "one two"),
        ("empty", ""),
        ("link", "<http://x>"),
    ]


def with_content_length(data: bytes, length: bytes) -> bytes:
    return re.sub(
        rb"Content-Length: (\d+)", b"Content-Length: " + length, data, count=1
    )


def test_reader_resumes_after_corrupt_records_and_reports_them(spark, tmp_path):
    first_record = make_response(
        "first", "other", 0, body=random.Random(1).randbytes(3_000_000)
    )
    compressed = gzip.compress(first_record)
    valid_prefixes = {
        "padded.warc": with_content_length(first_record, rb"0000000000\1"),
        "long head.warc": make_response(
            "first", "other", 0, fields=["WARC-Note: " + "x" * 3_000_000]
        ),
    }
    corrupt_prefixes = {
        "too short.warc": with_content_length(first_record, b"9"),
        "too long.warc": with_content_length(first_record, b"3000050"),
        "beyond the file.warc": with_content_length(first_record, b"999999999"),
        "beyond a row.warc": with_content_length(first_record, b"99999999999"),
        "no length.warc": with_content_length(first_record, b"unknown"),
        "half a head.warc": first_record[:40],
        "junk.warc": b"junk" * 600_000,
        "bad head.warc.gz": gzip.compress(first_record[1:]),
        "bad checksum.warc.gz": compressed[:-8] + bytes(8),
        "cut member.warc.gz": compressed[:50_000],
    }
    for name, prefix in (valid_prefixes | corrupt_prefixes).items():
        trailing_records = make_response(
            "original", name, 0, 'ETag: "1"'
        ), make_revisit(name, name, 1, 'ETag: "1"')
        (tmp_path / name).write_bytes(
            prefix
            + b"".join(
                map(gzip.compress, trailing_records)
                if name.endswith(".gz")
                else trailing_records
            )
        )
    result_df = resolve_revisits(read_warc(spark, str(tmp_path)))
    expected = [
        (name, "resolved", b"original", False)
        for name in valid_prefixes | corrupt_prefixes
    ]
    expected += [(name, "unreadable", None, True) for name in corrupt_prefixes]
    columns = (
        "substring_index(warc_file, '/', -1)",
        "outcome",
        "payload",
        "problem IS NOT NULL",
    )
    assert collect_sorted_rows(result_df.selectExpr(*columns)) == sorted(expected)


def test_cache_validators_determine_outcome(spark, tmp_path):
    monday = "Last-Modified: Mon"
    friday = "Last-Modified: Fri"
    cases = [
        (['ETag: "1"', monday], ['etag: "1"', friday], "resolved"),
        (['ETag: "1"'], ['ETag: W/"1"'], "resolved"),
        (['ETag: W/"1"'], ['ETag: "1"'], "validator_mismatch"),
        (['ETag: "1"', monday], ['ETag: "2"', monday], "validator_mismatch"),
        ([monday], ['ETag: "1"', monday], "resolved"),
        ([monday], [friday], "validator_mismatch"),
        (['ETag: "1"'], [], "unverified"),
    ]
    records = [
        make_response(f"body{n}", f"p{n}", 0, *original_headers)
        for n, (original_headers, _, _) in enumerate(cases)
    ]
    records += [
        make_revisit(f"r{n}", f"p{n}#part", 1, *revisit_headers)
        for n, (_, revisit_headers, _) in enumerate(cases)
    ]
    records += [
        make_response(
            "digested", "d", 0, monday, fields=["WARC-Payload-Digest: sha1:A"]
        ),
        make_revisit(
            "s1", "d", 1, monday, fields=[NOT_MODIFIED, "WARC-Payload-Digest: sha1:B"]
        ),
        make_revisit("s2", None, 1, monday),
        make_revisit("s3", "d", None, monday),
        make_revisit("another profile", "d", 1, monday, fields=[]),
    ]
    expected = [
        (outcome, b"body%d" % n if outcome == "resolved" else None)
        for n, (*_, outcome) in enumerate(cases)
    ]
    expected += [("validator_mismatch", None), ("unusable", None), ("unusable", None)]
    actual = collect_sorted_rows(
        read_and_resolve_revisits(spark, tmp_path, records),
        "record_id",
        "outcome",
        "payload",
    )
    assert [row[1:] for row in actual] == expected


def test_merges_only_allowed_headers_and_returns_one_row_per_revisit(spark, tmp_path):
    original_headers = [
        'ETag: "1"',
        "Content-Length: 4",
        "Vary: a",
        "Vary: b",
        "Expires: then",
        "Set-Cookie: old",
    ]
    revisit_headers = [
        'ETag: "1"',
        "Content-Length: 0",
        "VARY: c",
        "Date: now",
        "Set-Cookie: new",
        "Connection: close",
    ]
    records = [make_response("", "p", 0, *original_headers, body=b"page")] * 3 + [
        make_revisit("", "p", 1, *revisit_headers)
    ] * 2
    merged_headers = [
        ("content-length", "4"),
        ("expires", "then"),
        ("set-cookie", "old"),
    ]
    merged_headers += [("etag", '"1"'), ("vary", "c"), ("date", "now")]
    actual = collect_sorted_rows(
        read_and_resolve_revisits(spark, tmp_path, records),
        "record_id",
        "headers",
        "payload",
    )
    assert actual == [(None, merged_headers, b"page")] * 2
    records_df = read_warc(spark, str(tmp_path))
    assert (
        collect_sorted_rows(resolve_revisits(records_df.union(records_df)), "payload")
        == [(b"page",)] * 4
    )


def test_resolves_to_latest_prior_full_response_with_skewed_urls(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    rng, records, full_responses, revisits = random.Random(5), [], [], []
    for i in range(400):
        record_id, page, day = (
            f"{i:03}",
            rng.choice(["hot", "hot", f"p{rng.randrange(20)}"]),
            rng.randrange(60),
        )
        kind = rng.choice(["revisit"] * 6 + ["full", "error", "truncated"])
        if kind == "revisit":
            revisits.append((record_id, page, day))
            records.append(make_revisit(record_id, page, day, 'ETag: "1"'))
        else:
            full_responses += [(page, day, record_id)] * (kind == "full")
            status = 404 if kind == "error" else 200
            fields = ["WARC-Truncated: time"] * (kind == "truncated")
            records.append(
                make_response(
                    record_id, page, day, 'ETag: "1"', status=status, fields=fields
                )
            )
    expected = []
    for record_id, page, day in revisits:
        original_id = max(
            (
                response
                for response in full_responses
                if response[0] == page and response[1] < day
            ),
            default=[None],
        )[-1]
        outcome = "resolved" if original_id else "no_earlier_response"
        expected.append(
            (record_id, original_id, original_id and original_id.encode(), outcome)
        )
    assert (
        collect_sorted_rows(
            read_and_resolve_revisits(spark, tmp_path, records),
            "record_id",
            "original_id",
            "payload",
            "outcome",
        )
        == expected
    )


def test_empty_archive_returns_no_rows(spark, tmp_path):
    assert read_and_resolve_revisits(spark, tmp_path, []).isEmpty()
