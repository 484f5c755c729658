"""Tests for WARC parsing and revisit resolution. All archive records are synthetic."""

import gzip
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from tests.support import assert_same_rows
from wildtally.llm import __main__ as command_line
from wildtally.llm.revisits import resolve_revisits
from wildtally.llm.warc import parse_records, read_warc, with_canonical_url
from wildtally.session import temporary_settings
from wildtally.sources.tables import create_small_dataframe

URL = "https://example.org/a"
MONDAY = "Last-Modified: Mon, 05 Jan 2026 00:00:00 GMT"
TUESDAY = "Last-Modified: Tue, 06 Jan 2026 00:00:00 GMT"


def record(
    record_id, minute, *headers, payload=None, url=URL, status=None, kind=None, warc=()
) -> bytes:
    """Build a raw WARC record: by default a response if ``payload`` is given, otherwise a revisit."""
    has_payload = payload is not None
    http = "\r\n".join(
        [f"HTTP/1.1 {status or (200 if has_payload else 304)} X", *headers, "", ""]
    ).encode() + (payload or b"")
    timestamp = (
        "soon"
        if minute is None
        else f"{datetime(2026, 1, 1, tzinfo=UTC) + timedelta(minutes=minute):%FT%TZ}"
    )
    fields = {
        "Type": kind or ("response" if has_payload else "revisit"),
        "Record-ID": record_id,
        "Target-URI": url,
        "Date": timestamp,
    }
    lines = [
        f"WARC-{field}: {value}" for field, value in fields.items() if value is not None
    ]
    warc_header = "\r\n".join(
        ["WARC/1.1", *lines, *warc, f"Content-Length: {len(http)}", "", ""]
    )
    return warc_header.encode() + http + b"\r\n\r\n"


def parse_raw_records(spark, records):
    return parse_records(
        create_small_dataframe(
            spark, [(raw,) for raw in records], "record binary"
        ).repartition(3)
    )


def test_merges_allowed_headers_and_restores_payload(spark):
    body = b"\xff\x00binary\r\n\r\nWARC/1.1\r\n" * 50_000
    old_headers = [
        "Content-Length: 9",
        'ETag: "v"',
        "Link: <a>",
        "Link: <b>",
        "X-Hop: old",
        "Server: one,\r\n two",
    ]
    new_headers = [
        "content-length: 0",
        'etag: "v"',
        "LINK: <c>",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Age: 1",
    ]
    (row,) = resolve_revisits(
        parse_raw_records(
            spark,
            [record("r", 1, *old_headers, payload=body), record("v", 2, *new_headers)],
        )
    ).collect()
    assert (row.outcome, row.source_record_id, row.payload) == ("resolved", "r", body)
    expected_headers = [
        "Content-Length: 9",
        "X-Hop: old",
        "Server: one, two",
        'etag: "v"',
        "LINK: <c>",
        "Age: 1",
    ]
    assert [f"{name}: {value}" for name, value in row.headers] == expected_headers


def test_outcomes_for_edge_case_records(spark):
    first = record(
        "first",
        10,
        'ETag: "1"',
        MONDAY,
        payload=b"one",
        warc=["WARC-Payload-Digest: sha1:A"],
    )
    responses = [
        first,
        first,
        record("error", 11, 'ETag: "1"', payload=b"", status=500),
        record("cut", 12, 'ETag: "1"', payload=b"o", warc=["WARC-Truncated: length"]),
        record("tie-a", 30, 'ETag: W/"2"', payload=b"loser"),
        record("tie-b", 30, 'ETag: W/"2"', payload=b""),
        record(None, 50, 'ETag: "3"', payload=b"three"),
        record("ask", 13, kind="request"),
        None,
        b"no record",
    ]
    cases = [
        (record("same instant", 10, 'ETag: "1"'), "no_earlier_response", None, None),
        (
            record("other url", 20, 'ETag: "1"', url=f"{URL}/"),
            "no_earlier_response",
            None,
            None,
        ),
        (
            record(
                "spelling",
                20,
                'ETag: "1"',
                TUESDAY,
                url="<HTTPS://Example.org:443/a#x>",
            ),
            "resolved",
            "first",
            b"one",
        ),
        *[(record("weak", 20, 'ETag: W/"1"'), "resolved", "first", b"one")] * 2,
        (
            record("stored 304", 20, MONDAY, kind="response"),
            "resolved",
            "first",
            b"one",
        ),
        (
            record("digest", 20, warc=["WARC-Payload-Digest: sha1:A"]),
            "resolved",
            "first",
            b"one",
        ),
        (
            record("changed", 20, 'ETag: "9"', MONDAY),
            "validator_mismatch",
            "first",
            None,
        ),
        (record("later date", 20, TUESDAY), "validator_mismatch", "first", None),
        (record("bare", 20), "unverified", "first", None),
        (record("strong", 40, 'ETag: "2"'), "validator_mismatch", "tie-b", None),
        (record("empty", 40, 'ETag: W/"2"'), "resolved", "tie-b", b""),
        (record(None, 60, 'ETag: "3"'), "resolved", None, b"three"),
        (record("no time", None, 'ETag: "1"'), "unplaced", None, None),
        (record("no url", 20, 'ETag: "1"', url=None), "unplaced", None, None),
    ]
    records = parse_raw_records(spark, responses + [case[0] for case in cases])
    records = records.withColumns(
        {
            name: lit("extra")
            for name in ("row", "outcome", "canonical_url", "source_row")
        }
    )
    record_ids = [
        raw.partition(b"Record-ID: ")[2].partition(b"\r")[0].decode() or None
        for raw, *_ in cases
    ]
    actual = resolve_revisits(records).select(
        "record_id", "outcome", "source_record_id", "payload"
    )
    assert_same_rows(
        actual, [(record_id, *case[1:]) for record_id, case in zip(record_ids, cases)]
    )


def test_resolves_skewed_url_across_partitions(spark, no_broadcasts, small_tasks):
    rng = random.Random(4)
    urls = [URL] * 20 + [f"{URL}{i}" for i in range(20)]
    captures = [
        (rng.randrange(200), f"{i:04}", rng.choice(urls), rng.random() < 0.02)
        for i in range(1500)
    ]
    records = [
        record(record_id, minute, url=url, payload=b"" if has_payload else None)
        for minute, record_id, url, has_payload in captures
    ]
    expected = [
        (
            record_id,
            max(
                (c[:2] for c in captures if c[2:] == (url, True) and c[0] < minute),
                default=(0, None),
            )[1],
        )
        for minute, record_id, url, has_payload in captures
        if not has_payload
    ]
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": 40,
    }
    with temporary_settings(spark, settings):
        assert_same_rows(
            resolve_revisits(parse_raw_records(spark, records)).select(
                "record_id", "source_record_id"
            ),
            expected,
        )


def test_canonical_urls(spark):
    cases = {
        "HTTP://user@Example.ORG.:80": "http://example.org/",
        "https://example.org:80/A/./b/../c//d/..?#x": "https://example.org:80/A/c//",
        "https://example.org/%7euser/%2f%zz%?b=2&utm_source=x&a=9&&a=1": (
            "https://example.org/~user/%2F%zz%?a=9&a=1&b=2"
        ),
        " http://[::1]:8080/../a b ": "http://[::1]:8080/a%20b",
        "dns:example.org": None,
        "": None,
        None: None,
    }
    urls = create_small_dataframe(spark, [(url,) for url in cases], "url string")
    assert_same_rows(with_canonical_url(urls, "url"), cases.items())


@pytest.mark.parametrize("packed", [bytes, gzip.compress])
def test_read_warc_splits_files_and_reports_corrupt_records(spark, tmp_path, packed):
    body = b"x\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    (tmp_path / "later").mkdir()
    (tmp_path / "a.warc").write_bytes(
        packed(record("r", 1, MONDAY, payload=body)) + packed(record("v", 2, MONDAY))
    )
    # This file is deliberately corrupt after its first record.
    (tmp_path / "later" / "b.warc").write_bytes(
        packed(record("w", 3, MONDAY)) + b"rubbish\r\n"
    )
    records = read_warc(spark, str(tmp_path))
    assert_same_rows(records.select("record_id"), [("r",), ("v",), ("w",), (None,)])
    assert_same_rows(
        resolve_revisits(records).select("record_id", "payload"),
        [("v", body), ("w", body)],
    )


def test_handles_empty_input(spark):
    assert resolve_revisits(parse_raw_records(spark, [])).isEmpty()


def test_cli_resolves_revisits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    captures = record("full", 1, MONDAY, payload=b"page"), record("again", 2, MONDAY)
    (tmp_path / "a.warc").write_bytes(b"".join(captures))
    command_line.main(
        ["revisits", "--input", f"{tmp_path}/a.warc", "--output", str(tmp_path)]
    )
    resolved = spark.read.parquet(f"{tmp_path}/results/revisits")
    assert_same_rows(resolved.select("outcome", "payload"), [("resolved", b"page")])
