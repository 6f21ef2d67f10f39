"""Tests for WARC parsing and revisit resolution. All records are synthetic."""

from __future__ import annotations

import gzip
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from carestrata.llm.warc.records import parse_records, read_archives
from carestrata.llm.warc.revisits import resolve_revisits
from carestrata.llm.warc.urls import canonicalize_url
from tests.support import collect_records, collect_sorted_tuples

START_TIME = datetime(2024, 1, 1, tzinfo=UTC)
MONDAY = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
FRIDAY = "last-modified: Fri, 05 Jan 2024 00:00:00 GMT"


def make_warc_record(
    warc_type,
    record_id,
    url,
    offset_seconds,
    *headers,
    payload=b"",
    status=None,
    fields=(),
) -> bytes:
    status = status or {"response": 200}.get(warc_type, 304)
    http_block = (
        "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + payload
    )
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        *fields,
        f"Content-Length: {len(http_block)}",
    ]
    warc_headers += [f"WARC-Target-URI: <{url}>"] if url else []
    warc_headers += (
        []
        if offset_seconds is None
        else [
            f"WARC-Date: {START_TIME + timedelta(seconds=offset_seconds):%Y-%m-%dT%H:%M:%SZ}"
        ]
    )
    return "\r\n".join([*warc_headers, "", ""]).encode() + http_block


def parse_and_resolve_revisits(spark, raw_records: list[bytes | None]):
    parsed_df = parse_records(
        spark.createDataFrame([(record,) for record in raw_records], "record binary")
    )
    return resolve_revisits(
        parsed_df.withColumns(
            dict.fromkeys(["capture", "moment", "outcome"], F.lit("extra"))
        )
    )


def test_canonicalizes_urls(spark):
    expected_by_url = {
        "HTTPS://me:pw@WWW.Example.com.:443/a/./b/../%7euser//c%2f/": "example.com/a/~user/c%2F",
        "http://example.com/?b=2&utm_source=x&a=%3d#top": "example.com/?a=%3D&b=2",
        "http://example.com": "example.com/",
        " example.com:8080/../Case?utm_id=1 ": "example.com:8080/Case",
        "ftp://example.com/100%": "ftp://example.com/100%",
        "/no/host": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_by_url], "url string")
    assert (
        dict(urls_df.select("url", canonicalize_url(F.col("url"))).collect())
        == expected_by_url
    )


def test_read_archives_preserves_bytes_and_rejects_truncated_files(spark, tmp_path):
    payloads = [b"", b"\xff\x00\r\n\r\nWARC/1.1\r\n\xc3", "é".encode() * 2_000_000]
    raw_records = [
        make_warc_record("response", i, "http://a", i, "X: é", " folded", payload=body)
        for i, body in enumerate(payloads)
    ]
    (tmp_path / "plain.warc").write_bytes(
        b"".join(record + b"\r\n\r\n" for record in raw_records)
    )
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(gzip.compress(record + b"\r\n\r\n") for record in raw_records)
    )
    parsed_df = parse_records(read_archives(spark, str(tmp_path))).select(
        "warc_date", "payload", F.get("http_headers", 0)
    )
    assert collect_sorted_tuples(parsed_df) == sorted(
        [
            (START_TIME + timedelta(seconds=i), body, "X: é folded")
            for i, body in enumerate(payloads)
        ]
        * 2
    )
    (tmp_path / "cut.warc").write_bytes(raw_records[1][:-3])
    with pytest.raises(Exception, match="damaged record"):
        read_archives(spark, str(tmp_path)).collect()


def test_http_validators_and_warc_fields_determine_revisit_outcome(spark):
    cases = {
        "strong tag": (['ETag: "1"'], ['etag: "1"'], "resolved"),
        "weak tag": (['ETag: "1"'], ['ETag: W/"1"'], "resolved"),
        "strong against weak": (['ETag: W/"1"'], ['ETag: "1"'], "mismatch"),
        "tag before date": (['ETag: "1"', MONDAY], ['ETag: "2"', MONDAY], "mismatch"),
        "tag never stored": ([MONDAY], ['ETag: "1"'], "mismatch"),
        "same date": (['ETag: "1"', MONDAY], [MONDAY], "resolved"),
        "other date": ([MONDAY], [FRIDAY], "mismatch"),
        "none asked": (['ETag: "1"'], [], "unverified"),
        "none at all": ([], [], "resolved"),
    }
    raw_records = []
    for i, (name, (original_headers, revisit_headers, _)) in enumerate(cases.items()):
        raw_records += [
            make_warc_record("response", "r", f"http://a/{i}", 0, *original_headers),
            make_warc_record("revisit", name, f"http://a/{i}", 1, *revisit_headers),
        ]
    raw_records.append(
        make_warc_record(
            "response",
            "r",
            "http://b",
            0,
            MONDAY,
            fields=["WARC-Payload-Digest: sha1:A"],
        )
    )
    warc_field_cases = {
        "WARC-Payload-Digest: sha1:a": "resolved",
        "WARC-Payload-Digest: sha1:B": "mismatch",
        "WARC-Refers-To: x": "mismatch",
    }
    raw_records += [
        make_warc_record("revisit", field, "http://b", 1, fields=[field])
        for field in warc_field_cases
    ]
    revisits = collect_records(parse_and_resolve_revisits(spark, raw_records))
    assert {row["record_id"]: row["outcome"] for row in revisits} == {
        name: case[2] for name, case in cases.items()
    } | warc_field_cases
    assert all(
        (row["payload"] is not None) == (row["outcome"] == "resolved")
        for row in revisits
    )


def test_only_permitted_headers_are_merged(spark):
    original_headers = [
        "Content-Length: 4",
        "Content-Encoding: br",
        "Vary: a",
        "Vary: b",
        "X-Hop: old",
        "Server: s",
    ]
    revisit_headers = [
        "content-length: 0",
        "Connection: X-Hop",
        "X-Hop: new",
        "Keep-Alive: 5",
        "VARY: c",
        "Link: 1",
        "Link: 2",
    ]
    raw_records = [
        make_warc_record(
            "response", "r", "http://a", 0, *original_headers, payload=b"body"
        ),
        make_warc_record("revisit", "v", "https://www.A/#x", 1, *revisit_headers),
    ]
    (revisit,) = collect_records(parse_and_resolve_revisits(spark, raw_records))
    assert (revisit["http_status"], revisit["payload"]) == (200, b"body")
    assert revisit["http_headers"] == [
        *original_headers[:2],
        *original_headers[4:],
        *revisit_headers[4:],
    ]


def test_revisits_resolve_to_latest_prior_response_with_skewed_urls(spark):
    rng = random.Random(1)
    captures = [
        (
            rng.choice(["revisit"] * 40 + ["response"]),
            f"{i:04d}",
            rng.choice("aab" + chr(99 + i % 20)),
            rng.randrange(900),
        )
        for i in range(3000)
    ]
    responses = [
        (offset, record_id, host)
        for warc_type, record_id, host, offset in captures
        if warc_type == "response"
    ]
    expected_rows = [
        (
            record_id,
            max(
                (
                    (resp_offset, resp_id)
                    for resp_offset, resp_id, resp_host in responses
                    if resp_host == host and resp_offset < offset
                ),
                default=(0, None),
            )[1],
        )
        for warc_type, record_id, host, offset in captures
        if warc_type == "revisit"
    ]
    raw_records = [
        make_warc_record(
            warc_type, record_id, f"http://{host}", offset, payload=record_id.encode()
        )
        for warc_type, record_id, host, offset in captures
    ]
    assert (
        collect_sorted_tuples(
            parse_and_resolve_revisits(spark, raw_records).select(
                "record_id", F.col("payload").cast("string")
            )
        )
        == expected_rows
    )


def test_handles_invalid_duplicate_and_empty_input(spark):
    raw_records = [
        None,
        b"",
        b"\xff no record",
        *[make_warc_record("response", "full", "http://a", 0, payload=b"x" * 3_000_000)]
        * 2,
        make_warc_record("response", "error", "http://a", 1, status=500),
        make_warc_record(
            "response", "cut", "http://a", 2, fields=["WARC-Truncated: length"]
        ),
        make_warc_record("response", "nowhere", None, 0),
        make_warc_record("response", "never", "http://a", None),
        *[make_warc_record("revisit", "twice", "http://a", 3)] * 2,
        make_warc_record("revisit", "no address", None, 3),
        make_warc_record("revisit", "no date", "http://a", None),
    ]
    assert collect_sorted_tuples(
        parse_and_resolve_revisits(spark, raw_records).select(
            "record_id", "outcome", "original_id", F.length("payload")
        )
    ) == [
        ("no address", "no_original", None, None),
        ("no date", "no_original", None, None),
        *[("twice", "resolved", "full", 3_000_000)] * 2,
    ]
    assert parse_and_resolve_revisits(spark, []).isEmpty()
