"""Tests for reading WARC archives and resolving revisit records. All URLs and pages are synthetic."""

from __future__ import annotations

import gzip
import random
from datetime import timedelta

from railtally.llm.revisits import canonical_url, resolve_revisits
from railtally.llm.warc import parse_archives, read_warc
from tests.llm.corpus import collect_by_id, with_dummy_columns
from tests.support import (
    utc_time,
    row_multiset,
    evaluate_column_function,
    create_df,
    records,
)

NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def record(
    warc_type: str,
    record_id: str,
    path: str | None,
    minute: int | None,
    block: bytes,
    *fields: str,
) -> bytes:
    lines = [
        "WARC/1.1",
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        f"Content-Length: {len(block)}",
        *fields,
    ]
    if path is not None:
        lines.append(f"WARC-Target-URI: <http://site.example/{path}>")
    if minute is not None:
        lines.append(
            f"WARC-Date: {utc_time('00:00') + timedelta(minutes=minute):%Y-%m-%dT%H:%M:%SZ}"
        )
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def http(status: int, headers: tuple[str, ...], body: bytes = b"") -> bytes:
    return "\r\n".join([f"HTTP/1.1 {status} Status", *headers, "", ""]).encode() + body


def response(
    record_id, path, minute, *headers, status=200, body=None, fields=()
) -> bytes:
    return record(
        "response",
        record_id,
        path,
        minute,
        http(status, headers, body or record_id.encode()),
        *fields,
    )


def revisit(record_id, path, minute, *headers) -> bytes:
    return record("revisit", record_id, path, minute, http(304, headers), NOT_MODIFIED)


def resolve(spark, archives):
    parsed_df = parse_archives(
        create_df(spark, [(content,) for content in archives], "content binary")
    )
    return resolve_revisits(with_dummy_columns(parsed_df, "url key outcome hour"))


def test_canonicalizes_urls(spark):
    cases = {
        " HTTP://User@Site.Example.:80?b=2&utm_source=x&a=1#top": "http://site.example/?a=1&b=2",
        "https://site.example:443/Path/?gclid=1": "https://site.example/Path/",
        "https://site.example:80/a#b?c": "https://site.example:80/a",
        "http://[::1]:8080": "http://[::1]:8080/",
        "no address": "no address",
        "": "",
        None: None,
    }

    assert evaluate_column_function(spark, cases, canonical_url) == list(cases.values())


def test_reads_plain_gzipped_and_corrupt_archives(spark, tmp_path):
    body = b"\xff\x00\r\n\r\nWARC/1.1\r\n" * 300_000
    warcinfo = record("warcinfo", "info", None, None, b"x")
    members = [response("big", "a", 0, "X-Folded: one", "\ttwo", body=body), warcinfo]
    (tmp_path / "whole.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    # These two files are intentionally corrupted.
    (tmp_path / "cut.warc").write_bytes(
        b"noise\n" + response("cut", "b", 1, body=b"0123456789")[:-9]
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(revisit("early", "c", 2)) + gzip.compress(body)[:50]
    )

    results = collect_by_id(read_warc(spark, str(tmp_path)), "record_id")

    assert {
        record_id: (row["status"], row["is_truncated"], row["payload"])
        for record_id, row in results.items()
    } == {
        "big": (200, False, body),
        "info": (None, False, b"x"),
        "cut": (200, True, b"01234"),
        "early": (304, False, b""),
    }
    assert results["big"]["headers"] == [{"name": "X-Folded", "value": "one two"}]
    assert (results["cut"]["target_uri"], results["cut"]["warc_date"]) == (
        "http://site.example/b",
        utc_time("00:01"),
    )


def test_revisit_resolves_to_latest_strictly_earlier_response(spark):
    rng = random.Random(11)

    def generate_captures(warc_type: str, count: int) -> list[tuple]:
        return [
            (f"{warc_type}{n}", rng.choice("aaaabcd"), rng.randrange(0, 900, 15))
            for n in range(count)
        ]

    responses = generate_captures("response", 50)
    revisits = generate_captures("revisit", 200)

    result_df = resolve(
        spark,
        [response(*capture) for capture in responses]
        + [revisit(n, f"{p}#x", t) for n, p, t in revisits],
    )

    expected = {
        record_id: max(
            ((t, n) for n, p, t in responses if p == path and t < minute),
            default=(0, None),
        )[1]
        for record_id, path, minute in revisits
    }
    assert row_multiset(result_df, "record_id", "original_id", "payload") == {
        (record_id, original_id, original_id and original_id.encode()): 1
        for record_id, original_id in expected.items()
    }


def test_checks_cache_validators_and_merges_only_allowed_headers(spark):
    stored_headers = (
        'ETag: "1"',
        "Last-Modified: Monday",
        "Content-Length: 4",
        "Vary: a",
        "Vary: b",
    )
    revisit_headers = (
        'etag: W/"1"',
        "VARY: c",
        "Content-Length: 0",
        "Connection: X-Hop",
        "X-Hop: 1",
        "Age: 5",
    )
    archives = [
        *[response("full", "a", 0, *stored_headers)] * 2,
        response("error", "a", 1, status=503),
        response("partial", "a", 2, fields=["WARC-Truncated: length"]),
        revisit("by tag", "a", 9, *revisit_headers),
        revisit("by date", "a", 9, "Last-Modified: Monday"),
        revisit("other tag", "a", 9, 'ETag: "2"', "Last-Modified: Monday"),
        revisit("other date", "a", 9, "Last-Modified: Tuesday"),
        *[record("revisit", "bare", "a", 9, b"", NOT_MODIFIED)] * 2,
        revisit("undated", "a", None),
        revisit("nowhere", None, 9),
        record(
            "revisit",
            "other profile",
            "a",
            9,
            b"",
            "WARC-Profile: /revisit/identical-payload-digest",
        ),
        *(None, b""),
    ]

    result_df = resolve(spark, archives)

    assert row_multiset(result_df, "record_id", "outcome", "payload") == {
        ("by tag", "validated", b"full"): 1,
        ("by date", "validated", b"full"): 1,
        ("other tag", "mismatch", None): 1,
        ("other date", "mismatch", None): 1,
        ("bare", "assumed", b"full"): 2,
        ("undated", "no_response", None): 1,
        ("nowhere", "no_response", None): 1,
    }
    merged_headers = [
        f"{header['name']}: {header['value']}"
        for header in collect_by_id(result_df, "record_id")["by tag"]["headers"]
    ]
    assert merged_headers == [
        "Last-Modified: Monday",
        "Content-Length: 4",
        'etag: W/"1"',
        "VARY: c",
        "Age: 5",
    ]


def test_empty_input_returns_no_revisits(spark):
    assert records(resolve(spark, [])) == []
