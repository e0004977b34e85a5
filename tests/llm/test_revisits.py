"""Tests for resolving not-modified WARC revisits. All URLs, records and headers are synthetic."""

import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from hazeline.llm.http_fields import canonicalize_url
from hazeline.llm.revisits import resolve_revisits
from hazeline.session import create_small_df
from tests.comparing import to_sorted_rows
from tests.llm.made_up import with_extra_columns

RECORD_SCHEMA = (
    "record_id STRING, record_type STRING, url STRING, captured_at TIMESTAMP, profile STRING, "
    "truncated STRING, http_head STRING, payload BINARY"
)
REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit"


def to_utc_datetime(seconds):
    return None if seconds is None else datetime.fromtimestamp(seconds, timezone.utc)


def make_response_record(
    record_id, url, seconds, *headers, status=200, truncated=None, payload=None
):
    http_head = "\r\n".join([f"HTTP/1.1 {status} Text", *headers])
    return (
        record_id,
        "response",
        url,
        to_utc_datetime(seconds),
        None,
        truncated,
        http_head,
        payload or record_id.encode(),
    )


def make_revisit_record(record_id, url, seconds, *headers):
    http_head = "\r\n".join(["HTTP/1.1 304 Not Modified", *headers])
    return (
        record_id,
        "revisit",
        url,
        to_utc_datetime(seconds),
        f"{REVISIT_PROFILE_PREFIX}/server-not-modified",
        None,
        http_head,
        None,
    )


def run_resolve_revisits(spark, records, **options):
    records_df = with_extra_columns(
        create_small_df(spark, records, RECORD_SCHEMA), "slice", "original", "outcome"
    )
    return resolve_revisits(records_df, **options)


def test_canonicalizes_url_variants(spark):
    expected_by_url = {
        "<HTTP://Site.Example:80>": "http://site.example/",
        " https://site.example:443/A?b=2&utm_source=x&a=1#top ": "https://site.example/A?a=1&b=2",
        "https://site.example:80?utm_medium=y": "https://site.example:80/",
        "http://site.example/a#b?c": "http://site.example/a",
        "urn:Thing": "urn:Thing",
        None: None,
    }
    urls_df = create_small_df(spark, [(url,) for url in expected_by_url], "url STRING")
    assert (
        dict(urls_df.select("url", canonicalize_url(F.col("url"))).collect())
        == expected_by_url
    )


def test_as_of_join_matches_brute_force(spark, either_way):
    rng = random.Random(1)
    urls = ["http://hot.example/"] * 4 + [
        f"http://site.example/{page}" for page in range(6)
    ]
    captures = [
        (f"{n:03d}", rng.choice(urls), rng.randrange(-150, 150) / 2) for n in range(500)
    ]
    responses, revisits = captures[:70], captures[70:]
    expected = []
    for record_id, url, seconds in revisits:
        earlier = [
            (ts, response_id)
            for response_id, response_url, ts in responses
            if response_url == url and ts < seconds
        ]
        expected.append((record_id, max(earlier)[1].encode() if earlier else None))
    records = [make_response_record(*capture) for capture in responses] + [
        make_revisit_record(*capture) for capture in revisits
    ]
    assert (
        to_sorted_rows(
            run_resolve_revisits(spark, records, slice_seconds=7),
            "record_id",
            "payload",
        )
        == expected
    )


def test_outcomes_for_http_validators_and_edge_case_records(spark):
    modified_monday = "Last-Modified: Mon"
    modified_friday = "Last-Modified: Fri"
    cases = {
        "strong": (['ETag: "a"'], ['etag:"a"'], "resolved"),
        "weak answer": (['ETag: "a"'], ['ETag: W/"a"'], "resolved"),
        "weak stored": (['ETag: W/"a"'], ['ETag: "a"'], "mismatch"),
        "tag over date": (
            ['ETag: "a"', modified_monday],
            ['ETag: "b"', modified_monday],
            "mismatch",
        ),
        "date": (['ETag: "a"', modified_monday], [modified_monday], "resolved"),
        "other date": ([modified_monday], [modified_friday], "mismatch"),
        "none": (['ETag: "a"'], [], "unverified"),
    }
    records = [
        make_response_record(f"of {name}", name, 1, *case[0])
        for name, case in cases.items()
    ] * 2
    records += [
        make_revisit_record(name, name, 2, *case[1]) for name, case in cases.items()
    ]
    records += [
        make_response_record("cut", "u", 1, truncated="length"),
        make_response_record("partial", "u", 2, status=206),
        make_response_record("same instant", "u", 3),
        make_response_record("nowhere", None, 1),
        make_response_record("never", "u", None),
        *[make_revisit_record("orphan", "u", 3)] * 2,
        make_revisit_record("no url", None, 9),
        make_revisit_record("no time", "u", None),
        (
            "no head",
            "revisit",
            "u",
            to_utc_datetime(4),
            f"{REVISIT_PROFILE_PREFIX}/server-not-modified",
            None,
            None,
            None,
        ),
        (
            "digest",
            "revisit",
            "u",
            to_utc_datetime(4),
            f"{REVISIT_PROFILE_PREFIX}/identical-payload-digest",
            None,
            "",
            None,
        ),
        (None,) * 8,
    ]
    expected = [(name, case[2]) for name, case in cases.items()] + [
        ("no head", "unverified")
    ]
    expected += [
        (name, "no_original") for name in ("orphan", "orphan", "no url", "no time")
    ]
    result_df = run_resolve_revisits(spark, records).selectExpr(
        "record_id", "outcome", "payload IS NOT NULL"
    )
    assert to_sorted_rows(result_df) == [
        (name, outcome, outcome in ("resolved", "unverified"))
        for name, outcome in sorted(expected)
    ]


def test_only_permitted_headers_are_updated(spark):
    payload = b"long page " * 200_000
    stored_headers = [
        "Content-Length: 9",
        "Date: old",
        "Vary: a",
        "Vary: b",
        "X-Hop: kept",
    ]
    stored_headers += ["X-Long: a", " b"]
    revisit_headers = [
        "content-length: 0",
        "DATE: 10:30",
        "Vary: c",
        "Connection: close, X-Hop",
    ]
    revisit_headers += ["X-Hop: no", "Age:"]
    records = [
        make_response_record("full", "u", 1, *stored_headers, payload=payload),
        make_revisit_record("r", "u", 2, *revisit_headers),
    ]
    (row,) = run_resolve_revisits(spark, records).collect()
    assert (row.original_id, row.payload) == ("full", payload)
    assert list(map(tuple, row.headers)) == [
        *(("content-length", "9"), ("x-hop", "kept"), ("x-long", "a b")),
        *(("date", "10:30"), ("vary", "c"), ("age", "")),
    ]


@pytest.mark.parametrize("records", [[], [make_response_record("full", "u", 1)]])
def test_returns_no_rows_without_revisits(spark, records):
    assert run_resolve_revisits(spark, records).isEmpty()
