"""Test WARC file reading and revisit resolution. All records are synthetic."""

import datetime as dt
import gzip
import hashlib
import io
import random
from urllib.parse import quote

import pytest

from riskframe.llm import bloom, queries, revisits, warc, warc_files
from riskframe.operators import skew
from tests.llm.support import to_sorted_tuples, with_conflicting_columns
from tests.support import index_by_key

REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit/"


def record(
    record_id, url, offset_seconds, status=200, headers=(), payload=b"", **fields
) -> bytes:
    block = (
        "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode() + payload
    )
    captured_at = (
        None
        if offset_seconds is None
        else dt.datetime(2026, 1, 1) + dt.timedelta(seconds=offset_seconds)
    )
    fields = {
        "Type": "revisit" if status == 304 else "response",
        "Profile": (
            f"{REVISIT_PROFILE_PREFIX}server-not-modified" if status == 304 else None
        ),
        "Record-ID": record_id,
        "Target-URI": url,
        "Date": captured_at and f"{captured_at.isoformat()}Z",
    } | fields
    lines = [
        f"WARC-{field}: {value}" for field, value in fields.items() if value is not None
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
    )


def resolved(spark, records: list):
    parsed = warc.parse_records(spark.createDataFrame(zip(records), "record binary"))
    return revisits.resolve_revisits(with_conflicting_columns(parsed))


def test_files_round_trip_with_binary_payloads(spark, tmp_path):
    payloads = [
        b"",
        bytes(range(256)) * 4_000,
        b"\xff\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n",
    ]
    headers = ["Vary: a", "VARY:b", "X-Long: one", "\ttwo"]
    records = [
        record(n, "<http://a.test/>", n, 200, headers, p)
        for n, p in enumerate(payloads)
    ]
    (tmp_path / "plain file.warc").write_bytes(
        b"".join(r + b"\r\n\r\n" for r in records)
    )
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(gzip.compress(r + b"\r\n\r\n") for r in records)
    )
    (tmp_path / "notes.txt").write_text("not an archive")

    records_df = warc.read_records(spark, str(tmp_path))

    assert sorted(row.record for row in records_df.collect()) == sorted(records * 2)
    parsed = index_by_key(
        warc.parse_records(records_df.drop("file").distinct()), "record_id"
    )
    assert [parsed[record_id]["payload"] for record_id in "012"] == payloads
    assert dict(parsed["1"]["headers"]) == {"vary": "a, b", "x-long": "one two"}
    assert parsed["1"]["captured_at"] == dt.datetime(2026, 1, 1, 0, 0, 1, tzinfo=dt.UTC)
    assert (parsed["1"]["url"], parsed["1"]["status"]) == ("http://a.test/", 200)


VALID_RECORDS = [
    record(f"sound {n}", "http://a.test/", n, payload=b"whole " * 40) for n in range(7)
]
RECORD_TO_CORRUPT = record("spoiled", "http://a.test/", 50, payload=b"some body")

# Deliberately corrupted records, each with its expected damage code when another record follows.
CORRUPT_RECORD_CASES = [
    (RECORD_TO_CORRUPT.replace(b"Length: 32", b"Length: abc"), "bad_length"),
    (RECORD_TO_CORRUPT.replace(b"Length: 32", b"Length: 99999999999999"), "bad_length"),
    (RECORD_TO_CORRUPT.replace(b"Length: 32", b"Length: 27"), "wrong_length"),
    (RECORD_TO_CORRUPT.replace(b"Length: 32", b"Length: 300"), "wrong_length"),
    (RECORD_TO_CORRUPT[:40], "cut_off"),
    (b"\x00\xff stray bytes", "not_a_record"),
]


def build_corrupt_file() -> bytes:
    corrupt_records = [
        *(data for data, _ in CORRUPT_RECORD_CASES),
        RECORD_TO_CORRUPT[:-1],
    ]
    return b"".join(
        valid + b"\r\n\r\n" + corrupt
        for valid, corrupt in zip(VALID_RECORDS, corrupt_records)
    )


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1 << 16])
def test_reader_recovers_from_each_corruption_type(monkeypatch, chunk_bytes):
    monkeypatch.setattr(warc_files, "_CHUNK_BYTES", chunk_bytes)
    actual = list(
        warc_files.iter_records(io.BytesIO(build_corrupt_file()), is_gzipped=False)
    )
    assert actual[::2] == [(valid, None) for valid in VALID_RECORDS]
    assert actual[1::2] == [*CORRUPT_RECORD_CASES, (RECORD_TO_CORRUPT[:-1], "cut_off")]

    first, second, third, last = (
        gzip.compress(valid + b"\r\n\r\n") for valid in VALID_RECORDS[:4]
    )
    corrupt_gzip = first + second[:10] + b"\xff" * 9 + second[19:] + third + last[:12]
    compression_error = None, "bad_compression"
    actual = list(warc_files.iter_records(io.BytesIO(corrupt_gzip), is_gzipped=True))
    assert actual == [
        (VALID_RECORDS[0], None),
        compression_error,
        (VALID_RECORDS[2], None),
        compression_error,
    ]


def test_corrupt_record_is_reported_and_not_used_as_original(spark, tmp_path):
    (tmp_path / "damaged.warc").write_bytes(build_corrupt_file())
    (tmp_path / "empty.warc.gz").write_bytes(b"no gzip data")
    (tmp_path / "later.warc").write_bytes(record("again", "http://a.test/", 99, 304))
    records_df = warc.read_records(spark, str(tmp_path))
    assert (
        records_df.filter("damage IS NOT NULL").count() == len(CORRUPT_RECORD_CASES) + 2
    )
    (row,) = queries.revisit_digests(records_df).collect()
    assert (row.outcome, row.original_id, row.payload_bytes) == (
        "resolved",
        "sound 6",
        240,
    )
    assert row.payload_sha256 == hashlib.sha256(b"whole " * 40).hexdigest()


def test_bloom_filter_prunes_unreferenced_payloads_before_shuffle(spark, monkeypatch):
    def spy_might_match(*args, might_match=bloom.might_match):
        filtered_dfs.append(might_match(*args))
        return filtered_dfs[-1]

    filtered_dfs = []
    monkeypatch.setattr(bloom, "might_match", spy_might_match)
    records = [
        record(n, f"http://a.test/{n}", 0, payload=b"page %d" % n) for n in range(2_000)
    ]
    resolved_df = resolved(
        spark, [*records, record("again", "http://a.test/77", 1, 304)]
    )
    assert [row.payload for row in resolved_df.collect()] == [b"page 77"]
    assert [df.count() for df in filtered_dfs] == [1]


def test_canonical_urls(spark):
    expected = {
        "HTTPS://user@WWW.A.test.:443?b=2&utm_source=x&a=1#top": "a.test/?a=1&b=2",
        "http://a.test:80/Path/?gclid=1": "a.test/Path/",
        "http://a.test:443/": "a.test:443/",
        "ftp://a.test/x": "ftp://a.test/x",
        "http://%41.test/%7ejo%2fe%c3%a9?%61=%3d": "a.test/~jo%2Fe%C3%A9?a=%3D",
        "http://a.test/100%/%zz%2541%4": "a.test/100%/%zz%2541%4",
        "http://a.test/a/./b/../../c//.d/..e": "a.test/c//.d/..e",
        "http://a.test/../a/b/%2e%2E?to=/../x": "a.test/a/?to=/../x",
        "http://a.test/..": "a.test/",
        "a.test/x": None,
        None: None,
    }
    urls = spark.createDataFrame(zip(expected), "url string")
    assert dict(warc.with_canonical_url(urls).collect()) == expected


def test_percent_decodes_only_unreserved_characters(spark):
    expected = {
        f"http://a/x%{n:02x}": f"a/x{quote(bytes([n]), safe='')}" for n in range(256)
    }
    urls = spark.createDataFrame(zip(expected), "url string")
    assert dict(warc.with_canonical_url(urls).collect()) == expected


@pytest.mark.parametrize("blank_line", [b"\r\n\r\n", b"\n\n", b"\n\r\n", b"\r\n\n"])
def test_preserves_payloads_for_any_http_line_ending(spark, blank_line):
    payloads = [b"", b"\r\nETag: body\r\n\r\n\xff", b"\n\nETag: body"]
    blocks = [
        b"HTTP/1.0 200 OK\nETag: head" + blank_line + payload for payload in payloads
    ]
    records = [
        b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(b), b)
        for b in blocks
    ]
    parsed = warc.parse_records(spark.createDataFrame(zip(records), "record binary"))
    assert parsed.select("status", "headers", "truncated", "payload").collect() == [
        (200, {"etag": "head"}, None, payload) for payload in payloads
    ]


def test_truncated_record_is_not_used_as_original(spark):
    records = [
        record("whole", "http://a.test/%7Ex", 1, payload=b"first"),
        record("cut", "http://a.test/~x", 2, payload=b"second")[:-1],
        record("revisit", "http://a.test/y/../~x", 3, 304),
    ]
    resolved_df = resolved(spark, records).select("original_id", "payload")
    assert resolved_df.collect() == [("whole", b"first")]


def test_cache_validators_determine_outcome(spark):
    strong_etag, weak_etag, other_etag, last_modified, later_modified = (
        'ETag: "1"',
        'ETag: W/"1"',
        'ETag: "2"',
        *(f"Last-Modified: Mon, 0{day} Dec 2025 00:00:00 GMT" for day in (1, 8)),
    )
    cases = [
        ([strong_etag, last_modified], [strong_etag, later_modified], "resolved"),
        ([strong_etag], [weak_etag], "resolved"),
        ([weak_etag], [weak_etag], "resolved"),
        ([weak_etag], [strong_etag], "etag_differs"),
        ([strong_etag, last_modified], [other_etag, last_modified], "etag_differs"),
        ([strong_etag, last_modified], [last_modified], "resolved"),
        ([last_modified], [later_modified], "last_modified_differs"),
        ([], [], "resolved"),
        ([strong_etag], [last_modified], "no_common_validator"),
    ]
    records = [
        record(
            n, f"http://a.test/{n}", status, status, headers, b"page" * (status == 200)
        )
        for n, (original_headers, revisit_headers, _) in enumerate(cases)
        for status, headers in ((200, original_headers), (304, revisit_headers))
    ]
    expected = [
        (str(n), outcome, b"page" if outcome == "resolved" else None)
        for n, (*_, outcome) in enumerate(cases)
    ]
    assert (
        sorted(
            resolved(spark, records).select("record_id", "outcome", "payload").collect()
        )
        == expected
    )


def test_revisit_updates_only_allowed_headers(spark):
    original_headers = [
        "Content-Type: text/html",
        "Content-Length: 4",
        "Expires: old",
        "Vary: kept",
    ]
    revisit_headers = [
        "Content-Type: text/plain",
        "Content-Length: 0",
        "Expires: new",
        "Date: now",
        "X: y",
    ]
    records = [
        record("a", "http://a.test", 0, 200, original_headers),
        record("b", "http://a.test", 1, 304, revisit_headers),
    ]
    assert resolved(spark, records).first().headers == {
        "content-type": "text/html",
        "content-length": "4",
        "expires": "new",
        "vary": "kept",
        "date": "now",
    }


def test_edge_case_records(spark):
    url = "http://a.test/"
    records = [
        *(None, b"", b"not a record"),
        record("too early", url, 1, 304),
        *[record(None, url, 1, payload=b"whole")] * 2,
        record("undated", url, None, payload=b"undated"),
        record("cut", url, 2, payload=b"wh", Truncated="length"),
        record("failed", url, 3, 500, payload=b"error"),
        record(
            "same payload",
            url,
            4,
            304,
            Profile=f"{REVISIT_PROFILE_PREFIX}identical-payload-digest",
        ),
        *[record("twice", "https://www.a.test#x", 5, 304)] * 2,
        record("nowhere", None, 6, 304),
        record(None, url, None, 304),
    ]
    assert to_sorted_tuples(
        resolved(spark, records).select("record_id", "outcome", "payload")
    ) == [
        ("nowhere", "no_url_or_date", None),
        ("too early", "no_earlier_response", None),
        *[("twice", "resolved", b"whole")] * 2,
        (None, "no_url_or_date", None),
    ]
    assert resolved(spark, []).isEmpty()


def test_skewed_url_matches_brute_force_search(spark, monkeypatch):
    monkeypatch.setattr(skew, "THIN_SHARD_ROWS", 20)
    rng = random.Random(3)
    urls = [
        f"http://a.test/{rng.choice([5] * 12 + list(range(9)))}" for _ in range(1_200)
    ]
    captures = [
        (
            f"{n:04}",
            url,
            rng.randrange(60),
            rng.random() < (0.005 if "5" in url else 0.3),
        )
        for n, url in enumerate(urls)
    ]
    records = [
        record(
            record_id,
            url,
            second,
            200 if is_response else 304,
            payload=record_id.encode() * is_response,
        )
        for record_id, url, second, is_response in captures
    ]

    def find_original(url: str, second: int) -> tuple:
        earlier = [
            (s, record_id)
            for record_id, u, s, is_response in captures
            if is_response and u == url and s < second
        ]
        return (max(earlier)[1], max(earlier)[1].encode()) if earlier else (None, None)

    expected = [
        (record_id, *find_original(url, second))
        for record_id, url, second, is_response in captures
        if not is_response
    ]
    resolved_df = resolved(spark, records).select("record_id", "original_id", "payload")
    assert sorted(resolved_df.collect()) == expected
