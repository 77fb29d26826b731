import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storeferry.llm.capture_index import (
    SORT_COLUMNS,
    build_index,
    capture_history,
    loser_tree_merge,
    restore_pages,
    url_key,
)
from storeferry.llm.warc import (
    Record,
    find_archives,
    list_archives,
    read_archive,
    write_archives,
)
from storeferry.sources.files import Snapshot
from tests.builders import rows_of
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns, table

SCHEMA = "page_id long, url string, html string"


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(item for run in runs for item in run)


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.org:443/x/?b=1&a=2#top", "org,example)/x?a=2&b=1"),
        ("http://user@m.example.org:8080", "org,example,m:8080)/"),
        ("not a url", "not a url"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


def test_pages_round_trip_and_captures_are_sorted(spark, folder):
    # Synthetic payload that looks like the start of another WARC record.
    warc_like_body = "é" * 50 + "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    bodies = [
        *EDGE_CASE_TEXTS,
        warc_like_body,
        "é" * 50,
        "s" * 99,
        " ".join(map(str, range(20_000))),
    ]
    urls = [
        "http://example.org/",
        "https://www.example.org",
        None,
        "http://a.example/\r\nX: y",
    ]
    rows = [(200 - n, urls[n % 5 % 4], bodies[n % len(bodies)]) for n in range(120)]
    rows += [rows[0], (None, urls[0], warc_like_body)]
    fetched_at = F.timestamp_seconds(F.col("page_id") * 7919 % 50 * 86_400)
    write_archives(
        with_conflicting_columns(table(spark, SCHEMA, rows)),
        folder,
        fetched_at,
        archive_bytes=9000,
    )
    archives = list(Path(folder.path).glob("*.warc.gz"))
    assert len(archives) > 4
    assert gzip.decompress(archives[0].read_bytes()).startswith(b"WARC/1.1\r\n")

    # A partial file left by a lost executor is not listed in any manifest.
    Path(folder.path, "lost.warc.gz").write_bytes(archives[0].read_bytes()[:-9])
    with pytest.raises(EOFError):
        list(read_archive(folder.uri, "lost.warc.gz"))
    index = build_index(folder, run_length=7, range_size=20).cache()
    captures = index.collect()
    keys = [[row[name] for name in SORT_COLUMNS] for row in captures]
    assert (
        keys == sorted(keys)
        and max(Counter(row.range_no for row in captures).values()) < 40
    )

    def build_expected_capture(page_id, html):
        payload = (html or "").encode()
        original_id = min(
            n for n, _, other_html in rows if other_html == html and n is not None
        )
        is_revisit = len(payload) >= 100 and page_id != original_id
        type_and_reference = (
            ("revisit", original_id) if is_revisit else ("response", None)
        )
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *type_and_reference,
        )

    actual = rows_of(
        index, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert Counter(actual) == Counter(
        build_expected_capture(page_id, html) for page_id, _, html in rows
    )
    restored = rows_of(restore_pages(index, folder), "page_id", "html")
    assert Counter(restored) == Counter(
        (page_id, html or "") for page_id, _, html in rows
    )
    timestamps = [
        row.timestamp for row in capture_history(index, "http://EXAMPLE.org").collect()
    ]
    assert timestamps == sorted(timestamps) and len(timestamps) == sum(
        url in urls[:2] for _, url, _ in rows
    )
    index.unpersist()


def make_third_party_record(record_type, day, block, payload_to_hash=None):
    """Build a synthetic WARC/1.0 record in the style of third-party crawlers."""
    digest = (
        payload_to_hash
        and f"sha1:{base64.b32encode(hashlib.sha1(payload_to_hash).digest()).decode()}"
    )
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<urn:example:{record_type}-{day}>",
        "WARC-Target-URI": (
            None if record_type == "warcinfo" else "<http://example.org/>"
        ),
        "WARC-Date": f"2024-05-0{day}T00:00:00Z",
        "WARC-Payload-Digest": digest,
    }
    return Record(fields, block).serialise().replace(b"WARC/1.1", b"WARC/1.0", 1)


def test_merges_third_party_crawl_without_rereading_indexed_archives(spark, folder):
    pages = table(
        spark, SCHEMA, [(1, "http://example.org", "ours"), (2, "http://a.example", "")]
    )
    write_archives(pages, folder / "own", F.lit("2024-05-02T00:00:00Z"))
    existing_index = Snapshot(
        build_index(folder, list_archives(folder, "own")), "index"
    ).rows
    # Corrupt the indexed archives so that any attempt to reread them fails.
    for archive in Path(folder.path, "own").glob("*.warc.gz"):
        archive.write_bytes(b"unreadable")

    http_header = b"HTTP/1.1 200 OK\r\n\r\n"
    records = [
        make_third_party_record("warcinfo", 1, b"software: example"),
        make_third_party_record("request", 1, b"GET / HTTP/1.1\r\n\r\n"),
        make_third_party_record("response", 4, http_header + b"newest"),
        make_third_party_record("revisit", 3, http_header, b"first"),
        make_third_party_record("response", 1, http_header + b"first", b"first"),
    ]
    (folder / "other").write_bytes("a b.warc.gz", b"".join(map(gzip.compress, records)))
    archives = find_archives(folder, "other").union(find_archives(folder, "own"))
    index = Snapshot(build_index(folder, archives, existing_index), "index").rows

    history = capture_history(index, "https://example.org").collect()
    actual = [(row.timestamp[7], row.payload_bytes) for row in history]
    assert actual == [("1", 5), ("2", 4), ("3", None), ("4", 6)] and index.count() == 5
    restored = restore_pages(index.where("page_id IS NULL"), folder)
    assert rows_of(restored, "html") == [("first",), ("first",), ("newest",)]


def test_payload_digest_mismatch_raises():
    record = Record.parse(
        make_third_party_record("response", 1, b"HTTP/1.1 200 OK\r\n\r\none", b"other")
    )
    with pytest.raises(ValueError, match="does not match"):
        record.payload_digest()
