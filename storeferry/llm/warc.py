"""Read and write web pages as WARC 1.1 archives, using revisit records for duplicate payloads.

Each record is a separate gzip member, which allows random access by offset and length. Each task
attempt writes archives under unique names, and Spark commits a manifest that lists them. Orphaned
files from a lost executor do not appear in any manifest and are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeferry.llm.batches import annotate, resolve_file_system, prepare_workers
from storeferry.operators.joins import skew_join
from storeferry.operators.ranking import get_top_n_per_group
from storeferry.sources.files import Folder, Snapshot

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "archive string, records long, bytes long"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class Record:
    """A WARC record, consisting of header fields and a content block."""

    fields: Mapping[str, str | None]
    block: bytes

    @classmethod
    def parse(cls, content: bytes) -> Record:
        fields, body = _split_headers(content)
        length = int(fields["content-length"])
        if not content.startswith(b"WARC/") or len(body) < length:
            raise ValueError("not a whole WARC record")
        return cls(fields, body[:length])

    def serialise(self) -> bytes:
        fields = {**self.fields, "Content-Length": len(self.block)}
        lines = "".join(
            f"\r\n{name}: {v}" for name, v in fields.items() if v is not None
        )
        return b"".join(
            [f"WARC/1.1{lines}".encode(), _BLANK_LINE, self.block, _BLANK_LINE]
        )

    def http(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers, keyed by lowercase name, and the payload."""
        return _split_headers(self.block)

    def payload_digest(self) -> str | None:
        """Return the declared digest as hex, validating it against the payload for responses.

        Falls back to the payload's SHA-256 if a response declares no digest. Validation is skipped
        for transfer-encoded payloads, since writers disagree on whether digests cover the encoding.
        """
        (http_headers, payload), has_payload = (
            self.http(),
            self.fields["warc-type"] != "revisit",
        )
        algorithm, _, expected = self.fields.get("warc-payload-digest", "").partition(
            ":"
        )
        if not expected:
            return hashlib.sha256(payload).hexdigest() if has_payload else None
        actual = hashlib.new(algorithm.lower().replace("-", ""), payload).hexdigest()
        if len(expected := expected.rstrip("=").lower()) != len(actual):
            expected = base64.b32decode(
                expected + "=" * (-len(expected) % 8), casefold=True
            ).hex()
        if (
            has_payload
            and expected != actual
            and "transfer-encoding" not in http_headers
        ):
            raise ValueError(
                f"record {self.fields['warc-record-id']} does not match its digest"
            )
        return expected


def write_archives(
    pages: DataFrame,
    folder: Folder,
    fetched_at: Column,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 128 << 20,
    compression_level: int = 3,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest ID becomes a response record and the others become revisit records. Only digests are
    shuffled to find duplicates. Null IDs sort last, and rows tied for the smallest ID all become
    responses.

    Null HTML defaults to an empty payload, a null URL to ``about:blank`` and a null timestamp to
    the Unix epoch. Extra input columns are ignored. The writer rolls over to a new archive after
    the record that brings the current one to at least ``archive_bytes``.
    """
    prepare_workers(pages.sparkSession)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        F.zeroifnull(F.unix_seconds(fetched_at.cast("timestamp"))).alias("seconds"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    dedup_candidates = rows.where(F.octet_length("payload") >= min_revisit_bytes).drop(
        "payload"
    )
    with Snapshot(dedup_candidates, "digests") as digests:
        duplicate_digests = (
            digests.rows.groupBy("digest").count().where("count > 1").select("digest")
        )
        duplicates = skew_join(digests.rows, duplicate_digests, "digest")
        canonical = get_top_n_per_group(
            duplicates, ["digest"], [F.asc_nulls_last("page_id"), "seconds", "url"], 1
        )
        original = F.struct("page_id", "url", "seconds", "digest").alias("original")
        originals = Snapshot(canonical.select("digest", original), "originals")

    folder.create()
    write = partial(
        _write_partition, uri=folder.uri, limit=archive_bytes, level=compression_level
    )
    with originals:
        records = rows.join(originals.lookup(), "digest", "left")
        (folder / _MANIFEST).write_parquet(records.mapInArrow(write, _MANIFEST_SCHEMA))


def list_archives(folder: Folder, crawl: str | None = None) -> DataFrame:
    """List the committed archives from the manifest in ``folder`` or its ``crawl`` subfolder."""
    manifest = (folder / crawl if crawl else folder) / _MANIFEST
    archives = folder.spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest.path)
    return archives.withColumn("archive", F.concat_ws("/", F.lit(crawl), "archive"))


def find_archives(folder: Folder, crawl: str | None = None) -> DataFrame:
    """List all ``.warc.gz`` files in ``folder`` or its ``crawl`` subfolder.

    Use this for output from other crawlers, which has no manifest.
    """
    reader = folder.spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.warc.gz"
    )
    name = F.concat_ws("/", F.lit(crawl), F.substring_index("path", "/", -1))
    return reader.load((folder / crawl if crawl else folder).path).select(
        name.alias("archive")
    )


def with_payloads(captures: DataFrame, folder: Folder) -> DataFrame:
    """Add the ``payload`` of the record at each row's ``archive``, ``offset`` and ``length``."""
    uri = folder.uri

    def read_payloads(
        archives: list[bytes], offsets: pa.Array, lengths: pa.Array
    ) -> list[list[bytes]]:
        fs, root = resolve_file_system(uri)
        payloads = []
        for name, offset, length in zip(
            archives, offsets.to_pylist(), lengths.to_pylist()
        ):
            with fs.open_input_file(f"{root}/{name.decode()}") as archive:
                record = Record.parse(gzip.decompress(archive.read_at(length, offset)))
            payloads.append(record.http()[1])
        return [payloads]

    return annotate(
        captures, "payload binary", read_payloads, "archive", "offset", "length"
    )


def read_archive(uri: str, name: str) -> Iterator[tuple[int, int, Record]]:
    """Stream an archive's records, each with the offset and length of its gzip member."""
    fs, root = resolve_file_system(uri)
    with fs.open_input_stream(f"{root}/{name}", None, buffer_size=1 << 20) as stream:
        for offset, length, content in _iter_gzip_members(stream):
            yield offset, length, Record.parse(content)


def _write_partition(
    batches: Iterable[pa.RecordBatch], uri: str, limit: int, level: int
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_file_system(uri)
    pages = (page for batch in batches for page in batch.to_pylist())
    for first_page in pages:
        name = f"{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        bytes_written = 0
        with fs.open_output_stream(
            f"{root}/{name}", None, buffer_size=1 << 20
        ) as archive:
            for page in chain([first_page], pages):
                bytes_written += archive.write(
                    gzip.compress(_build_record(page).serialise(), level, mtime=0)
                )
                record_count += 1
                if bytes_written >= limit:
                    break
        yield pa.record_batch(
            {"archive": [name], "records": [record_count], "bytes": [bytes_written]}
        )


def _build_record(page: dict) -> Record:
    original = page["original"]
    payload = page["payload"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page),
        "WARC-Target-URI": _target_uri(page),
        "WARC-Date": _format_warc_date(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": _format_warc_date(original),
            "Refers-To-Page-ID": original["page_id"],
        }
    header_template = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    return Record(
        fields,
        header_template % len(payload) + _BLANK_LINE + (b"" if is_revisit else payload),
    )


def _record_id(page: dict) -> str:
    """Build a deterministic ID so that revisits can reference records written by other tasks."""
    capture_key = "{page_id} {seconds} {digest} {url}".format_map(page)
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"


def _target_uri(page: dict) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), page["url"])


def _format_warc_date(page: dict) -> str:
    return (
        datetime.fromtimestamp(page["seconds"], UTC).isoformat().replace("+00:00", "Z")
    )


def _split_headers(content: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = content.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        parts = [decompressor.decompress(pending)]
        length = len(pending)
        while not decompressor.eof:
            if not (chunk := stream.read(_READ_BYTES)):
                raise EOFError(f"the archive ends inside the record at offset {offset}")
            parts.append(decompressor.decompress(chunk))
            length += len(chunk)
        pending = decompressor.unused_data
        yield offset, length - len(pending), b"".join(parts)
        offset += length - len(pending)
