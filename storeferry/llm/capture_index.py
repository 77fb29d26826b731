"""Build a capture index for a set of WARC archives using an external merge sort.

Each archive is read by one task, which sorts its captures into runs of bounded length. Splitters
sampled from the runs partition every run into the same key ranges, and one task per range merges
the slices with a loser tree. Read in order, the ranges list each URL's captures contiguously,
oldest first. An existing index is already a set of sorted runs, so the same merge adds a new crawl.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from storeferry.llm.batches import prepare_workers
from storeferry.llm.frames import get_shuffle_partitions
from storeferry.llm.warc import Record, list_archives, read_archive, with_payloads
from storeferry.operators.joins import skew_join
from storeferry.operators.ranking import get_top_n_per_group
from storeferry.sources.files import Folder, Snapshot

# Archive and offset give a total order, so even a single URL's history can be split across ranges.
SORT_COLUMNS = ["url_key", "timestamp", "archive", "offset"]

_SORT_KEYS = [(name, "ascending") for name in SORT_COLUMNS]
_CAPTURE_SCHEMA = pa.schema(
    {
        "url_key": pa.string(),
        "timestamp": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
_RUN_SCHEMA = pa.schema({"captures": pa.list_(pa.struct(_CAPTURE_SCHEMA))})
_SLICE_SCHEMA = _RUN_SCHEMA.insert(0, pa.field("range_no", pa.int32()))
_INDEX_SCHEMA = pa.schema(
    [("range_no", pa.int32()), ("rank", pa.int64()), *_CAPTURE_SCHEMA]
)
_SAMPLES_PER_RANGE = 16
_URL = re.compile(
    r"[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?"
)


def url_key(url: str) -> str:
    """Return a SURT-style sort key: ``https://www.B.org/x/?b&a#top`` gives ``org,b)/x?a&b``."""
    url = url.lower().partition("#")[0]
    if not (match := _URL.fullmatch(url)):
        return url
    host, port, path, query = match.groups(default="")
    labels = reversed(re.sub(r"^www\d*\.", "", host).strip(".").split("."))
    port = "" if port in ("", "80", "443") else f":{port}"
    query = query and "?" + "&".join(sorted(query.split("&")))
    return f"{','.join(labels)}{port}){path.rstrip('/') or '/'}{query}"


def loser_tree_merge[T](runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Merge sorted runs with one comparison per tree level and item; ties go to the earlier run.

    Each internal node stores the run that lost the comparison there. When the winner advances,
    only the comparisons on its path to the root are repeated.
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(runs)
    exhausted = (True,)

    def next_entry(run_idx: int) -> tuple:
        for item in iterators[run_idx]:
            return False, item, run_idx
        return exhausted

    winners = [exhausted] * num_runs + [next_entry(i) for i in range(num_runs)]
    losers = [exhausted] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if num_runs else exhausted
    while winner is not exhausted:
        _, item, run_idx = winner
        yield item
        winner = next_entry(run_idx)
        node = (num_runs + run_idx) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def build_index(
    folder: Folder,
    archives_df: DataFrame | None = None,
    existing_index_df: DataFrame | None = None,
    run_length: int = 20_000,
    range_size: int = 100_000,
) -> DataFrame:
    """Index the response and revisit records in the archives, sorted by ``SORT_COLUMNS``.

    ``archives_df`` lists archive names relative to ``folder`` and defaults to those committed
    there. Captures from ``existing_index_df`` are merged in without re-reading their archives.

    The output is range-partitioned with about ``range_size`` captures per partition, so a plain
    write produces globally sorted files; ``range_no`` and ``rank`` record the same order. A
    response's size and digest are computed from its stored payload, and a digest mismatch raises
    an error. Duplicate captures each get a row, and a folder without records yields no rows.
    """
    spark = folder.spark
    schema = from_arrow_schema(_RUN_SCHEMA)
    prepare_workers(spark)
    archives_df = (
        list_archives(folder) if archives_df is None else archives_df
    ).select("archive")
    if existing_index_df is not None:
        archives_df = archives_df.subtract(
            existing_index_df.select("archive").distinct()
        )
    read_runs = partial(_read_sorted_runs, uri=folder.uri, run_length=run_length)
    runs_df = archives_df.repartition(max(archives_df.count(), 1)).mapInArrow(
        read_runs, schema
    )
    if existing_index_df is not None:
        runs_df = runs_df.union(
            existing_index_df.select(_CAPTURE_SCHEMA.names).mapInArrow(
                _batches_to_runs, schema
            )
        )
    runs_df = Snapshot(runs_df, "capture-runs").rows

    num_captures = runs_df.agg(F.sum(F.size("captures.offset"))).first()[0] or 0
    num_ranges = max(
        get_shuffle_partitions(spark), math.ceil(num_captures / range_size)
    )
    split_runs = partial(
        _split_runs_by_range,
        splitters=_sample_range_bounds(runs_df, num_captures, num_ranges),
    )
    slices_df = runs_df.mapInArrow(split_runs, from_arrow_schema(_SLICE_SCHEMA))
    return slices_df.repartitionById(num_ranges, F.col("range_no")).mapInArrow(
        _merge_range, from_arrow_schema(_INDEX_SCHEMA)
    )


def capture_history(index_df: DataFrame, url: str) -> DataFrame:
    """Return a URL's captures, oldest first. On a stored index the filter prunes other ranges."""
    return index_df.where(F.col("url_key") == url_key(url)).orderBy("range_no", "rank")


def restore_pages(index_df: DataFrame, folder: Folder) -> DataFrame:
    """Return ``page_id``, ``url``, ``timestamp`` and ``html`` per capture, resolving revisits."""
    location_cols = ["archive", "offset", "length"]
    responses_df = index_df.where("record_type = 'response'").select(
        "payload_digest", *location_cols
    )
    locations_df = get_top_n_per_group(
        responses_df, ["payload_digest"], location_cols, 1
    )
    resolved_df = skew_join(
        index_df.drop(*location_cols), locations_df, "payload_digest"
    )
    html = F.col("payload").cast("string").alias("html")
    return with_payloads(resolved_df, folder).select(
        "page_id", "url", "timestamp", html
    )


def _read_sorted_runs(
    batches: Iterable[pa.RecordBatch], uri: str, run_length: int
) -> Iterator[pa.RecordBatch]:
    for archive in (name for batch in batches for name in batch["archive"].to_pylist()):
        captures = (
            _parse_capture(archive, offset, length, record)
            for offset, length, record in read_archive(uri, archive)
            if record.fields["warc-type"] in ("response", "revisit")
        )
        for run in batched(captures, run_length):
            yield pa.record_batch(
                [[sorted(run, key=itemgetter(*SORT_COLUMNS))]], _RUN_SCHEMA
            )


def _batches_to_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert each batch to a run, re-sorting because a batch may span files read in any order."""
    for batch in batches:
        run = batch.cast(_CAPTURE_SCHEMA).sort_by(_SORT_KEYS).to_struct_array()
        yield pa.record_batch(
            [pa.ListArray.from_arrays([0, len(run)], run)], _RUN_SCHEMA
        )


def _parse_capture(archive: str, offset: int, length: int, record: Record) -> dict:
    fields, (http_headers, payload) = record.fields, record.http()
    # Some WARC 1.0 writers wrap the target URI in angle brackets.
    url = re.sub(r"^<(.*)>$", r"\1", fields["warc-target-uri"])
    payload_bytes = len(payload)
    if fields["warc-type"] == "revisit":
        content_length = http_headers.get("content-length", "")
        payload_bytes = int(content_length) if content_length.isdecimal() else None
    page_id = fields.get("page-id")
    refers_to = fields.get("refers-to-page-id")
    return {
        "url_key": url_key(url),
        "timestamp": re.sub(r"\D", "", fields["warc-date"]),
        "archive": archive,
        "offset": offset,
        "length": length,
        "url": url,
        "page_id": page_id and int(page_id),
        "record_type": fields["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": payload_bytes,
        "payload_digest": record.payload_digest(),
    }


def _sample_range_bounds(
    runs_df: DataFrame, num_captures: int, num_ranges: int
) -> list[tuple]:
    """Estimate boundary keys for evenly sized ranges from a fixed-size sample per range."""
    stride = max(1, num_captures // (num_ranges * _SAMPLES_PER_RANGE))
    keys_df = runs_df.select(F.inline("captures")).select(*SORT_COLUMNS)
    sample = keys_df.where(
        F.pmod(F.xxhash64(*SORT_COLUMNS), F.lit(stride)) == 0
    ).toArrow()
    sample = sample.sort_by(_SORT_KEYS)
    bound_indices = [
        len(sample) * i // num_ranges for i in range(1, num_ranges) if len(sample)
    ]
    return list(
        zip(*sample.take(pa.array(bound_indices, pa.int64())).to_pydict().values())
    )


def _keys(captures: pa.StructArray) -> Iterator[tuple]:
    return zip(*(captures.field(name).to_pylist() for name in SORT_COLUMNS))


def _split_runs_by_range(
    batches: Iterable[pa.RecordBatch], splitters: list[tuple]
) -> Iterator[pa.RecordBatch]:
    for run in (run.values for batch in batches for run in batch["captures"]):
        range_nos, offsets = [], [0]
        for range_no, keys in groupby(_keys(run), partial(bisect_right, splitters)):
            range_nos.append(range_no)
            offsets.append(offsets[-1] + len(list(keys)))
        yield pa.record_batch(
            [range_nos, pa.ListArray.from_arrays(offsets, run)], _SLICE_SCHEMA
        )


def _merge_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (buffered := list(batches)):
        return
    slices = pa.concat_batches(buffered)
    captures = slices["captures"].flatten()
    offsets = slices["captures"].offsets.to_pylist()
    keys = [(*key, row_idx) for row_idx, key in enumerate(_keys(captures))]
    merged_keys = loser_tree_merge(
        [keys[start:end] for start, end in pairwise(offsets)]
    )
    ordered = captures.take([key[-1] for key in merged_keys])
    order_cols = [
        pa.repeat(slices["range_no"][0], len(ordered)),
        pa.array(range(len(ordered))),
    ]
    yield pa.record_batch([*order_cols, *ordered.flatten()], _INDEX_SCHEMA)
