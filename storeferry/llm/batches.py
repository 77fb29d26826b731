"""Helpers for running NumPy code over text columns in chunks of about 1 MB."""

from __future__ import annotations

import io
import re
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from storeferry.llm.frames import columns_except
from storeferry.sources.files import StagingFolder, get_scratch_root

CHUNK_BYTES = 1 << 20

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_LIBRARY = Path(__file__).resolve().parents[1]
_ARCHIVE = f"{_LIBRARY.name}-library.zip"
_PREPARE_LOCK = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and limit their Arrow batch size.

    A user-configured batch size limit is not overridden.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, str(4 * CHUNK_BYTES))
    with _PREPARE_LOCK:
        already_shipped = any(
            name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles
        )
        if already_shipped or not _LIBRARY.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_LIBRARY.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_LIBRARY.parent)), module.read_bytes()
                )
        # Stage the archive outside any scratch scope so executors added later can still fetch it.
        folder = StagingFolder(get_scratch_root(spark), "library")
        folder.write_bytes(_ARCHIVE, buffer.getvalue())
        spark.sparkContext.addPyFile((folder / _ARCHIVE).uri)


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path for use in tasks."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` bounds of chunks that exceed ``limit`` by at most their last item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def text_chunks(
    texts: pa.Array, *columns: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[tuple]:
    """Yield chunks of texts as lists of bytes, along with the matching slices of ``columns``.

    A text is never split across chunks. Nulls become empty byte strings.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    for start, end in chunk_bounds(pc.binary_length(texts).to_numpy(), limit):
        yield texts[start:end].to_pylist(), *(column[start:end] for column in columns)


def group_into_lists(
    group_ids: np.ndarray, num_groups: int, values: pa.Array | np.ndarray
) -> pa.Array:
    """Group ``values`` into ``num_groups`` lists. The input must be sorted by ``group_ids``."""
    offsets = np.searchsorted(group_ids, np.arange(num_groups + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def annotate(
    df: DataFrame,
    schema_ddl: str,
    chunk_fn: Callable[..., Sequence],
    *input_cols: Column | str,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` without a shuffle, replacing any with the same names.

    The first input column must be the text. ``chunk_fn`` receives each tuple from ``text_chunks``
    as positional arguments and returns one list or array per output field. Only ``input_cols``
    are sent to the Python workers.
    """
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_types = [field.type for field in to_arrow_type(schema)]

    @F.arrow_udf(schema)
    def annotate_batch(*columns: pa.Array) -> pa.Array:
        results = (
            map(_as_arrow, chunk_fn(*chunk), arrow_types)
            for chunk in text_chunks(*columns)
        )
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(r, schema.names) for r in results]
        )

    # Wrapping the UDF in a generator blocks filter pushdown, which would evaluate it twice.
    annotation_cols = F.inline(F.array(annotate_batch(*input_cols)))
    return df.select(*columns_except(df, schema.names), annotation_cols)


def _as_arrow(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
