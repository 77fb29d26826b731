"""Streaming ingestion from a landing zone, with exactly-once append and merge sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType, StructType

from storeferry.functions.dates import day_of
from storeferry.operators.joins import BatchStats
from storeferry.schemas import DATE, LINE_VERSION_KEY, make_schema
from storeferry.sources.files import Folder
from storeferry.sources.tables import AppendTable, TableSpec, VersionedTable

# Spark ignores files older than this, relative to the newest file seen. The default is a week.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class LandingZone:
    """A folder scanned recursively for Parquet files, which must be complete on arrival."""

    path: str
    files_per_batch: int | None = None

    def drain(
        self,
        schema: StructType,
        output: Folder,
        process_batch: Callable[[DataFrame, int], object],
    ) -> None:
        """Pass all new files to ``process_batch`` in micro-batches numbered from 1, then stop.

        After a crash, the last batch is replayed with the same number and rows. The checkpoint
        is stored inside ``output`` so that it cannot accidentally be separated from the data.
        """
        checkpoint = output / "_checkpoint"
        if output.names() and not checkpoint.exists():
            # Batch numbering would restart, and new rows would be skipped as already processed.
            raise FileExistsError(f"{output.path} has content but no checkpoint")
        reader = output.spark.readStream.schema(schema).options(
            recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        query = (
            reader.parquet(self.path)
            .writeStream.foreachBatch(
                lambda batch_df, batch_id: process_batch(batch_df, batch_id + 1)
            )
            .option("checkpointLocation", checkpoint.path)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


class DeduplicatedTable:
    """An append-only table with one row per key. The first key column is an increasing id.

    ``partition_spec`` derives a date or other coarse value from the key. A batch is deduplicated
    only against stored rows in its own partitions and id ranges, regardless of row age.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        partition_spec: tuple[str, DataType, Column],
    ):
        self._keys = list(keys)
        self._column, data_type, self._value = partition_spec
        table_schema = StructType([*schema, *make_schema(**{self._column: data_type})])
        self._table = AppendTable(
            folder, TableSpec("rows", table_schema, partition_by=(self._column,))
        )

    @classmethod
    def of_deliveries(cls, folder: Folder, schema: StructType) -> DeduplicatedTable:
        return cls(
            folder,
            schema,
            LINE_VERSION_KEY,
            ("recorded_on", DATE, day_of("recorded_at")),
        )

    def read(self) -> DataFrame:
        return self._table.read().drop(self._column)

    def append_unseen(self, batch_df: DataFrame, batch_no: int) -> None:
        """Append one row per new key, skipping the batch if it is already committed."""
        if (last_batch := self._table.last_run()) >= batch_no:
            return
        new_df = batch_df.dropDuplicates(self._keys)
        if last_batch:
            batch_stats = BatchStats.of(batch_df, self._keys[0], self._value)
            existing_df = batch_stats.matching(
                self._table.read(), self._column, batch_df, self._keys
            )
            new_df = new_df.join(existing_df, self._keys, "left_anti")
        self._table.append(new_df.withColumn(self._column, self._value), batch_no)

    def appended_by(self, batch_no: int) -> DataFrame:
        return self._table.read_run(batch_no).drop(self._column)


def merge_batch(
    table: VersionedTable,
    batch_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_no: int,
) -> None:
    """Merge a batch as table version ``batch_no``, skipping it if it is already committed."""
    if table.version() < batch_no:
        table.merge(batch_df, merge_fn, batch_no)
