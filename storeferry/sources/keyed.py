"""A merge-on-read Parquet table with one row per key, where an upsert writes only changed rows.

Each version stores the rows it inserted or updated, the latter with their previous values.
Reads exclude superseded rows with an anti-join against the updates alone; inserts supersede
nothing. Once superseded rows exceed a fraction of the table, live rows are compacted into a base.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeferry.functions.ids import id_block
from storeferry.operators.joins import BatchStats
from storeferry.operators.spreading import (
    RANGE_NO,
    Histogram,
    repartition_by_range,
    get_num_partitions,
)
from storeferry.schemas import BOOLEAN, INT, LONG, conform_to_schema, make_schema
from storeferry.session import create_small_df
from storeferry.sources.files import BROADCAST_ROWS, StagingFolder, Folder, Snapshot

ConflictResolver = Callable[[Column, Column], Column]

_VERSION = "version"
_BASE = "base"
_COUNTS_FILE = "_counts.json"
_LAYOUT_COLUMNS = ["replaces", "block"]
_MAX_SUPERSEDED_RATIO = 0.25
# Size joins for the whole table, avoiding a count, while it is at most this many times the batch.
_MAX_UNCOUNTED_BATCHES = 8


class KeyedTable:
    """A versioned table with non-null ``keys``; the first is an increasing id used for lookups."""

    def __init__(self, folder: Folder, schema: StructType, keys: Sequence[str]):
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self._stamped = StructType([*schema, *make_schema(written_in=INT)])
        metadata_fields = make_schema(old=self._stamped, replaces=BOOLEAN, block=LONG)
        self._stored = StructType([*self._stamped, *metadata_fields])

    def version(self) -> int:
        return self.folder.latest(_VERSION)

    def read(self) -> DataFrame:
        return self._live().select(self.schema.names)

    def changes(self, after: int) -> DataFrame:
        """Return rows written after a version, each with the ``old`` row it replaced, if any."""
        return self._written_after(after).select(*self.schema.names, "old")

    def extent_of(self, df: DataFrame) -> BatchStats:
        """Compute id statistics locating ``df`` in the table. Incomplete keys count as null ids."""
        id_col = self.keys[0]
        has_null_key = " OR ".join(f"{key} IS NULL" for key in self.keys)
        ids_df = df.selectExpr(f"IF({has_null_key}, NULL, {id_col}) AS {id_col}")
        return BatchStats.of(ids_df, id_col, id_block(id_col))

    def keys_ahead(
        self, df: DataFrame, time_col: str, extent: BatchStats | None = None
    ) -> DataFrame:
        """Flag each key of ``df`` as ``is_ahead`` if it is new or more recent than the stored row.

        Each key also has its ``row_count`` and an ``is_stored`` flag. Only the key and time columns
        are read and shuffled on either side of the join.
        """

        def aggregate_by_key(keys_df: DataFrame) -> DataFrame:
            aggregations = F.max(time_col).alias(time_col), F.sum("row_count").alias(
                "row_count"
            )
            return keys_df.groupBy(*self.keys).agg(*aggregations)

        incoming_df = df.select(*self.keys, time_col, F.lit(1).alias("row_count"))
        if not self.version():
            flags = "true AS is_ahead", "false AS is_stored"
            return aggregate_by_key(incoming_df).selectExpr(
                *self.keys, "row_count", *flags
            )
        extent = extent or self.extent_of(df)
        existing_df = self._near(df, extent).selectExpr(
            *self.keys, f"{time_col} AS held", "written_in"
        )
        # Pre-aggregate skewed data so that a hot key's rows are not all shuffled to one task.
        incoming_df = incoming_df if extent.is_even else aggregate_by_key(incoming_df)
        incoming_df, existing_df = self._aligned(incoming_df, extent.count, existing_df)
        joined_df = aggregate_by_key(incoming_df).join(existing_df, self.keys, "left")
        flags = (
            f"({time_col} <= held) IS NOT TRUE AS is_ahead",
            "written_in IS NOT NULL AS is_stored",
        )
        return joined_df.selectExpr(*self.keys, "row_count", *flags)

    def upsert(
        self,
        df: DataFrame,
        resolve: ConflictResolver = lambda new, old: new,
        version: int | None = None,
        ranged: bool = False,
        extent: BatchStats | None = None,
        shared: DataFrame | None = None,
    ) -> int:
        """Atomically upsert ``df`` (one row per key) and return the number of changed keys.

        For an existing key, ``resolve`` builds the merged row from the new and old row structs.
        If nothing changes, nothing is written. Set ``ranged`` if ``df`` is already
        range-partitioned by id; it is then reshuffled only if many of its keys already exist.

        Callers may pass precomputed values: ``extent``, batch statistics covering ``df``, and
        ``shared``, all keys present in both ``df`` and the table. With both, ``df`` is read once.
        """
        df = conform_to_schema(df, self.schema)
        is_small_batch = False
        if not self.version():
            return self._create(df, version or 1, ranged)
        with ExitStack() as stack:
            if extent is None or shared is None:
                batch = stack.enter_context(Snapshot(df, "batch"))
                df, is_small_batch = batch.rows, batch.is_small
                extent = (
                    replace(extent, count=batch.count) if extent else self.extent_of(df)
                )
            joined_df, is_shuffled = stack.enter_context(
                self._beside_old(df, is_small_batch, extent, shared)
            )
            new = F.struct(self.schema.names)
            old = F.col("old").dropFields("written_in")
            merged_row = (
                F.when(F.isnull("old"), new).otherwise(resolve(new, old)).alias("next")
            )
            merged_df = joined_df.select(merged_row, "old")
            changed_df = merged_df.where(~F.col("next").eqNullSafe(old)).select(
                "next.*", "old"
            )
            rows_to_repartition = (
                extent.count if is_shuffled or not (ranged or is_small_batch) else 0
            )
            version = version or self.version() + 1
            changed_count = self._publish(
                changed_df, version, rows_to_repartition, extent.histogram
            )
        if (
            changed_count
            and self._masked()
            > _MAX_SUPERSEDED_RATIO * self._counts(self.version())["rows"]
        ):
            self.compact()
        return changed_count

    def compact(self) -> None:
        """Write the live rows as a new base snapshot so that reads can skip earlier versions."""
        if (version := self.version()) > self.folder.latest(_BASE):
            staging_folder = StagingFolder(self.folder, "_staged")
            df = self._laid_out(
                self._without_old(self._live()), self._counts(version)["rows"]
            )
            staging_folder.write_parquet(df, _LAYOUT_COLUMNS)
            staging_folder.publish_as(self.folder / f"{_BASE}={version}")

    def _create(self, df: DataFrame, version: int, ranged: bool) -> int:
        if ranged:
            return self._publish(self._without_old(df), version, scattered=0)
        with Snapshot(df, "batch") as batch:
            return self._publish(self._without_old(batch.rows), version, batch.count)

    def _near(self, df: DataFrame, extent: BatchStats) -> DataFrame:
        """Return the live rows that may share a key with ``df``."""
        return extent.matching(self._live(), "block", df, self.keys)

    def _aligned(
        self, df: DataFrame, batch_size: int, existing_df: DataFrame
    ) -> list[DataFrame]:
        """Co-partition both join sides by key, sized for up to ``batch_size`` rows in ``df``."""
        if (
            existing_count := self._counts(self.version())["rows"]
        ) > _MAX_UNCOUNTED_BATCHES * batch_size:
            existing_count = existing_df.count()
        num_partitions = get_num_partitions(
            self.folder.spark, batch_size + existing_count
        )
        return [
            side.repartition(num_partitions, *self.keys) for side in (df, existing_df)
        ]

    @contextmanager
    def _beside_old(
        self,
        df: DataFrame,
        is_small_batch: bool,
        extent: BatchStats,
        shared: DataFrame | None,
    ) -> Iterator[tuple[DataFrame, bool]]:
        """Yield the batch joined to its existing rows as ``old``, and whether that shuffles it."""
        existing_df = self._near(df if shared is None else shared, extent)
        existing_df = existing_df.select(
            *self.keys, F.struct(self._stamped.names).alias("old")
        )
        # For a small batch, the existing rows are already filtered to the batch's keys.
        can_broadcast = is_small_batch
        with ExitStack() as stack:
            if not can_broadcast:
                if shared is None:
                    new_df, old_df = self._aligned(df, extent.count, existing_df)
                    new_df, old_df = new_df.select(self.keys), old_df.select(self.keys)
                    shared = old_df.join(new_df, self.keys, "left_semi")
                shared = stack.enter_context(Snapshot(shared, "shared-keys"))
                if shared.is_small:
                    matched = existing_df.join(shared.lookup(), self.keys, "left_semi")
                    matched = stack.enter_context(Snapshot(matched, "old-rows"))
                    existing_df, can_broadcast = matched.rows, matched.is_small
            if can_broadcast:
                existing_df = F.broadcast(existing_df)
            else:
                df, existing_df = self._aligned(df, extent.count, existing_df)
            yield df.join(existing_df, self.keys, "left"), not can_broadcast

    def _publish(
        self,
        df: DataFrame,
        version: int,
        scattered: int,
        id_histogram: Histogram | None = None,
    ) -> int:
        staging_folder = StagingFolder(self.folder, "_staged")
        previous_counts = self._counts(self.version())
        df = self._laid_out(
            df.withColumn("written_in", F.lit(version)), scattered, id_histogram
        )
        metrics = staging_folder.write_observed(
            df, _LAYOUT_COLUMNS, replaced=F.count("old")
        )
        if not metrics["rows"]:
            staging_folder.discard()
            return 0
        deltas = {
            "rows": metrics["rows"] - metrics["replaced"],
            "replaced": metrics["replaced"],
        }
        staging_folder.write_text(
            _COUNTS_FILE,
            json.dumps({name: previous_counts[name] + deltas[name] for name in deltas}),
        )
        staging_folder.publish_as(self.folder / f"{_VERSION}={version}")
        return metrics["rows"]

    def _laid_out(
        self, df: DataFrame, scattered: int, id_histogram: Histogram | None = None
    ) -> DataFrame:
        """Sort rows by id so that lookups can skip most of each file using Parquet statistics.

        ``scattered`` is an upper bound on the rows to range-partition first; 0 skips the shuffle.
        An ``id_histogram`` avoids recomputing ``df``, including its joins, to sample range bounds.
        """
        df = df.withColumns(
            {"replaces": F.isnotnull("old"), "block": id_block(self.keys[0])}
        )
        sort_cols = [*_LAYOUT_COLUMNS, *self.keys]
        df = (
            repartition_by_range(df, scattered, sort_cols, id_histogram).drop(RANGE_NO)
            if scattered
            else df
        )
        return df.sortWithinPartitions(*sort_cols)

    def _without_old(self, df: DataFrame) -> DataFrame:
        return df.withColumn("old", F.lit(None).cast(self._stamped))

    def _live(self) -> DataFrame:
        base_version = self.folder.latest(_BASE)
        df = self._written_after(base_version)
        if base_version:
            df = df.union(self._scan([f"{_BASE}={base_version}"]))
        if not (superseded_count := self._masked()):
            return df
        superseded_df = df.where("replaces").select(*self.keys, "old.written_in")
        superseded_df = (
            F.broadcast(superseded_df)
            if superseded_count <= BROADCAST_ROWS
            else superseded_df
        )
        return df.join(superseded_df, [*self.keys, "written_in"], "left_anti")

    def _written_after(self, version: int) -> DataFrame:
        return self._scan(
            [f"{_VERSION}={n}" for n in self.folder.numbers(_VERSION) if n > version]
        )

    def _scan(self, folder_names: Sequence[str]) -> DataFrame:
        if not folder_names:
            return create_small_df(self.folder.spark, [], self._stored)
        reader = self.folder.spark.read.schema(self._stored).option(
            "basePath", self.folder.path
        )
        paths = (f"{self.folder.path}/{name}" for name in folder_names)
        return reader.parquet(*paths).select(self._stored.names)

    def _masked(self) -> int:
        current_counts = self._counts(self.version())
        base_counts = self._counts(self.folder.latest(_BASE))
        return current_counts["replaced"] - base_counts["replaced"]

    def _counts(self, version: int) -> dict[str, int]:
        """Return the live row count and the cumulative replaced row count as of ``version``."""
        if not version:
            return {"rows": 0, "replaced": 0}
        return json.loads(
            (self.folder / f"{_VERSION}={version}").read_text(_COUNTS_FILE)
        )
