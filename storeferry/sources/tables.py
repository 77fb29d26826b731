"""Parquet tables with atomic writes.

Spark's built-in append can leave a partial load if the job fails during commit, and a cursor
derived from such a table would permanently skip the missing rows. Every change is therefore
written to a hidden staging folder and committed with a single rename. This requires the same
file system guarantees as a Structured Streaming checkpoint, and a single writer per table.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import lru_cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from storeferry.schemas import DATE, INT, conform_to_schema
from storeferry.session import create_small_df
from storeferry.sources.files import StagingFolder, Folder, create_scratch_folder

RUN_NO = "run_no"

_STAGED = "_staged"
_VERSION = "version"
_PART = "part"
_INDEX_FILE = "_parts.json"
_STATE_FILE = "_state.json"
# Up to this many partitions, each task can write one file per partition, avoiding a shuffle.
_SMALL_PARTITION_COUNT = 4


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Definition of an append-only table.

    ``tracked`` lists the non-null columns whose maximum values a run reads. ``needs_runs``
    forces run numbers to be stored, even in a warehouse that otherwise omits them.
    """

    name: str
    schema: StructType
    tracked: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    needs_runs: bool = False

    @property
    def schema_with_runs(self) -> StructType:
        return StructType([*self.schema, StructField(RUN_NO, INT)])


@dataclass(frozen=True)
class TableState:
    """The maximum value of each tracked column, plus row and load counts where known."""

    rows: int | None = 0
    largest: Mapping[str, int | date | None] = field(default_factory=dict)
    loads: int = field(default=0, compare=False)


@dataclass(frozen=True)
class StagedLoad:
    """A load that is written but not yet published. The default represents an empty delta."""

    count: int = 0
    publish: Callable[[], None] = lambda: None
    discard: Callable[[], None] = lambda: None


class Target(ABC):
    """Base class for append-only tables. A table that does not exist yet reads as empty."""

    spec: TableSpec

    @abstractmethod
    def last_run(self) -> int:
        """Return the number of the latest run that appended rows, or 0 if there is none."""

    @abstractmethod
    def read_with_runs(self) -> DataFrame:
        """Read the table, including the number of the run that appended each row."""

    @abstractmethod
    def state(self) -> TableState:
        """Return the statistics used to derive cursors, without transferring any rows."""

    @abstractmethod
    def stage(self, df: DataFrame, run_no: int) -> StagedLoad:
        """Write ``df`` to staging. Staged data is retained if writing or publishing fails."""

    @abstractmethod
    def rewrite(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``, which must include run numbers."""

    def changed_since(self, previous_state: TableState) -> bool:
        return self.state() != previous_state

    def read(self) -> DataFrame:
        return self.read_with_runs().drop(RUN_NO)

    def append(
        self,
        df: DataFrame,
        run_no: int | None = None,
        get_replacement: Callable[[], DataFrame | None] = lambda: None,
    ) -> int:
        """Atomically append ``df`` and return the number of rows written.

        After staging, ``get_replacement`` may return a DataFrame to load instead.
        """
        run_no = run_no or self.last_run() + 1
        staged = self.stage(df, run_no)
        if (replacement_df := get_replacement()) is not None:
            staged.discard()
            staged = self.stage(replacement_df, run_no)
        staged.publish()
        return staged.count


class AppendTable(Target):
    """A target with one ``run_no=<n>`` partition per load, readable by any Parquet reader.

    With ``gather=False``, loads are not rebalanced: the caller has already partitioned them.
    """

    def __init__(self, folder: Folder, spec: TableSpec, gather: bool = True):
        self.folder = folder
        self.spec = spec
        self._gather = gather

    def last_run(self) -> int:
        return self.folder.latest(RUN_NO)

    def read_with_runs(self) -> DataFrame:
        return _scan(self.folder, self.spec.schema_with_runs)

    def read_run(self, run_no: int) -> DataFrame:
        return _scan(self.folder / f"{RUN_NO}={run_no}", self.spec.schema)

    def state(self) -> TableState:
        """Read statistics from the latest state file, or Parquet footers for an adopted table."""
        entries = [
            name for name in self.folder.names() if not name.startswith(("_", "."))
        ]
        if unexpected := [
            name for name in entries if not name.startswith(f"{RUN_NO}=")
        ]:
            raise ValueError(
                f"{self.folder.path}/{unexpected[0]} is not in a {RUN_NO}=<n> folder"
            )
        if not entries:
            return TableState()
        if (published := self._published_state()) and published.loads == len(entries):
            return published
        reader = _get_aggregate_pushdown_session(self.folder.spark).read.schema(
            self.spec.schema
        )
        max_exprs = [f"max({column})" for column in self.spec.tracked]
        row_count, *max_values = (
            reader.parquet(self.folder.path).selectExpr("count(*)", *max_exprs).first()
        )
        return TableState(
            row_count, dict(zip(self.spec.tracked, max_values)), len(entries)
        )

    def changed_since(self, previous_state: TableState) -> bool:
        return len(self.folder.numbers(RUN_NO)) != previous_state.loads

    def stage(self, df: DataFrame, run_no: int) -> StagedLoad:
        staging = StagingFolder(self.folder, _STAGED)
        partition_cols = self.spec.partition_by
        df = _rebalance_for_write(
            conform_to_schema(df, self.spec.schema),
            partition_cols if self._gather else (),
        )
        metrics = staging.write_observed(
            df, partition_cols, **{c: F.max(c) for c in self.spec.tracked}
        )
        if not metrics["rows"]:
            staging.discard()
            return StagedLoad()
        publish = partial(self._publish, staging, metrics, run_no)
        return StagedLoad(metrics["rows"], publish, staging.discard)

    def rewrite(self, df: DataFrame) -> None:
        partition_cols = [RUN_NO, *self.spec.partition_by]
        _overwrite_table(
            self.folder,
            conform_to_schema(df, self.spec.schema_with_runs),
            partition_cols,
        )

    def _publish(self, staging: StagingFolder, metrics: Mapping, run_no: int) -> None:
        previous_state = self.state()
        max_values = {
            column: max(
                {metrics[column], previous_state.largest.get(column)} - {None},
                default=None,
            )
            for column in self.spec.tracked
        }
        new_state = TableState(
            previous_state.rows + metrics["rows"], max_values, previous_state.loads + 1
        )
        staging.write_text(_STATE_FILE, json.dumps(asdict(new_state), default=str))
        staging.publish_as(self.folder / f"{RUN_NO}={run_no}")

    def _published_state(self) -> TableState | None:
        run_folder = self.folder / f"{RUN_NO}={self.last_run()}"
        if not (run_folder / _STATE_FILE).exists():
            return None
        stats = json.loads(run_folder.read_text(_STATE_FILE))
        for column, value in stats["largest"].items():
            if value and self.spec.schema[column].dataType == DATE:
                stats["largest"][column] = date.fromisoformat(value)
        return (
            TableState(**stats)
            if tuple(stats["largest"]) == self.spec.tracked
            else None
        )


class VersionedTable:
    """A copy-on-write table that rewrites only the partitions that change.

    ``partition`` maps each row to an integer from a bounded set. Each version stores the
    partitions it rewrote and an index locating the rest. Earlier versions are immutable,
    so readers are isolated from concurrent writes.
    """

    def __init__(
        self, folder: Folder, schema: StructType, partition: Column | None = None
    ):
        self.folder = folder
        self.schema = schema
        self._partition = partition

    def version(self) -> int:
        return self.folder.latest(_VERSION)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current version, optionally limited to ``partitions``."""
        paths = [
            self._path(part, version)
            for part, version in self._index().items()
            if partitions is None or part in partitions
        ]
        if not paths:
            return create_small_df(self.folder.spark, [], self.schema)
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values of ``df``."""
        if self._partition is None:
            return {0}
        return set(df.agg(F.collect_set(self._partition)).first()[0])

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        version: int | None = None,
    ) -> None:
        """Overwrite the given partitions, or by default the whole table, with ``df``."""
        version = version or self.version() + 1
        index = {} if partitions is None else self._index()
        retained = {
            part: part_version
            for part, part_version in index.items()
            if part not in partitions
        }
        staging = StagingFolder(self.folder, _STAGED)
        df = conform_to_schema(df, self.schema)
        if self._partition is None:
            (staging / f"{_PART}=0").write_parquet(df)
        else:
            df = df.withColumn(_PART, self._partition)
            skip_rebalance = (
                partitions is not None and len(partitions) <= _SMALL_PARTITION_COUNT
            )
            staging.write_parquet(
                df if skip_rebalance else _rebalance_for_write(df, [_PART]), [_PART]
            )
        written = dict.fromkeys(staging.numbers(_PART), version)
        if conflicts := written.keys() & retained.keys():
            raise ValueError(
                f"rows belong in partitions that are not replaced: {sorted(conflicts)}"
            )
        staging.write_text(_INDEX_FILE, json.dumps(retained | written))
        staging.publish_as(self.folder / f"{_VERSION}={version}")

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Union ``df`` with the partitions it affects, apply ``merge_fn`` and overwrite them."""
        if affected_partitions := self.partitions_of(df):
            combined_df = self.read(affected_partitions).unionByName(
                conform_to_schema(df, self.schema)
            )
            self.replace(merge_fn(combined_df), affected_partitions, version)

    def superseded(self) -> list[str]:
        """List the paths the current version no longer uses, for a retention job to expire."""
        index = self._index()
        return [
            self._path(part, version)
            for version in self.folder.numbers(_VERSION)
            for part in (self.folder / f"{_VERSION}={version}").numbers(_PART)
            if index.get(part) != version
        ]

    def _index(self) -> dict[int, int]:
        """Map each partition to the version that stores its current data."""
        version = self.version()
        if not version:
            return {}
        raw_index = json.loads(
            (self.folder / f"{_VERSION}={version}").read_text(_INDEX_FILE)
        )
        return {int(part): part_version for part, part_version in raw_index.items()}

    def _path(self, part: int, version: int) -> str:
        return f"{self.folder.path}/{_VERSION}={version}/{_PART}={part}"


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the output folder at ``path``, or a new scratch folder if no path is given."""
    return Folder(spark, path or create_scratch_folder(spark, "output").path)


def publish_table(
    df: DataFrame,
    name: str,
    output_dir: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Create or overwrite the plain Parquet table ``name`` with ``df``, then read it back."""
    folder = resolve_output_folder(df.sparkSession, output_dir) / name
    _overwrite_table(folder, df, partition_by)
    return _scan(folder, df.schema)


def _overwrite_table(
    folder: Folder, df: DataFrame, partition_by: Sequence[str]
) -> None:
    staging = StagingFolder.beside(folder)
    staging.write_parquet(_rebalance_for_write(df, partition_by), partition_by)
    staging.supersede(folder)


def _scan(folder: Folder, schema: StructType) -> DataFrame:
    """Read a table and restore its column order, since Spark puts partition columns last."""
    if not folder.exists():
        return create_small_df(folder.spark, [], schema)
    return (
        folder.spark.read.schema(schema).parquet(folder.path).selectExpr(*schema.names)
    )


def _rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files and split skewed partitions."""
    return df.hint("rebalance", *partition_by) if partition_by else df


@lru_cache(maxsize=1)
def _get_aggregate_pushdown_session(spark: SparkSession) -> SparkSession:
    """Return a session with Parquet aggregate pushdown, leaving the caller's config unchanged."""
    session = spark.newSession()
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    # By default, partition discovery launches a separate task for each folder.
    parallelism = spark.sparkContext.defaultParallelism
    session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    )
    return session
