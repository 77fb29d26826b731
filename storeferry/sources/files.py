"""Folder operations on any Spark-supported file system, and shared scratch space for jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000
BROADCAST_THRESHOLD_BYTES = 16 << 20

_open_scopes: list[list[StagingFolder]] = []


class Folder:
    """A folder accessed through the Hadoop FileSystem API; it need not exist yet."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in any process."""
        return self._system.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._location)

    def size_in_bytes(self) -> int:
        return self._system.getContentSummary(self._location).getLength()

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the files and folders directly inside this folder."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._location)
        )

    def numbers(self, label: str) -> list[int]:
        """Return the numbers of the ``<label>=<number>`` subfolders in ascending order."""
        prefix = f"{label}="
        return sorted(
            int(n.removeprefix(prefix)) for n in self.names() if n.startswith(prefix)
        )

    def latest(self, label: str) -> int:
        """Return the highest ``<label>=<number>`` subfolder number, or 0 if there is none."""
        return max(self.numbers(label), default=0)

    def write_parquet(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Write ``rows`` as a new Parquet folder and return the row count without a second pass."""
        return self.write_observed(rows, partition_by)["rows"]

    def write_observed(
        self, rows: DataFrame, partition_by: Sequence[str], **metrics: Column
    ) -> dict:
        """Write a new Parquet folder and return ``metrics`` by name, plus the count as ``rows``."""
        observation = Observation()
        metric_cols = (
            metric.alias(name)
            for name, metric in {"rows": F.count("*"), **metrics}.items()
        )
        writer = rows.observe(observation, *metric_cols).write
        writer.parquet(self.path, partitionBy=list(partition_by) or None)
        return observation.get

    def read_text(self, name: str) -> str:
        stream = self._system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_start(self, name: str, size: int) -> bytes:
        """Read up to ``size`` bytes from the start of a file."""
        stream = self._system.open((self / name)._location)
        try:
            return bytes(stream.readNBytes(size))
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        stream = self._system.create((self / name)._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _move_to(self, destination: Folder) -> None:
        if destination.exists():
            raise FileExistsError(f"{destination.path} was written by another job")
        if not self._system.rename(self._location, destination._location):
            raise OSError(f"could not rename {self.path} to {destination.path}")


class StagingFolder(Folder):
    """A new staging folder with a random name. The library only deletes data it has staged."""

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid.uuid4().hex}")

    @classmethod
    def beside(cls, folder: Folder, label: str = "staged") -> StagingFolder:
        """Return a hidden staging folder with the same parent as ``folder``."""
        location = folder._system.makeQualified(folder._location)
        parent = Folder(folder.spark, location.getParent().toString())
        return cls(parent, f"_{label}-{location.getName().replace('=', '-')}")

    def publish_as(self, destination: Folder) -> None:
        """Publish all staged files at once with a single rename."""
        self._move_to(destination)

    def supersede(self, destination: Folder) -> Callable[[], None]:
        """Replace ``destination``, keeping its old contents as a backup in a hidden sibling folder.

        Readers see the old data, the new data or briefly neither, but never both. Returns a
        callback that deletes the newly published files from ``destination``.
        """
        staged_names = self.names()
        with ExitStack() as rollback:
            if destination.exists():
                backup = StagingFolder.beside(destination, "superseded")
                destination._move_to(backup)
                rollback.callback(backup._move_to, destination)
            self.publish_as(destination)
            rollback.pop_all()

        def delete_published_files() -> None:
            while staged_names:
                self._system.delete((destination / staged_names.pop())._location, False)

        return delete_published_files

    def discard(self) -> None:
        self._system.delete(self._location, True)


def get_scratch_root(spark: SparkSession) -> Folder:
    """The application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _create_local_scratch_root()
    return Folder(spark, f"{root}/storeferry-{context.applicationId}")


@cache
def _create_local_scratch_root() -> str:
    return f"file://{tempfile.mkdtemp(prefix='storeferry-')}"


def create_scratch_folder(spark: SparkSession, label: str) -> StagingFolder:
    """Return a new staging folder in the scratch space."""
    staging_folder = StagingFolder(get_scratch_root(spark), label)
    if _open_scopes:
        _open_scopes[-1].append(staging_folder)
    return staging_folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that any thread of this process created in the scope.

    Lazily evaluated results may depend on these folders, so materialize them inside the scope.
    """
    _open_scopes.append([])
    try:
        yield
    finally:
        for staging_folder in _open_scopes.pop():
            staging_folder.discard()


class Snapshot:
    """A DataFrame materialized once in the scratch space, where it survives executor loss.

    When used as a context manager, the files are deleted on exit. Otherwise they are retained,
    since a lazily evaluated result may still depend on them.
    """

    def __init__(self, rows: DataFrame, label: str, partition_by: Sequence[str] = ()):
        self._folder = create_scratch_folder(rows.sparkSession, label)
        self.count = self._folder.write_parquet(rows, partition_by)
        self.rows = rows.sparkSession.read.schema(rows.schema).parquet(
            self._folder.path
        )

    @property
    def is_small(self) -> bool:
        return (
            self.count <= BROADCAST_ROWS
            and self._folder.size_in_bytes() <= BROADCAST_THRESHOLD_BYTES
        )

    def lookup(self) -> DataFrame:
        """Return the rows for a join: broadcast if small enough, otherwise left to be shuffled."""
        return F.broadcast(self.rows) if self.is_small else self.rows

    def __enter__(self) -> Snapshot:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def discard(self) -> None:
        self._folder.discard()
