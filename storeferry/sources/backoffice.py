"""Read back-office tables from Parquet extracts or from each site's live database."""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeferry.functions.dates import ONE_DAY, before_day
from storeferry.functions.ids import IdRange
from storeferry.schemas import (
    LATER_TABLES,
    MAIN_SITE,
    SOURCE_SCHEMAS,
    conform_to_schema,
)
from storeferry.sources.files import Folder, Snapshot
from storeferry.sources.jdbc import Database
from storeferry.sources.sites import read_sites

# The lookup tables that extracts combine into code_lists, mapped to their columns.
CODE_LISTS = {
    "bsr": ("id", "afa_id"),
    "mny": ("id", "kod"),
    "cikkodkpc": ("id", "nev"),
    "uzf": ("id", "nev"),
    "bznarttps": ("id",),
    "bzntpshis": ("id", "kod"),
}

# Lookup tables have so few keys that a shuffle join with facts would be heavily skewed. They are
# broadcast up to these limits (bytes for extracts, rows for databases), otherwise joined normally.
_MAX_BROADCAST_BYTES = 2 * 1024 * 1024
_MAX_BROADCAST_ENTRIES = 100_000


@dataclass(frozen=True)
class Source(ABC):
    """Base class for reading the source tables, with optional filters.

    A cursor filters the source to new rows, so the same code handles both incremental and
    full loads. Conditions are plain SQL predicates with literal bounds, so they are pushed
    down to the Parquet scan or can use the database's indexes.
    """

    spark: SparkSession
    conditions: tuple[tuple[str, str], ...] = field(default=(), kw_only=True)
    site: str | None = field(default=None, kw_only=True)
    current_lines: DataFrame | None = field(default=None, kw_only=True, compare=False)
    fed_codes: DataFrame | None = field(default=None, kw_only=True, compare=False)

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Read a source table with its declared schema."""

    @abstractmethod
    def code_list(self, name: str) -> DataFrame:
        """Read a lookup table, whose unique key is ``id``."""

    @abstractmethod
    def id_range(self, name: str, column: str) -> IdRange:
        """Return the minimum and maximum of an id column."""

    @abstractmethod
    def sites(self) -> list[str]:
        """Return the names of sites with receipts. Each is a database, so the list is small."""

    @abstractmethod
    def recorded_by(self, as_of_date: date) -> Source:
        """Return the source as visible to a run on ``as_of_date``."""

    def where(self, name: str, condition: str) -> Source:
        """Return a copy with the table ``name`` filtered by ``condition``."""
        # Filtering receipt lines can change which version is latest, so invalidate current_lines.
        latest_lines = None if name == "blokk_tet" else self.current_lines
        conditions = (*self.conditions, (name, condition))
        return replace(
            self, conditions=conditions, current_lines=latest_lines, fed_codes=None
        )

    def at_site(self, site: str) -> Source:
        """Return a copy with the receipts filtered to one site."""
        latest_lines = self.current_lines and self.current_lines.where(
            F.col("site") == site
        )
        return replace(self, site=site, current_lines=latest_lines)

    def with_current_lines(self, lines: DataFrame) -> Source:
        """Return a copy that uses a materialized table of each line's latest version.

        This lets reports skip deduplication, which is their largest shuffle.
        """
        return replace(self, current_lines=lines)

    def _arrived_by(self, as_of_date: date) -> Source:
        predicate = before_day("recorded_at", as_of_date + ONE_DAY)
        return self.where("blokk_tet", predicate).where("bzn", predicate)

    def _condition(self, name: str) -> str:
        predicates = [
            f"({condition})" for table, condition in self.conditions if table == name
        ]
        return " AND ".join(predicates) or "1 = 1"


@dataclass(frozen=True)
class ExtractSource(Source):
    """Source backed by a folder with one ``<table>.parquet`` file or folder per table.

    ``renamed`` maps table names to their names in the folder, where these differ.
    """

    path: str
    renamed: Mapping[str, str] = field(default_factory=dict, hash=False)

    def table(self, name: str) -> DataFrame:
        df = self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(self._path(name))
        return df.where(self.view(name))

    def view(self, name: str) -> str:
        """Return the SQL predicate applied to a table, including any site filter."""
        if name != "blokk_tet" or self.site is None:
            return self._condition(name)
        return (
            f"site = string(X'{self.site.encode().hex()}') AND {self._condition(name)}"
        )

    def files(self, name: str) -> dict[str, str]:
        """Return a table's file paths, keyed by a fingerprint that changes on rewrite."""
        files_df = self.spark.read.format("binaryFile").load(self._path(name))
        return dict(files_df.select(_file_fingerprint(), "path").collect())

    def read_files(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read the given files of a table unfiltered, adding the file fingerprint as ``file``."""
        reader = self.spark.read.schema(SOURCE_SCHEMAS[name])
        if Folder(self.spark, self._path(name)).is_folder():
            reader = reader.option("basePath", self._path(name))
        return reader.parquet(*paths).withColumn("file", _file_fingerprint())

    def code_list(self, name: str) -> DataFrame:
        size_bytes = Folder(self.spark, self._path("code_lists")).size_in_bytes()
        df = (
            self.table("code_lists")
            .where(F.col("list_name") == name)
            .select(*CODE_LISTS[name])
        )
        return F.broadcast(df) if size_bytes <= _MAX_BROADCAST_BYTES else df

    def id_range(self, name: str, column: str) -> IdRange:
        return IdRange.of(self.table(name), column)

    def sites(self) -> list[str]:
        return sorted(self.table("blokk_tet").agg(F.collect_set("site")).first()[0])

    def recorded_by(self, as_of_date: date) -> Source:
        return self._arrived_by(as_of_date)

    def _path(self, name: str) -> str:
        return f"{self.path}/{self.renamed.get(name, name)}.parquet"


def _file_fingerprint() -> Column:
    modified_ms = F.unix_millis("_metadata.file_modification_time")
    return F.concat_ws(" ", "_metadata.file_path", "_metadata.file_size", modified_ms)


@dataclass(frozen=True)
class DatabaseSource(Source):
    """Source backed by one live database per site. Non-receipt tables come from the main site.

    ``recorded_at`` is the extraction time. As-of reads for an earlier date only work if the
    databases have their own ``recorded_at`` column, as indicated by ``keeps_arrivals``.
    """

    databases: Mapping[str, Database]
    extracted_at: datetime = field(default_factory=datetime.now)
    keeps_arrivals: bool = False

    def table(self, name: str) -> DataFrame:
        schema = SOURCE_SCHEMAS[name]
        if name == "blokk_tet":
            df = read_sites(self.spark, self._holders(name), self._condition(name))
        elif name == "code_lists":
            lookup_dfs = [
                self._entries(n).withColumn("list_name", F.lit(n)) for n in CODE_LISTS
            ]
            df = reduce(
                lambda a, b: a.unionByName(b, allowMissingColumns=True), lookup_dfs
            )
        else:
            db_schema = StructType(
                [column for column in schema if column.name != "recorded_at"]
            )
            query = self._select(name, *db_schema.names)
            df = self.databases[MAIN_SITE].scan(
                query, db_schema, split_by=db_schema.names[0]
            )
        return conform_to_schema(
            df.withColumn("recorded_at", F.lit(str(self.extracted_at))), schema
        )

    def code_list(self, name: str) -> DataFrame:
        num_rows = self.databases[MAIN_SITE].first_row(
            self._select(name, "COUNT(*) AS entries")
        )[0]
        df = self._entries(name)
        return F.broadcast(df) if num_rows <= _MAX_BROADCAST_ENTRIES else df

    def id_range(self, name: str, column: str) -> IdRange:
        query = self._select(name, column)
        ranges = [
            database.id_range(query, column)
            for database in self._holders(name).values()
        ]
        bounds = [
            bound for ids in ranges if not ids.is_empty for bound in (ids.low, ids.high)
        ]
        return IdRange(min(bounds, default=None), max(bounds, default=None))

    def sites(self) -> list[str]:
        return sorted(self._holders("blokk_tet"))

    def recorded_by(self, as_of_date: date) -> Source:
        return self._arrived_by(as_of_date) if self.keeps_arrivals else self

    def query(
        self,
        statement: str,
        schema: StructType,
        split_by: str | None = None,
        ids_of: str = "",
    ) -> DataFrame:
        """Run a query on the main database, replacing each ``{name}`` with that filtered table.

        ``split_by`` is the partition column for parallel reads and contains ids of the table
        ``ids_of``. Without it, the result is checkpointed so the database runs the query only once.
        """
        query = statement.format(
            **{n: f"({self._select(n, '*')})" for n in SOURCE_SCHEMAS}
        )
        bounds = self.id_range(ids_of, "id") if split_by else None
        df = self.databases[MAIN_SITE].scan(query, schema, split_by, bounds)
        return df if split_by else Snapshot(df, "answer").rows

    def _holders(self, name: str) -> Mapping[str, Database]:
        site = self.site if name == "blokk_tet" else MAIN_SITE
        if site is None:
            return self.databases
        if site not in self.databases:
            raise LookupError(f"no database is configured for the site {site!r}")
        return {site: self.databases[site]}

    def _entries(self, name: str) -> DataFrame:
        schema = StructType(
            [SOURCE_SCHEMAS["code_lists"][column] for column in CODE_LISTS[name]]
        )
        return self.databases[MAIN_SITE].scan(self._select(name, *schema.names), schema)

    def _select(self, name: str, *columns: str) -> str:
        return f"SELECT {', '.join(columns)} FROM {name} WHERE {self._condition(name)}"


SourceLike = Source | str | os.PathLike


def open_source(spark: SparkSession, source: SourceLike) -> Source:
    """Return a ``Source`` unchanged, or wrap an extract folder path in an ``ExtractSource``."""
    return (
        source
        if isinstance(source, Source)
        else ExtractSource(spark, os.fspath(source))
    )


def get_later_snapshot(source: Source) -> ExtractSource:
    """Return a copy of the extract source that reads the later snapshot of the master tables."""
    if not isinstance(source, ExtractSource):
        raise ValueError(
            "only a folder of extracts holds two states of the master data"
        )
    return replace(source, renamed=LATER_TABLES)
