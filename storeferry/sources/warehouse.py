"""The BI warehouse: append-only target tables stored as Parquet or in a database."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from storeferry.sources.files import Folder
from storeferry.sources.jdbc import Database, DatabaseTable
from storeferry.sources.tables import AppendTable, TableSpec, resolve_output_folder


@dataclass(frozen=True)
class ParquetWarehouse:
    """A warehouse with one subfolder per table. Rows always include their run number."""

    folder: Folder

    @classmethod
    def at(cls, spark: SparkSession, path: str | None = None) -> ParquetWarehouse:
        """Open the warehouse at ``path``, or an empty scratch warehouse if no path is given."""
        return cls(resolve_output_folder(spark, path))

    def table(self, spec: TableSpec) -> AppendTable:
        return AppendTable(self.folder / spec.name, spec)


@dataclass(frozen=True)
class DatabaseWarehouse:
    """A database-backed warehouse. ``keeps_runs`` adds a run number column to every table."""

    database: Database
    keeps_runs: bool = False

    def table(self, spec: TableSpec) -> DatabaseTable:
        return DatabaseTable(self.database, spec, self.keeps_runs or spec.needs_runs)


Warehouse = ParquetWarehouse | DatabaseWarehouse
