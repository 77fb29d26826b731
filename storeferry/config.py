"""Source and warehouse connection configuration.

The config file is TOML with a ``[source]`` and a ``[warehouse]`` table. Each has either a ``path``
or database connection settings; a database source has one ``[source.sites.<name>]`` table per
site. String values can reference environment variables as ``${NAME}`` to keep passwords out of
the file. ``source.skip_feeds`` lists feeds to disable, e.g. for a site that does not exist.
"""

from __future__ import annotations

import os
import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from storeferry.plans.feeds import ALL_FEEDS, RECEIPT_FEEDS, Feed
from storeferry.schemas import MAIN_SITE
from storeferry.sources.backoffice import DatabaseSource, ExtractSource, Source
from storeferry.sources.jdbc import Database
from storeferry.sources.warehouse import DatabaseWarehouse, ParquetWarehouse, Warehouse


@dataclass(frozen=True, repr=False)
class Config:
    source: Mapping[str, Any]
    warehouse: Mapping[str, Any]

    @classmethod
    def load(cls, path: str | os.PathLike) -> Config:
        """Load and validate the config file, raising ``ValueError`` if it is invalid."""
        with open(path, "rb") as file:
            settings = _expand_env_vars(tomllib.load(file))
        source = settings.get("source", {})
        warehouse = settings.get("warehouse", {})
        sites = source.get("sites", {})
        if not source.get("path") and MAIN_SITE not in sites:
            raise ValueError(
                f"[source] needs a path or a [source.sites.{MAIN_SITE}] table"
            )
        if sites_without_url := [
            name for name, site in sites.items() if not site.get("url")
        ]:
            raise ValueError(f"[source.sites.{sites_without_url[0]}] needs a url")
        if not warehouse.get("path") and not warehouse.get("url"):
            raise ValueError("[warehouse] needs a path or a url")
        skipped_feeds = set(source.get("skip_feeds", ()))
        if unknown_feeds := skipped_feeds - {feed.name for feed in ALL_FEEDS}:
            raise ValueError(
                f"skip_feeds names {min(unknown_feeds)!r}, which is no feed"
            )
        for feed in () if source.get("path") else RECEIPT_FEEDS:
            if (
                site := feed.cursor.site
            ) not in sites and feed.name not in skipped_feeds:
                raise ValueError(
                    f"add [source.sites.{site}], or {feed.name} to skip_feeds"
                )
        return cls(source, warehouse)

    @property
    def feeds(self) -> list[Feed]:
        return [
            feed
            for feed in ALL_FEEDS
            if feed.name not in self.source.get("skip_feeds", ())
        ]

    def open(self, spark: SparkSession) -> tuple[Source, Warehouse]:
        return self.open_source(spark), self.open_warehouse(spark)

    def open_source(self, spark: SparkSession) -> Source:
        if path := self.source.get("path"):
            return ExtractSource(spark, path)
        sites = self.source["sites"]
        return DatabaseSource(
            spark, {name: _create_database(spark, site) for name, site in sites.items()}
        )

    def open_warehouse(self, spark: SparkSession) -> Warehouse:
        if path := self.warehouse.get("path"):
            return ParquetWarehouse.at(spark, path)
        return DatabaseWarehouse(_create_database(spark, self.warehouse))


def _create_database(spark: SparkSession, settings: Mapping[str, Any]) -> Database:
    options = dict(settings)
    url = options.pop("url")
    kwargs = {
        key: int(options.pop(key))
        for key in ("connections", "batch_size")
        if key in options
    }
    kwargs["bulk_folder"] = options.pop("bulk_folder", None)
    return Database(
        spark, url, {key: str(value) for key, value in options.items()}, **kwargs
    )


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {
            key: _expand_env_vars(nested_value) for key, nested_value in value.items()
        }
    if isinstance(value, str):
        return re.sub(r"\$\{(\w+)\}", lambda match: _get_env_var(match[1]), value)
    return value


def _get_env_var(name: str) -> str:
    if name not in os.environ:
        raise ValueError(f"the environment variable {name} is not set")
    return os.environ[name]
