"""Incremental ingestion of extracts, tracked by file rather than by a timestamp watermark.

Sites deliver independently, so a file that arrives today may contain rows older than yesterday's.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from storeferry.sources.backoffice import ExtractSource, Source
from storeferry.sources.files import StagingFolder, Folder

_VERSION = "version"
_LEDGER_FILE = "files.json"
_ALL, _NONE = "true", "false"


class IngestionLedger:
    """Tracks the files of one table, each with a predicate matching its processed rows."""

    def __init__(self, folder: Folder, table: str):
        self.folder, self.table = folder, table

    def take(
        self, source: Source, process_batch: Callable[[DataFrame], object]
    ) -> None:
        """Pass the unprocessed rows of ``source`` to ``process_batch``, then mark them processed.

        Fully processed files are skipped, and a rewritten file is treated as new.
        Rows are redelivered after a crash, so ``process_batch`` must be idempotent.
        """
        if not isinstance(source, ExtractSource):
            raise ValueError("corrections can only be followed in extracts")
        ledger = self._ledger()
        files = source.files(self.table)
        view_filter = source.view(self.table)
        pending_paths = defaultdict(list)
        for file_id, path in files.items():
            if (processed_filter := ledger.get(file_id, _NONE)) not in (
                _ALL,
                view_filter,
            ):
                pending_paths[processed_filter].append(path)
        if not pending_paths:
            return

        pending_dfs = {
            predicate: source.read_files(self.table, paths)
            for predicate, paths in pending_paths.items()
        }
        unprocessed_dfs = (
            df.where(f"({predicate}) IS NOT TRUE")
            for predicate, df in pending_dfs.items()
        )
        process_batch(
            reduce(DataFrame.union, unprocessed_dfs).where(view_filter).drop("file")
        )

        excluded_df = reduce(DataFrame.union, pending_dfs.values()).where(
            f"({view_filter}) IS NOT TRUE"
        )
        partially_processed = {
            row.file for row in excluded_df.select("file").distinct().collect()
        }
        processed_paths = {path for paths in pending_paths.values() for path in paths}
        new_entries = {
            name: view_filter if name in partially_processed else _ALL for name in files
        }
        self._record(
            {
                name: (
                    new_entries[name]
                    if files[name] in processed_paths
                    else ledger[name]
                )
                for name in files
            }
        )

    def _ledger(self) -> dict[str, str]:
        latest = self.folder / f"{_VERSION}={self.folder.latest(_VERSION)}"
        return json.loads(latest.read_text(_LEDGER_FILE)) if latest.exists() else {}

    def _record(self, ledger: dict[str, str]) -> None:
        staging_folder = StagingFolder(self.folder, "_staged")
        staging_folder.write_text(_LEDGER_FILE, json.dumps(ledger))
        staging_folder.publish_as(
            self.folder / f"{_VERSION}={self.folder.latest(_VERSION) + 1}"
        )
