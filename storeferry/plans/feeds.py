"""The ten feeds, each defined by a target table, a cursor, and a view that produces its rows."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import date, time
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame

from storeferry.functions.dates import DateWindow
from storeferry.functions.ids import IdRange
from storeferry.operators.differences import missing_keys, anti_join
from storeferry.operators.joins import skew_join
from storeferry.operators.ranking import with_row_numbers
from storeferry.plans.cursors import (
    ClosedDayCursor,
    Cursor,
    IdCursor,
    LookbackCursor,
    CursorPosition,
    Run,
)
from storeferry.schemas import (
    CATEGORY_LEVELS,
    DATE,
    LONG,
    MAIN_SITE,
    SALE_COLUMNS,
    SOURCE_SCHEMAS,
    STRING,
    TOBACCO_SITE,
    TOTAL,
    make_schema,
)
from storeferry.session import create_small_df
from storeferry.sources.backoffice import DatabaseSource, Source
from storeferry.sources.files import Snapshot
from storeferry.sources.tables import StagedLoad, TableSpec, TableState, Target
from storeferry.views import documents, live, products, receipts


@dataclass(frozen=True)
class SharedSources:
    """Thread-safe, per-run cache of filtered sources shared by feeds, each built on first use."""

    _made: dict = field(default_factory=dict)
    _lock: Lock = field(default_factory=Lock)

    def get(self, key: object, factory: Callable[[], Source | None]) -> Source | None:
        with self._lock:
            if key not in self._made:
                self._made[key] = factory()
            return self._made[key]


@dataclass(frozen=True)
class LoadContext:
    """Context for loading one feed, including its target's initial state and cursor position."""

    run: Run
    position: CursorPosition
    target: Target
    stored: TableState
    shared: SharedSources

    def stage(self, delta_df: DataFrame, run_no: int) -> StagedLoad:
        """Stage a delta that can be published only if the target has not changed during the run.

        Without this optimistic concurrency check, overlapping runs would append duplicate rows.
        """
        staged = self.target.stage(delta_df, run_no)

        def publish() -> None:
            if staged.count and self.target.changed_since(self.stored):
                raise RuntimeError(
                    f"another job has loaded {self.target.spec.name} meanwhile"
                )
            staged.publish()

        return replace(staged, publish=publish)


def as_extracted(rows: DataFrame, load: LoadContext) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Feed:
    """An incremental load into one target table.

    ``extract`` reads the filtered source, and ``prepare`` adjusts those rows to the target's
    existing data. ``extract_live`` pushes the same extraction down to a source database. ``share``
    enriches the filtered source once per run with data needed by all feeds on the same cursor.
    With ``is_set``, the target has set semantics: a row stored once counts as loaded, however many
    duplicates the source has.
    """

    target: TableSpec
    cursor: Cursor
    extract: Callable[[Source], DataFrame]
    prepare: Callable[[DataFrame, LoadContext], DataFrame] = as_extracted
    extract_live: Callable[[DatabaseSource], DataFrame] | None = None
    share: Callable[[Source], Source] | None = None
    is_set: bool = False

    @property
    def name(self) -> str:
        return self.target.name

    def delta(self, source: Source, load: LoadContext) -> DataFrame | None:
        """Return the rows to append, or None if the cursor position shows that there are none."""
        get_pending = partial(self._pending, source, load.run, load.position)
        pending = (
            load.shared.get((self.cursor, self.share), get_pending)
            if self.share
            else get_pending()
        )
        return None if pending is None else self.prepare(self._rows(pending), load)

    def due(self, source: Source, run: Run) -> DataFrame:
        """Return all rows eligible for loading by the run date, without surrogate keys.

        Audits and repairs both use this as the single definition of a complete target.
        """
        full_run = Run(run.day, DateWindow(date.min, run.day))
        position = self.cursor.probe(source, full_run, self.cursor.mark(TableState()))
        pending = self._pending(source, full_run, position)
        expected_df = (
            self._rows(pending)
            if pending
            else create_small_df(source.spark, [], self.target.schema)
        )
        return expected_df.select(
            [name for name in self.target.schema.names if name != "new_id"]
        )

    def _pending(
        self, source: Source, run: Run, position: CursorPosition
    ) -> Source | None:
        pending = self.cursor.pending(source, run, position)
        return self.share(pending) if pending and self.share else pending

    def _rows(self, source: Source) -> DataFrame:
        is_live = self.extract_live and isinstance(source, DatabaseSource)
        return self.extract_live(source) if is_live else self.extract(source)


def with_stored_codes(source: Source) -> Source:
    """Join the new units to their codes and checkpoint the result for both code feeds."""
    join_codes = (
        live.fed_codes if isinstance(source, DatabaseSource) else products.fed_codes
    )
    return replace(source, fed_codes=Snapshot(join_codes(source), "codes").rows)


def skip_stored_codes(rows: DataFrame, load: LoadContext) -> DataFrame:
    """Drop codes that are already in the target, except in legacy runs.

    The feed shares the barcode cursor, so units after the last barcode are extracted again.
    """
    if load.run.legacy or load.stored.rows == 0:
        return rows
    # The delta is file-backed, so a small one can be broadcast to avoid a shuffle.
    existing_df = skew_join(
        load.target.read(), rows.select("cik_id"), "cik_id", "left_semi"
    )
    return anti_join(rows, existing_df, rows.columns)


def skip_stored_lines(rows: DataFrame, load: LoadContext) -> DataFrame:
    """In a recovery run, drop lines whose id is already in any date partition of the target.

    Only ids up to the high-water mark need a lookup. The missing ids are computed first; there
    are usually few, so the wide rows can then be filtered without a shuffle.
    """
    if not load.run.recover:
        return rows
    overlap = IdRange(load.position.lo, min(load.position.hi, load.position.hwm))
    if overlap.is_empty:
        return rows
    candidates_df, existing_df = (
        df.where(overlap.contains("id")) for df in (rows, load.target.read())
    )
    missing_ids_df = Snapshot(
        missing_keys(candidates_df, existing_df, ["id"]), "missing-ids"
    ).rows
    new_df = rows.where(f"id > {overlap.high}")
    return skew_join(candidates_df, missing_ids_df, "id", "left_semi").unionByName(
        new_df
    )


def number_rows(rows: DataFrame, load: LoadContext) -> DataFrame:
    """Assign ``new_id`` values after the target's maximum, ordered by all columns (date first)."""
    max_id = load.stored.largest.get("new_id") or 0
    return with_row_numbers(rows, "new_id", rows.columns, after=max_id)


def make_copy_feed(
    table: str, id_column: str, target: str, bounded_by: str | None = None
) -> Feed:
    """Create a feed that copies the new rows of a source table unchanged."""
    spec = TableSpec(target, SOURCE_SCHEMAS[table], tracked=(id_column,))
    cursor = IdCursor(spec, id_column, table, id_column, bounded_by)
    return Feed(spec, cursor, lambda source: source.table(table))


def make_receipt_feed(site: str) -> Feed:
    """Create a feed that loads one site's receipt lines into its own date-partitioned target."""
    # The site name may come from the data, so escape it for use in a path.
    escaped_site = re.sub("[^a-z0-9]", lambda match: f"_{ord(match[0]):x}_", site)
    name = {MAIN_SITE: "blokk", TOBACCO_SITE: "trafik_blokk"}.get(
        site, f"blokk_{escaped_site}"
    )
    spec = TableSpec(
        name, RECEIPT_TARGET_SCHEMA, tracked=("id",), partition_by=("datum",)
    )
    extract = partial(receipts.site_receipts, site=site)
    return Feed(spec, LookbackCursor(spec, site), extract, skip_stored_lines)


# The BI tables, with their columns in the order in which loads bind them.
RECEIPT_TARGET_SCHEMA = make_schema(id=LONG, **SALE_COLUMNS)

_CIKK = TableSpec(
    "cikk",
    make_schema(cikk_id=LONG, kod=STRING, nev=STRING, mny_kod=STRING, afa_id=LONG),
    tracked=("cikk_id",),
)
_EAN = TableSpec(
    "ean",
    make_schema(arukod_id=LONG, cikmny_id=LONG, ean_kod=STRING),
    tracked=("cikmny_id",),
)
_TALTOS = TableSpec("taltos", make_schema(cik_id=LONG, kod=STRING))
_TILTAS = TableSpec(
    "tiltas",
    make_schema(tiltas_id=LONG, cik_id=LONG, uzf_id=LONG, nev=STRING),
    tracked=("tiltas_id",),
)
_GRILL = TableSpec(
    "grill_besz",
    make_schema(
        new_id=LONG,
        datum=DATE,
        egyseg_kod=STRING,
        ertek=TOTAL,
        mozgas_minosito_kod=STRING,
    ),
    tracked=("new_id", "datum"),
)
_LOGISZTIKA = TableSpec(
    "logisztika",
    make_schema(
        new_id=LONG, datum=DATE, **dict.fromkeys(documents.LOGISTICS_MEASURES, TOTAL)
    ),
    tracked=("new_id", "datum"),
)

_UNIT_CURSOR = IdCursor(_EAN, "cikmny_id", "cikmny", parent=("cik", "cik_id"))

PRODUCTS = Feed(
    _CIKK,
    IdCursor(_CIKK, "cikk_id", "cik"),
    products.product_rows,
    extract_live=live.product_rows,
)
BARCODES = Feed(_EAN, _UNIT_CURSOR, products.barcode_rows, share=with_stored_codes)
ALT_CODES = replace(
    BARCODES,
    target=_TALTOS,
    extract=products.alt_code_rows,
    prepare=skip_stored_codes,
    is_set=True,
)
BANS = Feed(
    _TILTAS,
    IdCursor(_TILTAS, "tiltas_id", "cikuzf"),
    products.ban_rows,
    extract_live=live.ban_rows,
)
CATEGORIES = make_copy_feed(
    "ccs", "id", "nomenklatura", f"hierarchia_szint = {CATEGORY_LEVELS}"
)
CATEGORY_LINKS = make_copy_feed("ccscik", "id", "cikk_csoport")
MAIN_RECEIPTS = make_receipt_feed(MAIN_SITE)
TOBACCO_RECEIPTS = make_receipt_feed(TOBACCO_SITE)
GRILL_PURCHASES = Feed(
    _GRILL,
    ClosedDayCursor(_GRILL, legacy_cutoff=time(0, 0, 0)),
    documents.grill_purchases,
    number_rows,
    live.grill_purchases,
)
LOGISTICS = Feed(
    _LOGISZTIKA,
    ClosedDayCursor(_LOGISZTIKA, legacy_cutoff=time(23, 59, 59)),
    documents.logistics_days,
    number_rows,
    live.logistics_days,
)

# Barcodes advance the shared cursor, so they load last: a failure between the two feeds
# leaves the cursor unchanged, and the retry skips the alternative codes already loaded.
UNIT_CODE_FEEDS = (ALT_CODES, BARCODES)
MASTER_FEEDS = (PRODUCTS, *UNIT_CODE_FEEDS, BANS, CATEGORIES, CATEGORY_LINKS)
RECEIPT_FEEDS = (MAIN_RECEIPTS, TOBACCO_RECEIPTS)
DAY_FEEDS = (GRILL_PURCHASES, LOGISTICS)
ALL_FEEDS = (*MASTER_FEEDS, *RECEIPT_FEEDS, *DAY_FEEDS)
