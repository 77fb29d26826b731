"""Cursors for incremental loads: by id, by id within a date window, or by closed day.

A cursor's high-water mark is the maximum value in the target, so a run needs no state beyond the
targets, and a failed run can simply be retried.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, time
from functools import cached_property
from typing import Protocol

from storeferry.functions.dates import ONE_DAY, DateWindow, before_day, on_or_after_day
from storeferry.functions.ids import IdRange
from storeferry.sources.backoffice import Source
from storeferry.sources.tables import TableSpec, TableState
from storeferry.views.documents import filter_documents


@dataclass(frozen=True)
class Run:
    """Configuration for one sync run.

    ``as_of`` limits the run to rows recorded by that day; without it, the run uses today's date and
    sees all rows. ``window`` overrides the daily lookback of the receipt feeds. With ``recover``
    they load every line in the window missing from their target, even below the cursor. ``legacy``
    reproduces the previous loader's behaviour, bugs included, for comparison during a migration.
    """

    as_of: date | None = None
    window: DateWindow | None = None
    recover: bool = False
    legacy: bool = False

    @classmethod
    def dated(
        cls, start: str, end: str, as_of: date | None = None, legacy: bool = False
    ) -> Run:
        """Configure receipt recovery between two dot-separated dates; raise on invalid dates."""
        return cls(
            as_of, DateWindow.parse(start, end), recover=not legacy, legacy=legacy
        )

    @cached_property
    def day(self) -> date:
        """The run date, cached so that it stays the same if the run crosses midnight."""
        return self.as_of or date.today()

    def view(self, source: Source) -> Source:
        return source.recorded_by(self.as_of) if self.as_of else source

    @property
    def receipt_window(self) -> DateWindow:
        return self.window or DateWindow.lookback(self.day)


@dataclass(frozen=True)
class CursorPosition:
    """The source's bounds at the start of the run, and the target's high-water mark."""

    hi: int | date | None
    lo: int | None = None
    window: DateWindow | None = None
    hwm: int | date | None = None

    @property
    def state(self) -> str:
        if self.hi is None or self.hwm == self.hi:
            return "current"
        return "behind" if self.hwm is None or self.hwm < self.hi else "ahead"

    @property
    def is_behind(self) -> bool:
        return self.state == "behind"


class Cursor(Protocol):
    """An incremental load strategy; ``target`` is the table that holds the high-water mark."""

    target: TableSpec

    def mark(self, target_state: TableState) -> int | date | None:
        """Return the high-water mark for the given target state."""

    def probe(self, source: Source, run: Run, hwm: int | date | None) -> CursorPosition:
        """Return the source's current bounds. Rows that arrive later are left for the next run."""

    def pending(
        self, source: Source, run: Run, position: CursorPosition
    ) -> Source | None:
        """Return the source filtered to this run's rows, or None if there is nothing to load."""


@dataclass(frozen=True)
class IdCursor:
    """Selects the rows of ``table`` with an id above the target's maximum.

    ``bounded_by`` filters the rows used to find the source's maximum id; newer rows that do not
    match are deferred. An empty target starts after ``initial``. ``parent`` names a parent table
    and the foreign key to it, so that only the id range referenced by the new rows is read.
    """

    target: TableSpec
    target_column: str
    table: str
    column: str = "id"
    bounded_by: str | None = None
    initial: int = 0
    parent: tuple[str, str] | None = None

    def mark(self, target_state: TableState) -> int:
        max_id = target_state.largest.get(self.target_column)
        return self.initial if max_id is None else max_id

    def probe(self, source: Source, run: Run, hwm: int) -> CursorPosition:
        if self.bounded_by:
            source = source.where(self.table, self.bounded_by)
        return CursorPosition(
            _get_max_id(source, self.table, self.column, hwm), hwm=hwm
        )

    def pending(
        self, source: Source, run: Run, position: CursorPosition
    ) -> Source | None:
        if not position.is_behind:
            return None
        new_ids = IdRange(position.hwm + 1, position.hi)
        source = source.where(self.table, new_ids.contains(self.column))
        if self.parent and position.hwm != self.initial:
            parent_table, foreign_key = self.parent
            source = source.where(
                parent_table, source.id_range(self.table, foreign_key).contains("id")
            )
        return source


@dataclass(frozen=True)
class LookbackCursor:
    """Selects a site's receipt lines dated in the window with an id above the target's maximum."""

    target: TableSpec
    site: str

    def mark(self, target_state: TableState) -> int:
        return target_state.largest.get("id") or 0

    def probe(self, source: Source, run: Run, hwm: int) -> CursorPosition:
        window_source = self.in_window(source, run)
        window = run.receipt_window
        if not (run.recover or run.legacy):
            return CursorPosition(
                _get_max_id(window_source, "blokk_tet", "trx_id", hwm),
                None,
                window,
                hwm,
            )
        id_range = window_source.id_range("blokk_tet", "trx_id")
        return CursorPosition(id_range.high, id_range.low, window, hwm)

    def pending(
        self, source: Source, run: Run, position: CursorPosition
    ) -> Source | None:
        if position.hi is None:
            return None
        if run.recover:
            start_id = position.lo
        elif run.legacy:
            # The legacy loader assumes the window's minimum id is already loaded, even if it is not.
            start_id = max(position.hwm, position.lo) + 1
        else:
            start_id = position.hwm + 1
        id_range = IdRange(start_id, position.hi)
        if id_range.is_empty:
            return None
        return self.in_window(source, run).where(
            "blokk_tet", id_range.contains("trx_id")
        )

    def in_window(self, source: Source, run: Run) -> Source:
        return source.at_site(self.site).where(
            "blokk_tet", run.receipt_window.contains("datum")
        )


@dataclass(frozen=True)
class ClosedDayCursor:
    """Selects documents dated after the target's latest day and before the run date.

    A legacy run stops at ``legacy_cutoff`` on the previous day instead of at the end of that day.
    """

    target: TableSpec
    legacy_cutoff: time = time.max

    def mark(self, target_state: TableState) -> date | None:
        return target_state.largest.get("datum")

    def probe(self, source: Source, run: Run, hwm: date | None) -> CursorPosition:
        return CursorPosition(run.day - ONE_DAY, hwm=hwm)

    def pending(
        self, source: Source, run: Run, position: CursorPosition
    ) -> Source | None:
        if not position.is_behind:
            return None
        if run.legacy:
            predicate = f"bizonylat_datum <= '{position.hi} {self.legacy_cutoff}'"
        else:
            predicate = before_day("bizonylat_datum", run.day)
        if position.hwm is not None:
            predicate += (
                f" AND {on_or_after_day('bizonylat_datum', position.hwm + ONE_DAY)}"
            )
        return filter_documents(source, predicate)


def _get_max_id(source: Source, table: str, column: str, hwm: int) -> int | None:
    """Return the source's maximum id, scanning only ids at or above the high-water mark.

    If there are none, fall back to a full scan, since the target may be ahead of the source.
    """
    max_id = source.where(table, f"{column} >= {hwm}").id_range(table, column).high
    return source.id_range(table, column).high if max_id is None else max_id
