"""Run an incremental sync: probe all cursors, load the feeds in order and log the results."""

from __future__ import annotations

import logging
import time
from collections import deque
from collections.abc import Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from itertools import islice

from pyspark.sql import DataFrame

from storeferry.plans.cursors import Cursor, CursorPosition, Run
from storeferry.plans.feeds import ALL_FEEDS, Feed, LoadContext, SharedSources
from storeferry.schemas import DATE, DOUBLE, LONG, STRING, make_schema
from storeferry.session import JobPool, create_small_df
from storeferry.sources.backoffice import Source
from storeferry.sources.tables import StagedLoad, TableSpec
from storeferry.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_WORKERS = 6

SYNC_LOG = TableSpec(
    "sync_log",
    make_schema(
        run_day=DATE,
        feed=STRING,
        status=STRING,
        rows_appended=LONG,
        rows_total=LONG,
        window_start=DATE,
        window_end=DATE,
        seconds=DOUBLE,
        error=STRING,
    ),
    needs_runs=True,
)

_STATUS_SCHEMA = make_schema(
    feed=STRING, hwm_id=LONG, hi_id=LONG, hwm_date=DATE, hi_date=DATE, state=STRING
)


@dataclass
class FeedResult:
    """Result of loading a feed. ``status`` is ``loaded``, ``empty``, ``failed`` or ``not_run``."""

    feed: str
    rows_before: int | None
    status: str = "not_run"
    rows_appended: int = 0
    position: CursorPosition | None = None
    seconds: float = 0.0
    error: Exception | None = None

    @property
    def rows_total(self) -> int | None:
        """Row count after the load, or None for unreachable and (uncounted) database targets."""
        return (
            None if self.rows_before is None else self.rows_before + self.rows_appended
        )

    @contextmanager
    def recording(self) -> Iterator[None]:
        """Add a step's duration to ``seconds`` and store any exception instead of raising it."""
        start_time = time.monotonic()
        try:
            yield
        except Exception as error:
            self.error = error
        finally:
            self.seconds += time.monotonic() - start_time


@dataclass(frozen=True)
class RunReport:
    run_no: int
    run: Run
    results: Sequence[FeedResult]

    @property
    def failure(self) -> FeedResult | None:
        return next(
            (result for result in self.results if result.status == "failed"), None
        )


class SyncError(RuntimeError):
    """Raised when a feed fails. Earlier feeds stay loaded; ``report`` has the details."""

    def __init__(self, report: RunReport):
        failure = report.failure
        super().__init__(
            f"run {report.run_no} stopped at {failure.feed}: {failure.error}"
        )
        self.report = report


def sync(
    source: Source,
    warehouse: Warehouse,
    run: Run,
    feeds: Sequence[Feed] = ALL_FEEDS,
    workers: int = DEFAULT_WORKERS,
) -> RunReport:
    """Append each feed's new rows to its target and record the run in the ``sync_log`` table.

    Each delta is staged and then published in full, in the order of ``feeds``. The first failure
    stops the run and raises ``SyncError``: earlier feeds stay loaded, later targets are left
    untouched, and a rerun resumes from the failed feed.

    Up to ``workers`` deltas are staged concurrently so that small feeds do not leave the cluster
    idle. With one worker, a feed starts only after the previous one is published.
    """
    _validate_feed_order(feeds)
    source = run.view(source)
    specs = [SYNC_LOG, *(feed.target for feed in feeds)]
    run_no = 1 + max(warehouse.table(spec).last_run() for spec in specs)
    probes = _SyncStateProbes(source, warehouse, run, feeds)
    report = RunReport(
        run_no, run, [FeedResult(feed.name, probes.rows(feed)) for feed in feeds]
    )

    def stage_feed(feed: Feed, result: FeedResult) -> StagedLoad:
        with result.recording():
            context = probes.load(feed)
            result.position = context.position
            if (delta_df := feed.delta(source, context)) is not None:
                return context.stage(delta_df, run_no)
        return StagedLoad()

    with JobPool(source.spark, workers) as pool:
        futures = (
            pool.submit(stage_feed, *args) for args in zip(feeds, report.results)
        )
        _publish_in_order(futures, report, workers)

    log_df = create_small_df(
        source.spark, (_build_log_row(run, r) for r in report.results), SYNC_LOG.schema
    )
    try:
        warehouse.table(SYNC_LOG).append(log_df.coalesce(1), run_no)
    finally:
        # The log write may fail for the same reason as a feed; the feed's error takes precedence.
        if report.failure:
            raise SyncError(report) from report.failure.error
    return report


def get_sync_status(
    source: Source, warehouse: Warehouse, run: Run, feeds: Sequence[Feed] = ALL_FEEDS
) -> DataFrame:
    """Report whether each target is ``behind``, ``current`` or ``ahead`` for ``run``.

    This is read-only. Feeds that use another feed's cursor are omitted.
    """
    cursor_owners = [feed for feed in feeds if feed.cursor.target is feed.target]
    probes = _SyncStateProbes(run.view(source), warehouse, run, cursor_owners)
    rows = []
    for feed in cursor_owners:
        position = probes.load(feed).position
        bounds = (position.hwm, position.hi)
        nulls = (None, None)
        id_and_date_bounds = (
            (*nulls, *bounds) if isinstance(position.hi, date) else (*bounds, *nulls)
        )
        rows.append((feed.name, *id_and_date_bounds, position.state))
    return create_small_df(source.spark, rows, _STATUS_SCHEMA)


def read_sync_log(warehouse: Warehouse) -> DataFrame:
    """Return one row per run and feed, with its status, row counts, duration and error."""
    return warehouse.table(SYNC_LOG).read_with_runs()


class _SyncStateProbes:
    """Snapshot of all target states and cursor positions, taken before any load.

    Probes are small, latency-bound jobs, so they run concurrently. Each cursor is probed once,
    so feeds that share it get the same range. Probe errors are deferred until the feed is loaded.
    """

    def __init__(
        self, source: Source, warehouse: Warehouse, run: Run, feeds: Sequence[Feed]
    ):
        self._warehouse = warehouse
        self._run = run
        self._shared = SharedSources()
        cursors = dict.fromkeys(feed.cursor for feed in feeds)
        specs = dict.fromkeys(owner.target for owner in (*feeds, *cursors))
        with JobPool(source.spark) as pool:
            self._states = {s: pool.submit(warehouse.table(s).state) for s in specs}
            self._positions = {c: pool.submit(self._probe, c, source) for c in cursors}

    def rows(self, feed: Feed) -> int | None:
        state_future = self._states[feed.target]
        return None if state_future.exception() else state_future.result().rows

    def load(self, feed: Feed) -> LoadContext:
        position = self._positions[feed.cursor].result()
        state = self._states[feed.target].result()
        return LoadContext(
            self._run, position, self._warehouse.table(feed.target), state, self._shared
        )

    def _probe(self, cursor: Cursor, source: Source) -> CursorPosition:
        return cursor.probe(
            source, self._run, cursor.mark(self._states[cursor.target].result())
        )


def _publish_in_order(
    futures: Iterator[Future[StagedLoad]], report: RunReport, max_in_flight: int
) -> None:
    """Publish staged loads in feed order, with at most ``max_in_flight`` pending at a time.

    ``futures`` is lazy: advancing it submits the next feed's staging job.
    """
    in_flight = deque(islice(futures, max_in_flight))
    for result in report.results:
        staged = in_flight.popleft().result()
        with result.recording():
            staged.publish()
        if result.error:
            result.status = "failed"
            log.error("run %d: %s failed", report.run_no, result.feed)
            break
        result.status, result.rows_appended = (
            "loaded" if staged.count else "empty"
        ), staged.count
        log.info(
            "run %d: %s appended %d rows", report.run_no, result.feed, staged.count
        )
        in_flight.extend(islice(futures, 1))
    for future in in_flight:
        future.result().discard()


def _validate_feed_order(feeds: Sequence[Feed]) -> None:
    for index, feed in enumerate(feeds):
        if any(earlier.target is feed.cursor.target for earlier in feeds[:index]):
            raise ValueError(f"{feed.name} must load before {feed.cursor.target.name}")


def _build_log_row(run: Run, result: FeedResult) -> tuple:
    window = result.position and result.position.window
    error = result.error and f"{type(result.error).__name__}: {result.error}"
    return (
        run.day,
        result.feed,
        result.status,
        result.rows_appended,
        result.rows_total,
        window and window.start,
        window and window.end,
        result.seconds,
        error,
    )
