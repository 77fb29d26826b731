"""Command-line interface. Exits with 0 on success, 1 on failure and 2 on invalid arguments."""

from __future__ import annotations

import csv
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeferry import jobs
from storeferry.config import Config
from storeferry.functions.dates import parse_day
from storeferry.plans.corrections import CurrentLines, apply_corrections
from storeferry.plans.cursors import Run
from storeferry.plans.feeds import MASTER_FEEDS
from storeferry.plans.master_changes import align_target
from storeferry.plans.recovery import resync
from storeferry.plans.sync import DEFAULT_WORKERS, SyncError, sync, get_sync_status
from storeferry.quality.drift import detect_target_drift
from storeferry.session import build_session
from storeferry.sources.files import Folder, scratch_scope
from storeferry.streaming.arrivals import LandingZone

# Each command validates its arguments and returns a deferred action, so invalid input fails
# before a Spark session is started.
SparkAction = Callable[[SparkSession], object]


def main(argv: Sequence[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    try:
        action = args.command(args)
    except ValueError as error:
        parser.error(str(error))
    if action:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger(__package__).setLevel(logging.INFO)
        try:
            with scratch_scope():
                action(build_session())
        except SyncError as sync_error:
            print(sync_error, file=sys.stderr)
            return 1
    return 0


def _sync(args: Namespace) -> SparkAction:
    """Load new rows into the warehouse; given a date range, also backfill its receipts."""
    if args.start is None:
        run_config = Run(args.as_of, recover=args.recover, legacy=args.legacy)
    elif args.end is None:
        raise ValueError("give both a start and an end date, or neither")
    else:
        run_config = Run.dated(args.start, args.end, args.as_of, args.legacy)
    return lambda spark: sync(
        *args.config.open(spark), run_config, args.config.feeds, args.workers
    )


def _status(args: Namespace) -> SparkAction:
    """Show which feeds are behind their source."""
    config = args.config
    return lambda spark: _output_result(
        get_sync_status(*config.open(spark), Run(args.as_of), config.feeds)
    )


def _drift(args: Namespace) -> SparkAction:
    """Show the days and id ranges in which a target differs from the source."""

    def action(spark: SparkSession) -> None:
        drift_df = detect_target_drift(
            *args.config.open(spark), Run(args.as_of), args.config.feeds
        )
        _output_result(drift_df.sort("feed", F.desc("datum"), "first_id"), args.output)

    return action


def _resync(args: Namespace) -> SparkAction:
    """Backfill master data rows skipped by the cursors, optionally deleting stale rows."""
    resync_feed = align_target if args.delete else resync

    def action(spark: SparkSession) -> None:
        for feed in MASTER_FEEDS:
            if feed in args.config.feeds:
                resync_feed(*args.config.open(spark), feed)

    return action


def _correct(args: Namespace) -> SparkAction:
    """Update the latest line states, the daily turnover and the restated logistics totals."""
    return lambda spark: apply_corrections(
        args.config.open_source(spark), Folder(spark, args.tables), Run(args.as_of).day
    )


def _run(args: Namespace) -> SparkAction:
    """Run a report, audit or model."""
    job = _get_job(args.job, jobs.batch_jobs())
    settings = dict(setting.partition("=")[::2] for setting in args.set)
    if args.period:
        settings["period"] = ",".join(args.period)
    if args.tables:
        settings["output_dir"] = args.tables
    elif "output_dir" in jobs.parameters(job):
        raise ValueError(f"{args.job} stores tables; name their folder with --tables")
    job_kwargs = jobs.arguments(job, settings)

    def action(spark: SparkSession) -> None:
        source = args.config.open_source(spark)
        if args.corrected:
            source = source.with_current_lines(
                CurrentLines(Folder(spark, args.corrected)).read()
            )
        _output_result(
            job(spark, Run(args.as_of).view(source), **job_kwargs), args.output
        )

    return action


def _stream(args: Namespace) -> SparkAction:
    """Ingest the available files from a landing folder into a table, then stop."""
    job = _get_job(args.job, jobs.stream_jobs())

    def action(spark: SparkSession) -> None:
        lookups = (
            [args.config.open_source(spark)] if "source" in jobs.parameters(job) else []
        )
        job(
            LandingZone(args.landing, args.files_per_batch),
            Folder(spark, args.table),
            *lookups,
        )

    return action


def _jobs(args: Namespace) -> None:
    """List the jobs available to run and stream, with a summary of each."""
    for name, job in (jobs.batch_jobs() | jobs.stream_jobs()).items():
        print(f"{name}\n    {jobs.get_job_summary(job)}")


def _parser() -> ArgumentParser:
    date_kwargs = {"type": _as_argparse_type(parse_day), "metavar": "YYYY.MM.DD"}
    config_parser = ArgumentParser(add_help=False)
    config_parser.add_argument(
        "--config", required=True, type=_as_argparse_type(Config.load), metavar="FILE"
    )
    as_of_parser = ArgumentParser(add_help=False, parents=[config_parser])
    as_of_parser.add_argument("--as-of", **date_kwargs, help="act as on this day")
    output_parser = ArgumentParser(add_help=False, parents=[as_of_parser])
    output_parser.add_argument(
        "--output", help="a new Parquet folder, instead of printing CSV"
    )

    parser = ArgumentParser(prog=__package__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser

    command = add_command("sync", _sync, as_of_parser)
    command.add_argument(
        "start", nargs="?", help="the first day to recover, YYYY.MM.DD"
    )
    command.add_argument("end", nargs="?", help="the last day to recover")
    modes = command.add_mutually_exclusive_group()
    modes.add_argument(
        "--recover", action="store_true", help="fill gaps in the daily window too"
    )
    modes.add_argument(
        "--legacy", action="store_true", help="use the previous loader's rules"
    )
    command.add_argument(
        "--workers", type=int, default=DEFAULT_WORKERS, help="feeds at a time"
    )

    add_command("status", _status, as_of_parser)
    add_command("drift", _drift, output_parser)
    command = add_command("resync", _resync, config_parser)
    command.add_argument(
        "--delete", action="store_true", help="follow updates and deletions too"
    )

    command = add_command("correct", _correct, as_of_parser)
    command.add_argument("tables", help="the folder of the corrected tables")

    command = add_command("run", _run, output_parser)
    command.add_argument("job", help="for example reports.sales.receipt_totals")
    command.add_argument(
        "--period", nargs=2, metavar="YYYY.MM.DD", help="its first and last day"
    )
    command.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    command.add_argument(
        "--tables", help="the folder for the tables that the job stores"
    )
    command.add_argument(
        "--corrected", help="take the latest line states from this folder"
    )

    command = add_command("stream", _stream, config_parser)
    command.add_argument("job", help="for example streaming.receipts.append_deliveries")
    command.add_argument("landing", help="the folder in which files arrive")
    command.add_argument("table", help="the folder of the job's table and checkpoint")
    command.add_argument("--files-per-batch", type=int)

    add_command("jobs", _jobs)
    return parser


def _as_argparse_type(parse: Callable[[str], object]) -> Callable[[str], object]:
    """Wrap ``parse`` so argparse reports its error message instead of a generic one."""

    def convert(text: str) -> object:
        try:
            return parse(text)
        except (OSError, ValueError) as error:
            raise ArgumentTypeError(str(error)) from None

    return convert


def _get_job(name: str, available_jobs: dict[str, jobs.Job]) -> jobs.Job:
    if name not in available_jobs:
        raise ValueError(
            f"this command has no job named {name!r}; see '{__package__} jobs'"
        )
    return available_jobs[name]


def _output_result(df: DataFrame, output_path: str | None = None) -> None:
    """Write Parquet to ``output_path``, or print CSV to stdout if no path is given.

    Printing fetches one partition at a time, so large results can be output in full.
    """
    if output_path:
        df.write.parquet(output_path)
    else:
        writer = csv.writer(sys.stdout, lineterminator="\n")
        writer.writerow(df.columns)
        string_df = df.select(*(df[name].cast("string") for name in df.columns))
        writer.writerows(string_df.toLocalIterator())
