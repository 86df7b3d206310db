"""Command-line interface: `python -m aeroclime <command>`."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from aeroclime.functions.times import US_DST_SEASONS
from aeroclime.jobs import loading, reports, staging, weather
from aeroclime.jobs.ingest import publish_ingest_status
from aeroclime.jobs.inputs import InputFolder
from aeroclime.measures import YEARS
from aeroclime.operators.decoding import build_catalog_lookup
from aeroclime.plans.catalog import discover_queries
from aeroclime.plans.dataset import Dataset
from aeroclime.session import build_session
from aeroclime.sources.outputs import publish_table
from aeroclime.streaming import ingest, rollups, sessions
from aeroclime.streaming.runner import await_termination, read_inbox_stream

FOLDER_ARG_HELP = {
    "input": "folder with the CSV lists, the zone tables and the download folder 'archives'",
    "archives": "download folder of gzip archives",
    "staging": "staging folder of CSV files per airport and year",
    "inbox": "folder in which Parquet files of new rows land",
    "data": "data folder of Parquet tables",
    "output": "folder for the results",
}


def _run_hourly(spark: SparkSession, given: argparse.Namespace) -> None:
    """Stage the requested archives and write the classic hourly table."""
    weather.run_hourly_job(
        InputFolder(spark, given.input), given.staging, given.output, given.years
    )


def _run_daily(spark: SparkSession, given: argparse.Namespace) -> None:
    """Write the classic daily table from the requested archives."""
    weather.run_daily_job(
        InputFolder(spark, given.input), given.output, given.years, given.dst
    )


def _run_both(spark: SparkSession, given: argparse.Namespace) -> None:
    """Write both classic tables in one run and print its totals."""
    weather.run_both_jobs(
        InputFolder(spark, given.input), given.output, given.years, given.dst
    ).show(vertical=True)


def _corrected(spark: SparkSession, given: argparse.Namespace) -> None:
    """Write both tables using the corrected rules."""
    weather.run_corrected_job(
        InputFolder(spark, given.input), given.output, given.years
    )


def _run_refresh(spark: SparkSession, given: argparse.Namespace) -> None:
    """Restage only the airport-years whose archives changed since the last refresh with this output folder."""
    inputs = InputFolder(spark, given.input)
    status_df = publish_ingest_status(
        inputs.stations(), inputs.archives, given.output, given.years
    )
    refresh = staging.StagingRefresh(
        status_df, inputs.archives, given.staging, f"{given.output}/journal"
    )
    for year in given.years:
        print(f"{year}: {refresh.stage([year])} files staged")
    publish_table(refresh.inventory(), f"{given.output}/staging_inventory")


def _run_compact(spark: SparkSession, given: argparse.Namespace) -> None:
    """Compact the staged CSV files into one Parquet table."""
    staging.compact_staging(spark, given.staging, given.output)


def _run_load(spark: SparkSession, given: argparse.Namespace) -> None:
    """Load the archives of all stations into one typed table."""
    loading.load_archive_folder(spark, given.archives, given.output)


def _run_reports(spark: SparkSession, given: argparse.Namespace) -> None:
    """Load the archives into a data folder's raw reports table, which the named queries read."""
    reports.load_reports(spark, given.archives, given.data)


def _run_check(spark: SparkSession, given: argparse.Namespace) -> None:
    """Publish the raw reports with suspect values removed, and publish those values separately for review."""
    reports.run_quality_checks(Dataset(spark, given.data).raw(), given.output)


def _run_reconcile(spark: SparkSession, given: argparse.Namespace) -> None:
    """Reconcile the download folder with the raw reports."""
    reports.reconcile(Dataset(spark, given.data).raw(), given.archives, given.output)


def _run_watch(spark: SparkSession, given: argparse.Namespace) -> None:
    """Decode archives as they land in the download folder."""
    ingest.watch_archives(spark, given.archives, given.output, given.interval)


def _run_stream(spark: SparkSession, given: argparse.Namespace) -> None:
    """Incrementally update one table from the reports or record lines that land in the inbox."""
    dataset = Dataset(spark, given.data)
    options = {"folder": given.output, "interval": given.interval}
    stream_df = read_inbox_stream(
        spark,
        given.inbox,
        "record_feed" if given.table == "records" else "raw_observations",
    )
    if given.table == "records":
        await_termination(
            ingest.start_record_feed(
                stream_df,
                build_catalog_lookup(dataset.table("station_catalog")),
                **options,
            )
        )
    elif given.table == "hourly":
        stations = dataset.station_lookup(with_zones=False)
        await_termination(
            rollups.start_hourly_means(
                stream_df, stations, years=given.years, **options
            )
        )
    elif given.table == "daily":
        stations = dataset.station_lookup(with_zones=True)
        await_termination(
            rollups.start_daily_extremes(
                stream_df, stations, years=given.years, **options
            )
        )
    elif given.table == "latest":
        await_termination(rollups.start_latest_conditions(stream_df, **options))
    else:
        await_termination(sessions.start_delivery_sessions(stream_df, **options))


def _run_query(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run a named query on a data folder and write its result as Parquet."""
    publish_table(
        discover_queries()[given.name](spark, given.data),
        f"{given.output}/{given.name}",
    ).show()


COMMANDS = {
    "hourly": (_run_hourly, ["input", "staging", "output"]),
    "daily": (_run_daily, ["input", "output"]),
    "both": (_run_both, ["input", "output"]),
    "corrected": (_corrected, ["input", "output"]),
    "refresh": (_run_refresh, ["input", "staging", "output"]),
    "compact": (_run_compact, ["staging", "output"]),
    "load": (_run_load, ["archives", "output"]),
    "reports": (_run_reports, ["archives", "data"]),
    "check": (_run_check, ["data", "output"]),
    "reconcile": (_run_reconcile, ["archives", "data", "output"]),
    "watch": (_run_watch, ["archives", "output"]),
    "stream": (_run_stream, ["inbox", "data", "output"]),
    "query": (_run_query, ["data", "output"]),
}


def _parse_season(text: str) -> tuple[str, str]:
    start_date, end_date = (
        date.fromisoformat(day).isoformat() for day in text.split(":")
    )
    return start_date, end_date


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="aeroclime", description="Airport weather tables from station reports."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, folders) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        if name == "query":
            subparser.add_argument(
                "name",
                choices=sorted(discover_queries()),
                metavar="name",
                help="see the command 'list'",
            )
        if name == "stream":
            subparser.add_argument(
                "table", choices=["records", "hourly", "daily", "latest", "sessions"]
            )
        if name in ("watch", "stream"):
            subparser.add_argument(
                "--interval",
                help="such as '5 minutes'; without it, catch up once and stop",
            )
        if name in ("daily", "both"):
            dst_help = "the days of daylight saving, such as 2025-03-09:2025-11-02; default: the US ones of 2023 and 2024"
            subparser.add_argument(
                "--dst",
                type=_parse_season,
                nargs="+",
                default=US_DST_SEASONS,
                help=dst_help,
            )
        for folder in folders:
            subparser.add_argument(
                f"--{folder}", required=True, help=FOLDER_ARG_HELP[folder]
            )
        if "input" in folders or name == "stream":
            subparser.add_argument(
                "--years",
                type=int,
                nargs="+",
                default=YEARS,
                help="default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:34}{inspect.getdoc(query)}")
        return
    handler, _ = COMMANDS[args.command]
    handler(SparkSession.getActiveSession() or build_session(), args)
