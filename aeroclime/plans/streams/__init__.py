"""Queries that backfill the streaming jobs from a data directory over several runs and return their output tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aeroclime.operators.corrected import format_hourly_table
from aeroclime.operators.decoding import build_catalog_lookup
from aeroclime.plans.dataset import Dataset
from aeroclime.sources.folders import unpack_files
from aeroclime.sources.stored import VersionedTable
from aeroclime.streaming import ingest, rollups, sessions
from aeroclime.streaming.runner import backfill, split_by_arrival

BACKFILL_RUNS = 3


def _run_backfill(
    dataset: Dataset,
    table_name: str,
    start_query: Callable[..., StreamingQuery],
    *args: object,
) -> str:
    """Backfill a new stream, started as `start_query(df, *args, stream_dir)`, from a table and return its directory."""
    stream_dir = dataset.new_folder("stream")
    backfill(
        dataset.table(table_name),
        table_name,
        f"{stream_dir}/inbox",
        lambda df: start_query(df, *args, stream_dir),
        BACKFILL_RUNS,
    )
    return stream_dir


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode archives as they arrive and return the daily inventory of their records."""
    dataset = Dataset(spark, data_dir)
    archive_dir = dataset.new_folder("archives")
    stream_dir = dataset.new_folder("stream")
    for batch in split_by_arrival(
        dataset.table("station_archives"), "landed_at", BACKFILL_RUNS
    ):
        unpack_files(batch, "file_bytes", archive_dir)
        ingest.watch_archives(spark, archive_dir, stream_dir)
    return ingest.read_inventory(spark, stream_dir)


def stream_record_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the record feed into a typed, deduplicated table of valid records."""
    dataset = Dataset(spark, data_dir)
    stations = build_catalog_lookup(dataset.table("station_catalog"))
    stream_dir = _run_backfill(
        dataset, "record_feed", ingest.start_record_feed, stations
    )
    return VersionedTable(spark, f"{stream_dir}/feed_records").read()


def stream_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected hourly means of the reports that arrived within a day."""
    dataset = Dataset(spark, data_dir)
    stream_dir = _run_backfill(
        dataset,
        "raw_observations",
        rollups.start_hourly_means,
        dataset.station_lookup(with_zones=False),
    )
    return format_hourly_table(VersionedTable(spark, f"{stream_dir}/means").read())


def stream_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected daily extremes, including all late-arriving reports."""
    dataset = Dataset(spark, data_dir)
    stream_dir = _run_backfill(
        dataset,
        "raw_observations",
        rollups.start_daily_extremes,
        dataset.station_lookup(with_zones=True),
    )
    return VersionedTable(spark, f"{stream_dir}/extremes").read()


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observed conditions for each station."""
    stream_dir = _run_backfill(
        Dataset(spark, data_dir), "raw_observations", rollups.start_latest_conditions
    )
    return VersionedTable(spark, f"{stream_dir}/conditions").read()


def stream_delivery_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's deliveries, closing a session after more than six hours of inactivity."""
    stream_dir = _run_backfill(
        Dataset(spark, data_dir), "raw_observations", sessions.start_delivery_sessions
    )
    return sessions.read_delivery_sessions(spark, stream_dir)
