"""Streaming ingestion and decoding of archives and record lines."""

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aeroclime.jobs.loading import (
    read_archive_observations,
    open_archive_table,
    get_empty_archive_keys,
    reload_archives,
)
from aeroclime.jobs.merges import insert_absent, open_time_partitioned_table
from aeroclime.measures import STATION_KEYS, WEATHER_FIELDS
from aeroclime.operators import decoding
from aeroclime.operators.lookup import Lookup
from aeroclime.session import materialize
from aeroclime.sources import archives
from aeroclime.sources.fileio import qualify_path
from aeroclime.sources.folders import list_files, repartition_by_size
from aeroclime.sources.stored import VersionedTable
from aeroclime.streaming.runner import FILE_SOURCE_OPTIONS, start_stream

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
FILE_VERSION_KEYS = ["file_name", "n_bytes", "modified_ms"]
INVENTORY_SCHEMA = """
    usaf string, wban string, year int, utc_date date, n_records bigint, min_temperature double,
    max_temperature double"""


def _ingest(files_df: DataFrame, archive_dir: str, folder: str) -> None:
    """Validate and load the file versions, identified by FILE_VERSION_KEYS, that are not yet in the ledger.

    The ledger is written last, so after a partial failure the files are reloaded and overwrite their own rows.
    """
    ledger = VersionedTable(
        files_df.sparkSession, f"{folder}/ledger", keys=["file_name"]
    )
    files_df = files_df.filter(archives.HAS_ARCHIVE_NAME)
    files_df = materialize(
        files_df.join(ledger.read(), FILE_VERSION_KEYS, "left_anti")
        if ledger.version()
        else files_df
    )
    if files_df.isEmpty():
        return
    status_df = materialize(
        archives.verify_archives(repartition_by_size(files_df), archive_dir)
    )
    records_table = open_archive_table(status_df, f"{folder}/landed_records")
    loaded_df = records_table.add(
        read_archive_observations(status_df, archive_dir),
        cleared=get_empty_archive_keys(status_df),
    )
    reload_archives(
        decoding.daily_inventory(loaded_df, archives.FILE_KEYS),
        status_df,
        f"{folder}/inventory",
    )
    ledger.add(status_df)


def watch_archives(
    spark: SparkSession,
    archive_dir: str,
    folder: str,
    interval: str | None = None,
    sweep_seconds: float = 3600,
) -> None:
    """Load each incoming archive into the `landed_records` and `inventory` tables, or quarantine it.

    Without an `interval`, process the backlog and return; otherwise run until stopped or a failure occurs. The file
    source emits each file name once and skips zero-byte files. A directory rescan, every `sweep_seconds` and at the
    end, picks up those files and any whose size or modification time changed, so repaired or updated downloads are
    reloaded.
    """
    write_lock = threading.Lock()

    def ingest(files_df: DataFrame) -> None:
        with write_lock:
            _ingest(files_df.toDF(*FILE_VERSION_KEYS), archive_dir, folder)

    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(**FILE_SOURCE_OPTIONS)
    )
    archives_df = reader.load(qualify_path(archive_dir), pathGlobFilter="*.gz")
    versions_df = archives_df.selectExpr(
        "substring_index(path, '/', -1)", "length", "unix_millis(modificationTime)"
    )
    query = start_stream(versions_df, ingest, folder, "archives", interval)
    is_terminated = False
    try:
        while not is_terminated:
            is_terminated = query.awaitTermination(sweep_seconds)
            ingest(
                list_files(spark, archive_dir).selectExpr(
                    "file_name", "n_bytes", "modified_ns DIV 1000000"
                )
            )
    finally:
        query.stop()


def read_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Read the daily inventory maintained by `watch_archives`. It is empty until an archive has been ingested."""
    inventory = VersionedTable(spark, f"{folder}/inventory")
    return (
        inventory.read()
        if inventory.version()
        else spark.createDataFrame([], INVENTORY_SCHEMA)
    )


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archives whose latest version `watch_archives` marked as damaged."""
    return (
        VersionedTable(spark, f"{folder}/ledger")
        .read()
        .filter("status = 'damaged'")
        .select(FILE_VERSION_KEYS)
    )


def start_record_feed(
    lines: DataFrame, stations: Lookup, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Decode and append valid lines to `feed_records`, and route the rest to `quarantined_lines`, skipping duplicates.

    Rows are deduplicated against the target table, within their arrival-time partition. Unlike stateful streaming
    deduplication, this needs neither unbounded state nor a watermark that would drop late lines.
    """

    def process_batch(batch_df: DataFrame) -> None:
        status_df = materialize(batch_df)
        decoded_df = decoding.decode_typed_records(
            status_df.filter("status = 'valid'"),
            ["line_id", *STATION_KEYS, "received_at"],
        )
        outputs = {
            "quarantined_lines": status_df.filter("status <> 'valid'"),
            "feed_records": decoded_df.select(
                "line_id",
                *STATION_KEYS,
                "utc_time",
                "received_at",
                *(f.name for f in WEATHER_FIELDS),
            ),
        }
        for table_name, output_df in outputs.items():
            table = open_time_partitioned_table(
                batch_df.sparkSession, f"{folder}/{table_name}", "received_at"
            )
            insert_absent(table, output_df, ["line_id"], "received_at")

    return start_stream(
        decoding.with_validation_status(lines, stations),
        process_batch,
        folder,
        "records",
        interval,
    )
