"""Match the requested station-years against the download folder and read the intact archives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from aeroclime.measures import YEARS
from aeroclime.operators.decoding import decode
from aeroclime.operators.frames import with_column_exprs, summarize
from aeroclime.operators.lookup import join_null_safe
from aeroclime.operators.stations import expand_station_years
from aeroclime.session import materialize
from aeroclime.sources import archives
from aeroclime.sources.folders import list_files, repartition_by_size
from aeroclime.sources.outputs import publish_table

STATUS_COLUMNS = (
    "station_order",
    "usaf",
    "wban",
    "icao",
    "year",
    "status",
    "reason",
    "n_records",
    "staged",
)
IS_SAVED = "status = 'saved'"


def build_download_list(
    stations_df: DataFrame, years: Sequence[int] = YEARS
) -> DataFrame:
    """Return one row per station-year with the file_name of its archive."""
    return with_column_exprs(
        expand_station_years(stations_df, years), file_name=archives.ARCHIVE_NAME
    )


def publish_ingest_status(
    stations_df: DataFrame,
    archive_dir: str,
    output_dir: str,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Verify each requested station-year's archive, then publish and return the `ingest_status` table.

    The status is 'saved', 'empty' or 'failed', with a failure reason of 'absent' or 'damaged'. `staged` flags the
    saved station-year used as the source of its airport's hourly series. Unrequested archives are never opened. The
    table contains `STATUS_COLUMNS` plus each archive's file_name, n_bytes and modified_ns.
    """
    files_df = list_files(stations_df.sparkSession, archive_dir)
    station_years_df = materialize(
        build_download_list(stations_df, years).join(files_df, "file_name", "left")
    )
    verification_df = with_column_exprs(
        materialize(
            archives.verify_archives(
                repartition_by_size(station_years_df),
                archive_dir,
                is_archive="n_bytes IS NOT NULL",
            )
        ),
        status="CASE status WHEN 'sound' THEN 'saved' WHEN 'empty' THEN 'empty' ELSE 'failed' END",
        reason="CASE status WHEN 'ignored' THEN 'absent' WHEN 'damaged' THEN 'damaged' END",
        n_records="coalesce(n_records, 0)",
    )
    last_saved_df = summarize(
        verification_df.filter(IS_SAVED),
        ["icao", "year"],
        "max(station_order) AS last_saved",
    )
    status_df = join_null_safe(verification_df, last_saved_df, ["icao", "year"], "left")
    status_df = with_column_exprs(status_df, staged="station_order <=> last_saved")
    columns = [*STATUS_COLUMNS, "file_name", "n_bytes", "modified_ns"]
    return publish_table(status_df.selectExpr(*columns), f"{output_dir}/ingest_status")


def read_raw_reports(
    status_df: DataFrame, archive_dir: str, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Decode the records of the saved station-years in `status_df` into string columns, keeping `passthrough_cols`.

    Each record is assigned to its source file's station and year, regardless of the IDs and date in the record.
    """
    return decode(
        archives.read_lines(status_df.filter(IS_SAVED), archive_dir, passthrough_cols),
        passthrough_cols,
    )
