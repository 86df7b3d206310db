"""Jobs that populate, refresh and compact the staging folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aeroclime.jobs.ingest import read_raw_reports
from aeroclime.operators import classic, staged
from aeroclime.operators.frames import with_column_exprs
from aeroclime.session import materialize
from aeroclime.sources import staging
from aeroclime.sources.fileio import Folder
from aeroclime.sources.folders import list_files
from aeroclime.sources.outputs import get_latest_complete_run, publish_table
from aeroclime.sources.stored import VersionedTable


def stage_archives(status: DataFrame, archive_dir: str, staging_dir: str) -> None:
    """Decode, clean and deduplicate the station-years marked as staged in `status`, writing one file for each."""
    station_years = status.filter("staged")
    passthrough_cols = ["icao", "year", "n_records"]
    reports = classic.clean_reports(
        read_raw_reports(station_years, archive_dir, passthrough_cols), passthrough_cols
    )
    staging.write_files(
        classic.format_reports(classic.drop_duplicate_readings(reports)),
        station_years,
        staging_dir,
    )


def validate_staged_files(file_contents: DataFrame, output_dir: str) -> DataFrame:
    """Validate staged files, publish `unreadable_files` and return the status of every file."""
    file_status = materialize(staged.validate_files(file_contents))
    publish_table(
        file_status.filter("status = 'unreadable'"), f"{output_dir}/unreadable_files"
    )
    return file_status


def read_staged_rows(
    spark: SparkSession, staging_dir: str, output_dir: str
) -> DataFrame:
    """Publish `unreadable_files` and return the typed rows of the valid staged files."""
    headers = staged.validate_files(staging.read_headers(spark, staging_dir))
    publish_table(
        headers.filter("status = 'unreadable'"), f"{output_dir}/unreadable_files"
    )
    return staged.parse_staged_rows(staging.read_texts(spark, staging_dir))


def compact_staging(
    spark: SparkSession, staging_dir: str, output_dir: str
) -> DataFrame:
    """Compact the small staged files into the Parquet table `staged_reports` and return it."""
    rows = read_staged_rows(spark, staging_dir, output_dir)
    return publish_table(rows, f"{output_dir}/staged_reports")


class StagingRefresh:
    """An incremental refresh of a staging folder that can be resumed across runs.

    The journal records the folder's file listing before the first run and the source archive of each completed file.
    Later runs with the same journal process only pending or changed files.
    """

    def __init__(
        self, status: DataFrame, archive_dir: str, staging_dir: str, journal_dir: str
    ):
        self.spark = status.sparkSession
        self.archive_dir = archive_dir
        self.staging_dir = staging_dir
        self.units = with_column_exprs(
            status.filter("staged"), staged_name=staging.STAGED_NAME
        )
        self.finished = VersionedTable(self.spark, f"{journal_dir}/finished")
        Folder(staging_dir).make()
        snapshot_path = get_latest_complete_run(f"{journal_dir}/before")
        if snapshot_path:
            self.before = self.spark.read.parquet(snapshot_path)
        else:
            self.before = publish_table(
                list_files(self.spark, staging_dir), f"{journal_dir}/before"
            )

    def _entries(self, station_years: DataFrame) -> DataFrame:
        """Build journal entries linking the current version of each archive to that of its staged file."""
        files = list_files(self.spark, self.staging_dir).toDF(
            "staged_name", "staged_bytes", "staged_ns"
        )
        return station_years.selectExpr(
            "staged_name", "file_name", "n_bytes", "modified_ns"
        ).join(files, "staged_name")

    def stage(self, years: Sequence[int]) -> int:
        """Stage the missing or stale station-years in `years` and return their count."""
        station_years = self.units.filter(self.units.year.isin(list(years)))
        entries = self._entries(station_years)
        up_to_date = entries.join(
            self.finished.read_around(entries), entries.columns, "left_semi"
        )
        pending = materialize(
            station_years.join(up_to_date, "staged_name", "left_anti")
        )
        n_pending = pending.count()
        if n_pending:
            stage_archives(pending, self.archive_dir, self.staging_dir)
        if n_pending or not self.finished.version():
            self.finished.add(self._entries(pending))
        return n_pending

    def inventory(self) -> DataFrame:
        """List every file in the staging folder with its outcome ('added', 'replaced' or 'kept') and valid row count."""
        files = staged.validate_files(staging.read_texts(self.spark, self.staging_dir))
        written = (
            self.finished.read()
            .selectExpr("staged_name AS file_name", "true AS written")
            .distinct()
        )
        preexisting = self.before.selectExpr("file_name", "true AS existed")
        outcome_expr = "CASE WHEN written AND existed THEN 'replaced' WHEN written THEN 'added' ELSE 'kept' END AS outcome"
        flagged_files = files.join(written, "file_name", "left").join(
            preexisting, "file_name", "left"
        )
        return flagged_files.selectExpr("file_name", outcome_expr, "n_rows")
