"""Jobs that process the download and staging folders, run against snapshots stored in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from aeroclime.jobs import loading, reports, staging, weather
from aeroclime.jobs.ingest import (
    STATUS_COLUMNS,
    read_raw_reports,
    publish_ingest_status,
)
from aeroclime.measures import YEARS
from aeroclime.operators import staged
from aeroclime.plans.dataset import Dataset
from aeroclime.session import materialize
from aeroclime.sources import archives
from aeroclime.sources.staging import read_uniform_files


def check_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each downloaded file's name, gzip integrity and record count, and quarantine corrupt archives."""
    dataset = Dataset(spark, data_dir)
    archives_df = dataset.table("station_archives")
    files = archives_df.selectExpr(
        "file_name", "file_bytes", "bigint(octet_length(file_bytes)) AS n_bytes"
    )
    return loading.publish_damaged_archives(
        archives.verify_archives(files), dataset.new_folder("output")
    )


def load_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the valid archives for all stations and years into one typed table."""
    dataset = Dataset(spark, data_dir)
    return loading.load_archive_folder(
        spark, dataset.restore_archives(), dataset.new_folder("output")
    )


def archives_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw reports table from the download folder, with report IDs that are stable across reloads."""
    dataset = Dataset(spark, data_dir)
    return reports.load_reports(
        spark,
        dataset.restore_archives(),
        dataset.new_folder("data"),
        dataset.table("station_archives"),
    )


def reconcile_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile archives with raw reports by timestamp to find the station-years to refetch or reload."""
    dataset = Dataset(spark, data_dir)
    return reports.reconcile(
        dataset.raw(), dataset.restore_archives(), dataset.new_folder("output")
    )


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive status (saved, empty or failed) of each requested station-year."""
    dataset = Dataset(spark, data_dir)
    inputs = dataset.restore_inputs()
    status = publish_ingest_status(
        inputs.stations(), inputs.archives, dataset.new_folder("output")
    )
    return status.selectExpr(*STATUS_COLUMNS)


def scan_station_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records of requested station-years with intact archives into uncleaned string fields."""
    dataset = Dataset(spark, data_dir)
    archive_dir = dataset.restore_archives()
    status = publish_ingest_status(
        dataset.stations(), archive_dir, dataset.new_folder("output")
    )
    return read_raw_reports(status, archive_dir, ["station_order", "icao", "year"])


def stage_station_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the requested archives in an empty folder, one CSV file per airport and year, and read them back."""
    dataset = Dataset(spark, data_dir)
    inputs = dataset.restore_inputs()
    staging_dir = dataset.new_folder("staging")
    status = publish_ingest_status(
        inputs.stations(), inputs.archives, dataset.new_folder("output")
    )
    staging.stage_archives(status, inputs.archives, staging_dir)
    return read_uniform_files(spark, staging_dir)


def refresh_staging_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the staging folder in two runs, the second resuming where the first stopped, and list its files."""
    dataset = Dataset(spark, data_dir)
    inputs = dataset.restore_inputs()
    staging_dir = dataset.restore_staging()
    journal_dir = dataset.new_folder("journal")
    status = publish_ingest_status(inputs.stations(), inputs.archives, journal_dir)
    staging.StagingRefresh(status, inputs.archives, staging_dir, journal_dir).stage(
        YEARS[:1]
    )
    resumed_refresh = staging.StagingRefresh(
        status, inputs.archives, staging_dir, journal_dir
    )
    resumed_refresh.stage(YEARS)
    return resumed_refresh.inventory()


def check_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which staged files can be aggregated, and quarantine those with missing columns."""
    dataset = Dataset(spark, data_dir)
    return staging.validate_staged_files(
        dataset.table("staged_files"), dataset.new_folder("output")
    )


def compact_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the staged CSV files into one typed table, parsing each file with its own header."""
    dataset = Dataset(spark, data_dir)
    return staging.compact_staging(
        spark, dataset.restore_staging(), dataset.new_folder("output")
    )


def hourly_from_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means per airport and UTC hour from the existing staged files, and write the hourly table."""
    dataset = Dataset(spark, data_dir)
    output_dir = dataset.new_folder("output")
    means = staged.hourly_means(
        staging.read_staged_rows(spark, dataset.restore_staging(), output_dir)
    )
    return weather.publish_hourly(materialize(means), output_dir)


def hourly_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job end to end, from reference CSVs and archives via the existing staging folder to sorted CSV."""
    dataset = Dataset(spark, data_dir)
    inputs = dataset.restore_inputs()
    staging_dir = dataset.restore_staging()
    return weather.run_hourly_job(
        inputs, staging_dir, dataset.new_folder("output"), numbered=True
    )


def daily_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job end to end, from reference CSVs and archives to sorted CSV."""
    dataset = Dataset(spark, data_dir)
    return weather.run_daily_job(
        dataset.restore_inputs(), dataset.new_folder("output"), numbered=True
    )


def weather_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly and daily tables in one run and return the run's totals."""
    dataset = Dataset(spark, data_dir)
    return weather.run_both_jobs(dataset.restore_inputs(), dataset.new_folder("output"))


def corrected_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly and daily tables from the archives using the corrected rules, and return the daily table."""
    dataset = Dataset(spark, data_dir)
    _, daily = weather.run_corrected_job(
        dataset.restore_inputs(), dataset.new_folder("output")
    )
    return daily
