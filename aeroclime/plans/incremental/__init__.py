"""Persisted tables built from an initial load and updated by incremental merges."""

from pyspark.sql import DataFrame, SparkSession

from aeroclime.jobs import merges
from aeroclime.operators import corrected
from aeroclime.plans.dataset import Dataset

IN_INITIAL_LOAD = "received_at < TIMESTAMP_NTZ '2024-01-01 00:00:00'"


def _split_initial_and_incremental(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    return reports.filter(IN_INITIAL_LOAD), reports.filter(f"NOT {IN_INITIAL_LOAD}")


def merge_late_reports_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving reports into the corrected hourly table and return each row with its change type."""
    dataset = Dataset(spark, data_dir)
    initial, incremental = _split_initial_and_incremental(dataset.airport_reports())
    table_dir = dataset.new_folder("hourly")
    initial_version = merges.merge_hourly(initial, table_dir).version()
    changes = merges.changes_since(
        merges.merge_hourly(incremental, table_dir),
        initial_version,
        ["icao", "utc_hour"],
    )
    return corrected.format_hourly_table(changes, "change")


def merge_late_reports_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving reports into the corrected daily table and return each row with its change type."""
    dataset = Dataset(spark, data_dir)
    initial, incremental = (
        corrected.daily_extremes(corrected.get_readings_with_local_date(batch))
        for batch in _split_initial_and_incremental(dataset.zoned_reports())
    )
    table_dir = dataset.new_folder("daily")
    initial_version = merges.merge_daily(initial, table_dir).version()
    return merges.changes_since(
        merges.merge_daily(incremental, table_dir), initial_version, ["date", "icao"]
    )


def apply_report_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert resent and corrected reports and return the current version of each report."""
    dataset = Dataset(spark, data_dir)
    initial, incremental = _split_initial_and_incremental(dataset.raw())
    table_dir = dataset.new_folder("reports")
    merges.merge_report_versions(initial, table_dir)
    return merges.merge_report_versions(incremental, table_dir).read()
