"""Data quality checks on the time series of all stations."""

from pyspark.sql import DataFrame, SparkSession

from aeroclime.jobs.reports import run_quality_checks
from aeroclime.operators import quality
from aeroclime.plans.dataset import Dataset


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps longer than three hours, which cause missing hours and incomplete days."""
    return quality.find_reporting_gaps(Dataset(spark, data_dir).raw())


def station_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each station's position history, since relocation can cause a discontinuity or change its time zone."""
    return quality.build_position_history(Dataset(spark, data_dir).raw())


def implausible_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that are impossible or flagged as suspect and would distort the daily extremes."""
    return quality.find_implausible_values(Dataset(spark, data_dir).raw())


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that differ from both the previous and next reading by more than eight degrees."""
    return quality.temperature_spikes(Dataset(spark, data_dir).raw())


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a station reports the same temperature for at least 12 hours."""
    return quality.stuck_sensor_runs(Dataset(spark, data_dir).raw())


def quality_control_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections, quarantine suspect values for review and publish the cleaned reports."""
    dataset = Dataset(spark, data_dir)
    return run_quality_checks(dataset.raw(), dataset.new_folder("output"))
