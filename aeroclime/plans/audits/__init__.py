"""Data quality audits: report coverage, and data loss and errors caused by the classic rules."""

from pyspark.sql import DataFrame, SparkSession

from aeroclime.operators import audits
from aeroclime.plans.dataset import Dataset


def station_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of hours covered by reports for each target station-year, including those with no reports."""
    dataset = Dataset(spark, data_dir)
    return audits.compute_station_year_coverage(dataset.raw(), dataset.stations())


def airport_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each target airport has weather data and, if not, which pipeline step drops it."""
    dataset = Dataset(spark, data_dir)
    return audits.airport_coverage(
        *dataset.airport_lists(), dataset.table("station_catalog"), dataset.raw()
    )


def measure_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, absent, malformed and missing-sentinel values per station-year and measure."""
    return audits.compute_measure_completeness(Dataset(spark, data_dir).raw())


def daily_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit reports dropped from the classic daily table due to invalid dates and missing or fractional offsets."""
    dataset = Dataset(spark, data_dir)
    return audits.audit_daily_losses(
        dataset.classic_reports(), dataset.classic_offsets()
    )


def local_time_error_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per time zone how often the fixed DST dates produce an incorrect local time or date."""
    dataset = Dataset(spark, data_dir)
    return audits.audit_local_time_errors(
        dataset.zoned_reports(), dataset.table("zone_offsets")
    )


def hourly_null_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit classic hourly means that are null only because of null propagation from a missing reading."""
    return audits.audit_hourly_null_losses(
        Dataset(spark, data_dir).classic_distinct_reports()
    )


def duplicate_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, resent and conflicting reports per station."""
    return audits.audit_duplicate_reports(Dataset(spark, data_dir).raw())
