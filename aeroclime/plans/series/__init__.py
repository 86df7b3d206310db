"""Time series at regular hourly intervals."""

from pyspark.sql import DataFrame, SparkSession

from aeroclime.operators import series
from aeroclime.plans.dataset import Dataset


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each airport's hourly temperature across gaps of up to six hours."""
    return series.fill_temperature_gaps(Dataset(spark, data_dir).airport_hours())


def hourly_rolling_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour statistics and the three-hour pressure change per airport and hour."""
    return series.compute_rolling_statistics(Dataset(spark, data_dir).airport_hours())


def conditions_on_the_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's conditions as of the start of every hour, using the latest preceding report."""
    return series.conditions_on_the_hour(Dataset(spark, data_dir).raw())
