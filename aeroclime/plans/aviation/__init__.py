"""Aviation queries: visibility, flight categories, wind and precipitation."""

from pyspark.sql import DataFrame, SparkSession

from aeroclime.operators import aviation
from aeroclime.plans.dataset import Dataset


def low_visibility_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's episodes of visibility below 1 km, with their duration and minimum visibility."""
    return aviation.low_visibility_episodes(Dataset(spark, data_dir).raw())


def flight_category_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours in each of the four flight categories per airport and month."""
    return aviation.flight_category_hours(Dataset(spark, data_dir).airport_reports())


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's wind distribution by direction and speed."""
    return aviation.compute_wind_rose(Dataset(spark, data_dir).raw())


def hourly_vector_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average wind per station and hour, using the vector mean to preserve direction."""
    return aviation.compute_hourly_vector_wind(Dataset(spark, data_dir).raw())


def daily_precipitation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum precipitation per airport and local day, without mixing or double counting accumulation periods."""
    return aviation.compute_daily_precipitation(
        Dataset(spark, data_dir).zoned_reports()
    )
