"""Climate summaries for the target airports, built on the corrected tables."""

from pyspark.sql import DataFrame, SparkSession

from aeroclime.operators import climate
from aeroclime.operators.stations import get_airport_countries
from aeroclime.plans.dataset import Dataset


def monthly_climate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each airport's climate by month, including frost days and heating and cooling degree days."""
    return climate.compute_monthly_summary(Dataset(spark, data_dir).airport_days())


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's typical temperature and wind by calendar month and local hour."""
    return climate.compute_diurnal_profile(
        Dataset(spark, data_dir).local_airport_hours()
    )


def daily_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily temperature anomalies relative to each airport's monthly baseline."""
    return climate.compute_temperature_anomalies(
        Dataset(spark, data_dir).airport_days()
    )


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 2024 with 2023 per airport and month, using only days observed in both years."""
    return climate.compare_year_over_year(Dataset(spark, data_dir).airport_days())


def frost_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airport's runs of consecutive local days with frost."""
    return climate.find_frost_spells(Dataset(spark, data_dir).airport_days())


def extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's five hottest, coldest and windiest local days."""
    return climate.rank_extreme_days(Dataset(spark, data_dir).airport_days())


def country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily airport extremes by country and month, by country, and for the whole network."""
    dataset = Dataset(spark, data_dir)
    return climate.country_rollup(
        dataset.airport_days(), get_airport_countries(*dataset.airport_lists())
    )
