"""Queries that transform raw reports into hourly and daily tables using the classic and corrected rules."""

from pyspark.sql import DataFrame, SparkSession

from aeroclime.operators import classic, cleaning, corrected, rollups
from aeroclime.operators.frames import sorted_by
from aeroclime.plans.dataset import Dataset
from aeroclime.session import materialize
from aeroclime.sources.outputs import publish_csv


def parse_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all reports into typed columns in physical units, replacing invalid values and sentinels with null."""
    return cleaning.typed_observations(Dataset(spark, data_dir).raw())


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested airports' reports with ICAO codes and typed columns in the classic units."""
    return classic.format_reports(Dataset(spark, data_dir).classic_reports())


def last_station_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select which of an airport's stations supplies its classic hourly series for each year."""
    dataset = Dataset(spark, data_dir)
    return classic.select_hourly_stations(dataset.raw(), dataset.stations())


def distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated input rows for the classic hourly means, using one station per airport and year."""
    return classic.format_reports(Dataset(spark, data_dir).classic_distinct_reports())


def localize_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input rows for the classic daily table, converted to local time using fixed DST dates."""
    dataset = Dataset(spark, data_dir)
    return classic.localize_reports(dataset.raw(), dataset.station_offsets())


def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classic means of the eight measures per airport and UTC hour."""
    return classic.hourly_means(Dataset(spark, data_dir).classic_distinct_reports())


def hourly_weather_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classic hourly means with time zone, DST flag, UTC offset and local time."""
    dataset = Dataset(spark, data_dir)
    stations = materialize(dataset.zoned_stations())
    hourly = classic.hourly_means(classic.get_distinct_reports(dataset.raw(), stations))
    return classic.localize_hourly(hourly, stations, dataset.table("zone_offsets"))


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the classic minima and maxima of the eight measures per station, source year and local day."""
    dataset = Dataset(spark, data_dir)
    return classic.compute_daily_extremes(
        classic.get_reports_with_offsets(dataset.raw(), dataset.station_offsets())
    )


def write_hourly_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the classic hourly table as sorted CSV and read it back."""
    hourly = sorted_by(
        hourly_weather(spark, data_dir), "icao", "year", "date", "time_utc"
    ).drop("year")
    return publish_csv(hourly, Dataset(spark, data_dir).new_folder("output"))


def write_daily_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the classic daily table as CSV in catalog order and read it back."""
    dataset = Dataset(spark, data_dir)
    group_keys = ("station_order", "year")
    daily = classic.compute_daily_extremes(
        classic.get_reports_with_offsets(dataset.raw(), dataset.station_offsets()),
        group_keys,
    )
    return publish_csv(
        sorted_by(daily, *group_keys, "date").drop(*group_keys),
        dataset.new_folder("output"),
    )


def localize_observations_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested airports' reports in physical units and actual local time."""
    return corrected.localized_reports(Dataset(spark, data_dir).zoned_reports())


def hourly_weather_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means per airport and UTC hour across all of the airport's stations, ignoring missing readings."""
    return corrected.format_hourly_table(Dataset(spark, data_dir).airport_hours())


def hourly_weather_local_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected hourly means with local time based on each time zone's actual rules."""
    return Dataset(spark, data_dir).local_airport_hours()


def daily_weather_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minima and maxima, with exactly one row per airport and actual local day."""
    return Dataset(spark, data_dir).airport_days()


def station_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unrounded hourly means for all stations, including non-airport ones, for comparisons and models."""
    return rollups.aggregate_station_hours(Dataset(spark, data_dir).raw())
