"""Analysis-ready hourly means and daily extremes.

Stations that share an airport are combined, missing readings are skipped, ceiling and visibility stay in metres, and
local time follows the IANA time zone rules.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from aeroclime.functions.numbers import rounded_mean
from aeroclime.functions.times import (
    HOUR,
    minute_to_date,
    hour_label,
    timestamp_to_minute,
    minute_to_timestamp,
    utc_to_local_minute,
)
from aeroclime.measures import MEASURE_NAMES, MEASURES, STATION_KEYS, YEARS
from aeroclime.operators.cleaning import (
    filter_source_years,
    convert_units,
    parse_timestamped_readings,
)
from aeroclime.operators.frames import with_column_exprs, summarize
from aeroclime.operators.lookup import Lookup
from aeroclime.operators.rollups import MEAN_COLUMNS, extremes, aggregate_by_hour
from aeroclime.operators.stations import key_stations_for_reports
from aeroclime.operators.zones import resolve_airport_zones

LOCAL_MINUTE = utc_to_local_minute("utc_minute", "iana_zone")
MEAN_AGGREGATES = tuple(
    f"{rounded_mean(measure)} AS {measure.hourly}" for measure in MEASURES
)


def station_lookup(stations: DataFrame, polygons: DataFrame | None = None) -> Lookup:
    """Build a station-to-airport lookup, including the airport's time zone if `polygons` is given."""
    station_airports = key_stations_for_reports(stations).drop("station_order")
    return Lookup(
        station_airports
        if polygons is None
        else station_airports.join(resolve_airport_zones(stations, polygons), "icao")
    )


def join_station_lookup(
    raw: DataFrame, stations: Lookup, years: Sequence[int] = YEARS
) -> DataFrame:
    """Filter raw reports to the source `years` and inner join them to a `station_lookup`."""
    return stations.join(filter_source_years(raw, years), STATION_KEYS)


def deduplicate_airport_readings(reports: DataFrame) -> DataFrame:
    """Parse timestamped reports and deduplicate them on airport, time and all eight readings."""
    return parse_timestamped_readings(reports, ["icao"]).distinct()


def hourly_means(readings: DataFrame) -> DataFrame:
    """Average the output of `deduplicate_airport_readings` per `icao` and `utc_hour`."""
    return aggregate_by_hour(readings, ["icao"], *MEAN_AGGREGATES)


def format_hourly_table(hourly: DataFrame, *extra_columns: str) -> DataFrame:
    """Project `hourly_means` to the output schema: UTC date, icao, 'HH:00', the means and any `extra_columns`."""
    time_utc = f"{hour_label('hour(utc_hour)')} AS time_utc"
    return hourly.selectExpr(
        "CAST(utc_hour AS DATE) AS date",
        "icao",
        time_utc,
        *MEAN_COLUMNS,
        *extra_columns,
    )


def localize_hourly(hourly: DataFrame, zones: Lookup) -> DataFrame:
    """Add local time to `hourly_means` using zones from `resolve_airport_zones`; null if the zone is unknown."""
    with_zone = with_column_exprs(
        zones.join(hourly, ["icao"], "left"), utc_minute=timestamp_to_minute("utc_hour")
    )
    return with_column_exprs(with_zone, local_minute=LOCAL_MINUTE).selectExpr(
        f"{minute_to_timestamp('local_minute')} AS local_date_time",
        "icao",
        *MEAN_COLUMNS,
        "timezone",
        f"(local_minute - utc_minute) / {HOUR} AS utc_offset_h",
        "utc_hour AS utc_date_time",
    )


def localized_reports(reports: DataFrame) -> DataFrame:
    """Convert timestamped reports with zone columns to local time and physical units. Unknown zones give null local times."""
    readings = parse_timestamped_readings(
        reports, ["report_id", "icao", "timezone", "iana_zone"]
    )
    return convert_units(
        with_column_exprs(readings, local_minute=LOCAL_MINUTE)
    ).selectExpr(
        "report_id",
        "icao",
        "timezone",
        "utc_time AS utc_date_time",
        f"{minute_to_timestamp('local_minute')} AS local_date_time",
        f"{minute_to_date('local_minute')} AS date",
        *MEASURE_NAMES,
    )


def with_local_date(readings: DataFrame) -> DataFrame:
    """Add the local `date` to timestamped readings, dropping those with an unknown time zone."""
    return with_column_exprs(
        readings.filter("iana_zone IS NOT NULL"), date=minute_to_date(LOCAL_MINUTE)
    )


def get_readings_with_local_date(
    reports: DataFrame, passthrough: Sequence[str] = ()
) -> DataFrame:
    """Parse raw reports that have an `iana_zone` into readings with their airport and local date."""
    return with_local_date(
        parse_timestamped_readings(reports, [*passthrough, "icao", "iana_zone"])
    )


def daily_extremes(readings: DataFrame, *extra_aggregates: str) -> DataFrame:
    """Compute minima, maxima and `extra_aggregates` of `get_readings_with_local_date` output per local date and airport."""
    return summarize(readings, ["date", "icao"], *extremes(MEASURES), *extra_aggregates)
