"""Hourly means and daily extremes under the classic rules.

These rules keep the tables backward compatible with earlier runs, including their quirks:

* ceiling and visibility are in tens of metres;
* a single missing reading makes the hourly mean null;
* an airport's hourly series comes from one station per year, the last in the catalog that has reports;
* daylight saving follows fixed US dates in every time zone, and the daily table drops reports with no matching UTC
  offset, as well as entire station-years that match a fractional one;
* daily rows are per station and source year, so the local day around New Year appears twice.

Use `aeroclime.operators.corrected` for analysis. `aeroclime.operators.audits` quantifies the differences.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from aeroclime.functions.numbers import complete_mean
from aeroclime.functions.text import comma_join
from aeroclime.functions.times import (
    HOUR,
    US_DST_SEASONS,
    Seasons,
    minute_to_date,
    first_minute,
    parse_hour,
    hour_label,
    in_dst_season,
    minute_to_timestamp,
)
from aeroclime.measures import CLASSIC_MEASURES, MEASURE_NAMES, STATION_KEYS, YEARS
from aeroclime.operators.cleaning import (
    filter_source_years,
    convert_units,
    parse_readings,
)
from aeroclime.operators.frames import with_column_exprs, get_last_per_key, summarize
from aeroclime.operators.lookup import Lookup, join_null_safe
from aeroclime.operators.rollups import MEAN_COLUMNS, extremes
from aeroclime.operators.stations import key_stations_for_reports

STATION_YEAR_KEYS = (*STATION_KEYS, "year")
IS_FRACTIONAL_OFFSET = "utc_offset_h % 1 <> 0"
LOCAL_MINUTE = f"utc_minute + utc_offset_h * {HOUR}"
HOUR_KEYS = ("year", "date", "icao", parse_hour("nullif(time, '')") + " AS time_utc")


def _select_years(raw_df: DataFrame, years: Sequence[int]) -> DataFrame:
    return filter_source_years(raw_df, years).withColumnRenamed("source_year", "year")


def clean_reports(raw_df: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Parse raw reports into `passthrough_columns`, UTC `date`, `time` string, `utc_minute` and eight integer readings."""
    return parse_readings(
        raw_df, [*passthrough_columns, "utc_date AS date", "obs_time AS time"]
    )


def airport_reports(
    raw_df: DataFrame, stations_df: DataFrame, years: Sequence[int] = YEARS
) -> DataFrame:
    """Return cleaned reports for the given stations and years, enriched with each station's `icao`."""
    joined_df = Lookup(key_stations_for_reports(stations_df)).join(
        _select_years(raw_df, years), STATION_KEYS
    )
    return clean_reports(joined_df, ["report_id", *STATION_YEAR_KEYS, "icao"])


def select_hourly_stations(
    raw_df: DataFrame, stations_df: DataFrame, years: Sequence[int] = YEARS
) -> DataFrame:
    """Select the source station of the hourly series for each `icao` and year: the last in the catalog with reports."""
    reporting_df = (
        _select_years(raw_df, years)
        .selectExpr(*STATION_YEAR_KEYS)
        .distinct()
        .join(key_stations_for_reports(stations_df), list(STATION_KEYS))
    )
    return get_last_per_key(reporting_df, ["icao", "year"], ["station_order"])


def get_distinct_reports(
    raw_df: DataFrame, stations_df: DataFrame, years: Sequence[int] = YEARS
) -> DataFrame:
    """Return deduplicated readings from one station per airport and year, as input for the hourly means.

    A first pass over just the three key columns selects the stations, so the others are never parsed or shuffled.
    """
    joined_df = Lookup(select_hourly_stations(raw_df, stations_df, years)).join(
        _select_years(raw_df, years), STATION_YEAR_KEYS
    )
    return drop_duplicate_readings(clean_reports(joined_df, ["icao", "year"]))


def drop_duplicate_readings(reports_df: DataFrame) -> DataFrame:
    """Deduplicate cleaned reports on their keys, date, time string and all eight readings."""
    return reports_df.drop("utc_minute").distinct()


def format_reports(reports_df: DataFrame) -> DataFrame:
    """Format cleaned reports for publishing, converting the measures to their classic units."""
    return convert_units(reports_df.drop("utc_minute"), CLASSIC_MEASURES)


def hourly_means(reports_df: DataFrame) -> DataFrame:
    """Average `get_distinct_reports` output by source year, UTC date, airport and hour.

    Rows with invalid dates or times are kept and form their own groups.
    """
    mean_exprs = [f"{complete_mean(m)} AS {m.hourly}" for m in CLASSIC_MEASURES]
    return with_column_exprs(
        summarize(reports_df, HOUR_KEYS, *mean_exprs), time_utc=hour_label("time_utc")
    )


def _count_stations_per_zone(station_zones_df: DataFrame) -> DataFrame:
    return summarize(station_zones_df, ["icao", "timezone"], "count(*) AS n_stations")


def _key_offsets_by_timezone(zone_offsets_df: DataFrame) -> DataFrame:
    return zone_offsets_df.selectExpr("tz_name AS timezone", "is_dst", "utc_offset_h")


def _explode_per_station(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "explode_outer(sequence(1, n_stations))")


def get_airport_offsets(
    station_zones_df: DataFrame, zone_offsets_df: DataFrame
) -> DataFrame:
    """Return each airport's UTC offsets: `icao`, `timezone`, `is_dst`, `utc_offset_h` and `n_stations` in that zone.

    Aggregating the stations before the join keeps the result small, however many of them share a code.
    """
    return _count_stations_per_zone(station_zones_df).join(
        _key_offsets_by_timezone(zone_offsets_df), "timezone"
    )


def localize_hourly(
    hourly_df: DataFrame,
    station_zones_df: DataFrame,
    zone_offsets_df: DataFrame,
    seasons: Seasons = US_DST_SEASONS,
) -> DataFrame:
    """Explode each hourly row into one row per station at its airport, with that station's time zone and local time.

    Rows whose time zone has no offset for the season are kept with a null local time.
    """
    dst_states_df = _count_stations_per_zone(station_zones_df).selectExpr(
        "*", "explode(array(true, false, NULL)) AS is_dst"
    )
    offset_lookup = Lookup(
        dst_states_df.join(
            _key_offsets_by_timezone(zone_offsets_df), ["timezone", "is_dst"], "left"
        )
    )
    timestamped_df = with_column_exprs(
        with_column_exprs(hourly_df, hour=parse_hour("time_utc")),
        is_dst=in_dst_season("date", seasons),
        utc_minute=f"CASE WHEN hour < 24 THEN {first_minute('date')} + hour * {HOUR} END",
    )
    return _explode_per_station(
        offset_lookup.join(timestamped_df, ["icao", "is_dst"], "left")
    ).selectExpr(
        f"{minute_to_timestamp(LOCAL_MINUTE)} AS local_date_time",
        "icao",
        *MEAN_COLUMNS,
        "is_dst",
        "timezone",
        "utc_offset_h",
        f"{minute_to_timestamp('utc_minute')} AS utc_date_time",
    )


def collect_offsets_by_airport(offsets_df: DataFrame) -> DataFrame:
    """Collect `get_airport_offsets` output into one `offsets` array per `icao`, bounded by the offset table's size."""
    return summarize(
        offsets_df,
        ["icao"],
        "collect_list(struct(timezone, is_dst, utc_offset_h, n_stations)) AS offsets",
    )


def station_offsets(stations_df: DataFrame, offsets_df: DataFrame) -> Lookup:
    """Build a lookup of each station's `icao`, `station_order` and `offsets`, so reports are enriched in one join."""
    return Lookup(
        join_null_safe(
            key_stations_for_reports(stations_df),
            collect_offsets_by_airport(offsets_df),
            ["icao"],
        )
    )


def get_reports_with_offsets(
    raw_df: DataFrame, station_lookup: Lookup, years: Sequence[int] = YEARS
) -> DataFrame:
    """Return cleaned reports for `years`, inner joined to the `station_offsets` lookup."""
    joined_df = station_lookup.join(_select_years(raw_df, years), STATION_KEYS)
    return clean_reports(
        joined_df, ["report_id", *STATION_YEAR_KEYS, "icao", "station_order", "offsets"]
    )


def _explode_applicable_offsets(reports_df: DataFrame, seasons: Seasons) -> DataFrame:
    """Explode each report's `offsets`, keeping those that apply on its date."""
    exploded_df = with_column_exprs(
        reports_df, in_season=in_dst_season("date", seasons)
    ).selectExpr("* EXCEPT (offsets)", "inline(offsets)")
    return exploded_df.filter("is_dst <=> in_season")


def localize_reports(
    raw_df: DataFrame,
    station_lookup: Lookup,
    years: Sequence[int] = YEARS,
    seasons: Seasons = US_DST_SEASONS,
) -> DataFrame:
    """Convert the `get_reports_with_offsets` rows that the daily table keeps to local time.

    Each report is repeated once per station at its airport. In the result `date` is local, while `hour` stays in UTC.
    The extra scan for station-years to exclude runs only if some station has a fractional offset.
    """
    reports_df = _explode_applicable_offsets(
        get_reports_with_offsets(raw_df, station_lookup, years), seasons
    )
    if (
        not station_lookup.rows.selectExpr("inline(offsets)")
        .filter(IS_FRACTIONAL_OFFSET)
        .isEmpty()
    ):
        exclusion_lookup = Lookup(
            reports_df.filter(IS_FRACTIONAL_OFFSET)
            .selectExpr(*STATION_YEAR_KEYS)
            .distinct()
        )
        reports_df = exclusion_lookup.join(reports_df, STATION_YEAR_KEYS, "left_anti")
    localized_df = _explode_per_station(reports_df).selectExpr(
        "report_id",
        f"{minute_to_timestamp(LOCAL_MINUTE)} AS local_date_time",
        f"{minute_to_date(LOCAL_MINUTE)} AS date",
        *STATION_YEAR_KEYS,
        "icao",
        *MEASURE_NAMES,
        f"{parse_hour('time')} AS hour",
        "is_dst",
        "timezone",
        "utc_offset_h",
        f"{minute_to_timestamp('utc_minute')} AS utc_date_time",
    )
    return convert_units(localized_df, CLASSIC_MEASURES)


def compute_daily_extremes(
    reports_df: DataFrame,
    group_keys: Sequence[str] = STATION_YEAR_KEYS,
    seasons: Seasons = US_DST_SEASONS,
) -> DataFrame:
    """Compute minima and maxima per station-year (`group_keys`) and local date from cleaned reports with `offsets`.

    Station-years that match a fractional offset are dropped after the aggregation, when each window partition holds
    only daily rows. The reports are therefore read once and shuffled only as partial aggregates.
    """
    daily_df = summarize(
        _explode_applicable_offsets(reports_df, seasons),
        [*group_keys, f"{minute_to_date(LOCAL_MINUTE)} AS date", "icao"],
        *extremes(CLASSIC_MEASURES),
        f"bool_or({IS_FRACTIONAL_OFFSET}) AS failed",
    )
    return (
        with_column_exprs(
            daily_df,
            failed=f"bool_or(failed) OVER (PARTITION BY {comma_join(group_keys)})",
        )
        .filter("NOT failed")
        .drop("failed")
    )
