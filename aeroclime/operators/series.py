"""Hourly time series: gap filling, rolling statistics and conditions as of each hour."""

from pyspark.sql import DataFrame

from aeroclime.functions.numbers import snap_to_zero
from aeroclime.functions.times import (
    DAY,
    HOUR,
    timestamp_to_minute,
    minute_to_period,
    minute_to_timestamp,
)
from aeroclime.measures import MEASURE_NAMES, STATION_KEYS, TEMPERATURE
from aeroclime.operators.cleaning import convert_units, parse_timestamped_readings
from aeroclime.operators.frames import with_column_exprs, get_last_per_key

TIME_BUCKET_MINUTES = 90 * DAY
HOURLY_WINDOW = "PARTITION BY icao, stretch ORDER BY utc_minute"


def assign_overlapping_buckets(
    hourly: DataFrame, hours_back: int = 0, hours_ahead: int = 0
) -> DataFrame:
    """Assign hourly rows to time buckets (`stretch`), replicating each row into the adjacent buckets that need it.

    A window partitioned by bucket and ordered by the added utc_minute is correct for rows flagged `is_own`, provided
    its frame stays within `hours_back` and `hours_ahead`. This avoids processing a long series in a single task.
    """
    first_bucket = minute_to_period(
        f"utc_minute - {hours_ahead * HOUR}", TIME_BUCKET_MINUTES
    )
    last_bucket = minute_to_period(
        f"utc_minute + {hours_back * HOUR}", TIME_BUCKET_MINUTES
    )
    replicated = with_column_exprs(
        with_column_exprs(hourly, utc_minute=timestamp_to_minute("utc_hour")),
        stretch=f"explode(sequence({first_bucket}, {last_bucket}))",
    )
    return with_column_exprs(
        replicated,
        is_own=f"stretch = {minute_to_period('utc_minute', TIME_BUCKET_MINUTES)}",
    )


def fill_temperature_gaps(hourly: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return each airport's hourly temperatures, linearly interpolating gaps of up to `max_gap_hours`."""
    observed = hourly.selectExpr("icao", "utc_hour", "temperature_c").filter(
        "temperature_c IS NOT NULL"
    )
    with_deltas = with_column_exprs(
        assign_overlapping_buckets(observed, hours_ahead=max_gap_hours + 1),
        span=f"(lead(utc_minute) OVER ({HOURLY_WINDOW}) - utc_minute) div {HOUR}",
        rise=f"lead(temperature_c) OVER ({HOURLY_WINDOW}) - temperature_c",
    )
    step_expr = (
        f"explode(sequence(0L, if(span - 1 <= {max_gap_hours}, span - 1, 0L))) AS step"
    )
    return (
        with_deltas.filter("is_own")
        .selectExpr("*", step_expr)
        .selectExpr(
            "icao",
            "utc_hour + INTERVAL 1 HOUR * step AS utc_hour",
            f"if(step = 0, temperature_c, {snap_to_zero('temperature_c + rise * step / span')}) AS temperature_c",
            "step > 0 AS is_filled",
        )
    )


def compute_rolling_statistics(hourly: DataFrame) -> DataFrame:
    """Compute the rolling 24-hour mean temperature and max wind, and the 3-hour pressure change, per airport-hour.

    Window frames are time ranges, so missing hours reduce a frame's row count rather than extend its duration.
    """
    window_24h = (
        f"OVER ({HOURLY_WINDOW} RANGE BETWEEN {23 * HOUR} PRECEDING AND CURRENT ROW)"
    )
    window_lag_3h = f"OVER ({HOURLY_WINDOW} RANGE BETWEEN {3 * HOUR} PRECEDING AND {3 * HOUR} PRECEDING)"
    rolling = with_column_exprs(
        assign_overlapping_buckets(hourly, hours_back=23),
        n_hours=f"CAST(count(*) {window_24h} AS INT)",
        mean=f"avg(temperature_c) {window_24h}",
        max_wind_24h=f"max(wind_speed_ms) {window_24h}",
        pressure_change_3h=f"air_pressure_ - max(air_pressure_) {window_lag_3h}",
    )
    stat_exprs = [
        "n_hours",
        f"{snap_to_zero('mean')} AS mean_temperature_24h",
        "max_wind_24h",
        "pressure_change_3h",
    ]
    return rolling.filter("is_own").selectExpr("icao", "utc_hour", *stat_exprs)


def conditions_on_the_hour(raw: DataFrame, max_age_minutes: int = 90) -> DataFrame:
    """Return each station's latest report with a temperature as of each hour, up to `max_age_minutes` old.

    This as-of join avoids sorting the series: each report is exploded into the hours it is valid for, and an
    aggregation keeps the latest report per hour.
    """
    reports = with_column_exprs(
        parse_timestamped_readings(
            raw, [*STATION_KEYS, "report_id", "received_at"], required=[TEMPERATURE]
        ),
        first_hour=minute_to_period(f"utc_minute + {HOUR - 1}", HOUR),
        last_hour=minute_to_period(f"utc_minute + {max_age_minutes}", HOUR),
    )
    valid_hours_expr = "explode(CASE WHEN first_hour <= last_hour THEN sequence(first_hour, last_hour) END) AS hour"
    candidates = reports.selectExpr(
        "* EXCEPT (first_hour, last_hour)", valid_hours_expr
    )
    latest = get_last_per_key(
        candidates, [*STATION_KEYS, "hour"], ["utc_minute", "received_at", "report_id"]
    )
    conditions = latest.selectExpr(
        *STATION_KEYS,
        f"{minute_to_timestamp(f'hour * {HOUR}')} AS utc_hour",
        "report_id",
        f"CAST(hour * {HOUR} - utc_minute AS INT) AS age_minutes",
        *MEASURE_NAMES,
    )
    return convert_units(conditions)
