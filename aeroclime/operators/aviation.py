"""Aviation weather metrics: visibility, flight categories, wind and precipitation."""

from pyspark.sql import DataFrame

from aeroclime.functions.numbers import snap_to_zero, scale_reading
from aeroclime.functions.text import comma_join
from aeroclime.functions.times import (
    minute_to_date,
    truncate_to_hour,
    truncate_to_month,
    minute_to_timestamp,
)
from aeroclime.measures import (
    CEILING,
    PRECIPITATION,
    PRECIPITATION_PERIOD,
    STATION_KEYS,
    VISIBILITY,
    WIND_DIRECTION,
    WIND_SPEED,
)
from aeroclime.operators.cleaning import parse_timestamped_readings, deduplicate_reports
from aeroclime.operators.corrected import with_local_date
from aeroclime.operators.frames import (
    with_column_exprs,
    filter_without_pushdown,
    summarize,
)
from aeroclime.operators.quality import MAX_GAP_MINUTES
from aeroclime.operators.rollups import aggregate_by_hour
from aeroclime.operators.sequences import find_runs, with_day_slices

# The flight-rule categories from worst to best. Limits in metres: 500, 1,000 and 3,000 feet; 1, 3 and 5 miles.
FLIGHT_CATEGORIES = {
    "lifr": "ceiling < 152 OR visibility < 1609",
    "ifr": "ceiling < 305 OR visibility < 4828",
    "mvfr": "ceiling <= 914 OR visibility <= 8047",
    "vfr": "coalesce(ceiling, visibility) IS NOT NULL",
}
SECTOR_DEGREES = 30
CALM_SECTOR = -1
# Lower bounds of wind speed classes 2, 3 and 4, in metres per second.
SPEED_CLASS_LIMITS = (3, 6, 10)


def low_visibility_episodes(
    raw_df: DataFrame, limit_m: int = 1000, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Find each station's runs of consecutive report times with visibility below `limit_m`."""
    readings_df = parse_timestamped_readings(
        raw_df, STATION_KEYS, [VISIBILITY], required=[VISIBILITY]
    )
    min_visibility_df = summarize(
        readings_df,
        [*STATION_KEYS, "utc_minute"],
        "min(visibility_distance) AS visibility",
    )
    flagged_df = with_day_slices(
        with_column_exprs(min_visibility_df, is_low=f"visibility < {limit_m}")
    )
    runs_df = find_runs(
        flagged_df,
        STATION_KEYS,
        ["is_low"],
        [],
        max_gap_minutes,
        lowest=["visibility"],
        wanted="is_low",
    )
    return runs_df.selectExpr(
        *STATION_KEYS,
        f"{minute_to_timestamp('run_start')} AS episode_start",
        f"{minute_to_timestamp('run_end')} AS episode_end",
        "n_rows AS n_times",
        f"{scale_reading('visibility', VISIBILITY)} AS min_visibility_m",
    )


def flight_category_hours(reports_df: DataFrame) -> DataFrame:
    """Count hours in each flight category per airport and UTC month, using hourly minimum ceiling and visibility."""
    hourly_df = summarize(
        parse_timestamped_readings(reports_df, ["icao"], [CEILING, VISIBILITY]),
        ["icao", f"{truncate_to_hour('utc_minute')} AS hour"],
        "min(ceiling_height) AS ceiling",
        "min(visibility_distance) AS visibility",
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in FLIGHT_CATEGORIES.items()
    )
    return summarize(
        with_column_exprs(hourly_df, category=f"CASE {when_clauses} END").filter(
            "category IS NOT NULL"
        ),
        ["icao", f"{truncate_to_month(minute_to_date('hour'))} AS month"],
        *(
            f"count_if(category = '{name}') AS {name}_hours"
            for name in FLIGHT_CATEGORIES
        ),
    )


def _get_valid_wind_reports(raw_df: DataFrame) -> DataFrame:
    """Return deduplicated reports that are calm or have a valid speed and direction, with speed in metres per second."""
    is_valid = "wind_speed = 0 OR (wind_speed > 0 AND wind_direction BETWEEN 0 AND 360)"
    valid_df = filter_without_pushdown(
        deduplicate_reports(raw_df, [WIND_SPEED, WIND_DIRECTION]), is_valid
    )
    return with_column_exprs(
        valid_df, wind_speed=scale_reading("wind_speed", WIND_SPEED)
    )


def compute_wind_rose(raw_df: DataFrame) -> DataFrame:
    """Compute each station's report counts and shares by direction sector and speed class. Calm is class 0."""
    nearest_sector = f"(wind_direction + {SECTOR_DEGREES // 2}) div {SECTOR_DEGREES} * {SECTOR_DEGREES} % 360"
    speed_class = " + ".join(
        [
            "int(wind_speed > 0)",
            *(f"int(wind_speed >= {limit})" for limit in SPEED_CLASS_LIMITS),
        ]
    )
    bin_counts_df = summarize(
        _get_valid_wind_reports(raw_df),
        [
            *STATION_KEYS,
            f"CAST(if(wind_speed = 0, {CALM_SECTOR}, {nearest_sector}) AS INT) AS sector",
            f"{speed_class} AS speed_class",
        ],
        "count(*) AS n_reports",
    )
    return with_column_exprs(
        bin_counts_df,
        share=f"n_reports / sum(n_reports) OVER (PARTITION BY {comma_join(STATION_KEYS)})",
    )


def compute_hourly_vector_wind(raw_df: DataFrame) -> DataFrame:
    """Compute the mean wind vector, its magnitude and the scalar mean speed per station and hour."""
    direction_radians = "radians(coalesce(wind_direction, 0))"
    hourly_df = aggregate_by_hour(
        _get_valid_wind_reports(raw_df),
        STATION_KEYS,
        "count(*) AS n_reports",
        f"{snap_to_zero(f'avg(-wind_speed * sin({direction_radians}))')} AS east_ms",
        f"{snap_to_zero(f'avg(-wind_speed * cos({direction_radians}))')} AS north_ms",
        "avg(wind_speed) AS mean_speed_ms",
    )
    return hourly_df.selectExpr(
        "* EXCEPT (mean_speed_ms)",
        "hypot(east_ms, north_ms) AS vector_speed_ms",
        "mean_speed_ms",
    )


def compute_daily_precipitation(reports_df: DataFrame) -> DataFrame:
    """Compute precipitation per airport and local day from raw reports with `iana_zone`.

    Only one-hour accumulations are used. Those within the same hour overlap, so only each hour's maximum is kept.
    """
    timestamped_df = parse_timestamped_readings(
        reports_df,
        ["icao", "iana_zone"],
        [PRECIPITATION, PRECIPITATION_PERIOD],
        [PRECIPITATION],
    )
    localized_df = with_local_date(
        filter_without_pushdown(timestamped_df, "precip_period_hours = 1")
    )
    hourly_df = summarize(
        localized_df,
        ["icao", "date", f"{truncate_to_hour('utc_minute')} AS hour"],
        "max(precip_mm) AS depth",
    )
    return summarize(
        hourly_df,
        ["icao", "date"],
        "CAST(count(*) AS INT) AS n_hours",
        "CAST(count_if(depth > 0) AS INT) AS wet_hours",
        f"{scale_reading('sum(depth)', PRECIPITATION)} AS total_mm",
        f"{scale_reading('max(depth)', PRECIPITATION)} AS max_hourly_mm",
    )
