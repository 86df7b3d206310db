"""Features shared by several models, as SQL expressions over a station's hourly means."""

import math

from pyspark.sql import DataFrame

from aeroclime.functions.text import comma_join
from aeroclime.functions.times import HOUR
from aeroclime.measures import STATION_KEYS
from aeroclime.operators.frames import with_column_exprs
from aeroclime.operators.series import assign_overlapping_buckets

# Default training cutoff (exclusive).
TRAINING_END = "2024-01-01 00:00:00"


def before(cutoff: str) -> str:
    """Return a SQL predicate that is true when `utc_hour` is before `cutoff`."""
    return f"utc_hour < TIMESTAMP_NTZ '{cutoff}'"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp `value` to [`low`, `high`] so that a faulty sensor cannot dominate a fit. Nulls are preserved."""
    return f"CASE WHEN {value} < {low} THEN {low}D WHEN {value} > {high} THEN {high}D ELSE {value} END"


def build_solar_harmonics(longitude: str) -> dict[str, str]:
    """Return column expressions for the first two harmonics of the solar time of day at `utc_hour`."""
    angle = f"radians(hour(utc_hour) * 15 + {longitude})"
    return {
        f"sun_{trig_func}{k}": f"{trig_func}({k} * {angle})"
        for k in (1, 2)
        for trig_func in ("sin", "cos")
    }


def summer(latitude: str) -> str:
    """Return a seasonality feature at `utc_hour`: positive in local summer, negative in winter, small near the equator."""
    return f"cos({2 * math.pi / 365.25}D * (dayofyear(utc_hour) - 200)) * sin(radians({latitude}))"


def with_lag_features(hourly_df: DataFrame, **lags: tuple[int, str]) -> DataFrame:
    """Add per-station lag columns, each specified as `name=(lag_hours, expression)`."""
    window_spec = (
        f"PARTITION BY {comma_join(STATION_KEYS)}, stretch ORDER BY utc_minute"
    )
    lag_exprs = {
        name: f"first({expression}) OVER ({window_spec} RANGE BETWEEN {lag_hours * HOUR} PRECEDING AND {lag_hours * HOUR} PRECEDING)"
        for name, (lag_hours, expression) in lags.items()
    }
    lagged_df = with_column_exprs(
        assign_overlapping_buckets(
            hourly_df, hours_back=max(lag_hours for lag_hours, _ in lags.values())
        ),
        **lag_exprs,
    )
    return lagged_df.filter("is_own").drop("utc_minute", "stretch", "is_own")
