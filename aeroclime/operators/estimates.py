"""Approximate statistics computed with mergeable sketches."""

from pyspark.sql import DataFrame

from aeroclime.functions.numbers import scale_reading
from aeroclime.functions.text import comma_join, literal
from aeroclime.functions.times import (
    DAY,
    minute_to_date,
    truncate_to_hour,
    truncate_to_month,
    timestamp_to_seconds,
)
from aeroclime.measures import MEASURES, STATION_KEYS
from aeroclime.operators.cleaning import parse_readings, parse_timestamped_readings
from aeroclime.operators.frames import with_column_exprs, summarize

# Relative standard error of the approximate distinct counts.
DISTINCT_COUNT_ERROR = 0.0125
UTC_DATE = minute_to_date("utc_minute")


def estimate_measure_quantiles(raw: DataFrame, accuracy: int = 500) -> DataFrame:
    """Estimate the 5%, 50% and 95% quantiles of each measure per station, with a rank error of 1 / `accuracy`."""
    quantiles = summarize(
        parse_readings(raw, STATION_KEYS),
        STATION_KEYS,
        *(f"count({m.name}) AS n_{m.name}" for m in MEASURES),
        *(
            f"percentile_approx({m.name}, array(0.05, 0.5, 0.95), {accuracy}) AS {m.name}"
            for m in MEASURES
        ),
    )
    stack_args = comma_join(
        comma_join(
            [
                literal(m.name),
                f"n_{m.name}",
                *(scale_reading(f"{m.name}[{index}]", m) for index in range(3)),
            ]
        )
        for m in MEASURES
    )
    unpivot_expr = (
        f"stack({len(MEASURES)}, {stack_args}) AS (measure, n_values, p05, p50, p95)"
    )
    return quantiles.selectExpr(*STATION_KEYS, unpivot_expr).filter("n_values > 0")


def estimate_network_coverage(raw: DataFrame) -> DataFrame:
    """Estimate distinct stations and station-hours per month, with a grand total in the 'all' row.

    These HyperLogLog estimates depend only on the set of values, not on duplicates or partitioning.
    """
    periods = parse_timestamped_readings(raw, STATION_KEYS, []).selectExpr(
        f"explode(array(left(CAST({truncate_to_month(UTC_DATE)} AS STRING), 7), 'all')) AS period",
        f"xxhash64({comma_join(STATION_KEYS)}) AS station",
        f"xxhash64({comma_join(STATION_KEYS)}, {truncate_to_hour('utc_minute')}) AS station_hour",
    )
    # A placeholder row guarantees the grand total even for empty input.
    placeholder = raw.sparkSession.range(1).selectExpr("'all' AS period")
    return summarize(
        periods.unionByName(placeholder, allowMissingColumns=True),
        ["period"],
        "count(station) AS n_rows",
        f"approx_count_distinct(station, {DISTINCT_COUNT_ERROR}) AS n_stations",
        f"approx_count_distinct(station_hour, {DISTINCT_COUNT_ERROR}) AS n_station_hours",
    )


def estimate_arrival_delays(raw: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate monthly arrival delay quantiles in minutes and count the reports received over a day late."""
    delay_expr = (
        f"CAST({timestamp_to_seconds('received_at')} - utc_minute * 60 AS DOUBLE) / 60"
    )
    return summarize(
        with_column_exprs(
            parse_timestamped_readings(raw, ["received_at"], []), minutes=delay_expr
        ),
        [f"{truncate_to_month(UTC_DATE)} AS month"],
        "count(*) AS n_rows",
        f"count_if(minutes > {DAY}) AS n_over_day",
        f"percentile_approx(minutes, array(0.5, 0.9, 0.99), {accuracy}) AS p",
    ).selectExpr("* EXCEPT (p)", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99")
