"""Data quality checks for station time series: gaps, relocations, implausible values, spikes and stuck sensors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from aeroclime.functions.numbers import scale_reading
from aeroclime.functions.text import comma_join, literal
from aeroclime.functions.times import DAY, HOUR, minute_to_period, minute_to_timestamp
from aeroclime.measures import (
    DEWPOINT,
    POSITION_FIELDS,
    PRESSURE,
    STATION_KEYS,
    TEMPERATURE,
    WIND_SPEED,
    Field,
)
from aeroclime.operators.cleaning import (
    convert_units,
    parse_readings,
    parse_timestamped_readings,
)
from aeroclime.operators.frames import with_column_exprs, summarize
from aeroclime.operators.lookup import Lookup
from aeroclime.operators.sequences import (
    filter_by_adjacent_rows,
    number_and_link_runs,
    find_runs,
    with_bounded_slices,
)

# Synoptic stations report every three hours, so only a longer gap breaks a series.
MAX_GAP_MINUTES = 180

# Maps each plausibility rule to the column it checks and its violation condition. The temperature limits
# come from the ISD format, and quality codes 2, 3, 6 and 7 mean suspect or erroneous.
PLAUSIBILITY_RULES = {
    "temperature_range": ("temperature", "temperature < -93.2D OR temperature > 61.8D"),
    "wind_range": ("wind_speed", "wind_speed < 0 OR wind_speed > 90"),
    "pressure_range": ("air_pressure", "air_pressure < 860 OR air_pressure > 1090"),
    "dewpoint_above_temperature": (
        "temperature_dewpoint",
        "temperature_dewpoint > temperature",
    ),
    "temperature_flagged": (
        "temperature",
        "temperature_quality IN ('2', '3', '6', '7')",
    ),
}


def _build_sliced_series(raw: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Build a deduplicated, sliced time series per station from timestamped reports with non-null `fields`."""
    return with_bounded_slices(
        parse_timestamped_readings(
            raw, ["report_id", *STATION_KEYS], fields, required=fields
        ),
        STATION_KEYS,
    )


def find_reporting_gaps(
    raw: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Find gaps longer than `max_gap_minutes` between a station's consecutive reports.

    Such a gap cannot fit inside a period of that length, so only each period's first and last times are compared.
    """
    periods = summarize(
        parse_timestamped_readings(raw, STATION_KEYS, []),
        [*STATION_KEYS, f"{minute_to_period('utc_minute', max_gap_minutes)} AS period"],
        "min(utc_minute) AS first_minute",
        "max(utc_minute) AS last_minute",
    )
    lagged = with_column_exprs(
        periods,
        heard=f"lag(last_minute) OVER (PARTITION BY {comma_join(STATION_KEYS)} ORDER BY period)",
    )
    return lagged.filter(f"first_minute - heard > {max_gap_minutes}").selectExpr(
        *STATION_KEYS,
        f"{minute_to_timestamp('heard')} AS gap_start",
        f"{minute_to_timestamp('first_minute')} AS gap_end",
        "first_minute - heard AS gap_minutes",
    )


def build_position_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's reported position, with a `version` and validity interval."""
    position_columns = [field.name for field in POSITION_FIELDS]
    runs = number_and_link_runs(
        find_runs(
            _build_sliced_series(raw, POSITION_FIELDS),
            STATION_KEYS,
            position_columns,
            ties=["report_id"],
        ),
        STATION_KEYS,
    )
    return convert_units(runs, POSITION_FIELDS).selectExpr(
        *STATION_KEYS,
        "run_number AS version",
        *position_columns,
        f"{minute_to_timestamp('run_start')} AS valid_from",
        f"{minute_to_timestamp('next_start')} AS valid_to",
        "n_rows AS n_reports",
    )


def find_rule_violations(reports: DataFrame) -> DataFrame:
    """Return one row per report and violated plausibility `rule`, with the measure and value. Expects physical units."""
    stack_args = comma_join(
        f"{literal(rule)}, {literal(column)}, if({condition}, {column}, NULL)"
        for rule, (column, condition) in PLAUSIBILITY_RULES.items()
    )
    rule_results = reports.selectExpr(
        "*", f"stack({len(PLAUSIBILITY_RULES)}, {stack_args}) AS (rule, measure, value)"
    )
    return rule_results.filter("value IS NOT NULL")


def find_implausible_values(raw: DataFrame) -> DataFrame:
    """Return one row per raw report and violated plausibility rule, with the offending value."""
    fields = [TEMPERATURE, DEWPOINT, WIND_SPEED, PRESSURE]
    reports = convert_units(
        parse_readings(
            raw, ["report_id", *STATION_KEYS, "temperature_quality"], fields
        ),
        fields,
    )
    return (
        find_rule_violations(reports)
        .selectExpr("report_id", "rule", *STATION_KEYS, "utc_time", "value")
        .distinct()
    )


def spiking_readings(
    series: DataFrame, jump: float = 8.0, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Return the rows of a sliced temperature series that are over `jump` degrees above or below both adjacent rows."""
    threshold = round(jump * TEMPERATURE.divisor, 6)
    is_above = (
        f"temperature - greatest(previous.temperature, next.temperature) > {threshold}"
    )
    is_below = (
        f"least(previous.temperature, next.temperature) - temperature > {threshold}"
    )
    is_within_gap = f"greatest(utc_minute - previous.utc_minute, next.utc_minute - utc_minute) <= {max_gap_minutes}"
    return filter_by_adjacent_rows(
        series,
        STATION_KEYS,
        ["report_id"],
        "temperature",
        f"{is_within_gap} AND ({is_above} OR {is_below})",
    )


def temperature_spikes(
    raw: DataFrame, jump: float = 8.0, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Return the `spiking_readings` of all stations in degrees, with the previous and next temperatures."""
    spikes = spiking_readings(
        _build_sliced_series(raw, [TEMPERATURE]), jump, max_gap_minutes
    )
    return convert_units(spikes, [TEMPERATURE]).selectExpr(
        "report_id",
        *STATION_KEYS,
        "utc_time",
        "temperature",
        *(
            f"{scale_reading(f'{row}.temperature', TEMPERATURE)} AS {row}_temperature"
            for row in ("previous", "next")
        ),
    )


def _find_stuck_runs(
    series: DataFrame,
    min_hours: int,
    max_gap_minutes: int,
    min_columns: Sequence[str] = (),
) -> DataFrame:
    has_min_duration = f"run_end - run_start >= {min_hours * HOUR}"
    return find_runs(
        series,
        STATION_KEYS,
        ["temperature"],
        ["report_id"],
        max_gap_minutes,
        min_columns,
        has_min_duration,
    )


def stuck_sensor_runs(
    raw: DataFrame, min_hours: int = 12, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Find contiguous runs in which a station reports the same temperature for at least `min_hours`."""
    runs = _find_stuck_runs(
        _build_sliced_series(raw, [TEMPERATURE]), min_hours, max_gap_minutes
    )
    bound_exprs = [
        f"{minute_to_timestamp(bound)} AS {bound}" for bound in ("run_start", "run_end")
    ]
    return convert_units(runs, [TEMPERATURE]).selectExpr(
        *STATION_KEYS, *bound_exprs, "temperature", "n_rows AS n_reports"
    )


def stuck_readings(
    series: DataFrame, min_hours: int = 12, max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Return the rows of a sliced temperature series that belong to a stuck-sensor run.

    A run may start or end among reports sharing a minute, so its bounds include report_id. The upper bound comes from
    the minimum bitwise-inverted sort key. The join key includes the day, since only a few long runs can overlap one.
    """
    with_sort_keys = with_column_exprs(
        series,
        first="array(utc_minute, report_id)",
        last="array(~utc_minute, ~report_id)",
    )
    runs = _find_stuck_runs(
        with_sort_keys, min_hours, max_gap_minutes, ["first", "last"]
    )
    days_expr = f"explode(sequence({minute_to_period('run_start', DAY)}, {minute_to_period('run_end', DAY)})) AS day"
    bound_exprs = (
        "run_start",
        "run_end",
        "first[1] AS first_id",
        "~last[1] AS last_id",
    )
    candidates = Lookup(
        runs.selectExpr(*STATION_KEYS, "temperature", *bound_exprs, days_expr)
    ).join(
        with_column_exprs(series, day=minute_to_period("utc_minute", DAY)),
        [*STATION_KEYS, "temperature", "day"],
    )
    is_in_run = "array(utc_minute, report_id) BETWEEN array(run_start, first_id) AND array(run_end, last_id)"
    return candidates.filter(is_in_run).select(series.columns)
