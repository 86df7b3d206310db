"""Climate summaries of the corrected daily and hourly tables.

An airport has one row per day or hour regardless of its report volume, so the size of a per-airport group or window
is bounded by the date range.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroclime.functions.numbers import snap_to_zero
from aeroclime.functions.text import comma_join, literal
from aeroclime.functions.times import truncate_to_month
from aeroclime.measures import YEARS
from aeroclime.operators.frames import (
    with_column_exprs,
    filter_without_pushdown,
    summarize,
)

DEGREE_DAY_BASE = 18.0

# Maps each category to its ranking column and sort direction: descending (1) or ascending (-1).
RANKINGS = {
    "hottest": ("max_temperature", 1),
    "coldest": ("min_temperature", -1),
    "windiest": ("max_wind_speed", 1),
}


def _with_midpoint(daily: DataFrame) -> DataFrame:
    """Drop days without temperatures and add `midpoint`, rounding the sum to tenths so equal decimals compare equal."""
    valid_days = daily.filter("min_temperature IS NOT NULL")
    return with_column_exprs(
        valid_days, midpoint="rint((min_temperature + max_temperature) * 10) / 20"
    )


def compute_monthly_summary(
    daily: DataFrame, base_temperature: float = DEGREE_DAY_BASE
) -> DataFrame:
    """Compute mean and absolute extremes, frost days and degree days against `base_temperature` per airport and month."""
    return summarize(
        _with_midpoint(daily),
        ["icao", f"{truncate_to_month('date')} AS month"],
        "CAST(count(*) AS INT) AS n_days",
        f"{snap_to_zero('avg(min_temperature)')} AS mean_min",
        f"{snap_to_zero('avg(max_temperature)')} AS mean_max",
        "min(min_temperature) AS lowest",
        "max(max_temperature) AS highest",
        "CAST(count_if(min_temperature < 0) AS INT) AS frost_days",
        f"sum(greatest({base_temperature}D - midpoint, 0D)) AS heating_degree_days",
        f"sum(greatest(midpoint - {base_temperature}D, 0D)) AS cooling_degree_days",
    )


def compute_diurnal_profile(local_hourly: DataFrame) -> DataFrame:
    """Compute mean and median temperature and mean wind speed per airport, calendar month and local hour."""
    profile = summarize(
        filter_without_pushdown(local_hourly, "local_date_time IS NOT NULL"),
        [
            "icao",
            "month(local_date_time) AS local_month",
            "hour(local_date_time) AS local_hour",
        ],
        "count(*) AS n_hours",
        f"{snap_to_zero('avg(temperature_c)')} AS mean_temperature",
        # Groups are small (one value per day of the month), so sorting an array is much cheaper than `median`.
        "sort_array(collect_list(temperature_c)) AS ranked",
        f"{snap_to_zero('avg(wind_speed_ms)')} AS mean_wind_speed",
    )
    median_expr = "(get(ranked, int((size(ranked) - 1) / 2)) + get(ranked, int(size(ranked) / 2))) / 2"
    return with_column_exprs(profile, ranked=median_expr).withColumnRenamed(
        "ranked", "median_temperature"
    )


def compute_temperature_anomalies(daily: DataFrame) -> DataFrame:
    """Compute each daily midpoint's anomaly and z-score relative to its airport and calendar month across all years."""
    window = "OVER (PARTITION BY icao, month)"
    with_stats = with_column_exprs(
        with_column_exprs(_with_midpoint(daily), month="month(date)"),
        n_days=f"count(*) {window}",
        normal=f"avg(midpoint) {window}",
        spread=f"CASE WHEN min(midpoint) {window} < max(midpoint) {window} THEN stddev_samp(midpoint) {window} END",
    )
    return with_column_exprs(
        with_stats,
        normal=snap_to_zero("normal"),
        anomaly=snap_to_zero("midpoint - normal"),
    ).selectExpr(
        "icao",
        "date",
        "n_days",
        "midpoint",
        "normal",
        "anomaly",
        "anomaly / spread AS z_score",
    )


def compare_year_over_year(
    daily: DataFrame, earlier_year: int = YEARS[0], later_year: int = YEARS[-1]
) -> DataFrame:
    """Compare the mean midpoints of two years per airport and month, using only calendar days observed in both."""
    pairs = summarize(
        _with_midpoint(daily),
        ["icao", "month(date) AS month", "day(date) AS day"],
        f"max(midpoint) FILTER (WHERE year(date) = {earlier_year}) AS earlier",
        f"max(midpoint) FILTER (WHERE year(date) = {later_year}) AS later",
    )
    return summarize(
        pairs.filter("earlier IS NOT NULL AND later IS NOT NULL"),
        ["icao", "month"],
        "CAST(count(*) AS INT) AS n_pairs",
        f"{snap_to_zero('avg(earlier)')} AS mean_{earlier_year}",
        f"{snap_to_zero('avg(later)')} AS mean_{later_year}",
        f"{snap_to_zero('avg(later) - avg(earlier)')} AS change",
    )


def find_frost_spells(daily: DataFrame) -> DataFrame:
    """Find each airport's runs of consecutive days with a minimum temperature below zero."""
    spell_key = "date_sub(date, row_number() OVER (PARTITION BY icao ORDER BY date))"
    return summarize(
        with_column_exprs(daily.filter("min_temperature < 0"), spell=spell_key),
        ["icao", "spell"],
        "min(date) AS first_date",
        "max(date) AS last_date",
        "CAST(count(*) AS INT) AS n_days",
        "min(min_temperature) AS lowest_temperature",
    ).drop("spell")


def rank_extreme_days(daily: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` days per airport and `RANKINGS` category, breaking ties by earliest date."""
    stack_args = comma_join(
        f"{literal(category)}, {column}, {sign}"
        for category, (column, sign) in RANKINGS.items()
    )
    unpivoted = daily.selectExpr(
        "icao",
        "date",
        f"stack({len(RANKINGS)}, {stack_args}) AS (category, value, sign)",
    )
    rank_expr = "row_number() OVER (PARTITION BY icao, category ORDER BY sign * value DESC, date) AS place"
    ranked = unpivoted.filter("value IS NOT NULL").selectExpr(
        "icao", "category", rank_expr, "date", "value"
    )
    return ranked.filter(f"place <= {top_n}")


def country_rollup(daily: DataFrame, countries: DataFrame) -> DataFrame:
    """Roll up daily extremes by country and month, by country, and to a network-wide grand total."""
    min_max_exprs = [
        f"{name[:3]}({name}) AS {name}"
        for name in ("min_temperature", "max_temperature", "max_wind_speed")
    ]
    monthly = summarize(
        daily,
        ["icao", f"{truncate_to_month('date')} AS month"],
        "count(*) AS n_days",
        *min_max_exprs,
    )
    with_country = with_column_exprs(
        monthly.join(countries, "icao", "left"), country="coalesce(country, 'unknown')"
    )
    # A rollup of empty input returns no rows, so add a placeholder row to guarantee the grand total.
    placeholder = daily.sparkSession.range(1).selectExpr("0L AS n_days")
    aggregates = [
        "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'country' ELSE 'all' END AS level",
        "count(DISTINCT icao) AS n_airports",
        "sum(n_days) AS n_airport_days",
        *min_max_exprs,
    ]
    rolled_up = (
        with_country.unionByName(placeholder, allowMissingColumns=True)
        .rollup("country", "month")
        .agg(*map(F.expr, aggregates))
    )
    return rolled_up.filter("level = 'all' OR n_airports > 0").selectExpr(
        "level", "* EXCEPT (level)"
    )
