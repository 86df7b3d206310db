"""Data quality audits of report coverage, and of the data loss and errors caused by the classic rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from aeroclime.functions.text import comma_join, literal, parse_integer
from aeroclime.functions.times import (
    HOUR,
    US_DST_SEASONS,
    Seasons,
    minute_to_date,
    truncate_to_hour,
    in_dst_season,
    utc_to_local_minute,
)
from aeroclime.measures import MEASURES, STATION_KEYS, WEATHER_FIELDS, YEARS
from aeroclime.operators.classic import (
    HOUR_KEYS,
    IS_FRACTIONAL_OFFSET,
    STATION_YEAR_KEYS,
)
from aeroclime.operators.cleaning import (
    filter_source_years,
    parse_readings,
    parse_timestamped_readings,
    with_optional_columns,
)
from aeroclime.operators.frames import with_column_exprs, summarize
from aeroclime.operators.lookup import Lookup, join_null_safe
from aeroclime.operators.stations import (
    REPORT_ID_ALIASES,
    HAS_REAL_IDS,
    clean_airport_lookup,
    expand_station_years,
    clean_target_airports,
)


def _unpivot_measure_counts(
    wide_df: DataFrame,
    keys: Sequence[str],
    counts_by_measure: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Unpivot count columns into one row per measure. Intended for small, already aggregated data."""
    struct_exprs = [
        f"struct({literal(measure)} AS measure, {comma_join(f'{expression} AS {name}' for name, expression in columns.items())})"
        for measure, columns in counts_by_measure.items()
    ]
    return wide_df.selectExpr(*keys, f"inline(array({comma_join(struct_exprs)}))")


def compute_station_year_coverage(
    raw_df: DataFrame, stations_df: DataFrame, years: Sequence[int] = YEARS
) -> DataFrame:
    """Compute the report count and the fraction of hours with a report for every requested station-year."""
    filtered_df = Lookup(stations_df.selectExpr(*REPORT_ID_ALIASES)).join(
        filter_source_years(raw_df, years), STATION_KEYS, "left_semi"
    )
    reports_df = parse_readings(
        filtered_df,
        ["usaf_station AS usaf", "wban_station AS wban", "source_year AS year"],
        [],
    )
    group_keys = ["usaf", "wban", "year"]
    hour_in_year = f"CASE WHEN year({minute_to_date('utc_minute')}) = year THEN {truncate_to_hour('utc_minute')} END AS hour"
    hourly_counts_df = summarize(
        reports_df, [*group_keys, hour_in_year], "count(*) AS n_rows"
    )
    yearly_counts_df = summarize(
        hourly_counts_df, group_keys, "sum(n_rows) AS n_rows", "count(hour) AS n_hours"
    )
    return (
        expand_station_years(stations_df, years)
        .join(yearly_counts_df, group_keys, "left")
        .selectExpr(
            "station_order",
            "usaf",
            "wban",
            "icao",
            "year",
            "coalesce(n_rows, 0) AS n_rows",
            "if(n_rows > 0, 'present', 'empty') AS status",
            "coalesce(n_hours, 0) AS n_hours",
            "coalesce(n_hours, 0) / (24 * dayofyear(make_date(year, 12, 31))) AS coverage",
        )
    )


def airport_coverage(
    airport_dim_df: DataFrame,
    airports_df: DataFrame,
    catalog_df: DataFrame,
    raw_df: DataFrame,
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Return a status for every target airport code: covered, or the reason it has no weather data."""
    reporting_df = filter_source_years(raw_df, years).selectExpr(
        "usaf_station AS usaf", "wban_station AS wban", "true AS reports"
    )
    stations_df = (
        catalog_df.select("icao", "usaf", "wban")
        .distinct()
        .join(reporting_df.distinct(), ["usaf", "wban"], "left")
    )
    airport_lookup_df = (
        clean_airport_lookup(airports_df)
        .selectExpr("code", "icao", "true AS is_listed")
        .distinct()
    )
    codes_df = (
        clean_target_airports(airport_dim_df)
        .select("code")
        .filter("code IS NOT NULL")
        .distinct()
    )
    totals_df = summarize(
        codes_df.join(airport_lookup_df, "code", "left").join(
            stations_df.selectExpr("*", "true AS is_catalogued"), "icao", "left"
        ),
        ["code"],
        "count(is_listed) AS n_listed",
        "count(icao) AS n_icao",
        "count(is_catalogued) AS n_catalogued",
        f"count(DISTINCT usaf, wban) FILTER (WHERE {HAS_REAL_IDS}) AS n_stations",
        f"count(DISTINCT usaf, wban) FILTER (WHERE {HAS_REAL_IDS} AND reports) AS n_reporting",
    )
    status_expr = """
        CASE WHEN n_listed = 0 THEN 'unknown_code'
             WHEN n_icao = 0 THEN 'no_icao'
             WHEN n_catalogued = 0 THEN 'no_station'
             WHEN n_stations = 0 THEN 'placeholder_only'
             WHEN n_reporting = 0 THEN 'no_reports'
             ELSE 'covered' END AS status"""
    return totals_df.selectExpr("code", status_expr, "n_stations", "n_reporting")


def compute_measure_completeness(raw_df: DataFrame) -> DataFrame:
    """Count null, unparseable, sentinel and valid values per station, source year and raw measure."""
    group_keys = [*STATION_KEYS, "source_year"]
    parsed_df = with_column_exprs(
        with_optional_columns(raw_df),
        **{f"number_{f.source}": parse_integer(f.source) for f in WEATHER_FIELDS},
    )
    agg_exprs = ["count(*) AS n_rows"]
    counts_by_measure = {}
    for field in WEATHER_FIELDS:
        name = field.source
        agg_exprs += [
            f"count({name}) AS texts_{name}",
            f"count(number_{name}) AS numbers_{name}",
            f"count_if(number_{name} = {field.sentinel}) AS sentinels_{name}",
        ]
        counts_by_measure[name] = {
            "n_absent": f"n_rows - texts_{name}",
            "n_unreadable": f"texts_{name} - numbers_{name}",
            "n_sentinel": f"sentinels_{name}",
            "n_valid": f"numbers_{name} - sentinels_{name}",
        }
    return _unpivot_measure_counts(
        summarize(parsed_df, group_keys, *agg_exprs), group_keys, counts_by_measure
    )


def audit_daily_losses(
    reports_df: DataFrame, offsets_df: DataFrame, seasons: Seasons = US_DST_SEASONS
) -> DataFrame:
    """Count the classic `airport_reports` rows that the daily table keeps or drops, per station-year and reason."""
    group_keys = [*STATION_YEAR_KEYS, "icao"]
    season_counts_df = summarize(
        reports_df,
        [*group_keys, f"{in_dst_season('date', seasons)} AS is_dst"],
        "count(*) AS n",
    )
    offset_flags_df = summarize(
        offsets_df, ["icao", "is_dst"], f"bool_or({IS_FRACTIONAL_OFFSET}) AS fractional"
    )
    matched_count_expr = "sum(if(fractional IS NULL, 0, n))"
    return summarize(
        join_null_safe(season_counts_df, offset_flags_df, ["icao", "is_dst"], "left"),
        group_keys,
        "sum(n) AS n_rows",
        "sum(if(is_dst IS NULL, n, 0)) AS n_bad_date",
        "sum(if(is_dst IS NOT NULL AND fractional IS NULL, n, 0)) AS n_no_offset",
        f"if(bool_or(fractional), {matched_count_expr}, 0) AS n_fractional",
        f"if(bool_or(fractional), 0, {matched_count_expr}) AS n_kept",
    )


def audit_local_time_errors(
    reports_df: DataFrame, zone_offsets_df: DataFrame, seasons: Seasons = US_DST_SEASONS
) -> DataFrame:
    """Count local time and date errors caused by fixed DST dates, per time zone. Expects raw reports with `iana_zone`."""
    timestamped_df = parse_timestamped_readings(
        reports_df.filter("iana_zone IS NOT NULL"), ["iana_zone AS timezone"], []
    )
    offset_lookup = Lookup(
        summarize(
            zone_offsets_df,
            ["tz_name AS timezone", "is_dst"],
            "min(utc_offset_h) AS offset_h",
        )
    )
    flagged_df = with_column_exprs(
        timestamped_df, is_dst=in_dst_season(minute_to_date("utc_minute"), seasons)
    )
    comparison_df = with_column_exprs(
        offset_lookup.join(flagged_df, ["timezone", "is_dst"], "left"),
        true_time=utc_to_local_minute("utc_minute", "timezone"),
        fixed_time=f"utc_minute + offset_h * {HOUR}",
    )
    return summarize(
        comparison_df,
        ["timezone"],
        "count(*) AS n_rows",
        "count_if(offset_h IS NULL) AS n_no_offset",
        "count_if(fixed_time <> true_time) AS n_wrong_time",
        f"count_if({minute_to_date('fixed_time')} <> {minute_to_date('true_time')}) AS n_wrong_date",
    )


def audit_hourly_null_losses(reports_df: DataFrame) -> DataFrame:
    """Count null hourly means per airport, year and measure, given classic `get_distinct_reports` output.

    A null mean is recoverable if its hour has at least one non-null reading.
    """
    group_keys = ["icao", "year"]
    hourly_counts_df = summarize(
        reports_df,
        HOUR_KEYS,
        "count(*) AS n",
        *(f"count({m.name}) AS {m.name}" for m in MEASURES),
    )
    totals_df = summarize(
        hourly_counts_df,
        group_keys,
        "count(*) AS n_hours",
        *(f"count_if({m.name} < n) AS null_{m.name}" for m in MEASURES),
        *(
            f"count_if({m.name} < n AND {m.name} > 0) AS voided_{m.name}"
            for m in MEASURES
        ),
    )
    counts_by_measure = {
        m.hourly: {
            "n_hours": "n_hours",
            "n_null": f"null_{m.name}",
            "n_recoverable": f"voided_{m.name}",
        }
        for m in MEASURES
    }
    return _unpivot_measure_counts(totals_df, group_keys, counts_by_measure)


def audit_duplicate_reports(raw_df: DataFrame) -> DataFrame:
    """Count each station's timestamped rows, distinct reports, distinct versions and (time, report type) slots.

    Each level is a plain aggregation of the previous one, so map-side partial aggregation collapses any number of
    duplicates or retransmissions.
    """
    slot_keys = [*STATION_KEYS, "utc_minute", "report_type"]
    version_keys = [*slot_keys, *(field.name for field in WEATHER_FIELDS)]
    readings_df = parse_timestamped_readings(
        raw_df, [*STATION_KEYS, "report_type", "report_id"], WEATHER_FIELDS
    )
    row_count_expr = "sum(n_rows) AS n_rows"
    report_count_expr = "sum(n_reports) AS n_reports"
    reports_df = summarize(
        readings_df, [*version_keys, "report_id"], "count(*) AS n_rows"
    )
    versions_df = summarize(
        reports_df, version_keys, row_count_expr, "count(*) AS n_reports"
    )
    slots_df = summarize(
        versions_df,
        slot_keys,
        row_count_expr,
        report_count_expr,
        "count(*) AS versions",
    )
    return summarize(
        slots_df,
        STATION_KEYS,
        row_count_expr,
        report_count_expr,
        "sum(versions) AS n_versions",
        "count(*) AS n_slots",
        "count_if(versions > 1) AS n_conflicts",
    )
