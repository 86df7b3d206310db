"""Apply the `quality` checks to nullify implausible, suspect, spike and stuck-sensor values in reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroclime.functions.numbers import scale_reading
from aeroclime.measures import STATION_KEYS, TEMPERATURE, WEATHER_FIELDS
from aeroclime.operators import quality
from aeroclime.operators.cleaning import convert_units, parse_timestamped_readings
from aeroclime.operators.frames import with_column_exprs, get_last_per_key, summarize
from aeroclime.operators.sequences import (
    SLICE_KEYS,
    with_bounded_slices,
    with_day_slices,
    profile_day_slices,
)

FILTER_WORDS = 1 << 19


def current_versions(raw: DataFrame) -> DataFrame:
    """Return the readings of the most recently received report per station, time and report type.

    Only skewed days are deduplicated before the shuffle; sorting the others at that stage would remove very few rows.
    """
    readings = parse_timestamped_readings(
        raw,
        [
            *STATION_KEYS,
            "report_type",
            "report_id",
            "received_at",
            "temperature_quality",
        ],
        WEATHER_FIELDS,
    )
    day_keys = [*STATION_KEYS, "slice_start"]
    versions = with_day_slices(readings)
    dedup_keys = [*STATION_KEYS, *SLICE_KEYS, "utc_minute", "report_type"]
    order_by = ["received_at", "report_id"]
    skewed_days, n_tasks = profile_day_slices(versions, STATION_KEYS)
    if not skewed_days.is_empty:
        deduplicated = get_last_per_key(
            skewed_days.join(versions, day_keys, "left_semi"), dedup_keys, order_by
        )
        versions = skewed_days.join(versions, day_keys, "left_anti").unionByName(
            deduplicated
        )
    return get_last_per_key(
        versions.repartition(n_tasks, *day_keys), dedup_keys, order_by
    ).drop(*SLICE_KEYS)


def find_failed_checks(current_reports: DataFrame) -> DataFrame:
    """Return a (report_id, check, measure, value) row for each check failed by a report from `current_versions`.

    All checks run on the original values, so removing one value never changes the result for another.
    """
    temperatures = current_reports.filter("temperature IS NOT NULL").select(
        "report_id", *STATION_KEYS, "utc_minute", "temperature"
    )
    series = with_bounded_slices(temperatures, STATION_KEYS)
    violations = quality.find_rule_violations(
        convert_units(current_reports, WEATHER_FIELDS)
    )
    failed = violations.selectExpr("report_id", "rule AS check", "measure", "value")
    value_expr = scale_reading("temperature", TEMPERATURE)
    for check_name, check_fn in (
        ("temperature_spike", quality.spiking_readings),
        ("temperature_stuck", quality.stuck_readings),
    ):
        failed = failed.union(
            check_fn(series).selectExpr(
                "report_id", f"'{check_name}'", "'temperature'", value_expr
            )
        )
    return failed


def _join_failures(reports: DataFrame, failures_by_report: DataFrame) -> DataFrame:
    """Left join failures on report_id, using a fixed-size Bloom filter to shuffle only the reports that may match."""
    word_index = f"pmod(xxhash64(report_id), {FILTER_WORDS})"
    bit_mask = "shiftleft(1L, pmod(hash(report_id), 64))"
    bloom_filter = summarize(
        failures_by_report, [f"{word_index} AS word"], f"bit_or({bit_mask}) AS bits"
    )
    probed = with_column_exprs(reports, word=word_index).join(
        F.broadcast(bloom_filter), "word", "left"
    )
    unmatched, candidates = (
        probed.filter(f"(coalesce(bits, 0) & {bit_mask}) {operator} 0")
        for operator in ("=", "<>")
    )
    joined = candidates.select(reports.columns).join(
        failures_by_report, "report_id", "left"
    )
    return joined.unionByName(
        unmatched.select(reports.columns), allowMissingColumns=True
    )


def nullify_failed_values(current_reports: DataFrame, failed: DataFrame) -> DataFrame:
    """Convert reports to physical units, nullify values flagged by `find_failed_checks` and add the sorted check names."""
    checks_expr = "array_join(sort_array(collect_list(check)), ',') AS failed_checks"
    failures_by_report = summarize(
        failed, ["report_id"], checks_expr, "collect_set(measure) AS removed"
    )
    weather_exprs = (
        f"if(array_contains(removed, '{field.name}'), NULL, {field.name}) AS {field.name}"
        for field in WEATHER_FIELDS
    )
    reports = convert_units(
        _join_failures(current_reports, failures_by_report), WEATHER_FIELDS
    )
    return reports.selectExpr(
        *STATION_KEYS,
        "utc_time",
        "report_type",
        "report_id",
        *weather_exprs,
        "failed_checks",
    )
