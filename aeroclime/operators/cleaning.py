"""Parse the string fields of raw reports into typed columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from aeroclime.functions.numbers import parse_reading, scale_reading
from aeroclime.functions.text import parse_digits, identifier, comma_join
from aeroclime.functions.times import (
    parse_compact_date,
    to_epoch_minute,
    minute_to_timestamp,
)
from aeroclime.measures import (
    MEASURES,
    POSITION_FIELDS,
    STATION_KEYS,
    WEATHER_FIELDS,
    Field,
)
from aeroclime.operators.frames import (
    with_column_exprs,
    filter_without_pushdown,
    summarize,
    get_partition_count,
)

# Columns that are missing from the input schema when none of its stations report them.
OPTIONAL_COLUMNS = ("aa1_depth", "aa1_period_hours", "ga1_coverage_code")
BUCKETS_PER_TASK = 64


def with_optional_columns(raw: DataFrame) -> DataFrame:
    """Add any optional columns missing from `raw`, filled with nulls."""
    existing_columns = {name.lower() for name in raw.columns}
    missing_exprs = {
        name: "CAST(NULL AS STRING)"
        for name in OPTIONAL_COLUMNS
        if name not in existing_columns
    }
    return with_column_exprs(raw, **missing_exprs) if missing_exprs else raw


def filter_source_years(raw: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return the reports whose `source_year` is in `years`."""
    return raw.filter(f"source_year IN ({comma_join(years) or 'NULL'})")


def with_utc_time_columns(raw: DataFrame) -> DataFrame:
    """Add `utc_date` (null for an invalid date) and `utc_minute` (null for an invalid date or time)."""
    parsed = with_column_exprs(
        raw,
        utc_date=parse_digits("obs_date", 8, 8),
        utc_minute=parse_digits("obs_time", 1, 4),
    )
    with_date = with_column_exprs(parsed, utc_date=parse_compact_date("utc_date"))
    return with_column_exprs(
        with_date, utc_minute=to_epoch_minute("utc_date", "utc_minute")
    )


def untimed(raw: DataFrame) -> DataFrame:
    """Return the raw reports with a missing or invalid timestamp."""
    return filter_without_pushdown(
        with_utc_time_columns(raw), "utc_minute IS NULL"
    ).select(raw.columns)


def parse_readings(
    raw: DataFrame, passthrough: Sequence[str], fields: Sequence[Field] = MEASURES
) -> DataFrame:
    """Select the `passthrough` expressions, `utc_minute` and `fields` parsed as integer readings.

    Invalid values become null; no rows are dropped.
    """
    reading_exprs = [f"{parse_reading(field)} AS {field.name}" for field in fields]
    return with_utc_time_columns(with_optional_columns(raw)).selectExpr(
        *passthrough, "utc_minute", *reading_exprs
    )


def parse_timestamped_readings(
    raw: DataFrame,
    passthrough: Sequence[str],
    fields: Sequence[Field] = MEASURES,
    required: Sequence[Field] = (),
) -> DataFrame:
    """Apply `parse_readings`, keeping only rows with a valid timestamp and non-null `required` fields."""
    not_null_condition = " AND ".join(
        f"{name} IS NOT NULL"
        for name in ["utc_minute", *(field.name for field in required)]
    )
    return filter_without_pushdown(
        parse_readings(raw, passthrough, fields), not_null_condition
    )


def deduplicate_reports(
    raw: DataFrame,
    fields: Sequence[Field] = MEASURES,
    required: Sequence[Field] = (),
    n_tasks: int | None = None,
) -> DataFrame:
    """Return timestamped station readings with duplicate reports removed.

    Rows sharing a report_id are duplicates. They are rare, so map-side deduplication would only waste memory.
    IDs are hashed into buckets (`lot`) spread over `n_tasks` partitions, derived from the row count by default.
    """
    n_tasks = n_tasks or get_partition_count(raw.sparkSession, raw.count())
    readings = parse_timestamped_readings(
        raw, ["report_id", *STATION_KEYS], fields, required
    )
    bucketed = with_column_exprs(
        readings, lot=f"pmod(xxhash64(report_id), {n_tasks * BUCKETS_PER_TASK})"
    )
    return bucketed.repartition(n_tasks, "lot").distinct()


def aggregate_report_totals(
    reports: DataFrame, keys: Sequence[str], n_tasks: int, aggregates: Mapping[str, str]
) -> DataFrame:
    """Compute named sums or counts over `deduplicate_reports` output, for potentially high-cardinality keys.

    Buckets are pre-aggregated within their partitions, so a hot key shuffles only one row per bucket.
    """
    partial_totals = summarize(
        reports,
        [*keys, "lot"],
        *(f"{expr} AS {name}" for name, expr in aggregates.items()),
    )
    return summarize(
        partial_totals.drop("lot").repartition(n_tasks, *keys),
        keys,
        *(f"sum({name}) AS {name}" for name in aggregates),
    )


def convert_units(df: DataFrame, fields: Sequence[Field] = MEASURES) -> DataFrame:
    """Scale `fields` to doubles in physical units and convert `utc_minute`, if present, to the timestamp `utc_time`."""
    conversion_exprs = {
        field.name: f"{scale_reading(field.name, field)} AS {field.name}"
        for field in fields
    }
    conversion_exprs["utc_minute"] = f"{minute_to_timestamp('utc_minute')} AS utc_time"
    return df.selectExpr(
        *(conversion_exprs.get(name, identifier(name)) for name in df.columns)
    )


def typed_observations(raw: DataFrame) -> DataFrame:
    """Return every report with its timestamp, and its position and weather fields in physical units."""
    fields = (*POSITION_FIELDS, *WEATHER_FIELDS)
    return convert_units(
        parse_readings(raw, ["report_id", *STATION_KEYS, "source_year"], fields), fields
    )
