"""Validate the raw lines in a `record_text` column and parse them into string fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from aeroclime.functions import records
from aeroclime.measures import STATION_KEYS, WEATHER_FIELDS
from aeroclime.operators.cleaning import (
    convert_units,
    parse_readings,
    with_utc_time_columns,
)
from aeroclime.operators.frames import with_column_exprs, summarize
from aeroclime.operators.lookup import Lookup
from aeroclime.operators.stations import REPORT_ID_ALIASES

ALL_FIELDS = (*records.FIXED_FIELDS, *records.OPTIONAL_FIELDS)


def _extract_fixed_field(name: str) -> str:
    return records.fixed_field("record_text", name)


def decode(
    lines: DataFrame, passthrough: Sequence[str], fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Select `passthrough` columns and extract `fields` as untrimmed, unvalidated strings, skipping non-record lines."""
    record_lines = lines.filter(records.is_record("record_text"))
    optional_exprs = {
        name: records.optional_field("section", name)
        for name in records.OPTIONAL_FIELDS
    }
    field_exprs = [
        optional_exprs.get(name) or _extract_fixed_field(name) for name in fields
    ]
    with_section = with_column_exprs(
        record_lines, section=records.optional_section("record_text")
    )
    return with_section.selectExpr(
        *passthrough, *(f"{expr} AS {name}" for expr, name in zip(field_exprs, fields))
    )


def decode_typed_records(lines: DataFrame, passthrough: Sequence[str]) -> DataFrame:
    """Decode records to the input columns or string fields in `passthrough`, `utc_time` and weather in physical units."""
    line_columns = [name for name in passthrough if name not in ALL_FIELDS]
    return convert_units(
        parse_readings(decode(lines, line_columns), passthrough, WEATHER_FIELDS),
        WEATHER_FIELDS,
    )


def build_catalog_lookup(catalog: DataFrame) -> Lookup:
    """Build a lookup of the catalog's distinct station ID pairs for `with_validation_status`."""
    return Lookup(
        catalog.selectExpr(*REPORT_ID_ALIASES, "true AS is_catalogued").distinct()
    )


def with_validation_status(lines: DataFrame, stations: Lookup) -> DataFrame:
    """Add each line's `status`: 'valid', or the first check that it fails."""
    with_fields = with_column_exprs(
        lines,
        **{
            name: _extract_fixed_field(name)
            for name in (*STATION_KEYS, "obs_date", "obs_time")
        },
    )
    status_expr = f"""
        CASE WHEN coalesce(record_text, '') = '' THEN 'missing'
             WHEN NOT {records.is_record("record_text")} THEN 'too_short'
             WHEN NOT {records.has_stated_length("record_text")} THEN 'bad_length'
             WHEN utc_date IS NULL THEN 'bad_date'
             WHEN utc_minute IS NULL THEN 'bad_time'
             WHEN is_catalogued IS NULL THEN 'unknown_station'
             ELSE 'valid' END AS status"""
    return stations.join(
        with_utc_time_columns(with_fields), STATION_KEYS, "left"
    ).selectExpr(*lines.columns, status_expr)


def deduplicate_with_counts(feed: DataFrame) -> DataFrame:
    """Deduplicate feed lines, recording the number of occurrences in `n_copies`."""
    return summarize(
        feed, ["line_id", "record_text", "received_at"], "count(*) AS n_copies"
    )


def daily_inventory(typed_records: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Compute the record count and temperature range of `decode_typed_records` output per file and UTC date."""
    return summarize(
        typed_records,
        [*file_keys, "CAST(utc_time AS DATE) AS utc_date"],
        "count(*) AS n_records",
        "min(temperature) AS min_temperature",
        "max(temperature) AS max_temperature",
    )
