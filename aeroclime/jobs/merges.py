"""Incrementally merge new, late and corrected reports into versioned tables, with the same result as a full rebuild.

Each merge scans only the partitions and writes only the keys affected by its batch. Merges are idempotent: rerunning
one, after an interruption or by mistake, does not change the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aeroclime.functions.times import truncate_to_hour, minute_to_timestamp
from aeroclime.measures import MEASURE_NAMES, STATION_KEYS, WEATHER_FIELDS
from aeroclime.operators import corrected
from aeroclime.operators.cleaning import (
    convert_units,
    parse_timestamped_readings,
    untimed,
)
from aeroclime.operators.frames import with_column_exprs, get_last_per_key, summarize
from aeroclime.operators.lookup import Lookup, join_null_safe
from aeroclime.session import materialize
from aeroclime.sources.stored import VersionedTable

# Time partition granularities, each mapped to the divisor that truncates a YYYYMMDD date to that grain.
GRAINS = {"year": 10000, "month": 100, "day": 1}
GRAIN_SETTING = "spark.aeroclime.table.grain"

REPORT_MERGE_KEYS = (*STATION_KEYS, "utc_time", "report_type")


def open_time_partitioned_table(
    spark: SparkSession, folder: str, time_col: str, keys: Sequence[str] = ()
) -> VersionedTable:
    """Open a versioned table partitioned by the year, month or day of `time_col`, per the session's `GRAIN_SETTING`."""
    date = f"CAST({time_col} AS DATE)"
    divisor = GRAINS[spark.conf.get(GRAIN_SETTING, "month")]
    return VersionedTable(
        spark,
        folder,
        f"(year({date}) * 10000 + month({date}) * 100 + day({date})) div {divisor}",
        keys,
    )


def insert_absent(
    table: VersionedTable,
    df: DataFrame,
    keys: Sequence[str],
    arrival_col: str | None = None,
) -> None:
    """Append the distinct rows of `df` whose non-null `keys` are not already in the table.

    If duplicates share an arrival timestamp, pass `arrival_col` to scan only files that overlap the batch's time range.
    """
    df = df.distinct()
    if table.version():
        df = materialize(df)
        existing_df = table.read_around(df)
        if arrival_col:
            min_ts, max_ts = df.selectExpr(
                f"string(min({arrival_col}))", f"string(max({arrival_col}))"
            ).first()
            if min_ts is None:
                return
            existing_df = existing_df.filter(
                f"{arrival_col} BETWEEN TIMESTAMP_NTZ '{min_ts}' AND TIMESTAMP_NTZ '{max_ts}'"
            )
        existing_keys_df = Lookup(df.select(*keys), salted=False).join(
            existing_df.select(*keys), keys, "left_semi"
        )
        df = df.join(existing_keys_df, list(keys), "left_anti").selectExpr(*df.columns)
    table.add(df)


def union_with_stored_matches(table: VersionedTable, df: DataFrame) -> DataFrame:
    """Union `df` with the existing table rows that have matching keys."""
    if not table.version():
        return df
    df = materialize(df)
    affected_keys = Lookup(df.select(table.keys).distinct(), salted=False)
    return df.unionByName(
        affected_keys.join(
            table.read_around(affected_keys.rows), table.keys, "left_semi"
        )
    )


def insert_and_read_groups(
    table: VersionedTable, df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Insert the new rows of an already deduplicated `df` and return all table rows in the affected groups."""
    combined_df = df = materialize(df)
    if table.version():
        affected_groups = Lookup(df.select(*group_cols).distinct(), salted=False)
        existing_df = materialize(
            affected_groups.join(
                table.read_around(affected_groups.rows), group_cols, "left_semi"
            )
        )
        df = join_null_safe(df, existing_df, df.columns, "left_anti")
        combined_df = df.unionByName(existing_df)
    table.add(df)
    return combined_df


def merge_hourly(reports: DataFrame, folder: str) -> VersionedTable:
    """Merge raw reports, tagged with their airport, into the corrected hourly means stored in `folder`.

    Duplicate reports cannot be detected from a mean, so the deduplicated readings are also stored and used to
    recompute the means for the hours affected by each batch.
    """
    spark = reports.sparkSession
    keys = ["icao", "utc_hour"]
    batch_df = with_column_exprs(
        corrected.deduplicate_airport_readings(reports),
        utc_hour=minute_to_timestamp(truncate_to_hour("utc_minute")),
    )
    combined_df = insert_and_read_groups(
        open_time_partitioned_table(spark, f"{folder}/readings", "utc_hour"),
        batch_df,
        keys,
    )
    means_table = open_time_partitioned_table(
        spark, f"{folder}/means", "utc_hour", keys
    )
    means_table.add(corrected.hourly_means(combined_df.drop("utc_hour")))
    return means_table


def merge_daily(daily_df: DataFrame, folder: str) -> VersionedTable:
    """Merge a batch of daily extremes into the table in `folder`, re-aggregating days that already exist.

    Value columns prefixed with `min_` keep their minimum; all others keep their maximum.
    """
    keys = ["date", "icao"]
    table = open_time_partitioned_table(daily_df.sparkSession, folder, "date", keys)
    value_cols = [name for name in daily_df.columns if name not in keys]
    agg_exprs = [
        f"{'min' if name.startswith('min_') else 'max'}({name}) AS {name}"
        for name in value_cols
    ]
    table.add(summarize(union_with_stored_matches(table, daily_df), keys, *agg_exprs))
    return table


def merge_report_versions(raw: DataFrame, folder: str) -> VersionedTable:
    """Upsert raw reports into the `current` table, keyed by station, time and report type.

    The most recently received version replaces the entire row, regardless of batch order. Reports without a valid date
    and time are written to the `untimed` table.
    """
    spark = raw.sparkSession
    insert_absent(
        open_time_partitioned_table(spark, f"{folder}/untimed", "received_at"),
        untimed(raw),
        ["report_id"],
        "received_at",
    )

    timestamped_df = parse_timestamped_readings(
        raw, [*STATION_KEYS, "report_type", "report_id", "received_at"], WEATHER_FIELDS
    )
    columns = [
        *REPORT_MERGE_KEYS,
        "report_id",
        "received_at",
        *MEASURE_NAMES,
        "wind_direction",
    ]
    current_table = open_time_partitioned_table(
        spark, f"{folder}/current", "utc_time", REPORT_MERGE_KEYS
    )
    versions_df = union_with_stored_matches(
        current_table,
        convert_units(timestamped_df, WEATHER_FIELDS).selectExpr(*columns),
    )
    current_table.add(
        get_last_per_key(versions_df, REPORT_MERGE_KEYS, ["received_at", "report_id"])
    )
    return current_table


def changes_since(
    table: VersionedTable, version: int, keys: Sequence[str]
) -> DataFrame:
    """Return the current rows with a `change` column relative to `version`: 'inserted', 'updated' or 'unchanged'."""
    current_df = table.read()
    value_cols_sql = ", ".join(name for name in current_df.columns if name not in keys)
    previous_df = table.read(version).selectExpr(
        *keys, f"struct({value_cols_sql}) AS before"
    )
    change_expr = f"""
        CASE WHEN before IS NULL THEN 'inserted'
             WHEN before = struct({value_cols_sql}) THEN 'unchanged'
             ELSE 'updated' END"""
    return with_column_exprs(
        current_df.join(previous_df, list(keys), "left"), change=change_expr
    ).drop("before")
