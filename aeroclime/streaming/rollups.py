"""Hourly means, daily extremes and latest conditions from a stream of raw reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aeroclime.functions.times import minute_to_timestamp
from aeroclime.jobs.merges import (
    union_with_stored_matches,
    insert_absent,
    merge_daily,
    merge_hourly,
    open_time_partitioned_table,
)
from aeroclime.measures import STATION_KEYS, TEMPERATURE, WEATHER_FIELDS, YEARS
from aeroclime.operators import corrected
from aeroclime.operators.cleaning import (
    convert_units,
    parse_timestamped_readings,
    with_utc_time_columns,
)
from aeroclime.operators.frames import get_last_per_key
from aeroclime.operators.lookup import Lookup
from aeroclime.session import materialize
from aeroclime.sources.stored import VersionedTable
from aeroclime.streaming.runner import start_stream


def start_hourly_means(
    raw: DataFrame,
    stations: Lookup,
    folder: str,
    years: Sequence[int] = YEARS,
    max_delay_hours: int = 24,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the `means` table with the corrected hourly means of reports received within `max_delay_hours`.

    Reports that are 'late', 'early' or 'untimed' are deduplicated and written to the `set_aside` table with that
    reason. The delay is based on the report's own received_at, not on when its file arrives.
    """

    def process_batch(batch_df: DataFrame) -> None:
        classified_df = materialize(batch_df)
        rejected_table = open_time_partitioned_table(
            batch_df.sparkSession, f"{folder}/set_aside", "received_at"
        )
        insert_absent(
            rejected_table,
            classified_df.filter("reason IS NOT NULL"),
            ["report_id"],
            "received_at",
        )
        merge_hourly(classified_df.filter("reason IS NULL"), folder)

    reports_df = corrected.join_station_lookup(raw, stations, years)
    delay_expr = f"received_at - {minute_to_timestamp('utc_minute')}"
    reason_expr = f"""
        CASE WHEN utc_minute IS NULL THEN 'untimed'
             WHEN {delay_expr} < INTERVAL 0 HOURS THEN 'early'
             WHEN {delay_expr} > INTERVAL {max_delay_hours} HOURS THEN 'late' END AS reason"""
    return start_stream(
        with_utc_time_columns(reports_df).selectExpr(*reports_df.columns, reason_expr),
        process_batch,
        folder,
        "means",
        interval,
    )


def start_daily_extremes(
    raw: DataFrame,
    stations: Lookup,
    folder: str,
    years: Sequence[int] = YEARS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the `extremes` table with the corrected daily extremes and each day's last_received_at.

    Arbitrarily late reports can still update their day's extremes, so a day is never finalized.
    """

    def process_batch(batch_df: DataFrame) -> None:
        merge_daily(
            corrected.daily_extremes(batch_df, "max(received_at) AS last_received_at"),
            f"{folder}/extremes",
        )

    readings_df = corrected.get_readings_with_local_date(
        corrected.join_station_lookup(raw, stations, years), ["received_at"]
    )
    return start_stream(readings_df, process_batch, folder, "extremes", interval)


def start_latest_conditions(
    raw: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the `conditions` table with each station's latest report that has a temperature.

    Reports are ordered by observation time, so a late-arriving older report never overwrites a newer one.
    """
    order_cols = ["utc_time", "received_at", "report_id"]

    def process_batch(batch_df: DataFrame) -> None:
        table = VersionedTable(
            batch_df.sparkSession, f"{folder}/conditions", keys=STATION_KEYS
        )
        table.add(
            get_last_per_key(
                union_with_stored_matches(
                    table, get_last_per_key(batch_df, STATION_KEYS, order_cols)
                ),
                STATION_KEYS,
                order_cols,
            )
        )

    readings_df = parse_timestamped_readings(
        raw,
        [*STATION_KEYS, "received_at", "report_id"],
        WEATHER_FIELDS,
        required=[TEMPERATURE],
    )
    reports_df = convert_units(readings_df, WEATHER_FIELDS).select(
        *STATION_KEYS, *order_cols, *(field.name for field in WEATHER_FIELDS)
    )
    return start_stream(reports_df, process_batch, folder, "conditions", interval)
