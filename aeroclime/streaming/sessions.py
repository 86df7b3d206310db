"""Sessionization of report arrivals, to track when each station is active or inactive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aeroclime.functions.text import comma_join
from aeroclime.functions.times import HOUR, timestamp_to_seconds, minute_to_timestamp
from aeroclime.jobs.merges import insert_and_read_groups, open_time_partitioned_table
from aeroclime.measures import STATION_KEYS
from aeroclime.operators.frames import with_column_exprs, summarize
from aeroclime.sources.stored import VersionedTable
from aeroclime.streaming.runner import start_stream

PERIOD_KEYS = (*STATION_KEYS, "period")
SESSION_SCHEMA = """
    usaf_station string, wban_station string, first_received_at timestamp_ntz, last_received_at timestamp_ntz,
    n_reports bigint"""


def start_delivery_sessions(
    raw: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the `spells` table with the first arrival, last arrival and report count per station and hour.

    Reports are deduplicated into `arrivals`, and the hours affected by each batch are recomputed from that table.
    """

    def process_batch(batch_df: DataFrame) -> None:
        spark = batch_df.sparkSession
        affected_df = insert_and_read_groups(
            open_time_partitioned_table(spark, f"{folder}/arrivals", "period"),
            batch_df.distinct(),
            PERIOD_KEYS,
        )
        min_max_exprs = (
            "min(received_at) AS first_received_at",
            "max(received_at) AS last_received_at",
        )
        hourly_df = summarize(
            affected_df, PERIOD_KEYS, *min_max_exprs, "count(*) AS n_reports"
        )
        open_time_partitioned_table(
            spark, f"{folder}/spells", "period", PERIOD_KEYS
        ).add(hourly_df)

    period_expr = minute_to_timestamp(
        f"floor({timestamp_to_seconds('received_at')} / {60 * HOUR}) * {HOUR}"
    )
    arrivals_df = raw.selectExpr(
        "report_id", *STATION_KEYS, "received_at", f"{period_expr} AS period"
    )
    return start_stream(arrivals_df, process_batch, folder, "sessions", interval)


def read_delivery_sessions(
    spark: SparkSession, folder: str, gap_hours: int = 6
) -> DataFrame:
    """Return each station's open and closed sessions, split on inactivity gaps longer than `gap_hours` (at least 1).

    Such a gap cannot fall within an hourly bucket, so the window needs only one row per hour, regardless of how many
    reports the station sends.
    """
    hourly_table = VersionedTable(spark, f"{folder}/spells")
    if not hourly_table.version():
        return spark.createDataFrame([], SESSION_SCHEMA)
    window_spec = f"OVER (PARTITION BY {comma_join(STATION_KEYS)} ORDER BY period)"
    is_new_session = f"first_received_at > lag(last_received_at) {window_spec} + INTERVAL {gap_hours} HOURS"
    return summarize(
        with_column_exprs(
            with_column_exprs(hourly_table.read(), opens=is_new_session),
            session=f"count_if(opens) {window_spec}",
        ),
        [*STATION_KEYS, "session"],
        "min(first_received_at) AS first_received_at",
        "max(last_received_at) AS last_received_at",
        "sum(n_reports) AS n_reports",
    ).drop("session")
