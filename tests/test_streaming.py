"""Test streaming queries across micro-batches, restarts and failures."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from aeroclime import cli
from aeroclime.operators import corrected, decoding
from aeroclime.sources.stored import VersionedTable
from aeroclime.streaming import ingest, rollups, sessions
from aeroclime.streaming.runner import (
    split_by_arrival,
    await_termination,
    read_inbox_stream,
)
from tests.builders import (
    make_archive_name,
    make_airport_dimensions,
    make_dataframe,
    gzip_lines,
    record,
    make_report,
    make_report_at,
    make_station,
    write_dataset,
)
from tests.comparing import rows

NOON = datetime(2023, 1, 15, 12)
HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends rows to the inbox and reads it as a stream."""

    def append_batch(*new_rows, table="raw_observations"):
        make_dataframe(spark, table, list(new_rows)).coalesce(1).write.mode(
            "append"
        ).parquet(f"{tmp_path}/inbox")
        return read_inbox_stream(spark, f"{tmp_path}/inbox", table)

    return append_batch


def test_split_by_arrival_preserves_rows_and_order(spark):
    history_df = make_dataframe(
        spark,
        "raw_observations",
        [make_report_at(1, NOON + step // 2 * MICROSECOND) for step in range(30)],
    )
    batches = [
        rows(batch_df, "received_at")
        for batch_df in split_by_arrival(history_df, "received_at", 3)
    ]
    assert all(batches) and sum(batches, []) == rows(history_df, "received_at")


def test_archive_batch_retry_is_idempotent_after_partial_failure(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "stream")
    landing_dir.mkdir()
    (landing_dir / make_archive_name(1, 2023)).write_bytes(
        gzip_lines(record(), record())
    )
    (landing_dir / make_archive_name(2, 2023)).write_bytes(b"")

    def inject_failure(*_):
        raise ConnectionError("stopped after the observations were stored")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(decoding, "daily_inventory", inject_failure)
        ingest.watch_archives(spark, str(landing_dir), output_dir)
    (landing_dir / make_archive_name(3, 2023)).write_bytes(
        gzip_lines(record(time="2400"))
    )
    ingest.watch_archives(spark, str(landing_dir), output_dir)

    inventory_df = ingest.read_inventory(spark, output_dir)
    assert rows(inventory_df, "wban", "utc_date", "n_records") == [
        ("00001", NOON.date(), 2),
        ("00003", None, 1),
    ]
    assert VersionedTable(spark, f"{output_dir}/landed_records").read().count() == 3
    assert rows(ingest.read_quarantine(spark, output_dir), "file_name") == [
        (make_archive_name(2, 2023),)
    ]


def test_repaired_archives_are_ingested_exactly_once_while_stream_runs(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "stream")
    valid_archive = gzip_lines(record(), record())
    landing_dir.mkdir()
    # Simulate a truncated download and an empty download.
    for station_id, content in ((1, valid_archive[:-9]), (2, b"")):
        (landing_dir / make_archive_name(station_id, 2023)).write_bytes(content)

    def wait_for_quarantine(n_files: int) -> None:
        deadline = time.monotonic() + 180
        ledger = VersionedTable(spark, f"{output_dir}/ledger")
        while (
            not ledger.version()
            or ingest.read_quarantine(spark, output_dir).count() != n_files
        ):
            assert time.monotonic() < deadline and not ingest_future.done()
            time.sleep(0.5)

    with ThreadPoolExecutor() as pool:
        ingest_future = pool.submit(
            ingest.watch_archives,
            spark,
            str(landing_dir),
            output_dir,
            "1 second",
            sweep_seconds=1,
        )
        try:
            wait_for_quarantine(2)
            for file in landing_dir.iterdir():
                file.write_bytes(valid_archive)
            wait_for_quarantine(0)
        finally:
            for query in spark.streams.active:
                query.stop()
    ingest_future.result()
    assert rows(ingest.read_inventory(spark, output_dir), "wban", "n_records") == [
        ("00001", 2),
        ("00002", 2),
    ]
    assert VersionedTable(spark, f"{output_dir}/landed_records").read().count() == 4


def test_record_feed_deduplicates_lines_regardless_of_lateness(spark, tmp_path, arrive):
    catalog_lookup = decoding.build_catalog_lookup(
        make_dataframe(spark, "station_catalog", [make_station(1)])
    )
    valid = {"line_id": 1, "record_text": record(), "received_at": NOON}
    unmatched = {"line_id": 2, "record_text": record(9), "received_at": NOON}
    next_year = {**valid, "line_id": 3, "received_at": datetime(2024, 6, 1)}
    late = {**valid, "line_id": 4}
    for lines in ([valid, valid, unmatched, next_year], [valid, unmatched, late]):
        await_termination(
            ingest.start_record_feed(
                arrive(*lines, table="record_feed"), catalog_lookup, str(tmp_path)
            )
        )
    assert rows(
        VersionedTable(spark, f"{tmp_path}/feed_records").read(), "line_id"
    ) == [(1,), (3,), (4,)]
    quarantine_df = VersionedTable(spark, f"{tmp_path}/quarantined_lines").read()
    assert rows(quarantine_df, "record_text", "status") == [
        (record(9), "unknown_station")
    ]


def test_hourly_means_allow_one_day_of_lateness_and_quarantine_rejected_reports(
    spark, tmp_path, arrive
):
    stations = corrected.station_lookup(
        make_dataframe(spark, "station_catalog", [make_station(1, "KSEA")])
    )
    next_day = NOON + 24 * HOUR
    late_arrivals = [(100, next_day), (200, next_day), (9, next_day + MICROSECOND)]
    batches = [
        [
            make_report_at(1, NOON, 100),
            make_report_at(1, NOON, 500, received_at=NOON - MICROSECOND),
            make_report(1, "20230115", "2400"),
        ],
        [make_report_at(1, next_day, 50), make_report(9, "20230115", "2400")],
        [
            make_report_at(1, NOON, tenths, received_at=arrival_time)
            for tenths, arrival_time in late_arrivals
        ],
    ]
    for batch in batches:
        await_termination(
            rollups.start_hourly_means(arrive(*batch), stations, str(tmp_path))
        )
    means_df = VersionedTable(spark, f"{tmp_path}/means").read()
    assert rows(means_df, "utc_hour", "temperature_c") == [
        (NOON, 15.0),
        (next_day, 5.0),
    ]
    assert rows(VersionedTable(spark, f"{tmp_path}/set_aside").read(), "reason") == [
        ("early",),
        ("late",),
        ("untimed",),
    ]


def test_hourly_means_handle_out_of_order_reports_and_side_table_failure(
    spark, tmp_path, arrive, monkeypatch
):
    stations = corrected.station_lookup(
        make_dataframe(spark, "station_catalog", [make_station(1, "KSEA")])
    )
    next_week = NOON + 7 * 24 * HOUR

    def inject_failure(*_):
        raise ConnectionError("the side table cannot be written")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="side table"
    ):
        patch.setattr(rollups, "insert_absent", inject_failure)
        stream_df = arrive(
            make_report_at(1, NOON, 100), make_report_at(1, next_week, 50)
        )
        await_termination(
            rollups.start_hourly_means(
                stream_df, stations, str(tmp_path), interval="1 second"
            )
        )
    await_termination(
        rollups.start_hourly_means(
            arrive(make_report_at(1, NOON, 200)), stations, str(tmp_path)
        )
    )
    means_table = VersionedTable(spark, f"{tmp_path}/means")
    assert means_table.version() == 2 and rows(
        means_table.read(), "utc_hour", "temperature_c"
    ) == [(NOON, 15.0), (next_week, 5.0)]


def test_daily_extremes_accept_report_arriving_one_year_late(spark, tmp_path, arrive):
    data_dir = write_dataset(tmp_path / "data", **make_airport_dimensions())
    next_year = NOON + 365 * 24 * HOUR
    for batch in (
        [make_report_at(1, NOON), make_report_at(1, next_year)],
        [make_report_at(1, NOON, -50, received_at=next_year)],
    ):
        arrive(*batch)
        cli.main(
            [
                "stream",
                "daily",
                "--inbox",
                f"{tmp_path}/inbox",
                "--data",
                data_dir,
                "--output",
                str(tmp_path),
            ]
        )
    extremes_df = VersionedTable(spark, f"{tmp_path}/extremes").read()
    assert rows(extremes_df, "date", "min_temperature", "last_received_at") == [
        (NOON.date(), -5.0, next_year),
        (next_year.date(), 10.0, next_year),
    ]


def test_late_report_with_older_event_time_does_not_overwrite_latest_conditions(
    spark, tmp_path, arrive
):
    late_report = make_report_at(1, NOON - HOUR, 50, received_at=NOON + HOUR)
    for batch in (
        [make_report_at(1, NOON, 100)],
        [
            late_report,
            make_report_at(1, NOON + HOUR, 9999),
            make_report_at(2, NOON, 70),
        ],
    ):
        await_termination(
            rollups.start_latest_conditions(arrive(*batch), str(tmp_path))
        )
    conditions_df = VersionedTable(spark, f"{tmp_path}/conditions").read()
    assert rows(conditions_df, "wban_station", "temperature") == [
        ("00001", 10.0),
        ("00002", 7.0),
    ]


def test_gap_of_exactly_six_hours_extends_session_across_restarts(
    spark, tmp_path, arrive
):
    times = [NOON, NOON + 6 * HOUR, NOON + 12 * HOUR + MICROSECOND, NOON + 500 * HOUR]
    first, second, third, fourth = (
        make_report_at(1, arrival_time) for arrival_time in times
    )
    for batch in ([first], [first, second], [third, fourth]):
        await_termination(
            sessions.start_delivery_sessions(arrive(*batch), str(tmp_path))
        )
    actual = rows(
        sessions.read_delivery_sessions(spark, str(tmp_path)),
        "* EXCEPT (usaf_station, wban_station)",
    )
    assert actual == [
        (times[0], times[1], 2),
        (times[2], times[2], 1),
        (times[3], times[3], 1),
    ]

    # A file that arrives weeks out of order fills the gap and merges the first two sessions.
    await_termination(
        sessions.start_delivery_sessions(
            arrive(second, make_report_at(1, NOON + 9 * HOUR)), str(tmp_path)
        )
    )
    actual = rows(
        sessions.read_delivery_sessions(spark, str(tmp_path)),
        "* EXCEPT (usaf_station, wban_station)",
    )
    assert actual == [(times[0], times[2], 4), (times[3], times[3], 1)]
