"""Test that merges are order-independent, idempotent and recoverable after a failure."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from aeroclime.jobs import merges
from aeroclime.operators import corrected
from aeroclime.operators.frames import with_column_exprs
from aeroclime.sources.stored import VersionedTable
from tests.builders import make_dataframe, make_report, make_report_at
from tests.comparing import rows

NOON = datetime(2023, 1, 15, 12)
JULY = datetime(2023, 7, 1, 12)


def make_enriched_observations(spark, *reports):
    return make_dataframe(spark, "raw_observations", list(reports)).selectExpr(
        "*", "'KSEA' AS icao", "'UTC' AS iana_zone"
    )


def test_hourly_merge_recovers_from_failure_between_table_writes(
    spark, tmp_path, monkeypatch
):
    initial_df = make_enriched_observations(
        spark, make_report_at(1, NOON, 100), make_report_at(1, JULY, 250)
    )
    updates_df = make_enriched_observations(
        spark,
        make_report_at(1, NOON, 100),
        make_report_at(1, NOON + timedelta(minutes=30), 200),
    )
    july_files = {
        path
        for path in merges.merge_hourly(initial_df, str(tmp_path)).read().inputFiles()
        if "=202307" in path
    }

    def simulate_failure(*_):
        raise ConnectionError("stopped before the means were stored")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(corrected, "hourly_means", simulate_failure)
        merges.merge_hourly(updates_df, str(tmp_path))
    for _ in range(2):
        means_table = merges.merge_hourly(updates_df, str(tmp_path))
        changes_df = merges.changes_since(means_table, 1, ["icao", "utc_hour"])
        assert rows(changes_df, "utc_hour", "temperature_c", "change") == [
            (NOON, 15, "updated"),
            (JULY, 25, "unchanged"),
        ]
    assert VersionedTable(spark, f"{tmp_path}/readings").read().count() == 3
    assert july_files and july_files < set(means_table.read().inputFiles())


def test_daily_merge_only_widens_temperature_range(spark, tmp_path):
    reports = [
        make_report_at(1, NOON, 100),
        make_report_at(1, NOON, 9999),
        make_report_at(1, NOON, -50),
        make_report_at(1, NOON, -50),
    ]
    for report in reports:
        daily_df = corrected.daily_extremes(
            corrected.get_readings_with_local_date(
                make_enriched_observations(spark, report)
            )
        )
        table = merges.merge_daily(daily_df, str(tmp_path))
    assert rows(table.read(), "min_temperature", "max_temperature") == [(-5.0, 10.0)]


def test_late_arriving_older_version_does_not_overwrite_newer(spark, tmp_path):
    original = make_report_at(1, NOON, 100, report_type=None)
    correction = make_report_at(1, NOON, 9999, report_type=None, received_at=JULY)
    invalid_date_report = make_report(1, "20230230", "1200")
    for batch in (
        [correction, invalid_date_report],
        [original, invalid_date_report, invalid_date_report],
        [correction],
    ):
        current_table = merges.merge_report_versions(
            make_dataframe(spark, "raw_observations", batch), str(tmp_path)
        )
    assert rows(current_table.read(), "report_id", "temperature") == [
        (correction["report_id"], None)
    ]
    assert rows(VersionedTable(spark, f"{tmp_path}/untimed").read(), "obs_date") == [
        ("20230230",)
    ]


@pytest.mark.parametrize("table", ["versions", "hourly", "daily"])
def test_single_late_report_does_not_rewrite_month_partition(spark, tmp_path, table):
    def merge_and_count_rows(reports_df) -> int:
        if table == "daily":
            merges.merge_daily(
                corrected.daily_extremes(
                    corrected.get_readings_with_local_date(reports_df)
                ),
                str(tmp_path),
            )
        else:
            (
                merges.merge_hourly
                if table == "hourly"
                else merges.merge_report_versions
            )(reports_df, str(tmp_path))
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
        )

    base_df = make_enriched_observations(spark, make_report_at(1, NOON, 100))
    replicated_df = base_df.selectExpr("*", "explode(sequence(1, 20000)) AS n")
    initial_count = merge_and_count_rows(
        base_df.union(
            with_column_exprs(
                replicated_df,
                report_id="-n",
                icao="string(n)",
                usaf_station="string(n)",
            ).drop("n")
        )
    )
    assert (
        initial_count > 20_000
        and 1
        <= merge_and_count_rows(
            make_enriched_observations(
                spark, make_report_at(1, NOON, 200, received_at=JULY)
            )
        )
        - initial_count
        <= 2
    )
