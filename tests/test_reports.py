"""Test loading archives into the raw reports table."""

import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from aeroclime import cli
from aeroclime.functions.records import ALL_FIXED_FIELDS
from aeroclime.jobs import reports
from aeroclime.plans import files, observations
from aeroclime.plans.dataset import Dataset
from aeroclime.sources.stored import VersionedTable
from tests.builders import make_archive_name, gzip_lines, record
from tests.by_hand import archive_results, read_gzip_lines
from tests.comparing import assert_same_rows, rows


def test_report_ids_are_stable_across_reloads_and_independent_of_other_files(
    spark, tmp_path
):
    def load_batch(
        batch_name: str, table_name: str, archives: dict[int, bytes]
    ) -> list[tuple]:
        (tmp_path / batch_name).mkdir()
        for station_id, content in archives.items():
            (
                archive_path := tmp_path
                / batch_name
                / make_archive_name(station_id, 2023)
            ).write_bytes(content)
            os.utime(archive_path, (86400, 86400))
        loaded_df = reports.load_reports(
            spark, str(tmp_path / batch_name), str(tmp_path / table_name)
        )
        return rows(
            loaded_df, "wban_station", "line_number", "report_id", "received_at"
        )

    large_archive = gzip_lines("short", "", *[record()] * 20_000)
    initial_rows = load_batch("a", "data", {1: large_archive, 2: gzip_lines(record())})
    assert [row[1] for row in initial_rows] == [*range(3, 20_003), 1] and initial_rows[
        0
    ][3] == datetime(1970, 1, 2)
    assert (
        load_batch(
            "b",
            "data",
            {1: large_archive, 2: gzip_lines(record())[:-5], 3: gzip_lines(record())},
        )[:-1]
        == initial_rows
    )
    assert load_batch("c", "elsewhere", {2: gzip_lines(record())}) == initial_rows[-1:]


def test_file_numbers_are_unique_despite_hash_collisions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(reports, "LINE_BITS", 57)
    file_names_df = spark.range(20).selectExpr("string(id) AS file_name")
    registry = VersionedTable(spark, str(tmp_path))
    numbered_files = rows(reports._with_file_numbers(file_names_df, registry))
    assert (
        len({file_number for _, file_number in numbered_files}) == 20
        and registry.version() > 2
    )
    assert rows(reports._with_file_numbers(file_names_df, registry)) == numbered_files


def test_queries_run_on_loaded_reports_table(spark, data_root, tmp_path):
    source_dir = data_root / "sf0.001"
    for name in ("airport_dim", "airports", "station_catalog", "zone_polygons"):
        Path(tmp_path, f"{name}.parquet").symlink_to(source_dir / f"{name}.parquet")
    cli.main(
        [
            "reports",
            "--archives",
            Dataset(spark, str(source_dir)).restore_archives(),
            "--data",
            str(tmp_path),
        ]
    )
    daily_from_reports_df = observations.daily_weather_corrected(spark, str(tmp_path))
    assert_same_rows(
        daily_from_reports_df, files.corrected_weather_job(spark, str(source_dir))
    )
