"""Test the output and failure recovery of the file-based jobs."""

import csv
import re
from pathlib import Path

import pytest
from pyspark import TaskContext

from aeroclime import cli
from aeroclime.jobs import loading, weather
from aeroclime.jobs.ingest import publish_ingest_status
from aeroclime.jobs.inputs import STATION_LISTS, InputFolder
from aeroclime.jobs.staging import StagingRefresh, stage_archives
from aeroclime.sources import staging
from aeroclime.sources.fileio import Folder, slices_by
from aeroclime.sources.outputs import get_latest_complete_run
from aeroclime.sources.stored import VersionedTable
from tests.builders import (
    STAGED_HEADER,
    make_archive_name,
    make_airport_dimensions,
    gzip_lines,
    record,
    write_table,
)
from tests.comparing import assert_same_rows, rows

HOURLY_HEADER = (
    "date,icao,time_utc,temperature_c,dewpoint_c,wind_speed_ms,ceiling_height_m,visibility_m,air_pressure_,precip_mm,"
    "sky_cover_percent"
)
DEFAULT_MEASURES_CSV = "7.2,4.6,61.0,1609.3,1013.2,0.5,7.0"


@pytest.fixture
def inputs(spark, tmp_path) -> InputFolder:
    folder = tmp_path / "in"
    tables = make_airport_dimensions()
    (folder / "archives").mkdir(parents=True)
    write_table(folder, "zone_polygons", tables["zone_polygons"])
    for name in STATION_LISTS:
        with (folder / f"{name}.csv").open("w") as file:
            writer = csv.DictWriter(file, [*tables[name][0], "city_name", "name"])
            writer.writeheader()
            writer.writerows(tables[name])
    # The truncated archive is synthetic test data.
    for (station_id, year), content in {
        (1, 2023): gzip_lines(
            record(),
            record(),
            record(time="1253", temperature="+0111"),
            record(time="0900", rest=""),
        ),
        (1, 2024): gzip_lines(record(date="20240701")),
        (2, 2023): gzip_lines(),
        (2, 2024): gzip_lines(*[record()] * 500)[:-20],
    }.items():
        (folder / "archives" / make_archive_name(station_id, year)).write_bytes(content)
    return InputFolder(spark, str(folder))


@pytest.fixture
def staging_dir(tmp_path) -> Path:
    folder = tmp_path / "staging"
    folder.mkdir()
    (folder / "KSEA_2023.csv").write_text(
        f"{STAGED_HEADER}\n2023-06-01,0,KSEA,99,{DEFAULT_MEASURES_CSV}\n"
    )
    (folder / "KPHX_2024.csv").write_text(
        f"{STAGED_HEADER}\n2024-06-01,0,KPHX,30,{DEFAULT_MEASURES_CSV}\n"
    )
    (folder / "broken.csv").write_text("date,icao\n")
    (folder / "notes.txt").write_text("keep me")
    return folder


def read_csv_lines(folder: Path) -> list[str]:
    run_dir = Path(Folder(get_latest_complete_run(str(folder))).path)
    parts = [part.read_text().splitlines() for part in sorted(run_dir.glob("*.csv"))]
    return parts[0][:1] + [line for part in parts for line in part[1:]]


def read_folder_contents(folder: Path) -> dict[str, str]:
    return {path.name: path.read_text() for path in folder.iterdir() if path.is_file()}


def read_published_run(spark, folder: Path):
    return spark.read.parquet(get_latest_complete_run(str(folder)))


def test_hourly_job_writes_sorted_output_and_is_idempotent(
    spark, inputs, staging_dir, tmp_path
):
    before = read_folder_contents(staging_dir)
    for _ in range(2):
        cli.main(
            [
                "hourly",
                "--input",
                inputs.folder,
                "--staging",
                str(staging_dir),
                "--output",
                str(tmp_path),
            ]
        )
        assert read_csv_lines(tmp_path / "hourly_weather") == [
            HOURLY_HEADER,
            f"2024-06-01,KPHX,00:00,30.0,{DEFAULT_MEASURES_CSV}",
            "2023-01-15,KSEA,09:00,10.0,7.2,4.6,61.0,1609.3,1013.2,NA,NA",
            f"2023-01-15,KSEA,12:00,10.55,{DEFAULT_MEASURES_CSV}",
            f"2024-07-01,KSEA,12:00,10.0,{DEFAULT_MEASURES_CSV}",
        ]
    after = read_folder_contents(staging_dir)
    assert (
        after.pop("KSEA_2024.csv")
        == f"{STAGED_HEADER}\n2024-07-01,1205,KSEA,10.0,{DEFAULT_MEASURES_CSV}\n"
    )
    assert [name for name in after if after[name] != before[name]] == ["KSEA_2023.csv"]
    assert rows(
        read_published_run(spark, tmp_path / "unreadable_files"), "file_name"
    ) == [("broken.csv",)]
    status_df = read_published_run(spark, tmp_path / "ingest_status").filter(
        "icao IN ('KPHX', 'EDDB')"
    )
    assert rows(status_df, "status", "reason") == [
        ("empty", None),
        *[("failed", "absent")] * 2,
        ("failed", "damaged"),
    ]


def test_daily_job_derives_zone_offsets_when_not_supplied(inputs, tmp_path):
    cli.main(["daily", "--input", inputs.folder, "--output", str(tmp_path)])
    assert [
        line.split(",")[:4] for line in read_csv_lines(tmp_path / "daily_weather")
    ] == [
        ["date", "icao", "min_temperature", "max_temperature"],
        ["2023-01-15", "KSEA", "10.0", "11.1"],
        ["2024-07-01", "KSEA", "10.0", "10.0"],
    ]


def test_daily_job_uses_supplied_dst_dates_and_warns_when_missing(
    inputs, tmp_path, caplog
):
    Path(inputs.folder, "archives", make_archive_name(1, 2025)).write_bytes(
        gzip_lines(record(date="20250701", time="0730"))
    )
    command = [
        "daily",
        "--input",
        inputs.folder,
        "--output",
        str(tmp_path),
        "--years",
        "2025",
    ]
    cli.main([*command, "--dst", "2025-03-09:2025-11-02"])
    assert (
        read_csv_lines(tmp_path / "daily_weather")[1].startswith("2025-07-01")
        and "daylight" not in caplog.text
    )
    cli.main(command)
    assert read_csv_lines(tmp_path / "daily_weather")[1].startswith("2025-06-30")
    assert "no daylight-saving dates for 2025" in caplog.text


def test_catalog_with_timezone_column_does_not_require_polygons(
    spark, inputs, tmp_path
):
    inputs_without_polygons = InputFolder(
        spark, inputs.folder, zone_folder=str(tmp_path / "no_zones")
    )
    with pytest.raises(ValueError, match="timezone column"):
        inputs_without_polygons.zone_offsets(2023)
    catalog_csv = "USAF,WBAN,STATION NAME,ICAO,LAT,LON,TimeZone\n700001,00001,S1,KSEA,,,Pacific/Kiritimati\n"
    Path(inputs.folder, "station_catalog.csv").write_text(catalog_csv)
    daily_df = weather.run_daily_job(inputs_without_polygons, str(tmp_path), [2023])
    _, corrected_df = weather.run_corrected_job(
        inputs_without_polygons, str(tmp_path), [2023]
    )
    assert (
        rows(daily_df, "string(date)")
        == rows(corrected_df, "string(date)")
        == [("2023-01-15",), ("2023-01-16",)]
    )


def test_empty_daily_table_is_logged_and_still_written(inputs, tmp_path, caplog):
    (totals,) = weather.run_both_jobs(inputs, str(tmp_path), years=[1999]).collect()
    assert tuple(totals) == (4, 0, 0, 4, 0, 0, 0, 0, True)
    assert len(read_csv_lines(tmp_path / "daily_weather")) == 1
    assert "no rows" in caplog.text


def test_run_totals_match_output_row_counts(inputs, tmp_path):
    (totals,) = weather.run_both_jobs(inputs, str(tmp_path)).collect()
    assert tuple(totals) == (4, 2, 1, 5, 5, 3, 2, 1, False)
    assert len(read_csv_lines(tmp_path / "daily_weather")) == 1 + totals.n_daily_rows
    combined_run_lines = read_csv_lines(tmp_path / "hourly_weather")
    weather.run_hourly_job(inputs, str(tmp_path / "fresh"), str(tmp_path))
    assert combined_run_lines == read_csv_lines(tmp_path / "hourly_weather")


def test_corrected_job_writes_local_time_and_metres(inputs, tmp_path):
    cli.main(
        [
            "corrected",
            "--input",
            inputs.folder,
            "--output",
            str(tmp_path),
            "--years",
            "2024",
        ]
    )
    assert read_csv_lines(tmp_path / "hourly_weather_corrected")[1:] == [
        "2024-07-01 05:00:00,KSEA,10.0,7.2,4.6,610.0,16093.0,1013.2,0.5,7.0,"
        "America/Los_Angeles,-7.0,2024-07-01 12:00:00"
    ]


def test_missing_archive_folder_raises_instead_of_marking_files_absent(
    inputs, tmp_path
):
    with pytest.raises(FileNotFoundError):
        publish_ingest_status(inputs.stations(), str(tmp_path / "typo"), str(tmp_path))


def test_refresh_resumes_after_failure_and_skips_up_to_date_files(
    inputs, staging_dir, tmp_path, monkeypatch
):
    def make_refresh() -> StagingRefresh:
        status_df = publish_ingest_status(
            inputs.stations(), inputs.archives, str(tmp_path)
        )
        return StagingRefresh(
            status_df, inputs.archives, str(staging_dir), str(tmp_path / "journal")
        )

    def simulate_failure(*_):
        raise ConnectionError("stopped before the journal was written")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(VersionedTable, "add", simulate_failure)
        make_refresh().stage([2024])
    (staging_dir / "_unfinished" / "draft").write_text(f"{STAGED_HEADER}\n2023-01")

    resumed = make_refresh()
    assert [resumed.stage([2023, 2024]), resumed.stage([2023, 2024])] == [2, 0]
    assert rows(resumed.inventory()) == [
        ("KPHX_2024.csv", "kept", 1),
        ("KSEA_2023.csv", "replaced", 3),
        ("KSEA_2024.csv", "added", 1),
        ("broken.csv", "kept", None),
        ("notes.txt", "kept", None),
    ]
    (staging_dir / "KSEA_2023.csv").write_text("edited by hand")
    Path(inputs.folder, "archives", make_archive_name(1, 2024)).write_bytes(
        gzip_lines(record(), record(time="0100"))
    )
    assert make_refresh().stage([2023, 2024]) == 2


def test_airport_code_is_escaped_to_prevent_path_traversal(inputs, tmp_path):
    stations_df = inputs.stations().replace("KSEA", "../x", "icao")
    stage_archives(
        publish_ingest_status(stations_df, inputs.archives, str(tmp_path)),
        inputs.archives,
        str(tmp_path / "s"),
    )
    assert sorted(read_folder_contents(tmp_path / "s")) == [
        "%2E%2E%2F%78_2023.csv",
        "%2E%2E%2F%78_2024.csv",
    ]


def test_large_airport_year_is_staged_in_parts_despite_task_retries(
    spark, tmp_path, monkeypatch
):
    def flaky_slices_by(batches, keys):
        for batch_slice in slices_by(batches, keys):
            yield batch_slice
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")

    monkeypatch.setattr(staging, "slices_by", flaky_slices_by)
    measure_exprs = [f"double(id) AS {name}" for name in STAGED_HEADER.split(",")[3:]]
    key_exprs = [
        "if(id < 990, 'KBIG', NULL) AS icao",
        "2023 AS year",
        "DATE '2023-01-15' AS date",
        "' 1,\"' AS time",
    ]
    reports_df = spark.range(1000).selectExpr(
        *key_exprs, *measure_exprs, "if(id < 990, 990, 10) AS n_records"
    )
    staging.write_files(
        reports_df,
        reports_df.select("icao", "year", "n_records").distinct(),
        str(tmp_path),
        part_rows=100,
    )
    assert sorted(read_folder_contents(tmp_path)) == ["KBIG_2023.csv", "NA_2023.csv"]
    assert_same_rows(
        staging.read_uniform_files(spark, str(tmp_path)), reports_df.drop("n_records")
    )


def test_reloading_archive_replaces_only_its_rows(spark, tmp_path, capsys):
    batches = [
        {
            1: gzip_lines(record(), record()),
            2: gzip_lines(record()),
            3: gzip_lines(record()),
            4: gzip_lines(record()),
        },
        {1: gzip_lines(record(temperature="+0200")), 2: b"", 4: gzip_lines()},
    ]
    for index, archives in enumerate(batches):
        (tmp_path / str(index)).mkdir()
        for station_id, content in archives.items():
            (
                tmp_path
                / str(index)
                / make_archive_name(station_id, 2023 if station_id < 4 else 2024)
            ).write_bytes(content)
        loaded_df = loading.load_archive_folder(
            spark, str(tmp_path / str(index)), str(tmp_path)
        )
    assert rows(loaded_df, "wban", "temperature") == [
        ("00001", 20.0),
        ("00002", 10.0),
        ("00003", 10.0),
    ]
    assert rows(
        read_published_run(spark, tmp_path / "damaged_archives"), "file_name"
    ) == [(make_archive_name(2, 2023),)]
    loaded_df.filter("year = 2023").explain("formatted")
    assert re.search(r"PartitionFilters: .*year#\d+ = 2023", capsys.readouterr().out)


def test_staged_file_contents_are_independent_of_part_size(spark, tmp_path):
    measure_exprs = [
        f"double(nullif(hash(id) % 50, 0)) AS {name}"
        for name in STAGED_HEADER.split(",")[3:]
    ]
    key_exprs = [
        "concat('K', id % 3) AS icao",
        "2023 AS year",
        "date_add(DATE '2023-01-01', hash(id) & 63) AS date",
    ]
    reports_df = spark.range(900).selectExpr(
        *key_exprs, "string(id % 7) AS time", *measure_exprs, "300 AS n_records"
    )
    airport_years_df = reports_df.select("icao", "year", "n_records").distinct()
    for part_rows in (1000, 299, 40):
        staging.write_files(
            reports_df, airport_years_df, str(tmp_path / str(part_rows)), part_rows
        )
    assert (
        read_folder_contents(tmp_path / "1000")
        == read_folder_contents(tmp_path / "299")
        == read_folder_contents(tmp_path / "40")
    )


def test_cli_lists_and_runs_queries(spark, data_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "lookup_timezone" in capsys.readouterr().out
    cli.main(
        ["query", "lookup_timezone", "--data", data_dir, "--output", str(tmp_path)]
    )
    assert read_published_run(spark, tmp_path / "lookup_timezone").columns == [
        "station_order",
        "lat",
        "lon",
        "timezone",
    ]
