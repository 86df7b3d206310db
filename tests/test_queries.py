"""Test the named queries against reference SQL or plain Python implementations of the archive jobs."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aeroclime.plans.catalog import discover_queries
from aeroclime.plans.statements import SQL_FILES, build_statement
from tests import by_hand, hostile
from tests.builders import gzip_lines, make_station, write_dataset, write_table
from tests.comparing import assert_same_rows, connect, run_reference_query

QUERIES = discover_queries()
ARCHIVE_QUERIES = [
    "check_archives",
    "load_archives",
    "reconcile_archives",
    "ingest_status",
    "scan_station_years",
    "stage_station_years",
    "refresh_staging_folder",
    "hourly_weather_job",
    "daily_weather_job",
    "weather_run_summary",
    "corrected_weather_job",
    "stream_archive_ingest",
]
EXACT_MATCH_QUERIES = [
    name for name in QUERIES if name in SQL_FILES or name in ARCHIVE_QUERIES
]
DUPLICATE_INSENSITIVE_QUERIES = [
    "airport_coverage",
    "apply_report_corrections",
    "approx_network_coverage",
    "conditions_on_the_hour",
    "daily_precipitation_totals",
    "daily_weather",
    "daily_weather_corrected",
    "daily_weather_job",
    "distinct_observations",
    "flight_category_hours",
    "hourly_null_loss_audit",
    "hourly_weather",
    "hourly_weather_corrected",
    "low_visibility_episodes",
    "quality_control_job",
    "reconcile_archives",
]
SINGLE_ROW_QUERIES = {
    "weather_run_summary",
    "country_rollup",
    "approx_network_coverage",
}

archive_results = cache(by_hand.archive_results)


def doubled(data_dir: str, output_dir: Path) -> str:
    """Copy the dataset, duplicating every report, archive record and airport, and reordering and repartitioning reports."""
    for name in ("station_catalog", "zone_polygons", "zone_offsets"):
        (output_dir / f"{name}.parquet").symlink_to(f"{data_dir}/{name}.parquet")
    for name in ("raw_observations", "airport_dim", "airports"):
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        shuffled = table.take(np.random.default_rng(0).permutation(2 * len(table)) // 2)
        rows_per_file = len(shuffled) // 5 + 1
        pq.write_to_dataset(
            shuffled,
            output_dir / f"{name}.parquet",
            max_rows_per_file=rows_per_file,
            row_group_size=rows_per_file,
        )
    archives = pq.read_table(f"{data_dir}/station_archives.parquet").to_pylist()
    for archive in archives:
        if (lines := by_hand.read_gzip_lines(archive["file_bytes"])) is not None:
            archive["file_bytes"] = gzip_lines(*reversed(lines), *lines)
    write_table(output_dir, "station_archives", archives)
    return str(output_dir)


@pytest.fixture(scope="module")
def folders(data_dir, hostile_dir, tmp_path_factory):
    return {
        "given": data_dir,
        "hostile": hostile_dir,
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
        "doubled": doubled(data_dir, tmp_path_factory.mktemp("doubled")),
    }


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Yield futures for the queries the selected tests need. Small queries are latency-bound, so they run concurrently."""

    def run_query(folder: str, name: str) -> pa.Table:
        return QUERIES[name](spark, folders[folder]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    cases += [
        {**case, "folder": "given"} for case in cases if case["folder"] == "doubled"
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        key: pool.submit(run_query, *key)
        for key in dict.fromkeys((case["folder"], case["name"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(results, folder, name):
    assert results[folder, name].result().num_rows == (
        1 if name in SINGLE_ROW_QUERIES else 0
    )


@pytest.mark.parametrize("folder", ["doubled"])
@pytest.mark.parametrize("name", DUPLICATE_INSENSITIVE_QUERIES)
def test_query_is_unaffected_by_duplicated_and_repartitioned_input(
    results, folder, name
):
    ignored_columns = ["n_rows"] if name == "approx_network_coverage" else []
    assert_same_rows(
        *(
            results[dataset, name].result().drop_columns(ignored_columns)
            for dataset in (folder, "given")
        )
    )


@pytest.mark.parametrize(
    ("name", "source", "order"),
    [
        ("write_hourly_csv", "({})", "icao, year, date, time_utc"),
        (
            "write_daily_csv",
            "({}) JOIN catalog ON (usaf, wban) = (usaf_station, wban_station)",
            "place, year, date",
        ),
    ],
)
def test_csv_lines_are_written_in_order(spark, data_dir, name, source, order):
    part_files = sorted(
        Path(uri.removeprefix("file:"))
        for uri in QUERIES[name](spark, data_dir).inputFiles()
    )
    actual = [
        tuple(line.split(",")[:3])
        for part_file in part_files
        for line in part_file.read_text().splitlines()[1:]
    ]
    table, third_column = (
        ("hourly_weather", "time_utc")
        if "hourly" in name
        else ("daily_weather", "min_temperature")
    )
    expected = connect(data_dir).sql(
        f"""WITH catalog AS (SELECT usaf, wban, station_order AS place FROM station_catalog)
            SELECT date, icao, {third_column} FROM {source.format(build_statement(table))} ORDER BY {order}"""
    )
    assert actual == [
        tuple("NA" if value is None else str(value) for value in row)
        for row in expected.fetchall()
    ]


def test_station_with_duplicate_catalog_entries_is_counted_once(spark, tmp_path):
    tables = hostile.generate_input_tables()
    tables["station_catalog"] += [
        make_station(1, "KAAA", station_order=90),
        make_station(1, "KBBB", station_order=91),
    ]
    folder = write_dataset(tmp_path, **tables)
    assert_same_rows(
        QUERIES["airport_coverage"](spark, folder),
        run_reference_query(folder, "airport_coverage"),
    )


@pytest.mark.parametrize(
    "other",
    [
        {"key": ["a", "b"], "value": [1.0, 2.01]},
        {"key": ["a", "b"], "value": [1.0, None]},
        {"key": ["a", "c"], "value": [1.0, 2.0]},
        {"key": ["a", "b"], "value": [1, 2]},
        {"key": ["a", "b", "b"], "value": [1.0, 2.0, 2.0]},
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    table = pa.table({"key": ["b", "a"], "value": [2.0, 1.0]})
    assert_same_rows(table, pa.table({"key": ["a", "b"], "value": [1.0, 2.0]}))
    with pytest.raises(AssertionError):
        assert_same_rows(table, pa.table(other))
