"""Test that larger inputs increase task count rather than task size. All stations and reports are synthetic."""

import pytest

from aeroclime.jobs.reports import run_quality_checks
from aeroclime.models.seasonal import fit_seasonal_cycles
from aeroclime.operators import quality_control
from aeroclime.operators.normals import compute_clipped_normals
from aeroclime.operators.rollups import aggregate_station_hours
from aeroclime.operators.sequences import SLICE_ROWS_SETTING
from aeroclime.session import setting
from aeroclime.sources.tables import read_table
from tests.builders import make_dataframe, make_report
from tests.comparing import assert_same_rows, run_reference_query
from tests.usage import measure_shuffle

N_REPORTS, TASK_ROWS = 12_000, 1000


@pytest.fixture
def raw(spark):
    """Yield reports from six stations at two-hour intervals, with the session configured for small tasks."""
    generated_df = spark.range(0, N_REPORTS, 1, 2).selectExpr(
        "id AS report_id",
        "string(id % 6) AS usaf_station",
        "date_format(date_add(DATE '2023-01-01', int(id DIV 72)), 'yyyyMMdd') AS obs_date",
        "string(id DIV 6 % 12 * 200) AS obs_time",
        "string(200 + abs(id DIV 6 % 720 - 360) + id % 6) AS temperature",
    )
    defaults_df = make_dataframe(
        spark, "raw_observations", [make_report(1, "20230101", "0000")]
    ).drop(*generated_df.columns)
    with setting(spark, "spark.aeroclime.task.rows", str(TASK_ROWS)):
        yield generated_df.crossJoin(defaults_df.hint("broadcast"))


def run_with_small_tasks(spark, query) -> list:
    results = []
    assert (
        measure_shuffle(spark, lambda: results.extend(query().collect())).task_rows
        <= TASK_ROWS
    )
    return results


def test_skewed_hour_is_averaged_in_small_tasks(spark, raw):
    skewed_df = raw.drop(
        "usaf_station", "obs_date", "obs_time", "temperature"
    ).selectExpr(
        "*",
        "'1' AS usaf_station",
        "'20230101' AS obs_date",
        "'0' AS obs_time",
        "string(report_id % 2) AS temperature",
    )
    (hourly_row,) = run_with_small_tasks(
        spark, lambda: aggregate_station_hours(skewed_df.union(skewed_df))
    )
    assert (hourly_row.n_reports, hourly_row.temperature) == (N_REPORTS, 0.05)


def test_seasonal_cycles_are_fitted_in_small_tasks(spark, raw):
    assert [
        row.n_hours
        for row in run_with_small_tasks(spark, lambda: fit_seasonal_cycles(raw))
    ] == [2000] * 6


def test_quality_control_shuffles_each_report_three_times_even_without_broadcasts(
    spark, raw, tmp_path
):
    results = []
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "0"):
        metrics = measure_shuffle(
            spark,
            lambda: results.extend(run_quality_checks(raw, str(tmp_path)).collect()),
        )
    assert len(results) == N_REPORTS and metrics.shuffled_rows // N_REPORTS == 3


def test_quality_control_is_exact_with_skewed_days_and_saturated_filter(
    spark, hostile_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(quality_control, "FILTER_WORDS", 1)
    with setting(spark, SLICE_ROWS_SETTING, "10"):
        actual_df = run_quality_checks(
            read_table(spark, hostile_dir, "raw_observations"), str(tmp_path)
        )
    assert_same_rows(actual_df, run_reference_query(hostile_dir, "quality_control_job"))


def test_normals_are_clipped_in_small_tasks(spark, raw):
    results = run_with_small_tasks(spark, lambda: compute_clipped_normals(raw))
    assert len(results) == 36 and sum(row.n_values for row in results) == N_REPORTS
