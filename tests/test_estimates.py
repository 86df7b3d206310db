"""Tests that sketch-based estimates match exact results within their documented error bounds."""

import pytest

from aeroclime.measures import MEASURE_NAMES
from aeroclime.operators.normals import compute_clipped_normals
from aeroclime.plans import estimates
from aeroclime.sources.tables import read_table
from tests.builders import make_dataframe, make_report
from tests.comparing import assert_same_rows, run_reference_query, rows

STATION_KEYS = ["usaf_station", "wban_station"]


@pytest.fixture(scope="module", params=["data_dir", "hostile_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def reports(folder):
    return run_reference_query(folder, "typed_reports").to_pandas()


def assert_is_quantile(estimate, values, quantile, rank_error):
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_measure_quantiles(spark, folder, reports):
    groups = (
        reports.melt(STATION_KEYS, list(MEASURE_NAMES))
        .dropna()
        .groupby([*STATION_KEYS, "variable"])
        .value
    )
    actual = estimates.approx_measure_quantiles(spark, folder).collect()
    assert {row[:3]: row.n_values for row in actual} == groups.size().to_dict()
    for row in actual:
        for quantile, estimate in zip((0.05, 0.5, 0.95), row[4:], strict=True):
            assert_is_quantile(estimate, groups.get_group(row[:3]), quantile, 0.01)


def test_arrival_delays(spark, folder, reports):
    timestamped = reports.dropna(subset="utc_time")
    months = timestamped.utc_time.dt.strftime("%Y-%m-01")
    delays = (
        (timestamped.received_at - timestamped.utc_time).dt.total_seconds() / 60
    ).groupby(months)
    actual = estimates.approx_arrival_delays(spark, folder).collect()
    assert len(actual) == delays.ngroups
    for row in actual:
        minutes = delays.get_group(str(row.month))
        assert (row.n_rows, row.n_over_day) == (len(minutes), (minutes > 1440).sum())
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            assert_is_quantile(estimate, minutes, quantile, 0.002)


def test_network_coverage(spark, folder, reports):
    timestamped = reports.dropna(subset="utc_time").assign(
        hour=reports.utc_time.dt.floor("h")
    )
    reports_by_period = {
        "all": timestamped,
        **dict(list(timestamped.groupby(timestamped.utc_time.dt.strftime("%Y-%m")))),
    }
    actual = estimates.approx_network_coverage(spark, folder).collect()
    assert {row.period: row.n_rows for row in actual} == {
        period: len(group) for period, group in reports_by_period.items()
    }
    for row in actual:
        for estimate, keys in (
            (row.n_stations, STATION_KEYS),
            (row.n_station_hours, [*STATION_KEYS, "hour"]),
        ):
            assert estimate == pytest.approx(
                reports_by_period[row.period].groupby(keys).ngroups, rel=0.05, abs=2
            )


@pytest.mark.parametrize("max_bins", [0, 100])
def test_clipping_is_iterative_and_keeps_values_at_threshold(spark, max_bins):
    values_by_station = {1: [1] * 9 + [8], 2: [0] * 30 + [10, 100, 1000], 3: [5] * 4}
    reports = [
        make_report(station, "20230115", "1200", str(value))
        for station, values in values_by_station.items()
        for value in values
    ]
    normals_df = compute_clipped_normals(
        make_dataframe(spark, "raw_observations", reports), max_bins=max_bins
    )
    assert rows(normals_df, "n_values", "n_kept", "max_temperature") == [
        (4, 4, 0.5),
        (10, 10, 0.8),
        (33, 30, 0.0),
    ]


def test_clipping_matches_reference_when_histograms_exceed_max_bins(spark, data_dir):
    normals_df = compute_clipped_normals(
        read_table(spark, data_dir, "raw_observations"), max_bins=60
    )
    assert_same_rows(
        normals_df, run_reference_query(data_dir, "clipped_temperature_normals")
    )
