"""Test models against brute-force fits, held-out data and injected synthetic effects."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from aeroclime.models import clusters, forecasts
from aeroclime.operators.cleaning import typed_observations
from aeroclime.operators.frames import with_column_exprs
from aeroclime.plans import models
from aeroclime.sources.tables import read_table
from tests.builders import make_report_at, make_station, write_dataset
from tests.comparing import assert_same_rows, run_reference_query, rows

STATION_KEYS = ["usaf_station", "wban_station"]
STATION_HOUR_KEYS = [*STATION_KEYS, "utc_hour"]
SECOND_YEAR_START = pd.Timestamp("2024-01-01")


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(data_root, request):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def hours(folder):
    return (
        run_reference_query(folder, "station_hourly_means")
        .to_pandas()
        .sort_values(STATION_HOUR_KEYS, ignore_index=True)
    )


def result(df):
    return (
        df.toArrow()
        .to_pandas()
        .sort_values(
            [key for key in STATION_HOUR_KEYS if key in df.columns], ignore_index=True
        )
    )


def split_train_test(hourly_means, measure):
    """Split hours with a non-null measure and three-hour lag into train (before the second year) and test sets."""
    non_null = hourly_means.dropna(subset=measure)[[*STATION_HOUR_KEYS, measure]]
    samples = non_null.merge(
        non_null.assign(utc_hour=non_null.utc_hour + timedelta(hours=3)),
        on=STATION_HOUR_KEYS,
        suffixes=("", "_earlier"),
    )
    return samples[samples.utc_hour < SECOND_YEAR_START], samples[
        samples.utc_hour >= SECOND_YEAR_START
    ].reset_index(drop=True)


def test_seasonal_model_matches_least_squares_fit(spark, folder, hours):
    expected = []
    for _, series in hours.dropna(subset="temperature").groupby(STATION_KEYS):
        if (
            len(series) >= 48
            and min(
                series.utc_hour.dt.month.nunique(), series.utc_hour.dt.hour.nunique()
            )
            >= 4
        ):
            daily_phase = (
                2
                * math.pi
                * (
                    (series.utc_hour - pd.Timestamp("2023-01-01")) / timedelta(days=1)
                ).to_numpy()
            )
            harmonics = [
                trig_fn(daily_phase / period)
                for period in (365.25, 1)
                for trig_fn in (np.sin, np.cos)
            ]
            coefficients, rss, *_ = np.linalg.lstsq(
                np.column_stack([np.ones(len(series)), *harmonics]), series.temperature
            )
            expected.append(
                [len(series), *coefficients, math.sqrt(rss[0] / len(series))]
            )
    actual = result(models.seasonal_temperature_model(spark, folder))
    np.testing.assert_allclose(
        actual.drop(columns=STATION_KEYS), expected, rtol=0, atol=1e-7
    )


def test_clusters_explain_at_least_half_of_variance(spark, folder, hours):
    groups = hours.dropna(
        subset=["temperature", "temperature_dewpoint", "wind_speed"]
    ).groupby(STATION_KEYS)
    temperature = groups.temperature
    expected_features = [
        temperature.mean(),
        temperature.std(ddof=0),
        groups.temperature_dewpoint.mean(),
        groups.wind_speed.mean(),
    ]
    assignments = result(models.climate_clusters(spark, folder))
    features = assignments[list(clusters.CLIMATE_FEATURES)]
    np.testing.assert_allclose(
        features, pd.concat(expected_features, axis=1)[groups.size() >= 24], atol=1e-9
    )
    scaled = (features - features.mean()) / features.std(ddof=0)
    within_cluster_ss = (
        ((scaled - scaled.groupby(assignments.cluster).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(assignments.cluster) == set(range(5))
    assert within_cluster_ss <= (scaled**2).to_numpy().sum() / 2


def test_identical_climates_share_cluster_with_fewer_distinct_climates_than_clusters(
    spark,
):
    climates_df = with_column_exprs(
        spark.range(6),
        **{
            **dict.fromkeys(clusters.CLIMATE_FEATURES, "0.1D"),
            "mean_temperature": "id % 2 * 1D",
        },
    )
    assert (
        len(
            set(
                rows(
                    clusters.cluster_climates(climates_df),
                    "mean_temperature",
                    "cluster",
                )
            )
        )
        == 2
    )


def test_temperature_forecast_beats_persistence_baseline(spark, folder, hours):
    _, test_set = split_train_test(hours, "temperature")
    predictions = result(models.temperature_forecast(spark, folder))
    np.testing.assert_allclose(
        predictions[["actual", "earlier_temperature"]],
        test_set.drop(columns=STATION_HOUR_KEYS),
        atol=1e-9,
    )
    assert np.isfinite(predictions.predicted).all()
    persistence_mae = (
        (predictions.earlier_temperature - predictions.actual).abs().mean()
    )
    assert (
        predictions.predicted - predictions.actual
    ).abs().mean() <= 0.9 * persistence_mae


def test_visibility_forecast_meets_auc_threshold_and_beats_base_rate(
    spark, folder, hours
):
    train_set, test_set = split_train_test(hours, "visibility_distance")
    predictions = result(models.low_visibility_forecast(spark, folder))
    assert predictions.is_low.tolist() == (test_set.visibility_distance < 1609).tolist()
    assert predictions.probability.between(0, 1).all()
    n_low = predictions.is_low.sum()
    roc_auc = (
        predictions.probability.rank()[predictions.is_low].mean() - (n_low + 1) / 2
    ) / (len(predictions) - n_low)
    base_rate = (train_set.visibility_distance < 1609).mean()
    assert roc_auc >= 0.8
    assert ((predictions.probability - predictions.is_low) ** 2).mean() < (
        (base_rate - predictions.is_low) ** 2
    ).mean()


def test_dewpoint_imputation_beats_constant_spread_baseline(spark, folder, hours):
    samples = hours.dropna(subset="temperature").reset_index(drop=True)
    imputed = result(models.impute_dewpoint(spark, folder))
    np.testing.assert_allclose(
        imputed.observed, samples.temperature_dewpoint, atol=1e-9
    )
    assert np.isfinite(imputed.estimate).all() and imputed.filled.equals(
        imputed.observed.fillna(imputed.estimate)
    )
    dewpoint_spread = samples.temperature - samples.temperature_dewpoint
    is_test = samples.utc_hour >= SECOND_YEAR_START
    baseline_mae = (
        (dewpoint_spread[is_test] - dewpoint_spread[~is_test].mean()).abs().mean()
    )
    assert (imputed.estimate - imputed.observed)[
        is_test
    ].abs().mean() <= 0.85 * baseline_mae


@pytest.mark.parametrize(
    ("forecast", "column"),
    [
        (forecasts.forecast_temperature, "predicted"),
        (forecasts.forecast_low_visibility, "probability"),
    ],
)
def test_forecasts_do_not_leak_future_observations(spark, data_root, forecast, column):
    raw_df = read_table(spark, str(data_root / "sf0.001"), "raw_observations")
    is_future = "concat(obs_date, lpad(obs_time, 4, '0')) >= '202401011200'"
    measures = (
        "temperature",
        "temperature_dewpoint",
        "visibility_distance",
        "air_pressure",
        "ga1_coverage_code",
    )
    perturbed_df = with_column_exprs(
        raw_df,
        **{
            name: f"if({is_future}, translate({name}, '0123', '1230'), {name})"
            for name in measures
        },
    )
    original_forecast_df, perturbed_forecast_df = (
        forecast(reports_df)
        .where("utc_hour < TIMESTAMP_NTZ '2024-01-01 15:00:00'")
        .select(*STATION_HOUR_KEYS, column)
        for reports_df in (raw_df, perturbed_df)
    )
    assert original_forecast_df.where("hour(utc_hour) = 14").count() > 0
    assert_same_rows(original_forecast_df, perturbed_forecast_df, tolerance=1e-6)


def test_dewpoint_imputation_does_not_leak_held_out_dewpoints(spark, data_root):
    raw_df = read_table(spark, str(data_root / "sf0.001"), "raw_observations")
    masked_df = with_column_exprs(
        raw_df, temperature_dewpoint="if(obs_date < '2024', temperature_dewpoint, NULL)"
    )
    assert_same_rows(
        *(
            forecasts.impute_dewpoint(reports_df).select(*STATION_HOUR_KEYS, "estimate")
            for reports_df in (raw_df, masked_df)
        )
    )


def test_injected_step_changes_are_detected_attributed_and_corrected(spark, tmp_path):
    # Five synthetic neighbours share a base series. Station 1 has two step changes; station 6 has one but no neighbours.
    rng = random.Random(2)
    start = datetime(2023, 1, 1)
    base_temperatures = [rng.gauss(100, 50) for _ in range(180)]

    def get_bias(station_id, day):
        return {1: 20 * (day >= 60) - 12 * (day >= 130), 6: 30 * (day >= 90)}.get(
            station_id, 0
        )

    def simulate_temperature(station_id, day):
        return int(
            base_temperatures[day]
            + 7 * station_id
            + get_bias(station_id, day)
            + rng.gauss(0, 5)
        )

    reports = [
        make_report_at(
            station_id,
            start + timedelta(day, hours=hour),
            simulate_temperature(station_id, day),
        )
        for station_id in range(1, 7)
        for day in range(len(base_temperatures))
        for hour in range(0, 24 if day % 25 else 12, 6)
    ]
    catalog = [
        make_station(
            station_id, None, 47 + station_id / 10, 8.0 if station_id < 6 else 80.0
        )
        for station_id in range(1, 7)
    ]
    folder = write_dataset(tmp_path, raw_observations=reports, station_catalog=catalog)

    assert rows(
        models.station_temperature_steps(spark, folder),
        "wban_station",
        "step_date",
        "step",
    ) == [
        ("00001", date(2023, 3, 2), pytest.approx(2.0, abs=0.15)),
        ("00001", date(2023, 5, 11), pytest.approx(-1.2, abs=0.15)),
    ]
    series = models.homogenize_station_series(spark, folder).collect()
    assert len(series) == 6 * len(base_temperatures)
    for row in series:
        day, station_id = (row.date - start.date()).days, int(row.wban_station)
        expected_adjustment = (
            (get_bias(1, len(base_temperatures)) - get_bias(1, day)) / 10
            if station_id == 1
            else 0
        )
        assert row.adjusted_temperature - row.temperature == pytest.approx(
            expected_adjustment, abs=0.15
        )


def test_adjusted_series_includes_every_day_with_temperature(spark, data_dir):
    reports_df = typed_observations(read_table(spark, data_dir, "raw_observations"))
    valid_df = reports_df.dropna(subset=["utc_time", "temperature"])
    station_days = set(rows(valid_df, "usaf_station", "wban_station", "date(utc_time)"))
    series = (
        models.homogenize_station_series(spark, data_dir)
        .where("adjusted_temperature IS NOT NULL")
        .collect()
    )
    assert sorted(row[:3] for row in series) == sorted(station_days) and {
        row.is_complete for row in series
    } == {True, False}
