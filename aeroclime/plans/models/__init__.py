"""Models fitted on the reports of all stations."""

from pyspark.sql import DataFrame, SparkSession

from aeroclime.models import clusters, forecasts, homogenization, seasonal
from aeroclime.plans.dataset import Dataset
from aeroclime.session import materialize


def seasonal_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each station's annual and diurnal temperature cycles, which give an expected value for any hour."""
    return seasonal.fit_seasonal_cycles(Dataset(spark, data_dir).raw())


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into five clusters by temperature, humidity and wind."""
    return clusters.cluster_climates(
        clusters.compute_climate_features(Dataset(spark, data_dir).raw())
    )


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast temperature three hours ahead from 2024 onward, training on earlier data."""
    return forecasts.forecast_temperature(Dataset(spark, data_dir).raw())


def low_visibility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of visibility under a mile three hours ahead from 2024 on, training on earlier data."""
    return forecasts.forecast_low_visibility(Dataset(spark, data_dir).raw())


def impute_dewpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly dew points with missing values imputed from the other measures."""
    return forecasts.impute_dewpoint(Dataset(spark, data_dir).raw())


def station_temperature_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changepoints in a station's temperature relative to its neighbours, e.g. after a move or sensor change."""
    dataset = Dataset(spark, data_dir)
    daily_temps = materialize(homogenization.compute_daily_temperatures(dataset.raw()))
    return homogenization.detect_changepoints(
        daily_temps, dataset.table("station_catalog")
    )


def homogenize_station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily mean temperature, both as measured and adjusted for artificial level shifts."""
    dataset = Dataset(spark, data_dir)
    daily_temps = materialize(homogenization.compute_daily_temperatures(dataset.raw()))
    return homogenization.adjust_series(
        daily_temps,
        homogenization.detect_changepoints(
            daily_temps, dataset.table("station_catalog")
        ),
    )
