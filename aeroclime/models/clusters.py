"""Cluster stations by their observed climate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroclime.functions.numbers import ZERO_TOLERANCE, snap_to_zero
from aeroclime.functions.text import comma_join
from aeroclime.measures import DEWPOINT, STATION_KEYS, TEMPERATURE, WIND_SPEED
from aeroclime.operators.frames import with_column_exprs, summarize
from aeroclime.operators.rollups import aggregate_station_hours
from aeroclime.session import materialize

CLIMATE_FEATURES = {
    "mean_temperature": "avg(temperature)",
    "sd_temperature": "stddev_pop(temperature)",
    "mean_dewpoint": "avg(temperature_dewpoint)",
    "mean_wind_speed": "avg(wind_speed)",
}


def compute_climate_features(raw: DataFrame, min_hours: int = 24) -> DataFrame:
    """Compute `CLIMATE_FEATURES` for stations with at least `min_hours` hours of temperature, dew point and wind."""
    hourly = aggregate_station_hours(raw, [TEMPERATURE, DEWPOINT, WIND_SPEED]).dropna()
    agg_exprs = [
        f"{snap_to_zero(expr)} AS {name}" for name, expr in CLIMATE_FEATURES.items()
    ]
    return (
        summarize(hourly, STATION_KEYS, "count(*) AS n_hours", *agg_exprs)
        .filter(f"n_hours >= {min_hours}")
        .drop("n_hours")
    )


def cluster_climates(
    climates: DataFrame, n_clusters: int = 5, n_init: int = 3
) -> DataFrame:
    """Add each station's `cluster` using k-means on standardized features, keeping the lowest-cost of `n_init` runs."""
    climates = materialize(climates)
    moments = climates.selectExpr(
        *(f"array(avg({name}), stddev_pop({name}))" for name in CLIMATE_FEATURES)
    ).first()
    zscore_exprs = [
        f"({name} - {mean!r}D) / {sd!r}D"
        for name, (mean, sd) in zip(CLIMATE_FEATURES, moments)
        if sd and sd > ZERO_TOLERANCE
    ]
    if not zscore_exprs:
        return with_column_exprs(climates, cluster="0")
    features = climates.withColumn(
        "features", array_to_vector(F.expr(f"array({comma_join(zscore_exprs)})"))
    )
    models = (
        KMeans(k=n_clusters, seed=seed, predictionCol="cluster", tol=0.01).fit(features)
        for seed in range(n_init)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features)
        .drop("features")
    )
