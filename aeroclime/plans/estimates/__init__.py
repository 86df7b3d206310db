"""Approximate and outlier-robust statistics for the whole network."""

from pyspark.sql import DataFrame, SparkSession

from aeroclime.operators import estimates, normals
from aeroclime.plans.dataset import Dataset


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lower, median and upper quantiles per station and measure, an outlier-robust alternative to min/max."""
    return estimates.estimate_measure_quantiles(Dataset(spark, data_dir).raw())


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stations and station-hours with reports, per month and overall."""
    return estimates.estimate_network_coverage(Dataset(spark, data_dir).raw())


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate report arrival delays, to decide how long to wait for late data before finalizing an hour or day."""
    return estimates.estimate_arrival_delays(Dataset(spark, data_dir).raw())


def clipped_temperature_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's monthly temperature normal and range after iteratively removing outliers."""
    return normals.compute_clipped_normals(Dataset(spark, data_dir).raw())
