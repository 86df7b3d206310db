"""Spatial proximity queries for airports and stations."""

from pyspark.sql import DataFrame, SparkSession
from aeroclime.operators.sites import assign_site_groups
from aeroclime.operators.stations import get_airport_positions
from aeroclime.plans.dataset import Dataset


def station_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalog entries that refer to the same site so their time series can be combined."""
    return assign_site_groups(Dataset(spark, data_dir).table("station_catalog"))
