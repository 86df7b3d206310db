"""Queries for airports, their weather stations and station time zones."""

from pyspark.sql import DataFrame, SparkSession

from aeroclime.jobs.ingest import build_download_list
from aeroclime.jobs.inputs import STATION_LISTS, InputFolder
from aeroclime.operators import stations, zones
from aeroclime.plans.dataset import Dataset
from aeroclime.sources.lists import read_list


def destination_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requested airports with their ICAO codes and names from the two reference CSVs."""
    input_dir = Dataset(spark, data_dir).restore_lists("airport_dim", "airports")
    return stations.resolve_destinations(
        read_list(spark, input_dir, "airport_dim"),
        read_list(spark, input_dir, "airports"),
    )


def scan_station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station catalog from CSV as the jobs do, matching columns by header and keeping IDs as strings."""
    return read_list(
        spark,
        Dataset(spark, data_dir).restore_lists("station_catalog"),
        "station_catalog",
    )


def select_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select stations with valid IDs at the requested airports from the reference CSVs, and add their time zones."""
    inputs = InputFolder(
        spark,
        Dataset(spark, data_dir).restore_lists(*STATION_LISTS),
        zone_folder=data_dir,
    )
    return zones.with_timezone(inputs.stations(), inputs.zone_polygons())


def station_year_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the download manifest, with one archive per selected station and year."""
    return build_download_list(Dataset(spark, data_dir).stations())


def lookup_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the time zone of each station in the catalog from its coordinates."""
    dataset = Dataset(spark, data_dir)
    coordinates = dataset.table("station_catalog").selectExpr(
        "station_order", "lat", "lon"
    )
    return zones.with_timezone(coordinates, dataset.table("zone_polygons"))


def station_zone_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC offsets for the selected stations' time zones."""
    dataset = Dataset(spark, data_dir)
    return zones.get_offsets_in_use(
        dataset.zoned_stations(), dataset.table("zone_offsets")
    )


def zone_offset_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validity periods of each mapped time zone's UTC offsets from its actual rules."""
    return zones.compute_offset_periods(Dataset(spark, data_dir).table("zone_polygons"))


def zone_offset_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the offset table that the daily job derives from time zone rules when none is supplied."""
    return zones.build_offset_table(Dataset(spark, data_dir).table("zone_polygons"))
