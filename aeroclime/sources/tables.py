"""The input tables of a data folder, each stored as `<name>.parquet` or as a job-maintained table in `<name>`."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aeroclime.sources.stored import VersionedTable

SCHEMAS = {
    "airport_dim": "airport_code string, city_name string, country string",
    "airports": "code string, icao string, name string, latitude double, longitude double, country string",
    "station_catalog": """
        station_order bigint, usaf string, wban string, station_name string, icao string, lat double, lon double,
        elev_m double, ctry string, begin_date string, end_date string""",
    "zone_polygons": "polygon_id bigint, tz_name string, rings array<array<struct<lon: double, lat: double>>>",
    "zone_offsets": "tz_name string, is_dst boolean, utc_offset_h double",
    "raw_observations": """
        report_id bigint, usaf_station string, wban_station string, source_year int, obs_date string,
        obs_time string, report_type string, latitude string, longitude string, elevation string,
        temperature string, temperature_dewpoint string, wind_speed string, wind_direction string,
        ceiling_height string, visibility_distance string, air_pressure string, aa1_depth string,
        ga1_coverage_code string, aa1_period_hours string, temperature_quality string, received_at timestamp_ntz""",
    "record_feed": "line_id bigint, record_text string, received_at timestamp_ntz",
    "detailed_records": "line_id bigint, record_text string, received_at timestamp_ntz",
    "group_fields": "column_name string, tag string, field_no int, pattern string",
    "station_archives": "file_name string, landed_at timestamp_ntz, file_bytes binary",
    "staged_files": "file_name string, modified_at timestamp_ntz, file_text string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Extra columns are ignored and missing columns are null."""
    try:
        return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
    except AnalysisException as error:
        if (
            error.getCondition() != "PATH_NOT_FOUND"
            or not (table := VersionedTable(spark, f"{folder}/{name}")).version()
        ):
            raise
        return table.read().select(StructType.fromDDL(SCHEMAS[name]).names)
