"""Manually maintained reference CSVs: requested airports, airport lookup and station catalog."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aeroclime.functions.text import normalize_cell, identifier
from aeroclime.operators.frames import with_row_number
from aeroclime.sources.fileio import qualify_path
from aeroclime.sources.outputs import CSV_OPTIONS
from aeroclime.sources.tables import SCHEMAS

# Required columns for each CSV. Its other columns in `SCHEMAS` default to null when missing from the file.
REQUIRED_COLUMNS = {
    "airport_dim": ("airport_code", "city_name", "country"),
    "airports": ("code", "icao", "name"),
    "station_catalog": ("usaf", "wban", "station_name", "icao", "lat", "lon"),
}
# Headers in the published station history that differ from the schema by more than case and punctuation.
HEADER_ALIASES = {"begin": "begin_date", "end": "end_date"}

# Use a null marker that never occurs, so only unquoted empty fields are null and "" remains an empty string.
_READ_OPTIONS = {
    **CSV_OPTIONS,
    "nullValue": "\0",
    "multiLine": True,
    "enforceSchema": False,
}
_WRITE_OPTIONS = {
    option: value for option, value in CSV_OPTIONS.items() if option != "nullValue"
}


def _normalize_header(header: str) -> str:
    name = re.sub(r"[^a-z0-9]+", "_", header.lower()).strip("_")
    return HEADER_ALIASES.get(name, name)


def read_list(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<name>.csv`, a single file or a folder of part files, into the schema of the table with that name.

    Columns are matched by header, ignoring case, order and extra columns. Values are read as strings and then cast,
    so IDs keep their leading zeros. If the station catalog has no station_order column, its rows are numbered in
    file order. Its optional `timezone` column is preserved.
    """
    raw_df = spark.read.options(**_READ_OPTIONS).csv(
        f"{qualify_path(folder)}/{name}.csv"
    )
    column_map = {
        _normalize_header(header): identifier(header)
        for header in reversed(raw_df.columns)
    }
    missing_cols = [
        column for column in REQUIRED_COLUMNS[name] if column not in column_map
    ]
    if missing_cols:
        raise ValueError(f"{name}.csv lacks the columns {', '.join(missing_cols)}")
    if name == "station_catalog" and "station_order" not in column_map:
        raw_df, column_map["station_order"] = (
            with_row_number(raw_df, "station_order"),
            "station_order",
        )
    has_timezone = name == "station_catalog" and "timezone" in column_map
    return raw_df.selectExpr(
        *(
            f"try_cast({column_map.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in StructType.fromDDL(SCHEMAS[name])
        ),
        *(
            [f"{normalize_cell(column_map['timezone'])} AS timezone"]
            if has_timezone
            else []
        ),
    )


def write_list(df: DataFrame, folder: str, name: str) -> None:
    """Write a new `<name>.csv` that round-trips through `read_list`."""
    df.write.options(**_WRITE_OPTIONS).csv(f"{qualify_path(folder)}/{name}.csv")
