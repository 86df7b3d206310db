"""Builders for small test inputs. All airports, stations, reports and corrupt files built here are synthetic."""

import gzip
import itertools
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aeroclime.sources.tables import SCHEMAS

STAGED_HEADER = (
    "date,time,icao,temperature,temperature_dewpoint,wind_speed,ceiling_height,visibility_distance,air_pressure,"
    "precip_mm,sky_cover_percent"
)
DEFAULT_ARRIVAL_TIME = datetime(2025, 1, 1)
_report_ids = itertools.count(1)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the given input table. Omitted columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_table(folder: Path, table_name: str, rows: list[dict]) -> None:
    pq.write_table(make_arrow_table(table_name, rows), folder / f"{table_name}.parquet")


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` and return its path. Tables that are not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        write_table(folder, table_name, tables.get(table_name, []))
    return str(folder)


def make_station(
    station_id: int,
    icao: str | None = None,
    lat: float | None = None,
    lon: float | None = None,
    **overrides,
) -> dict:
    ids = {"usaf": f"7{station_id:05d}", "wban": f"{station_id:05d}"}
    return {
        "station_order": station_id,
        **ids,
        "station_name": f"S{station_id}",
        "icao": icao,
        "lat": lat,
        "lon": lon,
        **overrides,
    }


def make_ring(*vertices: tuple) -> list[dict]:
    return [{"lon": lon, "lat": lat} for lon, lat in vertices]


def make_box(west: float, south: float, east: float, north: float) -> list[dict]:
    return make_ring(
        (west, south), (east, south), (east, north), (west, north), (west, south)
    )


def make_report(
    station_id: int,
    date: str | None,
    time: str | None,
    temperature: str | None = "+0100",
    **overrides,
) -> dict:
    """Build a raw report for `make_station(station_id)`, with typical defaults for unspecified fields."""
    return {
        "report_id": next(_report_ids),
        "usaf_station": f"7{station_id:05d}",
        "wban_station": f"{station_id:05d}",
        "source_year": int(date[:4]) if date else 2023,
        "obs_date": date,
        "obs_time": time,
        "report_type": "FM-15",
        "latitude": "+47445",
        "longitude": "-122314",
        "elevation": "+0113",
        "temperature": temperature,
        "temperature_dewpoint": "+0072",
        "wind_speed": "0046",
        "wind_direction": "180",
        "ceiling_height": "00610",
        "visibility_distance": "016093",
        "air_pressure": "10132",
        "aa1_depth": "0005",
        "ga1_coverage_code": "07",
        "aa1_period_hours": "01",
        "temperature_quality": "5",
        "received_at": DEFAULT_ARRIVAL_TIME,
        **overrides,
    }


def make_report_at(
    station_id: int, time: datetime, temp_tenths: int = 100, **overrides
) -> dict:
    return make_report(
        station_id,
        f"{time:%Y%m%d}",
        f"{time:%H%M}",
        f"{temp_tenths:+05d}",
        **{"received_at": time, **overrides},
    )


def record(
    station_id=1,
    date="20230115",
    time="1205",
    temperature="+0100",
    rest="ADDAA101000595GA1075+006105999",
) -> str:
    """Build a raw record line with the same default values as `make_report`."""
    location = "7+47445-122314FM-15+0113KSEA V020"
    conditions = "1805N00465006105MN0160935N5"
    return f"{len(rest):04d}7{station_id:05d}{station_id:05d}{date}{time}{location}{conditions}{temperature}5+00725101325{rest}"


def gzip_lines(*lines: str) -> bytes:
    return gzip.compress("".join(f"{line}\n" for line in lines).encode("latin-1"))


def make_archive_name(station_id: int, year: int) -> str:
    return f"7{station_id:05d}-{station_id:05d}-{year}.gz"


def make_archive_row(station_id: int, year: int, content: bytes) -> dict:
    return {
        "file_name": make_archive_name(station_id, year),
        "landed_at": DEFAULT_ARRIVAL_TIME,
        "file_bytes": content,
    }


def make_staged_file_row(file_name: str, text: str) -> dict:
    return {
        "file_name": file_name,
        "modified_at": DEFAULT_ARRIVAL_TIME,
        "file_text": text,
    }


def offsets(**zones: tuple) -> list[dict]:
    """Build UTC offset rows from `Region__City=(standard, daylight)`. A single offset means no daylight saving."""
    return [
        {
            "tz_name": name.replace("__", "/"),
            "is_dst": bool(index),
            "utc_offset_h": hours,
        }
        for name, utc_offsets in zones.items()
        for index, hours in enumerate(utc_offsets)
    ]


def make_airport_dimensions() -> dict[str, list[dict]]:
    """Build dimension tables for stations 1 to 4, each in a time zone that is a distinct classic-rules edge case."""
    airports = [
        ("SEA", "KSEA", 47.445, -122.314, "America/Los_Angeles"),
        ("PHX", "KPHX", 33.428, -112.004, "America/Phoenix"),
        ("YYT", "CYYT", 47.619, -52.752, "America/St_Johns"),
        ("BER", "EDDB", 52.380, 13.523, "Europe/Berlin"),
    ]
    return {
        "airport_dim": [
            {"airport_code": code, "country": "XA"}
            for code in ("SEA", "PHX", "YYT", "BER", "ZZA")
        ],
        "airports": [
            {"code": code, "icao": icao}
            for code, icao, *_ in [*airports, ("ZZB", "KZZB")]
        ],
        "station_catalog": [
            *(
                make_station(station_id, icao, lat, lon)
                for station_id, (_, icao, lat, lon, _) in enumerate(airports, 1)
            ),
            make_station(5, "KSEA", 47.445, -122.314, usaf="999999"),
            make_station(6, "KSEA", 47.445, -122.314, wban="99999"),
            make_station(7, "KZZB", 40.0, -100.0),
        ],
        "zone_polygons": [
            {
                "polygon_id": polygon_id,
                "tz_name": zone,
                "rings": [make_box(lon - 1, lat - 1, lon + 1, lat + 1)],
            }
            for polygon_id, (_, _, lat, lon, zone) in enumerate(airports)
        ],
        "zone_offsets": offsets(
            America__Los_Angeles=(-8, -7),
            America__Phoenix=(-7,),
            America__St_Johns=(-3.5, -2.5),
            Europe__Berlin=(1, 2),
        ),
    }
