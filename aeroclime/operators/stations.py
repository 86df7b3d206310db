"""Map target airports to their weather stations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from aeroclime.functions.sphere import is_position
from aeroclime.functions.text import normalize_cell, comma_join
from aeroclime.measures import YEARS
from aeroclime.operators.frames import summarize
from aeroclime.operators.lookup import join_null_safe

# The catalog uses all nines as a sentinel for unassigned ids. This predicate also filters out null ids.
HAS_REAL_IDS = "usaf <> '999999' AND wban <> '99999'"
STATION_COLUMNS = (
    "station_order",
    "usaf",
    "wban",
    "station_name",
    "icao",
    "lat",
    "lon",
)
REPORT_ID_ALIASES = ("usaf AS usaf_station", "wban AS wban_station")


def _clean_cells(*columns: str) -> list[str]:
    return [f"{normalize_cell(name)} AS {name}" for name in columns]


def clean_target_airports(airport_dim: DataFrame) -> DataFrame:
    """Return the target airports' code, city_name and country, trimmed and with empty or 'NA' values set to null."""
    return airport_dim.withColumnRenamed("airport_code", "code").selectExpr(
        *_clean_cells("code", "city_name", "country")
    )


def clean_airport_lookup(airports: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the lookup's code, icao and name, normalized as in `clean_target_airports`, plus `extra_cols`."""
    return airports.selectExpr(*_clean_cells("code", "icao", "name"), *extra_cols)


def resolve_destinations(airport_dim: DataFrame, airports: DataFrame) -> DataFrame:
    """Match each target airport to all of its lookup entries using a null-safe join on code."""
    joined = join_null_safe(
        clean_target_airports(airport_dim), clean_airport_lookup(airports), ["code"]
    )
    return joined.selectExpr("code", "icao", "city_name", "country", "name")


def _semi_join(
    left: DataFrame, join_key: str, right: DataFrame, nulls_match: bool
) -> DataFrame:
    right = right.select(join_key)
    if nulls_match:
        return join_null_safe(left, right, [join_key], "left_semi")
    return left.join(right, join_key, "left_semi")


def select_airport_stations(
    airport_dim: DataFrame,
    airports: DataFrame,
    catalog: DataFrame,
    nulls_match: bool = True,
) -> DataFrame:
    """Filter the catalog to stations with valid ids and a target airport's ICAO code, without duplicating rows.

    The classic tables use null-safe joins on the codes; the corrected tables pass `nulls_match=False`.
    """
    target_airports = _semi_join(
        clean_airport_lookup(airports),
        "code",
        clean_target_airports(airport_dim),
        nulls_match,
    )
    columns = [*STATION_COLUMNS, *{"timezone"}.intersection(catalog.columns)]
    return _semi_join(
        catalog.filter(HAS_REAL_IDS).select(columns),
        "icao",
        target_airports,
        nulls_match,
    )


def get_airport_positions(airport_dim: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the distinct code, latitude and longitude of target airports with valid coordinates."""
    with_coordinates = clean_airport_lookup(airports, "latitude", "longitude").filter(
        is_position("latitude", "longitude")
    )
    target_airports = _semi_join(
        with_coordinates, "code", clean_target_airports(airport_dim), nulls_match=False
    )
    return target_airports.selectExpr("code", "latitude", "longitude").distinct()


def get_airport_countries(airport_dim: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one country per destination ICAO code: the first in sort order on conflict, or null if none is listed."""
    country_by_code = summarize(
        clean_target_airports(airport_dim), ["code"], "min(country) AS country"
    )
    joined = join_null_safe(clean_airport_lookup(airports), country_by_code, ["code"])
    return summarize(joined, ["icao"], "min(country) AS country")


def key_stations_for_reports(stations: DataFrame) -> DataFrame:
    """Rename station id columns to the reports' join keys and deduplicate repeated catalog entries."""
    return summarize(
        stations, [*REPORT_ID_ALIASES, "icao"], "max(station_order) AS station_order"
    )


def expand_station_years(
    stations: DataFrame, years: Sequence[int] = YEARS
) -> DataFrame:
    """Return one work item per station and `year`, with station_order, usaf, wban and icao."""
    year_expr = (
        f"explode(CAST(array({comma_join(sorted(set(years)))}) AS ARRAY<INT>)) AS year"
    )
    return stations.selectExpr("station_order", "usaf", "wban", "icao", year_expr)
