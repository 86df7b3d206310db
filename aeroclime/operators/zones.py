"""Resolve time zones from coordinates and compute their UTC offsets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroclime.functions.text import identifier
from aeroclime.functions.times import (
    DAY,
    HOUR,
    first_minute,
    valid_zone_or_null,
    minute_to_timestamp,
    utc_to_local_minute,
)
from aeroclime.measures import YEARS
from aeroclime.operators.frames import with_column_exprs, get_last_per_key, summarize

BAND_DEGREES = 0.25


def _band(lat: str) -> str:
    return f"CAST(floor(least(greatest({lat}, -90D), 90D) / {BAND_DEGREES}D) AS INT)"


def _is_valid_vertex(vertex: str) -> str:
    return f"coalesce(NOT isnan({vertex}.lat + {vertex}.lon) AND {vertex}.lat + {vertex}.lon IS NOT NULL, false)"


def _split_into_latitude_bands(polygons: DataFrame) -> DataFrame:
    """Split each polygon into latitude bands, each with its intersecting edges and longitude bounds."""
    rings = polygons.selectExpr("polygon_id", "tz_name", "explode(rings) AS ring")
    rings = with_column_exprs(
        rings,
        following="concat(slice(ring, 2, size(ring)), slice(ring, 1, 1))",
        is_closed=f"forall(ring, corner -> {_is_valid_vertex('corner')})",
    )
    vertex_pairs = rings.selectExpr(
        "polygon_id",
        "tz_name",
        "is_closed",
        "inline(arrays_zip(ring, following)) AS (a, b)",
    )
    # Orient edges south to north so that polygons sharing a border compute exactly the same intersection.
    edges = with_column_exprs(
        vertex_pairs.filter(
            f"{_is_valid_vertex('a')} AND {_is_valid_vertex('b')} AND a.lat <> b.lat"
        ),
        edge="named_struct('south', if(a.lat < b.lat, a, b), 'north', if(a.lat < b.lat, b, a))",
    )
    banded_edges = edges.selectExpr(
        "*",
        f"explode(sequence({_band('edge.south.lat')}, {_band('edge.north.lat')})) AS band",
    )
    return summarize(
        banded_edges,
        ["polygon_id", "tz_name", "band"],
        "collect_list(edge) AS edges",
        # An invalid vertex drops its edges and leaves the ring open, so points west of it can count as inside.
        "min(if(is_closed, least(a.lon, b.lon), double('-Infinity'))) AS west",
        "max(greatest(a.lon, b.lon)) AS east",
    ).selectExpr(
        "tz_name AS _zone",
        "band AS _band",
        "west AS _west",
        "east AS _east",
        "edges AS _edges",
    )


def with_timezone(points: DataFrame, polygons: DataFrame | None) -> DataFrame:
    """Add the `timezone` of the polygon containing each row's `lat` and `lon`, or null. Rows must be distinct.

    The point-in-polygon test uses ray casting: a point is inside if an eastward ray crosses an odd number of edges.
    Holes are therefore outside, and a border belongs to the polygon east or north of it. Overlaps resolve to the first
    zone name in sort order. An equi-join on latitude band limits the edges tested per point. Input that already has
    a timezone column is returned unchanged.
    """
    if "timezone" in points.columns:
        return points
    if polygons is None:
        raise ValueError(
            "Time zones need either zone_polygons.parquet or a timezone column in the station catalog."
        )
    crossing_lon = "e.south.lon + (lat - e.south.lat) * (e.north.lon - e.south.lon) / (e.north.lat - e.south.lat)"
    crossed_edges = f"filter(_edges, e -> e.south.lat <= lat AND lat < e.north.lat AND {crossing_lon} > lon)"
    join_condition = f"_band = {_band('lat')} AND if(lon >= _west AND lon <= _east, size({crossed_edges}) % 2 = 1, false)"
    joined = points.join(
        _split_into_latitude_bands(polygons), F.expr(join_condition), "left"
    )
    return summarize(
        joined, [identifier(name) for name in points.columns], "min(_zone) AS timezone"
    )


def resolve_airport_zones(stations: DataFrame, polygons: DataFrame | None) -> DataFrame:
    """Return one time zone per icao, taken from its last station in catalog order.

    `timezone` is the raw zone name. `iana_zone` is the same name if it is a valid time zone, otherwise null.
    """
    last_stations = get_last_per_key(
        stations.drop("usaf", "wban", "station_name"), ["icao"], ["station_order"]
    )
    return with_timezone(last_stations, polygons).selectExpr(
        "icao", "timezone", f"{valid_zone_or_null('timezone')} AS iana_zone"
    )


def get_offsets_in_use(zoned_stations: DataFrame, zone_offsets: DataFrame) -> DataFrame:
    """Filter the offset table to zones with at least one station and add each zone's station count."""
    station_counts = summarize(
        zoned_stations, ["timezone AS tz_name"], "count(*) AS n_stations"
    )
    return zone_offsets.join(station_counts, "tz_name").selectExpr(
        "tz_name", "is_dst", "utc_offset_h", "n_stations"
    )


def _utc_offset_expr(minute: str) -> str:
    return f"({utc_to_local_minute(minute, 'tz_name')} - ({minute})) / {HOUR}"


def compute_offset_periods(zones: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Compute the periods of constant UTC offset for each IANA zone in `tz_name`, from the first year to the last.

    Offsets are sampled daily, then by minute only on days with a transition. Any offset above the zone's minimum
    is treated as daylight saving time.
    """
    start, end = (
        first_minute(f"make_date({year}, 1, 1)")
        for year in (min(years), max(years) + 1)
    )
    valid_zones = (
        zones.selectExpr(f"{valid_zone_or_null('tz_name')} AS tz_name")
        .filter("tz_name IS NOT NULL")
        .distinct()
    )
    days = valid_zones.selectExpr(
        "tz_name", f"explode(sequence({start}, {end}, {DAY})) AS midnight"
    )
    days = days.filter(
        f"midnight = {start} OR {_utc_offset_expr('midnight')} <> {_utc_offset_expr(f'midnight - {DAY}')}"
    )
    minutes = days.selectExpr(
        "tz_name", f"explode(sequence(midnight - {DAY - 1}, midnight)) AS minute"
    )
    is_transition = f"{_utc_offset_expr('minute')} <> {_utc_offset_expr('minute - 1')}"
    periods = with_column_exprs(
        minutes.filter(
            f"minute = {start} OR (minute > {start} AND minute < {end} AND {is_transition})"
        ),
        utc_offset_h=_utc_offset_expr("minute"),
        next_minute=f"lead(minute, 1, {end}) OVER (PARTITION BY tz_name ORDER BY minute)",
    )
    return periods.selectExpr(
        "tz_name",
        f"{minute_to_timestamp('minute')} AS utc_start",
        f"{minute_to_timestamp('next_minute')} AS utc_end",
        "utc_offset_h",
        "utc_offset_h > min(utc_offset_h) OVER (PARTITION BY tz_name) AS is_dst",
    )


def build_offset_table(zones: DataFrame, year: int = YEARS[-1]) -> DataFrame:
    """Build the offset table for the classic jobs from one year's time zone rules.

    Each zone has a row for standard time, plus one for daylight saving time if its offset changes.
    """
    return (
        compute_offset_periods(zones, [year])
        .selectExpr("tz_name", "is_dst", "utc_offset_h")
        .distinct()
    )
