"""Cluster catalog entries that refer to the same physical site."""

import math

from pyspark.sql import DataFrame

from aeroclime.functions.sphere import AXES, cartesian, distance_km, is_position
from aeroclime.operators import grid
from aeroclime.operators.components import connected_components
from aeroclime.operators.frames import with_column_exprs, summarize
from aeroclime.operators.lookup import Lookup
from aeroclime.session import materialize


def _find_neighbouring_cells(cells: DataFrame, link_km: float) -> DataFrame:
    """Return candidate cell pairs for linking, keyed by anchors `a` and `b`. The pair count per cell is bounded."""
    search_radius_km = 3 * link_km
    right = cells.selectExpr(
        "anchor AS b",
        "cell AS cell_b",
        "lat AS lat_b",
        "lon AS lon_b",
        *AXES,
        *grid.BOX,
    )
    right = with_column_exprs(right, block=grid.cell_of(2 * search_radius_km)).drop(
        *AXES
    )
    left = cells.selectExpr("anchor AS a", "cell AS cell_a", "lat", "lon", *AXES)
    pairs = grid.with_cells_in_reach(
        left, 2 * search_radius_km, search_radius_km, "block"
    ).join(right, "block")
    nearby_pairs = pairs.filter(
        f"a < b AND {grid.least_distance_to_box()} <= {2 * link_km}D"
    )
    anchors_linked_expr = (
        f"{distance_km('lat', 'lon', 'lat_b', 'lon_b')} <= {link_km}D AS anchors_linked"
    )
    return nearby_pairs.selectExpr(
        "a", "b", "cell_a", "cell_b", anchors_linked_expr, *grid.BOX
    )


def _find_cell_links(
    points: DataFrame,
    cells: DataFrame,
    cell_size_km: float,
    link_km: float,
    capacity: int,
) -> DataFrame:
    """Return an edge for each pair of cells with points within `link_km` of each other.

    Comparing the anchors is usually enough. Otherwise, search one cell for the nearest neighbour of each point in
    the other.
    """
    pairs = materialize(_find_neighbouring_cells(cells, link_km))
    left_points = points.selectExpr(
        "cell AS cell_a", "lat AS lat_a", "lon AS lon_a", *AXES
    )
    unresolved = left_points.join(pairs.filter("NOT anchors_linked"), "cell_a")
    query_points = unresolved.filter(f"{grid.least_distance_to_box()} <= {link_km}D")
    query_keys = ["a", "b", "lat_a", "lon_a"]
    spatial_index = grid.PointGrid(
        points.selectExpr("lat", "lon", *AXES), cell_size_km, capacity
    )
    nearest = spatial_index.candidates(
        query_points.selectExpr(*query_keys, *AXES, "cell_b AS cell"),
        query_keys,
        1,
        link_km,
    )
    matches = nearest.filter(
        f"{distance_km('lat_a', 'lon_a', 'lat', 'lon')} <= {link_km}D"
    )
    return (
        pairs.filter("anchors_linked").select("a", "b").union(matches.select("a", "b"))
    )


def assign_site_groups(
    catalog: DataFrame, link_km: float = 5.0, capacity: int = grid.CELL_CAPACITY
) -> DataFrame:
    """Assign each catalog entry the `site_id` and `site_size` of its connected component.

    Two entries are linked if they share a non-empty icao or lie within `link_km`. To avoid enumerating every edge,
    entries with the same code or grid cell are linked only to the first of them, the anchor. Cells are small enough
    that any two entries in one are within `link_km`.
    """
    cell_size_km = 0.999 * link_km / math.sqrt(3)
    coord_cols = ("lat", "lon")
    points = catalog.filter(is_position(*coord_cols)).selectExpr(
        "station_order", *coord_cols, *cartesian(*coord_cols)
    )
    points = with_column_exprs(points, cell=grid.cell_of(cell_size_km))
    anchor_exprs = [
        "min(station_order) AS anchor",
        *(f"min_by({name}, station_order) AS {name}" for name in (*coord_cols, *AXES)),
    ]
    cells = materialize(
        summarize(points, ["cell"], *anchor_exprs, *grid.bounding_box())
    )
    icao_entries = catalog.filter("icao <> ''").selectExpr("station_order", "icao")
    icao_anchors = Lookup(
        summarize(icao_entries, ["icao"], "min(station_order) AS anchor")
    )

    anchor_edge_exprs = ("station_order AS a", "anchor AS b")
    edges = (
        _find_cell_links(
            points.drop("station_order").distinct(),
            cells,
            cell_size_km,
            link_km,
            capacity,
        )
        .union(
            points.join(cells.select("cell", "anchor"), "cell").selectExpr(
                *anchor_edge_exprs
            )
        )
        .union(icao_anchors.join(icao_entries, ["icao"]).selectExpr(*anchor_edge_exprs))
    )
    components = connected_components(edges).withColumnRenamed("node", "station_order")
    members = catalog.join(components, "station_order", "left").selectExpr(
        "station_order", "coalesce(component, station_order) AS site_id"
    )
    return Lookup(summarize(members, ["site_id"], "count(*) AS site_size")).join(
        members, ["site_id"]
    )
