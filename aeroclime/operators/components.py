"""Connected components by alternating large-star and small-star steps.

Implements the algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count
never increases, and the number of iterations grows only logarithmically with the length of the longest chain.
"""

from pyspark.sql import DataFrame

from aeroclime.operators.frames import summarize
from aeroclime.operators.lookup import Lookup
from aeroclime.session import materialize


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    return edges.filter(f"{src} <> {dst}").selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = Lookup(summarize(edges, ["high AS node"], "min(low) AS least"))
    joined = min_neighbours.join(
        edges.withColumnRenamed("low", "node"), ["node"], "left"
    )
    return joined.selectExpr("high", "coalesce(least, node) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = Lookup(summarize(edges, ["high"], "min(low) AS least"))
    endpoints = min_neighbours.join(edges, ["high"]).selectExpr(
        "explode(array(high, low)) AS node", "least"
    )
    return _orient_edges(endpoints, "node", "least").distinct()


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = summarize(
        endpoints, ["node"], "count(*) > 1 AND bool_or(is_high) AS is_unsettled"
    )
    return nodes.filter("is_unsettled").isEmpty()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to the minimum ID in its `component`, given edges between the ID columns `a` and `b`.

    Isolated nodes and the minimum node of each component are omitted.
    """
    edges = materialize(_orient_edges(input_edges, "a", "b").distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS component")
