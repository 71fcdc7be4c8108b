"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from panelcast.llm.frames import with_group_totals
from panelcast.sources.outputs import materialise


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest id in its component.

    Roots have no row of their own. The edge count never grows, and the number of iterations is
    logarithmic in component size. Each iteration is materialised, so losing an executor only
    recomputes part of one iteration.
    """
    id_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("root")
    )
    edges = materialise(edges.filter("node <> root").distinct())
    while not _is_star_forest(edges):
        edges = materialise(_small_star(materialise(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, root, root, node) AS (centre, neighbour)"
    )
    with_min = with_group_totals(
        symmetric_edges, "centre", "neighbour", smallest=F.min("neighbour")
    )
    larger_neighbours = with_min.filter("neighbour > centre")
    return larger_neighbours.selectExpr(
        "neighbour AS node", "least(centre, smallest) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = with_group_totals(edges, "node", "root", smallest=F.min("root"))
    new_edges = with_min.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, hangs)")
    node_status = endpoints.groupBy("id").agg(
        expr("max(hangs) AND count(*) > 1").alias("unsettled")
    )
    return node_status.filter("unsettled").count() == 0
