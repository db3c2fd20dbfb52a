"""Triangle enumeration, triangle counts and the 4-truss of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.graph.edges import degrees, undirected_edges, with_endpoint_values
from cellweave.plans.lineage import IterationCheckpointer, Scratch, materialize
from cellweave.plans.skew import lookup_join
from cellweave.plans.stacking import union_all


def list_triangles(edges: DataFrame) -> DataFrame:
    """Return each triangle of an undirected graph once, as three ``corners`` in ascending order.

    Edges are oriented from the lower-degree endpoint to the higher-degree one. Hubs then have few
    outgoing edges, and no adjacency list is longer than ``sqrt(2 * edge count)``. Each edge is
    joined carrying only the part of the list that ranks above its destination.
    """
    edges_with_degrees = with_endpoint_values(edges, degrees(edges), "degree")
    oriented_edges = edges_with_degrees.selectExpr(
        "if(i_degree <= j_degree, i, j) as low",
        "struct(greatest(i_degree, j_degree), if(i_degree <= j_degree, j, i) as node) as high",
    )
    sorted_neighbors = F.sort_array(F.collect_list("high"))["node"]
    adjacency_lists = materialize(
        oriented_edges.groupBy("low").agg(sorted_neighbors.alias("above"))
    )
    candidate_edges = (
        adjacency_lists.selectExpr(
            "low", "above", "posexplode(above) as (place, middle)"
        )
        .where("place + 1 < size(above)")
        .selectExpr("low", "middle", "slice(above, place + 2, size(above)) as above")
    )
    triangles = lookup_join(
        candidate_edges, adjacency_lists.toDF("middle", "above_middle"), "middle"
    ).withColumn("high", F.explode(F.array_intersect("above", "above_middle")))
    return triangles.select(
        F.sort_array(F.array("low", "middle", "high")).alias("corners")
    )


def count_triangles_per_node(cells: DataFrame) -> DataFrame:
    """Return ``(node, degree, triangles)`` for every row or column index in ``cells``."""
    edges = materialize(undirected_edges(cells))
    endpoints_expr = "explode(array(i, j)) as node"
    partial_counts = [
        cells.selectExpr(endpoints_expr, "0 as degree", "0 as triangles"),
        edges.selectExpr(endpoints_expr, "1 as degree", "0 as triangles"),
        list_triangles(edges).selectExpr(
            "explode(corners) as node", "0 as degree", "1 as triangles"
        ),
    ]
    return (
        union_all(partial_counts)
        .groupBy("node")
        .agg(F.sum("degree").alias("degree"), F.sum("triangles").alias("triangles"))
    )


def four_truss(cells: DataFrame) -> DataFrame:
    """Return the edges ``(i, j, triangles)`` of the 4-truss.

    The 4-truss is the largest subgraph in which every edge belongs to at least two triangles.
    Triangles are enumerated once to compute each edge's support (triangle count) and the XOR of its
    apexes. When the support drops to 1, the XOR identifies the remaining triangle. Peeling removes
    that triangle from its three edges, and only those edges are looked up, written and rechecked.
    """
    initial_support = materialize(
        _compute_edge_support(list_triangles(materialize(undirected_edges(cells))))
    )
    checkpointer = IterationCheckpointer()
    updated_support = initial_support.limit(0)
    low_support_edges = initial_support.where("triangles = 1")
    while True:
        triangles_to_remove = low_support_edges.select(
            F.sort_array(F.array("i", "j", "apex")).alias("corners")
        ).distinct()
        with Scratch(cells.sparkSession) as scratch:
            removed_support, metrics = scratch.store_measured(
                _compute_edge_support(triangles_to_remove)
            )
            if not metrics["rows"]:
                break
            updated_support, _ = checkpointer.advance(
                _remove_triangles(initial_support, updated_support, removed_support)
            )
        low_support_edges = updated_support.where("triangles = 1")
    final_support = lookup_join(
        initial_support, updated_support.select("i", "j"), ["i", "j"], "left_anti"
    ).union(updated_support)
    return final_support.where("triangles > 0").drop("apex")


def _remove_triangles(
    initial_support: DataFrame, updated_support: DataFrame, removed_support: DataFrame
) -> DataFrame:
    """Subtract ``removed_support`` and return all edges that differ from ``initial_support``."""
    affected_edges = lookup_join(
        initial_support, removed_support.select("i", "j"), ["i", "j"], "left_semi"
    )
    newly_affected_edges = lookup_join(
        affected_edges, updated_support.select("i", "j"), ["i", "j"], "left_anti"
    )
    deltas = removed_support.withColumn("triangles", -F.col("triangles"))
    return _aggregate_edge_support(
        union_all([newly_affected_edges, updated_support, deltas])
    )


def _compute_edge_support(triangles: DataFrame) -> DataFrame:
    corners = triangles.selectExpr(
        "corners[0] as a", "corners[1] as b", "corners[2] as c"
    )
    edges_expr = "stack(3, a, b, c, a, c, b, b, c, a) as (i, j, apex)"
    return _aggregate_edge_support(corners.selectExpr(edges_expr, "1L as triangles"))


def _aggregate_edge_support(edges: DataFrame) -> DataFrame:
    agg_exprs = F.sum("triangles").alias("triangles"), F.bit_xor("apex").alias("apex")
    return edges.groupBy("i", "j").agg(*agg_exprs)
