"""Shortest paths and link prediction over positively weighted edges ``(i, j, v)``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.graph.edges import get_nodes, with_endpoint_values
from cellweave.graph.relaxation import relax_until_converged
from cellweave.operators.terms import product_terms
from cellweave.plans.ordering import top_per_group


def top_nodes_by_in_degree(edges: DataFrame, count: int) -> list[int]:
    """Return the ``count`` nodes with the highest in-degree, breaking ties by smallest node ID."""
    in_degrees = edges.groupBy("j").count()
    return [
        row.j for row in in_degrees.orderBy(F.desc("count"), "j").limit(count).collect()
    ]


def shortest_hop_counts(edges: DataFrame, targets: Sequence[int]) -> DataFrame:
    """Return ``(target, node, hops)``, the minimum hops from each node to each reachable target.

    All targets share one pass over the edges per hop. Intended for a small number of targets.
    """
    if not targets:
        return edges.sparkSession.createDataFrame(
            [], "target bigint, node bigint, hops int"
        )
    search_cols = {int(target): f"to_{target}" for target in targets}
    initial_state = _filter_nodes(edges, targets).selectExpr(
        "i",
        *(
            f"if(i = {target}, 0L, null) as {name}"
            for target, name in search_cols.items()
        ),
    )
    distances = relax_until_converged(
        edges.selectExpr("i", "j", "1L as v"), initial_state
    )
    stack_args = ", ".join(
        f"{target}L, i, int({name})" for target, name in search_cols.items()
    )
    return distances.selectExpr(
        f"stack({len(search_cols)}, {stack_args}) as (target, node, hops)"
    ).dropna()


def shortest_paths_to(edges: DataFrame, targets: Sequence[int]) -> DataFrame:
    """Return ``(node, distance, next_node)`` for the shortest path to the nearest target.

    ``next_node`` is the smallest successor on a shortest path, or null at a target.
    """
    distances = relax_until_converged(
        edges, _filter_nodes(edges, targets).selectExpr("i", "0L as distance")
    )
    path_edges = with_endpoint_values(edges, distances, "distance").where(
        "i_distance = v + j_distance"
    )
    successors = path_edges.groupBy("i").agg(F.min("j").alias("next_node"))
    return distances.join(successors, "i", "left").withColumnRenamed("i", "node")


def _filter_nodes(edges: DataFrame, node_ids: Sequence[int]) -> DataFrame:
    return get_nodes(edges).where(F.col("i").isin(*node_ids))


def suggest_links(edges: DataFrame, count: int = 5) -> DataFrame:
    """Return each node's top two-hop links ``(i, place, j, paths, score)``, except existing edges."""
    two_hop_links = (
        product_terms(edges, edges)
        .where("i != j")
        .groupBy("i", "j")
        .agg(F.count("*").alias("paths"), F.expr("sum(a * b) as score"))
    )
    new_links = two_hop_links.join(edges, ["i", "j"], "left_anti")
    top_links = top_per_group(new_links, "i", [F.desc("score"), "j"], count)
    return top_links.select("i", "place", "j", "paths", "score")
