"""Helpers for deriving graph nodes and edges from an adjacency matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.operators.cells import symmetrize
from cellweave.plans.skew import lookup_join


def get_nodes(cells: DataFrame) -> DataFrame:
    """Return the distinct row and column indices of the cells as column ``i``."""
    return cells.select(F.explode(F.array("i", "j")).alias("i")).distinct()


def positive_edges(cells: DataFrame) -> DataFrame:
    """Return the positive off-diagonal cells as directed, weighted edges."""
    return cells.where("v > 0 and i != j")


def undirected_edges(cells: DataFrame) -> DataFrame:
    """Return distinct edges ``(i, j)``, ``i < j``, with a non-zero cell in either direction."""
    directed_edges = cells.where("v != 0 and i != j")
    return directed_edges.selectExpr(
        "least(i, j) as i", "greatest(i, j) as j"
    ).distinct()


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``(i, degree)`` for every node in an undirected edge list."""
    return symmetrize(edges).groupBy("i").agg(F.count("*").alias("degree"))


def with_endpoint_values(
    edges: DataFrame, node_values: DataFrame, column: str
) -> DataFrame:
    """Join node values onto edges as ``i_<column>`` and ``j_<column>``; drop unmatched edges."""
    for endpoint in "ij":
        edges = lookup_join(
            edges,
            node_values.selectExpr(
                f"i as {endpoint}", f"{column} as {endpoint}_{column}"
            ),
            endpoint,
        )
    return edges


def canonicalize_labels(node_labels: DataFrame, output_col: str) -> DataFrame:
    """Map ``(i, label)`` to ``(node, <output_col>, members)``; a group's ID is its smallest node."""
    groups = node_labels.groupBy("label").agg(
        F.min("i").alias(output_col), F.count("*").alias("members")
    )
    return lookup_join(node_labels, groups, "label").selectExpr(
        "i as node", output_col, "members"
    )
