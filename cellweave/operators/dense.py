"""Multiplication of a sparse matrix by dense operands whose size scales with it.

A dense vector is a DataFrame ``(i, x)``. A tall-and-skinny dense matrix is a DataFrame
``(i, vals)`` whose arrays all have the same small width. Both have one row per index.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.functions.vectors import dot, weighted_sums
from cellweave.plans.sizing import is_estimated_broadcastable
from cellweave.plans.skew import repartition_with_salt, lookup_join


def filter_complete_rows(df: DataFrame, width: int) -> DataFrame:
    """Return the rows whose ``vals`` has exactly ``width`` elements and no nulls."""
    is_complete = (F.size("vals") == width) & (F.size(F.array_compact("vals")) == width)
    return df.where(is_complete).select("i", "vals")


def dense_to_cells(dense: DataFrame) -> DataFrame:
    """Explode a dense matrix into one cell per non-null element."""
    elements = dense.selectExpr("i", "posexplode(vals) as (j, v)").where(
        "v is not null"
    )
    return elements.withColumn("j", F.col("j").cast("bigint"))


def times_vector(cells: DataFrame, vector: DataFrame) -> DataFrame:
    """Return the product ``(i, y)`` per non-empty row. Missing or null vector values count as 0."""
    joined = lookup_join(cells, vector.selectExpr("i as j", "x"), "j", "left")
    return joined.groupBy("i").agg(F.expr("sum(v * coalesce(x, 0)) as y"))


def times_dense(cells: DataFrame, dense: DataFrame, width: int) -> DataFrame:
    """Return the dense product for the rows that join with at least one row of ``dense``.

    Each dense row is a single record, so the join and aggregation process ``width`` times fewer
    rows than they would in coordinate (COO) format. An element with no terms is null. Data is
    repartitioned by row before aggregation, so a task holds one sum per output row, not per cell.
    """
    dense = dense.selectExpr("i as j", "vals")
    if is_estimated_broadcastable(dense):
        joined = lookup_join(repartition_with_salt(cells, "i"), dense, "j")
    else:
        joined = repartition_with_salt(
            lookup_join(cells, dense, "j"), "i", origin=cells
        )
    return joined.groupBy("i").agg(weighted_sums(width))


def sampled_dense_product(cells: DataFrame, dense: DataFrame, width: int) -> DataFrame:
    """Compute ``dense * transpose(dense)`` at the given cells as ``dot``, and scale ``v`` by it."""
    joined = lookup_join(cells, dense.selectExpr("i", "vals as row_vals"), "i")
    joined = lookup_join(joined, dense.selectExpr("i as j", "vals as col_vals"), "j")
    dot_products = joined.withColumn("dot", dot("row_vals", "col_vals", width))
    return dot_products.selectExpr("i", "j", "dot", "v * dot as v")
