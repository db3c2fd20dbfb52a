"""Joins that produce the scalar terms of a product, for operators to sum, minimise, count or rank.

A *term* is a pair of cells ``A[i, k]`` and ``B[k, j]``, represented as a row ``(i, k, j, a, b)``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.plans.sizing import (
    estimate_size_bytes,
    can_broadcast,
    is_estimated_broadcastable,
    task_count,
)
from cellweave.plans.skew import JOIN_GROWTH, salted_join
from cellweave.session import enforce_overflow_checks


def as_left(cells: DataFrame) -> DataFrame:
    """Rename the cell columns to the left operand schema ``(i, k, a)``."""
    return cells.withColumnsRenamed({"j": "k", "v": "a"})


def as_right(cells: DataFrame) -> DataFrame:
    """Rename the cell columns to the right operand schema ``(k, j, b)``."""
    return cells.withColumnsRenamed({"i": "k", "v": "b"})


def sum_of_terms() -> Column:
    """Return the aggregate expression that sums terms into a cell value ``v``."""
    return F.expr("sum(a * b) as v")


def product_terms(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return all terms of ``left`` times ``right``, keeping any extra operand columns.

    The smaller operand is broadcast if it passes the size check. Otherwise both are shuffled on
    the inner index, with hot keys salted. The ``by`` columns identify independent products.
    """
    enforce_overflow_checks(left.sparkSession)
    left, right = as_left(left), as_right(right)
    terms_df = try_broadcast_terms(left, right, by)
    return salted_join(left, right, [*by, "k"]) if terms_df is None else terms_df


def try_broadcast_terms(
    left: DataFrame, right: DataFrame, by: Sequence[str]
) -> DataFrame | None:
    """Broadcast join the renamed operands, or return None if the smaller fails the size check."""
    small_df = right
    large_df = left
    partition_col = "i"
    if estimate_size_bytes(left) < estimate_size_bytes(right):
        small_df = left
        large_df = right
        partition_col = "j"
    return (
        broadcast_terms(large_df, small_df, partition_col, by)
        if can_broadcast(small_df)
        else None
    )


def broadcast_terms(
    large_df: DataFrame, small_df: DataFrame, partition_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute terms by broadcasting ``small_df``, which must have passed the size check.

    ``large_df`` is partitioned by matrix row (``partition_col`` is ``i``) or column (``j``), so one
    task computes that whole row or column of the product and no terms are shuffled. Skew is bounded
    because only cells with a matching join key are shuffled, and each row or column joins each
    cell of ``small_df`` at most once.
    """
    join_keys = [*by, "k"]
    num_partitions = task_count(large_df, growth=JOIN_GROWTH)
    if not is_estimated_broadcastable(large_df):
        large_df = large_df.join(
            F.broadcast(small_df.select(*join_keys).distinct()), join_keys, "left_semi"
        )
    return large_df.repartition(num_partitions, *by, partition_col).join(
        F.broadcast(small_df), join_keys
    )
