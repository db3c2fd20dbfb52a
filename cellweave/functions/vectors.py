"""Short fixed-width dense vectors stored in array columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(values: Iterable[int | float]) -> Column:
    """Build a bigint or double array literal. ``lit`` would make one JVM call per element."""
    literals = (
        f"{value}L" if isinstance(value, int) else f"double('{value}')"
        for value in values
    )
    return F.expr(f"array({', '.join(literals)})")


def elementwise(template: str, width: int) -> Column:
    """Build an array by substituting each element's index for ``{n}`` in the SQL ``template``.

    Unlike ``transform`` and ``zip_with``, unrolled expressions support codegen. Each element can
    also be an aggregate, with partial aggregation before the shuffle.
    """
    return F.expr(f"array({', '.join(template.format(n=n) for n in range(width))})")


def weighted_sums(width: int) -> Column:
    """Sum a group's ``vals`` vectors weighted by ``v``, aliasing the result as ``vals``."""
    return elementwise("sum(v * vals[{n}])", width).alias("vals")


def dot(left: str, right: str, width: int) -> Column:
    """Return the dot product of two array columns."""
    return F.expr(" + ".join(f"{left}[{n}] * {right}[{n}]" for n in range(width)))


def argmax(array_col: str) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return (F.array_position(array_col, F.array_max(array_col)) - 1).cast("int")
