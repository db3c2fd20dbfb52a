"""Deterministic random numbers derived from a seed and a row's key columns.

``rand(seed)`` depends on partitioning and row order. A hash does not, so retried tasks and
repartitioned jobs generate the same numbers. ``namespace`` keeps different draws for the same row
independent of each other.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellweave.functions.vectors import elementwise

WORD_BITS = 64
MANTISSA_BITS = 53


def random_bits(seed: int, namespace: str, *key_cols: Column | str) -> Column:
    """Return 64 random bits."""
    return F.xxhash64(F.lit(f"{seed}/{namespace}"), *key_cols)


def random_uniform(seed: int, namespace: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    bits = random_bits(seed, namespace, *key_cols)
    return F.shiftrightunsigned(bits, WORD_BITS - MANTISSA_BITS) / float(
        2**MANTISSA_BITS
    )


def random_int(
    bound: int, seed: int, namespace: str, *key_cols: Column | str
) -> Column:
    """Return a uniformly distributed integer in ``0..bound-1``."""
    return F.pmod(random_bits(seed, namespace, *key_cols), F.lit(bound))


def random_signs(width: int, seed: int, namespace: str, index_col: str) -> Column:
    """Return an array of ``width`` independent random doubles, each -1 or 1."""
    hash_expr = f"xxhash64('{seed}/{namespace}', {{n}} div {WORD_BITS}, {index_col})"
    return elementwise(
        f"if(bit_get({hash_expr}, {{n}} % {WORD_BITS}) = 1, 1D, -1D)", width
    )
