"""Partitioning functions that map an index to a block, panel or tile."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MAX = 2**63 - 1


def require_positive(**counts: int) -> None:
    """Raise ``ValueError`` unless every keyword argument is a positive integer."""
    for name, count in counts.items():
        if isinstance(count, bool) or not isinstance(count, int) or count < 1:
            raise ValueError(f"{name} must be a positive integer, not {count!r}")


def grid_side(blocks: int) -> int:
    """Return the side length of a square grid of ``blocks`` tiles."""
    require_positive(blocks=blocks)
    side = math.isqrt(blocks)
    if side * side != blocks:
        raise ValueError(f"a grid needs a square number of blocks, not {blocks}")
    return side


def cyclic_partition(index_col: str, parts: int) -> Column:
    """Assign indices to partitions round-robin: ``index_col mod parts``."""
    require_positive(parts=parts)
    return F.pmod(index_col, F.lit(parts)).cast("int")


def hash_partition(index_col: str, parts: int) -> Column:
    """Hash indices evenly into ``parts`` partitions, even if they are clustered or strided."""
    require_positive(parts=parts)
    return F.pmod(F.xxhash64(index_col), F.lit(parts)).cast("int")


def range_partition(index_col: str, size: int, parts: int) -> Column:
    """Split ``0..size-1`` into contiguous ranges: exactly ``floor(parts * index_col / size)``."""
    require_positive(parts=parts)
    cast_type = "bigint" if size * parts <= LONG_MAX else "decimal(20, 0)"
    return F.expr(
        f"cast(cast({index_col} as {cast_type}) * {parts} div {max(size, 1)} as int)"
    )


def explode_partitions(parts: int) -> Column:
    """Replicate a row once for each partition ID in ``0..parts-1``."""
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
