"""Matrix layout conversions: row vectors, row blocks, grid tiles and contiguous indices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.functions.indices import (
    cyclic_partition,
    explode_partitions,
    range_partition,
    require_positive,
)
from cellweave.operators.cells import shape_of, to_cells
from cellweave.plans.ordering import add_row_numbers
from cellweave.plans.skew import lookup_join


def to_row_vectors(cells: DataFrame, segment_width: int | None = None) -> DataFrame:
    """Group cells into one ``(i, cols, vals)`` record per row, with columns in ascending order.

    A record must fit in one task. For very long rows, set ``segment_width`` to emit one record
    per range of that many columns instead; ``from_row_vectors`` reads both formats.
    """
    group_keys = ["i"]
    if segment_width is not None:
        require_positive(segment_width=segment_width)
        group_keys.append(F.expr(f"j div {segment_width}"))
    rows = cells.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list(F.struct("j", "v"))).alias("row")
    )
    return rows.select("i", F.col("row.j").alias("cols"), F.col("row.v").alias("vals"))


def explode_row_vectors(vectors: DataFrame) -> DataFrame:
    """Explode ``(i, cols, vals)``, or ``(i, entries)`` of ``(j, v)`` structs, into raw entries."""
    elements = (
        F.col("entries")
        if "entries" in vectors.columns
        else F.arrays_zip("cols", "vals")
    )
    return vectors.select("i", F.inline(elements)).withColumnsRenamed(
        {"cols": "j", "vals": "v"}
    )


def from_row_vectors(vectors: DataFrame) -> DataFrame:
    """Convert row vectors to cells. A row may span records and contain duplicate column indices."""
    return to_cells(explode_row_vectors(vectors))


def row_blocks(cells: DataFrame, blocks: int = 16) -> DataFrame:
    """Assign row ``i`` to ``block = i mod blocks``."""
    return cells.select(cyclic_partition("i", blocks).alias("block"), "*")


def column_support(block_cells: DataFrame) -> DataFrame:
    """Return the distinct ``(block, j)`` pairs that have a cell, including explicit zeros."""
    return block_cells.select("block", "j").distinct()


def replicate_required_rows(
    right: DataFrame, left: DataFrame, blocks: int = 16
) -> DataFrame:
    """Replicate row ``k`` of ``right`` to each row block of ``left`` with a cell in column ``k``.

    The blocks that require a row are encoded as 64-bit masks to keep the lookup table small.
    """
    block_masks = (
        row_blocks(left, blocks)
        .groupBy(F.col("j").alias("i"), F.expr("block - block % 64 as first_block"))
        .agg(F.expr("bit_or(shiftleft(1L, block % 64)) as wanting"))
    )
    candidates = lookup_join(right, block_masks, "i").withColumn(
        "bit", explode_partitions(min(blocks, 64))
    )
    replicas = candidates.where("bit_get(wanting, bit) = 1")
    return replicas.selectExpr("first_block + bit as block", "i", "j", "v")


def grid_tiles(
    cells: DataFrame, side: int = 4, shape: tuple[int, int] | None = None
) -> DataFrame:
    """Add ``tile_row`` and ``tile_col`` on a ``side`` by ``side`` grid of contiguous ranges.

    The grid covers ``shape``, which is inferred from the data if omitted.
    """
    num_rows, num_cols = shape or shape_of(cells)
    return cells.select(
        range_partition("i", num_rows, side).alias("tile_row"),
        range_partition("j", num_cols, side).alias("tile_col"),
        "*",
    )


def renumber(cells: DataFrame) -> DataFrame:
    """Add the 0-based, order-preserving indices needed by compressed sparse formats.

    ``new_i`` and ``new_j`` number the non-empty rows and columns; ``pos`` numbers the cells in
    row-major order. Cells are range-partitioned on both indices, so one row may span many tasks.
    """
    numbered_cells, _ = add_row_numbers(cells, ["i", "j"], "pos")
    renumbered = numbered_cells
    for index in "ij":
        index_mapping, _ = add_row_numbers(
            numbered_cells.select(index).distinct(), [index], f"new_{index}"
        )
        renumbered = lookup_join(renumbered, index_mapping, index)
    return renumbered.select("i", "j", "v", "new_i", "new_j", "pos")
