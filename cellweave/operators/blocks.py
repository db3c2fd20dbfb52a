"""Products in blocks that each finish their own part of the result, so that no term is shuffled.

A block is a set of result rows times a set of result columns, and gets a copy of the operand cells
for both. One with too many terms for a task is cut into pieces by the same rule: fewer rows times
fewer columns. That takes more copies, but each piece still finishes its cells.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.functions.indices import (
    cyclic_partition,
    explode_partitions,
    grid_side,
    hash_partition,
)
from cellweave.functions.vectors import literal_array
from cellweave.operators.layout import replicate_required_rows
from cellweave.operators.terms import as_left, as_right
from cellweave.plans.sizing import task_count
from cellweave.plans.stacking import union_all

# A block with more than this many times a task's fair share is cut into pieces of at most one.
MAX_SKEW_RATIO = 1.5
# A hash join cannot spill, so it is used only if no task gets more right cells than this.
HASHED_CELLS_PER_TASK = 2**19


@dataclass(frozen=True)
class BlockLayout:
    """Block ``row_part * col_parts + col_part`` makes the cells of those rows and columns.

    ``row_part`` is a function of a left cell's row, and ``col_part`` of a right cell's column. If
    ``pruned``, a block gets only the right rows that its left cells meet.
    """

    row_part: Column
    row_parts: int
    col_part: Column
    col_parts: int
    pruned: bool = False


def row_layout(blocks: int, pruned: bool) -> BlockLayout:
    """Cyclic row blocks."""
    return BlockLayout(cyclic_partition("i", blocks), blocks, F.lit(0), 1, pruned)


def grid_layout(blocks: int) -> BlockLayout:
    """Tiles are hashed, not contiguous: they need no shape and stay even on banded matrices."""
    side = grid_side(blocks)
    return BlockLayout(hash_partition("i", side), side, hash_partition("j", side), side)


@dataclass
class Block:
    """The work of a block, and into how many pieces it is cut ``down`` and ``across``."""

    left_cells: int
    right_cells: int
    terms: float
    down: int = 1
    across: int = 1

    @property
    def pieces(self) -> int:
        """The number of tasks that share the block."""
        return self.down * self.across

    @property
    def copies(self) -> int:
        """The cells that are sent to all its pieces."""
        return self.left_cells * self.across + self.right_cells * self.down


def plan_blocks(left: DataFrame, right: DataFrame, layout: BlockLayout) -> list[Block]:
    """Weigh every block by its terms and cells, and cut the heavy ones where it copies least."""
    blocks = _measure_block_load(left, right, layout)
    share = sum(block.terms + block.copies for block in blocks) / task_count(
        left, right
    )
    for block in blocks:
        load = block.terms + block.copies
        while load > share * max(block.pieces, MAX_SKEW_RATIO):
            if block.left_cells / block.down >= block.right_cells / block.across:
                block.down += 1
            else:
                block.across += 1
    return blocks


def _measure_block_load(
    left: DataFrame, right: DataFrame, layout: BlockLayout
) -> list[Block]:
    """One job over the counts per inner index, which sends a few numbers per block."""
    lefts = left.groupBy("j", layout.row_part).count().toDF("k", "row", "a")
    rights = (
        right.groupBy("i", layout.col_part.alias("col")).count().toDF("k", "col", "b")
    )
    amounts = [
        lefts.join(rights.hint("merge"), "k").selectExpr(
            "row", "col", "b", "double(a) * b"
        ),
        lefts.selectExpr("row", "null", "a", "0"),
        rights.selectExpr("null", "col", "b", "0"),
    ]
    named = union_all(part.toDF("row", "col", "cells", "terms") for part in amounts)
    cells, terms = Counter(), Counter()
    for row, col, *sums in named.groupBy("row", "col").sum("cells", "terms").collect():
        cells[row, col], terms[row, col] = sums
    return [
        Block(
            cells[row, None],
            cells[row if layout.pruned else None, col],
            terms[row, col],
        )
        for row, col in product(range(layout.row_parts), range(layout.col_parts))
    ]


def block_terms(
    left: DataFrame, right: DataFrame, layout: BlockLayout, blocks: Sequence[Block]
) -> DataFrame:
    """The terms, partitioned by a column ``piece`` that all terms of one result cell share."""
    placed_left = left.withColumn(
        "block", explode_partitions(layout.col_parts)
    ).withColumn("block", layout.row_part * layout.col_parts + F.col("block"))
    if layout.pruned:
        placed_right = replicate_required_rows(right, left, layout.row_parts)
    else:
        placed_right = right.withColumn(
            "block", explode_partitions(layout.row_parts)
        ).withColumn("block", F.col("block") * layout.col_parts + layout.col_part)
    cut_left, cut_right = _split_blocks(placed_left, placed_right, blocks)
    count = sum(block.pieces for block in blocks)
    hashable = max(block.right_cells for block in blocks) <= HASHED_CELLS_PER_TASK
    # A plain ``repartition`` would be replaced by hashing on both join keys.
    sent = as_right(cut_right).repartitionById(count, "piece")
    return (
        as_left(cut_left)
        .repartitionById(count, "piece")
        .join(sent.hint("shuffle_hash" if hashable else "merge"), ["piece", "k"])
    )


def _split_blocks(
    left: DataFrame, right: DataFrame, blocks: Sequence[Block]
) -> list[DataFrame]:
    """Replace each cell's ``block`` by every ``piece`` of it that needs the cell."""
    if all(block.pieces == 1 for block in blocks):
        return [side.withColumnRenamed("block", "piece") for side in (left, right)]
    own = F.col("block")
    first = literal_array(accumulate((block.pieces for block in blocks), initial=0))[
        own
    ]
    down = literal_array(block.down for block in blocks)[own]
    across = literal_array(block.across for block in blocks)[own]

    def copied(cells: DataFrame, copies: Column, row: Column, col: Column) -> DataFrame:
        piece = (first + row * across + col).cast("int").alias("piece")
        cells = cells.withColumn("copy", F.explode(F.sequence(F.lit(0), copies - 1)))
        return cells.select("i", "j", "v", piece)

    return [
        copied(left, across, F.pmod(F.hash("i"), down), F.col("copy")),
        copied(right, down, F.col("copy"), F.pmod(F.hash("j"), across)),
    ]
