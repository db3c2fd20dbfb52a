"""Exact sparse matrix multiplication with configurable distribution strategies.

==================  ===========================================  ================================
Strategy            Data movement                                Best for
==================  ===========================================  ================================
auto                Broadcast a small operand; otherwise         Workloads not yet profiled
                    shuffle packed right rows by output row
outer_product       Shuffle each cell once, then partial sums    Very sparse, very large operands
row_block           Replicate the right operand to every block   A small right operand
row_block_pruned    Replicate only the rows each block needs     Blocks that touch few columns
grid                Replicate cells along a grid row or column   Far more terms than cells
grid_panels         As ``grid``; tiles aggregate per panel       Same as ``grid``
==================  ===========================================  ================================

A plan either replicates the operands or shuffles the product terms, never both. Blocks that are
skewed, or too few for the cluster, are split into pieces that still fully aggregate their own
output cells. The plan falls back to ``outer_product`` only if those pieces would need more
replicated cells than there are terms, and ``plan_product`` reports the fallback.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.functions.indices import grid_side, hash_partition, require_positive
from cellweave.operators.blocks import block_terms, grid_layout, plan_blocks, row_layout
from cellweave.operators.cells import select_cell_columns, sum_cells, valid_entries
from cellweave.operators.rowwise import RowParts, terms_by_row
from cellweave.operators.terms import as_left, as_right, broadcast_terms, sum_of_terms
from cellweave.plans.sizing import can_broadcast
from cellweave.plans.skew import salted_join, prepare_salted_join, has_hot_key
from cellweave.session import enforce_overflow_checks

logger = logging.getLogger(__name__)

STRATEGIES = ("outer_product", "row_block", "row_block_pruned", "grid_panels", "grid")
GRID_STRATEGIES = ("grid_panels", "grid")


class PlannedProduct(NamedTuple):
    """A product's ``cells``, the name of the selected ``plan``, and its number of block pieces."""

    cells: DataFrame
    plan: str
    pieces: int | None = None


def validate_strategy(strategy: str, blocks: int) -> None:
    """Raise ``ValueError`` unless ``multiply`` supports ``strategy`` with the given block count."""
    if strategy not in ("auto", *STRATEGIES):
        raise ValueError(
            f"unknown strategy {strategy!r}; choose auto, {', '.join(STRATEGIES)}"
        )
    require_positive(blocks=blocks)
    if strategy in GRID_STRATEGIES:
        grid_side(blocks)


def multiply(
    left: DataFrame,
    right: DataFrame,
    strategy: str = "auto",
    blocks: int = 16,
    broadcast: bool = False,
    insist: bool = False,
) -> DataFrame:
    """Multiply ``left`` by ``right``. Every strategy returns the same cells.

    An output cell exists wherever there is a term, even if its terms sum to zero. No shape is
    required, and 64-bit overflow fails the job. See ``plan_product`` for the options.
    """
    return plan_product(left, right, strategy, blocks, broadcast, insist).cells


def plan_product(
    left: DataFrame,
    right: DataFrame,
    strategy: str = "auto",
    blocks: int = 16,
    broadcast: bool = False,
    insist: bool = False,
) -> PlannedProduct:
    """Return the same product as ``multiply``, along with the selected plan.

    With ``broadcast``, a right operand that passes the size check is broadcast instead of
    shuffled. With ``insist``, a block strategy is used regardless of its replication cost.
    """
    validate_strategy(strategy, blocks)
    enforce_overflow_checks(left.sparkSession)
    left = select_cell_columns(left)
    right = select_cell_columns(right)
    if strategy == "auto":
        return PlannedProduct(multiply_by_row(left, right).together(), strategy)
    if broadcast and can_broadcast(right):
        terms = broadcast_terms(as_left(left), as_right(right), "i")
        return PlannedProduct(_add_up(terms), "broadcast")
    if strategy == "outer_product":
        return _outer_product(left, right)

    pruned = strategy == "row_block_pruned"
    layout = (
        grid_layout(blocks)
        if strategy in GRID_STRATEGIES
        else row_layout(blocks, pruned)
    )
    planned_blocks = plan_blocks(left, right, layout)
    num_pieces = sum(block.pieces for block in planned_blocks)
    excess_copies = sum(block.copies - block.terms for block in planned_blocks)
    if num_pieces > blocks and excess_copies > 0 and not insist:
        logger.warning(
            "%s would copy more cells than it has terms; using outer_product", strategy
        )
        return _outer_product(left, right)

    # The output cell determines ``piece``, but grouping by it too lets Spark skip the shuffle.
    terms = block_terms(left, right, layout, planned_blocks)
    if strategy == "grid_panels":
        panel = hash_partition("k", layout.row_parts)
        partial_sums = terms.groupBy("piece", "i", "j", panel).agg(sum_of_terms())
        cells = partial_sums.groupBy("piece", "i", "j").agg(F.sum("v").alias("v"))
    else:
        cells = terms.groupBy("piece", "i", "j").agg(sum_of_terms())
    return PlannedProduct(cells.drop("piece"), strategy, num_pieces)


def multiply_by_row(left: DataFrame, right: DataFrame) -> RowParts:
    """Multiply using ``auto``, returning single-partition output rows separately from the rest."""
    terms = terms_by_row(select_cell_columns(left), select_cell_columns(right))
    return terms.per_cell(sum_of_terms())


def multiply_entries(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiply two DataFrames of raw entries. Equivalent to ``multiply`` on their cells.

    Operands that are too large to broadcast are shuffled only once: duplicates are summed within
    the join partitions. An operand with a hot ``(i, j)`` key is pre-aggregated.
    """
    left, right = valid_entries(left), valid_entries(right)
    if can_broadcast(left) or can_broadcast(right):
        return multiply(sum_cells(left), sum_cells(right))
    left, right = (
        sum_cells(df) if has_hot_key(df, "ij") else df for df in (left, right)
    )
    left, right, join_keys = prepare_salted_join(as_left(left), as_right(right), ["k"])
    left = left.groupBy(*join_keys, "i").agg(F.sum("a").alias("a"))
    right = right.groupBy(*join_keys, "j").agg(F.sum("b").alias("b"))
    return _add_up(left.join(right.hint("merge"), join_keys))


def _outer_product(left: DataFrame, right: DataFrame) -> PlannedProduct:
    terms = salted_join(as_left(left), as_right(right), ["k"])
    return PlannedProduct(_add_up(terms), "outer_product")


def _add_up(terms: DataFrame) -> DataFrame:
    return terms.groupBy("i", "j").agg(sum_of_terms())
