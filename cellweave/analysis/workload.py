"""Analyze a product's load distribution from counts per inner index, without computing terms."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.functions.indices import grid_side, range_partition
from cellweave.operators.cells import get_shapes
from cellweave.plans.lineage import materialize, materialize_in_small_tasks
from cellweave.plans.ordering import add_exclusive_prefix_sum
from cellweave.plans.skew import lookup_join
from cellweave.plans.stacking import build_summary_report, total, union_all


def _union_by_inner_index(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union the cells of both operands as ``(k, i, j)``, with null for each side's missing index."""
    return left.selectExpr("j as k", "i").unionByName(
        right.selectExpr("i as k", "j"), allowMissingColumns=True
    )


def compute_inner_index_load(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count the terms per inner index ``k``, with a running total in descending order of count."""
    term_counts = (
        _union_by_inner_index(left, right)
        .groupBy("k")
        .agg(F.count("i").alias("left_cells"), F.count("j").alias("right_cells"))
        .withColumn("terms", F.col("left_cells") * F.col("right_cells"))
    )
    ranked, _ = add_exclusive_prefix_sum(
        term_counts, [F.desc("terms"), "k"], F.col("terms"), "before"
    )
    return ranked.select(
        *term_counts.columns, F.expr("before + terms as running_terms")
    )


def compute_tile_load(left: DataFrame, right: DataFrame, side: int = 4) -> DataFrame:
    """Count the operand cells and terms per tile of a range-partitioned grid over the product."""
    coordinates = _union_by_inner_index(left, right)
    (num_rows, _), (_, num_cols) = get_shapes(left, right)
    tile_indices = range(side)
    index_counts = (
        coordinates.withColumns(
            {
                "r": range_partition("i", num_rows, side),
                "c": range_partition("j", num_cols, side),
            }
        )
        .groupBy("k")
        .agg(
            *(
                F.expr(f"count_if({axis} = {n}) as {axis}{n}")
                for axis in "rc"
                for n in tile_indices
            )
        )
    )
    tiles = [
        {
            "tile_row": row,
            "tile_col": col,
            "left_cells": total(f"r{row}"),
            "right_cells": total(f"c{col}"),
            "terms": total(f"r{row} * c{col}"),
        }
        for row in tile_indices
        for col in tile_indices
    ]
    return build_summary_report(index_counts, tiles)


def compute_replication_cost(
    left: DataFrame, right: DataFrame, block_counts: Sequence[int] = (4, 16, 64, 256)
) -> DataFrame:
    """Count the replicated operand cells for each block layout and (square) block count."""
    distinct_block_aggs = [
        _count_distinct_row_blocks(count).alias(f"wanting{count}")
        for count in set(block_counts)
    ]
    index_counts = (
        _union_by_inner_index(left, right)
        .groupBy("k")
        .agg(F.count("i").alias("a"), F.count("j").alias("b"), *distinct_block_aggs)
    )
    costs = [
        {
            "layout": f"'{layout}'",
            "blocks": count,
            "left_copies": total(f"a * {left_factor}"),
            "right_copies": total(f"b * {right_factor}"),
        }
        for count in block_counts
        for layout, left_factor, right_factor in (
            ("row_block", 1, count),
            ("row_block_pruned", 1, f"wanting{count}"),
            ("grid", grid_side(count), grid_side(count)),
        )
    ]
    return materialize_in_small_tasks(build_summary_report(index_counts, costs))


def _count_distinct_row_blocks(blocks: int) -> Column:
    """Count distinct ``i mod blocks`` with a bitmap; ``count(distinct)`` would replicate rows."""
    words = [
        f"bit_or(if(i % {blocks} div 64 = {word}, shiftleft(1L, int(i % {blocks} % 64)), 0L))"
        for word in range(math.ceil(blocks / 64))
    ]
    return F.expr(" + ".join(f"bit_count({word})" for word in words))


def compute_balanced_row_ranges(
    left: DataFrame, right: DataFrame, blocks: int = 16
) -> DataFrame:
    """Partition the rows of ``left`` into contiguous ranges with roughly equal term counts.

    A row is assigned to the block containing its first term, so a heavily skewed row can leave the
    following blocks empty. Rows without terms are not assigned to any block.
    """
    row_lengths = right.groupBy("i").count().toDF("j", "length")
    term_counts = materialize(
        lookup_join(left, row_lengths, "j")
        .groupBy("i")
        .agg(F.sum("length").alias("terms"))
    )
    with_offsets, total_terms = add_exclusive_prefix_sum(
        term_counts, ["i"], F.col("terms"), "before"
    )
    return with_offsets.groupBy(
        range_partition("before", total_terms, blocks).alias("block")
    ).agg(
        F.min("i").alias("first_row"),
        F.max("i").alias("last_row"),
        F.count("*").alias("row_count"),
        F.sum("terms").alias("terms"),
    )


def compute_subchain_size_bounds(chain: Sequence[DataFrame]) -> DataFrame:
    """Compute upper bounds on the product size of every subchain of two or more matrices.

    For the subchain from position ``first`` to ``last``, ``walks`` counts the walks from a row to a
    column; for two matrices this is the term count. ``max_cells`` bounds the product's cell count:
    each row is limited by its walk count and by the last matrix's column count. Start multiplying
    from the end that keeps the intermediate products small.
    """
    if len(chain) < 2:
        raise ValueError("a chain needs at least two matrices")
    widths = [shape.cols for shape in get_shapes(*chain)]
    end = len(chain) - 1
    # Column ``to<n>`` counts the walks from a row of the current matrix to any column of matrix n.
    walk_counts = chain[end].groupBy("i").agg(F.count("*").alias(f"to{end}"))
    reports = []
    for first in reversed(range(end)):
        last_positions = range(first + 1, end + 1)
        joined = lookup_join(
            chain[first], walk_counts.withColumnRenamed("i", "j"), "j", "left"
        )
        walk_aggs = [
            F.expr(total(f"to{last}")).alias(f"to{last}") for last in last_positions
        ]
        walk_counts = materialize(
            joined.groupBy("i").agg(F.count("*").alias(f"to{first}"), *walk_aggs)
        )
        report_rows = [
            {
                "first": first,
                "last": last,
                "walks": total(f"to{last}"),
                "max_cells": total(f"bigint(least(to{last}, {widths[last]}))"),
            }
            for last in last_positions
        ]
        reports.append(build_summary_report(walk_counts, report_rows))
    return union_all(reports)
