"""Row-wise multiplication of two large sparse matrices (Gustavson's algorithm).

Each left cell is joined to its right row, packed as one record, and shuffled by output row. Terms
are generated and summed in that partition, so they are never shuffled individually and downstream
per-row operations need no shuffle either. Cells and packed rows are shuffled in bundles. An operand
that comes directly from ``to_cells`` is shuffled as raw entries and aggregated afterwards.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.operators.cells import get_source_entries
from cellweave.operators.terms import as_left, as_right, try_broadcast_terms
from cellweave.plans.bundles import INTEGER_BITS, TASK, repartition_bundled
from cellweave.plans.lineage import ResultWithMetrics, Scratch
from cellweave.plans.sizing import task_count
from cellweave.plans.skew import (
    SAMPLE_ONE_IN,
    JOIN_GROWTH,
    salted_join,
    sample_rows,
    salt_by_load,
    has_low_key_duplication,
)
from cellweave.plans.stacking import union_all
from cellweave.session import enforce_overflow_checks

TERMS_PER_TASK = 2**21
# Longest row that can be packed into one record. Also bounds the load that sampling can miss.
MAX_PACKED_ROW_LENGTH = 2**14
# Above this many terms per left cell, many share an output cell, so shuffling partial sums is cheaper.
MAX_TERMS_PER_CELL = 128


class RowParts(NamedTuple):
    """A product's terms or cells as two DataFrames with disjoint output rows. One may be None.

    Each output row in ``whole`` is in one partition, identified by column ``TASK``; a grouping or
    window that includes it needs no shuffle. Rows in ``spread`` may be too large for one task.
    """

    whole: DataFrame | None
    spread: DataFrame | None

    def each(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply ``transform`` to each part separately to preserve its partitioning."""
        return self._make(None if part is None else transform(part) for part in self)

    def per_cell(self, *aggregates: Column) -> Self:
        """Aggregate terms into cells ``(i, j, ...)``."""

        def aggregate_terms(terms: DataFrame) -> DataFrame:
            group_keys = [key for key in ("i", "j", TASK) if key in terms.columns]
            return terms.groupBy(*group_keys).agg(*aggregates)

        return self.each(aggregate_terms)

    def together(self) -> DataFrame:
        """Union both parts into one DataFrame."""
        return union_all(part.drop(TASK) for part in self if part is not None)


def terms_by_row(left: DataFrame, right: DataFrame, by: Sequence[str] = ()) -> RowParts:
    """Return ``product_terms`` without ``k``, partitioned to minimize the aggregation shuffle.

    Hot output rows stay partitioned by inner index and are aggregated from partial sums, as is any
    product with long right rows or few output cells. Sampling affects partitioning, never results.
    """
    enforce_overflow_checks(left.sparkSession)
    operands = (as_left(left), as_right(right))
    join_keys = [*by, "k"]
    if (terms := try_broadcast_terms(*operands, by)) is not None:
        return RowParts(None, terms.drop("k"))

    (left, left_needs_agg), (right, right_needs_agg) = _prepare_shuffle_input(
        left
    ), _prepare_shuffle_input(right)
    left, right = as_left(left), as_right(right)
    dtypes = {name: dtype for name, dtype in right.dtypes if name not in join_keys}
    with Scratch(left.sparkSession) as scratch:
        joined, metrics = _estimate_workload(left, right, join_keys, scratch)
        estimated_terms = SAMPLE_ONE_IN * metrics["terms"]
        num_tasks = max(
            task_count(left, right, growth=JOIN_GROWTH),
            estimated_terms // TERMS_PER_TASK,
        )
        has_few_cells = (metrics["last_row"] + 1) * (
            metrics["largest_j"] + 1
        ) * num_tasks < estimated_terms
        is_dense = metrics["terms"] > MAX_TERMS_PER_CELL * metrics["cells"]
        if has_few_cells or is_dense or metrics["longest"] > MAX_PACKED_ROW_LENGTH:
            return RowParts(None, salted_join(*operands, join_keys).drop("k"))
        sample = joined.where("i is not null")
        load = F.expr("1 + nvl(row_length, 0)")
        join_salting, row_salting = (
            salt_by_load(sample, keys, load, num_tasks) for keys in (join_keys, ["i"])
        )

    salted_keys = [*join_keys, *join_salting.columns]
    bit_widths = {name: metrics.get(f"bits_{name}") for name in dtypes}
    right = repartition_bundled(join_salting.replicate(right), num_tasks, salted_keys)
    if right_needs_agg:
        right = _sum_within_partitions(right, "b")
        # Add headroom for the worst case, where all entries of a row sum into one cell.
        bit_widths["b"] += metrics["longest"].bit_length()
    grouped = right.groupBy(*salted_keys, TASK)
    # Sorting lets rows with the same columns compress to little more than their values.
    packed_rows = grouped.agg(
        F.sort_array(F.collect_list(F.struct(*dtypes))).alias("cells")
    ).select(
        *salted_keys,
        TASK,
        *(
            _pack_column(name, dtype, bit_widths[name])
            for name, dtype in dtypes.items()
        ),
    )

    def join_packed_rows(cells: DataFrame) -> DataFrame:
        partitioned = repartition_bundled(
            join_salting.split(cells), num_tasks, salted_keys
        )
        partitioned = (
            _sum_within_partitions(partitioned, "a") if left_needs_agg else partitioned
        )
        return partitioned.join(packed_rows.hint("merge"), [*salted_keys, TASK]).drop(
            "k", TASK, *join_salting.columns
        )

    colocated_terms = repartition_bundled(
        join_packed_rows(left.where(~row_salting.is_hot)),
        num_tasks,
        ["i"],
        listed=list(dtypes),
    )
    hot_row_terms = (
        _unpack_terms(join_packed_rows(left.where(row_salting.is_hot)), list(dtypes))
        if row_salting.pieces
        else None
    )
    type_casts = {name: F.col(name).cast(dtype) for name, dtype in dtypes.items()}
    return RowParts(colocated_terms, hot_row_terms).each(
        lambda terms: terms.withColumns(type_casts)
    )


def _prepare_shuffle_input(cells: DataFrame) -> tuple[DataFrame, bool]:
    """Return the rows to shuffle for an operand, and whether they still need aggregating.

    Heavily duplicated entries are pre-aggregated, since a position's duplicates all go to one task.
    """
    entries = get_source_entries(cells)
    if entries is not None and has_low_key_duplication(entries, ["i", "j"]):
        return entries, True
    return cells, False


def _sum_within_partitions(entries: DataFrame, value_col: str) -> DataFrame:
    """Aggregate already partitioned entries into cells without another shuffle."""
    return entries.groupBy(*entries.drop(value_col).columns).agg(
        F.sum(value_col).alias(value_col)
    )


def _estimate_workload(
    left: DataFrame, right: DataFrame, join_keys: list[str], scratch: Scratch
) -> ResultWithMetrics:
    """Materialize a sample of left cells with the ``row_length`` of each matching right row.

    The ``cells``, ``terms`` and ``last_row`` metrics describe the sample. The right operand's
    ``longest`` (maximum row length), ``largest_j`` and ``bits_<column>`` (integer width) are exact.
    """
    max_exprs = {"largest_j": F.expr("max(greatest(j, ~j))")} | {
        f"bits_{name}": F.max(_bit_width(name))
        for name, dtype in right.dtypes
        if dtype in INTEGER_BITS and name not in join_keys
    }
    right_row_stats = right.groupBy(*join_keys).agg(
        F.count("*").alias("row_length"),
        *(expr.alias(name) for name, expr in max_exprs.items()),
    )
    metric_exprs = {name: f"max(`{name}`)" for name in max_exprs} | {
        "longest": "max(row_length)",
        "cells": "count(i)",
        "terms": "sum(if(i is null, 0, row_length))",
        "last_row": "max(i)",
    }
    return scratch.store_measured(
        sample_rows(left, join_keys)
        .select("i", *join_keys)
        .join(right_row_stats.hint("merge"), join_keys, "full"),
        **{name: F.expr(f"nvl({sql}, 0)") for name, sql in metric_exprs.items()},
    )


def _bit_width(name: str) -> Column:
    """Return the narrowest integer width for a value, which compresses better than its magnitude."""
    magnitude = F.expr(f"greatest(`{name}`, ~`{name}`)")
    return F.coalesce(
        *(F.when(magnitude <= 2 ** (n - 1) - 1, n) for n in INTEGER_BITS.values())
    )


def _pack_column(name: str, dtype: str, bits: int | None) -> Column:
    """Extract a field of ``cells`` as an array of the narrowest integer type that fits ``bits``."""
    if bits is not None:
        dtype = next(
            (int_type for int_type, width in INTEGER_BITS.items() if bits <= width),
            dtype,
        )
    return F.col("cells")[name].cast(f"array<{dtype}>").alias(name)


def _unpack_terms(joined: DataFrame, packed_cols: Sequence[str]) -> DataFrame:
    """Explode the ``packed_cols`` arrays into one term per element."""
    exploded = joined.selectExpr("*", "posexplode(j) as (_place, _column)")
    values = {name: F.col(name)[F.col("_place")] for name in packed_cols}
    return exploded.withColumns(values).drop("_place", "_column")
