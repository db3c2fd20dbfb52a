"""Validate and apply a change feed for the cells of two matrices, tagged ``L`` and ``R``.

An update ``(update_id, ts, tag, op, i, j, v)`` will ``add`` to a cell, ``set`` it or ``delete`` it.
Updates are applied in ``(ts, update_id)`` order, regardless of arrival order. Rows with the same
``update_id`` are duplicate deliveries of one update.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellweave.operators.cells import is_valid_entry
from cellweave.plans.skew import lookup_join
from cellweave.session import enforce_overflow_checks

CELL_KEY_COLUMNS = ["tag", "i", "j"]

# Maps each SQL predicate that a valid update must satisfy to its rejection reason.
VALIDATION_RULES = {
    "update_id is not null": "no id",
    "tag in ('L', 'R')": "unknown tag",
    "op in ('add', 'set', 'delete')": "unknown operation",
    "ts is not null": "no time",
    "i >= 0 and j >= 0": "missing or negative index",
    "v is not null or op = 'delete'": "no value",
}


def rejection_reason() -> Column:
    """Return a column with the reason an update fails validation, or null if it is valid."""
    cases = (
        f"when ({rule}) is not true then '{reason}'"
        for rule, reason in VALIDATION_RULES.items()
    )
    return F.expr(f"case {' '.join(cases)} end")


def filter_add_updates(updates_df: DataFrame, *tags: str) -> DataFrame:
    """Return valid ``add`` updates for the given matrices. They commute, so ``ts`` is dropped."""
    condition = (F.col("op") == "add") & F.col("tag").isin(*tags) & is_valid_entry()
    return updates_df.where(condition).select("update_id", *CELL_KEY_COLUMNS, "v")


def compute_updated_cells(initial_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the final state ``(tag, i, j, v, last_update_id)`` of every updated cell.

    ``updates_df`` must be validated and deduplicated; ``initial_df`` holds the tagged cells before
    any updates. ``v`` is null for a cell that ends up deleted. Only a cell's last ``set`` or
    ``delete`` and the additions after it matter. Both are computed by aggregation, so the updates
    for a hot key are never sorted in a single task.
    """
    enforce_overflow_checks(updates_df.sparkSession)
    updates_df = updates_df.select(
        *CELL_KEY_COLUMNS, "op", "v", F.struct("ts", "update_id").alias("turn")
    )
    resets_df = (
        updates_df.where("op != 'add'")
        .groupBy(*CELL_KEY_COLUMNS)
        .agg(F.max("turn").alias("last_reset"))
    )
    is_effective = "last_reset is null or turn >= last_reset"
    effective_df = lookup_join(updates_df, resets_df, CELL_KEY_COLUMNS, "left").where(
        is_effective
    )
    net_changes_df = effective_df.groupBy(*CELL_KEY_COLUMNS).agg(
        F.expr("sum(v) filter (where op != 'delete') as amount"),
        F.expr("bool_or(op != 'add') as was_reset"),
        F.max("turn")["update_id"].alias("last_update_id"),
    )
    previous_df = initial_df.join(
        updates_df.select(*CELL_KEY_COLUMNS).distinct(), CELL_KEY_COLUMNS, "left_semi"
    ).select(*CELL_KEY_COLUMNS, "v")
    return net_changes_df.join(previous_df, CELL_KEY_COLUMNS, "left").selectExpr(
        *CELL_KEY_COLUMNS,
        "if(was_reset, amount, coalesce(v, 0) + amount) as v",
        "last_update_id",
    )
