"""Shape, density, faults and skew of a stored matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellweave.operators.cells import is_valid_entry
from cellweave.plans.lineage import materialize_in_small_tasks


def profile_entries(entries: DataFrame) -> DataFrame:
    """One row of figures about raw entries, from a single scan. Runs a job.

    ``invalid`` entries have a null field or a negative index, and take no part in the figures on
    cells. ``repeated_cells`` have several entries. ``longest_row`` and ``longest_col`` are the most
    cells in one row and in one column. ``density`` is null for a matrix without cells.
    """
    # Invalid entries lose their position, so they fall into one group.
    position = [F.when(is_valid_entry(), F.col(name)).alias(name) for name in "ij"]
    cells = entries.groupBy(*position).agg(
        F.count("*").alias("copies"), F.try_sum("v").alias("v")
    )
    lines = (
        cells.selectExpr("stack(2, true, i, false, j) as (is_row, idx)", "copies", "v")
        .groupBy("is_row", "idx")
        .agg(
            F.expr("sum(copies) as entries"),
            F.expr("count(idx) as cells"),
            F.expr("count_if(copies > 1) as repeated"),
            F.expr("count_if(v = 0) as zeros"),
        )
    )
    figures = {
        "entries": "sum(entries) filter (where is_row)",
        "invalid": "sum(entries) filter (where is_row and idx is null)",
        "cells": "sum(cells) filter (where is_row)",
        "repeated_cells": "sum(repeated) filter (where is_row and idx is not null)",
        "zero_cells": "sum(zeros) filter (where is_row and idx is not null)",
        "n_rows": "1 + max(idx) filter (where is_row)",
        "n_cols": "1 + max(idx) filter (where not is_row)",
        "longest_row": "max(cells) filter (where is_row)",
        "longest_col": "max(cells) filter (where not is_row)",
    }
    totals = lines.selectExpr(
        *(f"coalesce({sql}, 0L) as {name}" for name, sql in figures.items())
    )
    density = F.expr("try_divide(cells, double(n_rows) * n_cols) as density")
    ordered = totals.select(*totals.columns[:-2], density, *totals.columns[-2:])
    return materialize_in_small_tasks(ordered)
