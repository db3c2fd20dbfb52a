"""Helpers for unioning DataFrames and building summary reports from aggregates."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, adding each one's mapping key as a leading ``label_col`` column."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def build_summary_report(
    df: DataFrame, row_specs: Sequence[Mapping[str, str | int]]
) -> DataFrame:
    """Return one row per spec, where each spec maps column names to SQL aggregates over ``df``.

    Runs in a single pass and returns every report row even if ``df`` is empty.
    """
    structs = (
        ", ".join(f"{sql} as {name}" for name, sql in spec.items())
        for spec in row_specs
    )
    structs_sql = ", ".join(f"struct({fields})" for fields in structs)
    return df.selectExpr(f"array({structs_sql}) as lines").selectExpr("inline(lines)")


def total(expr: str) -> str:
    """Build a SQL sum of ``expr`` that returns 0 instead of null for empty input."""
    return f"coalesce(sum({expr}), 0)"
