"""Check that every catalog query with a reference SQL statement matches the DuckDB result."""

import inspect

import pytest
from pyspark.sql import DataFrame

from cellweave.queries.catalog import QUERIES
from tests.datasets import Dataset

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
NORMALIZATION_SQL = {"double": 'round("{}", 10)', "timestamp": 'epoch_us("{}")'}


def assert_same_rows(result_df: DataFrame, statement: str, dataset: Dataset) -> None:
    assert result_df.columns == dataset.database.sql(statement).columns
    dataset.database.register("result", result_df.toArrow())
    columns = ", ".join(
        NORMALIZATION_SQL.get(dtype, '"{}"').format(name)
        for name, dtype in result_df.dtypes
    )
    actual = dataset.rows(f"SELECT {columns} FROM result ORDER BY ALL")
    assert actual == dataset.rows(f"SELECT {columns} FROM ({statement}) ORDER BY ALL")


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data, name):
    assert_same_rows(QUERIES[name](spark, data.folder), STATEMENTS[name], data)


@pytest.mark.parametrize("name", QUERIES)
def test_query_accepts_empty_tables(spark, empty, name):
    result_df = QUERIES[name](spark, empty.folder)
    if name in STATEMENTS:
        assert_same_rows(result_df, STATEMENTS[name], empty)
    elif name == "estimate_product_norm":
        assert result_df.collect() == [(0.0,)]
    elif name == "compare_strategy_run_times":
        assert {row.cells for row in result_df.collect()} == {0}
    else:
        assert result_df.collect() == []
