"""Test that the deduplication queries exactly match their brute-force reference SQL in DuckDB."""

import duckdb
import pytest

from cellweave.llm import queries
from tests.llm.corpus import collect_multiset

STATEMENTS = {
    queries.repeated_passage_removal: queries.REPEATED_PASSAGE_REMOVAL_SQL,
    queries.duplicate_classes: queries.DUPLICATE_CLASSES_SQL,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, corpus, query):
    data_dir, _ = corpus
    result_df = query(spark, data_dir)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        expected = conn.sql(STATEMENTS[query])
        assert result_df.columns == expected.columns
        assert collect_multiset(result_df.collect()) == collect_multiset(
            expected.fetchall()
        )
