"""Shared corpus fixture that includes edge-case documents."""

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    add_conflicting_columns,
    create_documents_df,
    read_test_rows,
)


@pytest.fixture(scope="session")
def corpus(spark, tmp_path_factory) -> tuple[str, list]:
    """Write edge-case and supplied documents; return the directory and ``(doc_id, text)`` rows."""
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = EDGE_CASE_DOCS + [
        (row["doc_id"] + 100, row["text"]) for row in read_test_rows("documents")
    ]
    add_conflicting_columns(create_documents_df(spark, docs)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir), docs
