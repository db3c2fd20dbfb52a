"""Test sharding by extendible hashing against a recursive pure-Python reference."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cellweave.llm import queries
from cellweave.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    add_conflicting_columns,
    create_documents_df,
    generate_text,
    collect_multiset,
)
from tests.support import executed_plan, collect_by_key


def split(rows, max_bytes, shard=1):
    """Recursively split ``(doc_id, hash, n_bytes)`` rows and return each document's shard."""
    if len(rows) < 2 or sum(row[2] for row in rows) <= max_bytes:
        return {row[0]: shard for row in rows}
    shift = 64 - shard.bit_length()
    child_buckets = (
        [row for row in rows if row[1] >> shift & 1 == bit] for bit in (0, 1)
    )
    return split(next(child_buckets), max_bytes, 2 * shard) | split(
        next(child_buckets), max_bytes, 2 * shard + 1
    )


def test_splits_only_oversized_buckets(spark, either_plan):
    docs_df = create_documents_df(
        spark,
        [(doc_id, generate_text(doc_id, 5 + doc_id % 7 * 40)) for doc_id in range(150)],
    )
    hashed_rows = docs_df.select(
        "doc_id", F.xxhash64("doc_id"), F.octet_length("text")
    ).collect()
    sharded_df = assign_shards(docs_df, 2000).select("doc_id", "shard")
    assert collect_by_key(sharded_df) == split(hashed_rows, 2000)
    assert not any(node in executed_plan(sharded_df) for node in ("Python", "Arrow"))


def test_shards_respect_size_limit_with_edge_cases_and_hot_key(spark, tmp_path):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_DOCS + [(77, generate_text(77, 100))] * 30)
    )
    rows = write_shards(
        docs_df.withColumn("shard", F.lit("old")), f"{tmp_path}/out", 4000
    ).collect()
    assert collect_multiset(
        row[: len(docs_df.columns)] for row in rows
    ) == collect_multiset(docs_df.collect())
    sizes_by_shard = defaultdict(list)
    for row in rows:
        assert row.depth == row.shard.bit_length() - 1
        sizes_by_shard[row.shard].append(len((row.text or "").encode()))
    assert all(
        sum(doc_sizes) <= 4000 or len(doc_sizes) == 1
        for doc_sizes in sizes_by_shard.values()
    )
    assert not any(
        shard >> shift in sizes_by_shard
        for shard in sizes_by_shard
        for shift in range(1, 63)
    )
    assert len(list(tmp_path.rglob("*.parquet"))) == len(sizes_by_shard)
    with pytest.raises(FileExistsError):
        write_shards(docs_df, f"{tmp_path}/out")


def test_corpus_within_size_limit_uses_single_shard(spark, corpus):
    data_dir, docs = corpus
    expected = ((doc_id, 1, 0, "", len((text or "").encode())) for doc_id, text in docs)
    assert collect_multiset(
        queries.document_shards(spark, data_dir).collect()
    ) == collect_multiset(expected)


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert (
        write_shards(create_documents_df(spark, []), f"{tmp_path}/out").collect() == []
    )
