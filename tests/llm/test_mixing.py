"""Test that source mixing respects the target entropy, epoch limit and token budget."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellweave.llm import queries
from cellweave.llm.mixing import MixTarget, mix_sources, compute_source_weights
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    add_conflicting_columns,
    create_documents_df,
    generate_text,
    collect_multiset,
    split_words,
)

SOURCES = ["web"] * 300 + ["books"] * 60 + [None] * 30 + ["code"] * 10
DOCS = [
    (doc_id, generate_text(doc_id, 10 + doc_id % 21)) for doc_id in range(len(SOURCES))
]
MAX_DOC_WORDS = 30


def get_weights_by_source(spark, **target_kwargs):
    rows = compute_source_weights(
        create_documents_df(spark, DOCS, SOURCES), MixTarget(**target_kwargs)
    ).collect()
    return {row.source: row for row in rows}


def test_exponent_achieves_target_entropy(spark):
    rows = get_weights_by_source(spark, entropy_bits=1.5).values()
    assert -sum(row.weight * math.log2(row.weight) for row in rows) == pytest.approx(
        1.5, abs=1e-4
    )
    normalizer = sum(row.tokens**row.exponent for row in rows)
    assert all(
        row.weight == pytest.approx(row.tokens**row.exponent / normalizer)
        for row in rows
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    rows = get_weights_by_source(spark, flatten=1, max_epochs=2).values()
    assert 1.99 < max(row.quota / row.tokens for row in rows) <= 2
    with pytest.raises(ValueError, match="epochs"):
        get_weights_by_source(spark, budget=10**6)


def test_each_source_fills_quota_with_full_epochs_and_one_partial_epoch(
    spark, either_plan
):
    docs_df = add_conflicting_columns(
        create_documents_df(spark, DOCS, SOURCES)
    ).withColumn("epoch", F.lit("old"))
    rows = mix_sources(docs_df, MixTarget(budget=6000), block_tokens=100).collect()
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    assert all(row.text == DOCS[row.doc_id][1] and row.draw == "draw" for row in rows)
    sample_counts = Counter(row.doc_id for row in rows)
    for source, allocation in get_weights_by_source(spark, budget=6000).items():
        sampled_tokens = sum(
            len(split_words(row.text)) for row in rows if row.source == source
        )
        assert allocation.quota - MAX_DOC_WORDS < sampled_tokens <= allocation.quota
        epochs = allocation.quota // allocation.tokens
        assert {
            sample_counts[doc_id]
            for doc_id, doc_source in enumerate(SOURCES)
            if doc_source == source
        } <= {epochs, epochs + 1}
    first_half_counts = Counter(row.source for row in rows if row.progress < 0.5)
    for source, count in Counter(row.source for row in rows).items():
        assert 0.3 < first_half_counts[source] / count < 0.7


def test_mixture_depends_on_seed_but_not_partitioning(spark):
    docs_df = create_documents_df(spark, DOCS, SOURCES)
    baseline, repartitioned, reseeded = (
        collect_multiset(mix_sources(df, block_tokens=100, seed=seed).collect())
        for df, seed in ((docs_df, 0), (docs_df.repartition(5), 0), (docs_df, 1))
    )
    assert baseline == repartitioned != reseeded


def test_single_source_samples_each_document_exactly_once(spark, corpus):
    data_dir, docs = corpus
    mixture_df = queries.source_mixture(spark, data_dir).select(
        "doc_id", "source", "epoch"
    )
    assert collect_multiset(mixture_df.collect()) == collect_multiset(
        (doc_id, None, 0) for doc_id, _ in docs
    )


@pytest.mark.parametrize("docs", [[], EDGE_CASE_DOCS[1:4]], ids=["no rows", "no words"])
def test_input_without_tokens_returns_no_rows(spark, docs):
    assert mix_sources(create_documents_df(spark, docs)).collect() == []
