"""Test that fingerprint collision rates match the weighted Jaccard similarity."""

import math

import pyarrow as pa
import pytest

from cellweave.llm.bag_minhash import signatures
from cellweave.llm.fingerprints import (
    NUM_SAMPLES,
    compute_fingerprints,
    fingerprint_similarity,
    weighted_samples,
)
from cellweave.llm.hashing import shingle_bags
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    count_shingles,
    add_conflicting_columns,
    create_documents_df,
    replace_random_words,
    generate_text,
    collect_multiset,
    weighted_jaccard,
)
from tests.support import table

PAIRS = [
    ("a", "a a"),
    ("a " * 30 + "b", "a " * 10 + "b " * 5),
    ("a " * 1000, "a " * 700),
    ("a b c d", "c d e f g"),
    ("a b", "c d"),
    (generate_text(1, 300), replace_random_words(generate_text(1, 300), 40, 0)),
]


@pytest.mark.parametrize("sample", [weighted_samples, signatures])
@pytest.mark.parametrize("pair", PAIRS, ids=range(len(PAIRS)))
def test_collision_rate_is_unbiased(sample, pair):
    num_samples = 2048
    left, right = sample(shingle_bags(pa.array(pair), 1), num_samples)
    exact = weighted_jaccard(*(count_shingles(text, 1) for text in pair))
    assert (
        abs((left == right).mean() - exact)
        <= 4 * math.sqrt(exact * (1 - exact) / num_samples) + 1e-3
    )


@pytest.mark.parametrize("sample", [weighted_samples, signatures])
def test_signature_is_independent_of_batch(sample):
    texts = [text or "" for _, text in EDGE_CASE_DOCS]
    batch_signatures = sample(shingle_bags(pa.array(texts), 2), 32)
    for text, expected in zip(texts, batch_signatures):
        assert (sample(shingle_bags(pa.array([text]), 2), 32) == expected).all()


def test_fingerprints_match_reference_on_edge_cases(spark):
    def reference_fingerprint(text):
        return weighted_samples(
            shingle_bags(pa.array([text or ""]), 1), NUM_SAMPLES
        ).tobytes()

    rows = compute_fingerprints(
        add_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCS))
    ).collect()
    assert collect_multiset(rows) == collect_multiset(
        (doc_id, reference_fingerprint(text)) for doc_id, text in EDGE_CASE_DOCS
    )
    assert (
        reference_fingerprint(None)
        == reference_fingerprint(" \n")
        != reference_fingerprint("word")
    )


def test_fingerprint_similarity_estimates_weighted_jaccard(spark):
    pairs = [*PAIRS, (None, ""), ("same words", "same  words")]
    pairs_df = table(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    fingerprints_df = compute_fingerprints(
        pairs_df, {"of_a": "a", "of_b": "b"}, keep=["n"]
    )
    for n, estimate in fingerprints_df.select(
        "n", fingerprint_similarity("of_a", "of_b")
    ).collect():
        exact = weighted_jaccard(*(count_shingles(text, 1) for text in pairs[n]))
        assert abs(estimate - exact) <= 4 * math.sqrt(exact * (1 - exact) / NUM_SAMPLES)


def test_empty_input_returns_no_rows(spark):
    assert compute_fingerprints(create_documents_df(spark, [])).collect() == []
