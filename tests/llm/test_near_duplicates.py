"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

from itertools import combinations

from cellweave.llm import queries
from cellweave.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from cellweave.llm.overlap import find_candidate_pairs, prefix_filter_buckets
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    count_shingles,
    add_conflicting_columns,
    create_documents_df,
    replace_random_words,
    generate_text,
    collect_multiset,
    weighted_jaccard,
    split_words,
)
from tests.support import table

SHINGLES_SCHEMA = "node bigint, shingles array<bigint>"
LABELS_SCHEMA = "node bigint, label bigint"


def brute_force_duplicate_classes(docs):
    bags = [count_shingles(text, 5) for _, text in docs]
    clusters = [{idx} for idx in range(len(docs))]
    for left, right in combinations(range(len(docs)), 2):
        if right in clusters[left] or bags[left].keys().isdisjoint(bags[right].keys()):
            continue
        if weighted_jaccard(bags[left], bags[right]) >= 0.8:
            merged = clusters[left] | clusters[right]
            for idx in merged:
                clusters[idx] = merged
    for (doc_id, _), cluster in zip(docs, clusters):
        member_ids = [docs[idx][0] for idx in cluster if docs[idx][0] is not None]
        yield doc_id, min(member_ids, default=None), len(cluster)


def test_query_matches_brute_force_on_edge_cases(spark, corpus):
    data_dir, docs = corpus
    actual = queries.duplicate_classes(spark, data_dir).collect()
    assert collect_multiset(actual) == collect_multiset(
        brute_force_duplicate_classes(docs)
    )


def test_finds_all_duplicates_in_large_buckets_in_chains_and_at_threshold(
    spark, no_broadcast
):
    base_text = generate_text(1, 200)
    chain_words = split_words(generate_text(2, 600))
    threshold_words = split_words(generate_text(3, 104))
    texts = [
        *(replace_random_words(base_text, 2 + seed % 3, seed) for seed in range(60)),
        *(replace_random_words(generate_text(4, 200), 3, seed) for seed in range(60)),
        *(" ".join(chain_words[pos : pos + 200]) for pos in range(0, 400, 20)),
        *(
            f"{generate_text(5, 170)} {generate_text(seed, 15 + seed % 20)}"
            for seed in range(10, 50)
        ),
        *(" ".join(threshold_words[:length]) for length in (104, 84, 67)),
        *("buy it now " * repeats for repeats in (100, 85, 40)),
        *[generate_text(6, 50)] * 100,
    ]
    docs = list(enumerate(texts))
    actual = near_duplicate_classes(create_documents_df(spark, docs)).collect()
    assert collect_multiset(actual) == collect_multiset(
        brute_force_duplicate_classes(docs)
    )


def test_candidate_pairs_exclude_boilerplate_and_same_cluster_pairs(spark):
    boilerplate = [
        (node, [*range(85), *range(100 * node, 100 * node + 15)])
        for node in range(1, 200)
    ]
    cluster = [
        (node, [*range(-100, -2), 100 * node, 100 * node + 1])
        for node in range(200, 400)
    ]
    buckets_df = prefix_filter_buckets(
        table(spark, boilerplate + cluster, SHINGLES_SCHEMA), 0.8
    )
    labels_df = table(spark, [(node, 200) for node in range(200, 399)], LABELS_SCHEMA)
    assert collect_multiset(
        find_candidate_pairs(buckets_df, labels_df).collect()
    ) == collect_multiset((399, node) for node in range(200, 399))


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    duplicates = [
        (None, generate_text(1, 120)),
        (50, replace_random_words(generate_text(1, 120), 1, 0)),
    ]
    expected_docs = [
        EDGE_CASE_DOCS[idx] for idx in (0, 1, 4, 5, 7, 8, 9, 11, 12, 13, 14, 15)
    ]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(create_documents_df(spark, duplicates + EDGE_CASE_DOCS))
    )
    assert collect_multiset(deduplicated_df.collect()) == collect_multiset(
        add_conflicting_columns(create_documents_df(spark, expected_docs)).collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(create_documents_df(spark, [])).collect() == []
