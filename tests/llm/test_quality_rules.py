"""Test quality rule metrics against a pure-Python reference, along with policies and ablations."""

from collections import Counter
from dataclasses import replace

from cellweave.llm import queries
from cellweave.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    compute_rule_ablations,
    apply_policy,
    filter_by_policy,
    rule_mask,
    evaluate_rules,
)
from cellweave.plans.lineage import materialize
from tests.datasets import get_test_data_dir
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    add_conflicting_columns,
    create_documents_df,
    generate_text,
    read_test_rows,
    collect_multiset,
    split_words,
)
from tests.support import executed_plan, collect_by_key

# Synthetic test texts: the first is clean and the rest are deliberately corrupted.
DEGRADED_TEXTS = [
    generate_text(1, 200),
    generate_text(2, 200).upper(),
    generate_text(3, 200).replace(" ", " | "),
    " ".join(str(7919 * n) for n in range(100, 200)),
    generate_text(4, 49),
    generate_text(5, 60).replace(".", "") + "\nmenu" * 9,
    generate_text(6, 60).replace(".", ""),
]


def measure(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_query_metrics_match_reference_on_edge_cases(spark, corpus):
    data_dir, docs = corpus
    rows = queries.quality_verdicts(spark, data_dir).collect()
    assert collect_multiset(row[:7] for row in rows) == collect_multiset(
        (doc_id, *measure(text)) for doc_id, text in docs
    )
    assert not any(row.kept and row.base_failed for row in rows)


def test_short_and_overlapping_repeats_are_counted_exactly(spark):
    texts = ["a a a", "a a a a", "a b c a b c", "a b c x a b", "a\n \na\n \n a\na\r"]
    texts.append("ab c d a bc d")
    rows = evaluate_rules(create_documents_df(spark, enumerate(texts))).collect()
    assert collect_multiset(row[:6] for row in rows) == collect_multiset(
        (doc_id, *measure(text)[:5]) for doc_id, text in enumerate(texts)
    )


def test_policy_matches_supplied_labels(spark):
    verdicts_df = queries.quality_verdicts(spark, get_test_data_dir("sf0.01")).where(
        "not base_failed"
    )
    predictions = collect_by_key(verdicts_df.select("doc_id", "kept"))
    labels = [
        row
        for row in read_test_rows("labels", "sf0.01")
        if row["doc_id"] in predictions
    ]
    assert sum(
        predictions[row["doc_id"]] == row["quality"] for row in labels
    ) >= 0.99 * len(labels)


def test_rule_results_are_reusable_across_policies_and_ablations(spark):
    rule_results_df = materialize(
        evaluate_rules(create_documents_df(spark, enumerate(DEGRADED_TEXTS)))
    )

    def get_passing_ids(policy):
        return {
            row.doc_id
            for row in apply_policy(rule_results_df, policy).where("kept").collect()
        }

    assert get_passing_ids(BASE_POLICY) == {0, 1, 2, 3, 5, 6}
    assert get_passing_ids(CURRENT_POLICY) == {0, 6}
    ablations = {
        row.rule: row for row in compute_rule_ablations(rule_results_df).collect()
    }
    for rule in RULES:
        other_rules_mask = ~rule_mask(rule)
        fatal = CURRENT_POLICY.fatal & other_rules_mask
        minor = CURRENT_POLICY.minor & other_rules_mask
        newly_passing_ids = get_passing_ids(
            replace(CURRENT_POLICY, fatal=fatal, minor=minor)
        ) - {0, 6}
        assert ablations[rule].n_rescued == len(newly_passing_ids)
    assert ablations["repeated_lines"].always_with == rule_mask(
        "repeated_lines", "unfinished_lines"
    )
    assert ablations["many_words"].ever_with is None


def test_filter_preserves_columns_without_shuffle_udf_or_recomputation(spark, corpus):
    docs_df = add_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCS))
    expected = [row for row in docs_df.collect() if not measure(row.text)[-1]]
    assert collect_multiset(filter_by_policy(docs_df).collect()) == collect_multiset(
        expected
    )
    plan = executed_plan(filter_by_policy(queries.documents(spark, corpus[0])))
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
    assert plan.count("xxhash64") == 1


def test_empty_input_returns_no_rows(spark):
    assert filter_by_policy(create_documents_df(spark, [])).collect() == []
    assert (
        compute_rule_ablations(evaluate_rules(create_documents_df(spark, []))).collect()
        == []
    )
