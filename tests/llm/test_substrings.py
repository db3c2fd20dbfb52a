"""Test repeated passage removal against a brute-force n-gram count."""

import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellweave.llm import queries, substrings
from cellweave.llm.substrings import remove_repeated_passages
from cellweave.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    collect_multiset,
    split_words,
)
from tests.support import collect_by_key


def reference_deduplicated_words(texts, width):
    words_by_doc = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(words_by_doc, ngrams_by_doc):
        repeated_positions = {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(width)
        }
        yield [word for pos, word in enumerate(words) if pos not in repeated_positions]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.text("abc", max_size=12), st.integers(1, 2)), max_size=4),
    st.text("abcd", max_size=15),
)
def test_matching_statistics_match_brute_force_search(passages, text):
    def count_occurrences(substring):
        return sum(
            count * passage.startswith(substring, pos)
            for passage, count in passages
            for pos in range(len(passage))
        )

    expected = [
        max(
            (
                end - start
                for start in range(end)
                if count_occurrences(text[start:end]) > 1
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]
    assert SuffixAutomaton(passages).matching_statistics(text) == expected


def test_query_matches_brute_force_on_edge_cases(spark, corpus):
    data_dir, docs = corpus
    expected = []
    for (doc_id, text), remaining_words in zip(
        docs, reference_deduplicated_words([text for _, text in docs], 35)
    ):
        num_words = len(split_words(text))
        digest = hashlib.sha256(" ".join(remaining_words).encode()).hexdigest()
        expected.append((doc_id, num_words, num_words - len(remaining_words), digest))
    assert collect_multiset(
        queries.repeated_passage_removal(spark, data_dir).collect()
    ) == collect_multiset(expected)


@pytest.mark.parametrize(("width", "crowd"), [(8, 1), (8, 150), (9, 10_000), (1, 3)])
def test_all_execution_paths_match_brute_force(
    spark, no_broadcast, monkeypatch, width, crowd
):
    monkeypatch.setattr(substrings, "BROADCAST_PASSAGES", 100)
    rng = random.Random(width)
    texts = [
        "".join(
            rng.choice("abc") + rng.choice([" ", " ", "\n "]) for _ in range(num_words)
        )
        for num_words in range(80)
    ]
    texts += [texts[70]] * 20 + [
        "z " * width,
        "y " * (width + 1),
        "p q " * width,
        "alone",
    ]
    rows = remove_repeated_passages(
        create_documents_df(spark, enumerate(texts)), width, crowd
    ).collect()
    assert collect_multiset(
        (row.doc_id, split_words(row.text)) for row in rows
    ) == collect_multiset(enumerate(reference_deduplicated_words(texts, width)))


def test_detects_excerpt_of_duplicate_passage_beyond_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(substrings, "BROADCAST_PASSAGES", 1)
    duplicated_text = generate_text(1, 90)
    text_with_excerpt = f"{generate_text(2, 10)} {'  '.join(split_words(duplicated_text)[20:55])} {generate_text(3, 10)}"
    result_df = remove_repeated_passages(
        create_documents_df(
            spark, enumerate([text_with_excerpt, *[duplicated_text] * 30])
        ),
        crowd=4,
    )
    spans = {row.doc_id: row.spans for row in result_df.collect()}
    assert spans == {0: [(10, 45)]} | dict.fromkeys(range(1, 31), [(0, 90)])


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    shared_passage = generate_text(1, 35)
    short_passage = generate_text(2, 34)
    texts = [
        f"Intro:\n{shared_passage}\n\nOwn  end.",
        f"{short_passage} X {shared_passage}",
        f"Y {short_passage}",
    ]
    result_df = remove_repeated_passages(create_documents_df(spark, enumerate(texts)))
    assert collect_by_key(result_df.select("doc_id", "spans", "text")) == {
        0: ([(1, 36)], "Intro:\n\n\nOwn  end."),
        1: ([(35, 70)], f"{short_passage} X "),
        2: ([], texts[2]),
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
