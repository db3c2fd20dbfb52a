"""Test SentencePiece encoding and decoding against the reference library."""

import hashlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cellweave.llm import queries, vocabulary
from cellweave.llm.prefix_table import PrefixTable
from cellweave.llm.sentence_pieces import (
    DEFAULT_MODEL,
    PieceCodec,
    decode_pieces,
    encode_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    generate_text,
    collect_multiset,
    tokenizer_path,
)
from tests.support import table


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        tokenizer_path(DEFAULT_MODEL), add_bos=True, add_eos=True
    )


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(Path(tokenizer_path(DEFAULT_MODEL)).read_bytes())


def merge_greedily(text, ranks):
    symbols = list(text)
    while candidates := [
        (ranks[pair], pos)
        for pos in range(len(symbols) - 1)
        if (pair := symbols[pos] + symbols[pos + 1]) in ranks
    ]:
        pos = min(candidates)[1]
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return symbols


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=4), st.integers(0, 4), min_size=1
    ),
    st.text("abc", max_size=30),
)
def test_prefix_table_matches_greedy_bpe_including_tied_ranks(ranks, text):
    assert PrefixTable(ranks).split(text) == merge_greedily(text, ranks)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text() | st.text(" ▁\n=-.*eth0", max_size=80), min_size=1, max_size=4)
)
def test_encoding_matches_reference_library(library, codec, texts):
    ids, offsets = codec.encode(texts)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == library.encode(
        texts
    )


def test_cache_eviction_does_not_change_token_ids(library, codec, monkeypatch):
    monkeypatch.setattr(vocabulary, "MEMO_BYTES", 5000)
    for seed in range(5):
        assert codec.encode([generate_text(seed, 100)])[0].tolist() == library.encode(
            generate_text(seed, 100)
        )


def test_round_trip_query_hashes_match_reference_on_edge_cases(spark, corpus, library):
    data_dir, docs = corpus
    expected = []
    for doc_id, text in docs:
        ids = library.encode(text or "")
        hash_inputs = np.array(ids, "<u4").tobytes(), library.decode(ids).encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(x).hexdigest() for x in hash_inputs))
        )
    assert collect_multiset(
        queries.piece_round_trip(spark, data_dir).collect()
    ) == collect_multiset(expected)


def test_encode_decode_round_trip(spark):
    decoded = decode_pieces(
        encode_pieces(create_documents_df(spark, EDGE_CASE_DOCS))
    ).collect()
    assert collect_multiset(decoded) == collect_multiset(
        (doc_id, (text or "").replace("▁", " ")) for doc_id, text in EDGE_CASE_DOCS
    )


def test_null_arrays_and_null_ids_decode_to_empty_string(spark):
    encoded_df = table(
        spark, [(1, None), (2, [1, None, 2])], "doc_id bigint, ids array<int>"
    )
    assert collect_multiset(decode_pieces(encoded_df).collect()) == collect_multiset(
        [(1, ""), (2, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert encode_pieces(create_documents_df(spark, [])).collect() == []
