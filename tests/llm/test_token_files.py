"""Test token files against the reference tokenizer's output for full documents."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cellweave.llm import queries
from cellweave.llm.token_files import (
    DEFAULT_TOKENIZER,
    TextEncoder,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_documents_df,
    generate_text,
    collect_multiset,
    tokenizer_path,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    " ",
    "́",
    "Σ",
    "İ",
    "'s",
    "a",
    "1",
    "!",
    "<|endoftext|>",
    "\x1c",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(DEFAULT_TOKENIZER))


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(Path(tokenizer_path(DEFAULT_TOKENIZER)).read_bytes())


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(library, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [encode_text(library, text) for text in texts]


def test_query_round_trips_edge_cases_in_doc_id_order(spark, corpus, library):
    data_dir, docs = corpus
    rows = sorted(
        queries.token_file_index(spark, data_dir).collect(), key=lambda row: row.start
    )
    encoded = [
        (doc_id, np.array([*encode_text(library, text), 2], "<u4"))
        for doc_id, text in docs
    ]
    assert collect_multiset(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in rows
    ) == collect_multiset(
        (doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in encoded
    )
    sorted_doc_ids = sorted(doc_id for doc_id, _ in docs if doc_id is not None)
    assert [row.doc_id for row in rows] == [None, None, *sorted_doc_ids]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_manifest_files_can_be_memory_mapped_and_orphan_files_are_ignored(
    spark, tmp_path, library
):
    texts = [generate_text(n, 20 + n) for n in range(30)]
    output_dir = tmp_path / "token files"
    write_token_files(
        create_documents_df(spark, reversed(list(enumerate(texts)))),
        str(output_dir),
        end_id=7,
    )
    (output_dir / "part-00000-abandoned.bin").write_bytes(b"half a file")
    stored_ids = []
    for part in pq.read_table(output_dir / "manifest").sort_by("base").to_pylist():
        ids = np.memmap(output_dir / f"{part['name']}.bin", "<u2", "r")
        offsets = np.memmap(output_dir / f"{part['name']}.idx", "<i8", "r")
        stored_ids += [doc.tolist() for doc in np.split(ids, offsets[1:-1])]
    assert stored_ids == [[*encode_text(library, text), 7] for text in texts]
    assert read_token_files(spark, str(output_dir)).count() == len(texts)
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, []), str(output_dir), end_id=7)


def test_round_trip_with_whitespace_preserving_tokenizer_and_32_bit_ids(
    spark, tmp_path
):
    tokenizer_file = tokenizer_path("byte_bpe_50k.json")
    output_dir = f"{tmp_path}/out"
    write_token_files(
        create_documents_df(spark, EDGE_CASE_DOCS), output_dir, 70_000, tokenizer_file
    )
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert collect_multiset(
        read_token_files(spark, output_dir).select("doc_id", "ids").collect()
    ) == collect_multiset(
        (doc_id, [*encode_text(tokenizer, text), 70_000])
        for doc_id, text in EDGE_CASE_DOCS
    )


def test_empty_input_writes_empty_manifest(spark, tmp_path):
    write_token_files(create_documents_df(spark, []), f"{tmp_path}/out", end_id=2)
    assert read_token_files(spark, f"{tmp_path}/out").collect() == []
