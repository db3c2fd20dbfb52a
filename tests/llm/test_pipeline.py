"""End-to-end tests for the corpus pipeline stages."""

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from cellweave.llm.sentence_pieces import DEFAULT_MODEL
from cellweave.plans.lineage import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    add_conflicting_columns,
    create_documents_df,
    replace_random_words,
    generate_text,
    tokenizer_path,
)


def test_each_stage_transforms_previous_stage_output(spark):
    clean_docs = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(100, 140)]
    # The password is a dummy value for this test.
    dirty_docs = [
        (200, replace_random_words(clean_docs[0][1], 1, 0)),
        (201, f"password: hunter22 {generate_text(201, 100)}"),
    ]
    sources = ["large"] * 36 + ["small"] * 6 + ["large"] * len(EDGE_CASE_DOCS)
    docs_df = input_df = add_conflicting_columns(
        create_documents_df(spark, clean_docs + dirty_docs + EDGE_CASE_DOCS, sources)
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, encoded = stage_outputs

    def get_doc_ids(rows):
        return sorted(row.doc_id for row in rows if row.doc_id is not None)

    assert get_doc_ids(filtered) == [
        1,
        6,
        6,
        7,
        7,
        10,
        *range(100, 140),
        200,
        201,
        2**62,
    ]
    assert (
        get_doc_ids(deduplicated)
        == get_doc_ids(redacted)
        == [1, 6, 7, 7, 10, *range(100, 140), 201, 2**62]
    )
    assert [row.text[:20] for row in redacted if row not in deduplicated] == [
        "password: [REDACTED]"
    ]
    assert all(row in redacted for row in mixed) and not all(
        row in mixed for row in redacted
    )
    assert get_doc_ids(mixed).count(201) > 1
    tokenizer = SentencePieceProcessor(
        tokenizer_path(DEFAULT_MODEL), add_bos=True, add_eos=True
    )
    assert sorted(row.ids for row in encoded) == sorted(
        tokenizer.encode(row.text) for row in mixed
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
