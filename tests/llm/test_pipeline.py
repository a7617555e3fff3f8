"""End-to-end tests of the corpus pipeline on sample documents and synthetic edge cases."""

from collections import Counter

import pytest

import corpus_pipeline
from greentally.llm import jobs
from greentally.storage import materialize_table
from tests.llm.corpora import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

CARD = "4111111111111111"
ORIGINAL = generate_text(1, 200)
INJECTED_DOCS = {
    -9: f"{generate_text(2, 100)} stupid worthless idiot",
    -8: ORIGINAL,
    -7: ORIGINAL,
    -6: apply_random_edits(ORIGINAL, 4, 1),
    -5: f"{generate_text(3, 100)} {CARD}",
}


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    pairs = [
        *INJECTED_DOCS.items(),
        *enumerate(EDGE_CASE_TEXTS, -30),
        (-8, ORIGINAL),
        (None, generate_text(4, 9)),
    ]
    edge_case_df = spark.createDataFrame(
        [(*pair, None, None, None) for pair in pairs], DOCUMENTS
    )
    docs = jobs.read_corpus_table(spark, sample_dir).union(edge_case_df.coalesce(1))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        docs = materialize_table(
            stage(spark, with_conflicting_columns(docs), sample_dir)
        )
        stage_outputs.append(docs.collect())
    filtered, deduped, pseudonymized, mixed, encoded = (
        Counter(row[0] for row in rows) for rows in stage_outputs
    )

    assert [filtered[doc_id] for doc_id in INJECTED_DOCS] == [0, 2, 1, 1, 1]
    assert [deduped[doc_id] for doc_id in [*INJECTED_DOCS, -30, -29, None]] == [
        0,
        1,
        0,
        0,
        1,
        1,
        0,
        1,
    ]
    assert 750 < len(deduped) < len(filtered) and pseudonymized == deduped
    texts = {row.doc_id: row.text for row in stage_outputs[2]}
    assert CARD not in texts[-5] and len(texts[-5]) == len(INJECTED_DOCS[-5])
    assert (
        mixed.keys() < pseudonymized.keys()
        and set(mixed.values()) == {1, 2}
        and encoded == mixed
    )
    tokens = jobs.load_tokenizer().tokens.to_pylist()
    for row in stage_outputs[-1]:
        assert (
            b"".join(tokens[token_id] for token_id in row.token_ids).decode()
            == texts[row.doc_id]
        )


def test_empty_tables_produce_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "lang", "source", "token_ids", "n_tokens"]
    assert result.collect() == []


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        jobs.load_tokenizer()
