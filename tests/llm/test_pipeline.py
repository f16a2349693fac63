"""Tests for the corpus pipeline stages, from raw documents to tokens."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import make_df
from tillbook.sources.scratch import materialize

PASSAGE = generate_text("passage", 240)
ORIGINAL = generate_text("original", 300, per_line=300)
INJECTED_TEXTS = {
    100: "too short",
    101: "again and again " * 50,
    102: f"{generate_text(102, 400)}\n{PASSAGE}",
    103: f"{generate_text(103, 400)}\n{PASSAGE}",
    104: generate_text(0),
    105: ORIGINAL,
    106: replace_random_words(ORIGINAL, 2, 0),
    107: ORIGINAL,
    108: None,
    109: generate_text("one line", 50, per_line=50),
    110: generate_text("one line", 50, per_line=50),
}


def test_each_stage_transforms_documents_and_run_applies_all_stages(session, tmp_path):
    texts = {doc_id: generate_text(doc_id) for doc_id in range(60)} | INJECTED_TEXTS
    source = F.when(F.col("doc_id") < 100, "web").otherwise("books")
    docs = make_documents(session, texts.values(), texts).withColumn("source", source)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == make_df(session, DOCUMENT_SCHEMA, []).dtypes
        docs = materialize(stage(session, docs, str(tmp_path)), name)
        stage_outputs.append(docs.collect())

    filtered, chunk_deduped, doc_deduped, mixed, encoded = (
        {row.doc_id: row for row in rows} for rows in stage_outputs
    )
    assert texts.keys() - filtered.keys() == {100, 101, 108}
    assert filtered.keys() - chunk_deduped.keys() == {104, 107}
    assert chunk_deduped[102].text == INJECTED_TEXTS[102]
    assert (
        chunk_deduped[103].n_chars
        == len(chunk_deduped[103].text)
        < len(INJECTED_TEXTS[103]) - len(PASSAGE) / 2
    )
    assert chunk_deduped.keys() - doc_deduped.keys() == {106, 110}
    sample_counts = Counter(row.doc_id for row in stage_outputs[3])
    assert sample_counts[105] > 1 and mixed.keys() < doc_deduped.keys()
    assert Counter(row.doc_id for row in stage_outputs[4]) == sample_counts
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded.values())
    assert sorted(corpus_pipeline.run(session, str(tmp_path)).collect()) == sorted(
        stage_outputs[4]
    )


@pytest.mark.parametrize("number, rows_left", list(enumerate([6, 24, 12, 18, 24])))
def test_each_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    session, number, rows_left
):
    _, stage = corpus_pipeline.STAGES[number]
    null_metadata_df = make_df(
        session, DOCUMENT_SCHEMA, [(None, generate_text(3), None, None, None)]
    )
    docs = make_documents(
        session, [*EDGE_CASE_TEXTS, generate_text(1, 50), generate_text(2, 50)]
    ).union(null_metadata_df)
    docs = with_conflicting_columns(
        docs.union(docs), "kept", "epoch", "n_removed_chunks", "position"
    )
    result = stage(session, docs, "")
    assert [row.epoch for row in result.collect()] == ["mine"] * rows_left
    assert result.dtypes == docs.dtypes or number == 4
    assert stage(session, make_documents(session, []), "").collect() == []
