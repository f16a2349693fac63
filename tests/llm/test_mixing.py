"""Tests for temperature-based source weights and document sampling."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import make_df
from tillbook.llm.mixing import MixtureConfig, mix_sources
from tillbook.llm.queries import read_corpus_table, source_mixture

SIZES = np.array([1_000, 9_000, 80_000])
SOURCES = np.array([2, 2, 1])
SKEWED_ROWS = [
    (doc_id, "word " * (5 + doc_id % 11), "en", source, 0)
    for doc_id, source in enumerate(["web"] * 3000 + ["books"] * 500 + [None] * 100)
]
MIXTURE_CONFIG = MixtureConfig(target_entropy=0.9, max_epochs=10, block_tokens=200)


def weights(exponent: float) -> np.ndarray:
    powers = np.repeat(SIZES, SOURCES) ** exponent
    return powers / powers.sum()


def normalized_entropy(probabilities) -> float:
    return -np.sum(probabilities * np.log(probabilities)) / np.log(len(probabilities))


@pytest.fixture(scope="module")
def drawn(session) -> dict:
    rows_by_source = defaultdict(list)
    for row in mix_sources(
        make_df(session, DOCUMENT_SCHEMA, SKEWED_ROWS), MIXTURE_CONFIG
    ).collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_exponent_reaches_target_entropy_unless_capped_by_max_epochs():
    uncapped = weights(MixtureConfig(0.9, max_epochs=99).exponent(SIZES, SOURCES))
    assert normalized_entropy(uncapped) == pytest.approx(0.9)
    capped = weights(MixtureConfig(0.9, max_epochs=3).exponent(SIZES, SOURCES))
    assert (
        capped[0] * 100_000 / 1_000 == pytest.approx(3)
        and normalized_entropy(capped) < 0.9
    )
    assert MixtureConfig(0.1).exponent(SIZES, SOURCES) == 1
    assert MixtureConfig().exponent(np.array([5]), np.array([1])) == 1
    with pytest.raises(ValueError, match="epochs"):
        MixtureConfig(budget=400_001).exponent(SIZES, SOURCES)


def test_sampling_stops_once_source_budget_is_reached(drawn):
    assert normalized_entropy(
        [rows[0].source_weight for rows in drawn.values()]
    ) == pytest.approx(0.9)
    total_tokens = sum(len(text.split()) for _, text, *_ in SKEWED_ROWS)
    for rows in drawn.values():
        assert rows[0].source_budget == round(rows[0].source_weight * total_tokens)
        assert 0 <= sum(row.n_tokens for row in rows) - rows[0].source_budget < 15


def test_documents_repeat_only_after_source_is_exhausted(drawn):
    assert len({row.doc_id for row in drawn["web"]}) == len(drawn["web"]) < 3000
    sample_counts = Counter(row.doc_id for row in drawn[None])
    assert (
        len(sample_counts) == 100
        and max(sample_counts.values()) - min(sample_counts.values()) == 1
    )


def test_each_epoch_permutes_the_same_blocks(drawn):
    slots_by_epoch = [
        {row.doc_id: row.slot for row in drawn[None] if row.epoch == n}
        for n in range(3)
    ]
    slot_sequences = {
        tuple(slots[doc_id] for slots in slots_by_epoch) for doc_id in slots_by_epoch[0]
    }
    assert all(sorted(slots) == list(range(8)) for slots in zip(*slot_sequences))
    assert any(len(set(sequence)) > 1 for sequence in slot_sequences)


def test_position_range_preserves_source_weights(drawn):
    for rows in drawn.values():
        first_half_tokens = sum(row.n_tokens for row in rows if row.position < 0.5)
        assert first_half_tokens / rows[0].source_budget == pytest.approx(0.5, abs=0.05)


def test_sampling_is_independent_of_row_order_partitioning_and_broadcast(
    large_spark, drawn
):
    resampled_df = mix_sources(
        make_df(large_spark, DOCUMENT_SCHEMA, SKEWED_ROWS[::-1]).repartition(3),
        MIXTURE_CONFIG,
    )
    assert Counter(resampled_df.collect()) == Counter(
        row for rows in drawn.values() for row in rows
    )


def test_handles_edge_cases_custom_token_counts_and_empty_input(session):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000), "one"]
    docs = with_conflicting_columns(
        make_documents(session, texts, [None] * len(texts)), "epoch", "ticket"
    )
    mixed = mix_sources(docs).collect()
    assert Counter(
        (row.text, row.n_tokens, row.epoch, row.ticket) for row in mixed
    ) == Counter(
        (text, len(words_of(text)), 0, "mine") for text in texts if words_of(text)
    )
    assert mix_sources(
        docs, MixtureConfig(budget=6 * len(texts)), F.lit(3)
    ).count() == 2 * len(texts)
    assert mix_sources(make_documents(session, [])).collect() == []


def test_query_token_count_approximates_corpus_size(session, corpus_dir):
    corpus_tokens = sum(
        len(words_of(row.text))
        for row in read_corpus_table(session, corpus_dir).collect()
    )
    sampled_tokens = (
        source_mixture(session, corpus_dir).agg(F.sum("n_tokens")).first()[0]
    )
    assert sampled_tokens == pytest.approx(corpus_tokens, rel=0.05)
