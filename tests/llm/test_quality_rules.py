"""Tests for word-level quality metrics, the Kneser-Ney model and perplexity bounds."""

from collections import Counter
from itertools import pairwise
from statistics import geometric_mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents,
    generate_text,
    values,
    with_conflicting_columns,
    words_of,
)
from tests.support import measure_job_metrics
from tillbook.llm import kneser_ney
from tillbook.llm.quality_rules import (
    QualityRules,
    evaluate_documents,
    filter_documents,
)
from tillbook.llm.queries import quality_verdicts, read_corpus_table

TRAINING_TEXTS = [generate_text(n, 40) for n in range(30)]


def build_reference_model(texts: list[str], min_count: int):
    """Return a reference implementation of P(word | context). None marks a text's start and end."""
    bigram_counts = Counter(
        bigram for text in texts for bigram in pairwise([None, *words_of(text), None])
    )
    continuation_counts = Counter(word for _, word in bigram_counts)

    def apply_discounts(counts: Counter) -> dict:
        n = Counter(counts.values())
        y = n[1] / (n[1] + 2 * n[2])
        discount = {k: k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)}
        return {key: count - discount[min(count, 3)] for key, count in counts.items()}

    unigram_probs = {
        word: mass / len(bigram_counts)
        for word, mass in apply_discounts(continuation_counts).items()
    }
    floor_prob = (1 - sum(unigram_probs.values())) / kneser_ney.MIN_VOCABULARY_SIZE
    frequent_bigrams = {
        bigram: mass
        for bigram, mass in apply_discounts(bigram_counts).items()
        if bigram_counts[bigram] >= min_count
    }

    def probability(context, word) -> float:
        total = (
            sum(
                count for (first, _), count in bigram_counts.items() if first == context
            )
            or 1
        )
        backoff = (
            1
            - sum(
                mass
                for (first, _), mass in frequent_bigrams.items()
                if first == context
            )
            / total
        )
        return frequent_bigrams.get((context, word), 0) / total + backoff * (
            unigram_probs.get(word, 0) + floor_prob
        )

    return probability


@pytest.mark.parametrize(
    "min_count, broadcast_pairs", [(1, 10**6), (3, 10**6), (1, 20), (3, 0)]
)
def test_perplexity_matches_reference_across_broadcast_limits(
    session, min_count, broadcast_pairs
):
    texts = [*TRAINING_TEXTS[:5], generate_text("unseen", 30), "never seen words"]
    model = kneser_ney.train(
        make_documents(session, [*TRAINING_TEXTS, None, " "]),
        min_count,
        broadcast_pairs,
    )
    assert len(model.common.value[1]) <= broadcast_pairs
    assert (model.rare is None) == (broadcast_pairs == 10**6)

    probability = build_reference_model(TRAINING_TEXTS, min_count)
    probs_per_text = (
        [probability(*bigram) for bigram in pairwise([None, *t.split(), None])]
        for t in texts
    )
    expected = [1 / geometric_mean(probs) for probs in probs_per_text]
    scored_df = kneser_ney.perplexities(make_documents(session, [*texts, ""]), model)
    *actual, empty_perplexity = values(scored_df, "perplexity")
    assert actual == pytest.approx(expected, rel=1e-6) and empty_perplexity is None


def test_unseen_words_do_not_collide_with_known_words(session):
    model = kneser_ney.train(make_documents(session, TRAINING_TEXTS))
    unseen_docs = make_documents(session, [f"unseen{n}" for n in range(20_000)])
    assert (
        len(set(values(kneser_ney.perplexities(unseen_docs, model), "perplexity"))) == 1
    )


@pytest.mark.parametrize("broadcast_pairs", [10**6, 5])
def test_perplexity_is_unchanged_for_sharded_and_unencoded_words(
    session, monkeypatch, broadcast_pairs
):
    training_docs = make_documents(session, TRAINING_TEXTS)
    docs = make_documents(
        session, [*TRAINING_TEXTS[:5], "", generate_text("unseen", 30), "never | seen"]
    )
    expected = values(
        kneser_ney.perplexities(docs, kneser_ney.train(training_docs, 2)), "perplexity"
    )
    monkeypatch.setattr(kneser_ney, "_CODES", 9)
    model = kneser_ney.train(training_docs, 2, broadcast_pairs, broadcast_words=20)
    assert len(model.common.value[0][0]) <= 20 and model.has_rare == (
        True,
        broadcast_pairs == 5,
    )
    assert values(kneser_ney.perplexities(docs, model), "perplexity") == expected


def test_sparse_counts_fall_back_to_default_discounts():
    assert kneser_ney.estimate_discounts(np.array([0, 9, 0, 0, 0])).tolist() == [
        0,
        0.5,
        1,
        1.5,
    ]


def test_min_and_max_perplexity_apply_per_language(session):
    # The low-quality texts are synthetic test data.
    low_quality_texts = [
        " ".join(
            f"{word}{n}###" for n, word in enumerate(generate_text(0, 200).split())
        ),
        "la " * 200,
    ]
    clean_texts = [generate_text(n, 200) for n in range(60)] + [
        generate_text("copy", 200)
    ] * 6
    english_docs = make_documents(session, clean_texts + low_quality_texts)
    rare_word_texts = [
        " ".join(f"q{n}x{position}" for position in range(200)) for n in range(5)
    ]
    null_lang_docs = make_documents(
        session, rare_word_texts, range(100, 105)
    ).withColumn("lang", F.lit(None))
    rules = QualityRules(max_repeat_percent=100)
    verdicts = {
        row.doc_id: row
        for row in evaluate_documents(
            english_docs.union(null_lang_docs), rules
        ).collect()
    }
    assert {doc_id for doc_id, row in verdicts.items() if not row.kept} == {66, 67}
    assert verdicts[66].perplexity > verdicts[66].max_perplexity
    assert verdicts[67].perplexity < verdicts[67].min_perplexity
    assert verdicts[100].perplexity > verdicts[66].max_perplexity


def test_rejects_frequent_markup_but_allows_occasional_symbols(session):
    # The menus and corrupted texts are synthetic test data.
    menu_texts = [" | ".join(generate_text(n, 100).split()) for n in range(100, 106)]
    corrupted_texts = [
        "*** ".join(generate_text(n, 200).split()) for n in range(106, 112)
    ]
    clean_texts = [
        f"# {generate_text(n, 100)} & $5 C# <b> 10% {generate_text(-n - 1, 100)}"
        for n in range(60)
    ]
    verdicts_df = evaluate_documents(
        make_documents(session, [*clean_texts, *menu_texts, *corrupted_texts])
    )
    assert (
        values(verdicts_df.filter("NOT base_failed"), "kept")
        == [True] * 60 + [False] * 12
    )


def test_edge_cases_match_reference_sql_and_custom_perplexity_bounds_apply(session):
    at_limit = "a b c d e " + " ".join(map(str, range(40))) + " a b c d e"
    over_limit = at_limit.replace(" 39", "")
    texts = [
        *EDGE_CASE_TEXTS,
        at_limit,
        over_limit,
        "a a a a a a",
        generate_text(1, 60_000),
        at_limit,
    ]
    docs = make_documents(session, texts, [None, *range(len(texts) - 2), 8])
    rules = QualityRules(bands={"en": (0, 1)})
    verdicts_df = evaluate_documents(
        with_conflicting_columns(docs, "kept", "n_words"), rules
    )
    assert_matches_sql(verdicts_df, "word_measures", documents=docs)
    assert (
        verdicts_df.filter("kept").isEmpty()
        and not verdicts_df.filter("NOT base_failed").isEmpty()
    )


def test_filter_preserves_columns_and_distinguishes_rows_with_duplicate_ids(session):
    docs = make_documents(
        session,
        [generate_text(1), generate_text(1), "short", generate_text(2), None],
        [1, 1, 1, None, None],
    )
    docs = with_conflicting_columns(docs, "kept")
    expected = docs.filter(F.length("text") > 5).collect()
    assert Counter(filter_documents(docs).collect()) == Counter(expected)
    assert filter_documents(make_documents(session, [])).collect() == []


def test_query_matches_reference_sql_and_keeps_high_quality_documents(
    session, corpus_dir
):
    verdicts_df = quality_verdicts(session, corpus_dir)
    assert_matches_sql(
        verdicts_df, "word_measures", documents=read_corpus_table(session, corpus_dir)
    )
    labelled_df = verdicts_df.join(
        read_corpus_table(session, corpus_dir, "labels"), "doc_id"
    )
    assert (
        np.mean(values(labelled_df.filter("quality = 1 AND NOT base_failed"), "kept"))
        >= 0.98
    )


def test_filter_does_not_shuffle_retained_documents(session):
    filtered_df = filter_documents(
        make_documents(session, [*(generate_text(n, 40) for n in range(200)), "short"])
    )
    assert filtered_df.count() > 180
    assert (
        measure_job_metrics(session, lambda: filtered_df)["shuffleWriteRecords"] < 100
    )
