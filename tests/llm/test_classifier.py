"""Tests for the subword classifier."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    values,
    with_conflicting_columns,
)
from tests.support import make_df
from tillbook.llm import classifier
from tillbook.llm.classifier import TrainingConfig, classify, train_classifier
from tillbook.llm.queries import quality_scores, read_corpus_table
from tillbook.llm.subwords import FeatureConfig

FAST_TRAINING_CONFIG = TrainingConfig(workers=2, passes=2, steps=300)


def labels(session, rows):
    return make_df(session, "doc_id bigint, label int", rows)


def test_scoring_and_training_compute_same_mean_embedding():
    features = FeatureConfig(buckets=1000)
    embeddings = np.random.default_rng(0).normal(size=(1000, 3))
    texts = pa.array(
        [text or "" for text in [*EDGE_CASE_TEXTS, generate_text(1), "so so so"]]
    )
    expected = [
        weights @ embeddings[indices] for indices, weights in features.examples(texts)
    ]
    assert features.average(texts, embeddings) == pytest.approx(
        np.array(expected), abs=1e-6
    )


def test_features_include_word_and_character_ngrams():
    trigrams = FeatureConfig(ngram_lengths=(3,))
    (indices, weights), (other_indices, _) = trigrams.examples(
        pa.array(["café", "cafe"])
    )
    # Six features: the end-of-text token, the word, and the trigrams <ca, caf, afé, fé>.
    assert weights.tolist() == pytest.approx([1 / 6] * 6)
    assert len(set(indices) & set(other_indices)) == 3


def test_subword_features_classify_unseen_words_into_three_classes(session):
    suffixes = ["ung", "ción", "ness"]
    texts = [
        generate_text(n, 20).replace(" ", f"{n}{suffixes[n % 3]} ") for n in range(150)
    ]
    docs = make_documents(session, texts)
    train_labels = labels(session, [(n, n % 3) for n in range(90)])
    model = train_classifier(
        docs, train_labels, TrainingConfig(classes=3, workers=2, passes=2, steps=300)
    )
    probabilities = np.array(values(classify(docs, model), "probabilities"))
    assert probabilities.sum(axis=1) == pytest.approx(1)
    assert probabilities.argmax(axis=1)[90:].tolist() == [n % 3 for n in range(90, 150)]


def test_model_is_unaffected_by_partitioning_duplicates_and_invalid_labels(session):
    docs = make_documents(
        session, [*EDGE_CASE_TEXTS, *(generate_text(n) for n in range(20))]
    )
    valid_labels = [(n, n % 2) for n in range(20)]
    invalid_labels = [(None, 1), (20, None), (21, 0), (21, 1), (22, 5), (999, 1)]
    baseline_model = train_classifier(
        docs, labels(session, valid_labels), FAST_TRAINING_CONFIG
    )
    noisy_docs = with_conflicting_columns(
        docs.union(docs).repartition(5), "label", "worker"
    )
    model = train_classifier(
        noisy_docs,
        labels(session, invalid_labels + valid_labels[::-1] + valid_labels),
        FAST_TRAINING_CONFIG,
    )
    assert (
        np.array_equal(baseline_model.embeddings, model.embeddings)
        and baseline_model.embeddings.any()
    )


def test_predicts_uniform_probabilities_without_labels(session):
    docs = with_conflicting_columns(
        make_documents(session, [*EDGE_CASE_TEXTS, generate_text(1, 200_000)]),
        "probabilities",
    )
    model = train_classifier(docs, labels(session, []), FAST_TRAINING_CONFIG)
    assert values(classify(docs, model), "probabilities") == [[0.5, 0.5]] * (
        len(EDGE_CASE_TEXTS) + 1
    )
    assert classify(make_documents(session, []), model).collect() == []


def test_quality_scores_are_accurate_on_held_out_labels(
    session, sample_dir, monkeypatch
):
    train_ids = []

    def train_spy(docs, train_labels):
        train_ids.extend(values(train_labels, "doc_id"))
        return train_classifier(docs, train_labels)

    monkeypatch.setattr(classifier, "train_classifier", train_spy)
    sf_dir = f"{sample_dir}/sf0.01"
    ground_truth = read_corpus_table(session, sf_dir, "labels")
    scores = quality_scores(session, sf_dir).join(ground_truth, "doc_id")
    assert train_ids and all(
        zlib.crc32(str(doc_id).encode()) % 5 for doc_id in train_ids
    )
    accuracy_expr = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    accuracy = dict(
        scores.filter("held_out").groupBy("quality").agg(accuracy_expr).collect()
    )
    assert accuracy[1] >= 0.97 and accuracy[0] >= 0.8
