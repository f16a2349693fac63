"""A fastText-style text classifier using averaged subword embeddings (Joulin et al., 2017).

Words, word bigrams and the character n-grams of each word are hashed to rows of an embedding table.
A document's vector is the mean of its rows, and a softmax layer maps it to class probabilities.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.subwords import Example, FeatureConfig
from tillbook.llm.tables import text_or_empty, with_computed_columns
from tillbook.sources.scratch import materialize, scratch_scope

_TEXT_BATCH_SIZE = 128


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    ``max_examples`` caps the sample of labelled documents, which is selected by a hash of the ID
    and sharded across ``workers`` tasks. In each of ``passes``, every worker runs ``steps`` steps
    of stochastic gradient descent (SGD) from the same model, and the results are averaged.
    """

    max_examples: int = 20_000
    classes: int = 2
    dimensions: int = 8
    workers: int = 6
    passes: int = 3
    steps: int = 4_000
    learning_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class Classifier:
    """A fitted model: ``embeddings`` has a row per bucket, ``output`` a column per class."""

    features: FeatureConfig
    embeddings: np.ndarray
    output: np.ndarray


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    features: FeatureConfig = FeatureConfig(),
) -> Classifier:
    """Fit a classifier to the ``text`` of ``docs``, given ``doc_id`` and ``label`` in ``labels``.

    Labels are zero-based. Rows with a null ID or a null or out-of-range label are ignored, as are
    documents with conflicting labels. Duplicate IDs use the lexicographically smallest text. With
    no examples, all classes stay equally likely. The model is independent of input partitioning.
    """
    spark = docs.sparkSession
    rng = np.random.default_rng(config.seed)
    output = rng.standard_normal((config.dimensions, config.classes), np.float32)
    embeddings = np.zeros((features.buckets, config.dimensions), np.float32)
    model = Classifier(features, embeddings, output / np.linalg.norm(output, axis=0))
    with scratch_scope(spark):
        sample = materialize(_sample_training_data(docs, labels, config), "examples")
        for pass_index in range(0 if sample.isEmpty() else config.passes):
            model = _train_pass(sample, model, config, pass_index)
    return model


def classify(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add class ``probabilities`` for each document's full ``text``, without a shuffle.

    Null or empty text is scored using only the feature common to all texts.
    """
    # The model is linear up to the softmax, so precompute the logits for each embedding row.
    features = model.features
    logits = model.embeddings @ model.output

    def predict(texts: pa.Array) -> list:
        return [_softmax(features.average(texts, logits)).tolist()]

    return with_computed_columns(
        docs, text_or_empty(), predict, "probabilities array<double>"
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    id_hash = F.xxhash64(F.lit(config.seed), "doc_id")
    sampled_labels = (
        labels.filter(F.col("label").between(0, config.classes - 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .join(docs.select("doc_id").hint("merge"), "doc_id", "left_semi")
        .orderBy(id_hash, "doc_id")
        .limit(config.max_examples)
    )
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("worker", F.pmod(id_hash, F.lit(config.workers)).cast("int"))
    )


def _train_pass(
    sample: DataFrame, model: Classifier, config: TrainingConfig, done: int
) -> Classifier:
    def train_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        worker = rows["worker"][0].as_py()
        labels = rows["label"].to_pylist()
        batches = rows.to_batches(_TEXT_BATCH_SIZE)
        examples = [
            ex for batch in batches for ex in model.features.examples(batch["text"])
        ]
        rng = np.random.default_rng([config.seed, done, worker])
        epochs = range(-(-config.steps // len(examples)))
        order = np.concatenate([rng.permutation(len(examples)) for _ in epochs])
        progress = (done + np.arange(config.steps) / config.steps) / config.passes

        local_model = Classifier(
            model.features, model.embeddings.copy(), model.output.copy()
        )
        for index, lr in zip(order, (config.learning_rate * (1 - progress)).tolist()):
            _step(local_model, examples[index], labels[index], lr)
        weights = np.vstack([local_model.embeddings, local_model.output.T]).tobytes()
        return pa.table(
            {"worker": [worker], "examples": [len(rows)], "weights": [weights]}
        )

    shards = sample.repartitionById(config.workers, "worker").groupBy("worker")
    fitted = shards.applyInArrow(
        train_shard, "worker long, examples long, weights binary"
    ).collect()
    total = sum(row.examples for row in fitted)
    scaled = (
        np.frombuffer(row.weights, "f4") * (row.examples / total)
        for row in sorted(fitted)
    )
    mean = sum(scaled).reshape(-1, config.dimensions)
    return Classifier(
        model.features, mean[: -config.classes], mean[-config.classes :].T
    )


def _step(model: Classifier, example: Example, label: int, lr: float) -> None:
    """Update the model in place with one SGD step on a document's cross-entropy loss."""
    (buckets, weights), output = example, model.output
    vectors = model.embeddings.take(buckets, axis=0)
    doc_vector = weights @ vectors
    error = _softmax(doc_vector @ output)
    error[label] -= 1
    # Normalise both updates so that the step size does not depend on document length.
    gradient = output @ error / max(1.0, np.square(output).sum() / output.shape[1])
    model.embeddings[buckets] = vectors - np.outer(
        weights * (lr / (weights @ weights)), gradient
    )
    output -= np.outer(doc_vector * (lr / (1 + doc_vector @ doc_vector)), error)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
