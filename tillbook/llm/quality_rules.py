"""Document quality filters based on length, repetition and per-language perplexity."""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import collection_literal
from tillbook.llm import kneser_ney
from tillbook.llm.tables import (
    hint_shuffle_hash,
    pack_documents,
    row_key,
    text_or_empty,
    unpack_documents,
    with_computed_columns,
)
from tillbook.llm.words import (
    hash_windows,
    hash_words,
    list_sums,
    mix64,
    parent_indices,
    window_starts,
)
from tillbook.operators.joins import lookup
from tillbook.operators.screening import split_by_bloom_filter
from tillbook.sources.scratch import materialize, materialize_with_cleanup

SYMBOLS = kneser_ney.SYMBOLS.encode()
REPEAT_WINDOW = 5

_WHITE_SPACE = b" \t\n\v\f\r"
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_STEPS_PER_NAT = 100


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    Each language has an accepted band around its median log-perplexity. The upper margin is
    ``upper_spreads`` times the distance from the median to the upper quartile, and at least
    ``least_margin`` nats. Short texts have higher variance, so ``word_margin / sqrt(n_words)`` is
    added in quadrature. The lower bound is ``lower_share`` times the median. It is deliberately
    loose: the model memorizes heavily duplicated texts, and one copy of each should be retained.

    ``bands`` overrides the minimum and maximum perplexity for specific languages.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    upper_spreads: float = 4.0
    least_margin: float = 1.0
    word_margin: float = 14.0
    lower_share: float = 0.2
    bands: Mapping[str, tuple[float, float]] = field(default_factory=dict)


def evaluate_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: kneser_ney.BigramModel | None = None,
) -> DataFrame:
    """Return quality metrics and a verdict for each document.

    Only ``doc_id``, ``text`` and ``lang`` are read. The result contains ``doc_id`` and:

    - ``n_words``, ``word_chars``: counts of words (split on ASCII whitespace) and their code points;
    - ``n_symbols``: the number of characters that are in ``SYMBOLS``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by a 5-gram that repeats within the text;
    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``kept``: whether the base checks pass and ``perplexity`` is between ``min_perplexity`` and
      ``max_perplexity``, the bounds for its ``lang``.

    If ``model`` is omitted, one is trained on all documents. Null text is treated as empty; a text
    without words has no perplexity and is rejected. A null language forms its own group. Duplicate
    rows are all counted and get the same verdict, and IDs may be null.
    """
    return _compute_verdicts(docs, rules, model).drop("row")


def filter_documents(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: kneser_ney.BigramModel | None = None,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_documents`, with all their columns.

    A Bloom filter limits the shuffle to texts that may have been rejected.
    """
    rejected_keys = (
        _compute_verdicts(docs, rules, model)
        .filter(~F.col("kept"))
        .select("row")
        .distinct()
    )
    rejected_keys = materialize(rejected_keys, "rejected-rows")
    candidates, accepted = split_by_bloom_filter(
        pack_documents(docs, row=row_key("lang")), rejected_keys, ["row"]
    )
    return unpack_documents(
        accepted.unionByName(
            candidates.join(hint_shuffle_hash(rejected_keys), "row", "left_anti")
        )
    )


def _compute_verdicts(
    docs: DataFrame, rules: QualityRules, model: kneser_ney.BigramModel | None
) -> DataFrame:
    def score_documents() -> DataFrame:
        keyed_docs = docs.select(row_key("lang").alias("row"), "lang", "text")
        schema = ", ".join(f"{name} long" for name in _METRIC_COLUMNS)
        metrics = with_computed_columns(
            keyed_docs, text_or_empty(), _compute_text_metrics, schema
        )
        return kneser_ney.perplexities(metrics, model or kneser_ney.train(docs))

    scores = materialize_with_cleanup(
        docs.sparkSession, score_documents, "perplexities"
    )
    quantiles = materialize(_language_quantiles(scores), "language-levels")
    word_count = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    base_failed = (word_count < rules.min_words) | is_repetitive
    in_band = F.col("perplexity").between(
        F.col("min_perplexity"), F.col("max_perplexity")
    )
    return (
        lookup(scores, quantiles, ["lang"])
        .withColumns(_perplexity_bounds(rules))
        .select(
            "row.doc_id",
            *_METRIC_COLUMNS,
            base_failed.alias("base_failed"),
            (~base_failed & F.coalesce(in_band, F.lit(False))).alias("kept"),
            "lang",
            "perplexity",
            "min_perplexity",
            "max_perplexity",
            "row",
        )
    )


def _language_quantiles(scores: DataFrame) -> DataFrame:
    """Compute the median and upper quartile of log-perplexity per language.

    Uses a histogram of all documents, which has at most a few thousand rows per language.
    """
    nats = (F.round(F.log("perplexity") * _STEPS_PER_NAT) / _STEPS_PER_NAT).alias(
        "nats"
    )
    lang_window = Window.partitionBy("lang")
    cdf = F.sum("count").over(lang_window.orderBy("nats")) / F.sum("count").over(
        lang_window
    )
    histogram = scores.filter(F.isnotnull("perplexity")).groupBy("lang", nats).count()

    def quantile(fraction: float) -> Column:
        return F.min(F.when(F.col("share") >= fraction, F.col("nats")))

    return (
        histogram.withColumn("share", cdf)
        .groupBy("lang")
        .agg(quantile(0.5).alias("median"), quantile(0.75).alias("upper_quartile"))
    )


def _perplexity_bounds(rules: QualityRules) -> dict[str, Column]:
    median = F.col("median")
    quartile_margin = rules.upper_spreads * (F.col("upper_quartile") - median)
    sampling_margin = F.try_divide(F.lit(rules.word_margin), F.sqrt("n_words"))
    margin = F.hypot(
        F.greatest(quartile_margin, F.lit(rules.least_margin)), sampling_margin
    )
    override = F.try_element_at(
        collection_literal(dict(rules.bands), "map<string,array<double>>"), "lang"
    )
    return {
        "min_perplexity": F.coalesce(override[0], F.exp(rules.lower_share * median)),
        "max_perplexity": F.coalesce(override[1], F.exp(median + margin)),
    }


def _compute_text_metrics(texts: pa.Array) -> list:
    hashes, offsets = hash_words(texts)
    encoded = texts.cast(pa.large_binary()).to_pylist()
    whitespace_counts, symbol_counts = (
        np.array(
            [len(text) - len(text.translate(None, chars)) for text in encoded], np.int64
        )
        for chars in (_WHITE_SPACE, SYMBOLS)
    )
    return [
        np.diff(offsets),
        pc.utf8_length(texts).to_numpy() - whitespace_counts,
        symbol_counts,
        [_count_duplicate_lines(text) for text in encoded],
        _count_repeated_words(hashes, offsets),
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(_WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    starts, window_offsets = window_starts(offsets, REPEAT_WINDOW)
    window_hashes = hash_windows(hashes, starts, REPEAT_WINDOW) ^ mix64(
        parent_indices(window_offsets)
    )
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeat_starts = starts[order[np.append(duplicate_indices, duplicate_indices + 1)]]
    is_repeated = np.zeros(len(hashes), bool)
    for step in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + step] = True
    return list_sums(is_repeated, offsets)
