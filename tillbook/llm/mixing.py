"""Mix sources by temperature sampling: a source's weight is its token share raised to an exponent.

An exponent of 1 keeps the original proportions, and 0 weights all sources equally. Each source is
split into blocks of documents and read in epochs, with a new block permutation per epoch, until its
token budget is reached. Only a table of token counts is shuffled, never the document text.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.tables import pack_documents, unpack_documents
from tillbook.operators.joins import lookup, null_safe_join
from tillbook.operators.reshape import with_pushdown_barrier
from tillbook.sources.scratch import materialize, materialize_with_cleanup

_WORD = r"[^\x20\x09-\x0D]+"
_BISECTIONS = 60
_SLOTS_PER_SPAN = 2**14


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling targets and limits for a source mixture.

    The exponent is the highest at which the weights reach ``target_entropy``, given as a fraction
    of the entropy of uniform weights. If the smallest source would then be read more than
    ``max_epochs`` times, the exponent is increased until that limit is met. ``budget`` is the
    number of tokens to sample and defaults to the total token count.
    """

    target_entropy: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 2**16
    seed: int = 0

    def exponent(self, sizes: np.ndarray, source_counts: np.ndarray) -> float:
        """Compute the exponent, given that ``source_counts[i]`` sources have ``sizes[i]`` tokens."""
        total_tokens = int(sizes @ source_counts)
        budget = total_tokens if self.budget is None else self.budget
        if budget > self.max_epochs * total_tokens:
            raise ValueError(
                f"{budget} tokens are more than {self.max_epochs} epochs of {total_tokens}"
            )

        def meets_entropy_target(exponent: float) -> bool:
            weights = _source_weights(sizes, source_counts, exponent)
            entropy = -source_counts @ (weights * np.log(weights))
            return entropy >= self.target_entropy * math.log(source_counts.sum())

        def within_epoch_limit(exponent: float) -> bool:
            return (
                budget * _source_weights(sizes, source_counts, exponent) / sizes
            ).max() <= self.max_epochs

        return max(
            _bisect_nearest_valid(1.0, 0.0, meets_entropy_target),
            _bisect_nearest_valid(0.0, 1.0, within_epoch_limit),
        )


def mix_sources(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row each time a document is sampled, with its original columns plus:

    - ``n_tokens``: the value of ``tokens``, which defaults to the word count;
    - ``source_weight`` and ``source_budget``: the weight and token budget of its ``source``;
    - ``epoch`` (0-based) and ``slot``, the index of its block in that epoch's permutation;
    - ``position``: a sort key from 0 to 1 that interleaves the sources according to their weights.

    Sampling from a source stops after the document that reaches its budget. Rows with the same ID
    and text are sampled together. A null source is treated as a separate source, and documents with
    no tokens are never sampled. The result does not depend on how the input is partitioned.
    """
    tokens = F.regexp_count("text", F.lit(_WORD)) if tokens is None else tokens
    sampling_key = F.xxhash64(F.lit(mixture.seed), "doc_id", "text")
    token_count = with_pushdown_barrier(tokens.cast("long"))
    rows = pack_documents(
        docs, source=F.col("source"), ticket=sampling_key, n_tokens=token_count
    )
    rows = rows.filter(F.col("n_tokens") > 0)
    plan = materialize_with_cleanup(
        docs.sparkSession, lambda: _build_sampling_plan(rows, mixture), "mixture"
    )

    last_epoch = F.col("full_epochs")
    sort_key = F.struct(_slot(last_epoch, mixture.seed).alias("slot"), "ticket")
    n_samples = last_epoch + F.coalesce(sort_key <= F.col("last"), F.lit(False)).cast(
        "long"
    )
    sampled = (
        lookup(rows, plan, ["source"], "inner")
        .withColumn(
            "epoch",
            F.explode(F.when(n_samples > 0, F.sequence(F.lit(0), n_samples - 1))),
        )
        .withColumn("slot", _slot(F.col("epoch"), mixture.seed))
    )
    epochs_read = F.col("epoch") + (F.col("slot") + 0.5) / F.col("blocks")
    position = epochs_read * F.col("source_tokens") / F.col("source_budget")
    output_cols = ("n_tokens", "source_weight", "source_budget", "epoch", "slot")
    return unpack_documents(
        sampled,
        **{name: F.col(name) for name in output_cols},
        position=F.least(position, F.lit(1.0)),
    )


def _source_weights(
    sizes: np.ndarray, source_counts: np.ndarray, exponent: float
) -> np.ndarray:
    raw_weights = (sizes / (sizes @ source_counts)) ** exponent
    return raw_weights / (raw_weights @ source_counts)


def _bisect_nearest_valid(
    target: float, valid_bound: float, is_valid: Callable[[float], bool]
) -> float:
    """Bisect between ``target`` and ``valid_bound`` for the valid value closest to ``target``.

    ``is_valid`` must be monotonic over that interval.
    """
    if is_valid(target):
        return target
    for _ in range(_BISECTIONS):
        midpoint = (target + valid_bound) / 2
        target, valid_bound = (
            (target, midpoint) if is_valid(midpoint) else (midpoint, valid_bound)
        )
    return valid_bound


def _slot(epoch: Column, seed: int) -> Column:
    """Return the index of the row's block in the epoch's permutation.

    An affine map with an odd multiplier is a permutation because the block count is a power of two.
    """
    n_blocks = F.col("blocks")
    multiplier, offset = (
        F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), "source", epoch), n_blocks)
        for salt in (0, 1)
    )
    return (multiplier.bitwiseOR(1) * F.pmod("ticket", n_blocks) + offset) % n_blocks


def _build_sampling_plan(rows: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Compute each source's weight, budget, block count and final-epoch cutoff (``last``)."""
    token_counts = materialize(rows.select("source", "ticket", "n_tokens"), "ledger")
    budgets = materialize(_compute_source_budgets(token_counts, mixture), "budgets")
    with_slots = (
        lookup(token_counts, budgets, ["source"], "inner")
        .withColumn("slot", _slot(F.col("full_epochs"), mixture.seed))
        .withColumn("span", F.floor(F.col("slot") / _SLOTS_PER_SPAN))
    )

    # Narrow down the budget cutoff by slot span, then block, then document,
    # so that no window partition has to hold all the blocks of a source.
    join_keys = ["source"]
    cutoff = budgets.select(
        "source", (F.col("source_budget") % F.col("source_tokens")).alias("left")
    )
    for level in ("span", "slot", "ticket"):
        cumulative_tokens = F.sum("tokens").over(
            Window.partitionBy("source").orderBy(level)
        )
        cutoff = (
            lookup(with_slots, cutoff, join_keys, "inner")
            .groupBy(*join_keys, level, "left")
            .agg(F.sum("n_tokens").alias("tokens"))
            .withColumn("left", F.col("left") - cumulative_tokens + F.col("tokens"))
            .filter(F.col("left").between(1, F.col("tokens")))
        )
        cutoff = materialize(cutoff.drop("tokens"), "budget-end")
        join_keys.append(level)
    last_sampled = cutoff.select("source", F.struct("slot", "ticket").alias("last"))
    return null_safe_join(budgets, last_sampled, ["source"])


def _compute_source_budgets(
    token_counts: DataFrame, mixture: MixtureConfig
) -> DataFrame:
    source_tokens = F.col("source_tokens")
    source_totals = token_counts.groupBy("source").agg(
        F.sum("n_tokens").alias("source_tokens")
    )
    source_totals = materialize(source_totals, "source-totals")
    # Safe to collect for any number of sources: n tokens allow fewer than sqrt(2n) distinct sizes.
    histogram = (
        source_totals.groupBy(source_tokens).count().toArrow().sort_by("source_tokens")
    )
    sizes, source_counts = (values.to_numpy() for values in histogram.columns)
    total_tokens = int(sizes @ source_counts)
    exponent = mixture.exponent(sizes, source_counts) if total_tokens else 1.0
    budget = total_tokens if mixture.budget is None else mixture.budget

    weight = F.pow(source_tokens, exponent) / (
        float(sizes**exponent @ source_counts) or 1.0
    )
    log2_blocks = F.ceil(F.log2(source_tokens / mixture.block_tokens))
    n_blocks = F.pow(2.0, F.least(F.greatest(log2_blocks, F.lit(0)), F.lit(31))).cast(
        "long"
    )
    return source_totals.withColumns(
        {
            "source_weight": weight,
            "source_budget": F.round(weight * budget).cast("long"),
            "blocks": n_blocks,
        }
    ).withColumn("full_epochs", F.expr("source_budget div source_tokens"))
