"""Deterministic, exact-size stratified sampling, independent of partitioning and row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import column
from tillbook.operators.joins import lookup
from tillbook.operators.ordering import with_position
from tillbook.operators.sizes import shuffle_partitions
from tillbook.sources.scratch import materialize

_COPIES_PER_BLOCK = 65_536
# Rows with up to this many copies can be prefiltered without knowing their duplicate count.
_DUPLICATE_COUNT_THRESHOLD = 3


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each stratum's n rows with equal probability.

    Adds ``stratum_rows`` and the sampling ``weight`` that scales a row up to its stratum.

    Each row's content hashes to a value u between 0 and 1. Its c copies get the evenly spaced sort
    keys (u + i) / c, and the lowest keys are selected. Only keys below a threshold are sorted
    (Meng, "Scalable Simple Random Sampling and Stratified Sampling", ICML 2013). A row qualifies
    only if u is small or c is large, so all other rows are dropped before their columns are shuffled.
    """
    columns = [column(name) for name in df.columns]
    stratum_size = F.col("stratum_rows")
    copies = F.col("_copies")
    sample_size = F.ceil(stratum_size / one_in)
    # The probability that fewer than sample_size keys fall below this threshold is under 10^-21.
    threshold = (sample_size + 10 * F.sqrt(sample_size) + 100) / stratum_size
    row_hash = F.xxhash64(F.lit(seed), *columns, *[col.isNull() for col in columns])
    normalized_hash = row_hash / 2.0**64 + 0.5

    hashed = df.withColumn("_digest", row_hash)
    stratum_sizes, frequent_hashes = _count_strata_and_duplicates(hashed, strata)
    candidates = (
        lookup(lookup(hashed, stratum_sizes, strata), frequent_hashes, ["_digest"])
        .filter(
            (normalized_hash < _DUPLICATE_COUNT_THRESHOLD * threshold)
            | F.col("_is_much_copied")
        )
        .groupBy(*columns, stratum_size)
        .agg(F.count("*").alias("_copies"))
        .filter(normalized_hash / copies < threshold)
        .transform(_explode_copies, F.least(copies, F.ceil(threshold * copies)))
        .withColumn("_ticket", (normalized_hash + F.col("_copy")) / copies)
        .filter(F.col("_ticket") < threshold)
    )
    ranked = with_position(candidates, [*strata, "_ticket", *columns], "_position")
    stratum_starts = ranked.groupBy(*strata).agg(F.min("_position").alias("_start"))
    return (
        lookup(ranked, stratum_starts, strata)
        .filter(F.col("_position") - F.col("_start") < sample_size)
        .select(*columns, stratum_size, (stratum_size / sample_size).alias("weight"))
    )


def _count_strata_and_duplicates(
    hashed: DataFrame, strata: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Compute stratum sizes and the row hashes above the duplicate threshold in a single pass."""
    row_count = F.col("stratum_rows")
    is_stratum = F.isnull("_digest")
    counts = hashed.groupingSets([list(strata), ["_digest"]], *strata, "_digest")
    counts = counts.agg(F.count("*").alias("stratum_rows")).filter(
        is_stratum | (row_count > _DUPLICATE_COUNT_THRESHOLD)
    )
    counts = materialize(counts, "strata")
    frequent_hashes = counts.filter(~is_stratum).select(
        "_digest", F.lit(True).alias("_is_much_copied")
    )
    return counts.filter(is_stratum).drop("_digest"), frequent_hashes


def _explode_copies(distinct: DataFrame, wanted: Column) -> DataFrame:
    """Explode each row into ``wanted`` copies indexed from 0, in blocks to avoid skew."""
    block_start = F.col("_first")
    block_end = F.least(block_start + _COPIES_PER_BLOCK, wanted) - 1
    blocks = distinct.withColumn(
        "_first", F.explode(F.sequence(F.lit(0), wanted - 1, F.lit(_COPIES_PER_BLOCK)))
    )
    num_partitions = shuffle_partitions(distinct.sparkSession)
    repartitioned = blocks.repartition(num_partitions, *map(column, blocks.columns))
    return repartitioned.withColumn(
        "_copy", F.explode(F.sequence(block_start, block_end))
    ).drop("_first")
