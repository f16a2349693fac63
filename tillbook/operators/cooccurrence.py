"""Pairwise item co-occurrence counts: the upper triangle of the sparse matrix product X'X."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.sizes import shuffle_partitions

_NUM_STRIPES = 64


def cooccurrence_counts(itemsets: DataFrame, min_count: int) -> DataFrame:
    """Return item pairs ``a`` < ``b`` whose count (``together``) is at least ``min_count``.

    ``itemsets`` has ``items``, a sorted array of distinct non-negative integers, and ``copies``,
    the number of occurrences of that itemset.

    The count matrix is partitioned into row stripes. Each itemset is shuffled as a single array to
    the stripes of its items, so a large itemset is spread over many tasks. Each task pre-aggregates
    the counts for its stripes, so only partial sums are shuffled, never individual pairs. On a
    large cluster each stripe is also salted to reduce skew from hot items.
    """
    num_partitions = shuffle_partitions(itemsets.sparkSession)
    salts_per_stripe = math.ceil(4 * num_partitions / _NUM_STRIPES)
    items = F.col("items")
    all_but_last = F.slice(items, 1, F.size(items) - 1)
    stripes = F.array_distinct(
        F.transform(all_but_last, lambda item: item % _NUM_STRIPES)
    )
    later_items = F.slice(items, F.col("index") + 2, F.size(items))
    return (
        itemsets.filter(F.size(items) > 1)
        .withColumn("strip", F.explode(stripes))
        .repartition(
            num_partitions, "strip", F.pmod(F.hash(items), F.lit(salts_per_stripe))
        )
        .select("*", F.posexplode(items).alias("index", "a"))
        .filter(F.col("a") % _NUM_STRIPES == F.col("strip"))
        .select("a", F.explode(later_items).alias("b"), "copies")
        .groupBy("a", "b")
        .agg(F.sum("copies").alias("together"))
        .filter(F.col("together") >= min_count)
    )
