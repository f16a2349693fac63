"""Approximate heavy hitter detection in a single pass, without shuffling the raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A sketch of this many values overestimates a count by less than 0.03% of the rows.
_TRACKED_VALUES = 10_000
_MERGE_BRANCHES = 256


def heavy_hitters(
    df: DataFrame, value: Column, min_share: float, by: Sequence[str] = ()
) -> DataFrame:
    """Find the non-null values estimated to make up at least ``min_share`` of each group's rows.

    Returns ``by``, ``value``, ``approx_rows`` and the group's exact ``total_rows``. Each task builds
    a fixed-size sketch; the sketches are merged in two levels so that no task receives them all.
    """
    sketch_size = F.lit(_TRACKED_VALUES)
    partial_sketches = (
        df.select(*by, value.alias("value"))
        .withColumn("branch", F.spark_partition_id() % _MERGE_BRANCHES)
        .groupBy(*by, "branch")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("value"), sketch_size
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Spark fails to combine the sketches of an empty partition unless there is a grouping key.
    merged = partial_sketches.groupBy(*by, F.lit(True)).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), sketch_size).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    top_k = F.lit(min(math.ceil(2 / min_share), _TRACKED_VALUES))
    estimates = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return (
        merged.select(
            *by, F.inline(estimates).alias("value", "approx_rows"), "total_rows"
        )
        .filter(F.col("value").isNotNull())
        .filter(F.col("approx_rows") >= F.col("total_rows") * min_share)
    )
