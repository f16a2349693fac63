"""Exact medians and other order statistics, without collecting all values on one node.

These functions operate on value counts: a table with a numeric ``value`` and its frequency in
``rows``. Counts are built with map-side aggregation and are additive, so a streaming job can update
them incrementally. Null values are ignored.
"""

import decimal
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.operators.sizes import is_small

_EQUAL_WIDTH_BUCKETS = 1024


def value_counts(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the ``rows`` per group and ``value``, including null values."""
    return df.groupBy(*group_cols, F.col(value_col).alias("value")).agg(
        F.count("*").alias("rows")
    )


def _log_bucket(resolution: int) -> Column:
    """Return a monotonically non-decreasing log-scale bucket ID for values of any magnitude.

    Each bucket has a relative width of about ``1 / resolution``, and all magnitudes below 10^16 fit
    in fewer than ``74 * resolution`` buckets.
    """
    value = F.col("value").cast("double")
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * resolution)


def values_at_ranks(
    counts: DataFrame, get_ranks: Callable[[int], Sequence[int]]
) -> list:
    """Return the values at the 1-based ranks ``get_ranks(n)`` among n rows, or ``[]`` if n is 0.

    Each pass builds a histogram to locate the bucket containing a rank. The next pass subdivides
    only that bucket, until one distinct value remains. A pass collects a few thousand rows at most.
    """
    counts = counts.filter(F.col("value").isNotNull())
    buckets = _collect_bucket_stats(counts, _log_bucket(32))
    if not buckets:
        return []
    ranks = get_ranks(sum(bucket.rows for bucket in buckets))
    values_by_rank = _search_buckets(counts, buckets, ranks, rows_below=0)
    return [values_by_rank[rank] for rank in ranks]


def _collect_bucket_stats(counts: DataFrame, bucket_id: Column) -> list[Row]:
    summary = counts.groupBy(bucket_id).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("rows").alias("rows"),
    )
    return sorted(summary.collect(), key=lambda bucket: bucket.low)


def _search_buckets(
    counts: DataFrame, buckets: list[Row], ranks: Sequence[int], rows_below: int
) -> dict:
    rank_bounds = list(
        accumulate((bucket.rows for bucket in buckets), initial=rows_below)
    )
    ranks_by_bucket = defaultdict(list)
    for rank in ranks:
        ranks_by_bucket[bisect_left(rank_bounds, rank) - 1].append(rank)

    values_by_rank = {}
    for index, target_ranks in ranks_by_bucket.items():
        low = buckets[index].low
        high = buckets[index].high
        if low == high:
            values_by_rank |= dict.fromkeys(target_ranks, low)
            continue
        bucket_values = counts.filter(F.col("value").between(low, high))
        sub_bucket = F.floor(
            (F.col("value") - low).cast("double")
            / float(high - low)
            * _EQUAL_WIDTH_BUCKETS
        )
        values_by_rank |= _search_buckets(
            counts,
            _collect_bucket_stats(bucket_values, sub_bucket),
            target_ranks,
            rank_bounds[index],
        )
    return values_by_rank


def median(counts: DataFrame) -> decimal.Decimal | None:
    """Return the median of decimal values, rounded half away from zero to their scale."""
    middle_values = values_at_ranks(counts, lambda n: [(n + 1) // 2, n // 2 + 1])
    if not middle_values:
        return None
    quantum = decimal.Decimal(1).scaleb(-counts.schema["value"].dataType.scale)
    with decimal.localcontext(prec=40):
        return (sum(middle_values) / 2).quantize(quantum, decimal.ROUND_HALF_UP)


def group_medians(counts: DataFrame, key: str) -> DataFrame:
    """Return the ``median`` and null count (``gaps``) for each non-null key that has a value.

    Small inputs are ranked with one window per key. Larger inputs are first aggregated into
    buckets, and only the one or two buckets around each key's median are ranked by value. A task
    therefore processes at most a key's buckets or one bucket's values, even if that key holds most
    of the rows and nearly all of its values are distinct.
    """
    keyed_counts = counts.filter(F.col(key).isNotNull())
    ranked = (
        _with_cumulative_counts(keyed_counts, key, "value")
        if is_small(counts)
        else _rank_median_buckets(keyed_counts, key)
    )
    value = F.col("value")
    group_size = F.col("size")
    cumulative_count = F.col("through")
    lower = F.min(F.when(cumulative_count * 2 >= group_size, value))
    upper = F.min(F.when(cumulative_count * 2 > group_size, value))
    return (
        ranked.filter(group_size > 0)
        .groupBy(key)
        .agg(
            ((lower + upper) / 2).cast(counts.schema["value"].dataType).alias("median"),
            F.max("gaps").alias("gaps"),
        )
    )


def _with_cumulative_counts(counts: DataFrame, key: str, order_col: str) -> DataFrame:
    """Add per-key non-null counts (running ``through``, total ``size``) and null count ``gaps``."""
    key_window = Window.partitionBy(key).orderBy(order_col)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_null_count = F.sum(F.when(F.col(order_col).isNotNull(), F.col("rows")))
    return counts.withColumns(
        {
            "through": non_null_count.over(_cumulative_window(key_window)),
            "size": non_null_count.over(full_window),
            "gaps": F.sum("rows").over(full_window) - non_null_count.over(full_window),
        }
    )


def _rank_median_buckets(counts: DataFrame, key: str) -> DataFrame:
    bucketed = counts.withColumn("band", _log_bucket(256))
    buckets = _with_cumulative_counts(
        bucketed.groupBy(key, "band").agg(F.sum("rows").alias("rows")), key, "band"
    )
    rows_below = F.col("through") - F.col("rows")
    median_buckets = buckets.filter(
        F.col("size").between(rows_below * 2, F.col("through") * 2)
    ).select(key, "band", "size", "gaps", rows_below.alias("below"))
    bucket_window = _cumulative_window(Window.partitionBy(key, "band").orderBy("value"))
    return bucketed.join(median_buckets, [key, "band"]).withColumn(
        "through", F.col("below") + F.sum("rows").over(bucket_window)
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
