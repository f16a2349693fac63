"""Row numbers, running totals and lag values over a globally sorted table.

A window over a whole table, or over one huge group, runs in a single task. These operators instead
range-partition the table, process the partitions in parallel and exchange only one summary per
partition. ``order_by`` must break all ties between distinct rows, so that results are deterministic
across task retries.
"""

import decimal
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import collection_literal
from tillbook.sources.scratch import materialize

Order = Sequence[Column | str]

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


def _materialize_sorted_partitions(df: DataFrame, order_by: Order) -> DataFrame:
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id() % _IDS_PER_PARTITION + 1,
    }
    return materialize(df.orderBy(*order_by).withColumns(position_cols), "sorted")


def _partition_offset(partition_totals: Mapping, data_type: str) -> Column:
    totals = [
        partition_totals.get(index) or 0
        for index in range(max(partition_totals, default=0))
    ]
    with decimal.localcontext(prec=38):
        offsets = list(accumulate(totals, initial=0))
    return collection_literal(offsets, f"array<{data_type}>")[F.col("_slice")]


def with_position(
    df: DataFrame, order_by: Order, output_col: str = "position"
) -> DataFrame:
    """Add a unique, consecutive row number starting at 1."""
    sorted_df = _materialize_sorted_partitions(df, order_by)
    row_counts = dict(sorted_df.groupBy("_slice").count().collect())
    position = _partition_offset(row_counts, "bigint") + F.col("_row")
    return sorted_df.withColumn(output_col, position).drop("_slice", "_row")


def with_running_total(df: DataFrame, order_by: Order, value_col: str) -> DataFrame:
    """Add ``position`` and the inclusive ``running_total`` and ``grand_total`` of ``value_col``."""
    sorted_df = _materialize_sorted_partitions(df, order_by)
    summary = sorted_df.groupBy("_slice").agg(
        F.count("*"), F.sum(value_col).alias("sum")
    )
    sum_type = summary.schema["sum"].dataType.simpleString()
    partition_stats = summary.collect()
    row_counts = {
        partition_id: row_count for partition_id, row_count, _ in partition_stats
    }
    subtotals = {
        partition_id: subtotal for partition_id, _, subtotal in partition_stats
    }
    with decimal.localcontext(prec=38):
        grand_total = sum(subtotal or 0 for subtotal in subtotals.values())

    window = (
        Window.partitionBy("_slice")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partition_running_total = F.coalesce(F.sum(value_col).over(window), F.lit(0))
    return sorted_df.withColumns(
        {
            "position": _partition_offset(row_counts, "bigint") + F.col("_row"),
            "running_total": _partition_offset(subtotals, sum_type)
            + partition_running_total,
            "grand_total": F.lit(str(grand_total)).cast(sum_type),
        }
    ).drop("_slice", "_row")


def with_previous(
    df: DataFrame,
    key: str,
    order_by: Order,
    columns: Sequence[str],
    block_rows: int = 4096,
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row, or null if none.

    The sorted table is split into fixed-size blocks regardless of key. The last row of each block
    is replicated into the next one, where it is used only as input to ``lag``.
    """
    position = F.col("_position")
    current_block = F.floor(position / block_rows)
    next_block = F.floor((position + 1) / block_rows)
    block_window = Window.partitionBy("_block").orderBy("_position")
    is_same_key = F.lag(key).over(block_window).eqNullSafe(F.col(key))
    return (
        with_position(df, [key, *order_by], "_position")
        .withColumn("_block", F.explode(F.sequence(current_block, next_block)))
        .withColumn(
            "previous",
            F.when(is_same_key, F.lag(F.struct(*columns)).over(block_window)),
        )
        .filter(F.col("_block") == current_block)
        .drop("_position", "_block")
    )


def to_ordered_report(summary: DataFrame, order_by: Order) -> DataFrame:
    """Sort a final summary into a single partition and add a ``position`` row number.

    Intended for small reports, such as one row per month, region or category, or a top ten. Use
    :func:`with_position` for anything at customer or order grain.
    """
    sorted_df = summary.repartition(1).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("position", F.monotonically_increasing_id() + 1)
