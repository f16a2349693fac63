"""Deduplicate to the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import column


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    /,
    **measures: Column,
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key; nulls sort lowest.

    Null keys form one group. ``measures`` are aggregates over all rows of the key; they add columns
    or replace those of the same name. Map-side aggregation reduces each partition to one row per
    key, so few rows are shuffled even for a key with many versions.
    """
    payload_cols = [
        name for name in rows.columns if name not in keys and name not in measures
    ]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*map(column, payload_cols)), F.struct(*order_by)).alias(
            "_winner"
        ),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    return latest.select(
        *[
            F.col("_winner")[name].alias(name) if name in payload_cols else name
            for name in dict.fromkeys([*rows.columns, *measures])
        ]
    )
