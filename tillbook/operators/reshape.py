"""Union and aggregate tables, unpivot columns into rows, and fill gaps in a series."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import collection_literal
from tillbook.functions.money import MONEY_TOTAL, total


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending each one's label as the column ``label_col``."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def records(entries: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator expression with one row per entry, a map of names to columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in entry.items()])
        for entry in entries
    ]
    return F.inline(F.array(*structs))


def constant_rows(
    spark: SparkSession, entries: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame of literals, such as the rows a report must always include."""
    rows = collection_literal(entries, f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap the expression in a single-row generator to block predicate pushdown on its result.

    Spark pushes a filter through a projection by inlining the projected expression. That would
    re-parse a date or re-read a file header for every filter that references the result.
    """
    return F.explode(F.array(expr))


def explode_by_condition(
    df: DataFrame, index_col: str, conditions: Sequence[Column]
) -> DataFrame:
    """Emit a row per matching condition in one pass, with its 1-based index in ``index_col``."""
    results = records(
        {index_col: index, "_met": condition}
        for index, condition in enumerate(conditions, start=1)
    )
    return (
        df.select(results, "*")
        .filter("_met")
        .withColumn(index_col, F.col(index_col).cast("bigint"))
        .drop("_met")
    )


def make_sum_aggregator(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that sums all non-key columns per key. Re-aggregating preserves types."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        sums = [
            total(name)
            .cast(MONEY_TOTAL if dtype.startswith("decimal") else "bigint")
            .alias(name)
            for name, dtype in df.dtypes
            if name not in keys
        ]
        return df.groupBy(*keys).agg(*sums)

    return sum_by_key


def fill_series(
    summary: DataFrame,
    key: str,
    step_col: str,
    start: Column,
    end: Column,
    measures: Sequence[str],
) -> DataFrame:
    """Return a row per key and step from ``start`` to ``end``, with 0 for missing ``measures``.

    Steps are dates or integers. ``summary`` is read twice, so it should be materialized.
    """
    key_ranges = (
        summary.select(key).distinct().withColumns({"_first": start, "_last": end})
    )
    spine = key_ranges.select(
        key, F.explode(F.sequence("_first", "_last")).alias(step_col)
    )
    zero_filled = {name: F.coalesce(name, F.lit(0)) for name in measures}
    return spine.join(summary, [key, step_col], "left").withColumns(zero_filled)
