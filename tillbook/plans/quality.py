"""Cleaning with data quality metrics: row and null counts before and after.

Raw counts are carried through cleaning as trace columns, so one final aggregate produces the whole
report. A job can observe that aggregate while writing the table, which avoids an extra pass. This
also keeps the counts exact: Spark counts each write task once, even if it is retried.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillbook.functions.columns import column, collection_literal
from tillbook.functions.money import total
from tillbook.functions.text import is_missing
from tillbook.plans import cleaning
from tillbook.plans.rules import DEFAULT_CLEANING_RULES, CleaningRules
from tillbook.sources.csv_files import SOURCE_ORDER

REPORT_SCHEMA = "dataset string, metric string, column_name string, value bigint"

# Ingestion metadata columns, excluded from the quality metrics.
_LOADER_COLUMNS = ("row_order", "received_at", SOURCE_ORDER)
# Counts for the raw rows that each row represents, and whether it belongs in the clean table.
_TRACE_COLUMNS = ("_raw_rows", "_raw_nulls", "_unparsable_dates", "_is_kept")


@dataclass(frozen=True)
class CleaningWithMetrics:
    """Cleaning result for one dataset. ``removal_metric`` names the count of removed rows."""

    dataset: str
    removal_metric: str
    raw_columns: Sequence[str]
    traced: DataFrame

    def report(self) -> DataFrame:
        """Return the dataset's quality report rows without producing the clean table."""
        return self.traced.agg(self._lines()).select(F.inline("lines"))

    def observed(self, observation: Observation) -> DataFrame:
        """Return the clean table. Writing it records the report's ``lines`` in ``observation``."""
        observed_df = self.traced.observe(observation, self._lines())
        return observed_df.filter("_is_kept").drop(*_TRACE_COLUMNS, SOURCE_ORDER)

    def _lines(self) -> Column:
        is_kept = F.col("_is_kept")
        rows_before = total("_raw_rows")
        rows_after = F.count_if(is_kept)
        metrics = {
            ("rows_before", ""): rows_before,
            ("rows_after", ""): rows_after,
            (self.removal_metric, ""): rows_before - rows_after,
            ("unparsable_dates", ""): total("_unparsable_dates"),
        }
        for index, name in enumerate(_profiled_columns(self.raw_columns)):
            metrics["nulls_before", name] = total(F.col("_raw_nulls")[index])
        for name in _profiled_columns(self.traced.columns):
            metrics["nulls_after", name] = F.count_if(is_kept & column(name).isNull())

        keys = [(self.dataset, metric, name) for metric, name in metrics]
        labels = [
            collection_literal(values, "array<string>")
            for values in zip(*keys, strict=True)
        ]
        report_rows = F.arrays_zip(*labels, F.array(*metrics.values()))
        return report_rows.cast(f"array<struct<{REPORT_SCHEMA}>>").alias("lines")


def clean_customers_with_metrics(
    raw: DataFrame,
    source_order: Sequence[str] = ("row_order",),
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
    *,
    keep_order: bool = False,
) -> CleaningWithMetrics:
    """Clean customers, sorting them by ``source_order`` if ``keep_order`` is set.

    The unparsable date count includes missing dates and covers superseded versions too.
    """
    null_counts = [
        F.sum(F.col("_raw_nulls")[i])
        for i in range(len(_profiled_columns(raw.columns)))
    ]
    traced = cleaning.latest_customers(
        cleaning.standardize_customers(_with_raw_nulls(raw), rules),
        source_order,
        _raw_rows=F.count("*"),
        _raw_nulls=F.array(*null_counts),
        _unparsable_dates=F.count_if(F.col("signup_date").isNull()),
        _is_kept=F.lit(True),
    )
    if keep_order:
        traced = traced.orderBy(*source_order)
    return CleaningWithMetrics("customers", "duplicates_removed", raw.columns, traced)


def clean_orders_with_metrics(
    raw: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> CleaningWithMetrics:
    """Clean orders. The unparsable date count includes missing dates but not dropped orders."""
    medians = cleaning.compute_amount_medians(cleaning.stated_orders(raw, rules))
    standardized = cleaning.standardize_orders(_with_raw_nulls(raw), rules)
    is_kept = F.col("order_id").isNotNull() | F.col("customer_id").isNotNull()
    traced = medians.apply(standardized, "amount").withColumns(
        {
            "_raw_rows": F.lit(1),
            "_unparsable_dates": (is_kept & F.col("order_date").isNull()).cast("int"),
            "_is_kept": is_kept,
        }
    )
    return CleaningWithMetrics("orders", "dropped_unrecoverable", raw.columns, traced)


def _with_raw_nulls(raw: DataFrame) -> DataFrame:
    flags = [
        is_missing(column(name).cast("string")).cast("int")
        for name in _profiled_columns(raw.columns)
    ]
    return raw.withColumn("_raw_nulls", F.array(*flags))


def _profiled_columns(columns: Sequence[str]) -> list[str]:
    return [name for name in columns if name not in _LOADER_COLUMNS + _TRACE_COLUMNS]
