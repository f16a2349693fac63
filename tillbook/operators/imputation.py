"""Impute nulls in a decimal column with exact medians, first per group and then globally."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import column
from tillbook.operators.joins import lookup
from tillbook.operators.quantiles import group_medians, median, value_counts
from tillbook.operators.sizes import fits_broadcast
from tillbook.sources.scratch import materialize


@dataclass(frozen=True)
class MedianFills:
    """Median values used to impute nulls.

    Nulls are filled with their group's median; null keys are not treated as a group. Remaining
    nulls fall back to the overall median, which is computed after group-level imputation rather
    than from the observed values alone.

    ``by_group`` holds each key, its ``median`` and the number of nulls it fills (``gaps``).
    ``gap_counts`` holds null counts (``rows``) for all keys, including those without a median.
    """

    key: str
    by_group: DataFrame
    overall: Decimal | None
    gap_counts: DataFrame

    @classmethod
    def learn(cls, df: DataFrame, key: str, value_col: str) -> "MedianFills":
        """Compute the fill values in a single pass over the input."""
        return cls.from_counts(
            materialize(value_counts(df, value_col, [key]), "value-counts"), key
        )

    @classmethod
    def from_counts(cls, counts: DataFrame, key: str) -> "MedianFills":
        """Compute the fill values from materialized value counts; key-value pairs may repeat."""
        by_group = materialize(group_medians(counts, key), "medians")
        imputed_counts = by_group.filter(F.col("gaps") > 0).select("median", "gaps")
        overall = median(counts.select("value", "rows").union(imputed_counts))
        return cls(key, by_group, overall, counts.filter(F.col("value").isNull()))

    def overall_column(self) -> Column:
        """Return the overall median as a literal cast to the value column's type."""
        return F.lit(self.overall).cast(self.by_group.schema["median"].dataType)

    def apply(self, df: DataFrame, value_col: str) -> DataFrame:
        """Return ``df`` with the nulls in ``value_col`` imputed."""
        medians = self.by_group.select(self.key, F.col("median").alias("_median"))
        if fits_broadcast(medians):
            joined = lookup(df, medians, [self.key])
        else:
            # The join requires a shuffle, so restrict it to the rows that need imputation.
            is_null = F.col(value_col).isNull()
            null_rows = lookup(
                df.filter(is_null), medians, [self.key], key_counts=self.gap_counts
            )
            joined = null_rows.unionByName(
                df.filter(~is_null), allowMissingColumns=True
            )
        imputed = joined.withColumn(
            value_col, F.coalesce(value_col, "_median", self.overall_column())
        )
        return imputed.select(*map(column, df.columns))
