"""Incrementally maintain an exact monthly report without rescanning historical orders.

A single new order can shift a median and change the imputed amounts in every month. Revenue is
therefore not additive, so the ledger stores two small additive tables from which to derive it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.operators.imputation import MedianFills
from tillbook.operators.parallel import run_concurrently
from tillbook.operators.reshape import make_sum_aggregator
from tillbook.plans.cleaning import filter_completed
from tillbook.plans.enrichment import with_listing_weights
from tillbook.sources.scratch import materialize

sum_amounts = make_sum_aggregator("product", "value")
sum_sales = make_sum_aggregator("order_year_month", "product")


@dataclass(frozen=True)
class RevenueLedger:
    """Additive state needed to compute the monthly report for a set of orders.

    ``amounts`` counts ``rows`` per ``product`` and ``value``. ``sales`` summarises completed orders
    per month and product: their count (``rows``), revenue before imputation (``stated``) and number
    of missing amounts (``gaps``).
    """

    amounts: DataFrame
    sales: DataFrame

    @classmethod
    def entries(
        cls, stated_orders: DataFrame, is_retraction: Column | bool = False
    ) -> "RevenueLedger":
        """Build one unaggregated entry per order. A retraction cancels an earlier entry."""
        amount = F.col("amount")
        is_retraction = F.lit(is_retraction)
        row_delta = F.when(is_retraction, -1).otherwise(1)
        return cls(
            stated_orders.select(
                "product", amount.alias("value"), row_delta.alias("rows")
            ),
            filter_completed(stated_orders).select(
                "order_year_month",
                "product",
                row_delta.alias("rows"),
                F.when(is_retraction, -amount).otherwise(amount).alias("stated"),
                F.when(amount.isNull(), row_delta).alias("gaps"),
            ),
        )

    def plus(self, other: "RevenueLedger") -> "RevenueLedger":
        """Return the union of both ledgers' entries."""
        return RevenueLedger(
            self.amounts.union(other.amounts), self.sales.union(other.sales)
        )

    def summed(self) -> "RevenueLedger":
        """Aggregate and materialize the entries, dropping groups that cancel out."""
        has_rows = F.col("rows") > 0
        tables = run_concurrently(
            self.sales.sparkSession,
            lambda: materialize(sum_amounts(self.amounts).filter(has_rows), "amounts"),
            lambda: materialize(sum_sales(self.sales).filter(has_rows), "sales"),
        )
        return RevenueLedger(*tables)

    def monthly_report(self, catalogue: DataFrame) -> DataFrame:
        """Compute monthly ``total_revenue``, ``stated_revenue`` and ``unstated_rows``.

        The ledger must already be aggregated with :meth:`summed`.
        """
        medians = MedianFills.from_counts(self.amounts, "product")
        imputed_amount = F.coalesce(
            "median", medians.overall_column(), F.lit(0)
        ) * F.col("gaps")
        imputed_sales = (
            self.sales.dropna(subset=["order_year_month"])
            .join(medians.by_group.drop("gaps"), "product", "left")
            .withColumn("amount", F.col("stated") + imputed_amount)
        )
        listings = F.col("listings")
        return (
            with_listing_weights(imputed_sales, catalogue)
            .groupBy("order_year_month")
            .agg(
                total("revenue").alias("total_revenue"),
                total(F.col("stated") * listings).alias("stated_revenue"),
                total(F.col("gaps") * listings).alias("unstated_rows"),
            )
        )
