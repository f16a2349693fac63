"""Streaming jobs that maintain revenue reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.parallel import run_concurrently
from tillbook.operators.reshape import make_sum_aggregator
from tillbook.plans.cleaning import filter_completed, filter_dated, stated_orders
from tillbook.plans.enrichment import with_category_weights, with_customers
from tillbook.plans.ledger import RevenueLedger, sum_amounts, sum_sales
from tillbook.sources.stored import MergeTable, VersionedTable
from tillbook.streaming.job import StreamJob


class MonthlyRevenueJob(StreamJob):
    """Maintains an exact monthly revenue report even as new orders change the imputation medians.

    Only the :class:`RevenueLedger` aggregates are stored, not individual orders. The report is
    recomputed from them after each batch, restating earlier months as needed.
    """

    def __init__(self, spark: SparkSession, base_path: str, catalogue: DataFrame):
        super().__init__(spark, base_path)
        self.catalogue = catalogue
        self.amounts = MergeTable(spark, f"{base_path}/amounts", sum_amounts)
        self.sales = MergeTable(spark, f"{base_path}/sales", sum_sales)
        self.report = VersionedTable(spark, f"{base_path}/report")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_entries = RevenueLedger.entries(stated_orders(batch_df))
        run_concurrently(
            self.spark,
            lambda: self.amounts.merge(new_entries.amounts, batch_id),
            lambda: self.sales.merge(new_entries.sales, batch_id),
        )
        ledger = RevenueLedger(self.amounts.read(), self.sales.read())
        self.report.replace(ledger.monthly_report(self.catalogue), batch_id)

    def result(self) -> DataFrame:
        return self.report.read()


class WeeklyRevenueJob(StreamJob):
    """Maintains stated revenue by week, region and category.

    Late-arriving orders are attributed to the week of their order date. ``customers`` and
    ``catalogue`` are read for every batch, so they should be materialized tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        customers: DataFrame,
        catalogue: DataFrame,
    ):
        super().__init__(spark, base_path)
        self.customers = customers
        self.catalogue = catalogue
        self.weeks = MergeTable(
            spark,
            f"{base_path}/weeks",
            make_sum_aggregator("week_start", "region", "category"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        sales = with_customers(
            filter_dated(filter_completed(stated_orders(batch_df))), self.customers
        )
        listing_count = F.col("listings")
        revenue_rows = with_category_weights(sales, self.catalogue).select(
            F.trunc("order_date", "week").alias("week_start"),
            "region",
            "category",
            listing_count.alias("order_rows"),
            F.when(F.col("amount").isNull(), listing_count).alias("unstated_rows"),
            F.col("revenue").alias("stated_revenue"),
        )
        self.weeks.merge(revenue_rows, batch_id)

    def result(self) -> DataFrame:
        return self.weeks.read()
