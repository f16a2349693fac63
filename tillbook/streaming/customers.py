"""Customer-level streaming jobs. Each batch is pre-aggregated before merging with stored rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import CHURN_DAYS, is_inactive
from tillbook.functions.money import MONEY_TOTAL, total
from tillbook.functions.statuses import is_completed
from tillbook.operators.joins import null_safe_join
from tillbook.plans.churn import merge_activity_intervals
from tillbook.plans.cleaning import (
    CLEAN_CUSTOMER_COLUMNS,
    filter_completed,
    filter_dated,
    filter_with_customer_id,
    latest_customers,
    standardize_customers,
    stated_orders,
)
from tillbook.sources.stored import MergeTable
from tillbook.streaming.job import StreamJob


class LatestCustomersJob(StreamJob):
    """Upserts each customer's latest clean record and ``versions`` count, in any arrival order."""

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.customers = MergeTable(
            spark,
            f"{base_path}/customers",
            lambda df: latest_customers(df, versions=F.sum("versions")),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = standardize_customers(batch_df).select(*CLEAN_CUSTOMER_COLUMNS)
        self.customers.merge(updates.withColumn("versions", F.lit(1)), batch_id)

    def result(self) -> DataFrame:
        return self.customers.read()


class CustomerChurnJob(StreamJob):
    """Tracks stated spend and churn status for a table of cleaned ``customers``.

    Activity is stored for every customer ID with an order. The customer table is joined at read
    time, so the job can resume with additional customers. Churn flags are also computed at read
    time, since any order can advance the reference date and mark an inactive customer as churned.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        customers: DataFrame,
        days: int = CHURN_DAYS,
    ):
        super().__init__(spark, base_path)
        self.customers = customers.select("customer_id")
        self.days = days
        self.accounts = MergeTable(spark, f"{base_path}/accounts", self._per_customer)

    @staticmethod
    def _per_customer(activity: DataFrame) -> DataFrame:
        return activity.groupBy("customer_id").agg(
            total("stated_spend").cast(MONEY_TOTAL).alias("stated_spend"),
            F.max("last_completed_order_date").alias("last_completed_order_date"),
            F.max("last_order_date").alias("last_order_date"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        activity = stated_orders(batch_df).select(
            "customer_id",
            F.when(is_completed(), F.col("amount")).alias("stated_spend"),
            F.when(is_completed(), F.col("order_date")).alias(
                "last_completed_order_date"
            ),
            F.col("order_date").alias("last_order_date"),
        )
        self.accounts.merge(activity, batch_id)

    def result(self) -> DataFrame:
        accounts = self.accounts.read()
        reference_date = accounts.agg(F.max("last_order_date")).scalar()
        return null_safe_join(self.customers, accounts, ["customer_id"]).select(
            "customer_id",
            F.zeroifnull("stated_spend").alias("stated_spend"),
            "last_completed_order_date",
            is_inactive(
                F.col("last_completed_order_date"), reference_date, self.days
            ).alias("churned"),
        )


class ActivitySessionsJob(StreamJob):
    """Maintains activity sessions per customer. A late-arriving order can merge two sessions."""

    def __init__(self, spark: SparkSession, base_path: str, days: int = CHURN_DAYS):
        super().__init__(spark, base_path)
        self.spells = MergeTable(
            spark, f"{base_path}/spells", lambda df: merge_activity_intervals(df, days)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        single_day_sessions = filter_with_customer_id(
            filter_dated(filter_completed(stated_orders(batch_df)))
        ).select(
            "customer_id",
            F.col("order_date").alias("spell_start"),
            F.col("order_date").alias("spell_end"),
            F.lit(1).alias("order_rows"),
            F.col("amount").alias("stated_spend"),
        )
        self.spells.merge(single_day_sessions, batch_id)

    def result(self) -> DataFrame:
        return self.spells.read()
