"""Streaming jobs that maintain order-level tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.statuses import REFUNDED, is_completed
from tillbook.operators.latest import latest_per_key
from tillbook.plans.changes import changes_without_order_id
from tillbook.plans.cleaning import (
    CLEAN_ORDER_COLUMNS,
    filter_completed,
    is_unrecoverable,
    standardize_orders,
    stated_orders,
)
from tillbook.sources.stored import AppendTable, MergeTable
from tillbook.sources.tables import ORDER_FIELDS
from tillbook.streaming.job import StreamJob, deduplicate_stream


class OrderIngestionJob(StreamJob):
    """Appends cleaned orders to a table and quarantines rows without any ID.

    Median imputation requires all orders, so missing amounts are only flagged with ``needs_fill``.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.orders = AppendTable(spark, f"{base_path}/orders")
        self.quarantine = AppendTable(spark, f"{base_path}/quarantine")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(batch_df.filter(is_unrecoverable()), batch_id)
        cleaned_orders = stated_orders(batch_df).select(*CLEAN_ORDER_COLUMNS)
        self.orders.append(
            cleaned_orders.withColumn("needs_fill", F.col("amount").isNull()), batch_id
        )

    def result(self) -> DataFrame:
        return self.orders.read()


class OrderDeduplicationJob(StreamJob):
    """Appends each cleaned order once, dropping duplicates no matter how late they arrive.

    Orders without an order ID cannot be deduplicated and are all retained.
    """

    stateful = True

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.orders = AppendTable(spark, f"{base_path}/orders")

    def prepare(self, raw_orders: DataFrame) -> DataFrame:
        orders = stated_orders(raw_orders).select(*ORDER_FIELDS)
        has_order_id = F.col("order_id").isNotNull()
        return deduplicate_stream(
            orders.filter(has_order_id), ORDER_FIELDS
        ).unionByName(orders.filter(~has_order_id))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.orders.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.orders.read()


class OrderStateJob(StreamJob):
    """Upserts the latest state of each order from a change feed with late and duplicate events."""

    stateful = True

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.orders = MergeTable(spark, f"{base_path}/orders", self._latest)
        self.rejects = AppendTable(spark, f"{base_path}/rejects")

    @staticmethod
    def _latest(order_states: DataFrame) -> DataFrame:
        return latest_per_key(
            order_states,
            ["order_id"],
            ["change_no"],
            changes=F.sum("changes"),
            ever_completed=F.bool_or("ever_completed"),
        )

    def prepare(self, change_feed: DataFrame) -> DataFrame:
        return deduplicate_stream(change_feed, ["order_id", "change_no"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        order_states = (
            standardize_orders(batch_df)
            .dropna(subset=["order_id"])
            .select(
                "order_id",
                "change_no",
                *ORDER_FIELDS[1:],
                F.lit(1).alias("changes"),
                is_completed().alias("ever_completed"),
            )
        )
        batch_df.persist()
        try:
            self.rejects.append(changes_without_order_id(batch_df), batch_id)
            self.orders.merge(order_states, batch_id)
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        return self.orders.read()


class RefundMatchingJob(StreamJob):
    """Joins each sale to refunds of that order in the following ``days`` and appends the matches.

    Either stream may lag the other. The join key combines the order ID, a time bucket and a salt,
    so sales for a skewed ID are spread across partitions and refunds are only compared with sales
    close in time. The stored state depends on ``days`` and ``num_salts``, so neither may change
    when the job resumes.
    """

    stateful = True

    def __init__(
        self, spark: SparkSession, base_path: str, days: int = 30, num_salts: int = 8
    ):
        super().__init__(spark, base_path)
        self.days = days
        self.salts = num_salts
        self.matches = AppendTable(spark, f"{base_path}/matches")

    def _period(self) -> Column:
        return F.floor(F.unix_date(F.col("received_at").cast("date")) / self.days)

    def prepare(self, raw_orders: DataFrame, change_feed: DataFrame) -> DataFrame:
        sales = filter_completed(standardize_orders(raw_orders)).select(
            "order_id",
            "customer_id",
            F.col("received_at").alias("sold_at"),
            F.col("amount").alias("sale_amount"),
            self._period().alias("period"),
            F.pmod(
                F.hash("received_at", F.spark_partition_id()), F.lit(self.salts)
            ).alias("salt"),
        )
        refunds = (
            standardize_orders(change_feed)
            .filter((F.col("status") == REFUNDED) & F.col("order_id").isNotNull())
            .select("order_id", "change_no", "received_at", "amount")
            .dropDuplicates(["change_no"])
            .withColumn(
                "period", F.explode(F.array(self._period() - 1, self._period()))
            )
            .withColumn("salt", F.explode(F.lit(list(range(self.salts)))))
            .withColumnsRenamed(
                {"received_at": "refunded_at", "amount": "refund_amount"}
            )
        )
        sold_at = F.col("sold_at")
        refund_deadline = sold_at + F.make_dt_interval(F.lit(self.days))
        return (
            sales.join(refunds, ["order_id", "period", "salt"])
            .filter(F.col("refunded_at").between(sold_at, refund_deadline))
            .select(
                "order_id",
                "change_no",
                "customer_id",
                "sold_at",
                "refunded_at",
                "sale_amount",
                "refund_amount",
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.matches.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.matches.read()
