"""Cleaned orders partitioned by month, so that each month can be read or reloaded independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import UNDATED, or_undated
from tillbook.functions.money import MONEY, total
from tillbook.functions.statuses import is_completed
from tillbook.operators.reshape import with_pushdown_barrier
from tillbook.plans.dashboard import in_month_range
from tillbook.sources.filesystem import HadoopPath

_COLUMNS = {
    "order_id": "string",
    "customer_id": "string",
    "product": "string",
    "amount": MONEY.simpleString(),
    "order_date": "date",
    "status": "string",
    "order_year_month": "string",
    "received_at": "timestamp_ntz",
    "stored_month": "string",
}


class MonthlyOrderStore:
    """A Parquet table partitioned by month, with an ``undated`` partition for undated orders."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def load(self, orders: DataFrame, only_month: str | None = None) -> None:
        """Overwrite the month partitions present in the cleaned orders, leaving others untouched.

        Rebalancing writes a small partition as one file and splits a large one across tasks.
        """
        month = with_pushdown_barrier(or_undated(F.col("order_year_month")))
        (
            orders.withColumn("stored_month", month)
            .filter(in_month_range(only_month, only_month, "stored_month"))
            .select(*_COLUMNS)
            .hint("rebalance", "stored_month")
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, mode="overwrite", partitionBy="stored_month")
        )

    def months(self) -> list[str]:
        """List the dated month partitions, oldest first, using only the directory names."""
        prefix = "stored_month="
        names = HadoopPath(self.spark, self.path).children()
        partitions = [
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        ]
        return [month for month in partitions if month != UNDATED]

    def read(self, first_month: str = "", last_month: str = "") -> DataFrame:
        """Read all stored orders, or only a range of months using partition pruning."""
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _COLUMNS.items()
        )
        orders = self.spark.read.schema(schema).parquet(self.path)
        if not first_month and not last_month:
            return orders
        return orders.filter(F.col("stored_month") != UNDATED).filter(
            in_month_range(first_month, last_month, "stored_month")
        )

    def inventory(self) -> DataFrame:
        """Return each partition's row count, distinct order count, amount totals and date range."""
        return (
            self.read()
            .groupBy("stored_month")
            .agg(
                F.count("*").alias("order_rows"),
                F.count_distinct("order_id").alias("distinct_orders"),
                total("amount").alias("total_amount"),
                total("amount", where=is_completed()).alias("completed_revenue"),
                F.min("order_date").alias("first_date"),
                F.max("order_date").alias("last_date"),
            )
        )
