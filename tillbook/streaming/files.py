"""Streaming ingestion of order files from branch shops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import or_undated
from tillbook.functions.money import total
from tillbook.operators.reshape import make_sum_aggregator
from tillbook.plans.cleaning import stated_orders
from tillbook.plans.deliveries import file_fingerprint, read_records, rejected_files
from tillbook.sources.stored import AppendTable, MergeTable
from tillbook.streaming.job import StreamJob


class FileIngestionJob(StreamJob):
    """Ingests each order file once and maintains totals by month and status.

    ``ledger`` stores the fingerprint of every file seen, so duplicate deliveries are detected
    without comparing contents. ``records`` stores the raw records of accepted files, and
    ``rejected`` stores the name and rejection reason of each rejected file.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        super().__init__(spark, base_path)
        self.ledger = AppendTable(spark, f"{base_path}/ledger")
        self.records = AppendTable(spark, f"{base_path}/records")
        self.rejected = AppendTable(spark, f"{base_path}/rejected")
        self.totals = MergeTable(
            spark,
            f"{base_path}/totals",
            make_sum_aggregator("order_year_month", "status"),
        )

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        return deliveries.filter(F.col("dataset") == "orders")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_fingerprints = batch_df.groupBy(
            file_fingerprint().alias("fingerprint")
        ).agg(F.min("file_id").alias("file_id"))
        if self.ledger.numbers():
            new_fingerprints = new_fingerprints.join(
                self.ledger.read(), "fingerprint", "left_anti"
            )
        self.ledger.append(new_fingerprints, batch_id)

        new_files = batch_df.join(self.ledger.read([batch_id]), "file_id", "left_semi")
        self.rejected.append(rejected_files(new_files, "orders"), batch_id)
        self.records.append(read_records(new_files, "orders"), batch_id)
        totals = (
            stated_orders(self.records.read([batch_id]))
            .groupBy(
                or_undated(F.col("order_year_month")).alias("order_year_month"),
                "status",
            )
            .agg(
                F.count_distinct("file_id").alias("file_count"),
                F.count("*").alias("order_rows"),
                total("amount").alias("stated_total"),
            )
        )
        self.totals.merge(totals, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()
