"""Streaming data quality monitoring for incoming orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.plans.audits import with_fault_flags
from tillbook.plans.cleaning import is_unrecoverable
from tillbook.sources.stored import VersionedTable
from tillbook.streaming.job import StreamJob

_FAULT_COUNTERS = {
    "unparsable_dates": "faulty_order_date",
    "unstated_amounts": "faulty_amount",
    "unknown_statuses": "faulty_status",
}


class QualityMonitoringJob(StreamJob):
    """Counts data quality faults over sliding arrival-time windows of length ``days``.

    A window starts at each midnight. The state holds one row of counts per arrival date, and these
    are summed into windows, so each order is aggregated once instead of once per window.
    """

    output_mode = "complete"
    stateful = True

    def __init__(self, spark: SparkSession, base_path: str, days: int = 7):
        super().__init__(spark, base_path)
        self.days = days
        self.windows = VersionedTable(spark, f"{base_path}/windows")

    def prepare(self, raw_orders: DataFrame) -> DataFrame:
        unrecoverable = F.col("lost")
        return (
            with_fault_flags(raw_orders)
            .withColumn("lost", is_unrecoverable())
            .groupBy(F.col("received_at").cast("date").alias("day"))
            .agg(
                F.count("*").alias("rows_received"),
                F.count_if(unrecoverable).alias("unrecoverable"),
                *[
                    F.count_if(F.col(flag) & ~unrecoverable).alias(name)
                    for name, flag in _FAULT_COUNTERS.items()
                ],
                F.count_if(F.greatest(unrecoverable, *_FAULT_COUNTERS.values())).alias(
                    "faulty"
                ),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        window_starts = F.explode(F.sequence(F.date_sub("day", self.days - 1), "day"))
        count_columns = ["rows_received", "unrecoverable", *_FAULT_COUNTERS]
        window_metrics = (
            batch_df.withColumn("window_start", window_starts)
            .groupBy("window_start")
            .agg(
                *[F.sum(name).alias(name) for name in count_columns],
                (F.sum("faulty") / F.sum("rows_received")).alias("faulty_share"),
            )
        )
        self.windows.replace(window_metrics, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()
