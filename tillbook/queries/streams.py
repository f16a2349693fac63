"""Queries that run each streaming job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.queries.shop import Shop, resolve_job_folder, cast_output_types
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import stream_table
from tillbook.streaming.customers import (
    ActivitySessionsJob,
    CustomerChurnJob,
    LatestCustomersJob,
)
from tillbook.streaming.files import FileIngestionJob
from tillbook.streaming.orders import (
    OrderDeduplicationJob,
    OrderIngestionJob,
    OrderStateJob,
    RefundMatchingJob,
)
from tillbook.streaming.quality import QualityMonitoringJob
from tillbook.streaming.revenue import MonthlyRevenueJob, WeeklyRevenueJob


def stream_order_intake(
    spark: SparkSession, data_dir: str, state_dir: str = ""
) -> DataFrame:
    """Clean incoming orders and quarantine unrecoverable records."""
    job = OrderIngestionJob(spark, resolve_job_folder(spark, state_dir, "order-intake"))
    return cast_output_types(job.catch_up(stream_table(spark, data_dir, "raw_orders")))


def stream_file_intake(
    spark: SparkSession, data_dir: str, state_dir: str = ""
) -> DataFrame:
    """Ingest each branch order file once and return running totals."""
    job = FileIngestionJob(spark, resolve_job_folder(spark, state_dir, "file-intake"))
    return cast_output_types(
        job.catch_up(stream_table(spark, data_dir, "export_files"))
    )


def stream_monthly_revenue(
    spark: SparkSession, data_dir: str, state_dir: str = ""
) -> DataFrame:
    """Update the monthly revenue report as late orders arrive and imputation medians change."""
    folder = resolve_job_folder(spark, state_dir, "monthly-revenue")
    job = MonthlyRevenueJob(spark, folder, Shop(spark, data_dir).catalogue)
    return cast_output_types(job.catch_up(stream_table(spark, data_dir, "raw_orders")))


def stream_latest_customers(
    spark: SparkSession, data_dir: str, state_dir: str = ""
) -> DataFrame:
    """Maintain the latest cleaned record per customer, handling out-of-order versions."""
    job = LatestCustomersJob(
        spark, resolve_job_folder(spark, state_dir, "latest-customers")
    )
    return job.catch_up(stream_table(spark, data_dir, "raw_customers"))


def stream_order_state(
    spark: SparkSession, data_dir: str, state_dir: str = ""
) -> DataFrame:
    """Maintain the current state of each order in the change feed."""
    job = OrderStateJob(spark, resolve_job_folder(spark, state_dir, "order-state"))
    return cast_output_types(
        job.catch_up(stream_table(spark, data_dir, "order_updates"))
    )


def stream_distinct_orders(
    spark: SparkSession, data_dir: str, state_dir: str = ""
) -> DataFrame:
    """Deduplicate orders that the source delivers more than once."""
    job = OrderDeduplicationJob(
        spark, resolve_job_folder(spark, state_dir, "distinct-orders")
    )
    return cast_output_types(job.catch_up(stream_table(spark, data_dir, "raw_orders")))


def stream_enriched_revenue(
    spark: SparkSession, data_dir: str, state_dir: str = ""
) -> DataFrame:
    """Aggregate revenue by week, region and category, without imputing missing amounts."""
    shop = Shop(spark, data_dir)
    customers = materialize(shop.customers_with("region"), "customers")
    folder = resolve_job_folder(spark, state_dir, "weekly-revenue")
    job = WeeklyRevenueJob(spark, folder, customers, shop.catalogue)
    return cast_output_types(job.catch_up(stream_table(spark, data_dir, "raw_orders")))


def stream_customer_churn(
    spark: SparkSession, data_dir: str, state_dir: str = ""
) -> DataFrame:
    """Update each customer's non-imputed spend and churn flag as orders advance event time."""
    folder = resolve_job_folder(spark, state_dir, "customer-churn")
    job = CustomerChurnJob(spark, folder, Shop(spark, data_dir).customers)
    return cast_output_types(job.catch_up(stream_table(spark, data_dir, "raw_orders")))


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, state_dir: str = ""
) -> DataFrame:
    """Count data quality issues in incoming orders over seven-day sliding windows."""
    job = QualityMonitoringJob(
        spark, resolve_job_folder(spark, state_dir, "quality-monitor")
    )
    return job.catch_up(stream_table(spark, data_dir, "raw_orders"))


def stream_refund_match(
    spark: SparkSession, data_dir: str, state_dir: str = ""
) -> DataFrame:
    """Match completed orders to refunds that follow within 30 days."""
    job = RefundMatchingJob(spark, resolve_job_folder(spark, state_dir, "refund-match"))
    streams = [
        stream_table(spark, data_dir, table)
        for table in ("raw_orders", "order_updates")
    ]
    return cast_output_types(job.catch_up(*streams))


def stream_activity_spells(
    spark: SparkSession, data_dir: str, state_dir: str = ""
) -> DataFrame:
    """Sessionize each customer's activity, closing a session after more than 90 inactive days."""
    job = ActivitySessionsJob(
        spark, resolve_job_folder(spark, state_dir, "activity-spells")
    )
    return cast_output_types(job.catch_up(stream_table(spark, data_dir, "raw_orders")))
