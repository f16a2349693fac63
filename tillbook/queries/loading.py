"""File ingestion and incremental updates to stored tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs import intake, merges
from tillbook.jobs.consolidated import BRANCH_TOTAL, run_consolidated_refresh
from tillbook.jobs.order_store import MonthlyOrderStore
from tillbook.jobs.report_files import read_reports, union_reports
from tillbook.jobs.sales_mart import SalesMart
from tillbook.operators.parallel import run_concurrently
from tillbook.plans import changes, cleaning, deliveries
from tillbook.plans.consolidation import CompanyExports
from tillbook.plans.ledger import RevenueLedger
from tillbook.queries.shop import (
    Shop,
    resolve_job_folder,
    get_job_table,
    cast_output_types,
)
from tillbook.sources.tables import CUSTOMER_FIELDS, ORDER_FIELDS, SCHEMAS, read_table


def export_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate delivered files, flagging empty files, missing columns, ragged rows and duplicates."""
    return cast_output_types(
        deliveries.check_files(read_table(spark, data_dir, "export_files"))
    )


def order_file_scan(
    spark: SparkSession, data_dir: str, state_dir: str = ""
) -> DataFrame:
    """Return the records from all usable order files, with their source file and position."""
    files = read_table(spark, data_dir, "export_files")
    rejects_table = get_job_table(spark, state_dir, "rejected-order-files")
    return cast_output_types(intake.scan_order_files(files, rejects_table))


def load_customer_files(
    spark: SparkSession, data_dir: str, state_dir: str = ""
) -> DataFrame:
    """Load and clean the customers from all usable customer files, in source order."""
    files = read_table(spark, data_dir, "export_files")
    rejects_table = get_job_table(spark, state_dir, "rejected-customer-files")
    return cast_output_types(intake.load_customer_files(files, rejects_table))


def order_quarantine(
    spark: SparkSession, data_dir: str, state_dir: str = ""
) -> DataFrame:
    """Quarantine raw orders that cleaning would drop, repair or leave incomplete, with the reasons."""
    raw_orders = read_table(spark, data_dir, "raw_orders")
    return intake.quarantine_orders(
        raw_orders, get_job_table(spark, state_dir, "quarantine")
    )


def store_orders_by_month(
    spark: SparkSession, data_dir: str, state_dir: str = ""
) -> DataFrame:
    """Write clean orders partitioned by month, reload the latest month and summarize the partitions."""
    orders = Shop(spark, data_dir).orders
    store = MonthlyOrderStore(
        spark, resolve_job_folder(spark, state_dir, "orders-by-month")
    )
    store.load(orders)
    if months := store.months():
        store.load(orders, only_month=months[-1])
    return cast_output_types(store.inventory())


def upsert_customers(
    spark: SparkSession, data_dir: str, state_dir: str = ""
) -> DataFrame:
    """Upsert the customer updates and return the stored customers with each row's merge action."""
    shop = Shop(spark, data_dir)
    table = get_job_table(spark, state_dir, "customers")
    table.start_with(shop.customers)
    merges.merge_customer_export(table, shop.raw("customer_updates"))
    return table.read().select(*CUSTOMER_FIELDS, "is_valid_email", "action")


def upsert_orders(spark: SparkSession, data_dir: str, state_dir: str = "") -> DataFrame:
    """Apply the change feed and return the stored raw orders with each row's merge action."""
    shop = Shop(spark, data_dir)
    table = get_job_table(spark, state_dir, "orders")
    table.start_with(changes.to_initial_order_state(shop.raw("raw_orders")))
    rejects_table = get_job_table(spark, state_dir, "rejected-changes")
    merges.apply_order_changes(table, shop.raw("order_updates"), rejects_table)
    return table.read()


def restate_revenue(
    spark: SparkSession, data_dir: str, state_dir: str = ""
) -> DataFrame:
    """Return changes to published monthly revenue after applying the change feed and re-imputing."""
    shop = Shop(spark, data_dir)
    ledger, corrections = run_concurrently(
        spark,
        RevenueLedger.entries(shop.stated_orders).summed,
        lambda: changes.ledger_corrections(
            shop.raw("raw_orders"), shop.raw("order_updates")
        ),
    )
    published_table = get_job_table(spark, state_dir, "published-revenue")
    _, restated = run_concurrently(
        spark,
        lambda: published_table.start_with(ledger.monthly_report(shop.catalogue)),
        lambda: ledger.plus(corrections).summed().monthly_report(shop.catalogue),
    )
    return cast_output_types(merges.restate_monthly_revenue(published_table, restated))


def customer_history(
    spark: SparkSession, data_dir: str, state_dir: str = ""
) -> DataFrame:
    """Return every dated customer version from both exports with its validity period (SCD Type 2)."""
    shop = Shop(spark, data_dir)
    table = get_job_table(spark, state_dir, "customer-history")
    table.start_with(changes.customer_history(shop.customer_versions))
    merges.merge_into_history(table, shop.raw("customer_updates"))
    return cast_output_types(table.read())


def regional_revenue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue by customer region as of the order date."""
    shop = Shop(spark, data_dir)
    updates = cleaning.standardize_customers(shop.raw("customer_updates"))
    history = changes.customer_history(shop.customer_versions, updates)
    return cast_output_types(changes.regional_revenue_as_of(shop.orders, history))


def load_sales_mart(
    spark: SparkSession, data_dir: str, state_dir: str = ""
) -> DataFrame:
    """Merge customer updates into the sales mart and return its facts joined to their dimensions."""
    shop = Shop(spark, data_dir)
    mart = SalesMart(spark, resolve_job_folder(spark, state_dir, "sales-mart"))
    if not mart.is_loaded():
        mart.load(shop.orders, shop.customer_versions, shop.catalogue)
    mart.apply_customer_updates(shop.raw("customer_updates"))
    dimension_columns = (
        "customer_key",
        "valid_from",
        "region",
        "product_key",
        "category",
    )
    return cast_output_types(mart.read().select(*ORDER_FIELDS, *dimension_columns))


def refresh_consolidated_reports(
    spark: SparkSession, data_dir: str, state_dir: str = ""
) -> DataFrame:
    """Refresh the four reports from all exports, feeds and branch files, with branch subtotals."""
    exports = CompanyExports(
        **{table: read_table(spark, data_dir, table) for table in SCHEMAS}
    )
    processed_dir = resolve_job_folder(spark, state_dir, "consolidated")
    run_consolidated_refresh(exports, processed_dir)
    reports = read_reports(spark, processed_dir, [BRANCH_TOTAL])
    return cast_output_types(union_reports(reports, [BRANCH_TOTAL]))
