"""Clean tables and published reports, computed directly from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans import churn, quality, reports
from tillbook.plans.cleaning import CLEAN_CUSTOMER_COLUMNS, CLEAN_ORDER_COLUMNS
from tillbook.plans.enrichment import enrich_orders, with_customers, with_products
from tillbook.queries.shop import Shop, cast_output_types


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each customer, standardized and with its email validated."""
    return Shop(spark, data_dir).customers.select(*CLEAN_CUSTOMER_COLUMNS)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recoverable orders with types cast, statuses normalized and missing amounts imputed."""
    return cast_output_types(Shop(spark, data_dir).orders.select(*CLEAN_ORDER_COLUMNS))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cleaning job's data quality metrics as a dry run, without writing clean tables."""
    shop = Shop(spark, data_dir)
    customers = quality.clean_customers_with_metrics(shop.raw("raw_customers"))
    return customers.report().union(
        quality.clean_orders_with_metrics(shop.raw("raw_orders")).report()
    )


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join clean orders to customers, keeping exactly one row per order (no catalogue fan-out)."""
    shop = Shop(spark, data_dir)
    return cast_output_types(
        with_customers(
            shop.orders.drop("received_at"), shop.customers.drop("row_order")
        )
    )


def orders_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join clean orders to all matching catalogue rows, for use when customer data is not needed."""
    shop = Shop(spark, data_dir)
    return cast_output_types(
        with_products(shop.orders.drop("received_at"), shop.catalogue)
    )


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each clean order to its customer and all matching catalogue rows."""
    shop = Shop(spark, data_dir)
    orders = shop.orders.drop("received_at")
    customers = shop.customers.drop("row_order")
    return cast_output_types(enrich_orders(orders, customers, shop.catalogue))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed revenue per month."""
    shop = Shop(spark, data_dir)
    return cast_output_types(
        reports.monthly_revenue(reports.sales_summary(shop.orders, shop.catalogue))
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend, with their churn flags."""
    shop = Shop(spark, data_dir)
    customers = shop.customers_with("name", "region")
    return cast_output_types(reports.top_customers(shop.ranking_summary, customers))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed revenue, average order value and order count by category."""
    shop = Shop(spark, data_dir)
    sales = reports.sales_summary(shop.orders, shop.catalogue)
    return cast_output_types(reports.category_performance(sales))


def regional_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and order counts, completed revenue and revenue per customer by region."""
    shop = Shop(spark, data_dir)
    regions = reports.region_summary(
        shop.customer_summary, shop.customers_with("name", "region")
    )
    return cast_output_types(reports.regional_analysis(regions))


def churn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each known customer has gone more than 90 days without a completed order."""
    shop = Shop(spark, data_dir)
    return churn.churn_flags(shop.stated_orders, shop.customers.select("customer_id"))


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers with a completed order, ranked by spend."""
    return cast_output_types(
        reports.with_spend_rank(Shop(spark, data_dir).customer_spend)
    )


def unmatched_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with no matching customer or product."""
    shop = Shop(spark, data_dir)
    summary = reports.customer_summary(shop.stated_orders, shop.catalogue)
    regions = reports.region_summary(summary, shop.customers_with("name", "region"))
    return cast_output_types(reports.unmatched_audit(regions))
