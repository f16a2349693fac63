"""Data quality queries: raw export profiling, cleaning audits and suggested repairs."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans import audits, products, profiling, repairs, revenue
from tillbook.queries.shop import Shop, cast_output_types


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, blank, padded and distinct values per string column of the three exports."""
    shop = Shop(spark, data_dir)
    tables = {
        name: shop.raw(name) for name in ("raw_customers", "raw_orders", "raw_products")
    }
    return cast_output_types(profiling.column_profile(tables))


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date formats in the exports, with counts of unparseable and ambiguous dates."""
    shop = Shop(spark, data_dir)
    return profiling.date_format_audit(
        shop.raw("raw_customers"), shop.raw("raw_orders")
    )


def status_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw status values, exposing unrecognized ones that silently default to pending."""
    return cast_output_types(
        profiling.status_spelling_audit(Shop(spark, data_dir).raw("raw_orders"))
    )


def email_domain_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and shared addresses per email domain."""
    return profiling.email_domain_quality(Shop(spark, data_dir).customers)


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median used to impute each product's missing amounts, and the imputed revenue."""
    shop = Shop(spark, data_dir)
    return cast_output_types(audits.imputation_audit(shop.stated_orders, shop.fills))


def superseded_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer rows dropped by deduplication, flagging any loss of valid data."""
    return audits.superseded_customers(Shop(spark, data_dir).customer_versions)


def repeated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate order IDs and the revenue they overcount."""
    shop = Shop(spark, data_dir)
    return cast_output_types(
        audits.audit_duplicate_orders(shop.stated_orders, shop.fills)
    )


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer and product join keys with zero or multiple matches, and the revenue affected."""
    shop = Shop(spark, data_dir)
    return cast_output_types(
        audits.join_key_audit(shop.orders, shop.customers, shop.catalogue)
    )


def product_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely catalogue name for each unmatched product."""
    shop = Shop(spark, data_dir)
    return cast_output_types(
        products.product_match_suggestions(shop.stated_orders, shop.catalogue)
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-imputed amounts that differ from the product median by more than a factor of 20."""
    return cast_output_types(
        audits.amount_outliers(Shop(spark, data_dir).stated_orders)
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile completed revenue between the raw export and the reports."""
    shop = Shop(spark, data_dir)
    raw_orders = shop.raw("raw_orders")
    return cast_output_types(
        revenue.revenue_reconciliation(raw_orders, shop.fills, shop.catalogue)
    )


def swapped_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose date is consistent with their arrival time only if day and month are swapped."""
    return cast_output_types(
        repairs.swapped_order_dates(Shop(spark, data_dir).stated_orders)
    )


def orphan_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify unmatched customer IDs by cause and suggest corrections for malformed ones."""
    shop = Shop(spark, data_dir)
    updates = shop.raw("customer_updates")
    return cast_output_types(
        repairs.orphan_customer_ids(shop.orders, shop.customers, updates)
    )


def best_known_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build golden customer records, backfilling name, valid email and region from older versions."""
    return repairs.golden_customer_records(Shop(spark, data_dir).customer_versions)


def adjusted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust monthly revenue for catalogue fan-out, duplicate orders and misplaced decimal points."""
    shop = Shop(spark, data_dir)
    return cast_output_types(
        repairs.adjusted_revenue(shop.stated_orders, shop.fills, shop.catalogue)
    )
