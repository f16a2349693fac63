"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.parallel import run_concurrently
from tillbook.plans import estimates
from tillbook.queries.shop import Shop, get_job_table, cast_output_types


def approx_product_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median amounts per product and overall in a single pass."""
    return estimates.approx_product_medians(Shop(spark, data_dir).stated_orders)


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer spend quantiles for each region."""
    return cast_output_types(
        estimates.approx_spend_quantiles(Shop(spark, data_dir).customer_spend)
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, state_dir: str = ""
) -> DataFrame:
    """Estimate distinct buyers per category and period from stored monthly sketches."""
    shop = Shop(spark, data_dir)
    sketch_table = get_job_table(spark, state_dir, "buyer-sketches")
    sketch_table.replace(estimates.buyer_sketches(shop.stated_orders, shop.catalogue))
    return estimates.approx_distinct_buyers(sketch_table.read())


def frequent_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent customers and products in the orders, with approximate counts."""
    return estimates.frequent_order_keys(Shop(spark, data_dir).stated_orders)


def stratified_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 2% audit sample of clean orders covering every month and status."""
    shop = Shop(spark, data_dir)
    orders = shop.stated_orders
    sample, fills = run_concurrently(
        spark, lambda: estimates.audit_sample(orders), lambda: shop.fills
    )
    return cast_output_types(fills.apply(sample, "amount"))
