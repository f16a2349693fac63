"""Left-join clean orders to customers and the product catalogue.

Joins use exact, null-safe key equality. Cleaning can reduce a value to an empty string or a
missing-value marker, which is indistinguishable from null in CSV. These values are treated as null
here, so results are the same with or without a CSV round trip.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import parse_number
from tillbook.functions.text import or_unknown
from tillbook.operators.joins import lookup, null_safe_join, suffix_shared_columns
from tillbook.plans.cleaning import markers_to_null


def clean_catalogue(raw: DataFrame) -> DataFrame:
    """Convert missing-value markers to null and parse prices, keeping duplicates and whitespace."""
    return markers_to_null(raw).withColumn(
        "unit_price", parse_number(F.col("unit_price"))
    )


def deduplicate_catalogue(catalogue: DataFrame) -> DataFrame:
    """Return one row per ``product`` name, with its minimum ``category`` and ``list_price``."""
    return (
        catalogue.filter(F.col("product_name").isNotNull())
        .groupBy(F.col("product_name").alias("product"))
        .agg(
            F.min("category").alias("category"), F.min("unit_price").alias("list_price")
        )
    )


def prepare_orders_for_join(orders: DataFrame) -> DataFrame:
    """Convert missing-value markers in the ``product`` join key to null."""
    return markers_to_null(orders, ["product"])


def prepare_customers_for_join(customers: DataFrame) -> DataFrame:
    """Normalise missing names and emails to null, and missing regions to ``Unknown``."""
    text_columns = [
        name for name in ("name", "email", "region") if name in customers.columns
    ]
    return markers_to_null(customers, text_columns).withColumn(
        "region", or_unknown(F.col("region"))
    )


def with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Left-join orders to customers, defaulting the region of unmatched orders to ``Unknown``.

    Non-key columns present in both tables get the suffixes ``_order`` and ``_customer``.
    """
    join_keys = ["customer_id"]
    region_col = "region_customer" if "region" in orders.columns else "region"
    orders, customers = suffix_shared_columns(
        orders,
        prepare_customers_for_join(customers),
        join_keys,
        ("_order", "_customer"),
    )
    return lookup(orders, customers, join_keys).withColumn(
        region_col, or_unknown(F.col(region_col))
    )


def with_products(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Left-join orders to the catalogue on product, producing one row per match.

    Non-key columns present in both tables get the suffixes ``_order`` and ``_product``.
    """
    join_keys = ["product"]
    products = catalogue.withColumn("product", F.col("product_name"))
    orders, products = suffix_shared_columns(
        prepare_orders_for_join(orders), products, join_keys, ("_order", "_product")
    )
    return lookup(orders, products, join_keys)


def enrich_orders(
    orders: DataFrame, customers: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Add customer and product columns, producing one row per order and matching catalogue row."""
    return with_products(with_customers(orders, customers), catalogue)


def with_listing_weights(
    orders: DataFrame, catalogue: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Weight orders for aggregation, avoiding the join fan-out of :func:`with_products`.

    ``listings`` is the number of enriched rows that a row represents, ``stock_numbers`` counts
    those with a product ID, and ``revenue`` is their total amount. Each order yields one row per
    distinct combination of the catalogue columns ``by``, and exactly one of those rows is flagged
    ``is_first_part``.
    """
    row_number = F.row_number().over(
        Window.partitionBy("product").orderBy("product", *by)
    )
    listing_counts = (
        catalogue.groupBy(F.col("product_name").alias("product"), *by)
        .agg(
            F.count("*").cast("int").alias("listings"),
            F.count("product_id").alias("stock_numbers"),
        )
        .withColumn("is_first_part", row_number == 1)
    )
    amount = F.col("amount")
    weight = F.col("listings")
    return (
        lookup(prepare_orders_for_join(orders), listing_counts, ["product"])
        .fillna({"listings": 1, "stock_numbers": 0, "is_first_part": True})
        .withColumn("revenue", F.when(weight == 1, amount).otherwise(amount * weight))
    )


def with_category_weights(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add listing weights per ``category``, defaulting missing categories to ``Unknown``."""
    weighted = with_listing_weights(orders, catalogue, ["category"])
    return weighted.withColumn("category", or_unknown(F.col("category")))


def with_customer_fields(
    summary: DataFrame, customers: DataFrame, *fields: str
) -> DataFrame:
    """Add ``region``, ``is_known`` and the given ``fields`` to per-customer order aggregates."""
    customer_lookup = prepare_customers_for_join(customers).select(
        "customer_id", *fields, "region", F.lit(True).alias("is_known")
    )
    return null_safe_join(summary, customer_lookup, ["customer_id"]).withColumns(
        {
            "region": or_unknown(F.col("region")),
            "is_known": F.col("is_known").isNotNull(),
        }
    )
