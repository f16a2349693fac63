"""Product sales performance, market basket analysis and fuzzy matching of product names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import ratio, total
from tillbook.functions.text import normalize_text, or_unknown
from tillbook.operators.cooccurrence import cooccurrence_counts
from tillbook.operators.imputation import MedianFills
from tillbook.operators.joins import lookup
from tillbook.operators.ordering import with_position
from tillbook.operators.similarity import edit_distance_join
from tillbook.plans.cleaning import (
    filter_completed,
    filter_dated,
    filter_with_customer_id,
)
from tillbook.plans.enrichment import prepare_orders_for_join, deduplicate_catalogue
from tillbook.sources.scratch import materialize


def product_performance(
    stated_orders: DataFrame, medians: MedianFills, catalogue: DataFrame
) -> DataFrame:
    """Compute sales metrics and revenue rank within category for every catalogue product.

    Unsold products are included. ``price_ratio`` is the mean stated amount divided by list price.
    """
    orders = medians.apply(
        filter_completed(stated_orders).withColumn("stated", F.col("amount")), "amount"
    )
    sales = orders.groupBy("product").agg(
        F.count("*").alias("order_rows"),
        F.count_distinct("customer_id").alias("buyers"),
        total("amount").alias("revenue"),
        F.max("order_date").alias("last_sold"),
        ratio(F.sum("stated"), F.count("stated")).alias("mean_stated"),
    )
    products = (
        deduplicate_catalogue(catalogue)
        .join(sales, "product", "left")
        .select(
            F.col("product").alias("product_name"),
            or_unknown(F.col("category")).alias("category"),
            "list_price",
            *[
                F.zeroifnull(name).alias(name)
                for name in ("order_rows", "buyers", "revenue")
            ],
            "last_sold",
            ratio(F.col("mean_stated"), F.col("list_price")).alias("price_ratio"),
        )
    )
    rank_window = Window.partitionBy("category").orderBy(F.desc("revenue"))
    return products.withColumn("category_rank", F.rank().over(rank_window))


def purchases(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Inner-join completed orders that have a date and a customer ID to ``products``."""
    return lookup(
        filter_with_customer_id(filter_dated(filter_completed(orders))),
        products,
        ["product"],
        "inner",
    )


def products_bought_together(
    orders: DataFrame, catalogue: DataFrame, min_baskets: int = 2
) -> DataFrame:
    """Find pairs of catalogue products that co-occur in baskets, with confidence and lift.

    A basket is the set of products that one customer bought on one day, so the catalogue bounds
    its size. Products are indexed in name order, and identical baskets become one weighted row.
    """
    items = with_position(
        deduplicate_catalogue(catalogue).select("product"), ["product"], "item"
    )
    items = items.withColumn("item", F.col("item").cast("int"))
    baskets = (
        purchases(orders, items)
        .groupBy("customer_id", "order_date")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .groupBy("items")
        .agg(F.count("*").alias("copies"))
    )
    baskets = materialize(baskets, "baskets")
    item_counts = (
        baskets.select(F.explode("items").alias("item"), "copies")
        .groupBy("item")
        .agg(F.sum("copies").alias("baskets"))
    )
    item_counts = materialize(item_counts.join(items, "item"), "basket-counts")

    pairs = cooccurrence_counts(baskets, min_baskets)
    for side in ("a", "b"):
        pairs = lookup(
            pairs, item_counts.toDF(side, f"baskets_{side}", f"product_{side}"), [side]
        )
    confidence = F.col("together") / F.col("baskets_a")
    total_baskets = baskets.agg(F.sum("copies")).scalar()
    return pairs.select(
        "product_a",
        "product_b",
        F.col("together").alias("baskets"),
        "baskets_a",
        "baskets_b",
        confidence.alias("confidence"),
        (confidence * total_baskets / F.col("baskets_b")).alias("lift"),
    )


def product_match_suggestions(
    orders: DataFrame, catalogue: DataFrame, max_distance: int = 2
) -> DataFrame:
    """List unmatched products with the nearest catalogue name within ``max_distance``, if any.

    Edit distance is computed on trimmed, lower-cased names. Ties are broken by code point order.
    """
    catalogue_names = deduplicate_catalogue(catalogue).select("product")
    unmatched = (
        prepare_orders_for_join(
            orders.groupBy("product").agg(F.count("*").alias("order_rows"))
        )
        .dropna(subset=["product"])
        .join(catalogue_names, "product", "left_anti")
    )
    unmatched = materialize(unmatched, "unlisted-products")
    normalized = unmatched.select(
        "product", normalize_text(F.col("product")).alias("text")
    )
    candidates = catalogue_names.select(
        F.col("product").alias("suggested_name"),
        normalize_text(F.col("product")).alias("candidate"),
    )
    best_matches = (
        edit_distance_join(normalized, "text", candidates, "candidate", max_distance)
        .groupBy("product")
        .agg(F.min(F.struct("distance", "suggested_name")).alias("nearest"))
    )
    return unmatched.join(best_matches, "product", "left").select(
        "product", "order_rows", "nearest.suggested_name", "nearest.distance"
    )
