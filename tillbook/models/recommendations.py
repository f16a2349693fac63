"""Recommend products based on category affinity and popularity.

A product's score is the probability that the buyer picks its category, times its share of that
category's buyers. Category affinity starts at the global prior and is updated with each purchase.

The top products are found without scoring the whole catalogue for every buyer. The ranking within a
category is the same for all buyers, as is the ranking across categories a buyer has not purchased
from. Products are therefore ranked by popularity in candidate pools, and each pool supplies just
enough top candidates to fill the list once already purchased products are excluded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.text import normalize_text, or_unknown
from tillbook.models.holdout import cutoff_date
from tillbook.operators.joins import lookup
from tillbook.operators.reshape import union_all
from tillbook.plans.enrichment import deduplicate_catalogue
from tillbook.plans.products import purchases
from tillbook.sources.scratch import materialize

# Smoothing strength: the weight of the global prior, as a number of purchased products.
_PRIOR_PRODUCTS = 4.0


def recommend_products(
    orders: DataFrame, catalogue: DataFrame, count: int = 5
) -> DataFrame:
    """Return the top ``count`` unpurchased catalogue products for each buyer as of the cutoff.

    A buyer's rows represent distinct products throughout, so the catalogue size bounds their count.
    """
    products = deduplicate_catalogue(catalogue).select(
        "product", or_unknown(normalize_text(F.col("category"))).alias("category")
    )
    purchased = purchases(orders, products).filter(
        F.col("order_date") <= cutoff_date(orders)
    )
    purchased = materialize(
        purchased.select("customer_id", "category", "product").distinct(), "owned"
    )

    candidate_ranks = (
        purchased.select("customer_id", _candidate_pool_keys())
        .groupBy("customer_id", "shelf")
        .agg(F.count("*").cast("int").alias("bought"))
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.col("bought") + count)))
    )
    affinity = F.when(F.col("shelf").isNull(), 0).otherwise(
        F.col("bought") * F.col("shelf_share")
    )
    candidates = lookup(
        candidate_ranks,
        _build_candidate_pools(products, purchased),
        ["shelf", "place"],
        "inner",
    ).select(
        "customer_id",
        "product",
        (affinity + _PRIOR_PRODUCTS * F.col("share")).alias("appeal"),
    )

    is_purchased = F.col("is_owned")
    buyer_window = Window.partitionBy("customer_id")
    rank_window = buyer_window.orderBy(is_purchased, F.desc("appeal"), "product")
    return (
        union_all([candidates, purchased.drop("category")])
        .repartition("customer_id")
        .groupBy("customer_id", "product")
        .agg(
            F.max("appeal").alias("appeal"),
            F.bool_or(F.isnull("appeal")).alias("is_owned"),
        )
        .withColumn("position", F.row_number().over(rank_window))
        .withColumn(
            "score",
            F.col("appeal")
            / (F.count_if(is_purchased).over(buyer_window) + _PRIOR_PRODUCTS),
        )
        .filter((F.col("position") <= count) & ~is_purchased)
        .select("customer_id", "position", "product", "score")
    )


def _candidate_pool_keys() -> Column:
    """Explode each product into its category's pool and the global pool, whose key is null."""
    return F.explode(F.array("category", F.lit(None))).alias("shelf")


def _build_candidate_pools(products: DataFrame, purchased: DataFrame) -> DataFrame:
    """Compute each product's rank (``place``) per pool, and its pool and global share of buyers."""
    buyer_count = F.zeroifnull("count")
    pool_window = Window.partitionBy("shelf")
    ranked = (
        products.join(purchased.groupBy("product").count(), "product", "left")
        .select("*", _candidate_pool_keys())
        .withColumn(
            "place",
            F.row_number().over(pool_window.orderBy(buyer_count.desc(), "product")),
        )
        .withColumn(
            "shelf_share", buyer_count / (F.sum(buyer_count).over(pool_window) + 1)
        )
        .withColumn("share", F.min("shelf_share").over(Window.partitionBy("product")))
    )
    return materialize(ranked.drop("category", "count"), "shelves")
