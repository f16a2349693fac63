"""Predict the probability that an order is cancelled or refunded.

The logistic regression uses the order amount and the historical loss rates of its category, product
and customer. Rates based on few orders are smoothed towards the parent-level rate, so unseen
products and customers need no special case. Customers are keyed by 64-bit hashes, which sort and
join much faster than IDs with a common prefix.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import safe_log1p
from tillbook.functions.statuses import PENDING, is_cancelled_or_refunded
from tillbook.functions.text import normalize_text
from tillbook.models.holdout import cutoff_date
from tillbook.models.linear import fit_probability, logit
from tillbook.operators.imputation import MedianFills
from tillbook.operators.joins import KeyStatistics
from tillbook.operators.reshape import with_pushdown_barrier
from tillbook.plans.enrichment import deduplicate_catalogue
from tillbook.sources.scratch import materialize

_RESULT_COLUMNS = ("order_id", "customer_id", "product", "amount", "order_date", "lost")

# Smoothing strength at each level: the weight of the prior rate, as a number of orders.
_PRIOR_ORDERS = {"category": 50, "product": 40, "buyer": 8}


def predict_order_loss(
    orders: DataFrame, catalogue: DataFrame, fills: MedianFills | None = None
) -> DataFrame:
    """Return orders after the cutoff with ``lost`` (null while pending) and ``loss_probability``.

    If ``fills`` is given, missing amounts are imputed, reusing the existing product lookup.
    """
    cutoff = cutoff_date(orders)
    for name in ("order_date", "status"):
        orders = orders.withColumn(name, with_pushdown_barrier(F.col(name)))
    outcomes = orders.withColumn(
        "lost", F.when(F.col("status") != PENDING, is_cancelled_or_refunded())
    )
    keyed_orders = outcomes.select(
        *_RESULT_COLUMNS, F.xxhash64("customer_id").alias("buyer")
    )
    is_training = (F.col("order_date") <= cutoff) & F.col("lost").isNotNull()
    train_df = keyed_orders.filter(is_training)

    key_stats = KeyStatistics(
        keyed_orders,
        ["product", "buyer"],
        F.count_if(is_training & F.col("lost")).alias("losses"),
        F.count_if(is_training).alias("orders"),
    )
    products = key_stats.counts("product")
    loss_count, order_count = products.agg(F.sum("losses"), F.sum("orders")).first()
    base_rate = ((loss_count or 0) + 1) / ((order_count or 0) + 2)
    if fills:
        medians = fills.by_group.filter(F.col("gaps") > 0).select("product", "median")
        products = products.join(medians, "product", "left")
    buyers = key_stats.counts("buyer").filter(F.col("orders") > 0)
    lookup_tables = {
        "buyer": buyers.select("buyer", _loss_stats("buyer")),
        "product": materialize(
            _product_loss_stats(products, catalogue), "loss-records"
        ),
    }

    def enrich_orders(df: DataFrame) -> DataFrame:
        for key, table in lookup_tables.items():
            df = key_stats.lookup(df, table, key)
        fallbacks = ("median", fills.overall_column()) if fills else ()
        return df.withColumn("amount", F.coalesce("amount", *fallbacks))

    # Rounding bounds the cardinality of the features, which keeps training iterations cheap.
    # Group by scalar columns, since an array of doubles is a slow grouping key.
    rounded = {
        f"feature{index}": F.rint(feature * 5) / 5
        for index, feature in enumerate(_features(base_rate, in_records=True))
    }
    feature_counts = (
        enrich_orders(train_df).withColumns(rounded).groupBy(*rounded, "lost").count()
    )
    feature_counts = feature_counts.select(
        F.array(*rounded).alias("pattern"), "lost", "count"
    )
    features = [F.col("pattern")[index] for index in range(len(rounded))]
    probability = fit_probability(
        materialize(feature_counts, "loss-patterns"),
        features,
        F.col("lost"),
        F.col("count"),
    )
    return (
        enrich_orders(keyed_orders.filter(F.col("order_date") > cutoff))
        .withColumn("pattern", F.array(*_features(base_rate, in_records=False)))
        .select(*_RESULT_COLUMNS, probability.alias("loss_probability"))
    )


def _loss_stats(key: str) -> Column:
    return F.struct("losses", "orders").alias(f"{key}_record")


def _product_loss_stats(products: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Combine product and category loss statistics so that orders need only one lookup."""
    categories = deduplicate_catalogue(catalogue).select(
        "product", normalize_text(F.col("category")).alias("category")
    )
    products = materialize(
        products.join(categories, "product", "left"), "product-losses"
    )
    # Categories are low-cardinality and fit in one map. An array wrapper makes null a valid key.
    category_key = F.array("category").alias("key")
    totals = products.groupBy(category_key).agg(
        *[F.sum(n).alias(n) for n in ("losses", "orders")]
    )
    stats_map = totals.agg(
        F.map_from_entries(F.collect_list(F.struct("key", _loss_stats("category"))))
    )
    enriched = products.withColumn(
        "category_record", stats_map.scalar()[F.array("category")]
    )
    return enriched.select("*", _loss_stats("product")).drop(
        "category", "rows", "losses", "orders"
    )


def _features(base_rate: float, in_records: bool) -> list[Column]:
    """Build the loss rate and amount features.

    Set ``in_records`` for orders counted in the loss statistics. Their rates are then computed
    leave-one-out to prevent target leakage.
    """
    own_loss, own_order = (F.col("lost").cast("int"), 1) if in_records else (0, 0)

    def smoothed_rate(key: str, prior_rate: Column) -> Column:
        stats = F.col(f"{key}_record")
        prior_weight = _PRIOR_ORDERS[key]
        losses = F.zeroifnull(stats["losses"]) - own_loss + prior_rate * prior_weight
        return losses / (F.zeroifnull(stats["orders"]) - own_order + prior_weight)

    category_rate = smoothed_rate("category", F.lit(base_rate))
    rates = [
        category_rate,
        smoothed_rate("product", category_rate),
        smoothed_rate("buyer", F.lit(base_rate)),
    ]
    return [*map(logit, rates), safe_log1p(F.col("amount")) / 2]
