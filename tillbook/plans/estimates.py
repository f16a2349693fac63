"""Approximate aggregates from sketches and samples, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.frequent import heavy_hitters
from tillbook.operators.reshape import records
from tillbook.operators.sampling import stratified_sample
from tillbook.plans.cleaning import (
    filter_completed,
    filter_dated,
    filter_with_customer_id,
)
from tillbook.plans.enrichment import with_category_weights
from tillbook.sources.tables import ORDER_FIELDS

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# A HyperLogLog sketch of 2^14 registers takes 8 kB and has a standard error of 0.8%.
_HLL_BITS = 14


def approx_product_medians(stated_orders: DataFrame) -> DataFrame:
    """Estimate the median stated amount per product, plus an overall row with a null product."""
    amounts = stated_orders.select(
        "product", F.col("amount").cast("double").alias("amount")
    )
    return (
        amounts.rollup("product")
        .agg(
            F.count("amount").alias("stated_rows"),
            F.percentile_approx("amount", 0.5, _QUANTILE_ACCURACY).alias(
                "approx_median"
            ),
            (F.grouping("product") == 1).alias("is_overall"),
        )
        .filter(F.col("is_overall") | F.col("product").isNotNull())
        .filter(F.col("stated_rows") > 0)
        .drop("is_overall")
    )


def approx_spend_quantiles(
    spend: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of customer spend in each region."""
    probabilities = [percent / 100 for percent in percentiles]
    quantiles = F.percentile_approx(
        F.col("total_spend").cast("double"), probabilities, _QUANTILE_ACCURACY
    )
    percentile_rows = records(
        {
            "percent": percent,
            "customers": F.col("size"),
            "approx_spend": F.col("quantiles")[index],
        }
        for index, percent in enumerate(percentiles)
    )
    by_region = filter_with_customer_id(spend).groupBy("region")
    return by_region.agg(
        F.count("*").alias("size"), quantiles.alias("quantiles")
    ).select("region", percentile_rows)


def buyer_sketches(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count completed order rows and build a mergeable HLL buyer sketch per month and category."""
    return (
        with_category_weights(
            filter_with_customer_id(filter_dated(filter_completed(orders))), catalogue
        )
        .groupBy("order_year_month", "category")
        .agg(
            F.sum("listings").alias("order_rows"),
            F.hll_sketch_agg("customer_id", _HLL_BITS).alias("buyers"),
        )
    )


def approx_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers per period and category.

    A period is a month, a year or ``all``. A null category represents all categories.
    """
    month = F.col("order_year_month")
    return (
        sketches.withColumn(
            "period", F.explode(F.array(month, month.substr(1, 4), F.lit("all")))
        )
        .withColumn("category", F.explode(F.array("category", F.lit(None))))
        .groupBy("period", "category")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )


def frequent_order_keys(orders: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all customers and products that appear in at least ``min_share`` of the orders.

    The result may also include keys slightly below the threshold.
    """
    keys = orders.unpivot([], ["customer_id", "product"], "key_name", "key")
    frequent_keys = heavy_hitters(keys, F.col("key"), 0.9 * min_share, by=["key_name"])
    return frequent_keys.withColumnRenamed("value", "key_value")


def audit_sample(
    orders: DataFrame, sampling_interval: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample stratified by month and status, weighted for estimating totals."""
    population = orders.select(*ORDER_FIELDS, "order_year_month")
    return stratified_sample(
        population, ["order_year_month", "status"], sampling_interval, seed
    )
