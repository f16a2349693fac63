"""Impute missing order amounts more accurately than the product median.

The log amount is modelled as the product's price level plus effects for the month (price changes),
the customer (typical quantity) and the product (actual sales). Each effect is the median residual
after the previous effects, as in Tukey's median polish, so it is robust to outliers such as a
misplaced decimal point. Medians are approximated with mergeable sketches.

Training orders are parsed once and materialized as four numeric columns. Products and customers
are keyed by 64-bit hashes, which sort and join much faster than strings with a common prefix.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import collection_literal
from tillbook.functions.dates import month_number
from tillbook.functions.text import normalize_text
from tillbook.models.holdout import cutoff_date
from tillbook.operators.joins import KeyStatistics
from tillbook.operators.reshape import with_pushdown_barrier
from tillbook.operators.sizes import is_small
from tillbook.sources.scratch import materialize

_ORDER_COLUMNS = ("order_id", "customer_id", "product", "order_date")

# An effect estimated from this many orders is shrunk by half.
_SHRINKAGE_PRIOR_ORDERS = {"month": 5.0, "buyer": 0.25, "item": 5.0}


def predict_amounts(stated: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return a ``predicted_amount`` for orders with no amount and test orders after the cutoff.

    Training uses only positive amounts that are not dated after the cutoff. Later and undated
    orders use the price level of the cutoff month.
    """
    cutoff = cutoff_date(stated)
    amount = F.col("amount")
    orders = stated.select(*_ORDER_COLUMNS, "amount")
    for name in ("order_date", "amount"):
        orders = orders.withColumn(name, with_pushdown_barrier(F.col(name)))
    keys = {
        "item": _item_key("product"),
        "buyer": F.xxhash64("customer_id"),
        "month": month_number(F.least("order_date", cutoff)),
    }
    orders = orders.withColumns(keys)
    is_after_cutoff = F.coalesce(F.col("order_date") > cutoff, F.lit(False))
    training = orders.filter((amount > 0) & ~is_after_cutoff).select(
        *keys, F.log(amount).alias("size")
    )
    training = materialize(training, "training-amounts")
    orders_to_predict = orders.filter(
        amount.isNull() | ((amount > 0) & is_after_cutoff)
    )
    key_stats = KeyStatistics(training, ["item", "buyer"])

    def add_estimate(
        df: DataFrame, baseline: Column, **effects: DataFrame
    ) -> DataFrame:
        df = df.withColumn("estimate", baseline)
        for key, effect_table in effects.items():
            updated_estimate = F.col("estimate") + F.zeroifnull("effect")
            df = (
                key_stats.lookup(df, effect_table, key)
                .withColumn("estimate", updated_estimate)
                .drop("effect")
            )
        return df

    baseline, price_levels = _price_levels(training, catalogue)
    month_residuals = _residuals(
        add_estimate(training, baseline, item=price_levels), "month"
    )
    baseline += _month_effect(_estimate_effects(month_residuals, "month"))
    buyer_residuals = _residuals(
        add_estimate(training, baseline, item=price_levels), "buyer"
    )
    if not is_small(training):
        buyer_residuals = key_stats.spread(buyer_residuals, "buyer")
    buyer_effects = materialize(_estimate_effects(buyer_residuals, "buyer"), "effects")
    item_residuals = _residuals(
        add_estimate(training, baseline, item=price_levels, buyer=buyer_effects), "item"
    )
    sales_effects = _estimate_effects(item_residuals, "item")
    item_effects = (
        price_levels.union(sales_effects)
        .groupBy("item")
        .agg(F.sum("effect").alias("effect"))
    )
    return add_estimate(
        orders_to_predict,
        baseline,
        item=materialize(item_effects, "effects"),
        buyer=buyer_effects,
    ).select(
        *_ORDER_COLUMNS,
        amount.alias("stated_amount"),
        F.exp("estimate").alias("predicted_amount")
    )


def _item_key(column_name: str) -> Column:
    return F.xxhash64(normalize_text(F.col(column_name)))


def _median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, 200)


def _price_levels(
    training: DataFrame, catalogue: DataFrame
) -> tuple[Column, DataFrame]:
    """Return the global median log amount and each item's ``effect`` relative to it.

    An item's price level is its list price, falling back to its median amount.
    """
    # Hashes are never null, so a null key can represent all items, and a single key sorts fastest.
    rollup_rows = training.withColumn("item", F.explode(F.array("item", F.lit(None))))
    medians = rollup_rows.groupBy("item").agg(_median(F.col("size")).alias("level"))
    medians = materialize(medians, "median-amounts")
    global_median = medians.filter(F.isnull("item")).agg(F.max("level")).first()[0]
    global_median = F.lit(global_median).cast("double")
    catalogue_levels = (
        catalogue.filter((F.col("unit_price") > 0) & F.col("product_name").isNotNull())
        .groupBy(_item_key("product_name").alias("item"))
        .agg(F.log(F.min("unit_price")).alias("level"))
    )
    item_medians = medians.filter(F.isnotnull("item"))
    levels = catalogue_levels.union(
        item_medians.join(catalogue_levels, "item", "left_anti")
    )
    effects = levels.select("item", (F.col("level") - global_median).alias("effect"))
    return global_median, materialize(effects, "price-levels")


def _residuals(training: DataFrame, key: str) -> DataFrame:
    return training.select(key, (F.col("size") - F.col("estimate")).alias("residual"))


def _estimate_effects(residuals: DataFrame, key: str) -> DataFrame:
    shrinkage_factor = F.count("*") / (F.count("*") + _SHRINKAGE_PRIOR_ORDERS[key])
    return residuals.groupBy(key).agg(
        (_median(F.col("residual")) * shrinkage_factor).alias("effect")
    )


def _month_effect(effects: DataFrame) -> Column:
    """Look up each order's month effect. Months are few, so an array literal replaces a join."""
    effect_by_month = dict(effects.dropna().collect())
    first_month = min(effect_by_month, default=0)
    last_month = max(effect_by_month, default=0)
    effects_array = collection_literal(
        [effect_by_month.get(month) for month in range(first_month, last_month + 1)],
        "array<double>",
    )
    return F.zeroifnull(F.get(effects_array, F.col("month") - first_month))
