"""Predict each customer's churn and spend in the 91 days after the cutoff.

The models are trained on earlier snapshots of all buyers, whose 91-day label windows end by the
cutoff, and then score the snapshot at the cutoff. Imputed amounts are excluded to avoid leakage,
since their medians depend on later orders.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import CHURN_DAYS
from tillbook.functions.money import safe_log1p, total
from tillbook.functions.statuses import is_completed
from tillbook.models.holdout import HORIZON_DAYS, cutoff_date
from tillbook.models.linear import fit_mean, fit_probability
from tillbook.operators.joins import spread
from tillbook.plans.cleaning import filter_with_customer_id
from tillbook.sources.scratch import materialize

# Days before the cutoff at which training snapshots are taken: the latest one possible, and the
# one in the same season a year earlier.
_TRAINING_LAGS = (HORIZON_DAYS, 4 * HORIZON_DAYS)


def buyer_snapshots(unimputed_orders: DataFrame) -> DataFrame:
    """Aggregate each buyer's history and next 91 days, as of ``lag`` days before the cutoff."""
    age = F.col("age")
    is_past = age >= 0
    in_horizon = age.between(-HORIZON_DAYS, -1)
    is_sale = F.col("is_sale")
    is_past_sale = is_sale & is_past
    orders = filter_with_customer_id(unimputed_orders).select(
        "customer_id",
        F.datediff(cutoff_date(unimputed_orders), "order_date").alias("age"),
        is_completed().alias("is_sale"),
        F.when(is_completed(), F.col("amount")).alias("amount"),
    )
    partial_snapshots = (
        spread(orders, "customer_id")
        .withColumn("lag", F.explode(F.lit([0, *_TRAINING_LAGS])))
        .withColumn("age", age - F.col("lag"))
        .groupBy("customer_id", "piece", "lag")
        .agg(
            F.min(F.when(is_past_sale, age)).alias("recency_days"),
            F.min(F.when(is_past, age)).alias("quiet_days"),
            F.max(age).alias("tenure_days"),
            F.count_if(is_past).alias("orders"),
            F.count_if(is_past_sale).alias("purchases"),
            total(F.exp(-age / 90), where=is_past).alias("recent_orders"),
            total(F.exp(-age / 365), where=is_past).alias("yearly_orders"),
            total("amount", where=is_past_sale).alias("past_spend"),
            F.count_if(is_sale & in_horizon).alias("next_purchases"),
            total("amount", where=is_sale & in_horizon).alias("next_spend"),
        )
    )
    # Only the few hot customer keys are salted, so only their snapshots need a second shuffle.
    is_salted = F.col("piece").isNotNull()
    has_purchases = F.col("purchases") > 0
    snapshots = materialize(
        partial_snapshots.filter(is_salted | has_purchases), "buyer-snapshots"
    )
    unsalted = snapshots.filter(~is_salted).drop("piece")
    salted = snapshots.filter(is_salted).drop("piece")
    return unsalted.unionByName(
        materialize(_merged(salted).filter(has_purchases), "hot-buyer-snapshots")
    )


def _merged(partial_snapshots: DataFrame) -> DataFrame:
    """Merge partial snapshots, taking the min or max of the day columns and summing the rest."""
    keys = ("customer_id", "lag")
    agg_overrides = {"recency_days": F.min, "quiet_days": F.min, "tenure_days": F.max}
    aggregations = [
        agg_overrides.get(name, F.sum)(name).cast(dtype).alias(name)
        for name, dtype in partial_snapshots.drop(*keys).dtypes
    ]
    return partial_snapshots.groupBy(*keys).agg(*aggregations)


def _features() -> list[Column]:
    orders_per_day = F.col("orders") / (F.col("tenure_days") + 30)
    missed_orders = orders_per_day * F.col("quiet_days")
    columns = [
        "recency_days",
        "tenure_days",
        "orders",
        "purchases",
        "recent_orders",
        "yearly_orders",
    ]
    return [
        *[safe_log1p(F.col(name)) for name in columns],
        safe_log1p(missed_orders),
        safe_log1p(F.col("past_spend") / F.col("purchases")),
    ]


def predict_churn(snapshots: DataFrame) -> DataFrame:
    """Return the ``churn_probability`` and actual outcome for each buyer active at the cutoff."""
    active = snapshots.filter(F.col("recency_days") <= CHURN_DAYS)
    churned = F.col("next_purchases") == 0
    probability = fit_probability(active.filter(F.col("lag") > 0), _features(), churned)
    return active.filter(F.col("lag") == 0).select(
        "customer_id",
        "recency_days",
        churned.alias("churned"),
        probability.alias("churn_probability"),
    )


def predict_spend(snapshots: DataFrame) -> DataFrame:
    """Return post-cutoff ``predicted_spend`` and ``actual_spend`` for each buyer as of the cutoff.

    Most buyers spend nothing, so a two-part model fits the probability of spending and the log
    spend of spenders separately. Their product, the expected log spend, is converted to dollars.
    """
    train_df = snapshots.filter(F.col("lag") > 0)
    has_spend = F.col("next_spend") > 0
    spend_probability = fit_probability(train_df, _features(), has_spend)
    log_spend = fit_mean(
        train_df.filter(has_spend), _features(), safe_log1p(F.col("next_spend"))
    )
    max_log_spend = train_df.agg(safe_log1p(F.max("next_spend"))).scalar()
    clipped_log_spend = F.least(F.greatest(log_spend, F.lit(0)), max_log_spend)
    return snapshots.filter(F.col("lag") == 0).select(
        "customer_id",
        "past_spend",
        F.col("next_spend").alias("actual_spend"),
        F.expm1(spend_probability * clipped_log_spend).alias("predicted_spend"),
    )
