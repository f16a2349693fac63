"""Customer analytics: spend rankings, cohort retention, RFM scores and purchase intervals."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import CHURN_DAYS, month_label, month_number
from tillbook.functions.money import ratio, total
from tillbook.functions.statuses import is_completed
from tillbook.operators.joins import lookup, null_safe_join
from tillbook.operators.ordering import with_running_total
from tillbook.operators.parallel import run_concurrently
from tillbook.operators.quantiles import values_at_ranks
from tillbook.plans.cleaning import (
    filter_completed,
    filter_dated,
    filter_with_customer_id,
)
from tillbook.plans.enrichment import with_listing_weights, with_customer_fields
from tillbook.plans.reports import TOP_CUSTOMERS, spend_order
from tillbook.sources.scratch import materialize

# Cumulative spend limits in percent. A customer is in the first tier whose limit exceeds the
# combined share of all higher-ranked customers.
SPEND_TIERS = {"A": 80, "B": 95, "C": 100}

RFM_LEVELS = 5


def spend_concentration(summary: DataFrame) -> DataFrame:
    """Return the rank, cumulative spend share and ABC tier of each customer with positive spend."""
    spenders = summary.filter(F.col("total_spend") > 0).select(
        "customer_id", "total_spend"
    )
    running_total = F.col("running_total")
    grand_total = F.col("grand_total")
    prior_total = running_total - F.col("total_spend")
    tiers = [
        F.when(prior_total * 100 < grand_total * limit, tier)
        for tier, limit in SPEND_TIERS.items()
    ]
    return with_running_total(spenders, spend_order(), "total_spend").select(
        "customer_id",
        "total_spend",
        F.col("position").alias("spend_rank"),
        ratio(running_total, grand_total).alias("cumulative_share"),
        F.coalesce(*tiers).alias("tier"),
    )


def regional_top_customers(
    orders: DataFrame,
    customers: DataFrame,
    catalogue: DataFrame,
    top_n: int = TOP_CUSTOMERS,
) -> DataFrame:
    """Return the top spenders per region and month, with their rank in the previous month.

    To avoid ranking a whole region, each task emits only its local ``top_n`` rows, and a top
    customer's previous rank is computed by counting the customers ahead of them.
    """
    monthly = (
        with_listing_weights(filter_dated(filter_completed(orders)), catalogue)
        .groupBy("customer_id", month_number(F.col("order_date")).alias("month"))
        .agg(total("revenue").alias("total_spend"))
    )
    spend = materialize(
        with_customer_fields(monthly, customers, "name"), "monthly-spend"
    )
    rank_window = Window.partitionBy("region", "month").orderBy(*spend_order())
    ranked = spend.withColumn("position", F.row_number().over(rank_window))
    top_customers = materialize(ranked.filter(F.col("position") <= top_n), "leaders")

    previous_keys = top_customers.select(
        "customer_id", (F.col("month") - 1).alias("month")
    )
    previous_spend = null_safe_join(
        spend, previous_keys, ["customer_id", "month"], "left_semi"
    )
    thresholds = previous_spend.select(
        "region",
        "month",
        F.col("customer_id").alias("leader"),
        F.col("total_spend").alias("mark"),
    )
    wins_tie = F.col("leader").isNull() | (F.col("customer_id") <= F.col("leader"))
    ranks_at_or_above = (F.col("total_spend") > F.col("mark")) | (
        (F.col("total_spend") == F.col("mark")) & wins_tie
    )
    previous_ranks = (
        lookup(spend, materialize(thresholds, "marks"), ["region", "month"], "inner")
        .filter(ranks_at_or_above)
        .groupBy(
            F.col("leader").alias("customer_id"), (F.col("month") + 1).alias("month")
        )
        .agg(F.count("*").alias("previous_position"))
    )
    return null_safe_join(
        top_customers, previous_ranks, ["customer_id", "month"]
    ).select(
        "region",
        month_label(F.col("month")).alias("order_year_month"),
        "position",
        "customer_id",
        "name",
        "total_spend",
        "previous_position",
    )


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute retention and revenue by signup cohort and months since signup."""
    cohorts = filter_with_customer_id(customers).select(
        "customer_id", month_number(F.col("signup_date")).alias("cohort")
    )
    members = materialize(cohorts.dropna(), "cohorts")
    cohort_sizes = members.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    activity = (
        filter_dated(filter_completed(orders))
        .groupBy("customer_id", month_number(F.col("order_date")).alias("month"))
        .agg(total("amount").alias("revenue"))
        .join(members, "customer_id")
        .filter(F.col("month") >= F.col("cohort"))
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
        .agg(F.count("*").alias("buyers"), total("revenue").alias("revenue"))
    )
    cohort_size = F.col("cohort_size")
    running_window = Window.partitionBy("cohort").orderBy("months_since")
    return activity.join(cohort_sizes, "cohort").select(
        month_label(F.col("cohort")).alias("signup_month"),
        "months_since",
        cohort_size,
        "buyers",
        ratio(F.col("buyers"), cohort_size).alias("retention"),
        "revenue",
        ratio(F.sum("revenue").over(running_window), cohort_size).alias(
            "revenue_per_member"
        ),
    )


def buyer_measures(orders: DataFrame) -> DataFrame:
    """Compute ``recency_days``, ``order_rows`` and ``spend`` per customer ID.

    Only customers with a completed, dated order are included.
    """
    is_purchase = is_completed() & F.col("order_date").isNotNull()
    activity = orders.groupBy("customer_id").agg(
        F.max(F.when(is_purchase, F.col("order_date"))).alias("last_purchase"),
        F.max("order_date").alias("last_order_date"),
        F.count_if(is_purchase).alias("order_rows"),
        total("amount", where=is_purchase).alias("spend"),
    )
    activity = materialize(activity, "buyers")
    reference_date = activity.agg(F.max("last_order_date")).first()[0]
    recency = F.datediff(F.lit(reference_date).cast("date"), "last_purchase").alias(
        "recency_days"
    )
    buyers = filter_with_customer_id(activity).filter(F.col("order_rows") > 0)
    return buyers.select("customer_id", recency, "order_rows", "spend")


def rfm_scores(buyers: DataFrame) -> DataFrame:
    """Score :func:`buyer_measures` from 1 to 5 by the share of buyers who rank strictly lower."""
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_rows"),
        "spend_score": F.col("spend"),
    }
    scoring_jobs = [
        partial(_quintile_score, buyers, metric) for metric in metrics.values()
    ]
    scores = run_concurrently(buyers.sparkSession, *scoring_jobs)
    return buyers.withColumns(dict(zip(metrics, scores, strict=True)))


def _quintile_score(buyers: DataFrame, merit: Column) -> Column:
    """Score the ``merit`` metric by quintile, using four thresholds to avoid a global sort.

    A buyer outranks at least r others if and only if their value exceeds the r-th lowest.
    """
    counts = buyers.select(merit.alias("value"), F.lit(1).alias("rows"))
    thresholds = values_at_ranks(
        counts,
        lambda n: [-(-level * n // RFM_LEVELS) for level in range(1, RFM_LEVELS)],
    )
    return sum(((merit > threshold).cast("int") for threshold in thresholds), F.lit(1))


def purchase_intervals(
    orders: DataFrame, customers: DataFrame, days: int = CHURN_DAYS
) -> DataFrame:
    """Summarise each buyer's purchase days, the gaps between them and the time to first purchase.

    Orders are deduplicated by day first, which bounds each window partition by the number of days.
    """
    day = F.col("order_date")
    window = Window.partitionBy("customer_id").orderBy(day)
    interval_stats = (
        filter_with_customer_id(filter_dated(filter_completed(orders)))
        .select("customer_id", day)
        .distinct()
        .withColumn("gap", F.datediff(day, F.lag(day).over(window)))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchase_days"),
            F.min(day).alias("first_purchase"),
            F.max(day).alias("last_purchase"),
            F.median("gap").alias("median_gap"),
            F.max("gap").alias("longest_gap"),
            F.count_if(F.col("gap") > days).alias("comebacks"),
        )
    )
    return (
        interval_stats.join(
            customers.select("customer_id", "signup_date"), "customer_id", "left"
        )
        .withColumn("days_to_first", F.datediff("first_purchase", "signup_date"))
        .drop("signup_date")
    )
