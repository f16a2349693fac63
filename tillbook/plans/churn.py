"""Customer churn analysis.

A customer is churned after more than ``CHURN_DAYS`` without a completed order. The reference date
is the latest order date of any status in the data, never the system clock.

Per-customer windows run over distinct days or months, so partition size is bounded by the date
range regardless of how many orders a customer has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import (
    CHURN_DAYS,
    is_inactive,
    month_label,
    month_number,
    month_start,
)
from tillbook.functions.money import MONEY_TOTAL, total
from tillbook.functions.statuses import is_completed
from tillbook.operators.joins import null_safe_join
from tillbook.operators.reshape import fill_series, records
from tillbook.plans.cleaning import (
    filter_completed,
    filter_dated,
    filter_with_customer_id,
)
from tillbook.plans.enrichment import (
    prepare_customers_for_join,
    with_listing_weights,
    with_customer_fields,
)
from tillbook.sources.scratch import materialize


def churn_flags(
    orders: DataFrame, customers: DataFrame, days: int = CHURN_DAYS
) -> DataFrame:
    """Add ``last_completed_order_date``, ``reference_date`` and ``churned`` to customers."""
    return _with_activity(orders, customers, days)


def churn_flags_with_spend(
    orders: DataFrame, customers: DataFrame, days: int = CHURN_DAYS
) -> DataFrame:
    """Add churn flags plus ``completed_rows`` and their ``spend``, both null without any orders."""
    return _with_activity(
        orders,
        customers,
        days,
        F.count_if(is_completed()).alias("completed_rows"),
        total("amount", where=is_completed()).alias("spend"),
    )


def _with_activity(
    orders: DataFrame, customers: DataFrame, days: int, *extra_aggs: Column
) -> DataFrame:
    activity = orders.groupBy("customer_id").agg(
        F.max(F.when(is_completed(), F.col("order_date"))).alias(
            "last_completed_order_date"
        ),
        F.max("order_date").alias("last_order_date"),
        *extra_aggs,
    )
    activity = materialize(activity, "activity")
    is_churned = is_inactive(
        F.col("last_completed_order_date"), F.col("reference_date"), days
    )
    return (
        null_safe_join(customers, activity.drop("last_order_date"), ["customer_id"])
        .withColumn("reference_date", activity.agg(F.max("last_order_date")).scalar())
        .withColumn("churned", is_churned)
    )


def churn_by_region(
    orders: DataFrame, customers: DataFrame, days: int = CHURN_DAYS
) -> DataFrame:
    """Compute each region's churn rate, churned spend and churned customers with a valid email."""
    flags = churn_flags_with_spend(
        orders, prepare_customers_for_join(filter_with_customer_id(customers)), days
    )
    is_churned = F.col("churned")
    return flags.groupBy("region").agg(
        F.count("*").alias("customers"),
        F.count_if(is_churned).alias("churned_customers"),
        (F.count_if(is_churned) / F.count("*")).alias("churn_rate"),
        F.count_if(F.coalesce("completed_rows", F.lit(0)) == 0).alias("never_bought"),
        F.count_if(is_churned & F.col("is_valid_email")).alias("reachable_churned"),
        total("spend", where=is_churned).alias("churned_spend"),
    )


def churn_history(
    orders: DataFrame, customers: DataFrame, days: int = CHURN_DAYS
) -> DataFrame:
    """Count the known customers who were active, new, won back or newly churned at each month end.

    A customer's last purchase in a month determines their state until they churn or purchase
    again, which avoids a cross join of customers and months.
    """
    by_month = orders.groupBy(
        "customer_id", month_number(F.col("order_date")).alias("bought_in")
    )
    monthly = by_month.agg(
        F.max(F.when(is_completed(), F.col("order_date"))).alias("bought_on"),
        F.max("order_date").alias("last_order_date"),
    )
    monthly = materialize(monthly, "customer-months")
    bounds = monthly.agg(
        F.min("bought_in").alias("first"), F.max("last_order_date").alias("today")
    )

    month = F.col("month")
    purchase_month = F.col("bought_in")
    reference_date = F.col("today")
    window = Window.partitionBy("customer_id").orderBy("bought_in")
    churn_date = F.date_add("bought_on", days + 1)
    churn_month = F.when(churn_date <= reference_date, month_number(churn_date))
    purchases = (
        monthly.dropna(subset=["bought_on"])
        .join(customers, "customer_id", "left_semi")
        .withColumn("today", bounds.select("today").scalar())
        .withColumn("churns_in", churn_month)
        .withColumns(
            {
                "is_first": F.lag("bought_in").over(window).isNull(),
                "had_churned": F.lag("churns_in").over(window) < purchase_month,
                "until": F.least(
                    F.lead("bought_in").over(window) - 1,
                    "churns_in",
                    month_number(reference_date),
                ),
            }
        )
    )
    is_churn_month = month.eqNullSafe(F.col("churns_in"))
    conditions = {
        "active_customers": ~is_churn_month,
        "new_customers": (month == purchase_month) & F.col("is_first"),
        "won_back": (month == purchase_month) & F.col("had_churned"),
        "newly_churned": is_churn_month,
    }
    monthly_counts = (
        purchases.withColumn("month", F.explode(F.sequence("bought_in", "until")))
        .groupBy("month")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    calendar = bounds.withColumn(
        "month", F.explode(F.sequence("first", month_number(reference_date)))
    )
    return calendar.join(monthly_counts, "month", "left").select(
        month_label(month).alias("order_year_month"),
        F.least(F.last_day(month_start(month)), reference_date).alias("as_of"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in conditions],
    )


def rolling_region_activity(
    orders: DataFrame,
    customers: DataFrame,
    catalogue: DataFrame,
    days: int = CHURN_DAYS,
) -> DataFrame:
    """Compute revenue, rolling 28-day revenue and active customers per region and day.

    The sliding count of distinct customers is a running sum of +1 on the day a customer becomes
    active and -1 on the day they churn.
    """
    purchase_days = (
        with_listing_weights(filter_dated(filter_completed(orders)), catalogue)
        .groupBy("customer_id", "order_date")
        .agg(total("revenue").alias("revenue"))
    )
    day = F.col("order_date")
    customer_window = Window.partitionBy("customer_id").orderBy(day)
    has_customer_id = F.col("customer_id").isNotNull()
    flagged_purchases = purchase_days.withColumns(
        {
            "arrives": has_customer_id
            & is_inactive(F.lag(day).over(customer_window), day, days),
            "leaves": has_customer_id
            & is_inactive(day, F.lead(day).over(customer_window), days),
        }
    )
    purchase_event = {
        "report_date": day,
        "sold": F.col("revenue"),
        "change": F.col("arrives").cast("int"),
    }
    churn_event = {
        "report_date": F.date_add(day, days + 1),
        "sold": None,
        "change": -F.col("leaves").cast("int"),
    }
    daily = (
        with_customer_fields(flagged_purchases, customers)
        .select("region", records([purchase_event, churn_event]))
        .groupBy("region", "report_date")
        .agg(F.sum("sold").alias("revenue"), F.sum("change").alias("change"))
    )
    daily = materialize(daily, "region-days")

    sales_days = daily.dropna(subset=["revenue"])
    start, end = (
        sales_days.agg(agg_fn("report_date")).scalar() for agg_fn in (F.min, F.max)
    )
    region_window = Window.partitionBy("region").orderBy("report_date")
    return fill_series(
        daily, "region", "report_date", start, end, ["revenue", "change"]
    ).select(
        "region",
        "report_date",
        "revenue",
        F.sum("revenue")
        .over(region_window.rowsBetween(-27, 0))
        .alias("revenue_28_days"),
        F.sum("change").over(region_window).alias("active_customers"),
    )


def return_curve(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate the probability of a repeat purchase within ``days`` days, per region.

    Useful for choosing a churn threshold. Every purchase day starts an interval. ``waiting`` is
    the number of intervals at risk at a given duration, and ``returned`` is how many ended there
    with a purchase. Intervals still open at the end of the data are right-censored, as in the
    Kaplan-Meier estimator.
    """
    day = F.col("order_date")
    next_purchase = F.lead(day).over(Window.partitionBy("customer_id").orderBy(day))
    reference_date = orders.agg(F.max(day)).scalar()
    purchase_days = (
        filter_with_customer_id(filter_dated(filter_completed(orders)))
        .select("customer_id", day)
        .distinct()
    )
    durations = (
        with_customer_fields(
            purchase_days.withColumn("next_day", next_purchase), customers
        )
        .withColumn("days", F.datediff(F.coalesce("next_day", reference_date), day))
        .groupBy("region", "days")
        .agg(F.count("*").alias("ended"), F.count("next_day").alias("returned"))
    )
    window = Window.partitionBy("region")
    survival_prob = F.product(1 - F.col("returned") / F.col("waiting")).over(
        window.orderBy("days")
    )
    return (
        durations.withColumn(
            "waiting", F.sum("ended").over(window.orderBy(F.desc("days")))
        )
        .filter(F.col("returned") > 0)
        .select(
            "region",
            "days",
            "waiting",
            "returned",
            (1 - survival_prob).alias("return_rate"),
        )
    )


def merge_activity_intervals(intervals: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Merge each customer's activity intervals that overlap or are at most ``days`` apart.

    An interval has ``spell_start``, ``spell_end``, ``order_rows`` and ``stated_spend``; a single
    order is a one-day interval.
    """
    aggs = [
        F.max("spell_end").alias("spell_end"),
        F.sum("order_rows").alias("order_rows"),
        total("stated_spend").cast(MONEY_TOTAL).alias("stated_spend"),
    ]
    window = Window.partitionBy("customer_id").orderBy("spell_start")
    max_prior_end = F.max("spell_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy("customer_id", "spell_start")
        .agg(*aggs)
        .withColumn("opens", is_inactive(max_prior_end, F.col("spell_start"), days))
        .withColumn("spell_no", F.count_if("opens").over(window))
        .groupBy("customer_id", "spell_no")
        .agg(F.min("spell_start").alias("spell_start"), *aggs)
        .drop("spell_no")
    )
