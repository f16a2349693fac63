"""Detect data errors that the cleaning rules miss, suggest fixes and quantify their impact.

The results are suggestions for review. The clean tables and published reports are not modified.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.functions.statuses import is_completed
from tillbook.functions.text import UNKNOWN, normalize_text
from tillbook.operators.imputation import MedianFills
from tillbook.operators.joins import lookup
from tillbook.operators.reshape import with_pushdown_barrier
from tillbook.operators.sizes import fits_broadcast
from tillbook.plans.audits import OUTLIER_FACTOR
from tillbook.plans.cleaning import (
    filter_completed,
    filter_dated,
    filter_with_customer_id,
)
from tillbook.plans.enrichment import prepare_customers_for_join, with_listing_weights
from tillbook.sources.scratch import materialize


def swapped_order_dates(stated_orders: DataFrame, max_delay_days: int = 1) -> DataFrame:
    """Find orders whose date is plausible only with the day and month swapped.

    A date is plausible if the order was received on it or at most ``max_delay_days`` later.
    ``is_certain`` flags orders whose recorded date is after the date they were received.
    """
    order_date = F.col("order_date")
    received_date = F.col("received_at").cast("date")
    swapped_date = F.make_date(
        F.year(order_date), F.day(order_date), F.month(order_date)
    )

    def is_plausible(date: Column) -> Column:
        return F.datediff(received_date, date).between(0, max_delay_days)

    is_suspect = (F.day(order_date) <= 12) & ~is_plausible(order_date)
    return (
        stated_orders.withColumn(
            "likely_date", with_pushdown_barrier(F.when(is_suspect, swapped_date))
        )
        .filter(is_plausible(F.col("likely_date")))
        .select(
            "order_id",
            "customer_id",
            "status",
            "amount",
            "received_at",
            order_date,
            "likely_date",
            (order_date > received_date).alias("is_certain"),
        )
    )


def orphan_customer_ids(
    orders: DataFrame, customers: DataFrame, updates: DataFrame
) -> DataFrame:
    """Report the cause and affected revenue for each ID that has orders but no customer row.

    The ``cause`` is ``not_yet_exported`` if the later export ``updates`` has the ID. Otherwise it
    is ``mangled`` if exactly one customer ID (the ``suggested_id``) matches when ignoring case,
    padding and leading zeros, ``ambiguous`` if several match, or ``unknown`` if none do.
    """
    customer_id = F.col("customer_id")
    order_totals = orders.groupBy(customer_id).agg(
        F.count("*").alias("order_rows"),
        total("amount", where=is_completed()).alias("revenue"),
    )
    known_ids = customers.select(customer_id)
    pending_ids = updates.select(customer_id, F.lit(True).alias("is_coming")).distinct()
    normalized_id = F.regexp_replace(
        normalize_text(customer_id), r"(?<!\d)0+(?=\d)", ""
    ).alias("plain_id")
    candidates = known_ids.groupBy(normalized_id).agg(
        F.count("*").alias("lookalikes"), F.min(customer_id).alias("lookalike")
    )
    orphans = (
        filter_with_customer_id(order_totals)
        .join(known_ids, "customer_id", "left_anti")
        .join(pending_ids, "customer_id", "left")
        .select("*", normalized_id)
    )
    cause = (
        F.when(F.col("is_coming"), "not_yet_exported")
        .when(F.col("lookalikes") == 1, "mangled")
        .when(F.col("lookalikes") > 1, "ambiguous")
        .otherwise("unknown")
    )
    return orphans.join(candidates, "plain_id", "left").select(
        customer_id,
        cause.alias("cause"),
        F.when(cause == "mangled", F.col("lookalike")).alias("suggested_id"),
        "order_rows",
        F.col("revenue").alias("completed_revenue"),
    )


def golden_customer_records(versions: DataFrame) -> DataFrame:
    """Build one golden record per customer ID from the latest usable value of each field.

    Deduplication keeps only the latest version, losing any older name, valid email or region that
    it lacks. ``recovered`` lists the fields that were filled from an older version.
    """
    is_usable = {
        "name": F.col("name").isNotNull(),
        "email": F.col("is_valid_email"),
        "region": F.col("region") != UNKNOWN,
    }
    sort_keys = ("signup_date", "row_order")
    golden_values = [
        F.max_by(name, F.struct(is_usable[name], *sort_keys)).alias(name)
        for name in is_usable
    ]
    merged = (
        prepare_customers_for_join(filter_with_customer_id(versions))
        .groupBy("customer_id")
        .agg(
            *golden_values,
            F.min("signup_date").alias("first_signup_date"),
            F.count("*").alias("versions"),
            F.max_by(F.struct(*is_usable), F.struct(*sort_keys)).alias("latest"),
        )
    )
    recovered_fields = [
        F.when(~F.col(name).eqNullSafe(F.col("latest")[name]), name)
        for name in is_usable
    ]
    return merged.withColumn("recovered", F.concat_ws(",", *recovered_fields)).drop(
        "latest"
    )


def adjusted_revenue(
    stated_orders: DataFrame, medians: MedianFills, catalogue: DataFrame
) -> DataFrame:
    """Subtract three sources of overstatement from published monthly revenue, in this order.

    ``catalogue_repeats`` is the join fan-out from duplicate catalogue listings of a product.
    ``resent_orders`` is revenue from duplicate orders with the same ID and cleaned fields.
    ``decimal_slips`` is the excess of high outlier amounts over their product's median.

    Only order ID hashes go through a large shuffle; orders with a unique ID are aggregated by month
    map-side. If there are too many duplicate IDs to broadcast, all orders are compared.
    """
    id_hash = F.xxhash64("order_id")
    sales = medians.apply(
        filter_dated(filter_completed(stated_orders)), "amount"
    ).withColumn("id_hash", id_hash)
    hash_counts = (
        filter_completed(stated_orders).groupBy(id_hash.alias("id_hash")).count()
    )
    duplicate_hashes = materialize(
        hash_counts.filter(F.col("count") > 1), "repeated-ids"
    )
    needs_dedup = F.isnotnull("order_id")
    if fits_broadcast(duplicate_hashes):
        sales = lookup(sales, duplicate_hashes, ["id_hash"])
        needs_dedup = needs_dedup & F.isnotnull("count")

    amount, median = F.col("amount"), F.col("median")
    excess = F.when((median > 0) & (amount > median * OUTLIER_FACTOR), amount - median)
    dedup_key = F.when(
        needs_dedup,
        F.struct("order_id", "customer_id", "product", amount, "order_date"),
    )
    order_groups = (
        with_listing_weights(lookup(sales, medians.by_group, ["product"]), catalogue)
        .groupBy("order_year_month", dedup_key.alias("order"))
        .agg(
            total("revenue").alias("revenue"),
            total(amount).alias("amount"),
            total(excess).alias("slip"),
            F.max(amount).alias("one_amount"),
            F.max(excess).alias("one_slip"),
        )
    )
    deduped_revenue, deduped_excess = (
        total(F.when(F.isnull("order"), F.col(name)).otherwise(F.col(f"one_{name}")))
        for name in ("amount", "slip")
    )
    return order_groups.groupBy("order_year_month").agg(
        total("revenue").alias("published_revenue"),
        (total("revenue") - total(amount)).alias("catalogue_repeats"),
        (total(amount) - deduped_revenue).alias("resent_orders"),
        deduped_excess.alias("decimal_slips"),
        (deduped_revenue - deduped_excess).alias("adjusted_revenue"),
    )
