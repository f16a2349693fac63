"""Data quality audits of the records that cleaning drops, imputes or passes through."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import column
from tillbook.functions.dates import ORDER_DATE_FORMATS, parse_stripped_date
from tillbook.functions.money import parse_number, ratio, total
from tillbook.functions.statuses import is_completed, known_status
from tillbook.functions.text import UNKNOWN, is_missing, strip
from tillbook.operators.imputation import MedianFills
from tillbook.operators.joins import lookup, null_safe_join
from tillbook.operators.quantiles import group_medians, value_counts
from tillbook.operators.reshape import with_pushdown_barrier
from tillbook.plans.cleaning import latest_customers
from tillbook.plans.enrichment import prepare_orders_for_join
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import ORDER_FIELDS

# An amount is an outlier if it is above or below its product's median by more than this factor.
OUTLIER_FACTOR = 20


def with_fault_flags(raw_orders: DataFrame) -> DataFrame:
    """Add a ``faulty_<field>`` flag per raw order field, true if it is missing or unparseable."""
    order_date = parse_stripped_date(F.col("_date_text"), ORDER_DATE_FORMATS)
    flags = {
        "faulty_order_id": is_missing(F.col("order_id")),
        "faulty_customer_id": is_missing(F.col("customer_id")),
        "faulty_product": is_missing(F.col("_product_text")),
        "faulty_amount": parse_number(F.col("amount")).isNull(),
        "faulty_order_date": order_date.isNull(),
        "faulty_status": known_status(F.col("status")).isNull(),
    }
    stripped_cols = {
        "_product_text": strip(F.col("product")),
        "_date_text": strip(F.col("order_date")),
    }
    return raw_orders.withColumns(stripped_cols).withColumns(flags).drop(*stripped_cols)


def faulty_orders(raw_orders: DataFrame) -> DataFrame:
    """Return invalid raw orders as is, with their ``faults`` and a ``dropped``-by-cleaning flag."""
    faulty_fields = F.concat_ws(
        ",", *[F.when(F.col(f"faulty_{name}"), name) for name in ORDER_FIELDS]
    )
    is_dropped = F.col("faulty_order_id") & F.col("faulty_customer_id")
    audit_cols = [
        with_pushdown_barrier(faulty_fields).alias("faults"),
        is_dropped.alias("dropped"),
    ]
    flagged = with_fault_flags(raw_orders).select(
        *map(column, raw_orders.columns), *audit_cols
    )
    return flagged.filter(F.col("faults") != "")


def imputation_audit(unimputed_orders: DataFrame, fills: MedianFills) -> DataFrame:
    """Report, per product, the median used for imputation and the completed revenue it adds."""
    has_nulls = F.col("stated_rows") < F.col("order_rows")
    fill_value = F.when(has_nulls, F.coalesce("median", fills.overall_column()))
    fill_source = F.when(fill_value.isNull(), "none").when(
        F.col("median").isNull(), "global"
    )
    product_stats = unimputed_orders.groupBy("product").agg(
        F.count("*").alias("order_rows"),
        F.count("amount").alias("stated_rows"),
        total("amount", where=is_completed()).alias("stated_revenue"),
        F.count_if(is_completed() & F.col("amount").isNull()).alias("completed_gaps"),
    )
    return product_stats.join(fills.by_group, "product", "left").select(
        "product",
        "order_rows",
        "stated_rows",
        F.col("median").alias("product_median"),
        fill_source.otherwise("product").alias("fill_source"),
        fill_value.alias("fill_value"),
        "stated_revenue",
        F.coalesce(fill_value * F.col("completed_gaps"), F.lit(0)).alias(
            "filled_revenue"
        ),
    )


def amount_outliers(
    unimputed_orders: DataFrame, factor: int = OUTLIER_FACTOR
) -> DataFrame:
    """Return orders whose amount is over ``factor`` times above or below the product median."""
    counts = materialize(
        value_counts(unimputed_orders, "amount", ["product"]), "value-counts"
    )
    amount, median = F.col("amount"), F.col("median")
    bounds = (
        group_medians(counts, "product")
        .filter(median > 0)
        .select(
            "product",
            median,
            (median * factor).alias("high"),
            (median / factor).alias("low"),
        )
    )
    direction = F.when(amount > F.col("high"), "high").when(
        amount < F.col("low"), "low"
    )
    orders = unimputed_orders.select(
        "order_id", "customer_id", "product", "status", "amount"
    )
    return (
        lookup(orders, materialize(bounds, "bounds"), ["product"], "inner")
        .filter(direction.isNotNull())
        .select(
            *orders.columns,
            median.alias("product_median"),
            ratio(amount, median).alias("ratio"),
            direction.alias("direction"),
        )
    )


def superseded_customers(customer_versions: DataFrame) -> DataFrame:
    """Report each standardised version dropped by deduplication, the reason and any data lost."""
    duplicated = latest_customers(customer_versions, rivals=F.count("*")).filter(
        F.col("rivals") > 1
    )
    latest_versions = duplicated.select(
        "customer_id", F.struct(*customer_versions.columns).alias("kept")
    )
    latest = F.col("kept")

    def matches_latest(name: str) -> Column:
        return F.col(name).eqNullSafe(latest[name])

    reason = F.when(matches_latest("signup_date"), "tie").when(
        F.col("signup_date").isNull(), "undated"
    )
    return (
        lookup(customer_versions, latest_versions, ["customer_id"], "inner")
        .filter(~matches_latest("row_order"))
        .select(
            "row_order",
            "customer_id",
            latest["row_order"].alias("kept_row_order"),
            reason.otherwise("older").alias("reason"),
            (
                matches_latest("name")
                & matches_latest("email")
                & matches_latest("region")
            ).alias("same_values"),
            ((latest["region"] == UNKNOWN) & ~matches_latest("region")).alias(
                "lost_region"
            ),
            (F.col("is_valid_email") & ~latest["is_valid_email"]).alias(
                "lost_valid_email"
            ),
        )
    )


def audit_duplicate_orders(
    unimputed_orders: DataFrame, fills: MedianFills
) -> DataFrame:
    """Report duplicate order IDs and the excess completed revenue from their extra rows.

    Only the IDs go through the large shuffle, and only the few duplicate orders are fully cleaned.
    """
    counts = unimputed_orders.groupBy("order_id").agg(
        F.count("order_id").alias("copies")
    )
    duplicate_ids = materialize(
        counts.filter(F.col("copies") > 1).select("order_id"), "repeated-ids"
    )
    duplicate_orders = fills.apply(
        lookup(unimputed_orders, duplicate_ids, ["order_id"], "left_semi"), "amount"
    )
    revenue = F.when(is_completed(), F.col("amount"))
    return duplicate_orders.groupBy("order_id").agg(
        F.count("*").alias("copies"),
        F.count_distinct(F.struct(*ORDER_FIELDS)).alias("variants"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count_if(is_completed()).alias("completed_copies"),
        F.coalesce(F.sum(revenue) - F.max(revenue), F.lit(0)).alias("excess_revenue"),
    )


def join_key_audit(
    orders: DataFrame, customers: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Report customer IDs and products in orders that match zero or multiple dimension rows."""
    keys = ["key_name", "key_value"]
    order_keys = (
        prepare_orders_for_join(orders)
        .unpivot(["amount", "order_date", "status"], ["customer_id", "product"], *keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("order_rows"),
            total("amount", where=is_completed()).alias("completed_revenue"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    dimension_keys = (
        customers.select(F.lit("customer_id"), "customer_id")
        .union(catalogue.select(F.lit("product"), "product_name"))
        .toDF(*keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("matches"))
    )
    return (
        null_safe_join(order_keys, dimension_keys, keys)
        .fillna({"matches": 0})
        .filter(F.col("matches") != 1)
        .select(*keys, "matches", "order_rows", "completed_revenue", "last_order_date")
    )
