"""The four published reports and the unmatched-order audit.

The reports are defined on the enriched orders but never build that table. Orders are first reduced
by map-side aggregation: :func:`sales_summary` by month and category, and :func:`customer_summary`
by customer. Customers are joined afterwards, when even the most skewed key is a single row.

A summary may also include ``subtotals``: revenue for a subset of its orders, such as one sales
channel. Reports take the names of the subtotal columns to include alongside the total.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import CHURN_DAYS, is_inactive
from tillbook.functions.money import exact_mean, total
from tillbook.functions.statuses import is_completed
from tillbook.functions.text import or_unknown
from tillbook.operators.joins import null_safe_join
from tillbook.operators.ordering import to_ordered_report, with_position
from tillbook.operators.reshape import with_pushdown_barrier
from tillbook.plans.cleaning import filter_completed
from tillbook.plans.enrichment import (
    prepare_customers_for_join,
    with_category_weights,
    with_customer_fields,
)
from tillbook.sources.scratch import materialize

TOP_CUSTOMERS = 10

# Customer summary columns required to rank customers and flag churn.
RANKING_COLUMNS = (
    "customer_id",
    "total_spend",
    "completed_rows",
    "last_completed_order_date",
    "last_order_date",
)

_SALES_KEYS = ("order_year_month", "category")


def spend_order() -> list[Column]:
    """Return the customer sort keys: spend descending, then ID ascending with nulls last."""
    return [F.desc("total_spend"), F.asc_nulls_last("customer_id")]


def _measures(**subtotals: Column) -> list[Column]:
    """Build the summary aggregate expressions. Spark prunes any that a report does not use."""
    is_sale = is_completed()
    has_order_id = F.col("order_id").isNotNull()
    return [
        total("revenue", where=is_sale).alias("total_spend"),
        total("listings", where=is_sale).alias("completed_rows"),
        total("listings", where=is_sale & F.col("amount").isNotNull()).alias(
            "priced_rows"
        ),
        total("listings", where=is_sale & has_order_id).alias("completed_orders"),
        total("listings", where=has_order_id).alias("number_of_orders"),
        total("listings").alias("enriched_rows"),
        F.count_if("is_first_part").alias("clean_rows"),
        total(F.col("listings") - F.col("stock_numbers")).alias("unmatched_products"),
        F.max(F.when(is_sale, F.col("order_date"))).alias("last_completed_order_date"),
        F.max("order_date").alias("last_order_date"),
        *[
            total("revenue", where=is_sale & condition).alias(name)
            for name, condition in subtotals.items()
        ],
    ]


def sales_summary(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Aggregate completed orders by month and category."""
    return (
        with_category_weights(filter_completed(orders), catalogue)
        .groupBy(*_SALES_KEYS)
        .agg(*_measures())
    )


def customer_summary(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Aggregate orders of all statuses by customer ID, including unknown IDs."""
    return (
        with_category_weights(orders, catalogue)
        .groupBy("customer_id")
        .agg(*_measures())
    )


def materialize_summaries(
    orders: DataFrame, catalogue: DataFrame, **subtotals: Column
) -> tuple[DataFrame, DataFrame]:
    """Materialize the sales and customer summaries in a single pass over the orders.

    ``subtotals`` maps each subtotal column name to the condition that selects its orders.
    """
    summaries = with_category_weights(orders, catalogue).groupingSets(
        [_SALES_KEYS, ["customer_id"]], *_SALES_KEYS, "customer_id"
    )
    summaries = materialize(summaries.agg(*_measures(**subtotals)), "order-summaries")
    is_sales_row = F.col("category").isNotNull()
    return (
        summaries.filter(is_sales_row & (F.col("completed_rows") > 0)).drop(
            "customer_id"
        ),
        summaries.filter(~is_sales_row).drop(*_SALES_KEYS),
    )


def _sums(columns: Sequence[str]) -> list[Column]:
    return [total(name).alias(name) for name in columns]


def region_summary(
    summary: DataFrame, customers: DataFrame, subtotals: Sequence[str] = ()
) -> DataFrame:
    """Aggregate a customer summary by region, including customers without orders.

    Orders from unknown customers are grouped under ``Unknown`` but do not add to its customer count.
    """
    known_customers = prepare_customers_for_join(customers).select(
        F.col("customer_id").alias("member"), "name", "region"
    )
    joined = summary.join(
        known_customers, F.col("customer_id").eqNullSafe(F.col("member")), "full"
    )
    sum_columns = (
        "total_spend",
        "number_of_orders",
        "clean_rows",
        "enriched_rows",
        "unmatched_products",
    )
    return joined.groupBy(or_unknown(F.col("region")).alias("region")).agg(
        F.count("member").alias("number_of_customers"),
        total("clean_rows", where=F.col("name").isNull()).alias("unmatched_customers"),
        total("clean_rows", where=F.col("region").isNull()).alias(
            "orders_without_customer_row"
        ),
        *_sums([*sum_columns, *subtotals]),
    )


def monthly_revenue(sales: DataFrame, subtotals: Sequence[str] = ()) -> DataFrame:
    """Return completed revenue by month, oldest first, excluding undated orders."""
    month_col = "order_year_month"
    revenue = total("total_spend").alias("total_revenue")
    monthly = sales.groupBy(month_col).agg(revenue, *_sums(subtotals))
    return to_ordered_report(
        monthly.withColumn(month_col, with_pushdown_barrier(F.col(month_col))).dropna(),
        [month_col],
    )


def category_performance(sales: DataFrame, subtotals: Sequence[str] = ()) -> DataFrame:
    """Return completed revenue, average order value and order count by category.

    Rows are sorted by revenue descending. Orders with a null ID count towards revenue and the
    average, but not the order count.
    """
    categories = sales.groupBy("category").agg(
        total("total_spend").alias("total_revenue"),
        exact_mean(total("total_spend"), total("priced_rows")).alias(
            "average_order_value"
        ),
        total("completed_orders").alias("number_of_orders"),
        *_sums(subtotals),
    )
    return to_ordered_report(categories, [F.desc("total_revenue"), "category"])


def regional_analysis(regions: DataFrame, subtotals: Sequence[str] = ()) -> DataFrame:
    """Report customers, orders of any status, completed revenue and revenue per customer by region."""
    revenue_per_customer = exact_mean(
        F.col("total_spend"), F.col("number_of_customers")
    )
    report = regions.select(
        "region",
        "number_of_customers",
        "number_of_orders",
        F.col("total_spend").alias("total_revenue"),
        F.coalesce(revenue_per_customer, F.lit(0)).alias(
            "average_revenue_per_customer"
        ),
        *subtotals,
    )
    return to_ordered_report(report, ["region"])


def filter_spenders(summary: DataFrame) -> DataFrame:
    """Filter the summary to customer IDs with at least one completed order."""
    return summary.filter(F.col("completed_rows") > 0)


def is_churned(summary: DataFrame, churn_days: int = CHURN_DAYS) -> Column:
    """Build the churn flag for summary rows joined to customers. Unknown IDs are always churned.

    The summary is scanned again for the latest order date, so it should be materialized.
    """
    as_of_date = summary.agg(F.max("last_order_date")).scalar()
    return ~F.col("is_known") | is_inactive(
        F.col("last_completed_order_date"), as_of_date, churn_days
    )


def top_customers(
    summary: DataFrame,
    customers: DataFrame,
    count: int = TOP_CUSTOMERS,
    churn_days: int = CHURN_DAYS,
    subtotals: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``count`` customers by spend with churn flags. Ties do not extend the limit."""
    top_spenders = filter_spenders(summary).orderBy(*spend_order()).limit(count)
    matched_customers = null_safe_join(
        customers, top_spenders.select("customer_id"), ["customer_id"], "left_semi"
    )
    churned = is_churned(summary, churn_days).alias("churned")
    report = with_customer_fields(top_spenders, matched_customers, "name").select(
        "customer_id", "name", "region", "total_spend", churned, *subtotals
    )
    return to_ordered_report(report, spend_order())


def customer_spend(summary: DataFrame, customers: DataFrame) -> DataFrame:
    """Return name, region, spend and completed row count for each ID with a completed order."""
    return with_customer_fields(filter_spenders(summary), customers, "name").select(
        "customer_id",
        "name",
        "region",
        "total_spend",
        F.col("completed_rows").alias("order_rows"),
    )


def with_spend_rank(spend: DataFrame) -> DataFrame:
    """Add ``spend_rank``, a 1-based row number with no gaps or ties."""
    return with_position(spend, spend_order(), "spend_rank")


def unmatched_audit(regions: DataFrame) -> DataFrame:
    """Return a single row counting orders with no matching customer or product.

    ``unmatched_customers`` counts orders with a null customer name, even if the customer is known.
    ``unmatched_products`` counts enriched rows with no stock number.
    """
    count_columns = (
        "unmatched_customers",
        "orders_without_customer_row",
        "unmatched_products",
    )
    return regions.agg(
        total("clean_rows").alias("order_rows"),
        *_sums(["enriched_rows", *count_columns]),
    )
