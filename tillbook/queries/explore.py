"""Dashboard filter, search and sort queries over all months and all customers with completed orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.reshape import explode_by_condition
from tillbook.plans import dashboard, reports
from tillbook.plans.enrichment import with_customer_fields
from tillbook.queries.core import monthly_revenue
from tillbook.queries.shop import Shop, cast_output_types

DEFAULT_RANGES = (
    ("2023-03", "2024-02"),
    ("2024-07", ""),
    ("", "2022-06"),
    ("2024-05", "2023-05"),
)
DEFAULT_TERMS = (" MAR ", "\N{LATIN CAPITAL LETTER E WITH ACUTE}", "%", " ")


def month_range_filter(
    spark: SparkSession,
    data_dir: str,
    ranges: Sequence[tuple[str, str]] = DEFAULT_RANGES,
) -> DataFrame:
    """Filter the monthly report to each inclusive month range. An empty bound means unbounded."""
    monthly = monthly_revenue(spark, data_dir).drop("position")
    conditions = [dashboard.in_month_range(start, end) for start, end in ranges]
    return explode_by_condition(monthly, "range_no", conditions)


def customer_search(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = DEFAULT_TERMS
) -> DataFrame:
    """For each search term, return the buyers whose name or region contains it."""
    spenders = Shop(spark, data_dir).customer_spend.drop("order_rows")
    conditions = [dashboard.matches_search(term) for term in terms]
    return cast_output_types(explode_by_condition(spenders, "search_no", conditions))


def sort_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's sort position by name, by region (descending), by spend and by churn flag."""
    shop = Shop(spark, data_dir)
    summary = shop.ranking_summary
    customers = shop.customers_with("name", "region")
    spenders = with_customer_fields(
        reports.filter_spenders(summary), customers, "name"
    ).select(
        "customer_id",
        "name",
        "region",
        "total_spend",
        reports.is_churned(summary).alias("churned"),
    )
    sort_orders = {
        "by_name": dashboard.customer_order("name"),
        "by_region": dashboard.customer_order("region", descending=True),
        "by_spend": dashboard.customer_order("total_spend", descending=False),
        "by_churned": dashboard.customer_order("churned"),
    }
    return cast_output_types(dashboard.with_sort_positions(spenders, sort_orders))
