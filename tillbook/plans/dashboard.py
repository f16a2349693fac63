"""Filter, search, sort and format reports for the dashboard."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import format_dollars
from tillbook.functions.text import contains_term, or_unknown, parse_flag
from tillbook.operators.ordering import to_ordered_report, with_position
from tillbook.operators.reshape import union_all
from tillbook.plans.reports import spend_order

SORT_COLUMNS = ("name", "region", "total_spend", "churned")


@dataclass(frozen=True)
class View:
    """Filter and sort settings. By default, spend sorts descending and other columns ascending."""

    first_month: str = ""
    last_month: str = ""
    search: str = ""
    sort_by: str = "total_spend"
    descending: bool | None = None


def in_month_range(
    start: str | None, end: str | None, month_col: str = "order_year_month"
) -> Column:
    """True for months from ``start`` to ``end`` inclusive. An empty bound is ignored."""
    meets_lower_bound = F.col(month_col) >= start if start else F.lit(True)
    meets_upper_bound = F.col(month_col) <= end if end else F.lit(True)
    return meets_lower_bound & meets_upper_bound


def matches_search(term: str) -> Column:
    """True for customers whose name or region contains the search term."""
    return contains_term(term, F.col("name"), F.col("region"))


def customer_order(sort_by: str, descending: bool | None = None) -> Column:
    """Build a column's sort expression. Text uses Unicode collation, not code point order."""
    if sort_by == "total_spend":
        sort_key = F.coalesce(sort_by, F.lit(0))
    elif sort_by == "churned":
        sort_key = parse_flag(F.col(sort_by))
    elif sort_by in SORT_COLUMNS:
        sort_key = F.collate(F.coalesce(sort_by, F.lit("")), "UNICODE")
    else:
        raise ValueError(
            f"Cannot sort by {sort_by!r}; choose from {', '.join(SORT_COLUMNS)}"
        )
    if descending is None:
        descending = sort_by == "total_spend"
    return sort_key.desc() if descending else sort_key.asc()


def with_sort_positions(
    customers: DataFrame, sort_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add a position column for each named sort expression, breaking ties by spend rank."""
    for name, sort_expr in sort_exprs.items():
        customers = with_position(customers, [sort_expr, *spend_order()], name)
    return customers


def build_panels(reports: Mapping[str, DataFrame], view: View) -> DataFrame:
    """Build the display rows for the four panels. Search applies only within the top customers."""
    months = reports["monthly_revenue"].filter(
        in_month_range(view.first_month, view.last_month)
    )
    matches = reports["top_customers"].filter(matches_search(view.search))
    sorted_customers = to_ordered_report(
        matches, [customer_order(view.sort_by, view.descending), "position"]
    )
    panels = [
        _build_panel(
            "revenue",
            to_ordered_report(months, ["position"]),
            "order_year_month",
            "total_revenue",
        ),
        _build_panel(
            "customers",
            sorted_customers,
            "name",
            "total_spend",
            region=or_unknown(F.col("region")),
            churned_text=F.when(parse_flag(F.col("churned")), "Yes").otherwise("No"),
        ),
        _build_panel(
            "categories", reports["category_performance"], "category", "total_revenue"
        ),
        _build_panel(
            "regions",
            reports["regional_analysis"],
            "region",
            "total_revenue",
            average_text=format_dollars(F.col("average_revenue_per_customer")),
            number_of_customers=F.coalesce("number_of_customers", F.lit(0)),
            number_of_orders=F.coalesce("number_of_orders", F.lit(0)),
        ),
    ]
    return union_all(panels).select(
        "panel",
        "position",
        "label",
        "region",
        "total_text",
        "average_text",
        "number_of_customers",
        "number_of_orders",
        "churned_text",
    )


def _build_panel(
    name: str, report: DataFrame, label_col: str, amount_col: str, **extra_cols: Column
) -> DataFrame:
    return report.select(
        F.lit(name).alias("panel"),
        "position",
        or_unknown(F.col(label_col)).alias("label"),
        format_dollars(F.col(amount_col)).alias("total_text"),
        *[expr.alias(col_name) for col_name, expr in extra_cols.items()],
    )
