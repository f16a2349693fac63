"""Clean raw customer and order exports. Columns without a cleaning rule pass through."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import column
from tillbook.functions.dates import parse_stripped_date, year_month
from tillbook.functions.money import parse_number
from tillbook.functions.statuses import is_completed, normalize_status
from tillbook.functions.text import (
    is_missing,
    is_valid_email,
    null_if_missing,
    or_unknown,
    strip,
)
from tillbook.operators.imputation import MedianFills
from tillbook.operators.latest import latest_per_key
from tillbook.operators.reshape import with_pushdown_barrier
from tillbook.plans.rules import DEFAULT_CLEANING_RULES, CleaningRules
from tillbook.sources.tables import CUSTOMER_FIELDS, ORDER_FIELDS

CLEAN_CUSTOMER_COLUMNS = (*CUSTOMER_FIELDS, "is_valid_email", "row_order")
CLEAN_ORDER_COLUMNS = (*ORDER_FIELDS, "order_year_month", "received_at")


def markers_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace missing-value markers with null in ``columns`` (default: all string columns)."""
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: null_if_missing(column(name)) for name in columns})


def strip_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing whitespace in the given columns."""
    return df.withColumns({name: strip(column(name)) for name in columns})


def standardize_customers(
    raw: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Standardise every customer version. Rows with invalid emails or dates are retained."""
    stripped = strip_columns(
        markers_to_null(raw), ["name", "email", "region", "signup_date"]
    )
    return stripped.withColumns(
        {
            "email": F.lower("email"),
            "region": or_unknown(F.col("region")),
            "signup_date": parse_stripped_date(
                F.col("signup_date"), rules.signup_date_styles
            ),
            "is_valid_email": is_valid_email(F.col("email")),
        }
    )


def latest_customers(
    df: DataFrame, source_order: Sequence[str] = ("row_order",), **extra_aggs: Column
) -> DataFrame:
    """Deduplicate standardised customers by ID, keeping the row with the latest signup date.

    Null IDs are treated as one customer. Null dates rank lowest, and ties go to the row that is
    later in ``source_order``.
    """
    return latest_per_key(
        df, ["customer_id"], ["signup_date", *source_order], **extra_aggs
    )


def clean_customers(
    raw: DataFrame,
    source_order: Sequence[str] = ("row_order",),
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Standardise customers and deduplicate to one row per customer ID."""
    return latest_customers(standardize_customers(raw, rules), source_order)


def is_unrecoverable() -> Column:
    """True for a raw order that has neither an order ID nor a customer ID."""
    return is_missing(F.col("order_id")) & is_missing(F.col("customer_id"))


def standardize_orders(
    raw: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Standardise order fields row by row. ``amount`` is the parsed source value or null."""
    parsed = {
        "amount": parse_number(F.col("amount")),
        "order_date": parse_stripped_date(F.col("order_date"), rules.order_date_styles),
        "status": normalize_status(F.col("status"), rules.status_spellings),
    }
    text_columns = [
        name for name, dtype in raw.dtypes if dtype == "string" and name not in parsed
    ]
    return (
        strip_columns(markers_to_null(raw, text_columns), ["product", "order_date"])
        .withColumns(parsed)
        .withColumn("order_year_month", year_month(F.col("order_date")))
    )


def stated_orders(
    raw: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Standardise the recoverable orders without imputing amounts. Supports streaming input."""
    return standardize_orders(raw.filter(~is_unrecoverable()), rules)


def compute_amount_medians(orders: DataFrame) -> MedianFills:
    """Compute per-product and overall medians of unimputed order amounts across all statuses."""
    return MedianFills.learn(orders, "product", "amount")


def clean_orders(
    raw: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Clean recoverable orders, imputing missing amounts with exact medians. Keeps duplicates."""
    orders = stated_orders(raw, rules)
    return compute_amount_medians(orders).apply(orders, "amount")


def filter_completed(orders: DataFrame) -> DataFrame:
    """Return the orders that count as revenue. Refunds are excluded, not subtracted."""
    return orders.filter(is_completed())


def filter_dated(orders: DataFrame) -> DataFrame:
    """Return the orders with a non-null order date."""
    day = F.col("order_date")
    return orders.withColumn("order_date", with_pushdown_barrier(day)).filter(
        day.isNotNull()
    )


def filter_with_customer_id(df: DataFrame) -> DataFrame:
    """Return the orders or customers with a non-null customer ID."""
    return df.filter(F.col("customer_id").isNotNull())
