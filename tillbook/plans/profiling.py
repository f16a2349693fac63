"""Column-level data profiling for the source exports.

Rows are pre-aggregated by value, so each distinct value is evaluated only once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import column
from tillbook.functions.dates import (
    ORDER_DATE_FORMATS,
    SIGNUP_DATE_FORMATS,
    detect_date_format,
    parse_stripped_date,
)
from tillbook.functions.money import parse_number, total
from tillbook.functions.statuses import known_status, normalize_status
from tillbook.functions.text import (
    email_domain,
    normalize_text,
    is_missing,
    null_if_missing,
    strip,
)
from tillbook.operators.reshape import constant_rows, union_all, union_labelled
from tillbook.plans.cleaning import is_unrecoverable


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile string columns: nulls, markers, blanks, padding, distinct values and max length."""
    return union_labelled(
        {name: _profile_table(table) for name, table in tables.items()}, "table_name"
    )


def _profile_table(table: DataFrame) -> DataFrame:
    string_columns = [name for name, dtype in table.dtypes if dtype == "string"]
    value_counts = (
        table.select(
            F.posexplode(F.array(*map(column, string_columns))).alias("index", "text")
        )
        .groupBy("index", "text")
        .agg(F.count("*").alias("rows"))
    )
    index_rows = [{"index": index} for index in range(len(string_columns))]
    column_placeholders = constant_rows(table.sparkSession, index_rows, "index int")
    text = F.col("text")
    value = null_if_missing(text)
    return (
        union_all([value_counts, column_placeholders])
        .groupBy(F.lit(string_columns)[F.col("index")].alias("column_name"))
        .agg(
            total("rows").alias("row_count"),
            total("rows", where=text.isNull()).alias("null_rows"),
            total("rows", where=text.isNotNull() & value.isNull()).alias("marker_rows"),
            total("rows", where=strip(value) == "").alias("blank_rows"),
            total("rows", where=~strip(value).isin(value, "")).alias("padded_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def date_format_audit(raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Count rows per dataset and date format, and how many have an ambiguous day and month."""
    datasets = {
        "customers": _count_date_formats(
            raw_customers, "signup_date", SIGNUP_DATE_FORMATS
        ),
        "orders": _count_date_formats(raw_orders, "order_date", ORDER_DATE_FORMATS),
    }
    return union_labelled(datasets, "dataset")


def _count_date_formats(
    raw: DataFrame, date_col: str, styles: Sequence[str]
) -> DataFrame:
    text, stripped, parsed_date = map(F.col, (date_col, "stripped", "day"))
    date_format = (
        F.when(is_missing(text), "missing")
        .when(parsed_date.isNull(), "unparsable")
        .otherwise(detect_date_format(stripped, styles))
    )
    is_ambiguous = (
        F.col("date_style").endswith("Y")
        & (F.day(parsed_date) <= 12)
        & (F.day(parsed_date) != F.month(parsed_date))
    )
    return (
        raw.groupBy(text)
        .agg(F.count("*").alias("rows"))
        .withColumn("stripped", strip(text))
        .withColumn("day", parse_stripped_date(stripped, styles))
        .withColumn("date_style", date_format)
        .groupBy("date_style")
        .agg(
            total("rows").alias("row_count"),
            total("rows", where=is_ambiguous).alias("ambiguous_rows"),
            F.min(parsed_date).alias("first_date"),
            F.max(parsed_date).alias("last_date"),
        )
    )


def status_spelling_audit(raw_orders: DataFrame) -> DataFrame:
    """List each status spelling in the recoverable orders with its normalised status."""
    spelling = F.col("spelling")
    return (
        raw_orders.filter(~is_unrecoverable())
        .groupBy("status")
        .agg(
            F.count("*").alias("rows"),
            total(parse_number(F.col("amount"))).alias("stated"),
        )
        .groupBy(
            F.coalesce(
                normalize_text(null_if_missing(F.col("status"))), F.lit("")
            ).alias("spelling")
        )
        .agg(total("rows").alias("order_rows"), total("stated").alias("stated_total"))
        .select(
            spelling,
            normalize_status(spelling).alias("status"),
            known_status(spelling).isNotNull().alias("recognised"),
            "order_rows",
            "stated_total",
        )
    )


def email_domain_quality(customers: DataFrame) -> DataFrame:
    """Count customers, valid and distinct emails, and customers sharing an email, per domain."""
    has_email = F.col("email") != ""
    return (
        customers.groupBy("email", "is_valid_email")
        .agg(F.count("*").alias("holders"))
        .groupBy(email_domain(F.col("email")).alias("email_domain"))
        .agg(
            total("holders").alias("customers"),
            total("holders", where=F.col("is_valid_email")).alias("valid_emails"),
            F.count_if(has_email).alias("distinct_emails"),
            total("holders", where=has_email & (F.col("holders") > 1)).alias(
                "sharing_customers"
            ),
        )
    )
