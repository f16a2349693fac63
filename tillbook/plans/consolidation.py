"""Consolidate the main exports, their update feeds and branch files into a single export."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.reshape import union_labelled
from tillbook.operators.screening import sparse_lookup
from tillbook.plans import deliveries
from tillbook.plans.changes import latest_changes
from tillbook.sources.csv_files import SOURCE_ORDER
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import CUSTOMER_FIELDS, ORDER_FIELDS

# Values of the ``source`` column. Later sources win ties when customers are deduplicated.
SOURCES = MAIN, UPDATE, BRANCH = "main", "update", "branch"


@dataclass(frozen=True)
class CompanyExports:
    """The six raw inputs, each with the schema of the table of the same name."""

    raw_customers: DataFrame
    raw_orders: DataFrame
    raw_products: DataFrame
    customer_updates: DataFrame
    order_updates: DataFrame
    export_files: DataFrame


def consolidate_orders(
    raw_orders: DataFrame, changes: DataFrame, files: DataFrame
) -> DataFrame:
    """Apply the latest changes to the raw orders, then append the branch orders unchanged."""
    latest = latest_changes(changes)
    sources = {
        MAIN: sparse_lookup(
            raw_orders, latest.select("order_id"), ["order_id"], "left_anti"
        ),
        UPDATE: latest,
        # Cleaning scans the orders twice, so materialize to parse the files only once.
        BRANCH: materialize(deliveries.read_records(files, "orders"), "branch-orders"),
    }
    return union_labelled(sources, "source").select(*ORDER_FIELDS, "source")


def consolidate_customers(
    raw_customers: DataFrame, updates: DataFrame, files: DataFrame
) -> DataFrame:
    """Union all raw customer rows, with a ``SOURCE_ORDER`` sort key of source, file and row."""

    def with_source_order(
        df: DataFrame, source: str, file_id: Column, row_no: Column
    ) -> DataFrame:
        sort_key = F.struct(F.lit(SOURCES.index(source)), file_id, row_no)
        return df.withColumn(
            SOURCE_ORDER, sort_key.cast("struct<source:int,file:long,row:long>")
        )

    records = deliveries.read_records(files, "customers")
    sources = {
        MAIN: with_source_order(raw_customers, MAIN, F.lit(0), F.col("row_order")),
        UPDATE: with_source_order(updates, UPDATE, F.lit(0), F.col("row_order")),
        BRANCH: with_source_order(
            records, BRANCH, F.col("file_id"), F.col("record_no")
        ),
    }
    return union_labelled(sources, "source").select(
        *CUSTOMER_FIELDS, "source", SOURCE_ORDER
    )
