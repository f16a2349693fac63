"""Merge incremental exports and change feeds into stored data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import year_month
from tillbook.functions.money import total
from tillbook.functions.text import is_missing, or_unknown
from tillbook.operators.joins import lookup
from tillbook.operators.latest import latest_per_key
from tillbook.operators.ordering import with_previous
from tillbook.operators.reshape import with_pushdown_barrier, union_all
from tillbook.operators.screening import sparse_lookup
from tillbook.plans.cleaning import (
    filter_completed,
    filter_dated,
    latest_customers,
    standardize_orders,
    stated_orders,
)
from tillbook.plans.ledger import RevenueLedger
from tillbook.sources.scratch import materialize

_VERSION_FIELDS = ("name", "email", "region")


def _union_with_source_order(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Union stored rows and updates so that ``is_update``, then ``row_order``, gives precedence."""
    return union_all(
        [
            stored.withColumn("is_update", F.lit(False)),
            updates.withColumn("is_update", F.lit(True)),
        ]
    )


def upsert_customers(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert standardised updates into clean customers, keeping the latest signup per ID.

    Updates win ties. ``action`` is ``inserted``, ``updated``, ``stale`` if the stored row
    supersedes all of the ID's updates, or ``untouched``.
    """
    merged = latest_customers(
        _union_with_source_order(stored.drop("action"), updates),
        ["is_update", "row_order"],
        is_new=F.bool_and("is_update"),
        had_updates=F.bool_or("is_update"),
    )
    action = (
        F.when(F.col("is_new"), "inserted")
        .when(F.col("is_update"), "updated")
        .when(F.col("had_updates"), "stale")
        .otherwise("untouched")
    )
    return merged.withColumn("action", action).drop(
        "is_update", "is_new", "had_updates"
    )


def to_initial_order_state(raw_orders: DataFrame) -> DataFrame:
    """Convert raw orders to the stored schema used by :func:`upsert_orders`."""
    return raw_orders.withColumns(
        {"change_no": F.lit(None).cast("bigint"), "action": F.lit("untouched")}
    )


def changes_without_order_id(changes: DataFrame) -> DataFrame:
    """Return the changes that cannot be applied because their order ID is missing."""
    return changes.filter(is_missing(F.col("order_id")))


def latest_changes(changes: DataFrame) -> DataFrame:
    """Materialize the highest-numbered change per order ID, ignoring missing IDs."""
    valid_changes = changes.filter(~is_missing(F.col("order_id")))
    return materialize(
        latest_per_key(valid_changes, ["order_id"], ["change_no"]), "latest-changes"
    )


def ledger_corrections(raw_orders: DataFrame, changes: DataFrame) -> RevenueLedger:
    """Build ledger entries that reverse each changed order's raw rows and add its latest change."""
    latest = latest_changes(changes)
    replaced = sparse_lookup(
        raw_orders, latest.select("order_id"), ["order_id"], "left_semi"
    )
    corrections = stated_orders(union_all([replaced, latest])).drop(
        "order_id", "customer_id"
    )
    return RevenueLedger.entries(
        materialize(corrections, "corrections"), F.col("change_no").isNull()
    )


def upsert_orders(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert each order's highest-numbered change, replacing all stored rows for that order ID.

    Orders already at that change number or later are left unchanged, so the upsert is idempotent
    and handles out-of-order feeds. Text is not cleaned.
    """
    latest = latest_changes(changes)
    incoming_no = F.col("incoming_no")
    incoming = latest.select("order_id", F.col("change_no").alias("incoming_no"))
    joined = sparse_lookup(stored, incoming, ["order_id"])
    unchanged = joined.filter(
        incoming_no.isNull() | (F.col("change_no") >= incoming_no)
    )
    stored_versions = (
        joined.filter(incoming_no.isNotNull())
        .groupBy("order_id")
        .agg(F.max("change_no").alias("stored_no"), F.lit("updated").alias("action"))
    )
    upserts = (
        latest.join(stored_versions, "order_id", "left")
        .filter(F.col("stored_no").isNull() | (F.col("stored_no") < F.col("change_no")))
        .fillna({"action": "inserted"})
    )
    return unchanged.drop("incoming_no").unionByName(upserts.drop("stored_no"))


def status_transitions(raw_orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Count the status transitions in a change feed and compute their mean duration.

    Each change is compared with the order's previous change by change number. The first change is
    compared with the order's latest exported row, or the status ``none`` if there is no such row.
    """
    transitions = (
        standardize_orders(changes)
        .dropna(subset=["order_id"])
        .select("order_id", "change_no", "status", "received_at")
        .distinct()
    )
    transitions = with_previous(
        transitions, "order_id", ["change_no"], ["status", "received_at"]
    )
    changed_ids = (
        changes.filter(~is_missing(F.col("order_id"))).select("order_id").distinct()
    )
    age = F.lit("1970-01-01").cast("timestamp_ntz") - F.col("received_at")
    latest_exported = (
        standardize_orders(
            sparse_lookup(raw_orders, changed_ids, ["order_id"], "left_semi")
        )
        .groupBy("order_id")
        .agg(
            F.min_by(F.struct("status", "received_at"), F.struct(age, "status")).alias(
                "exported"
            )
        )
    )
    previous_state = F.col("before")
    elapsed_seconds = (F.col("received_at") - previous_state["received_at"]).cast(
        "decimal(20,6)"
    )
    return (
        lookup(transitions, latest_exported, ["order_id"])
        .withColumn("before", F.coalesce("previous", "exported"))
        .groupBy(
            F.coalesce(previous_state["status"], F.lit("none")).alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("order_id").alias("distinct_orders"),
            (F.avg(elapsed_seconds).cast("double") / 86_400).alias("mean_days"),
        )
    )


def compare_monthly_revenue(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two monthly revenue reports, with a ``difference`` and ``outcome`` per month."""
    old, new = F.col("old"), F.col("new")
    months = before.select(
        "order_year_month", F.col("total_revenue").alias("old")
    ).join(
        after.select("order_year_month", F.col("total_revenue").alias("new")),
        "order_year_month",
        "full",
    )
    outcome = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old == new, "same")
    )
    return months.select(
        "order_year_month",
        F.zeroifnull(old).alias("revenue_before"),
        F.zeroifnull(new).alias("revenue_after"),
        (F.zeroifnull(new) - F.zeroifnull(old)).alias("difference"),
        outcome.otherwise("changed").alias("outcome"),
    )


def customer_history(
    versions: DataFrame, updates: DataFrame | None = None
) -> DataFrame:
    """Build an SCD Type 2 history, each dated version valid until the customer's next signup date.

    When several versions share a date, rows from ``updates`` take precedence.
    """
    if updates is None:
        return _with_validity_periods(_dated_versions(versions), ["row_order"])
    all_versions = _union_with_source_order(
        _dated_versions(versions), _dated_versions(updates)
    )
    return _with_validity_periods(all_versions, ["is_update", "row_order"])


def extend_customer_history(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge standardised updates, recomputing validity periods only for the affected customers."""
    updated_ids = _dated_versions(updates).select("customer_id").distinct()
    unchanged = history.join(updated_ids, "customer_id", "left_anti")
    return unchanged.unionByName(revised_periods(history, updates))


def revised_periods(
    history: DataFrame, updates: DataFrame, lasting: Sequence[str] = ()
) -> DataFrame:
    """Rebuild the full history of the customers who have a dated update.

    The history columns listed in ``lasting`` are preserved even when an update overwrites a
    version. They are null for new versions.
    """
    incoming = _dated_versions(updates)
    updated_ids = incoming.select("customer_id").distinct()
    affected = _union_with_source_order(
        history.join(updated_ids, "customer_id", "left_semi"), incoming
    )
    return _with_validity_periods(affected, ["is_update", "row_order"], lasting)


def _dated_versions(versions: DataFrame) -> DataFrame:
    valid_from = with_pushdown_barrier(F.col("signup_date")).alias("valid_from")
    return versions.select(
        "customer_id", valid_from, *_VERSION_FIELDS, "row_order"
    ).dropna(subset=["customer_id", "valid_from"])


def _with_validity_periods(
    versions: DataFrame, source_order: list[str], lasting: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate to one version per customer and day, then add ``valid_to`` and ``version_no``.

    Deduplicating first bounds each window partition by the number of days.
    """
    window = Window.partitionBy("customer_id").orderBy("valid_from")
    preserved_aggs = {name: F.max(name) for name in lasting}
    return latest_per_key(
        versions, ["customer_id", "valid_from"], source_order, **preserved_aggs
    ).select(
        "customer_id",
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
        F.row_number().over(window).alias("version_no"),
        *_VERSION_FIELDS,
        *lasting,
    )


def regional_revenue_as_of(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Compute monthly revenue by the customer's region as of the order date.

    Orders before a customer's first version use that version's region. ``moved_revenue`` is the
    portion from customers whose current region is different.

    To avoid a range join, daily totals and versions are unioned into one timeline per customer and
    the region is forward-filled. Each timeline has at most two rows per calendar day.
    """
    daily_sales = (
        filter_dated(filter_completed(orders))
        .groupBy("customer_id", F.col("order_date").alias("day"))
        .agg(F.count("*").alias("rows"), total("amount").alias("amount"))
    )
    effective_from = F.when(F.col("version_no") > 1, F.col("valid_from"))
    region_versions = history.select(
        "customer_id", effective_from.alias("day"), "region"
    )
    window = Window.partitionBy("customer_id").orderBy("day", "rows")
    last_region = F.last("region", ignorenulls=True)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        union_all([daily_sales, region_versions])
        .withColumns(
            {
                "then": last_region.over(running_window),
                "now": last_region.over(full_window),
            }
        )
        .dropna(subset=["rows"])
        .groupBy(
            year_month(F.col("day")).alias("order_year_month"),
            or_unknown(F.col("then")).alias("region"),
        )
        .agg(
            total("rows").alias("order_rows"),
            total("amount").alias("revenue"),
            total("amount", where=F.col("then") != F.col("now")).alias("moved_revenue"),
        )
    )
