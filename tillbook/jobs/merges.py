"""Merge incremental exports and change feeds into versioned tables.

Each job computes the next version of a table from the current one, which stays readable until the
next is complete. Jobs are idempotent: rerunning with the same input is safe, even after a failure.
"""

from pyspark.sql import DataFrame

from tillbook.operators.parallel import run_concurrently
from tillbook.plans import changes
from tillbook.plans.cleaning import standardize_customers
from tillbook.sources.stored import VersionedTable


def merge_customer_export(customers: VersionedTable, raw_updates: DataFrame) -> None:
    """Upsert a new raw export into the clean customers table."""
    updates = standardize_customers(raw_updates)
    customers.replace(changes.upsert_customers(customers.read(), updates))


def merge_into_history(history: VersionedTable, raw_updates: DataFrame) -> None:
    """Merge a raw export into the history; a late-arriving version splits a validity interval."""
    updates = standardize_customers(raw_updates)
    history.replace(changes.extend_customer_history(history.read(), updates))


def apply_order_changes(
    orders: VersionedTable, change_feed: DataFrame, rejects: VersionedTable
) -> None:
    """Apply a change feed to the stored raw orders.

    Changes without an order ID are added to ``rejects`` and deduplicated across feeds.
    """
    invalid_changes = changes.changes_without_order_id(change_feed)
    if rejects.numbers():
        invalid_changes = rejects.read().unionByName(invalid_changes)
    run_concurrently(
        change_feed.sparkSession,
        lambda: rejects.replace(invalid_changes.distinct()),
        lambda: orders.replace(changes.upsert_orders(orders.read(), change_feed)),
    )


def restate_monthly_revenue(published: VersionedTable, report: DataFrame) -> DataFrame:
    """Replace the published report and return each month's change from the first version."""
    published.replace(report)
    return changes.compare_monthly_revenue(published.read_first(), published.read())
