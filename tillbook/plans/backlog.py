"""Daily backlog metrics for pending orders, which are excluded from revenue."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import ratio, total
from tillbook.functions.statuses import PENDING, STATUS_ALIASES
from tillbook.operators.ordering import to_ordered_report
from tillbook.operators.reshape import union_all
from tillbook.plans.cleaning import standardize_orders


def pending_backlog(raw_orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return end-of-day backlog size, value, inflow, outflow and age for each day with new rows.

    An order's state is its highest-numbered change to date, falling back to its most recently
    received export row. Rows without an order ID are ignored, and amounts are not imputed. Age is
    measured from an order's first row, even if the order was resolved in between.

    Totals are running sums of deltas, which avoids one row per order per pending day. An order is
    added on the day it becomes pending and subtracted on the day it changes.
    """
    day = F.col("report_date")
    running_window = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    pending_count = F.sum(F.col("entered") - F.col("resolved")).over(running_window)
    total_age_days = pending_count * F.unix_date(day) - F.sum("first_days").over(
        running_window
    )
    return to_ordered_report(
        _daily_movements(_daily_states(raw_orders, changes)), [day]
    ).select(
        day,
        pending_count.alias("pending_orders"),
        F.sum("amount").over(running_window).alias("pending_amount"),
        "entered",
        "resolved",
        ratio(total_age_days, pending_count).alias("mean_age_days"),
    )


def _daily_states(raw_orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each order's state ``before`` and ``after`` every day on which it received a row.

    Rows are reduced to one per order and day before the window, which bounds the partition size
    of a skewed order ID by the number of days.
    """
    events = standardize_orders(union_all([raw_orders, changes])).dropna(
        subset=["order_id"]
    )
    day = F.col("received_at").cast("date").alias("report_date")
    window = Window.partitionBy("order_id").orderBy("report_date")
    prior_window, running_window = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    return (
        events.select("order_id", day, _state().alias("state"))
        .groupBy("order_id", "report_date")
        .agg(F.max("state").alias("state"))
        .select(
            "report_date",
            F.max("state").over(prior_window).alias("before"),
            F.max("state").over(running_window).alias("after"),
            F.unix_date(F.first("report_date").over(running_window)).alias("first_day"),
        )
    )


def _state() -> Column:
    """Build a sortable struct whose maximum is the order's current state.

    Ties on change number and arrival time go to the alphabetically first status, then the lowest
    amount.
    """
    return F.struct(
        "change_no",
        "received_at",
        F.array_position(
            F.lit(sorted(STATUS_ALIASES, reverse=True)), F.col("status")
        ).alias("rank"),
        (-F.col("amount")).alias("negated_amount"),
        (F.col("status") == PENDING).alias("is_pending"),
    )


def _daily_movements(states: DataFrame) -> DataFrame:
    """Aggregate daily backlog inflow and outflow, and the net change in each summed measure."""
    is_pending = F.col("after.is_pending")
    was_pending = F.coalesce("before.is_pending", F.lit(False))
    added_amount = total(-F.col("after.negated_amount"), where=is_pending)
    removed_amount = total(-F.col("before.negated_amount"), where=was_pending)
    first_days_delta = total("first_day", where=is_pending) - total(
        "first_day", where=was_pending
    )
    return states.groupBy("report_date").agg(
        F.count_if(is_pending & ~was_pending).alias("entered"),
        F.count_if(was_pending & ~is_pending).alias("resolved"),
        (added_amount - removed_amount).alias("amount"),
        first_days_delta.alias("first_days"),
    )
