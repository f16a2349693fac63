"""Time-based train/test split that holds out the most recent days for evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import CHURN_DAYS

# The shortest period in which an active customer can churn.
HORIZON_DAYS = CHURN_DAYS + 1


def cutoff_date(orders: DataFrame, horizon_days: int = HORIZON_DAYS) -> Column:
    """Return the last training date as a constant column, or null if no order has a date."""
    max_order_date = orders.agg(F.max("order_date")).first()[0]
    return F.date_sub(F.lit(max_order_date).cast("date"), horizon_days)
