"""Revenue analyses beyond the published reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import month_label, month_number, or_undated
from tillbook.functions.money import ratio, total
from tillbook.functions.statuses import (
    CANCELLED,
    COMPLETED,
    PENDING,
    REFUNDED,
    is_cancelled_or_refunded,
)
from tillbook.operators.imputation import MedianFills
from tillbook.operators.reshape import constant_rows, fill_series, union_all
from tillbook.operators.sizes import repartition_by_size
from tillbook.plans.cleaning import (
    filter_completed,
    filter_dated,
    is_unrecoverable,
    standardize_orders,
)
from tillbook.plans.enrichment import (
    with_category_weights,
    with_listing_weights,
    with_customer_fields,
)
from tillbook.sources.scratch import materialize


def revenue_cube(
    orders: DataFrame, customers: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Build a cube of completed revenue, orders and distinct buyers by month, region and category.

    A null dimension means all values. Flagging each customer's first cell per month, per category
    and overall replaces distinct buyer counts with plain counts. Each customer has one region, so
    the counts are additive across regions.

    There are nearly as many cells as orders, so they are aggregated and flagged in size-bounded
    partitions rather than in the scan stage.
    """
    month = "order_year_month"
    region = "region"
    category = "category"
    sum_exprs = [
        total(name).alias(name) for name in ("total_revenue", "number_of_orders")
    ]
    sales = with_category_weights(filter_completed(orders), catalogue).select(
        "customer_id",
        or_undated(F.col(month)).alias(month),
        category,
        F.col("revenue").alias("total_revenue"),
        F.when(F.isnotnull("order_id"), F.col("listings")).alias("number_of_orders"),
    )
    cell_keys = ("customer_id", month, category)
    cells = repartition_by_size(sales, *cell_keys).groupBy(*cell_keys).agg(*sum_exprs)
    # Partition by the null-safe join keys so the join and the windows share one shuffle.
    join_keys = F.coalesce("customer_id", F.lit("")), F.isnull("customer_id")
    customer_window = Window.partitionBy(*join_keys)
    prev_month, prev_category = (
        F.lag(dim).over(customer_window.orderBy(dim)) for dim in (month, category)
    )
    first_row_flags = {
        "in_cell": F.lit(True),
        "in_month": ~prev_month.eqNullSafe(F.col(month)),
        "in_category": ~prev_category.eqNullSafe(F.col(category)),
        "overall": prev_month.isNull(),
    }
    has_customer_id = F.isnotnull("customer_id")
    base_totals = (
        with_customer_fields(repartition_by_size(cells, *join_keys), customers)
        .withColumns(first_row_flags)
        .groupBy(month, region, category)
        .agg(
            *sum_exprs,
            *[
                F.count_if(has_customer_id & F.col(name)).alias(name)
                for name in first_row_flags
            ],
        )
    )
    buyer_count = F.array(*map(F.sum, first_row_flags))[
        2 * F.grouping(month) + F.grouping(category)
    ]
    cube = base_totals.cube(month, region, category).agg(
        *sum_exprs, buyer_count.alias("buyers")
    )
    empty_grand_total = constant_rows(
        orders.sparkSession, [{"buyers": 0}], "buyers bigint"
    )
    return (
        union_all([cube, empty_grand_total])
        .groupBy(month, region, category)
        .agg(*sum_exprs, F.sum("buyers").alias("buyers"))
    )


def category_months(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return completed ``revenue`` by category and ``month`` index, gap-filled over the full range."""
    summary = (
        with_category_weights(filter_completed(orders), catalogue)
        .groupBy("category", month_number(F.col("order_date")).alias("month"))
        .agg(total("revenue").alias("revenue"))
    )
    summary = materialize(summary, "category-months").dropna(subset=["month"])
    first_month, last_month = (
        summary.agg(agg_fn("month")).scalar() for agg_fn in (F.min, F.max)
    )
    return fill_series(
        summary, "category", "month", first_month, last_month, ["revenue"]
    )


def revenue_trend(monthly: DataFrame) -> DataFrame:
    """Add month-over-month and year-over-year growth and YTD revenue to :func:`category_months`."""
    revenue = F.col("revenue")
    category_window = Window.partitionBy("category").orderBy("month")
    ytd_window = Window.partitionBy("category", F.floor(F.col("month") / 12)).orderBy(
        "month"
    )

    def compute_growth(lag_months: int) -> Column:
        prev_revenue = F.lag(revenue, lag_months).over(category_window)
        return ratio(revenue - prev_revenue, prev_revenue)

    return monthly.select(
        "category",
        month_label(F.col("month")).alias("order_year_month"),
        revenue,
        compute_growth(1).alias("month_growth"),
        compute_growth(12).alias("year_growth"),
        F.sum(revenue).over(ytd_window).alias("year_to_date"),
    )


def revenue_bridge(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Decompose each month's revenue change from the previous calendar month.

    For products sold in both months, ``volume_effect`` is the change in order count valued at the
    previous average amount, and ``price_effect`` is the remainder. Other products contribute to
    ``gained_products`` or ``lost_products``. The four components sum exactly to the total change.
    """
    month = F.col("month")
    prev_revenue = F.col("before")
    revenue = F.col("after")
    product_months = (
        with_listing_weights(filter_dated(filter_completed(orders)), catalogue)
        .groupBy("product", month_number(F.col("order_date")).alias("month"))
        .agg(total("revenue").alias("after"), F.sum("listings").alias("orders_after"))
    )
    product_months = materialize(product_months, "product-months")
    lagged_months = product_months.filter(
        month < product_months.agg(F.max(month)).scalar()
    ).select(
        "product",
        (month + 1).alias("month"),
        revenue.alias("before"),
        F.col("orders_after").alias("orders_before"),
    )
    sum_columns = ("before", "orders_before", "after", "orders_after")
    revenue_at_prev_prices = (
        prev_revenue * F.col("orders_after") / F.col("orders_before")
    )
    return (
        union_all([product_months, lagged_months])
        .groupBy("product", month)
        .agg(*[F.sum(name).alias(name) for name in sum_columns])
        .groupBy(month_label(month).alias("order_year_month"))
        .agg(
            total(prev_revenue).alias("previous_revenue"),
            total(revenue_at_prev_prices - prev_revenue).alias("volume_effect"),
            total(revenue - revenue_at_prev_prices).alias("price_effect"),
            total(revenue, where=prev_revenue.isNull()).alias("gained_products"),
            total(-prev_revenue, where=revenue.isNull()).alias("lost_products"),
            total(revenue).alias("revenue"),
        )
    )


def late_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate completed orders by order month and arrival delay in calendar months."""
    months_late = month_number(F.col("received_at")) - month_number(F.col("order_date"))
    arrivals = (
        filter_dated(filter_completed(orders))
        .groupBy("order_year_month", months_late.alias("months_late"))
        .agg(F.count("*").alias("order_rows"), total("amount").alias("revenue"))
    )
    month_window = Window.partitionBy("order_year_month")
    cumulative_window = month_window.orderBy("months_late")
    return arrivals.withColumns(
        {
            "revenue_so_far": F.sum("revenue").over(cumulative_window),
            "share_so_far": F.sum("order_rows").over(cumulative_window)
            / F.sum("order_rows").over(month_window),
        }
    )


def status_mix(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return status counts, loss rate, and pending and lost amounts by month and category."""
    status = F.col("status")
    lost_rows = total("listings", where=is_cancelled_or_refunded())
    return (
        with_category_weights(orders, catalogue)
        .groupBy(
            or_undated(F.col("order_year_month")).alias("order_year_month"), "category"
        )
        .agg(
            *[
                total("listings", where=status == name).alias(f"{name}_rows")
                for name in (COMPLETED, PENDING, CANCELLED, REFUNDED)
            ],
            ratio(lost_rows, total("listings", where=status != PENDING)).alias(
                "loss_rate"
            ),
            total("revenue", where=status == PENDING).alias("pending_amount"),
            total("revenue", where=is_cancelled_or_refunded()).alias("lost_amount"),
        )
    )


def revenue_reconciliation(
    raw_orders: DataFrame, fills: MedianFills, catalogue: DataFrame
) -> DataFrame:
    """Reconcile completed row counts and amounts at each stage from raw export to monthly report.

    ``raw - dropped = stated``, ``stated + product_filled + global_filled = clean``, and
    ``clean + catalogue_repeats = undated + monthly``.
    """
    is_recoverable = F.col("is_kept")
    has_amount = F.col("is_stated")
    has_date = F.col("is_dated")
    grouped_orders = (
        filter_completed(standardize_orders(raw_orders))
        .groupBy(
            "product",
            (~is_unrecoverable()).alias("is_kept"),
            F.col("amount").isNotNull().alias("is_stated"),
            F.col("order_date").isNotNull().alias("is_dated"),
        )
        .agg(F.count("*").alias("rows"), F.sum("amount").alias("stated"))
        .join(fills.by_group, "product", "left")
        .withColumn(
            "fill", F.when(~has_amount, F.coalesce("median", fills.overall_column()))
        )
        .withColumn("amount", F.coalesce("stated", F.col("fill") * F.col("rows")))
    )
    rows, raw_amount, amount, revenue = map(
        F.col, ("rows", "stated", "amount", "revenue")
    )
    enriched_rows = rows * F.col("listings")
    is_imputed = is_recoverable & F.col("fill").isNotNull()
    stages = {
        "raw": (F.lit(True), rows, raw_amount),
        "dropped": (~is_recoverable, rows, raw_amount),
        "stated": (is_recoverable & has_amount, rows, amount),
        "product_filled": (is_imputed & F.col("median").isNotNull(), rows, amount),
        "global_filled": (is_imputed & F.col("median").isNull(), rows, amount),
        "clean": (is_recoverable, rows, amount),
        "catalogue_repeats": (is_recoverable, enriched_rows - rows, revenue - amount),
        "undated": (is_recoverable & ~has_date, enriched_rows, revenue),
        "monthly": (is_recoverable & has_date, enriched_rows, revenue),
    }
    stage_structs = [
        F.struct(
            F.lit(stage).alias("stage"),
            total(count_expr, condition).alias("order_rows"),
            total(amount_expr, condition).alias("amount"),
        )
        for stage, (condition, count_expr, amount_expr) in stages.items()
    ]
    totals = with_listing_weights(grouped_orders, catalogue).agg(
        F.array(*stage_structs).alias("lines")
    )
    return totals.select(F.inline("lines"))
