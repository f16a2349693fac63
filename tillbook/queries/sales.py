"""Revenue, order status and product queries with more detail than the published reports."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans import backlog, changes, churn, products, revenue
from tillbook.queries.shop import Shop, cast_output_types


def late_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track revenue added by late-arriving orders to show when each month can be closed."""
    return cast_output_types(revenue.late_revenue(Shop(spark, data_dir).orders))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and buyers by month, region and category, with all subtotals."""
    shop = Shop(spark, data_dir)
    customers = shop.customers_with("region")
    return cast_output_types(
        revenue.revenue_cube(shop.orders, customers, shop.catalogue)
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly revenue per category, with growth and year-to-date totals."""
    shop = Shop(spark, data_dir)
    return cast_output_types(
        revenue.revenue_trend(revenue.category_months(shop.orders, shop.catalogue))
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's revenue change into volume, price, and products gained and lost."""
    shop = Shop(spark, data_dir)
    return cast_output_types(revenue.revenue_bridge(shop.orders, shop.catalogue))


def rolling_region_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue, rolling four-week revenue and active customers per region."""
    shop = Shop(spark, data_dir)
    customers = shop.customers_with("region")
    return cast_output_types(
        churn.rolling_region_activity(shop.orders, customers, shop.catalogue)
    )


def status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status per month and category, with the amount excluded from revenue."""
    shop = Shop(spark, data_dir)
    return cast_output_types(revenue.status_mix(shop.orders, shop.catalogue))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order status transitions in the change feed and their durations."""
    shop = Shop(spark, data_dir)
    return changes.status_transitions(shop.raw("raw_orders"), shop.raw("order_updates"))


def pending_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day backlog of pending orders: count, value, age, inflow and outflow."""
    shop = Shop(spark, data_dir)
    return cast_output_types(
        backlog.pending_backlog(shop.raw("raw_orders"), shop.raw("order_updates"))
    )


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every catalogue product by revenue within its category."""
    shop = Shop(spark, data_dir)
    return cast_output_types(
        products.product_performance(shop.stated_orders, shop.fills, shop.catalogue)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that customers buy on the same day, with confidence and lift."""
    shop = Shop(spark, data_dir)
    return products.products_bought_together(shop.stated_orders, shop.catalogue)
