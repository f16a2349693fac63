"""Customer analytics: spend, retention, churn and account linking."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.parallel import run_concurrently
from tillbook.plans import accounts, churn, customers
from tillbook.queries.shop import Shop, cast_output_types


def regional_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by spend per region and month, with their previous month's rank."""
    shop = Shop(spark, data_dir)
    known_customers = shop.customers_with("name", "region")
    return cast_output_types(
        customers.regional_top_customers(shop.orders, known_customers, shop.catalogue)
    )


def churn_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn rate by region, with churned customers' spend and the count with a valid email."""
    shop = Shop(spark, data_dir)
    known_customers = shop.customers_with("region", "is_valid_email")
    return cast_output_types(churn.churn_by_region(shop.orders, known_customers))


def churn_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, reactivated and newly churned customers at each month end."""
    shop = Shop(spark, data_dir)
    return cast_output_types(churn.churn_history(shop.stated_orders, shop.customers))


def return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate repurchase probability within N days by region, to validate the churn threshold."""
    shop = Shop(spark, data_dir)
    return cast_output_types(
        churn.return_curve(shop.stated_orders, shop.customers_with("region"))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer counts and revenue for each monthly signup cohort in each subsequent month."""
    shop = Shop(spark, data_dir)
    return cast_output_types(
        customers.cohort_retention(shop.orders, shop.customers_with("signup_date"))
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    return cast_output_types(
        customers.rfm_scores(customers.buyer_measures(Shop(spark, data_dir).orders))
    )


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's time to first purchase, intervals between purchases and reactivations."""
    shop = Shop(spark, data_dir)
    known_customers = shop.customers_with("signup_date")
    return cast_output_types(
        customers.purchase_intervals(shop.stated_orders, known_customers)
    )


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure revenue concentration across A, B and C customer tiers (ABC analysis)."""
    return cast_output_types(
        customers.spend_concentration(Shop(spark, data_dir).customer_summary)
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs into connected components linked by shared email addresses."""
    return accounts.linked_accounts(Shop(spark, data_dir).customer_versions)


def linked_account_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend and churn for each group of linked accounts."""
    shop = Shop(spark, data_dir)
    account_groups, orders = run_concurrently(
        spark,
        lambda: accounts.linked_accounts(shop.customer_versions),
        lambda: shop.orders,
    )
    known_customers = shop.customers_with("signup_date", "row_order")
    return cast_output_types(
        accounts.linked_account_spend(account_groups, orders, known_customers)
    )
