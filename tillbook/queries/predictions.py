"""Model-based queries on the shop's data. Predictions include held-out actuals for evaluation."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import (
    amounts,
    categories,
    customer_outlook,
    duplicates,
    forecast,
    loss_risk,
    price_index,
    recommendations,
    segments,
)
from tillbook.plans.cleaning import standardize_customers
from tillbook.plans.customers import buyer_measures
from tillbook.plans.revenue import category_months
from tillbook.queries.shop import Shop, cast_output_types


def monthly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly index of prices paid, controlling for changes in product mix."""
    return price_index.monthly_price_index(Shop(spark, data_dir).stated_orders)


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn for active customers as of 91 days before the end of the data."""
    snapshots = customer_outlook.buyer_snapshots(Shop(spark, data_dir).stated_orders)
    return cast_output_types(customer_outlook.predict_churn(snapshots))


def future_spend_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's predicted and actual spend for the last 91 days of the data."""
    snapshots = customer_outlook.buyer_snapshots(Shop(spark, data_dir).stated_orders)
    return cast_output_types(customer_outlook.predict_spend(snapshots))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return cast_output_types(
        segments.segment_buyers(buyer_measures(Shop(spark, data_dir).orders))
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue per category for the next three months and backtest on the last three."""
    shop = Shop(spark, data_dir)
    return forecast.forecast_revenue(category_months(shop.orders, shop.catalogue))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unpurchased products per buyer as of 91 days before the end of the data."""
    shop = Shop(spark, data_dir)
    return cast_output_types(
        recommendations.recommend_products(shop.stated_orders, shop.catalogue)
    )


def category_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a category for each unlisted, misspelt or uncategorised product name."""
    shop = Shop(spark, data_dir)
    return categories.infer_categories(shop.stated_orders, shop.catalogue)


def learned_amount_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing amounts from product, list price, customer and date."""
    shop = Shop(spark, data_dir)
    return cast_output_types(
        amounts.predict_amounts(shop.stated_orders, shop.catalogue)
    )


def order_loss_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of cancellation or refund for each order in the last 91 days."""
    shop = Shop(spark, data_dir)
    return cast_output_types(
        loss_risk.predict_order_loss(shop.stated_orders, shop.catalogue, shop.fills)
    )


def probable_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probable duplicate accounts with different emails across both customer exports."""
    shop = Shop(spark, data_dir)
    exports = shop.raw("raw_customers").unionByName(shop.raw("customer_updates"))
    return duplicates.find_probable_duplicates(standardize_customers(exports))
