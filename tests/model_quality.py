"""Model evaluation metrics, computed without Spark against held-out ground truth."""

import numpy as np
import pandas as pd

from tests.support import run_reference_sql


def orders_and_days_after_cutoff(data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    """Return cleaned orders with unimputed amounts, and each order's days since the cutoff."""
    orders = run_reference_sql("stream_order_intake", data_dir).to_pandas(
        date_as_object=False
    )
    return orders, (orders.order_date - orders.order_date.max()).dt.days + 91


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Return the probability that a random positive outscores a random negative; ties count half."""
    scores = scores[labels.notna()]
    labels = labels.dropna().astype(bool)
    n_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2
    return u_statistic / (n_positives * (~labels).sum())


def spend_error_ratio(result: pd.DataFrame) -> float:
    """Return the RMSE of log spend relative to the best constant baseline."""
    actual = np.log1p(result.actual_spend.clip(lower=0))
    return np.sqrt(
        ((np.log1p(result.predicted_spend) - actual) ** 2).mean()
    ) / actual.std(ddof=0)


def unexplained_variance_ratio(result: pd.DataFrame) -> float:
    """Return the within-segment sum of squares divided by the total sum of squares."""
    features = np.log1p(result[["recency_days", "order_rows", "spend"]].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result.segment).transform("mean")
    return ((features - centroids) ** 2).sum().sum() / (features**2).sum().sum()


def forecast_error_ratio(result: pd.DataFrame, data_dir: str) -> float:
    """Return the backtest MAE relative to a naive forecast repeating the last training month."""
    backtest = result[result.role == "backtest"]
    trend = run_reference_sql("revenue_trend", data_dir).to_pandas()
    history = trend[trend.order_year_month < backtest.order_year_month.min()]
    naive_forecast = (
        history.sort_values("order_year_month").groupby("category").revenue.last()
    )
    naive_error = (
        (backtest.category.map(naive_forecast) - backtest.actual_revenue).abs().sum()
    )
    return (
        backtest.forecast_revenue - backtest.actual_revenue
    ).abs().sum() / naive_error


def amount_error_ratio(result: pd.DataFrame, data_dir: str) -> float:
    """Return the test MAE of log amounts relative to a per-product training median baseline."""
    orders, days_after = orders_and_days_after_cutoff(data_dir)
    train_df = orders[(orders.amount > 0) & ~(days_after > 0)]
    test_df = result.dropna(subset="stated_amount")
    medians = test_df["product"].map(train_df.groupby("product").amount.median())
    baseline = medians.fillna(train_df.amount.median())
    baseline_error = np.log(baseline / test_df.stated_amount).abs().mean()
    return (
        np.log(test_df.predicted_amount / test_df.stated_amount).abs().mean()
        / baseline_error
    )


def purchases_around_cutoff(data_dir: str) -> tuple[pd.Series, pd.Series]:
    """Return the sets of catalogue products each customer bought up to and after the cutoff."""
    orders, days_after = orders_and_days_after_cutoff(data_dir)
    catalogue_products = run_reference_sql("product_performance", data_dir)[
        "product_name"
    ].to_pylist()
    is_purchase = (orders.status == "completed") & orders["product"].isin(
        catalogue_products
    )
    return tuple(
        orders[is_purchase & in_period].groupby("customer_id")["product"].agg(set)
        for in_period in (days_after <= 0, days_after > 0)
    )


def count_recommendation_hits(result: pd.DataFrame, data_dir: str) -> tuple[int, int]:
    """Count customers with a post-cutoff hit for the model and a top-five best-seller baseline."""
    past_purchases, future_purchases = purchases_around_cutoff(data_dir)
    best_sellers = past_purchases.explode().value_counts().index.tolist()
    recommended = result.groupby("customer_id")["product"].agg(set)
    hits = baseline_hits = 0
    for customer_id in past_purchases.index.intersection(future_purchases.index):
        purchased = past_purchases[customer_id]
        baseline = [
            name for name in best_sellers[: len(purchased) + 5] if name not in purchased
        ][:5]
        hits += bool(future_purchases[customer_id] & recommended[customer_id])
        baseline_hits += bool(future_purchases[customer_id] & set(baseline))
    return hits, baseline_hits


def category_accuracy(result: pd.DataFrame) -> float:
    held_out = result.dropna(subset="known_category")
    return (held_out.predicted_category == held_out.known_category).mean()
