"""Model tests covering holdout accuracy, data leakage and edge-case input."""

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import model_quality as quality
from tests.awkward_shop import make_edge_case_tables, make_tables_with_missing_values
from tests.support import (
    assert_same_table,
    make_customer,
    run_reference_sql,
    make_df,
    make_order,
    collect_tuples,
    write_shop,
)
from tillbook.models import amounts, customer_outlook, loss_risk
from tillbook.models.categories import infer_categories
from tillbook.models.duplicates import find_probable_duplicates
from tillbook.models.forecast import forecast_revenue
from tillbook.models.holdout import cutoff_date
from tillbook.models.price_index import monthly_price_index
from tillbook.models.recommendations import recommend_products
from tillbook.models.segments import segment_buyers
from tillbook.plans.cleaning import standardize_customers, stated_orders
from tillbook.plans.customers import buyer_measures
from tillbook.plans.enrichment import clean_catalogue
from tillbook.queries import all_queries, predictions
from tillbook.queries.shop import Shop

MODELS = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ == predictions.__name__
}
SHOPS = ("sample", "awkward", "without_values", "one_order", "empty")


@pytest.fixture(scope="module")
def shops(sample_dir, tmp_path_factory) -> dict[str, str]:
    tables = {
        "awkward": make_edge_case_tables(),
        "without_values": make_tables_with_missing_values(),
        "one_order": {"raw_orders": [make_order()]},
        "empty": {},
    }
    data_dirs = {
        name: write_shop(tmp_path_factory.mktemp(name), **tables[name])
        for name in tables
    }
    return {"sample": f"{sample_dir}/sf0.01", **data_dirs}


@pytest.fixture(scope="module")
def result(spark, large_spark, shops):
    """Run every model on every shop concurrently and yield a function that looks up a result."""

    def run_model(model: str, shop: str) -> pd.DataFrame:
        session = large_spark if shop == "awkward" else spark
        return MODELS[model](session, shops[shop]).toArrow().to_pandas()

    with ThreadPoolExecutor(6) as pool:
        futures = {
            (name, shop): pool.submit(run_model, name, shop)
            for shop in shops
            for name in MODELS
        }
        yield lambda model, shop="sample": futures[model, shop].result()


def test_churn_prediction_meets_auc_threshold(result):
    df = result("churn_prediction")
    assert quality.roc_auc(df.churned, df.churn_probability) >= 0.65


def test_spend_prediction_beats_constant_baseline(result):
    assert quality.spend_error_ratio(result("future_spend_prediction")) <= 0.9


def test_five_segments_explain_most_of_the_variance(result):
    df = result("customer_segments")
    assert set(df.segment) == {1, 2, 3, 4, 5}
    assert quality.unexplained_variance_ratio(df) <= 0.35


def test_forecast_beats_last_month_baseline(spark, sample_dir):
    df = (
        predictions.revenue_forecast(spark, f"{sample_dir}/sf0.1").toArrow().to_pandas()
    )
    assert quality.forecast_error_ratio(df, f"{sample_dir}/sf0.1") < 1


def test_recommendations_beat_popularity_baseline(result, shops):
    df = result("product_recommendations")
    hits, baseline_hits = quality.count_recommendation_hits(df, shops["sample"])
    assert hits > 1.2 * baseline_hits


def test_category_inference_meets_holdout_accuracy_threshold(result):
    assert quality.category_accuracy(result("category_inference")) >= 0.8


def test_amount_imputation_beats_product_median_baseline(result, shops):
    assert (
        quality.amount_error_ratio(result("learned_amount_imputation"), shops["sample"])
        <= 0.9
    )


def test_order_loss_risk_meets_auc_threshold(result):
    df = result("order_loss_risk")
    assert quality.roc_auc(df.lost, df.loss_probability) >= 0.62


@pytest.mark.parametrize("shop", SHOPS)
def test_churn_and_spend_predictions_cover_eligible_buyers_at_cutoff(
    result, shops, shop
):
    orders, days_after = quality.orders_and_days_after_cutoff(shops[shop])
    completed_orders = orders.assign(days=days_after)[orders.status == "completed"]
    pre_cutoff = completed_orders[completed_orders.days <= 0].groupby("customer_id")
    post_cutoff = completed_orders[completed_orders.days > 0].groupby("customer_id")

    churn = result("churn_prediction", shop)
    assert set(zip(churn.customer_id, churn.recency_days, churn.churned)) == {
        (customer_id, -days, customer_id not in post_cutoff.groups)
        for customer_id, days in pre_cutoff.days.max().items()
        if days >= -90
    }
    assert churn.churn_probability.between(0, 1).all()

    spend = result("future_spend_prediction", shop).set_index("customer_id")
    assert spend.past_spend.to_dict() == pytest.approx(
        pre_cutoff.amount.sum().to_dict()
    )
    assert np.allclose(
        spend.actual_spend, post_cutoff.amount.sum().reindex(spend.index, fill_value=0)
    )
    assert spend.predicted_spend.between(0, 1e30).all()


@pytest.mark.parametrize("shop", SHOPS)
def test_loss_and_amount_predictions_cover_eligible_orders(result, shops, shop):
    orders, days_after = quality.orders_and_days_after_cutoff(shops[shop])
    risks = result("order_loss_risk", shop)
    assert len(risks) == (days_after > 0).sum()
    assert (
        risks.lost.isna().sum()
        == ((days_after > 0) & (orders.status == "pending")).sum()
    )
    assert risks.loss_probability.between(0, 1).all()

    imputed = result("learned_amount_imputation", shop).predicted_amount
    assert (
        len(imputed)
        == (orders.amount.isna() | ((orders.amount > 0) & (days_after > 0))).sum()
    )
    has_training_data = ((orders.amount > 0) & ~(days_after > 0)).any()
    assert (
        imputed.between(0, math.inf, inclusive="neither")
        if has_training_data
        else imputed.isna()
    ).all()


@pytest.mark.parametrize("shop", SHOPS)
def test_segments_and_forecasts_cover_their_input(result, shops, shop):
    segments = result("customer_segments", shop)
    assert len(segments) == run_reference_sql("rfm_scores", shops[shop]).num_rows
    assert segments.segment.between(1, 5).all()

    forecast = result("revenue_forecast", shop)
    categories = run_reference_sql("revenue_trend", shops[shop])["category"].to_pylist()
    assert forecast.category.value_counts().to_dict() == dict.fromkeys(categories, 6)
    assert forecast.forecast_revenue.between(0, 1e30).all()
    assert (forecast.actual_revenue.isna() == (forecast.role == "future")).all()


@pytest.mark.parametrize("shop", SHOPS)
def test_recommends_up_to_five_unpurchased_products_by_descending_score(
    result, shops, shop
):
    purchased, _ = quality.purchases_around_cutoff(shops[shop])
    catalogue = set(
        run_reference_sql("product_performance", shops[shop])[
            "product_name"
        ].to_pylist()
    )
    df = result("product_recommendations", shop).sort_values("position")
    assert set(df.customer_id) == {
        customer_id
        for customer_id, products in purchased.items()
        if products != catalogue
    }
    for customer_id, recommendations in df.groupby("customer_id"):
        candidates = catalogue - purchased[customer_id]
        assert recommendations.position.tolist() == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert (
            recommendations["product"].is_unique
            and set(recommendations["product"]) <= candidates
        )
        assert (
            recommendations.score.is_monotonic_decreasing
            and recommendations.score.between(0, 1).all()
        )


@pytest.mark.parametrize("shop", SHOPS)
def test_category_and_duplicate_predictions_have_valid_probabilities(result, shop):
    categories = result("category_inference", shop)
    has_catalogue = shop in ("sample", "awkward")
    assert categories["product"].is_unique
    assert (categories.confidence.between(0, 1) == has_catalogue).all()
    assert (categories.predicted_category.notna() == has_catalogue).all()

    duplicates = result("probable_duplicate_customers", shop)
    assert (
        duplicates.customer_id.is_unique
        and (duplicates.duplicate_of < duplicates.customer_id).all()
    )
    assert duplicates.probability.between(0.5, 1).all()


def predict_churn(orders, _catalogue):
    return customer_outlook.predict_churn(customer_outlook.buyer_snapshots(orders))


def predict_spend(orders, _catalogue):
    return customer_outlook.predict_spend(customer_outlook.buyer_snapshots(orders))


@pytest.mark.parametrize(
    "predict, truth",
    [
        (predict_churn, ["churned"]),
        (predict_spend, ["actual_spend"]),
        (recommend_products, []),
        (amounts.predict_amounts, ["stated_amount"]),
        (loss_risk.predict_order_loss, ["lost"]),
    ],
    ids=["churn", "spend", "recommendations", "amounts", "loss"],
)
def test_post_cutoff_outcomes_do_not_leak_into_predictions(
    spark, sample_dir, predict, truth
):
    shop = Shop(spark, f"{sample_dir}/sf0.001")
    orders = shop.stated_orders
    is_post_cutoff = F.col("order_date") > cutoff_date(orders)
    perturbed_status = F.when(is_post_cutoff, "refunded").otherwise(F.col("status"))
    perturbed_orders = orders.withColumn("status", perturbed_status)
    if predict is not loss_risk.predict_order_loss:
        perturbed_amount = (
            F.col("amount") * F.when(is_post_cutoff, 3).otherwise(1)
        ).cast("decimal(20,4)")
        perturbed_orders = perturbed_orders.withColumn("amount", perturbed_amount)
    assert_same_table(
        *[
            predict(df, shop.catalogue).drop(*truth).toArrow()
            for df in (orders, perturbed_orders)
        ]
    )


@pytest.mark.parametrize("shop", SHOPS)
def test_price_index_matches_least_squares_fit(result, shops, shop):
    orders, _ = quality.orders_and_days_after_cutoff(shops[shop])
    sales = orders[(orders.status == "completed") & (orders.amount > 0)]
    sales = sales.dropna(subset=["product", "order_year_month"])
    index = (
        result("monthly_price_index", shop).set_index("order_year_month").sort_index()
    )
    assert index.order_rows.to_dict() == sales.order_year_month.value_counts().to_dict()
    product_counts = sales.groupby("order_year_month")["product"].nunique()
    assert index.products.to_dict() == product_counts.to_dict()
    if len(sales):
        design = pd.get_dummies(sales.order_year_month, dtype=float).assign(
            log=np.log(sales.amount)
        )
        demeaned = (
            design - design.groupby(sales["product"]).transform("mean")
        ).to_numpy()
        month_effects = np.linalg.lstsq(demeaned[:, 1:-1], demeaned[:, -1])[0]
        assert index.price_index.tolist() == pytest.approx(
            [100, *100 * np.exp(month_effects)], rel=1e-9
        )


def test_price_index_chains_shared_products_and_is_null_for_disconnected_months(spark):
    sales = [("A", 1, 10), ("A", 2, 20), ("B", 2, 7), ("B", 5, 21)]
    sales += [("C", 3, 1), ("C", 4, 9), ("D", 6, 2)]
    rows = [
        make_order(product=p, order_date=f"2024-{month}-1", amount=str(x))
        for p, month, x in sales
    ]
    index = monthly_price_index(stated_orders(make_df(spark, "raw_orders", rows)))
    values = [
        value
        for (value,) in collect_tuples(index.orderBy("order_year_month"), "price_index")
    ]
    assert values == pytest.approx([100, 200, None, None, 600, None])


def test_forecast_fits_trend_and_seasonality_without_backtest_leakage(spark):
    def revenue(month: int) -> float:
        return (1000 + 10 * (month - 24240)) * (1.5 if month % 12 == 11 else 1)

    rows = [("Toys", month, revenue(month)) for month in range(24240, 24273)]
    rows += [("Toys", month, 1e9) for month in range(24273, 24276)]
    forecast = forecast_revenue(
        make_df(spark, "category string, month int, revenue double", rows)
    )
    backtest = collect_tuples(
        forecast.where("role = 'backtest'"), "order_year_month", "forecast_revenue"
    )
    expected = {
        "2022-10": revenue(24273),
        "2022-11": revenue(24274),
        "2022-12": revenue(24275),
    }
    assert dict(backtest) == pytest.approx(expected, rel=0.02)


def test_segments_are_independent_of_partitioning(spark, sample_dir):
    buyers = buyer_measures(Shop(spark, f"{sample_dir}/sf0.001").stated_orders)
    assert_same_table(
        *[segment_buyers(df).toArrow() for df in (buyers, buyers.repartition(7))]
    )


def test_category_inference_is_robust_to_case_and_typos(spark):
    products = [("Oak Lantern", "Lighting"), ("Tin Lantern", "Lighting")]
    products += [("Big Lantern", " LIGHTING"), ("Iron Kettle", "Kitchen")]
    products += [("Oak Tray", "Kitchen"), ("Tin Tray", "Kitchen")]
    catalogue = clean_catalogue(
        make_df(spark, "raw_products", [("P", *row, "1") for row in products])
    )
    expected = {
        "New Lantern 3": "Lighting",
        "NEW LATNERN": "Lighting",
        "Oak Ketle": "Kitchen",
    }
    orders = stated_orders(
        make_df(spark, "raw_orders", [make_order(product=name) for name in expected])
    )
    predicted = infer_categories(orders, catalogue)
    assert dict(collect_tuples(predicted, "product", "predicted_category")) == expected


def test_duplicate_detection_matches_names_and_ignores_placeholders(spark, sample_dir):
    # These customers are synthetic, as is the sample data they are injected into.
    injected_customers = [
        make_customer(0, "X1", "Odile Brumsworth", "odile77@a.example", "Ostrelle"),
        make_customer(0, "X2", "BRUMSWORTH, Odíle", "ob@b.example", None),
        make_customer(0, "X3", "Wendel Quarrytop", "wq@a.example", "Ylsmark"),
        make_customer(0, "X4", "Wendel Quarytop", "wendel@b.example", " ylsmark"),
        make_customer(0, "X5", "Hesper Noonday", "same@a.example"),
        make_customer(0, "X6", "Hesper Noonday", "same@a.example"),
        *[make_customer(0, f"XW{n}", "Walk In", None, "Ostrelle") for n in range(2000)],
    ]
    raw_customers = Shop(spark, f"{sample_dir}/sf0.01").raw("raw_customers")
    customer_versions = standardize_customers(
        raw_customers.union(make_df(spark, "raw_customers", injected_customers))
    )
    duplicates = find_probable_duplicates(customer_versions).where(
        F.col("customer_id").startswith("X")
    )
    assert sorted(
        collect_tuples(
            duplicates, "customer_id", "duplicate_of", "name_match", "also_agrees"
        )
    ) == [
        ("X2", "X1", "same", "nothing"),
        ("X4", "X3", "similar", "region"),
    ]


def test_duplicate_detection_recovers_linked_accounts_with_emails_masked(
    spark, sample_dir
):
    data_dir = f"{sample_dir}/sf0.01"
    groups = run_reference_sql("linked_accounts", data_dir).to_pandas()
    known_pairs = groups[
        (groups.group_size == 2) & (groups.customer_id != groups.group_id)
    ]
    masked_customers = (
        Shop(spark, data_dir).raw("raw_customers").withColumn("email", F.lit("hidden"))
    )
    duplicates = find_probable_duplicates(standardize_customers(masked_customers))
    predicted_pairs = set(collect_tuples(duplicates, "customer_id", "duplicate_of"))
    assert len(
        predicted_pairs & set(zip(known_pairs.customer_id, known_pairs.group_id))
    ) >= 0.6 * len(known_pairs)
    assert len(predicted_pairs) <= 0.1 * len(groups)
