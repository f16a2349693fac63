"""Tests that sketches and samples match exact results within their documented error bounds."""

import math
from collections import Counter

import pandas as pd
import pytest

from tests.awkward_shop import make_edge_case_tables
from tests.support import run_reference_sql, collect_tuples, write_shop
from tillbook.queries import approximate


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, sample_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return f"{sample_dir}/sf0.01"
    tables = make_edge_case_tables() if request.param == "awkward" else {}
    return write_shop(tmp_path_factory.mktemp(request.param), **tables)


def is_near_rank(
    estimate: float, values: pd.Series, quantile: float, rank_error: float
) -> bool:
    sorted_values, size = sorted(values), len(values)
    min_rank = max(math.floor((quantile - rank_error) * size), 1)
    max_rank = min(math.ceil((quantile + rank_error) * size + 1), size)
    return (
        sorted_values[min_rank - 1] - 1e-9
        <= estimate
        <= sorted_values[max_rank - 1] * (1 + 1e-12) + 1e-9
    )


def test_approx_medians_are_within_one_percent_rank_error(spark, data_dir):
    orders = (
        run_reference_sql("stream_order_intake", data_dir)
        .to_pandas()
        .dropna(subset="amount")
    )
    amounts = dict(list(orders.groupby("product").amount))
    if len(orders):
        amounts[None] = orders.amount
    medians = collect_tuples(approximate.approx_product_medians(spark, data_dir))
    assert Counter(row[:2] for row in medians) == Counter(
        (k, len(v)) for k, v in amounts.items()
    )
    assert all(
        is_near_rank(median, amounts[product], 0.5, 0.01)
        for product, _, median in medians
    )


def test_approx_spend_quantiles_are_within_half_percent_rank_error(spark, data_dir):
    customer_spend = (
        run_reference_sql("customer_spend", data_dir)
        .to_pandas()
        .dropna(subset="customer_id")
    )
    spend_by_region = dict(list(customer_spend.groupby("region").total_spend))
    quantiles = collect_tuples(approximate.approx_spend_quantiles(spark, data_dir))
    assert len(quantiles) == 5 * len(spend_by_region)
    for region, percentile, customer_count, estimate in quantiles:
        assert customer_count == len(spend_by_region[region])
        assert is_near_rank(estimate, spend_by_region[region], percentile / 100, 0.005)


def test_merged_sketches_estimate_distinct_buyers_within_three_percent(spark, data_dir):
    row_counts, buyers = Counter(), {}
    for row in run_reference_sql("enriched_orders", data_dir).to_pylist():
        month = row["order_year_month"]
        if row["status"] == "completed" and month and row["customer_id"]:
            for period in (month, month[:4], "all"):
                for category in (row["category"] or "Unknown", None):
                    row_counts[period, category] += 1
                    buyers.setdefault((period, category), set()).add(row["customer_id"])
    estimates = collect_tuples(approximate.approx_distinct_buyers(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == row_counts
    assert all(
        row[3] == pytest.approx(len(buyers[row[:2]]), rel=0.03, abs=1)
        for row in estimates
    )


def test_frequent_keys_include_all_heavy_hitters_and_no_rare_keys(spark, data_dir):
    orders = run_reference_sql("clean_orders", data_dir)
    order_count = orders.num_rows
    exact_counts = Counter(
        (column, value)
        for column in ("customer_id", "product")
        for value in orders[column].drop_null().to_pylist()
    )
    estimates = collect_tuples(approximate.frequent_order_keys(spark, data_dir))
    frequent_keys = {
        key for key, count in exact_counts.items() if count >= 0.005 * order_count
    }
    assert frequent_keys <= {row[:2] for row in estimates}
    for column, value, estimate, total_rows in estimates:
        assert (
            total_rows == order_count
            and exact_counts[column, value] >= 0.004 * order_count
        )
        assert abs(estimate - exact_counts[column, value]) <= 0.001 * order_count


def test_stratified_sample_covers_all_strata_and_is_representative(spark, data_dir):
    orders = run_reference_sql("clean_orders", data_dir).drop_columns("received_at")
    population = Counter(tuple(row.values()) for row in orders.to_pylist())
    sample = collect_tuples(approximate.stratified_order_sample(spark, data_dir))
    assert Counter(row[:7] for row in sample) <= population

    stratum_sizes = Counter(row[5:7] for row in population.elements())
    quotas = {stratum: math.ceil(size / 50) for stratum, size in stratum_sizes.items()}
    assert Counter(row[5:7] for row in sample) == quotas
    assert all(row[7] == stratum_sizes[row[5:7]] for row in sample)

    for key_fn in (
        lambda row: row[1],
        lambda row: row[2],
        lambda row: row[4] and row[4].day,
    ):
        error = Counter(map(key_fn, population.elements()))
        for row in sample:
            error[key_fn(row)] -= row[8]
        assert max(map(abs, error.values()), default=0) * len(
            sample
        ) ** 0.5 <= 2.5 * len(orders)
