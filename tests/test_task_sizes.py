"""Per-customer aggregations scale task count, not task size, with order volume."""

import pytest

from tests.support import (
    assert_same_table,
    make_skewed_orders,
    make_order,
    collect_tuples,
    measure_job_metrics,
    write_shop,
)
from tillbook.models.customer_outlook import buyer_snapshots
from tillbook.operators import joins, sizes
from tillbook.queries import all_queries
from tillbook.queries.shop import Shop

QUERIES = [
    "revenue_cube",
    "churn_prediction",
    "future_spend_prediction",
]


@pytest.mark.parametrize("query", QUERIES)
def test_task_count_scales_with_input_size(spark, tmp_path, monkeypatch, query):
    data_dir = write_shop(tmp_path, raw_orders=make_skewed_orders(3000))
    input_bytes = sum(
        file.stat().st_size for file in (tmp_path / "raw_orders.parquet").iterdir()
    )
    monkeypatch.setattr(
        sizes, "_STORED_BYTES_PER_TASK", input_bytes // 40, raising=False
    )
    assert (
        measure_job_metrics(spark, lambda: all_queries()[query](spark, data_dir))[
            "most_tasks"
        ]
        >= 40
    )


def test_snapshots_are_not_reshuffled(spark, tmp_path):
    single_orders = [make_order(f"S{n}", f"B{n}") for n in range(3000)]
    orders = make_skewed_orders(3000) + single_orders
    data_dir = write_shop(tmp_path, files_per_table=3, raw_orders=orders)
    metrics = measure_job_metrics(
        spark, lambda: buyer_snapshots(Shop(spark, data_dir).stated_orders)
    )
    assert metrics["shuffleWriteRecords"] <= 1.05 * len(orders)


def test_splitting_hot_key_does_not_change_snapshots(any_spark, tmp_path, monkeypatch):
    # One file per order, so most splits contain no purchase. The cutoff is 1 October.
    orders = [
        make_order(order_date="2024-05-01", status="refunded"),
        make_order(order_date="2024-06-01", amount="0.1"),
        make_order(order_date="2024-09-21", amount="20.4"),
        make_order(order_date="2024-09-30", status="pending"),
        make_order(order_date="2024-10-02", amount=None),
        make_order(order_date="2024-12-31", amount="7"),
        make_order(order_date=None),
        make_order(customer_id="C2", status="cancelled"),
        make_order(customer_id=None),
    ]
    orders_df = Shop(
        any_spark, write_shop(tmp_path, len(orders), raw_orders=orders)
    ).stated_orders
    merged_snapshots = buyer_snapshots(orders_df)
    cutoff_snapshots = merged_snapshots.filter("lag = 0").drop(
        "lag", "recent_orders", "yearly_orders"
    )
    assert collect_tuples(cutoff_snapshots) == [("C1", 10, 1, 153, 4, 2, 20.5, 2, 7)]

    monkeypatch.setattr(joins, "_HOT_SHARE", 2.0)
    assert_same_table(merged_snapshots.toArrow(), buyer_snapshots(orders_df).toArrow())
