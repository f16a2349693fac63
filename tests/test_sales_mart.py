"""Tests for sales mart dimensions, surrogate keys, idempotency and failure recovery."""

import random
from datetime import date, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.awkward_shop import make_edge_case_tables
from tests.support import (
    assert_same_table,
    make_customer,
    connect_duckdb,
    make_df,
    make_order,
    collect_tuples,
    write_shop,
)
from tillbook.jobs.sales_mart import SalesMart
from tillbook.operators.as_of import lookup_as_of
from tillbook.plans import mart as plans
from tillbook.queries.definitions import render_sql
from tillbook.queries.loading import load_sales_mart
from tillbook.queries.shop import Shop

NATURAL_KEYS = {
    "customer_key": ["customer_id", "valid_from"],
    "product_key": ["product"],
}


def assert_mart_matches_reference(actual: pa.Table, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(
        render_sql("SELECT * FROM orders_with_members")
    )
    assert_same_table(
        actual.drop_columns(list(NATURAL_KEYS)), pa.table(expected.arrow())
    )
    for key, natural_key in NATURAL_KEYS.items():
        distinct_counts = {
            len(actual.group_by(cols).aggregate([]))
            for cols in ([key], natural_key, [key, *natural_key])
        }
        assert len(distinct_counts) == 1 and actual[key].null_count == 0


@pytest.mark.parametrize("shop", ["sample", "awkward", "empty"])
def test_orders_join_to_correct_dimension_members(
    spark, large_spark, sample_dir, tmp_path, shop
):
    session, data_dir = {
        "sample": lambda: (spark, f"{sample_dir}/sf0.001"),
        "awkward": lambda: (
            large_spark,
            write_shop(tmp_path, 3, **make_edge_case_tables()),
        ),
        "empty": lambda: (spark, write_shop(tmp_path)),
    }[shop]()
    assert_mart_matches_reference(
        load_sales_mart(session, data_dir).toArrow(), data_dir
    )


def test_facts_are_rekeyed_and_surrogate_keys_stay_stable_across_retries(
    spark, tmp_path, monkeypatch
):
    order_dates = {
        "early": "2022-01-01",
        "eve": "2023-05-31",
        "on": "2023-06-01",
        "undated": None,
    }
    orders = [
        make_order(order_id, order_date=day) for order_id, day in order_dates.items()
    ]
    orders += [make_order("late", "C3"), make_order("guest", None, "Kite")]
    updates = [
        make_customer(1, region="East"),
        make_customer(2, region="South", signup_date="2023-06-01"),
        make_customer(3, "C3", region="West"),
    ]
    data_dir = write_shop(
        tmp_path,
        raw_orders=orders,
        raw_customers=[make_customer(1), make_customer(2, "C2")],
        raw_products=[
            ("P1", "Lamp", "Lighting", "10"),
            ("P2", "Desk", "Office", "100"),
        ],
        customer_updates=updates,
    )
    shop = Shop(spark, data_dir)

    def open_mart() -> SalesMart:
        return SalesMart(spark, str(tmp_path / "mart"))

    def read_customer_assignments() -> dict:
        return {
            row.order_id: (row.customer_key, row.region)
            for row in open_mart().read().collect()
        }

    open_mart().load(shop.orders, shop.customer_versions, shop.catalogue)
    initial = dict.fromkeys(order_dates, (2, "North")) | {
        "late": (4, "Unknown"),
        "guest": (1, "Unknown"),
    }
    assert read_customer_assignments() == initial
    assert sorted(
        collect_tuples(
            open_mart().products.read(), "product", "category", "is_placeholder"
        )
    ) == [
        ("Desk", "Office", False),
        ("Kite", "Unknown", True),
        ("Lamp", "Lighting", False),
    ]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(plans, "move_facts", lambda *_: 1 / 0)
        open_mart().apply_customer_updates(shop.raw("customer_updates"))
    assert read_customer_assignments() == initial

    for _ in range(2):
        open_mart().apply_customer_updates(shop.raw("customer_updates"))
        assert read_customer_assignments() == {
            "early": (2, "East"),
            "eve": (2, "East"),
            "on": (5, "South"),
            "undated": (5, "South"),
            "late": (6, "West"),
            "guest": (1, "Unknown"),
        }
        members = sorted(
            collect_tuples(open_mart().customers.read(), "customer_key", "customer_id")
        )
        assert members == [(1, None), (2, "C1"), (3, "C2"), (5, "C1"), (6, "C3")]
    with pytest.raises(FileExistsError):
        open_mart().load(shop.orders, shop.customer_versions, shop.catalogue)


def test_as_of_binary_search_matches_linear_scan(any_spark):
    calendar = [date(2024, 1, 1) + timedelta(days) for days in range(70)]
    version_counts = {None: 2, "one": 1, "three": 3, "even": 32, "odd": 33}
    start_dates = {
        key: sorted(random.Random(n).sample(calendar, n))
        for key, n in version_counts.items()
    }
    versions = [
        (key, day, n)
        for key, dates in start_dates.items()
        for n, day in enumerate(dates)
    ]
    facts = [
        (key, day) for key in [*start_dates, "unknown"] for day in [*calendar, None]
    ]

    def find_version_by_scan(key, day) -> int | None:
        candidates = [
            start for start in start_dates.get(key, []) if day is None or start <= day
        ]
        return max(len(candidates) - 1, 0) if key in start_dates else None

    result_df = lookup_as_of(
        make_df(any_spark, "key string, day date", facts),
        make_df(any_spark, "key string, valid_from date, number int", versions),
        "key",
        F.col("day"),
        "number",
    )
    expected = [(*fact, find_version_by_scan(*fact)) for fact in facts]
    assert sorted(collect_tuples(result_df), key=str) == sorted(expected, key=str)
