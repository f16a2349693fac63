"""Test suggested data repairs and revenue analyses against hand-computed synthetic cases."""

from datetime import date, datetime

import pytest

from tests.support import make_customer, make_order, collect_tuples, write_shop
from tillbook.queries import buyers, data_quality, loading, sales


def test_date_is_flagged_only_if_day_month_swap_explains_received_at(spark, tmp_path):
    cases = {
        "early": ("2024-05-03", datetime(2024, 3, 5, 9)),
        "late": ("2024-03-05", datetime(2024, 5, 4, 9)),
        "on time": ("2024-03-05", datetime(2024, 3, 5, 9)),
        "just late": ("2024-03-05", datetime(2024, 5, 20, 9)),
        "no month": ("2024-03-25", datetime(2024, 1, 1, 9)),
    }
    rows = [
        make_order(order_id, order_date=day, received_at=ts)
        for order_id, (day, ts) in cases.items()
    ]
    flagged_df = data_quality.swapped_order_dates(
        spark, write_shop(tmp_path, raw_orders=rows)
    )
    assert sorted(
        collect_tuples(flagged_df, "order_id", "likely_date", "is_certain")
    ) == [
        ("early", date(2024, 3, 5), True),
        ("late", date(2024, 5, 3), False),
    ]


def test_orphan_customer_ids_are_classified_by_cause(spark, tmp_path):
    data_dir = write_shop(
        tmp_path,
        raw_orders=[
            make_order(customer_id=raw_id)
            for raw_id in ("C010", " c10", "C1", "d7", "NEW", None)
        ],
        raw_customers=[
            make_customer(1, "C010"),
            make_customer(2, "D7"),
            make_customer(3, "D07"),
        ],
        customer_updates=[make_customer(1, "NEW"), make_customer(2, "NEW")],
    )
    orphans_df = data_quality.orphan_customer_ids(spark, data_dir)
    assert sorted(
        collect_tuples(orphans_df, "customer_id", "cause", "suggested_id")
    ) == [
        (" c10", "mangled", "C010"),
        ("C1", "unknown", None),
        ("NEW", "not_yet_exported", None),
        ("d7", "ambiguous", None),
    ]


def test_golden_record_backfills_only_missing_or_invalid_fields(spark, tmp_path):
    versions = [
        make_customer(
            1,
            name="First",
            email="a@x.example",
            region="West",
            signup_date="2020-01-01",
        ),
        make_customer(
            2, name="Second", email=None, region="East", signup_date="2021-01-01"
        ),
        make_customer(
            3, name="Third", email="broken", region=" ", signup_date="2022-01-01"
        ),
    ]
    golden_df = data_quality.best_known_customers(
        spark, write_shop(tmp_path, raw_customers=versions)
    )
    assert collect_tuples(golden_df) == [
        ("C1", "Third", "a@x.example", "East", date(2020, 1, 1), 3, "email,region")
    ]


def test_adjusted_revenue_does_not_double_count_deductions(spark, tmp_path):
    rows = [
        make_order("O1"),
        make_order(None),
        make_order(None),
        *[make_order("O2", amount="1000")] * 2,
    ]
    duplicate_products = [("P1", "Lamp", "Lighting", "10")] * 2
    data_dir = write_shop(tmp_path, raw_orders=rows, raw_products=duplicate_products)
    assert collect_tuples(data_quality.adjusted_revenue(spark, data_dir)) == [
        ("2024-01", 4060, 2030, 1000, 990, 40)
    ]


def test_revenue_bridge_covers_months_with_and_without_sales(spark, tmp_path):
    sale_rows = [
        (1, "Lamp", 10),
        (1, "Desk", 50),
        (2, "Lamp", 12),
        (2, "Lamp", 12),
        (2, "Mug", 3),
    ]
    sale_rows.append((4, "Mug", 4))
    rows = [
        make_order(order_date=f"2024-{m}-1", product=name, amount=str(x))
        for m, name, x in sale_rows
    ]
    assert sorted(
        collect_tuples(
            sales.revenue_bridge(spark, write_shop(tmp_path, raw_orders=rows))
        )
    ) == [
        ("2024-01", 0, 0, 0, 60, 0, 60),
        ("2024-02", 60, 10, 4, 3, -50, 27),
        ("2024-03", 27, 0, 0, 0, -27, 0),
        ("2024-04", 0, 0, 0, 4, 0, 4),
    ]


def test_return_curve_right_censors_open_intervals(spark, tmp_path):
    purchases = [("C1", 1), ("C1", 11), ("C2", 1), ("C2", 31), ("C3", 26)]
    rows = [
        make_order(customer_id=customer_id, order_date=f"2024-01-{day}")
        for customer_id, day in purchases
    ]
    curve_df = buyers.return_curve(spark, write_shop(tmp_path, raw_orders=rows))
    assert sorted(collect_tuples(curve_df)) == [
        ("Unknown", 10, 3, 1, pytest.approx(1 / 3)),
        ("Unknown", 30, 1, 1, 1),
    ]


def test_order_update_restates_other_months_via_median_imputation(spark, tmp_path):
    rows = [
        make_order("O1", order_date="2024-01-05"),
        make_order("O2", amount="", order_date="2024-02-05"),
    ]
    order_update = (1, *make_order("O1", amount="30", order_date="2024-03-05"))
    data_dir = write_shop(tmp_path, raw_orders=rows, order_updates=[order_update])
    assert sorted(collect_tuples(loading.restate_revenue(spark, data_dir))) == [
        ("2024-01", 10, 0, -10, "removed"),
        ("2024-02", 10, 30, 20, "changed"),
        ("2024-03", 0, 30, 30, "added"),
    ]
