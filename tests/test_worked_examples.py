"""Boundary tests for each business rule, using small datasets with hand-calculated results."""

from datetime import date, timedelta

import pytest

from tests.support import (
    DEFAULT_RECEIVED_AT,
    make_customer,
    make_order,
    collect_tuples,
    write_shop,
)
from tillbook.queries import all_queries

LAMP = ("P1", "Lamp", "Lighting", "10")
DESK = ("P2", "Desk", "Office", "100")


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query: str, **tables) -> list[tuple]:
        return sorted(
            collect_tuples(all_queries()[query](spark, write_shop(tmp_path, **tables))),
            key=str,
        )

    return run_query


def make_sale(
    customer_id: str | None, day: str, amount: str | None = "10", **fields
) -> tuple:
    return make_order(customer_id=customer_id, order_date=day, amount=amount, **fields)


def test_customer_is_active_on_day_90_and_churned_on_day_91(run):
    # 30 April is 90 days after 31 January.
    orders = [
        make_sale("C1", "2024-01-31"),
        make_sale("C2", "2024-01-30"),
        make_sale("C2", "2024-05-10"),
    ]
    orders += [
        make_sale("GUEST", "2024-02-01"),
        make_sale("C1", "2024-05-20", status="cancelled"),
    ]
    customers = [make_customer(1), make_customer(2, "C2")]
    assert run("churn_history", raw_orders=orders, raw_customers=customers) == [
        ("2024-01", date(2024, 1, 31), 2, 2, 0, 0),
        ("2024-02", date(2024, 2, 29), 2, 0, 0, 0),
        ("2024-03", date(2024, 3, 31), 2, 0, 0, 0),
        ("2024-04", date(2024, 4, 30), 1, 0, 0, 1),
        ("2024-05", date(2024, 5, 20), 1, 0, 1, 1),
    ]


def test_cohort_retention_uses_calendar_months_and_includes_non_buyers(run):
    customers = [
        make_customer(n, f"C{n}", signup_date="2024-01-31") for n in range(1, 5)
    ]
    orders = [
        make_sale("C1", "2023-12-31"),
        make_sale("C1", "2024-01-01"),
        make_sale("C1", "2024-01-01"),
    ]
    orders += [make_sale("C1", "2024-03-01", "30"), make_sale("C2", "2024-03-31", "50")]
    assert run("cohort_retention", raw_orders=orders, raw_customers=customers) == [
        ("2024-01", 0, 4, 1, 0.25, 20, 5),
        ("2024-01", 2, 4, 2, 0.5, 80, 25),
    ]


def test_equal_values_get_equal_rfm_scores(run):
    orders = [
        make_sale("A", "2024-01-01"),
        make_sale("B", "2024-01-01", "20"),
        make_sale("C", "2024-01-06", "20"),
    ]
    orders += [make_sale("D", "2024-01-10", "25")] * 2 + [
        make_sale("E", "2024-01-11", status="pending")
    ]
    assert run("rfm_scores", raw_orders=orders) == [
        ("A", 10, 1, 10, 1, 1, 1),
        ("B", 10, 1, 20, 1, 1, 2),
        ("C", 5, 1, 20, 3, 1, 2),
        ("D", 1, 2, 50, 4, 4, 4),
    ]


def test_cube_subtotals_count_distinct_buyers(run):
    orders = [
        make_sale("C1", "2024-01-01"),
        make_sale("C1", "2024-01-02", "100", product="Desk"),
    ]
    orders += [
        make_sale("C1", "never", order_id=None),
        make_sale(None, "2024-01-03", "1"),
    ]
    cube = run(
        "revenue_cube",
        raw_orders=orders,
        raw_customers=[make_customer(1)],
        raw_products=[LAMP, DESK],
    )
    cells = {row[:3]: row[3:] for row in cube}
    assert len(cells) == len(cube) == 20
    assert cells[None, None, None] == (121, 3, 1)
    assert cells["2024-01", None, None] == (111, 3, 1)
    assert cells[None, "North", "Lighting"] == (20, 1, 1)
    assert cells[None, None, "Office"] == (100, 1, 1)
    assert cells["undated", "North", "Lighting"] == (10, 0, 1)
    assert cells[None, "Unknown", None] == (1, 1, 0)


def test_ranking_breaks_ties_by_id_and_reports_previous_rank_outside_top_ten(run):
    tied_orders = [make_sale(buyer, "2024-01-15") for buyer in [None, *"ABCDEFGHIJK"]]
    later_orders = [
        make_sale(None, "2024-02-01", "7"),
        make_sale("K", "2024-02-01", "5"),
        make_sale("A", "2024-03-01"),
    ]
    ranking = [
        row[1:4] + row[5:]
        for row in run("regional_top_customers", raw_orders=tied_orders + later_orders)
    ]
    assert sorted(ranking) == [
        *[
            ("2024-01", rank, buyer, 10, None)
            for rank, buyer in enumerate("ABCDEFGHIJ", 1)
        ],
        ("2024-02", 1, None, 7, 12),
        ("2024-02", 2, "K", 5, 11),
        ("2024-03", 1, "A", 10, None),
    ]


def test_region_change_applies_from_effective_date(run):
    orders = [make_sale("C1", "2024-01-04", "1"), make_sale("C1", "2024-01-19", "2")]
    orders += [
        make_sale("C1", "2024-01-20", "4"),
        make_sale("GUEST", "2024-01-20", "8"),
    ]
    assert run(
        "regional_revenue_as_of",
        raw_orders=orders,
        raw_customers=[make_customer(1, signup_date="2024-01-05")],
        customer_updates=[make_customer(1, region="South", signup_date="2024-01-20")],
    ) == [
        ("2024-01", "North", 2, 3, 3),
        ("2024-01", "South", 1, 4, 0),
        ("2024-01", "Unknown", 1, 8, 0),
    ]


def test_rolling_windows_span_28_days_for_revenue_and_91_for_buyers(run):
    orders = [make_sale("C1", "2024-01-01")] * 2 + [make_sale(None, "2024-04-01", "5")]
    daily_metrics = {
        row[1]: row[2:] for row in run("rolling_region_activity", raw_orders=orders)
    }
    start_date = date(2024, 1, 1)
    assert len(daily_metrics) == 92
    assert [
        daily_metrics[start_date + timedelta(offset)] for offset in (0, 27, 28, 90, 91)
    ] == [
        (20, 20, 1),
        (0, 20, 1),
        (0, 0, 1),
        (0, 0, 1),
        (5, 5, 0),
    ]


def test_status_transitions_are_ordered_by_change_number_not_arrival_time(run):
    def make_change(
        change_no: int, order_id: str | None, status: str, days: float
    ) -> tuple:
        return change_no, *make_order(
            order_id, status=status, received_at=DEFAULT_RECEIVED_AT + timedelta(days)
        )

    changes = [
        make_change(1, "O1", "done", 3),
        *[make_change(2, "O1", "refund", 1.5)] * 2,
    ]
    changes += [make_change(3, "O2", "new", 1), make_change(4, None, "done", 1)]
    tied_orders = [make_order(status="pending"), make_order(status="canceled")]
    assert run("status_transitions", raw_orders=tied_orders, order_updates=changes) == [
        ("cancelled", "completed", 1, 1, 3),
        ("completed", "refunded", 1, 1, -1.5),
        ("none", "pending", 1, 1, None),
    ]


def test_reconciliation_accounts_for_imputation_and_duplicates(run):
    day = "2024-01-15"
    # The Lamp median is 20. After imputing it, the global median of 10, 20, 30 and 100 is 25.
    orders = [
        make_sale("C1", day),
        make_sale("C1", day, "30"),
        make_sale("C1", day, None),
    ]
    orders += [
        make_sale("C1", "never", "100", product="Desk"),
        make_sale("C1", day, "?", product="Rug"),
    ]
    orders += [make_sale(None, day, "7", order_id=None)]
    stages = run(
        "revenue_reconciliation", raw_orders=orders, raw_products=[LAMP, DESK, DESK]
    )
    assert {stage: (row_count, amount) for stage, row_count, amount in stages} == {
        "raw": (6, 147),
        "dropped": (1, 7),
        "stated": (3, 140),
        "product_filled": (1, 20),
        "global_filled": (1, 25),
        "clean": (5, 185),
        "catalogue_repeats": (1, 100),
        "undated": (2, 200),
        "monthly": (4, 85),
    }


def test_backlog_is_ordered_by_change_number_and_aged_from_first_record(run):
    def make_event(
        days: int, order_id: str | None, status: str, amount: str | None = "10"
    ) -> tuple:
        return make_order(
            order_id,
            amount=amount,
            status=status,
            received_at=DEFAULT_RECEIVED_AT + timedelta(days),
        )

    # Ties on arrival time are broken by status sort order, then by the lowest non-null amount.
    orders = [make_event(0, "A", "on hold", amount) for amount in (None, "7", "5")]
    orders += [
        make_event(0, "A", "refunded"),
        make_event(0, "B", "pending"),
        make_event(0, "B", "done"),
    ]
    orders += [
        make_event(1, None, "pending"),
        make_event(4, "A", "pending"),
        make_event(4, "C", "?", None),
    ]
    changes = [
        (2, *make_event(2, "A", "done")),
        (1, *make_event(3, "A", "pending")),
        (3, *make_event(9, "A", "pending")),
    ]
    assert run(
        "pending_backlog", raw_orders=orders, order_updates=changes * 2
    ) == sorted(
        [
            (date(2025, 1, 1), 1, 5, 1, 0, 0),
            (date(2025, 1, 3), 0, 0, 0, 1, None),
            (date(2025, 1, 4), 0, 0, 0, 0, None),
            (date(2025, 1, 5), 1, 0, 1, 0, 0),
            (date(2025, 1, 10), 2, 10, 1, 0, 7),
        ],
        key=str,
    )
