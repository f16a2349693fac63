"""Tests for cleaning and reporting rules, using small synthetic inputs and hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import make_customer, make_df, make_order, collect_tuples
from tillbook.plans import reports
from tillbook.plans.churn import churn_flags
from tillbook.plans.cleaning import clean_customers, clean_orders, stated_orders
from tillbook.plans.dashboard import customer_order, in_month_range
from tillbook.plans.enrichment import clean_catalogue, enrich_orders

LAMP = ("P1", "Lamp", "Lighting", "10")


class SmallShop:
    """Cleaned tables built from a few raw rows, without amount imputation."""

    def __init__(self, spark, orders=(), customers=(), products=(LAMP,)):
        self.orders = stated_orders(make_df(spark, "raw_orders", orders))
        self.customers = clean_customers(make_df(spark, "raw_customers", customers))
        self.catalogue = clean_catalogue(make_df(spark, "raw_products", products))
        self.sales = reports.sales_summary(self.orders, self.catalogue)
        self.summary = reports.customer_summary(self.orders, self.catalogue)
        self.regions = reports.region_summary(self.summary, self.customers)


def get_imputed_amounts(spark, *amounts: tuple[str | None, str | None]) -> list:
    rows = [
        make_order(f"O{n}", product=name, amount=amount)
        for n, (name, amount) in enumerate(amounts)
    ]
    cleaned_df = clean_orders(make_df(spark, "raw_orders", rows)).orderBy("order_id")
    return [amount for (amount,) in collect_tuples(cleaned_df, "amount")]


def test_deduplication_keeps_entire_latest_customer_record(spark):
    rows = [
        make_customer(1, "C1", " Ada ", " ADA@Shop.Example ", "", "2023/03/01"),
        make_customer(2, "C1", "Ada Vale", "old@shop.example", "North", "02/01/2023"),
        make_customer(3, "C2", " ", "nobody", "NA", "someday"),
    ]
    assert collect_tuples(
        SmallShop(spark, customers=rows).customers.orderBy("customer_id")
    ) == [
        (1, "C1", "Ada", "ada@shop.example", "Unknown", date(2023, 3, 1), True),
        (3, "C2", "", "nobody", "Unknown", None, False),
    ]


@pytest.mark.parametrize(
    "first, second, winner",
    [("2023-01-01", "1/1/2023", 2), (None, "junk", 2), ("1970-01-01", None, 1)],
)
def test_deduplication_prefers_non_null_signup_date_then_later_row(
    spark, first, second, winner
):
    rows = [
        make_customer(2, "NULL", signup_date=second),
        make_customer(1, None, signup_date=first),
    ]
    deduplicated_df = SmallShop(spark, customers=rows).customers
    assert collect_tuples(deduplicated_df, "customer_id", "row_order") == [
        (None, winner)
    ]


def test_drops_orders_only_when_both_ids_are_missing(spark):
    rows = [
        make_order(None, "C1"),
        make_order("O2", ""),
        make_order("NA", None),
        make_order(" NA", None),
    ]
    valid_df = SmallShop(spark, rows).orders
    assert collect_tuples(valid_df, "order_id", "customer_id") == [
        (None, "C1"),
        ("O2", None),
        (" NA", None),
    ]


def test_global_median_is_computed_after_per_product_imputation(any_spark):
    amounts = [
        ("X", "10"),
        (" X", "20"),
        ("X", None),
        ("X", "free"),
        ("Y", "100"),
        ("Z", None),
    ]
    assert get_imputed_amounts(any_spark, *amounts) == [10, 20, 15, 15, 100, 15]


def test_null_product_orders_are_imputed_with_global_median(spark):
    amounts = [(None, "50"), (None, None), ("X", "10"), ("X", "20")]
    assert get_imputed_amounts(spark, *amounts) == [50, 20, 10, 20]


def test_median_excludes_dropped_orders_but_includes_refunds(spark):
    rows = [
        make_order(None, None, amount="900"),
        make_order(amount="30", status="refunded"),
    ]
    cleaned_df = clean_orders(
        make_df(spark, "raw_orders", [*rows, make_order(amount="")])
    )
    assert collect_tuples(cleaned_df, "amount") == [(30,), (30,)]


def test_enrichment_is_null_safe_fans_out_on_duplicates_and_keeps_unmatched_orders(
    spark,
):
    shop = SmallShop(
        spark,
        [
            make_order("O1", None, " "),
            make_order("O2", "GUEST", "Lamp"),
            make_order("O3", "GUEST", "lamp"),
        ],
        [make_customer(1, None, "No Number")],
        [LAMP, LAMP, ("P2", "N/A", None, "free")],
    )
    enriched_df = enrich_orders(shop.orders, shop.customers, shop.catalogue).orderBy(
        "order_id"
    )
    assert collect_tuples(
        enriched_df, "order_id", "name", "region", "product_id", "unit_price"
    ) == [
        ("O1", "No Number", "North", "P2", None),
        ("O2", None, "Unknown", "P1", 10),
        ("O2", None, "Unknown", "P1", 10),
        ("O3", None, "Unknown", None, None),
    ]


def test_extra_columns_pass_through_with_suffixes_on_name_conflicts(spark):
    shop = SmallShop(spark, [make_order()], [make_customer(1)])
    orders = shop.orders.withColumns(
        {"note": F.lit("gift"), "region": F.lit("Shipped West")}
    )
    customers = shop.customers.withColumns(
        {"note": F.lit("staff"), "tier": F.lit("gold")}
    )
    enriched_df = enrich_orders(
        orders, customers, shop.catalogue.withColumn("colour", F.lit("red"))
    )
    extra_columns = (
        "note_order",
        "note_customer",
        "region_order",
        "region_customer",
        "tier",
        "colour",
    )
    assert collect_tuples(enriched_df, *extra_columns) == [
        ("gift", "staff", "Shipped West", "North", "gold", "red")
    ]


def test_monthly_revenue_ignores_refunds_and_undated_orders(spark):
    rows = [
        make_order(amount="0.1", order_date="2024-03-31"),
        make_order(amount="0.2", order_date="1/3/2024"),
        make_order(amount="-5", order_date="2023-12-01"),
        make_order(order_date="2024-02-01", status="refunded"),
        make_order(order_date=None),
    ]
    assert collect_tuples(reports.monthly_revenue(SmallShop(spark, rows).sales)) == [
        ("2023-12", -5, 1),
        ("2024-03", Decimal("0.3"), 2),
    ]


def test_null_order_id_is_included_in_revenue_and_mean_but_not_order_count(spark):
    rows = [
        make_order("O1", amount="10"),
        make_order(None, amount="30"),
        make_order(product="Stray", amount=None),
    ]
    assert collect_tuples(
        reports.category_performance(SmallShop(spark, rows).sales)
    ) == [
        ("Lighting", 40, 20, 1, 1),
        ("Unknown", 0, None, 1, 2),
    ]


def test_includes_regions_with_only_customers_or_only_orders(spark):
    shop = SmallShop(
        spark,
        [
            make_order(amount="9"),
            make_order(status="pending"),
            make_order(customer_id="GUEST"),
        ],
        [
            make_customer(1, "C1"),
            make_customer(2, "C2"),
            make_customer(3, "C3", region="South"),
        ],
    )
    assert collect_tuples(reports.regional_analysis(shop.regions)) == [
        ("North", 2, 2, 9, Decimal("4.5"), 1),
        ("South", 1, 0, 0, 0, 2),
        ("Unknown", 0, 1, 10, 0, 3),
    ]


def test_churn_requires_over_90_inactive_days_as_of_latest_order_of_any_status(spark):
    shop = SmallShop(
        spark,
        [
            make_order(customer_id="C90", order_date="2024-01-02"),
            make_order(customer_id="C91", order_date="2024-01-01"),
            make_order(customer_id="undated", order_date=None),
            make_order(
                customer_id="GUEST", order_date="2024-04-01", status="cancelled"
            ),
        ],
        [
            make_customer(n, customer_id)
            for n, customer_id in enumerate(["C90", "C91", "undated", "silent"])
        ],
    )
    flags = dict(
        collect_tuples(
            churn_flags(shop.orders, shop.customers), "customer_id", "churned"
        )
    )
    assert flags == {"C90": False, "C91": True, "undated": True, "silent": True}


def test_top_customers_breaks_ties_by_id_and_marks_unmatched_as_churned(spark):
    shop = SmallShop(
        spark,
        [
            make_order(customer_id=customer_id)
            for customer_id in (None, "C2", "C1", "GUEST", "GUEST")
        ],
        [make_customer(1, "C1"), make_customer(2, "C2")],
    )
    assert collect_tuples(
        reports.top_customers(shop.summary, shop.customers, count=2)
    ) == [
        ("GUEST", None, "Unknown", 20, True, 1),
        ("C1", "Ada Vale", "North", 10, False, 2),
    ]


def test_customer_with_null_name_counts_as_unmatched(spark):
    rows = [make_order(), make_order(customer_id="GUEST", product="Stray")]
    shop = SmallShop(
        spark, rows, [make_customer(1, name=" None")], [LAMP, (None, *LAMP[1:])]
    )
    assert reports.unmatched_audit(shop.regions).first().asDict() == {
        "order_rows": 2,
        "enriched_rows": 3,
        "unmatched_customers": 2,
        "orders_without_customer_row": 1,
        "unmatched_products": 2,
    }


@pytest.mark.parametrize(
    "first, last, kept",
    [
        ("2024-02", "2024-03", "23"),
        ("", "2024-01", "1"),
        ("2024-03", None, "34"),
        ("2024-03", "2024-02", ""),
    ],
)
def test_month_ranges_are_inclusive_and_may_be_open_ended(spark, first, last, kept):
    months_df = make_df(
        spark, "order_year_month string", [(f"2024-0{n}",) for n in "1234"]
    )
    assert collect_tuples(months_df.filter(in_month_range(first, last))) == [
        (f"2024-0{n}",) for n in kept
    ]


def test_sorts_names_in_dictionary_order_and_spend_descending(spark):
    names = [None, "de la Mar", "dela", "elan", "Elan", "Élan", "zed"]
    df = make_df(
        spark,
        "name string, total_spend int",
        zip(names[::-1], [-1, None, 1, 2, 3, 4, 5]),
    )
    for column in ("name", "total_spend"):
        assert collect_tuples(df.orderBy(customer_order(column)), "name") == list(
            zip(names)
        )
    with pytest.raises(ValueError, match="email"):
        customer_order("email")
