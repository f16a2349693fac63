"""Tests for the consolidated refresh on a small dataset with hand-computed expected results."""

from tests.support import (
    DEFAULT_RECEIVED_AT,
    make_customer,
    make_df,
    make_skewed_orders,
    make_order,
    collect_tuples,
    measure_job_metrics,
)
from tillbook.jobs.consolidated import BRANCH_TOTAL, run_consolidated_refresh
from tillbook.jobs.report_files import csv_path, read_report
from tillbook.plans.consolidation import CompanyExports, consolidate_orders
from tillbook.sources.csv_files import read_csv
from tillbook.sources.tables import SCHEMAS

BRANCH_ORDERS = (
    "status,order_id,customer_id,product,amount,order_date\r\n"
    "done,O1,C2,Lamp,50,2024-01-20\n"
    "done,B2,C1,Lamp,,2024-06-01"
)
BRANCH_CUSTOMERS = (
    'customer_id,name,email,region,signup_date\nC1,"Vale,\nAda",,West,2023-01-01\n'
)
COMPANY_TABLES = {
    "raw_orders": [make_order(), make_order(), make_order("O2", amount="20")],
    "order_updates": [
        (2, *make_order(amount="30")),
        (1, *make_order(amount="99")),
        (3, *make_order(None)),
    ],
    "raw_customers": [make_customer(7), make_customer(8, "C2")],
    "customer_updates": [
        make_customer(1, region="East"),
        make_customer(2, "C2", region="South"),
    ],
    "export_files": [
        (1, "a.csv", "orders", BRANCH_ORDERS, DEFAULT_RECEIVED_AT),
        (2, "a.csv", "orders", BRANCH_ORDERS, DEFAULT_RECEIVED_AT),
        (3, "b.csv", "orders", BRANCH_CUSTOMERS, DEFAULT_RECEIVED_AT),
        (4, "b.csv", "customers", BRANCH_CUSTOMERS, DEFAULT_RECEIVED_AT),
        (5, "c.csv", "customers", "", DEFAULT_RECEIVED_AT),
    ],
}


def make_exports(spark, tables: dict) -> CompanyExports:
    return CompanyExports(
        **{name: make_df(spark, name, tables.get(name, [])) for name in SCHEMAS}
    )


def test_refresh_consolidates_all_sources_and_rerun_overwrites_output(spark, tmp_path):
    output_dir = str(tmp_path)

    def read_output(table: str, *columns: str) -> list[tuple]:
        return sorted(
            collect_tuples(read_csv(spark, csv_path(output_dir, table)), *columns)
        )

    quality, audit = run_consolidated_refresh(
        make_exports(spark, COMPANY_TABLES), output_dir
    )
    # The update does not affect the branch's O1. B2 is imputed with the median of all three sources.
    assert read_output("orders_clean", "order_id", "amount", "source") == [
        ("B2", "30.0000", "branch"),
        ("O1", "30.0000", "update"),
        ("O1", "50.0000", "branch"),
        ("O2", "20.0000", "main"),
    ]
    assert collect_tuples(
        read_report(spark, output_dir, "top_customers", [BRANCH_TOTAL])
    ) == [
        ("C1", "Vale,\nAda", "West", 80, False, 30, 1),
        ("C2", "Ada Vale", "South", 50, True, 50, 2),
    ]
    assert read_output("rejected_files", "file_name", "dataset", "reason") == [
        ("b.csv", "orders", "missing_columns"),
        ("c.csv", "customers", "empty"),
    ]
    assert ("customers", "duplicates_removed", "", 3) in collect_tuples(quality)
    assert (audit.unmatched_customers, audit.unmatched_products) == (0, 4)

    run_consolidated_refresh(
        make_exports(spark, {"raw_orders": [make_order()]}), output_dir
    )
    assert read_output("monthly_revenue") == [("2024-01", "10.0000", "0.0000")]
    assert read_output("rejected_files") == read_output("customers_clean") == []


def test_consolidation_avoids_shuffling_most_unchanged_orders(large_spark):
    updates = [(n, *make_order(f"O{n}", amount="99")) for n in range(50)]
    exports = make_exports(
        large_spark,
        {"raw_orders": make_skewed_orders(10_000), "order_updates": updates},
    )
    sources = exports.raw_orders, exports.order_updates, exports.export_files
    assert (
        measure_job_metrics(large_spark, lambda: consolidate_orders(*sources))[
            "shuffleWriteRecords"
        ]
        < 2000
    )
