"""Check report scans and shuffles, since results alone do not reveal plans that scale poorly."""

import re

import pytest

from tests.support import measure_job_metrics
from tillbook.queries import all_queries, core
from tillbook.sources.tables import read_table

REPORTS = (
    "monthly_revenue",
    "top_customers",
    "category_performance",
    "regional_analysis",
)


@pytest.fixture
def plan(spark, sample_dir, capsys):
    def explain_query(query: str, session=spark) -> str:
        getattr(core, query)(session, f"{sample_dir}/sf0.001").explain("formatted")
        return capsys.readouterr().out

    return explain_query


def columns_read(plan_text: str, table_name: str) -> list[set[str]]:
    """Return the columns read by each scan of a raw table."""
    schemas = re.findall(
        rf"/{table_name}\.parquet\].*?ReadSchema: struct<(.*?)>", plan_text, re.DOTALL
    )
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize(
    "query", [*REPORTS, "enriched_orders", "churn_flags", "customer_spend"]
)
def test_plan_has_no_python_udfs_and_only_equi_joins(plan, query):
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan(query))


def test_report_scans_each_table_once_and_prunes_columns(plan):
    plan_text = plan("regional_analysis")
    assert columns_read(plan_text, "raw_products") == [{"product_name", "category"}]
    (order_cols,), (customer_cols,) = (
        columns_read(plan_text, f"raw_{n}") for n in ("orders", "customers")
    )
    assert not order_cols & {"order_date", "received_at"}
    assert "email" not in customer_cols


def test_clean_orders_does_not_shuffle_orders(plan):
    assert "partitioning" not in plan("clean_orders")


@pytest.mark.parametrize("query", ["enriched_orders", "monthly_revenue"])
def test_only_hot_keys_are_broadcast_above_size_threshold(plan, large_spark, query):
    broadcasts = re.findall(r"\) BroadcastExchange\nInput .*", plan(query, large_spark))
    assert broadcasts and all("_key_hash" in columns for columns in broadcasts)


@pytest.mark.parametrize(
    "query, most_read, most_shuffled",
    [("order_loss_risk", 11, 4.8), ("learned_amount_imputation", 9.4, 7.2)],
)
def test_models_do_not_recompute_joins(
    large_spark, sample_dir, query, most_read, most_shuffled
):
    data_dir = f"{sample_dir}/sf0.01"
    order_count = read_table(large_spark, data_dir, "raw_orders").count()
    metrics = measure_job_metrics(
        large_spark, lambda: all_queries()[query](large_spark, data_dir)
    )
    assert metrics["inputRecords"] <= most_read * order_count
    assert metrics["shuffleWriteRecords"] <= most_shuffled * order_count
