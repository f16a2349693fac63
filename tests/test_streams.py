"""Each streaming job must match its reference SQL across micro-batches, failures and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_shop import make_edge_case_tables
from tests.support import (
    DEFAULT_RECEIVED_AT,
    add_file,
    assert_same_table,
    make_customer,
    run_reference_sql,
    make_order,
    collect_tuples,
    write_shop,
)
from tillbook.queries.shop import Shop
from tillbook.sources.tables import stream_table
from tillbook.streaming.customers import (
    ActivitySessionsJob,
    CustomerChurnJob,
    LatestCustomersJob,
)
from tillbook.streaming.files import FileIngestionJob
from tillbook.streaming.orders import (
    OrderDeduplicationJob,
    OrderIngestionJob,
    OrderStateJob,
    RefundMatchingJob,
)
from tillbook.streaming.quality import QualityMonitoringJob
from tillbook.streaming.revenue import MonthlyRevenueJob, WeeklyRevenueJob

# Query name -> (job class, streaming tables, static tables).
STREAMS = {
    "stream_order_intake": (OrderIngestionJob, ["raw_orders"], []),
    "stream_file_intake": (FileIngestionJob, ["export_files"], []),
    "stream_monthly_revenue": (MonthlyRevenueJob, ["raw_orders"], ["catalogue"]),
    "stream_latest_customers": (LatestCustomersJob, ["raw_customers"], []),
    "stream_order_state": (OrderStateJob, ["order_updates"], []),
    "stream_distinct_orders": (OrderDeduplicationJob, ["raw_orders"], []),
    "stream_enriched_revenue": (
        WeeklyRevenueJob,
        ["raw_orders"],
        ["customers", "catalogue"],
    ),
    "stream_customer_churn": (CustomerChurnJob, ["raw_orders"], ["customers"]),
    "stream_quality_monitor": (QualityMonitoringJob, ["raw_orders"], []),
    "stream_refund_match": (RefundMatchingJob, ["raw_orders", "order_updates"], []),
    "stream_activity_spells": (ActivitySessionsJob, ["raw_orders"], []),
}


class StreamHarness:
    """Adds source files incrementally and restarts the streaming job for each run."""

    def __init__(self, spark, folder: Path, query: str, **initial_tables):
        self.spark, self.folder = spark, folder
        self.job_class, self.streamed, self.fixed = STREAMS[query]
        self.data_dir = write_shop(folder, **initial_tables)

    def job(self):
        shop = Shop(self.spark, self.data_dir)
        static_tables = [getattr(shop, name) for name in self.fixed]
        return self.job_class(self.spark, str(self.folder / "job"), *static_tables)

    def streams(self, **options) -> list:
        return [
            stream_table(self.spark, self.data_dir, name, **options)
            for name in self.streamed
        ]

    def deliver(self, *rows: tuple):
        add_file(self.folder, self.streamed[0], rows)
        return self.job().catch_up(*self.streams())

    def stop_after_storing(self) -> None:
        """Fail after writing a batch but before its checkpoint commit, so Spark replays it."""
        job = self.job()
        original_store = job.store

        def store_and_fail(batch_df, batch_id):
            original_store(batch_df, batch_id)
            raise OSError("a made-up failure")

        job.store = store_and_fail
        with pytest.raises(StreamingQueryException, match="a made-up failure"):
            job.catch_up(*self.streams())


def run_interrupted(spark, folder: Path, query: str) -> StreamHarness:
    tables = make_edge_case_tables()
    streaming_tables = {name: tables.pop(name) for name in STREAMS[query][1]}
    for rows in streaming_tables.values():
        random.Random(0).shuffle(rows)
    harness = StreamHarness(spark, folder, query, **tables)
    for batch_index in range(4):
        for name, rows in streaming_tables.items():
            add_file(folder, name, rows[batch_index::4])
        if batch_index == 0:
            harness.job().catch_up(*harness.streams())
        if batch_index == 1:
            harness.stop_after_storing()
    harness.job().catch_up(*harness.streams(batch_bytes=1))
    return harness


@pytest.fixture(scope="module")
def interrupted(spark, tmp_path_factory):
    with ThreadPoolExecutor(6) as pool:
        yield {
            query: pool.submit(
                run_interrupted, spark, tmp_path_factory.mktemp(query), query
            )
            for query in STREAMS
        }


@pytest.mark.parametrize("query", STREAMS)
def test_restarted_stream_matches_reference_sql(interrupted, query):
    harness = interrupted[query].result()
    assert (
        len(list((harness.folder / "job" / "checkpoint" / "commits").glob("[0-9]")))
        == 4
    )
    expected = run_reference_sql(query, harness.data_dir)
    assert_same_table(harness.job().result().toArrow().cast(expected.schema), expected)


def test_rejected_records_are_written_exactly_once(interrupted):
    harness = interrupted["stream_order_intake"].result()
    dropped_counts = run_reference_sql("order_quarantine", harness.data_dir)[
        "dropped"
    ].to_pylist()
    assert harness.job().quarantine.read().count() == sum(dropped_counts) > 0

    rejected_changes = interrupted["stream_order_state"].result().job().rejects.read()
    assert rejected_changes.count() == rejected_changes.distinct().count() > 0

    rejected_files = interrupted["stream_file_intake"].result().job().rejected.read()
    assert (
        collect_tuples(rejected_files.filter("reason = 'empty'"), "file_name")
        == [("empty.csv",)] * 3
    )


def test_median_change_restates_month_without_new_orders(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "stream_monthly_revenue")
    assert collect_tuples(
        harness.deliver(make_order(amount="10"), make_order(amount=None))
    ) == [("2024-01", 20, 10, 1)]
    may_order = make_order(amount="30", order_date="2024-05-01", status="pending")
    assert collect_tuples(harness.deliver(may_order)) == [("2024-01", 30, 10, 1)]


def test_late_order_merges_two_sessions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "stream_activity_spells")
    assert (
        harness.deliver(
            make_order(order_date="2024-01-01"), make_order(order_date="2024-06-29")
        ).count()
        == 2
    )
    assert collect_tuples(
        harness.deliver(make_order(order_date="2024-03-31")), "order_rows"
    ) == [(3,)]


def test_unknown_customer_order_advances_churn_reference_date(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "stream_customer_churn", raw_customers=[make_customer(1)]
    )
    assert collect_tuples(harness.deliver(make_order()), "churned") == [(False,)]
    guest_order = make_order(
        customer_id="GUEST", order_date="2024-12-01", status="cancelled"
    )
    assert collect_tuples(harness.deliver(guest_order), "customer_id", "churned") == [
        ("C1", True)
    ]


def test_resumed_churn_stream_includes_new_customers(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "stream_customer_churn", raw_customers=[make_customer(1)]
    )
    assert collect_tuples(
        harness.deliver(make_order(customer_id="C2")), "customer_id"
    ) == [("C1",)]
    add_file(tmp_path, "raw_customers", [make_customer(2, "C2")])
    result = collect_tuples(
        harness.deliver(make_order(customer_id="C2")),
        "customer_id",
        "stated_spend",
        "churned",
    )
    assert sorted(result) == [("C1", 0, True), ("C2", 20, False)]


def test_refund_matches_within_720_hours_after_sale(spark, tmp_path):
    def make_refund(change_no: int, **delay) -> tuple:
        return change_no, *make_order(
            status="refund", received_at=DEFAULT_RECEIVED_AT + timedelta(**delay)
        )

    refunds = [
        make_refund(1, microseconds=-1),
        make_refund(2),
        make_refund(3, hours=720),
        make_refund(3, hours=720),
    ]
    refunds.append(make_refund(4, hours=720, microseconds=1))
    harness = StreamHarness(
        spark, tmp_path, "stream_refund_match", order_updates=refunds
    )
    matches = harness.deliver(
        make_order(), make_order(status="pending"), make_order("O2")
    )
    assert sorted(collect_tuples(matches, "order_id", "change_no")) == [
        ("O1", 2),
        ("O1", 3),
    ]


@pytest.mark.parametrize("query", STREAMS)
def test_empty_source_directory_returns_empty_result(spark, tmp_path, query):
    harness = StreamHarness(spark, tmp_path / "shop", query)
    for name in harness.streamed:
        (tmp_path / f"{name}.parquet").mkdir()
    result = harness.job().catch_up(
        *[stream_table(spark, str(tmp_path), n) for n in harness.streamed]
    )
    assert result.columns == run_reference_sql(query, harness.data_dir).column_names
    assert result.isEmpty()


def test_initially_empty_stream_processes_first_batch(spark, tmp_path):
    (tmp_path / "raw_orders.parquet").mkdir()
    job = ActivitySessionsJob(spark, str(tmp_path / "job"))
    assert job.catch_up(stream_table(spark, str(tmp_path), "raw_orders")).isEmpty()
    add_file(tmp_path, "raw_orders", [make_order()])
    assert job.catch_up(stream_table(spark, str(tmp_path), "raw_orders")).count() == 1


def test_running_stream_processes_new_files(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "stream_distinct_orders")
    job = harness.job()
    query = job.start(*harness.streams(), every="0 seconds")
    first_batch = [make_order("O1"), make_order(None)]
    second_batch = [make_order("O1", amount="1e1"), make_order(None), make_order("O2")]
    try:
        for rows in (first_batch, second_batch):
            add_file(tmp_path, "raw_orders", rows)
            query.processAllAvailable()
    finally:
        query.stop()
    order_ids = collect_tuples(job.result().orderBy("order_id"), "order_id")
    assert order_ids == [(None,), (None,), ("O1",), ("O2",)]


def test_stream_cleans_up_scratch_tables(spark, tmp_path):
    def list_scratch_files() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*"))

    files_before = list_scratch_files()
    StreamHarness(spark, tmp_path, "stream_monthly_revenue").deliver(
        make_order(), make_order(amount=None)
    )
    assert list_scratch_files() == files_before


@pytest.mark.parametrize("configured", [None, "3"])
def test_state_partitions_use_default_parallelism_unless_configured(
    spark, tmp_path, configured
):
    session = spark.newSession()
    config_key = "spark.sql.shuffle.partitions"
    session.conf.unset(config_key)
    if configured:
        session.conf.set(config_key, configured)
    StreamHarness(session, tmp_path, "stream_quality_monitor").deliver(make_order())
    state_partitions = list(
        (tmp_path / "job" / "checkpoint" / "state" / "0").glob("[0-9]*")
    )
    assert len(state_partitions) == int(
        configured or spark.sparkContext.defaultParallelism
    )
    assert session.conf.get(config_key, None) == configured
