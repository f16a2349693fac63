"""Test stored tables and their update jobs for idempotency, recovery and incremental writes."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.awkward_shop import make_edge_case_tables
from tests.support import make_df, make_order, collect_tuples, write_shop
from tillbook.jobs import merges
from tillbook.jobs.order_store import MonthlyOrderStore
from tillbook.operators.parallel import run_concurrently
from tillbook.plans import changes
from tillbook.plans.cleaning import (
    clean_customers,
    standardize_customers,
    stated_orders,
)
from tillbook.queries.loading import restate_revenue
from tillbook.sources.scratch import materialize, scratch_scope, get_shared_folder
from tillbook.sources.stored import AppendTable, MergeTable, VersionedTable


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path / "table"))


@pytest.fixture(scope="module")
def raw(spark) -> dict:
    return {
        name: make_df(spark, name, rows)
        for name, rows in make_edge_case_tables().items()
    }


def simulate_interrupted_write(output_dir: str) -> None:
    """Create a directory with a corrupt part file, as left by an interrupted write."""
    Path(output_dir).mkdir(parents=True)
    Path(output_dir, "part-0.parquet").write_text("cut off")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "outer")
    with scratch_scope(spark):
        (inner_df,) = run_concurrently(spark, lambda: materialize(outer_df, "inner"))
        files = [Path(urlparse(file).path) for file in inner_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_uncommitted_version_is_ignored_and_overwritten(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    first_version_df = table.read()
    simulate_interrupted_write(table.folder(1))
    assert table.read().count() == 2

    table.replace(table.read().union(table.read()))
    assert (
        first_version_df.count(),
        VersionedTable(spark, table.path).read().count(),
    ) == (2, 4)
    assert table.obsolete_folders() == [table.folder(0)]


def test_batch_append_is_idempotent(spark, tmp_path):
    AppendTable(spark, str(tmp_path)).append(spark.range(2), 0)
    reopened_table = AppendTable(spark, str(tmp_path))
    simulate_interrupted_write(reopened_table.folder(1))
    for batch_id in (0, 1, 1):
        reopened_table.append(spark.range(2), batch_id)
    assert reopened_table.read().count() == 4


def test_append_table_compacts_small_batches(spark, tmp_path):
    writer = AppendTable(spark, str(tmp_path), pack_size=3)
    for batch_id in [*range(9), 8, *range(9, 22)]:
        writer.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    df = AppendTable(spark, str(tmp_path), pack_size=3).read()
    assert sorted(collect_tuples(df)) == [(batch_id,) for batch_id in range(22)]
    input_dirs = {str(Path(urlparse(file).path).parent) for file in df.inputFiles()}
    assert len(input_dirs) == 4
    assert len(writer.obsolete_folders()) == 27 and input_dirs.isdisjoint(
        writer.obsolete_folders()
    )


def test_rejects_accumulate_across_feeds_without_duplicates(spark, table, tmp_path):
    rejects = VersionedTable(spark, str(tmp_path / "rejects"))
    table.start_with(
        changes.to_initial_order_state(make_df(spark, "raw_orders", [make_order()]))
    )
    for change_no in (1, 2, 2):
        feed_df = make_df(
            spark, "order_updates", [(change_no, *make_order(order_id=None))]
        )
        merges.apply_order_changes(table, feed_df, rejects)
    assert sorted(collect_tuples(rejects.read(), "change_no")) == [(1,), (2,)]


def test_restatement_rerun_preserves_baseline(spark, tmp_path):
    data_dir = write_shop(
        tmp_path,
        raw_orders=[make_order()],
        order_updates=[(1, *make_order(amount="30"))],
    )
    for _ in range(2):
        diff_df = restate_revenue(spark, data_dir, str(tmp_path / "state"))
        assert collect_tuples(diff_df) == [("2024-01", 10, 30, 20, "changed")]


def test_merge_table_exposes_small_batches_immediately_and_defers_compaction(
    spark, tmp_path
):
    def open_table() -> MergeTable:
        def sum_by_id(df):
            return df.groupBy("id").agg(F.sum("n").alias("n"))

        return MergeTable(spark, str(tmp_path), sum_by_id, max_waiting=3)

    open_table().merge(spark.range(50_000).withColumn("n", F.lit(1)), 0)
    for batch_id in (1, 2, 2, 3, 4, 4, 5):
        open_table().merge(spark.range(1).withColumn("n", F.lit(1)), batch_id)
        assert collect_tuples(open_table().read().filter("id = 0")) == [
            (0, 1 + batch_id)
        ]
    assert len(list((tmp_path / "snapshots").iterdir())) == 2

    obsolete_dirs = open_table().obsolete_folders()
    assert len(obsolete_dirs) == 4
    assert not any(
        folder in path
        for folder in obsolete_dirs
        for path in open_table().read().inputFiles()
    )


def test_customer_export_merge_is_idempotent(table, raw):
    table.replace(clean_customers(raw["raw_customers"]))
    merges.merge_customer_export(table, raw["customer_updates"])
    first_result = Counter(collect_tuples(table.read().drop("action")))
    simulate_interrupted_write(table.folder(2))
    merges.merge_customer_export(table, raw["customer_updates"])
    assert Counter(collect_tuples(table.read().drop("action"))) == first_result


def test_customer_history_merge_is_idempotent(table, raw):
    table.replace(changes.customer_history(standardize_customers(raw["raw_customers"])))
    merges.merge_into_history(table, raw["customer_updates"])
    first_result = Counter(collect_tuples(table.read()))
    merges.merge_into_history(table, raw["customer_updates"])
    assert Counter(collect_tuples(table.read())) == first_result


def test_replayed_and_stale_changes_leave_orders_unchanged(spark, tmp_path, table, raw):
    feed_df = raw["order_updates"]
    rejects = VersionedTable(spark, str(tmp_path / "rejects"))
    table.replace(changes.to_initial_order_state(raw["raw_orders"]))
    merges.apply_order_changes(table, feed_df, rejects)
    first_result = Counter(collect_tuples(table.read()))
    assert {order_id for (order_id,) in collect_tuples(rejects.read(), "order_id")} <= {
        None,
        "",
        "NA",
        "null",
        "#N/A N/A",
    }
    assert not rejects.read().isEmpty()

    simulate_interrupted_write(table.folder(2))
    merges.apply_order_changes(table, feed_df, rejects)
    merges.apply_order_changes(table, feed_df.filter("change_no < 100"), rejects)
    assert Counter(collect_tuples(table.read())) == first_result


def test_restatement_drops_removed_months(spark, table):
    schema = "order_year_month string, total_revenue int"
    table.replace(
        make_df(spark, schema, [("2024-01", 0), ("2024-02", 5), ("2024-03", 7)])
    )
    restated = [("2024-02", 5), ("2024-03", 4), ("2024-04", 0)]
    diff_df = merges.restate_monthly_revenue(table, make_df(spark, schema, restated))
    assert sorted(collect_tuples(diff_df)) == [
        ("2024-01", 0, 0, 0, "removed"),
        ("2024-02", 5, 5, 0, "same"),
        ("2024-03", 7, 4, -3, "changed"),
        ("2024-04", 0, 0, 0, "added"),
    ]
    assert sorted(collect_tuples(table.read())) == restated


def test_monthly_store_overwrites_and_reads_only_target_partition(spark, tmp_path):
    def load_orders(*rows: tuple) -> None:
        store.load(stated_orders(make_df(spark, "raw_orders", rows)))

    def get_other_partition_mtimes() -> dict:
        paths = [
            path
            for path in tmp_path.rglob("part-*")
            if "2024-02" not in path.parent.name
        ]
        return {path: path.stat().st_mtime_ns for path in paths}

    store = MonthlyOrderStore(spark, str(tmp_path))
    load_orders(
        *[
            make_order(order_date=day)
            for day in ("2024-01-05", "2024-02-05", "2024-02-06", None)
        ]
    )
    mtimes_before = get_other_partition_mtimes()
    load_orders(make_order("O9", order_date="2024-02-20"))
    assert get_other_partition_mtimes() == mtimes_before and len(mtimes_before) == 2
    assert store.months() == ["2024-01", "2024-02"]
    assert store.read().count() == 3

    for path in mtimes_before:
        path.write_text("damaged on purpose, so that opening this file fails")
    assert collect_tuples(store.read(first_month="2024-02"), "order_id") == [("O9",)]
