"""Tests for prefiltered joins that avoid shuffling unmatched fact rows."""

from collections import Counter

import pytest

from tests.support import (
    make_df,
    make_skewed_orders,
    make_order,
    collect_tuples,
    measure_job_metrics,
    write_shop,
)
from tillbook.operators import screening
from tillbook.operators.joins import null_safe_join
from tillbook.queries.loading import upsert_orders


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_saturated_filter_does_not_change_join_result(large_spark, monkeypatch, how):
    monkeypatch.setattr(screening, "_MOST_WORDS", 2)
    keys = [None, *map(str, range(300))]
    facts_df = make_df(large_spark, "key string, n int", [(key, 1) for key in keys * 2])
    lookup_df = make_df(
        large_spark, "key string, m int", [(key, 2) for key in keys[:50] + keys[:5]]
    )
    result_df = screening.sparse_lookup(facts_df, lookup_df, ["key"], how)
    assert Counter(collect_tuples(result_df)) == Counter(
        collect_tuples(null_safe_join(facts_df, lookup_df, ["key"], how))
    )


def test_upsert_shuffles_few_unchanged_orders(large_spark, tmp_path):
    changes = [(n, *make_order(f"O{n}", amount="99")) for n in range(50)]
    data_dir = write_shop(
        tmp_path, raw_orders=make_skewed_orders(10_000), order_updates=changes
    )
    metrics = measure_job_metrics(
        large_spark, lambda: upsert_orders(large_spark, data_dir)
    )
    assert metrics["shuffleWriteRecords"] < 2000
