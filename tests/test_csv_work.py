"""Performance tests for reading CSV exports."""

from tests.support import (
    MAX_JIT_METHOD_BYTES,
    make_df,
    max_codegen_method_size,
    make_skewed_orders,
)
from tillbook.operators.quantiles import value_counts
from tillbook.plans.cleaning import stated_orders
from tillbook.sources.csv_files import read_csv, write_csv


def test_filtered_csv_read_codegen_stays_within_jit_limit(spark, tmp_path):
    path = str(tmp_path / "orders.csv")
    write_csv(make_df(spark, "raw_orders", make_skewed_orders(20)), path)
    counts = value_counts(stated_orders(read_csv(spark, path)), "amount", ["product"])
    assert max_codegen_method_size(counts) <= MAX_JIT_METHOD_BYTES
