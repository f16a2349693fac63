"""Performance tests for order loss risk scoring."""

from tests.support import (
    MAX_JIT_METHOD_BYTES,
    max_codegen_method_size,
    make_skewed_orders,
    write_shop,
)
from tillbook.queries.predictions import order_loss_risk


def test_loss_risk_scoring_codegen_stays_within_jit_limit(spark, tmp_path):
    products = [("P1", "Lamp", "Light", "12")]
    data_dir = write_shop(
        tmp_path, raw_orders=make_skewed_orders(200), raw_products=products
    )
    assert (
        max_codegen_method_size(order_loss_risk(spark, data_dir))
        <= MAX_JIT_METHOD_BYTES
    )
