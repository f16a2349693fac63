"""Tests for how often the amount model scans its input."""

from pyspark.sql import functions as F

from tests.support import make_skewed_orders, write_shop
from tillbook.models.amounts import predict_amounts
from tillbook.queries.shop import Shop


def test_training_iterations_do_not_reparse_orders(spark, tmp_path):
    shop = Shop(spark, write_shop(tmp_path, raw_orders=make_skewed_orders(200)))
    read_count = spark.sparkContext.accumulator(0)

    def count_read(amount):
        read_count.add(1)
        return amount

    amount = F.udf(count_read, "decimal(20,4)").asNondeterministic()("amount")
    predictions_df = predict_amounts(
        shop.stated_orders.withColumn("amount", amount), shop.catalogue
    )
    amounts = [row.predicted_amount for row in predictions_df.collect()]
    assert len(amounts) > 40 and all(9 < value < 18 for value in amounts)
    assert read_count.value == 2 * 200
