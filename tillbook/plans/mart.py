"""A star schema with an order fact table and customer and product dimensions.

Surrogate keys are sequential rather than hashed, so they cannot collide. Each customer ID or
product in the orders that has no dimension row, including null, gets its own placeholder row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import UNKNOWN
from tillbook.operators.as_of import lookup_as_of
from tillbook.operators.joins import KeyStatistics, null_safe_join
from tillbook.operators.ordering import with_position
from tillbook.operators.reshape import union_all
from tillbook.plans.changes import revised_periods
from tillbook.plans.enrichment import deduplicate_catalogue
from tillbook.sources.scratch import materialize

# Keep the customer ID in the facts so they can be re-keyed without joining the full dimension.
FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_key",
    "product_key",
    "amount",
    "order_date",
    "status",
)


def customer_dimension(history: DataFrame, key_stats: KeyStatistics) -> DataFrame:
    """Build the SCD Type 2 customer dimension, with placeholders for IDs found only in orders."""
    dimension = _with_placeholders(
        materialize(history, "history"), key_stats, "customer_id", "region"
    )
    return with_position(dimension, ["customer_id", "valid_from"], "customer_key")


def product_dimension(catalogue: DataFrame, key_stats: KeyStatistics) -> DataFrame:
    """Build one dimension row per catalogue name, plus placeholders for unmatched products."""
    dimension = _with_placeholders(
        deduplicate_catalogue(catalogue), key_stats, "product", "category"
    )
    return with_position(dimension, ["product"], "product_key")


def _with_placeholders(
    dimension: DataFrame, key_stats: KeyStatistics, key: str, attribute: str
) -> DataFrame:
    unmatched_keys = null_safe_join(
        key_stats.counts(key).select(key), dimension, [key], "left_anti"
    )
    flagged_dfs = [
        dimension.withColumn("is_placeholder", F.lit(False)),
        unmatched_keys.withColumn("is_placeholder", F.lit(True)),
    ]
    return union_all(flagged_dfs).withColumn(
        attribute, F.coalesce(attribute, F.lit(UNKNOWN))
    )


def order_facts(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    key_stats: KeyStatistics,
) -> DataFrame:
    """Build order facts with the product key and the customer key as of the order date."""
    facts = key_stats.lookup(
        orders, products.select("product", "product_key"), "product"
    )
    return _with_customer_key(facts, customers, key_stats.counts("customer_id")).select(
        *FACT_COLUMNS
    )


def merge_customers(dimension: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert standardised updates into the customer dimension.

    A version keeps its surrogate key when its values are overwritten or its validity period is
    split. New versions get keys above the current maximum. Placeholders for late-arriving customers
    are removed.
    """
    versions = dimension.filter(~F.col("is_placeholder"))
    revised = revised_periods(versions, updates, lasting=["customer_key"])
    revised = materialize(
        revised.withColumn("is_placeholder", F.lit(False)), "revised-members"
    )
    key = F.col("customer_key")
    inserts = with_position(
        revised.filter(key.isNull()), ["customer_id", "valid_from"], "customer_key"
    )
    return union_all(
        [
            dimension.join(
                revised.select("customer_id").distinct(), "customer_id", "left_anti"
            ),
            revised.filter(key.isNotNull()),
            inserts.withColumn("customer_key", key + _max_customer_key(dimension)),
        ]
    )


def move_facts(facts: DataFrame, old_dim: DataFrame, new_dim: DataFrame) -> DataFrame:
    """Re-key facts from the customer dimension ``old_dim`` to ``new_dim``.

    Only customers with a new version are looked up. The facts are not shuffled as long as those
    customers can be broadcast.
    """
    changed_ids = new_dim.filter(
        F.col("customer_key") > _max_customer_key(old_dim)
    ).select("customer_id")
    versions = new_dim.join(changed_ids.distinct(), "customer_id", "left_semi")
    rekeyed = _with_customer_key(
        facts.withColumnRenamed("customer_key", "former_key"), versions
    )
    key = F.coalesce("customer_key", "former_key")
    return rekeyed.withColumn("customer_key", key).select(*FACT_COLUMNS)


def join_dimensions(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the customer's version and region and the product's name and category to each fact."""
    key_stats = KeyStatistics(facts, ["customer_key", "product_key"])
    for key, dimension in {
        "customer_key": customers.select("customer_key", "valid_from", "region"),
        "product_key": products.select("product_key", "product", "category"),
    }.items():
        facts = key_stats.lookup(facts, dimension, key)
    return facts


def _with_customer_key(
    facts: DataFrame, dimension: DataFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    order_date = F.col("order_date")
    return lookup_as_of(
        facts,
        dimension,
        "customer_id",
        order_date,
        "customer_key",
        key_counts=key_counts,
    )


def _max_customer_key(customers: DataFrame) -> int:
    return customers.agg(F.max("customer_key")).first()[0] or 0
