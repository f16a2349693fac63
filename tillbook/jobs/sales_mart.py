"""A persisted sales mart for reporting tools that handles late-arriving and changed customers."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.joins import KeyStatistics
from tillbook.operators.parallel import run_concurrently
from tillbook.plans import mart
from tillbook.plans.changes import customer_history
from tillbook.plans.cleaning import standardize_customers
from tillbook.sources.scratch import scratch_scope
from tillbook.sources.stored import VersionedTable


class SalesMart:
    """A star schema with ``facts``, ``customers`` and ``products`` tables under one directory.

    A load writes the customer dimension first, and then the facts under the same version number.
    Readers use the fact table's version, so they never mix fact keys from one load with dimension
    rows from another.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.facts = VersionedTable(spark, f"{base_dir}/facts")
        self.customers = VersionedTable(spark, f"{base_dir}/customers")
        self.products = VersionedTable(spark, f"{base_dir}/products")

    def is_loaded(self) -> bool:
        """Return whether the initial load has completed."""
        return bool(self.facts.numbers())

    def load(
        self, orders: DataFrame, customer_versions: DataFrame, catalogue: DataFrame
    ) -> None:
        """Load an empty mart from cleaned orders, standardised customer rows and the catalogue."""
        if self.is_loaded():
            raise FileExistsError(
                f"{self.facts.path} is loaded; a new load would change its keys"
            )
        with scratch_scope(self.spark):
            key_stats = KeyStatistics(orders, ["customer_id", "product"])
            history = customer_history(customer_versions)
            run_concurrently(
                self.spark,
                lambda: self.customers.replace(
                    mart.customer_dimension(history, key_stats)
                ),
                lambda: self.products.replace(
                    mart.product_dimension(catalogue, key_stats)
                ),
            )
            facts = mart.order_facts(
                orders, self.customers.read(), self.products.read(), key_stats
            )
            self.facts.replace(facts, self.customers.numbers()[-1])

    def apply_customer_updates(self, raw_updates: DataFrame) -> None:
        """Merge a raw export into the customer dimension and rekey the facts to match.

        Idempotent: reapplying an export, even after an interruption, changes no rows or keys.
        """
        with scratch_scope(self.spark):
            previous_dim = self._customers_of_facts()
            updates = standardize_customers(raw_updates)
            self.customers.replace(mart.merge_customers(self.customers.read(), updates))
            rekeyed_facts = mart.move_facts(
                self.facts.read(), previous_dim, self.customers.read()
            )
            self.facts.replace(rekeyed_facts, self.customers.numbers()[-1])

    def read(self) -> DataFrame:
        """Read the facts from the last completed load, joined to both dimensions."""
        customers = self._customers_of_facts()
        return mart.join_dimensions(self.facts.read(), customers, self.products.read())

    def _customers_of_facts(self) -> DataFrame:
        return self.customers.read(max(self.facts.numbers(), default=None))
