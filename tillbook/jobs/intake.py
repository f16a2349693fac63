"""Ingestion jobs that record rejected files and quarantine invalid rows."""

from pyspark.sql import DataFrame

from tillbook.plans import deliveries
from tillbook.plans.audits import faulty_orders
from tillbook.sources.stored import VersionedTable


def scan_order_files(files: DataFrame, rejected: VersionedTable) -> DataFrame:
    """Read records from the delivered order files, listing invalid files in ``rejected``."""
    rejected.replace(deliveries.rejected_files(files, "orders"))
    return deliveries.read_records(files, "orders")


def load_customer_files(files: DataFrame, rejected: VersionedTable) -> DataFrame:
    """Load clean customers from the delivered files, listing invalid files in ``rejected``."""
    rejected.replace(deliveries.rejected_files(files, "customers"))
    return deliveries.load_customers(files)


def quarantine_orders(raw_orders: DataFrame, quarantine: VersionedTable) -> DataFrame:
    """Overwrite ``quarantine`` with the raw orders that have an invalid field, and read it back."""
    quarantine.replace(faulty_orders(raw_orders))
    return quarantine.read()
