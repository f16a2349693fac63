"""Dashboard outputs, derived from reports that are first written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs import publishing, refresh
from tillbook.plans.dashboard import View
from tillbook.queries.shop import Shop, cast_output_types
from tillbook.sources.scratch import new_scratch_path

DEFAULT_VIEW = View("2023-01", "2024-06", search="mar", sort_by="churned")


def _store_reports(shop: Shop) -> str:
    """Write the four reports to a new scratch folder and return its path."""
    folder = new_scratch_path(shop.spark, "reports")
    customers = shop.customers_with("name", "region")
    refresh.store_reports(shop.orders, customers, shop.catalogue, folder)
    return folder


def export_reports_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored reports as JSON and return the records."""
    reports_dir = _store_reports(Shop(spark, data_dir))
    return cast_output_types(
        publishing.export_json(spark, reports_dir, new_scratch_path(spark, "json"))
    )


def extract_dashboard_panels(
    spark: SparkSession, data_dir: str, view: View = DEFAULT_VIEW
) -> DataFrame:
    """Extract the four dashboard panels from the stored reports, formatted for display."""
    return publishing.dashboard_extract(
        spark, _store_reports(Shop(spark, data_dir)), view
    )
