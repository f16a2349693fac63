"""Company-wide refresh that consolidates all exports, feeds and branch files.

It writes the same outputs as the standard refresh, with two extra columns: ``source`` on clean
rows, and ``branch_total`` on report rows for the part of the total that came from branch files.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillbook.jobs import refresh
from tillbook.jobs.report_files import csv_path
from tillbook.operators.parallel import run_concurrently
from tillbook.operators.reshape import union_labelled
from tillbook.plans import deliveries
from tillbook.plans.consolidation import (
    BRANCH,
    CompanyExports,
    consolidate_customers,
    consolidate_orders,
)
from tillbook.plans.enrichment import clean_catalogue
from tillbook.plans.quality import (
    CleaningWithMetrics,
    clean_customers_with_metrics,
    clean_orders_with_metrics,
)
from tillbook.sources.csv_files import SOURCE_ORDER, read_back_csv, write_csv
from tillbook.sources.scratch import scratch_scope

BRANCH_TOTAL = "branch_total"


def run_consolidated_refresh(
    exports: CompanyExports,
    processed_dir: str,
    options: refresh.RefreshOptions = refresh.DEFAULTS,
) -> tuple[DataFrame, Row]:
    """Write the clean tables and reports, and return the quality report and the match audit.

    Medians and the churn reference date are computed across all sources. Redelivered files are
    deduplicated. Files that are empty or missing a column are listed in ``rejected_files.csv``.
    All outputs are overwritten, so the job is safe to rerun after a failure.
    """
    spark = exports.raw_orders.sparkSession
    with scratch_scope(spark):
        files = deliveries.deduplicate_deliveries(exports.export_files)

        def clean_customers() -> CleaningWithMetrics:
            raw_df = consolidate_customers(
                exports.raw_customers, exports.customer_updates, files
            )
            keep_order = options.keep_customer_order
            return clean_customers_with_metrics(
                raw_df, [SOURCE_ORDER], options.rules, keep_order=keep_order
            )

        def clean_orders() -> CleaningWithMetrics:
            raw_df = consolidate_orders(
                exports.raw_orders, exports.order_updates, files
            )
            return clean_orders_with_metrics(raw_df, options.rules)

        *cleaning_results, _ = run_concurrently(
            spark,
            clean_customers,
            clean_orders,
            lambda: _write_rejected_files(files, processed_dir),
        )
        quality_report = refresh.write_clean_tables(
            spark, cleaning_results, processed_dir
        )
        catalogue = clean_catalogue(exports.raw_products)
        subtotal_filters = {BRANCH_TOTAL: F.col("source") == BRANCH}
        audit = refresh.analyse_stored_tables(
            catalogue, processed_dir, options, read_back_csv, **subtotal_filters
        )
        return quality_report, audit


def _write_rejected_files(files: DataFrame, processed_dir: str) -> None:
    datasets = deliveries.REQUIRED_COLUMNS
    rejected = {name: deliveries.rejected_files(files, name) for name in datasets}
    write_csv(
        union_labelled(rejected, "dataset"), csv_path(processed_dir, "rejected_files")
    )
