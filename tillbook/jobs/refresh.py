"""Refresh job: transform three raw CSV exports into two cleaned tables and four reports.

The raw directory contains ``customers.csv``, ``orders.csv`` and ``products.csv``. The job is
idempotent: every output depends only on the inputs and overwrites its previous version, so an
interrupted job can be rerun.

As long as the catalogue and the product medians can be broadcast, the orders are parsed three times
(for the medians, for cleaning and for the reports) and individual order rows are never shuffled.
Each job releases its scratch tables on exit.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import CHURN_DAYS, parse_date
from tillbook.functions.money import MONEY_TOTAL, parse_number, total
from tillbook.jobs.report_files import REPORTS, csv_path, write_report
from tillbook.operators.parallel import run_concurrently
from tillbook.operators.reshape import constant_rows, union_all
from tillbook.plans import quality, reports
from tillbook.plans.enrichment import clean_catalogue
from tillbook.plans.rules import DEFAULT_CLEANING_RULES, CleaningRules
from tillbook.sources.csv_files import SOURCE_ORDER, read_back_csv, read_csv, write_csv
from tillbook.sources.scratch import materialize, scratch_scope
from tillbook.sources.tables import CUSTOMER_FIELDS, ORDER_FIELDS, PRODUCT_FIELDS

log = logging.getLogger(__name__)

CsvReader = Callable[[SparkSession, str, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class RefreshOptions:
    """Cleaning and reporting options. Preserving the customers' source order requires a sort."""

    rules: CleaningRules = DEFAULT_CLEANING_RULES
    keep_customer_order: bool = False
    top: int = reports.TOP_CUSTOMERS
    churn_days: int = CHURN_DAYS


DEFAULTS = RefreshOptions()


def run_refresh(
    spark: SparkSession,
    raw_dir: str,
    processed_dir: str,
    options: RefreshOptions = DEFAULTS,
) -> tuple[DataFrame, Row]:
    """Run cleaning and analysis, and return the quality report and the unmatched order counts.

    All three inputs are validated first, so an invalid one leaves the existing outputs unchanged.
    """
    with scratch_scope(spark):
        catalogue, *cleaning_results = run_concurrently(
            spark,
            lambda: _read_catalogue(spark, raw_dir),
            *_build_cleaning_tasks(spark, raw_dir, options),
        )
        quality_report = write_clean_tables(spark, cleaning_results, processed_dir)
        return quality_report, analyse_stored_tables(
            catalogue, processed_dir, options, read_back_csv
        )


def run_cleaning(
    spark: SparkSession,
    raw_dir: str,
    processed_dir: str,
    options: RefreshOptions = DEFAULTS,
) -> DataFrame:
    """Write ``customers_clean`` and ``orders_clean``, and return the quality report.

    Both inputs are validated before anything is written. Ties between versions of a customer are
    broken by the ``row_order`` column if present, otherwise by position in the source files.
    """
    with scratch_scope(spark):
        cleaning_results = run_concurrently(
            spark, *_build_cleaning_tasks(spark, raw_dir, options)
        )
        return write_clean_tables(spark, cleaning_results, processed_dir)


def _build_cleaning_tasks(
    spark: SparkSession, raw_dir: str, options: RefreshOptions
) -> list[Callable[[], quality.CleaningWithMetrics]]:
    """Return one callable per export that validates it and builds its cleaning plan."""

    def clean_customers() -> quality.CleaningWithMetrics:
        raw = read_csv(
            spark, csv_path(raw_dir, "customers"), CUSTOMER_FIELDS, source_order=True
        )
        tiebreak_columns = [SOURCE_ORDER]
        if "row_order" in raw.columns:
            raw = raw.withColumn("row_order", F.col("row_order").try_cast("bigint"))
            tiebreak_columns.insert(0, "row_order")
        return quality.clean_customers_with_metrics(
            raw, tiebreak_columns, options.rules, keep_order=options.keep_customer_order
        )

    def clean_orders() -> quality.CleaningWithMetrics:
        raw = read_csv(spark, csv_path(raw_dir, "orders"), ORDER_FIELDS)
        return quality.clean_orders_with_metrics(raw, options.rules)

    return [clean_customers, clean_orders]


def write_clean_tables(
    spark: SparkSession,
    cleaning_results: Sequence[quality.CleaningWithMetrics],
    processed_dir: str,
) -> DataFrame:
    """Write the cleaned tables concurrently, then log and return their quality report."""
    tasks = [
        partial(_write_clean_table, result, processed_dir)
        for result in cleaning_results
    ]
    metric_rows = [
        row for table_rows in run_concurrently(spark, *tasks) for row in table_rows
    ]
    for dataset, metric, column_name, value in metric_rows:
        log.info("%s: %s = %d", dataset, f"{metric} {column_name}".strip(), value)
        if metric == "unparsable_dates" and value:
            log.warning(
                "%s: %d dates are missing or unreadable and stay empty", dataset, value
            )
    return constant_rows(
        spark, [row.asDict() for row in metric_rows], quality.REPORT_SCHEMA
    )


def _write_clean_table(
    cleaning: quality.CleaningWithMetrics, processed_dir: str
) -> list[Row]:
    """Write a cleaned table and return its quality report rows."""
    observation = Observation()
    write_csv(
        cleaning.observed(observation),
        csv_path(processed_dir, f"{cleaning.dataset}_clean"),
    )
    return observation.get["lines"]


def run_analysis(
    spark: SparkSession,
    raw_dir: str,
    processed_dir: str,
    options: RefreshOptions = DEFAULTS,
) -> Row:
    """Write the four reports from the stored cleaned tables; return the unmatched order counts."""
    with scratch_scope(spark):
        return analyse_stored_tables(
            _read_catalogue(spark, raw_dir), processed_dir, options
        )


def analyse_stored_tables(
    catalogue: DataFrame,
    processed_dir: str,
    options: RefreshOptions,
    reader: CsvReader = read_csv,
    **subtotals: Column,
) -> Row:
    """Run the same analysis as :func:`run_analysis` with a cleaned catalogue from any source.

    A job that has just written the cleaned tables can pass a ``reader`` that skips validation. Each
    of ``subtotals`` is a predicate on the orders; matching revenue is reported in its own column.
    """
    spark = catalogue.sparkSession
    summaries, customers = run_concurrently(
        spark,
        lambda: _build_summaries(
            _read_clean_orders(spark, processed_dir, reader), catalogue, **subtotals
        ),
        lambda: reader(
            spark, csv_path(processed_dir, "customers_clean"), CUSTOMER_FIELDS
        ),
    )
    audit = _write_reports(
        *summaries, customers, processed_dir, options, list(subtotals)
    )
    log.info("%d orders match no named customer", audit.unmatched_customers)
    log.info("%d orders match no product", audit.unmatched_products)
    return audit


def _read_clean_orders(
    spark: SparkSession, processed_dir: str, reader: CsvReader
) -> DataFrame:
    """Read the cleaned orders and parse amounts and ISO dates; unparsable values become null."""
    path = csv_path(processed_dir, "orders_clean")
    return reader(spark, path, [*ORDER_FIELDS, "order_year_month"]).withColumns(
        {
            "amount": parse_number(F.col("amount")),
            "order_date": parse_date(F.col("order_date")),
        }
    )


def _read_catalogue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean_catalogue(
        read_csv(spark, csv_path(raw_dir, "products"), PRODUCT_FIELDS)
    )


def store_reports(
    orders: DataFrame,
    customers: DataFrame,
    catalogue: DataFrame,
    processed_dir: str,
    options: RefreshOptions = DEFAULTS,
) -> Row:
    """Write the four reports in one pass over the orders; return the unmatched order counts."""
    return _write_reports(
        *_build_summaries(orders, catalogue), customers, processed_dir, options
    )


def _build_summaries(
    orders: DataFrame, catalogue: DataFrame, **subtotals: Column
) -> tuple[DataFrame, DataFrame]:
    projected = orders.withColumns(subtotals).select(
        *ORDER_FIELDS, "order_year_month", *subtotals
    )
    return reports.materialize_summaries(
        projected, catalogue, **{name: F.col(name) for name in subtotals}
    )


def _write_reports(
    sales: DataFrame,
    summary: DataFrame,
    customers: DataFrame,
    processed_dir: str,
    options: RefreshOptions,
    subtotals: Sequence[str] = (),
) -> Row:
    def write(name: str, report: DataFrame) -> None:
        write_report(report, processed_dir, name, subtotals)

    def write_regional_report() -> Row:
        regions = materialize(
            reports.region_summary(summary, customers, subtotals), "regions"
        )
        write("regional_analysis", reports.regional_analysis(regions, subtotals))
        return reports.unmatched_audit(regions).first()

    top_customers = reports.top_customers(
        summary, customers, options.top, options.churn_days, subtotals
    )
    other_reports = {
        "monthly_revenue": reports.monthly_revenue(sales, subtotals),
        "top_customers": top_customers,
        "category_performance": reports.category_performance(sales, subtotals),
    }
    tasks = [partial(write, name, report) for name, report in other_reports.items()]
    audit, *_ = run_concurrently(sales.sparkSession, write_regional_report, *tasks)
    return audit


def control_totals(spark: SparkSession, processed_dir: str) -> DataFrame:
    """Return the row count, distinct key count and total amount of the six refresh outputs."""
    outputs = {
        "customers_clean": ("customer_id", None),
        "orders_clean": ("order_id", "amount"),
        **{name: (layout.label, layout.total) for name, layout in REPORTS.items()},
    }

    def compute_totals(name: str) -> DataFrame:
        key_col, amount_col = outputs[name]
        sum_expr = (
            total(parse_number(F.col(amount_col), MONEY_TOTAL))
            if amount_col
            else F.lit(None)
        )
        return read_back_csv(spark, csv_path(processed_dir, name), [key_col]).agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(key_col).alias("distinct_keys"),
            sum_expr.alias("total"),
        )

    return union_all(
        run_concurrently(spark, *[partial(compute_totals, name) for name in outputs])
    )
