"""Column layouts, writer and typed readers for the four CSV reports."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillbook.functions.money import MONEY_TOTAL, parse_number
from tillbook.functions.text import parse_flag
from tillbook.operators.ordering import to_ordered_report
from tillbook.operators.parallel import run_concurrently
from tillbook.operators.reshape import union_labelled
from tillbook.sources.csv_files import SOURCE_ORDER, read_csv, write_csv
from tillbook.sources.filesystem import single_file


@dataclass(frozen=True)
class ReportLayout:
    """A report's columns, row label first, and the names of its total and optional average."""

    columns: tuple[str, ...]
    total: str = "total_revenue"
    average: str | None = None

    @property
    def label(self) -> str:
        return self.columns[0]


REPORTS = {
    "monthly_revenue": ReportLayout(("order_year_month", "total_revenue")),
    "top_customers": ReportLayout(
        ("customer_id", "name", "region", "total_spend", "churned"), total="total_spend"
    ),
    "category_performance": ReportLayout(
        ("category", "total_revenue", "average_order_value", "number_of_orders"),
        average="average_order_value",
    ),
    "regional_analysis": ReportLayout(
        (
            "region",
            "number_of_customers",
            "number_of_orders",
            "total_revenue",
            "average_revenue_per_customer",
        ),
        average="average_revenue_per_customer",
    ),
}


def csv_path(base_dir: str, table: str) -> str:
    """Return a table's CSV path within a raw or processed directory."""
    return f"{base_dir}/{table}.csv"


def write_report(
    report: DataFrame, processed_dir: str, name: str, subtotals: Sequence[str] = ()
) -> None:
    """Write a report as a single portable CSV file, keeping row order and omitting ``position``.

    ``subtotals`` columns come last, so readers unaware of them still see the standard layout.
    """
    with single_file(report.sparkSession, processed_dir, f"{name}.csv") as path:
        write_csv(report.select(*REPORTS[name].columns, *subtotals), path)


def read_report(
    spark: SparkSession, processed_dir: str, name: str, subtotals: Sequence[str] = ()
) -> DataFrame:
    """Read a stored report, restore its types and add each row's ``position`` in the file."""
    layout = REPORTS[name]
    columns = [*layout.columns, *subtotals]
    parsers: dict[str | None, Callable[[Column], Column]] = {
        **dict.fromkeys(
            [layout.total, *subtotals], lambda text: parse_number(text, MONEY_TOTAL)
        ),
        layout.average: lambda text: parse_number(text, DecimalType(38, 12)),
        "number_of_orders": lambda text: text.try_cast("bigint"),
        "number_of_customers": lambda text: text.try_cast("bigint"),
        "churned": parse_flag,
    }
    raw = read_csv(spark, csv_path(processed_dir, name), columns, source_order=True)
    typed = raw.withColumns(
        {field: parsers[field](F.col(field)) for field in columns if field in parsers}
    )
    return to_ordered_report(typed, [SOURCE_ORDER]).select(*columns, "position")


def read_reports(
    spark: SparkSession, processed_dir: str, subtotals: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Read all four stored reports. If one is missing, raise an error that names it."""
    tasks = [
        partial(read_report, spark, processed_dir, name, subtotals) for name in REPORTS
    ]
    return dict(zip(REPORTS, run_concurrently(spark, *tasks), strict=True))


def union_reports(
    reports: Mapping[str, DataFrame], subtotals: Sequence[str] = ()
) -> DataFrame:
    """Union all four reports into a common schema, filling missing columns with null."""
    renamed_reports = {}
    for name, report in reports.items():
        layout = REPORTS[name]
        column_mapping = {layout.label: "label", layout.total: "total"}
        if layout.average:
            column_mapping[layout.average] = "average"
        renamed_reports[name] = report.withColumnsRenamed(column_mapping)
    return union_labelled(renamed_reports, "report").select(
        "report",
        "position",
        "label",
        "name",
        "region",
        "total",
        *subtotals,
        "average",
        "number_of_orders",
        "number_of_customers",
        "churned",
    )
