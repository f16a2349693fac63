"""Command-line interface: ``python -m tillbook <command>``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.dates import CHURN_DAYS
from tillbook.jobs import publishing, refresh
from tillbook.plans.dashboard import SORT_COLUMNS, View
from tillbook.plans.reports import TOP_CUSTOMERS
from tillbook.plans.rules import DEFAULT_CLEANING_RULES, CleaningRules
from tillbook.queries import all_queries
from tillbook.session import build_session
from tillbook.sources.csv_records import CsvError

log = logging.getLogger("tillbook")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        options.command == "query"
        and options.state_dir
        and not _is_stateful(options.name)
    ):
        parser.error(f"{options.name} stores nothing, so it takes no --state-dir")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        options.run(build_session(options.master), options)
    except (FileNotFoundError, CsvError) as error:
        log.error("%s", error)
        return 1
    return 0


def _clean(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean the customer and order exports and log data quality metrics."""
    refresh.run_cleaning(
        spark, options.raw_dir, options.processed_dir, _build_refresh_options(options)
    )


def _analyze(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the four reports from the clean tables."""
    refresh.run_analysis(
        spark, options.raw_dir, options.processed_dir, _build_refresh_options(options)
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean the exports, then build the reports."""
    refresh.run_refresh(
        spark, options.raw_dir, options.processed_dir, _build_refresh_options(options)
    )


def _build_refresh_options(options: argparse.Namespace) -> refresh.RefreshOptions:
    names = [
        field.name for field in fields(refresh.RefreshOptions) if field.name in options
    ]
    return refresh.RefreshOptions(**{name: getattr(options, name) for name in names})


def _load_rules_file(path: str) -> CleaningRules:
    try:
        return CleaningRules.from_toml(Path(path).read_text("utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def _export_json(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the stored reports as JSON lines."""
    publishing.export_json(spark, options.processed_dir, options.json_dir)


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Filter, search, sort and format the stored reports."""
    descending = options.direction and options.direction == "desc"
    month_range = options.first_month, options.last_month
    view = View(*month_range, options.search, options.sort_by, descending)
    _write_or_show(
        publishing.dashboard_extract(spark, options.processed_dir, view), options
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query on a directory of raw Parquet tables."""
    state_kwargs = {"state_dir": options.state_dir} if options.state_dir else {}
    _write_or_show(
        all_queries()[options.name](spark, options.data_dir, **state_kwargs), options
    )


def _is_stateful(query_name: str) -> bool:
    return "state_dir" in inspect.signature(all_queries()[query_name]).parameters


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Retail analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(name: str, handler, *dir_options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for dir_option in dir_options:
            subparser.add_argument(f"--{dir_option}-dir", required=True)
        return subparser

    clean_parser = add_command("clean", _clean, "raw", "processed")
    analyze_parser = add_command("analyze", _analyze, "raw", "processed")
    refresh_parser = add_command("refresh", _refresh, "raw", "processed")
    for subparser in (clean_parser, refresh_parser):
        subparser.add_argument(
            "--rules",
            type=_load_rules_file,
            default=DEFAULT_CLEANING_RULES,
            help="a TOML file with the shop's own date styles and status spellings",
        )
        subparser.add_argument(
            "--keep-customer-order",
            action="store_true",
            help="write customers in export order",
        )
    for subparser in (analyze_parser, refresh_parser):
        subparser.add_argument(
            "--top", type=int, default=TOP_CUSTOMERS, help="customers to report"
        )
        subparser.add_argument(
            "--churn-days",
            type=int,
            default=CHURN_DAYS,
            help="quiet days that are not yet churn",
        )

    add_command("export-json", _export_json, "processed", "json")

    dashboard_parser = add_command("dashboard", _dashboard, "processed")
    dashboard_parser.add_argument("--first-month", default="", metavar="YYYY-MM")
    dashboard_parser.add_argument("--last-month", default="", metavar="YYYY-MM")
    dashboard_parser.add_argument(
        "--search", default="", help="part of a customer's name or region"
    )
    dashboard_parser.add_argument(
        "--sort-by", choices=SORT_COLUMNS, default="total_spend"
    )
    dashboard_parser.add_argument("--direction", choices=("asc", "desc"))

    query_parser = add_command("query", _query, "data")
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "--state-dir", help="keep a load's or stream's tables here, and resume them"
    )

    for subparser in (dashboard_parser, query_parser):
        subparser.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=100, help="rows to show otherwise"
        )
    return parser
