"""Publish the stored reports to a dashboard."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.jobs.report_files import REPORTS, ReportLayout, read_reports
from tillbook.operators.parallel import run_concurrently
from tillbook.operators.reshape import union_labelled
from tillbook.plans.dashboard import View, build_panels
from tillbook.sources.filesystem import single_file


def json_records(report: DataFrame, layout: ReportLayout) -> DataFrame:
    """Return each row's ``position``, ``label``, ``total`` and JSON ``record``, keeping nulls."""
    return report.select(
        "position",
        F.col(layout.label).alias("label"),
        F.col(layout.total).alias("total"),
        F.to_json(F.struct(*layout.columns), {"ignoreNullFields": "false"}).alias(
            "record"
        ),
    )


def export_json(spark: SparkSession, processed_dir: str, json_dir: str) -> DataFrame:
    """Write each stored report as JSON Lines to ``<json_dir>/<report>.jsonl``; return all records.

    Nothing is written unless all four reports exist.
    """
    exports = {
        name: json_records(report, REPORTS[name])
        for name, report in read_reports(spark, processed_dir).items()
    }

    def write_jsonl(name: str) -> None:
        with single_file(spark, json_dir, f"{name}.jsonl") as path:
            exports[name].select("record").write.text(path)

    run_concurrently(spark, *[partial(write_jsonl, name) for name in exports])
    return union_labelled(exports, "report")


def dashboard_extract(spark: SparkSession, processed_dir: str, view: View) -> DataFrame:
    """Build the dashboard panels for a view of the stored reports. Fails if a report is missing."""
    return build_panels(read_reports(spark, processed_dir), view)
