"""End-to-end tests for the CSV jobs, run through the CLI where possible."""

import csv
import json
import shutil
from pathlib import Path

import pytest
from tests.support import add_file, make_order, collect_tuples, write_shop
from tillbook.cli import main
from tillbook.jobs import publishing, refresh
from tillbook.jobs.report_files import REPORTS, write_report
from tillbook.plans.dashboard import View
from tillbook.queries.published import export_reports_json
from tillbook.queries.shop import cast_output_types
from tillbook.sources.csv_files import EmptyFileError, MissingColumnsError

CLEAN_TABLES = ("customers_clean", "orders_clean")

# Synthetic export with reordered and extra columns and no row_order.
EXPORT = {
    "customers": (
        "name,customer_id,email,region,signup_date,loyalty.tier\n"
        "Old Name,C1,a@shop.example,North,2023-01-05,bronze\n"
        "Bo Marsh,C2,bo,NA,never,\n"
        '" Vale, ""Ada""\nc/o É\\",C1,A@Shop.Example,North,5/1/2023,gold\n'
    ),
    "orders": (
        "order_id,customer_id,product,amount,order_date,status,till\n"
        "O1,C1,Lamp,10.005,2024-01-15,done,1\n"
        "O2,C1, Lamp,,06-20-2024,Completed,2\n"
        "O3,C2,Desk,1200,1/2/2024,complete,\n"
        "O4,GUEST,Lamp,30,soon,refund,1\n"
        ",,Lamp,99,2024-01-01,done,1\n"
    ),
    "products": "product_id,product_name,category,unit_price\nP1,Lamp,Lighting,10\n",
}


def write_export(raw_dir: Path) -> str:
    raw_dir.mkdir()
    for name, content in EXPORT.items():
        (raw_dir / f"{name}.csv").write_text(content, "utf-8")
    return str(raw_dir)


def read_stored_table(processed_dir: Path, name: str) -> list[dict]:
    """Read an output table with the stdlib CSV reader. Each report must be a single file."""
    path = processed_dir / f"{name}.csv"
    rows = []
    for part in [path] if name in REPORTS else sorted(path.glob("part-*")):
        with part.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_all_outputs(processed_dir: Path) -> dict:
    tables = {
        name: sorted(read_stored_table(processed_dir, name), key=str)
        for name in CLEAN_TABLES
    }
    return tables | {name: read_stored_table(processed_dir, name) for name in REPORTS}


@pytest.fixture(scope="module")
def processed(spark, tmp_path_factory) -> Path:
    tmp_dir = tmp_path_factory.mktemp("refresh")
    processed_dir = tmp_dir / "new" / "processed"
    raw_dir = write_export(tmp_dir / "raw")
    assert (
        main(["refresh", "--raw-dir", raw_dir, "--processed-dir", str(processed_dir)])
        == 0
    )
    return processed_dir


def test_clean_tables_keep_extra_columns_and_break_ties_by_file_order(processed):
    assert sorted(
        list(row.values()) for row in read_stored_table(processed, "customers_clean")
    ) == [
        ["Bo Marsh", "C2", "bo", "Unknown", "", "", "false"],
        [
            'Vale, "Ada"\nc/o É\\',
            "C1",
            "a@shop.example",
            "North",
            "2023-01-05",
            "gold",
            "true",
        ],
    ]
    assert sorted(
        list(row.values()) for row in read_stored_table(processed, "orders_clean")
    ) == [
        ["O1", "C1", "Lamp", "10.0050", "2024-01-15", "completed", "1", "2024-01"],
        ["O2", "C1", "Lamp", "20.0025", "2024-06-20", "completed", "2", "2024-06"],
        ["O3", "C2", "Desk", "1200.0000", "2024-02-01", "completed", "", "2024-02"],
        ["O4", "GUEST", "Lamp", "30.0000", "", "refunded", "1", ""],
    ]


def test_reports_are_written_in_declared_row_and_column_order(processed):
    assert [
        list(row.values()) for row in read_stored_table(processed, "top_customers")
    ] == [
        ["C2", "Bo Marsh", "Unknown", "1200.0000", "true"],
        ["C1", 'Vale, "Ada"\nc/o É\\', "North", "30.0075", "false"],
    ]
    for name, layout in REPORTS.items():
        assert tuple(read_stored_table(processed, name)[0]) == layout.columns


def test_rerun_after_interruption_matches_uninterrupted_run(
    spark, processed, tmp_path, caplog
):
    corrupted_dir = shutil.copytree(processed, tmp_path / "processed")
    (corrupted_dir / "top_customers.csv").unlink()
    # Simulate partial output from an interrupted write.
    (corrupted_dir / "orders_clean.csv" / "_temporary").mkdir()
    (corrupted_dir / "orders_clean.csv" / "part-99.csv").write_text(
        'order_id,cus\nO9,"C'
    )

    refresh.run_refresh(spark, write_export(tmp_path / "raw"), str(corrupted_dir))

    assert read_all_outputs(corrupted_dir) == read_all_outputs(processed)
    assert {
        record.getMessage()
        for record in caplog.records
        if record.levelname == "WARNING"
    } == {
        "customers: 1 dates are missing or unreadable and stay empty",
        "orders: 1 dates are missing or unreadable and stay empty",
    }
    assert "customers: duplicates_removed = 1" in caplog.messages
    assert "orders: nulls_before till = 1" in caplog.messages
    assert "1 orders match no product" in caplog.messages


def test_failed_report_write_preserves_previous_output(spark, processed, tmp_path):
    output_dir = shutil.copytree(processed, tmp_path / "processed")
    failing_df = spark.range(1, numPartitions=1).selectExpr(
        "'2024-01' AS order_year_month",
        "int(raise_error('a made-up failure')) AS total_revenue",
    )
    with pytest.raises(Exception, match="a made-up failure"):
        write_report(failing_df, str(output_dir), "monthly_revenue")
    assert read_all_outputs(output_dir) == read_all_outputs(processed)
    assert not list(output_dir.glob("_staging*"))


def test_control_totals_are_computed_from_output_files(spark, processed):
    assert sorted(
        collect_tuples(cast_output_types(refresh.control_totals(spark, str(processed))))
    ) == [
        ("category_performance", 2, 2, 1230.0075),
        ("customers_clean", 2, 2, None),
        ("monthly_revenue", 3, 3, 1230.0075),
        ("orders_clean", 4, 4, 1260.0075),
        ("regional_analysis", 2, 2, 1230.0075),
        ("top_customers", 2, 2, 1230.0075),
    ]


def test_clean_and_analyze_apply_cli_options(spark, tmp_path):
    dir_args = [
        "--raw-dir",
        write_export(tmp_path / "raw"),
        "--processed-dir",
        str(tmp_path),
    ]
    assert main(["clean", *dir_args, "--keep-customer-order"]) == 0
    assert [
        row["customer_id"] for row in read_stored_table(tmp_path, "customers_clean")
    ] == ["C2", "C1"]
    assert main(["analyze", *dir_args, "--top", "1", "--churn-days", "200"]) == 0
    assert [row["churned"] for row in read_stored_table(tmp_path, "top_customers")] == [
        "false"
    ]


def test_rules_file_overrides_date_formats_and_status_aliases(spark, tmp_path):
    rules_path = tmp_path / "rules.toml"
    rules_path.write_text(
        'order_date_styles = ["M/D/Y"]\n[status_spellings]\ncompleted = ["done"]'
    )
    dir_args = [
        "--raw-dir",
        write_export(tmp_path / "raw"),
        "--processed-dir",
        str(tmp_path),
    ]
    assert main(["clean", *dir_args, "--rules", str(rules_path)]) == 0
    assert [
        (row["order_date"], row["status"])
        for row in read_stored_table(tmp_path, "orders_clean")
    ] == [
        ("", "completed"),
        ("", "completed"),
        ("2024-01-02", "pending"),
        ("", "refunded"),
    ]


@pytest.mark.parametrize(
    "rule, complaint",
    [
        ('order_date_styles = ["Y-M/D"]', "is no date style"),
        ('signup_date_styles = "Y-M-D"', "is no date style"),
        ('status_spellings.shipped = ["sent"]', "is none of the statuses"),
        ('status_spellings.completed = ["Paid"]', "lower-case"),
        ("order_date_styles = []", "need a date style"),
        ("date_styles = []", "date_styles"),
    ],
)
def test_invalid_rule_is_rejected_before_job_starts(tmp_path, capsys, rule, complaint):
    (tmp_path / "rules.toml").write_text(rule)
    dir_args = ["--raw-dir", str(tmp_path), "--processed-dir", str(tmp_path)]
    with pytest.raises(SystemExit):
        main(["clean", *dir_args, "--rules", str(tmp_path / "rules.toml")])
    assert complaint in capsys.readouterr().err


def test_malformed_values_in_stored_orders_become_null(spark, processed, tmp_path):
    shutil.copytree(processed / "customers_clean.csv", tmp_path / "customers_clean.csv")
    # Simulate a manually edited file with malformed values.
    (tmp_path / "orders_clean.csv").write_text(
        "status,order_id,customer_id,product,amount,order_date,order_year_month\n"
        "completed,O1,C1,Lamp,lots,15/01/2024,2024-01\n"
    )
    refresh.run_analysis(spark, write_export(tmp_path / "raw"), str(tmp_path))
    assert (
        read_stored_table(tmp_path, "category_performance")[0]["average_order_value"]
        == ""
    )
    assert read_stored_table(tmp_path, "top_customers")[0]["churned"] == "true"


@pytest.mark.parametrize("table", EXPORT)
@pytest.mark.parametrize(
    "content, error",
    [(None, FileNotFoundError), ("", EmptyFileError), ("a\n", MissingColumnsError)],
)
def test_refresh_fails_on_invalid_input_before_writing(
    spark, tmp_path, table, content, error
):
    for name, text in {**EXPORT, table: content}.items():
        if text is not None:
            (tmp_path / f"{name}.csv").write_text(text, "utf-8")
    with pytest.raises(error, match=f"{table}.csv"):
        refresh.run_refresh(spark, str(tmp_path), str(tmp_path / "processed"))
    assert not (tmp_path / "processed").exists()


def test_each_report_is_exported_as_json_lines(processed, tmp_path):
    dir_args = ["--processed-dir", str(processed), "--json-dir", str(tmp_path)]
    assert main(["export-json", *dir_args]) == 0
    assert {file.name for file in tmp_path.glob("[!.]*")} == {
        f"{name}.jsonl" for name in REPORTS
    }
    lines = (tmp_path / "regional_analysis.jsonl").read_text().splitlines()
    assert [list(json.loads(line).values()) for line in lines] == [
        ["North", 1, 2, 30.0075, 30.0075],
        ["Unknown", 1, 2, 1200, 1200],
    ]


def test_nothing_is_published_if_a_report_is_missing(
    spark, processed, tmp_path, caplog
):
    partial_dir = shutil.copytree(processed, tmp_path / "partial")
    (partial_dir / "regional_analysis.csv").unlink()
    json_dir = tmp_path / "json"
    assert (
        main(
            [
                "export-json",
                "--processed-dir",
                str(partial_dir),
                "--json-dir",
                str(json_dir),
            ]
        )
        == 1
    )
    assert "regional_analysis.csv" in caplog.text and not json_dir.exists()
    with pytest.raises(FileNotFoundError, match="regional_analysis.csv"):
        publishing.dashboard_extract(spark, str(partial_dir), View())


def test_dashboard_applies_filter_and_sort_options(spark, processed, tmp_path):
    view_args = ["--first-month", "2024-02", "--sort-by", "name", "--direction", "desc"]
    output_dir = str(tmp_path / "panels")
    assert (
        main(
            [
                "dashboard",
                "--processed-dir",
                str(processed),
                *view_args,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    panels_df = spark.read.parquet(output_dir).filter(
        "panel IN ('revenue', 'customers')"
    )
    assert sorted(
        collect_tuples(panels_df, "panel", "position", "total_text", "churned_text")
    ) == [
        ("customers", 1, "$30.01", "No"),
        ("customers", 2, "$1,200.00", "Yes"),
        ("revenue", 1, "$1,200.00", None),
        ("revenue", 2, "$20.00", None),
    ]


def test_queries_can_be_listed_and_run(spark, sample_dir, capsys):
    assert main(["list"]) == 0
    assert "Completed revenue per month." in capsys.readouterr().out
    assert (
        main(["query", "date_format_audit", "--data-dir", f"{sample_dir}/sf0.001"]) == 0
    )
    assert "D/M/Y" in capsys.readouterr().out


def test_query_with_state_dir_resumes_from_previous_run(spark, tmp_path):
    data_dir = write_shop(tmp_path, raw_orders=[make_order("O1")])
    dir_args = ["--data-dir", data_dir, "--state-dir", str(tmp_path / "state")]
    assert main(["query", "stream_order_intake", *dir_args]) == 0

    add_file(tmp_path, "raw_orders", [make_order("O2")])
    (tmp_path / "raw_orders.parquet" / "part-0.parquet").unlink()
    assert (
        main(["query", "stream_order_intake", *dir_args, "--output", f"{tmp_path}/out"])
        == 0
    )
    assert sorted(
        collect_tuples(spark.read.parquet(f"{tmp_path}/out"), "order_id")
    ) == [("O1",), ("O2",)]

    with pytest.raises(SystemExit):
        main(["query", "monthly_revenue", *dir_args])


def test_refresh_handles_mixed_line_endings_and_cleans_up_scratch_tables(
    spark, tmp_path
):
    def list_scratch_files() -> set[Path]:
        return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*"))

    raw_dir = write_export(tmp_path / "raw")
    files_before = list_scratch_files()
    header = "order_id,customer_id,product,amount,order_date,status\r\n"
    orders = "".join(f"O{i},C1,Lamp,10,2024-01-15,done\n" for i in range(100))
    Path(raw_dir, "orders.csv").write_bytes((header + orders).encode())
    _, audit = refresh.run_refresh(spark, raw_dir, str(tmp_path))
    assert audit.order_rows == 100
    assert [
        float(row["total_revenue"])
        for row in read_stored_table(tmp_path, "monthly_revenue")
    ] == [1000]
    assert list_scratch_files() == files_before
