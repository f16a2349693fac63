"""Test helpers for building input tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from tillbook.queries.definitions import get_query_sql
from tillbook.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "money": pa.decimal128(20, 4),
    "ints": pa.list_(pa.int32()),
    "timestamp_ntz": pa.timestamp("us"),
}

DEFAULT_RECEIVED_AT = datetime(2025, 1, 1)
# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8000


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(names, row, strict=True)) for row in rows],
        pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields]),
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a schema string or the name of a raw table."""
    schema = SCHEMAS.get(schema, schema)
    spark_schema = schema.replace(" money", " decimal(20,4)").replace(
        " ints", " array<int>"
    )
    return spark.createDataFrame(make_arrow_table(schema, rows), spark_schema)


def evaluate(
    spark: SparkSession, expression: Column, values: Iterable, data_type="string"
) -> list:
    """Evaluate the expression for each input value, supplied as column ``x``."""
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def make_order(
    order_id="O1",
    customer_id="C1",
    product="Lamp",
    amount="10",
    order_date="2024-01-15",
    status="completed",
    received_at=DEFAULT_RECEIVED_AT,
) -> tuple:
    return order_id, customer_id, product, amount, order_date, status, received_at


def make_skewed_orders(count: int) -> list[tuple]:
    """Build raw orders within one year, with half for one customer and a few each for the rest."""
    return [
        make_order(
            f"O{n}",
            f"C{n % 2 * (n % 997)}",
            amount=str(10 + n % 7),
            order_date=f"2024-{n % 11 + 1}-{n % 28 + 1}",
            status="completed" if n % 5 else "refunded",
        )
        for n in range(count)
    ]


def make_customer(
    row_order,
    customer_id="C1",
    name="Ada Vale",
    email="ada@shop.example",
    region="North",
    signup_date="2023-01-01",
) -> tuple:
    """Build a raw customer row. All names and addresses in the tests are synthetic."""
    return row_order, customer_id, name, email, region, signup_date


def write_shop(
    data_dir: Path, files_per_table: int = 1, **tables: Sequence[Sequence]
) -> str:
    """Write each raw table as a directory of Parquet files. Omitted tables are written empty."""
    for table in SCHEMAS:
        rows = tables.get(table, [])
        for part in range(files_per_table):
            add_file(data_dir, table, rows[part::files_per_table])
    return str(data_dir)


def add_file(data_dir: Path, table: str, rows: Sequence[Sequence]) -> None:
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Write, then rename, so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(SCHEMAS[table], rows), table_dir / "_landing")
    (table_dir / "_landing").rename(table_dir / f"part-{part_number}.parquet")


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the raw tables registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named query's reference SQL in DuckDB and return the result."""
    return pa.table(connect_duckdb(data_dir).sql(get_query_sql(query_name)).arrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles use a 1e-9 tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, got.values(), wanted.values())
        ), f"{got} is not {wanted}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples in DataFrame order, optionally selecting only ``columns``."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def measure_job_metrics(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> dict[str, int]:
    """Build and execute a DataFrame, returning job, I/O and shuffle metrics covering both steps."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        build_df().write.format("noop").mode("append").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    metrics = (
        "inputRecords",
        "outputRecords",
        "shuffleWriteRecords",
        "shuffleWriteBytes",
    )
    totals = {name: sum(getattr(stage, name)() for stage in stages) for name in metrics}
    max_tasks = max((stage.numTasks() for stage in stages), default=0)
    return {"jobs": len(job_ids), "most_tasks": max_tasks, **totals}


def max_codegen_method_size(df: DataFrame) -> int:
    """Execute the DataFrame and return the size in bytes of its largest generated method."""
    df.collect()
    debug = getattr(
        df.sparkSession._jvm.org.apache.spark.sql.execution.debug, "package"
    )
    stages = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
    return max(stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size()))
