"""Schemas and readers for a shop's raw Parquet tables. Business fields are unvalidated strings."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.filesystem import HadoopPath

ORDER_FIELDS = ("order_id", "customer_id", "product", "amount", "order_date", "status")
CUSTOMER_FIELDS = ("customer_id", "name", "email", "region", "signup_date")
PRODUCT_FIELDS = ("product_id", "product_name", "category", "unit_price")


def _build_string_schema(fields: tuple[str, ...]) -> str:
    return ", ".join(f"{field} string" for field in fields)


SCHEMAS = {
    "raw_orders": f"{_build_string_schema(ORDER_FIELDS)}, received_at timestamp_ntz",
    "raw_customers": f"row_order bigint, {_build_string_schema(CUSTOMER_FIELDS)}",
    "raw_products": _build_string_schema(PRODUCT_FIELDS),
    "customer_updates": f"row_order bigint, {_build_string_schema(CUSTOMER_FIELDS)}",
    "order_updates": f"change_no bigint, {_build_string_schema(ORDER_FIELDS)}, received_at timestamp_ntz",
    "export_files": (
        "file_id bigint, file_name string, dataset string, content string, "
        "received_at timestamp_ntz"
    ),
}

# By default, a file stream skips files more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"
_BATCH_BYTES_PER_CORE = 2**29


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be one file or a folder of files."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read a table as a file stream, with about ``batch_bytes`` per micro-batch.

    The default batch size is large enough to keep every core busy. New files in the table's
    folder are picked up as they arrive.
    """
    name = f"{table}.parquet"
    location = HadoopPath(spark, f"{data_dir}/{name}")
    if not location.exists():
        raise FileNotFoundError(f"No such table: {data_dir}/{name}")
    # A file stream requires a folder or a glob pattern, so match a single file with a glob.
    path = f"{data_dir}/{name}" if location.is_folder() else f"{data_dir}/{{{name}}}"
    batch_bytes = (
        batch_bytes or spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    )
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.option("maxFileAge", _MAX_FILE_AGE).parquet(path)
