"""Ingest CSV files delivered by branch shops. Each input row holds one file with its own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.csv_text import (
    first_record,
    split_fields,
    split_records,
    unquote,
)
from tillbook.operators.joins import lookup
from tillbook.operators.ordering import with_position
from tillbook.operators.reshape import with_pushdown_barrier
from tillbook.plans.cleaning import clean_customers, markers_to_null
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import CUSTOMER_FIELDS, ORDER_FIELDS

REQUIRED_COLUMNS = {"orders": ORDER_FIELDS, "customers": CUSTOMER_FIELDS}

SOURCE_ORDER = ("file_id", "record_no")


def file_fingerprint() -> Column:
    """Return a hash of the file name and content, used to detect duplicate deliveries."""
    return F.unhex(F.sha2(F.concat(F.sha2("content", 256), "file_name"), 256))


def deduplicate_deliveries(files: DataFrame) -> DataFrame:
    """Deduplicate files by dataset, name and content, keeping the earliest delivery.

    Only hashes are compared. Content is not shuffled as long as the duplicate IDs can be broadcast.
    """
    first_ids = files.groupBy("dataset", file_fingerprint()).agg(
        F.min("file_id").alias("file_id")
    )
    duplicate_ids = files.select("file_id").join(first_ids, "file_id", "left_anti")
    return files.join(
        materialize(duplicate_ids, "repeated-files"), "file_id", "left_anti"
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Add column name arrays: ``header`` (null for an empty file), ``required`` and ``absent``."""
    required = F.coalesce(
        *[
            F.when(F.col("dataset") == dataset, F.lit(sorted(columns)))
            for dataset, columns in REQUIRED_COLUMNS.items()
        ],
        F.array().cast("array<string>"),
    )
    line = F.col("header_line")
    return (
        files.withColumn(
            "header_line", with_pushdown_barrier(first_record(F.col("content")))
        )
        .withColumn(
            "header", F.when(line != "", F.transform(split_fields(line), unquote))
        )
        .withColumn("required", required)
        .withColumn("absent", F.array_except("required", "header"))
    )


def _rejection_reason() -> Column:
    """Return the reason a file is rejected, or null if it can be loaded."""
    return F.when(F.col("header").isNull(), "empty").when(
        F.size("absent") > 0, "missing_columns"
    )


def _missing_columns() -> Column:
    return F.concat_ws(",", "absent").alias("missing_columns")


def check_files(files: DataFrame) -> DataFrame:
    """Report each file's verdict, header issues, malformed record counts and first delivery ID."""
    header_width = F.size("header")
    widths = F.transform(
        split_records(F.col("content")), lambda line: F.size(split_fields(line))
    )
    extra_columns = F.filter("header", lambda name: ~F.array_contains("required", name))
    record_count = F.greatest(F.size("widths") - 1, F.lit(0))
    verdict = F.coalesce(
        _rejection_reason(), F.when(record_count == 0, "header_only").otherwise("ok")
    )
    validated = (
        _with_header(files)
        .withColumn("widths", widths)
        .select(
            "file_id",
            "dataset",
            verdict.alias("verdict"),
            _missing_columns(),
            F.greatest(F.size(extra_columns), F.lit(0)).alias("extra_columns"),
            record_count.alias("record_count"),
            F.size(F.filter("widths", lambda width: width < header_width)).alias(
                "short_records"
            ),
            F.size(F.filter("widths", lambda width: width > header_width)).alias(
                "long_records"
            ),
            file_fingerprint().alias("fingerprint"),
        )
    )
    validated = materialize(validated, "checked-files")
    first_ids = validated.groupBy("fingerprint").agg(
        F.min("file_id").alias("first_file_id")
    )
    return lookup(validated, first_ids, ["fingerprint"]).drop("fingerprint")


def rejected_files(files: DataFrame, dataset: str) -> DataFrame:
    """List the dataset's files that are empty or lack a required column, with name and reason."""
    return (
        _with_header(files.filter(F.col("dataset") == dataset))
        .select(
            "file_id",
            "file_name",
            _rejection_reason().alias("reason"),
            _missing_columns(),
        )
        .filter(F.col("reason").isNotNull())
    )


def read_records(files: DataFrame, dataset: str) -> DataFrame:
    """Parse the dataset's accepted files into one row per record, mapping fields by header name.

    Missing-value markers and fields absent from a short record become null. ``well_formed`` is true
    if the record has as many fields as its header. No shuffle is required.
    """
    columns = REQUIRED_COLUMNS[dataset]
    accepted = _with_header(files.filter(F.col("dataset") == dataset)).filter(
        _rejection_reason().isNull()
    )
    positions = F.array(
        *[F.array_position("header", name).cast("int") for name in columns]
    )
    lines = accepted.select(
        "file_id", "content", positions.alias("places"), F.size("header").alias("width")
    ).select(
        "file_id",
        "places",
        "width",
        F.posexplode(split_records(F.col("content"))).alias("record_no", "line"),
    )
    raw_records = (
        lines.filter(F.col("record_no") > 0)
        .withColumn("fields", split_fields(F.col("line")))
        .select(
            *SOURCE_ORDER,
            *[
                F.try_element_at("fields", F.col("places")[index]).alias(name)
                for index, name in enumerate(columns)
            ],
            (F.size("fields") == F.col("width")).alias("well_formed"),
        )
    )
    return markers_to_null(
        raw_records.withColumns({name: unquote(F.col(name)) for name in columns})
    )


def load_customers(files: DataFrame) -> DataFrame:
    """Load and clean customers from all accepted files, numbering them in source order."""
    records = read_records(files, "customers").drop("well_formed")
    customers = clean_customers(records, SOURCE_ORDER)
    return with_position(
        customers.select(*CUSTOMER_FIELDS, "is_valid_email", *SOURCE_ORDER),
        SOURCE_ORDER,
    )
