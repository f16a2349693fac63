"""Read and write CSV tables. A table is one file or a folder of files, each with a header."""

from collections.abc import Iterable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import column
from tillbook.functions.csv_text import ends_inside_quotes, split_fields, unquote
from tillbook.functions.text import null_if_missing
from tillbook.operators.joins import lookup
from tillbook.operators.reshape import constant_rows
from tillbook.sources.csv_records import (
    POSITION_COLUMNS,
    CsvError,
    lines_to_records,
    merge_multiline_records,
    read_lines,
)
from tillbook.sources.filesystem import HadoopPath

SOURCE_ORDER = "_source_order"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # By default this is NUL, which the parser would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}
# Limit each part file to roughly one input split so a single task can read it in full.
_RECORDS_PER_FILE = 1_000_000

# (raw column name, number of earlier occurrences in the same header)
_HeaderKey = tuple[str, int]


class EmptyFileError(CsvError):
    """The file is empty and has no header."""


class MissingColumnsError(CsvError):
    """The header is missing a required column."""


class IncompleteOutputError(CsvError):
    """The folder contains partial output from an interrupted write."""


def read_csv(
    spark: SparkSession,
    path: str,
    required: Sequence[str] = (),
    *,
    source_order: bool = False,
) -> DataFrame:
    """Read all columns as strings using each file's header, with missing-value markers as null.

    Missing columns and fields become null, and extra fields are dropped. A non-required column
    whose name collides with another (case-insensitively) gets a suffix starting at ``_2``.
    ``source_order`` adds the ``SOURCE_ORDER`` column, which sorts rows in their original order.

    Files of any size are split across tasks. They are scanned eagerly once, so every error is
    raised by this call. If headers differ or fields span lines, the records are also materialized.
    """
    location = HadoopPath(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"No such file: {path}")
    if location.is_folder() and HadoopPath(spark, f"{path}/_temporary").exists():
        raise IncompleteOutputError(
            f"{path} was not written to its end; run its job again"
        )
    lines = read_lines(spark, path)
    header = (
        lines_to_records(lines)
        .select("file", "text", _parse_fields(F.col("text")).alias("names"))
        .first()
    )
    if header is None:
        raise EmptyFileError(f"{path} is empty")

    if _has_uniform_layout(lines_to_records(lines), header.text):
        header_keys = _build_header_keys(header.file, header.names, required)
        records = lines_to_records(lines).filter(F.col("text") != header.text)
    else:
        header_keys, records = _resolve_file_headers(
            lines_to_records(merge_multiline_records(lines)), required
        )

    indices = range(len(header_keys))
    if "places" in records.columns:
        indices = [F.col("places")[index] for index in indices]
    index_by_field = {f"field{i}": index for i, index in enumerate(indices)}
    quoted_df = records.withColumn("fields", split_fields(F.col("text"))).select(
        F.struct(*POSITION_COLUMNS).alias(SOURCE_ORDER),
        *[
            F.get("fields", index).alias(field)
            for field, index in index_by_field.items()
        ],
    )
    unquoted_df = quoted_df.withColumns(
        {field: unquote(F.col(field)) for field in index_by_field}
    )
    output_columns = [
        null_if_missing(F.col(field)).alias(name)
        for field, name in zip(
            index_by_field,
            _deduplicate_column_names(header_keys, required),
            strict=True,
        )
    ]
    # The generator blocks predicate pushdown, so each field is parsed once. Downstream filters would
    # otherwise inline the parsing at every reference, exceeding the JVM's method size limit.
    return unquoted_df.select(
        F.inline(F.array(F.struct(*output_columns))), *[SOURCE_ORDER] * source_order
    )


def _parse_fields(record: Column) -> Column:
    return F.transform(split_fields(record), unquote)


def _has_uniform_layout(lines: DataFrame, header: str) -> bool:
    """Return True if no field spans lines and every file has ``header`` only as its first line."""
    is_header = F.col("text") == header
    # Aggregating per split keeps the aggregates numeric, which avoids sorting the lines.
    split_stats = lines.groupBy("file", "split").agg(
        F.min("row")
        .eqNullSafe(F.min(F.when(is_header, F.col("row"))))
        .alias("starts_with_it"),
        F.count_if(is_header).alias("headers"),
        F.count_if(ends_inside_quotes(F.col("text"))).alias("continued"),
    )
    is_uniform = (
        F.min_by("starts_with_it", "split")
        & (F.sum("headers") == 1)
        & (F.sum("continued") == 0)
    )
    return (
        split_stats.groupBy("file")
        .agg(is_uniform.alias("fits"))
        .filter("NOT fits")
        .isEmpty()
    )


def _resolve_file_headers(
    records: DataFrame, required: Sequence[str]
) -> tuple[list[_HeaderKey], DataFrame]:
    """Return the union of all files' header keys, and the data records. If headers differ, add
    a ``places`` column with each key's field index in the record's source file."""
    header_rows = records.filter("is_header").select(
        "file", _parse_fields(F.col("text"))
    )
    keys_by_file = {
        file: _build_header_keys(file, names, required)
        for file, names in sorted(header_rows.collect())
    }
    header_keys = list(
        dict.fromkeys(key for file_keys in keys_by_file.values() for key in file_keys)
    )
    data_rows = records.filter("NOT is_header")
    if all(file_keys == header_keys for file_keys in keys_by_file.values()):
        return header_keys, data_rows
    layouts = [
        {
            "file": file,
            "places": [
                file_keys.index(key) if key in file_keys else None
                for key in header_keys
            ],
        }
        for file, file_keys in keys_by_file.items()
    ]
    layouts = constant_rows(
        records.sparkSession, layouts, "file:string,places:array<int>"
    )
    return header_keys, lookup(data_rows, layouts, ["file"])


def _build_header_keys(
    file: str, names: Sequence[str], required: Sequence[str]
) -> list[_HeaderKey]:
    if missing := [name for name in required if name not in names]:
        raise MissingColumnsError(f"{file} lacks the columns: {', '.join(missing)}")
    return [(name, names[:index].count(name)) for index, name in enumerate(names)]


def _deduplicate_column_names(
    header_keys: Iterable[_HeaderKey], required: Sequence[str]
) -> list[str]:
    """Make column names unique, ignoring case as Spark does. Required names are preserved."""
    used_names = {name.lower() for name in (*required, SOURCE_ORDER)}
    names = []
    for index, (raw_name, occurrence) in enumerate(header_keys):
        name = base_name = raw_name or f"_c{index}"
        suffixes = count(2)
        while name.lower() in used_names and (occurrence or raw_name not in required):
            name = f"{base_name}_{next(suffixes)}"
        used_names.add(name.lower())
        names.append(name)
    return names


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the folder with CSV output, using a header, ISO dates and empty fields for nulls."""
    rows.write.options(
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_RECORDS_PER_FILE,
    ).csv(path, mode="overwrite", dateFormat="yyyy-MM-dd", **_CSV_OPTIONS)


def read_back_csv(
    spark: SparkSession, path: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read unmodified :func:`write_csv` output, returning the same rows as :func:`read_csv`.

    These files share a header and line ending and have a bounded record count, so they need no
    validation scan, and multiline fields need no materialization or shuffle.
    """
    rows = spark.read.csv(path, multiLine=True, **_CSV_OPTIONS)
    names = [name for name, _ in _build_header_keys(path, rows.columns, required)]
    return rows.select(*[null_if_missing(column(name)).alias(name) for name in names])
