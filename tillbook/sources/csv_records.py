"""Read records from CSV files of any size, in parallel across input splits.

Records end at LF, CRLF or EOF, and empty lines are skipped. A line break inside quotes does not end
a record, so parsing a line depends on the preceding lines. Two flags fully describe a line's quote
state transition: whether it ends inside quotes when it starts outside (``opens``) and when it
starts inside (``stays``). Transitions compose, so only one state is carried between splits.

Lines and records include ``POSITION_COLUMNS``, which sort them in their original file order.
"""

from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.csv_text import ends_inside_quotes
from tillbook.operators.joins import lookup
from tillbook.operators.reshape import constant_rows
from tillbook.sources.scratch import materialize

POSITION_COLUMNS = ("file", "split", "row")

_EMPTY_LINES = ("", "\r")


class CsvError(ValueError):
    """A CSV table exists but is invalid."""


class UnclosedQuoteError(CsvError):
    """A file ends inside a quoted field, for example because it was truncated."""


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line as ``text``. Positions are valid for one scan only, as splits may change."""
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("text"),
    )


def lines_to_records(lines: DataFrame) -> DataFrame:
    """Drop empty lines and strip a trailing CR, treating each line as a complete record."""
    text = F.col("text")
    content = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    return lines.filter(~text.isin(*_EMPTY_LINES)).withColumn("text", content)


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines spanned by quoted fields, shuffling only the splits that contain such fields.

    The result is backed by materialized tables, so positions are stable across scans. The first
    record of each file is flagged with ``is_header``.
    """
    text = F.col("text")
    stays_quoted = ~text.contains('"') | ends_inside_quotes(F.concat(F.lit('"'), text))
    flagged_lines = lines.withColumns(
        {"opens": ends_inside_quotes(text), "stays": stays_quoted}
    )
    flagged_lines = materialize(flagged_lines, "csv-lines")
    schema = "file:string,split:bigint,begun_in:bigint,head_end:bigint"
    summaries = _summarize_splits(flagged_lines)
    multiline_splits = constant_rows(
        lines.sparkSession, _find_multiline_splits(summaries), schema
    )

    # Assign a split's leading continuation lines to the split where their record starts.
    is_leading_line = F.col("row") <= F.coalesce("head_end", "row")
    start_split = F.coalesce(F.when(is_leading_line, F.col("begun_in")), "split")
    affected_lines = lookup(
        flagged_lines, multiline_splits, POSITION_COLUMNS[:2], "inner"
    ).withColumn("home", start_split)
    unaffected_lines = lookup(
        flagged_lines, multiline_splits, POSITION_COLUMNS[:2], "left_anti"
    ).select(*POSITION_COLUMNS, "text")
    records = unaffected_lines.unionByName(
        materialize(_assemble_records(affected_lines), "csv-records")
    )

    # Row IDs are unique across the materialized lines, so they alone identify the headers.
    header_ids = {
        summary.file: summary.first_row
        for summary in reversed(summaries)
        if summary.first_row is not None
    }
    header_ids_sql = ", ".join(map(str, header_ids.values()))
    return records.withColumn("is_header", F.expr(f"row IN ({header_ids_sql})"))


def _summarize_splits(lines: DataFrame) -> list[Row]:
    """Collect a summary of each split's quote state transitions, in file order."""
    opens_quote = F.col("opens")
    stays_quoted = F.col("stays")
    row_id = F.col("row")
    # Equal flags set the state regardless of earlier lines; `opens` without `stays` toggles it.
    summaries = lines.groupBy("file", "split").agg(
        F.min(F.when(~F.col("text").isin(*_EMPTY_LINES), row_id)).alias("first_row"),
        F.bool_or(opens_quote).alias("any_opens"),
        F.min(F.when(~stays_quoted, row_id)).alias("head_end"),
        F.max(F.when(opens_quote == stays_quoted, row_id).otherwise(-1)).alias(
            "settled_at"
        ),
        F.max_by(opens_quote, F.when(opens_quote == stays_quoted, row_id)).alias(
            "settled"
        ),
        F.collect_list(F.when(opens_quote & ~stays_quoted, row_id)).alias("flips"),
    )
    toggles_after_reset = F.filter(
        "flips", lambda toggle_row: toggle_row > F.col("settled_at")
    )
    summaries = summaries.withColumn(
        "flipped", F.size(toggles_after_reset) % 2 == 1
    ).drop("flips")
    return sorted(summaries.collect())


def _find_multiline_splits(summaries: list[Row]) -> list[dict]:
    """Return the splits with multiline records. If a split starts inside quotes, ``begun_in`` is
    the split where that record starts, and ``head_end`` is its last row if it ends in this split.
    """
    multiline_splits = []
    for file, file_summaries in groupby(summaries, lambda row: row.file):
        start_split = None
        for summary in file_summaries:
            starts_in_quotes = start_split is not None
            if starts_in_quotes or summary.any_opens:
                multiline_splits.append(summary.asDict() | {"begun_in": start_split})
            if (
                starts_in_quotes if summary.settled is None else summary.settled
            ) == summary.flipped:
                start_split = None
            elif not starts_in_quotes or summary.head_end is not None:
                start_split = summary.split
        if start_split is not None:
            raise UnclosedQuoteError(f"{file} ends within a quoted field")
    return multiline_splits


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble records independently per ``home`` partition, since each starts outside quotes."""
    line_window = Window.partitionBy("file", "home").orderBy("split", "row")
    running_window = line_window.rowsBetween(Window.unboundedPreceding, 0)
    opens_quote = F.col("opens")
    stays_quoted = F.col("stays")
    toggle_count = F.col("flips")
    state_offset = F.last(
        F.when(opens_quote == stays_quoted, opens_quote.cast("int") - toggle_count),
        ignorenulls=True,
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "row", "text")))
    return (
        lines.withColumn(
            "flips", F.count_if(opens_quote & ~stays_quoted).over(running_window)
        )
        .withColumn(
            "ends",
            1 - (F.zeroifnull(state_offset.over(running_window)) + toggle_count) % 2,
        )
        .withColumn("record", F.sum("ends").over(running_window) - F.col("ends"))
        .groupBy("file", "home", "record")
        .agg(sorted_lines.alias("parts"))
        .select(
            "file",
            *[F.col("parts")[0][name].alias(name) for name in ("split", "row")],
            F.array_join("parts.text", "\n").alias("text"),
        )
    )
