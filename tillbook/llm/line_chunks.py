"""Deduplicate runs of lines across a corpus using only built-in Spark expressions.

A passage is a run of whole lines that meets the minimum length. The chunks of a text are the
shortest passage starting at each line and the shortest ending at each line. Chunks overlap, and
every passage is covered by the chunks it contains. Removing the lines of all duplicate chunks
therefore removes each duplicate passage in full, regardless of the surrounding text.
A long line is also a chunk on its own.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tables import (
    hint_shuffle_hash,
    pack_documents,
    row_key,
    unpack_documents,
)
from tillbook.operators.reshape import with_pushdown_barrier
from tillbook.sources.scratch import materialize

# Blank lines stay attached to the preceding line.
_LINE_BREAK = r"\n(?=[ \t\r]*+[^\n])"
_BLANK = " \t\r\n"
_WORD = r"\S+"
# A line span is encoded as one integer: 0-based start line * SPAN_BASE + line count.
SPAN_BASE = 2**32


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, min_chars: int = 20, line_words: int = 50
) -> DataFrame:
    """Keep only the first occurrence of each passage, ordered by ``doc_id`` and then position.

    Returns every row with its deduplicated ``text``, ``n_removed_chars`` and ``n_removed_chunks``,
    where overlapping or adjacent chunks count as one. A passage has at least ``window`` lines and
    ``min_chars`` characters, or is a single line of more than ``line_words`` words. Hashes only
    identify candidates: a chunk is removed if it is byte-identical to an earlier one, ignoring
    trailing whitespace.

    Null and empty texts are unchanged; a later copy of a text that is itself a passage becomes
    empty. Null IDs sort last, and ties on ID are broken by a content hash. Rows that are identical
    in every column are treated as one document and all get the same result.

    The texts are shuffled once. Frequently repeated chunks are partially aggregated in each task.
    """
    rows = pack_documents(docs, row=row_key())
    text = F.col("doc.text")
    candidates = _find_duplicate_candidates(rows, window, min_chars, line_words)
    with_candidates = rows.join(
        hint_shuffle_hash(candidates), "row", "left"
    ).withColumns(
        {
            "lines": F.when(F.isnotnull("suspects"), F.split(text, _LINE_BREAK)),
            "variant": F.when(
                F.isnotnull("suspects"), F.xxhash64(F.col("doc").cast("string"))
            ),
        }
    )

    first_spans = F.filter(
        "firsts", lambda first: first["variant"] == F.col("variant")
    )["span"]
    duplicate_spans = F.array_except(
        _or_empty_array(F.col("suspects")), _or_empty_array(first_spans)
    )
    deduplicated = (
        with_candidates.join(
            hint_shuffle_hash(_first_occurrences(with_candidates)), "row", "left"
        )
        .withColumn("removed", with_pushdown_barrier(_line_numbers(duplicate_spans)))
        .withColumn(
            "rest", F.when(F.size("removed") > 0, _remaining_lines()).otherwise(text)
        )
    )
    run_starts = F.array_except(
        "removed", F.transform("removed", lambda line_idx: line_idx + 1)
    )
    return unpack_documents(
        deduplicated,
        text=F.col("rest"),
        n_removed_chunks=F.size(run_starts).cast("long"),
        n_removed_chars=F.coalesce(F.length(text) - F.length("rest"), F.lit(0)).cast(
            "long"
        ),
    )


def with_chunk_spans(
    rows: DataFrame,
    text: Column,
    window: int,
    min_chars: int = 20,
    line_words: int = 50,
) -> DataFrame:
    """Split the text into ``lines`` and add the ``spans`` of its chunks."""
    # Each extra line adds at least a line break and one character, which bounds the search.
    larger_sizes = F.sequence(F.lit(window + 1), F.lit(window + 1 + min_chars // 2))

    def shortest_span(
        make_span: Callable[[Column], Column], max_size: Column
    ) -> Column:
        def span_if_valid(size: Column) -> Column:
            span = make_span(size)
            return F.when(
                size <= max_size, F.when(F.length(_chunk_text(span)) >= min_chars, span)
            )

        fallback_span = F.get(
            F.array_compact(F.transform(larger_sizes, span_if_valid)), 0
        )
        return F.coalesce(span_if_valid(F.lit(window)), fallback_span)

    def span_starting_at(_, line_idx: Column) -> Column:
        return shortest_span(
            lambda size: _span(line_idx, size), F.size("lines") - line_idx
        )

    def span_ending_at(_, line_idx: Column) -> Column:
        return shortest_span(
            lambda size: _span(line_idx + 1 - size, size), line_idx + 1
        )

    def long_line_span(line: Column, line_idx: Column) -> Column:
        return F.when(
            F.regexp_count(line, F.lit(_WORD)) > line_words, _span(line_idx, F.lit(1))
        )

    spans = F.concat(
        *[
            F.transform("lines", fn)
            for fn in (span_starting_at, span_ending_at, long_line_span)
        ]
    )
    rows = rows.withColumn("lines", with_pushdown_barrier(F.split(text, _LINE_BREAK)))
    return rows.withColumn(
        "spans", with_pushdown_barrier(F.array_distinct(F.array_compact(spans)))
    )


def _span(start: Column, size: Column) -> Column:
    return start * SPAN_BASE + size


def _start(span: Column) -> Column:
    return F.shiftright(span, SPAN_BASE.bit_length() - 1).cast("int")


def _span_size(span: Column) -> Column:
    return (span % SPAN_BASE).cast("int")


def _chunk_text(span: Column) -> Column:
    lines = F.slice("lines", _start(span) + 1, _span_size(span))
    return F.rtrim(F.array_join(lines, "\n"), F.lit(_BLANK))


def _chunk_hash(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def _find_duplicate_candidates(
    rows: DataFrame, window: int, min_chars: int, line_words: int
) -> DataFrame:
    """Return, for each ``row``, the spans of chunks whose hash occurs more than once."""
    chunks = (
        with_chunk_spans(rows, F.col("doc.text"), window, min_chars, line_words)
        .select("row", _explode_chunks("spans"))
        .select("row", "span", _chunk_hash(F.col("chunk")).alias("hash"))
    )
    chunks = materialize(chunks, "chunk-hashes")
    duplicate_hashes = (
        chunks.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    # Materializing makes both join sides plain shuffles, so Spark can split a skewed hash key.
    duplicate_hashes = hint_shuffle_hash(
        materialize(duplicate_hashes, "repeated-hashes")
    )
    candidates = chunks.join(duplicate_hashes, "hash", "left_semi")
    return candidates.groupBy("row").agg(F.collect_set("span").alias("suspects"))


def _first_occurrences(with_candidates: DataFrame) -> DataFrame:
    """Return, for each ``row``, the candidates that are the first occurrence of their bytes."""
    return (
        with_candidates.select("row", "variant", _explode_chunks("suspects"))
        .groupBy(F.col("chunk").cast("binary"))
        .agg(F.min(F.struct("row", "variant", "span")).alias("first"))
        .groupBy("first.row")
        .agg(F.collect_list(F.struct("first.variant", "first.span")).alias("firsts"))
    )


def _explode_chunks(spans_col: str) -> Column:
    """Explode spans into chunk rows, slicing first so that no row carries the full lines array."""
    return F.inline(
        F.transform(
            spans_col,
            lambda span: F.struct(span.alias("span"), _chunk_text(span).alias("chunk")),
        )
    )


def _or_empty_array(spans: Column) -> Column:
    return F.coalesce(spans, F.array().cast("array<bigint>"))


def _line_numbers(spans: Column) -> Column:
    """Expand spans into line numbers, keeping duplicates where spans overlap."""
    return F.flatten(
        F.transform(
            spans,
            lambda span: F.sequence(_start(span), _start(span) + _span_size(span) - 1),
        )
    )


def _remaining_lines() -> Column:
    """Rebuild the text from the ``lines`` whose indices are not in ``removed``."""
    kept_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    return F.array_join(
        F.transform(kept_indices, lambda line_idx: F.col("lines")[line_idx]), "\n"
    )
