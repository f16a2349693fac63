"""Tests for content-defined line chunking and chunk deduplication."""

import re
from collections import defaultdict
from itertools import pairwise, product

from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    values,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_tuples
from tillbook.llm import line_chunks
from tillbook.llm.line_chunks import SPAN_BASE, remove_repeated_chunks, with_chunk_spans
from tillbook.llm.queries import read_corpus_table, without_repeated_chunks

PASSAGE = generate_text("passage", 360)
BLANK = " \t\r\n"


def extract_chunks(docs) -> list[list[str]]:
    rows = with_chunk_spans(docs, F.col("text"), window=2).orderBy("doc_id").collect()
    return [
        [
            "\n".join(row.lines[span // SPAN_BASE :][: span % SPAN_BASE])
            for span in row.spans
        ]
        for row in rows
    ]


def reference_deduplicate_chunks(docs) -> list[str]:
    """Deduplicate without chunking by extending each pair of equal lines to its longest match."""
    occurrences, cleaned = defaultdict(list), []
    for text in values(docs, "text"):
        lines, removed_indices = re.split(r"\n(?=[ \t\r]*+[^\n])", text), set()
        for start, line in enumerate(lines):
            for prev_lines, prev_start in occurrences[line.rstrip(BLANK)]:
                matched_lines = []
                for current, previous in zip(lines[start:], prev_lines[prev_start:]):
                    if current.rstrip(BLANK) == previous.rstrip(BLANK):
                        matched_lines.append(current)
                    if current != previous:
                        break
                if is_passage(
                    "\n".join(matched_lines).rstrip(BLANK), len(matched_lines)
                ):
                    removed_indices.update(range(start, start + len(matched_lines)))
            occurrences[line.rstrip(BLANK)].append((lines, start))
        cleaned.append(
            "\n".join(
                line for index, line in enumerate(lines) if index not in removed_indices
            )
        )
    return cleaned


def is_passage(text: str, n_lines: int) -> bool:
    return (n_lines > 1 and len(text) >= 20) or len(words_of(text)) > 50


def test_chunk_boundaries_are_shift_invariant(session):
    texts = [PASSAGE] + [
        f"{generate_text(shift, 12 * shift)}\n{PASSAGE}" for shift in range(1, 6)
    ]
    baseline, *shifted = chunked = extract_chunks(make_documents(session, texts))
    assert chunked == [
        list(map("\n".join, pairwise(text.split("\n")))) for text in texts
    ]
    assert len(baseline) > 6 and all(
        "\n" in chunk for chunks in chunked for chunk in chunks
    )
    assert all(chunks[-len(baseline) :] == baseline for chunks in shifted)


def test_keeps_duplicate_passage_only_in_first_document(session):
    texts = [
        f"{generate_text(n, 12 * n + 24)}\n{PASSAGE}\n{generate_text(-n - 1)}"
        for n in range(6)
    ]
    first, *rest = values(
        remove_repeated_chunks(make_documents(session, texts)), "text"
    )
    assert first == texts[0]
    for text, original in zip(rest, texts[1:]):
        lines = set(text.split("\n"))
        passage = set(PASSAGE.split("\n"))
        assert lines == set(original.split("\n")) - passage


def test_fully_removes_short_duplicate_passages_regardless_of_context(session):
    passages = [generate_text(f"{size} lines", 12 * size) for size in range(2, 9)]
    passages += [
        "\n".join("abcdefghijk"),
        f"l\nm\nn\n{generate_text('middle', 12)}\no\np\nq",
    ]
    too_short = "yes\nno\nperhaps"
    texts, expected = [], []
    for passage, copy_index in product([*passages, too_short], range(4)):
        prefix = generate_text((passage, copy_index), 12 * copy_index + 12)
        suffix = generate_text((copy_index, passage), 24)
        texts.append(f"{prefix}\n{passage}\n{suffix}")
        should_remove = copy_index > 0 and passage != too_short
        expected.append((f"{prefix}\n{suffix}", 1) if should_remove else (texts[-1], 0))
    cleaned = (
        remove_repeated_chunks(make_documents(session, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.n_removed_chunks) for row in cleaned] == expected


def test_removes_single_duplicate_line_over_fifty_words(session):
    long_line = generate_text("long", 51, 51)
    short_line = generate_text("short", 50, 50)
    texts = [
        long_line,
        short_line,
        long_line,
        short_line,
        f"a\n{long_line} \nb\n{short_line}\nc",
    ]
    cleaned = remove_repeated_chunks(make_documents(session, texts))
    assert values(cleaned, "text") == [
        long_line,
        short_line,
        "",
        short_line,
        f"a\nb\n{short_line}\nc",
    ]


def test_query_matches_sequential_reference(session, corpus_dir):
    cleaned = without_repeated_chunks(session, corpus_dir).orderBy("doc_id").collect()
    expected = reference_deduplicate_chunks(read_corpus_table(session, corpus_dir))
    assert [row.text for row in cleaned] == expected
    assert all(row.n_chars == len(row.text) for row in cleaned)
    assert any(row.n_removed_chunks for row in cleaned)


def test_hash_collisions_do_not_remove_distinct_chunks(session, monkeypatch):
    monkeypatch.setattr(line_chunks, "_chunk_hash", lambda chunk: F.lit(7))
    repeated_passage = f"{PASSAGE}\n{PASSAGE}"
    docs = make_documents(
        session,
        [
            generate_text(1),
            generate_text(2),
            repeated_passage,
            generate_text(1),
            generate_text(1).upper(),
        ],
    )
    assert values(remove_repeated_chunks(docs), "text") == reference_deduplicate_chunks(
        docs
    )


def test_keeps_edge_case_texts_and_single_lines_but_removes_long_duplicates(session):
    long_text = generate_text("long", 200_000, 4).replace("\n", "\n\n") + "\n"
    texts = [*EDGE_CASE_TEXTS, "x" * 20_000, long_text]
    cleaned = remove_repeated_chunks(make_documents(session, [*texts, long_text]))
    assert values(cleaned, "text") == [*texts, ""]


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(session):
    docs = make_documents(
        session,
        [PASSAGE] * 4 + [generate_text(1), generate_text(2)],
        [None, 5, 5, 6, 7, 7],
    )
    cleaned = remove_repeated_chunks(
        with_conflicting_columns(docs, "lines", "removed", "N_Removed_Chars")
    )
    actual = collect_tuples(cleaned, "doc_id", "n_removed_chars", "lines")
    expected = [(None, len(PASSAGE)), (5, 0), (5, 0), (6, len(PASSAGE)), (7, 0), (7, 0)]
    assert sorted(actual, key=str) == sorted(
        [(*row, "mine") for row in expected], key=str
    )
    assert remove_repeated_chunks(make_documents(session, [])).collect() == []


def test_plan_shuffles_text_once_and_has_no_python_udfs(session, corpus_dir, capsys):
    cleaned = remove_repeated_chunks(read_corpus_table(session, corpus_dir))
    cleaned.collect()
    cleaned.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert not re.search("Python|Pandas|Arrow|Broadcast", plan)
    assert re.search(r"ReusedExchange \[doc#", plan)
    assert not re.search(
        r"Exchange hashpartitioning.*\n.* Project \[.*\bdoc#.* AS lines#", plan
    )
