"""Synthetic documents and simple reference implementations for testing the operators."""

import random
import re
from collections.abc import Callable, Iterable, Sequence
from importlib.resources import files
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_table, make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  Two\twords\n",
    "nul\0byte and\x1cseparators\x85that\xa0are\u2003not ASCII space",
    "ΟΔΥΣΣΕΥΣ İstanbul STRAẞE e\u0301 日本語のテキスト 👩‍👩‍👧 ½ it's 2024",
    "line\r\nline\r\nline\n\n\nline\nline",
    "x" * 20_000,
]

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
_VOCABULARY = [first + second for first in _SYLLABLES for second in _SYLLABLES]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(_VOCABULARY) + 1)]


def generate_text(seed: object, n_words: int = 120, per_line: int = 12) -> str:
    """Generate Zipf-distributed synthetic words, deterministically for a given seed."""
    words = random.Random(str(seed)).choices(_VOCABULARY, _ZIPF_WEIGHTS, k=n_words)
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, n_words, per_line)
    )


def replace_random_words(text: str, n_replacements: int, seed: object) -> str:
    """Return the text with ``n_replacements`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None
) -> DataFrame:
    """Create English documents from a single source, numbered from 0 unless ``ids`` are given."""
    id_text_pairs = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    rows = [
        (doc_id, text, "en", "web", len(text or "")) for doc_id, text in id_text_pairs
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with names the operators use, plus one that needs quoting."""
    return df.withColumns(
        {name: F.lit("mine") for name in ("doc", "row", "a.b", *names)}
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_components(
    items: Sequence, has_edge: Callable[[object, object], bool]
) -> list[int]:
    """Label each item with the lowest index in its connected component by comparing all pairs."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and has_edge(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def assert_matches_sql(result: DataFrame, query_name: str, **tables: DataFrame) -> None:
    """Assert that ``result`` matches the named bundled SQL query on the columns it returns."""
    connection = duckdb.connect()
    for table_name, df in tables.items():
        connection.register(table_name, df.toArrow())
    sql = (files("tillbook.llm") / "sql" / f"{query_name}.sql").read_text("utf-8")
    expected = pa.table(connection.sql(sql).arrow())
    assert_same_table(result.select(*expected.column_names).toArrow(), expected)


def values(df: DataFrame, column: str, order_by: Sequence[str] = ("doc_id",)) -> list:
    """Collect one column as a list, sorted by the ``order_by`` columns."""
    table = df.toArrow().sort_by([(key, "ascending") for key in order_by])
    return table[column].to_pylist()
