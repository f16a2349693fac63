"""Tests for vectorized word splitting, hashing and counting."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, words_of
from tillbook.llm.counting import ShardedCounter, make_pair_counts
from tillbook.llm.tables import (
    BATCH_BYTES_CONFIG_KEY,
    limit_arrow_batch_size,
    text_or_empty,
    with_computed_columns,
)
from tillbook.llm.words import to_list_array, hash_strings, split_words


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("ab\0é😀 \t\n\v\f\r\x1c\x85\xa0", max_size=30), max_size=6))
def test_splits_words_on_ascii_whitespace_only(texts):
    batch = pa.array(["sliced off", *texts], pa.string())[1:]
    assert to_list_array(*split_words(batch)).to_pylist() == [
        words_of(text) for text in texts
    ]


def test_only_equal_strings_have_equal_hashes():
    strings = [text or "" for text in EDGE_CASE_TEXTS]
    strings += ["a" * n + "\0" * m for n in range(20) for m in range(3)]
    strings += ["12345678abcdefgh", "abcdefgh12345678"]
    hashes = hash_strings(pa.array(strings)).tolist()
    assert len(set(hashes)) == len(set(strings))
    assert hashes == [hash_strings(pa.array([string]))[0] for string in strings]


def test_sharded_counts_are_exact_with_a_hot_key(session):
    counter = ShardedCounter(shards=5)

    def count_pairs(batches):
        for batch in batches:
            yield make_pair_counts(*np.divmod(batch["key"].to_numpy(), 100), 2**33)

    def merge_counts(batches):
        first, second, counts = counter.gather(batches).view(np.int64)
        yield pa.record_batch({"key": 100 * first + second, "count": counts})

    keys_df = session.range(30_000).selectExpr(
        "if(id % 3 = 0, 1099511627775, id * id % 9973) AS key"
    )
    totals = (
        counter.scatter(keys_df, count_pairs)
        .mapInArrow(merge_counts, "key long, count long")
        .collect()
    )
    expected = Counter(row.key for row in keys_df.collect())
    assert sorted(totals) == sorted(
        (key, count * 2**33) for key, count in expected.items()
    )


def test_preserves_existing_session_batch_size_limit(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set(BATCH_BYTES_CONFIG_KEY, "1000")
    limit_arrow_batch_size(isolated_session)
    assert isolated_session.conf.get(BATCH_BYTES_CONFIG_KEY) == "1000"


def test_invalid_utf8_is_replaced_before_reaching_python(session):
    # The text intentionally contains an invalid UTF-8 byte.
    malformed_df = session.sql("SELECT CAST(x'61FF62' AS string) AS text")
    result_df = with_computed_columns(
        malformed_df, text_or_empty(), lambda texts: [texts.to_pylist()], "seen string"
    )
    assert result_df.select("seen").first().seen == "a\ufffdb"
