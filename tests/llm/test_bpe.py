"""Tests for byte-pair encoding against naive pairwise merging and the ``tokenizers`` library."""

import hashlib
import json
import os
import random
import struct
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    values,
    with_conflicting_columns,
)
from tests.support import collect_tuples
from tillbook.llm.bpe import Tokenizer, decoded_text, encode_texts
from tillbook.llm.merge_tree import MergeRules
from tillbook.llm.queries import read_corpus_table, token_digests
from tillbook.llm.words import to_list_array, lengths_to_offsets

WORD_ENDS = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
SPECIAL_TOKENS = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
FRAGMENTS = st.sampled_from(
    [*SPECIAL_TOKENS, "'s", "'LL", " ", "\n", "aa", "Σ", "e\u0301"]
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=4), max_size=8).map("".join)


@cache
def both(name: str) -> tuple[Tokenizer, tokenizers.Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return Tokenizer(path), tokenizers.Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    tokenizer, reference = both(name)
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_merge_tree_merges_leftmost_lowest_rank_pair_first():
    rng, ranks = random.Random(0), {}
    while len(ranks) < 40:
        vocab_size = 3 + len(ranks) // 3
        ranks.setdefault(
            (rng.randrange(vocab_size), rng.randrange(vocab_size)), len(ranks)
        )
    pieces = [rng.choices(range(3), k=size) for size in [*range(140), 256, 257, 700]]
    pieces.append([0] * 33)

    def reference_merge(symbols: list[int]) -> list[int]:
        while ranks.keys() & (pairs := list(pairwise(symbols))):
            rank, index = min(
                (ranks[pair], index)
                for index, pair in enumerate(pairs)
                if pair in ranks
            )
            symbols = [*symbols[:index], 3 + rank, *symbols[index + 2 :]]
        return symbols

    rules = MergeRules(np.array([(*pair, 3 + rank) for pair, rank in ranks.items()]))
    symbols = np.array([symbol for piece in pieces for symbol in piece], np.int32)
    tokens = to_list_array(
        *rules.apply(symbols, lengths_to_offsets(list(map(len, pieces))))
    )
    assert tokens.to_pylist() == list(map(reference_merge, pieces))


@pytest.mark.parametrize("name", [WORD_ENDS, BYTE_LEVEL])
@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(TEXTS, max_size=5))
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", [WORD_ENDS, BYTE_LEVEL])
def test_matches_reference_tokenizer_on_first_two_unicode_planes(name):
    chars = [chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    words = [f"a{char}\u0323b" for char in chars]
    texts = [" ".join(words[start : start + 64]) for start in range(0, len(words), 64)]
    assert_matches_reference_tokenizer(name, texts)


def test_decode_skips_null_and_unknown_ids():
    ids = pa.array([None, [], [0, None, -1, 10**6, 1]], pa.list_(pa.int32()))
    assert both(WORD_ENDS)[0].decode(ids).to_pylist() == ["", "", '! "']


def test_byte_level_encoding_round_trips_edge_case_long_and_duplicate_rows(session):
    tokenizer = both(BYTE_LEVEL)[0]
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000), "one"]
    docs = with_conflicting_columns(
        make_documents(session, texts, [None] * len(texts)), "token_ids", "N_Tokens"
    )
    decoded = encode_texts(docs, tokenizer).select(decoded_text(tokenizer), "doc")
    assert collect_tuples(decoded) == [(text or "", "mine") for text in texts]
    assert encode_texts(make_documents(session, []), tokenizer).collect() == []


def test_token_digests_match_reference_tokenizer(session, corpus_dir):
    reference, expected = both(WORD_ENDS)[1], []
    for doc_id, text in enumerate(
        values(read_corpus_table(session, corpus_dir), "text")
    ):
        ids = reference.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(collect_tuples(token_digests(session, corpus_dir))) == expected
