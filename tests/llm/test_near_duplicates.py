"""Tests for the Hamming join and MinHash grouping against brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_documents,
    generate_text,
    replace_random_words,
    values,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_tuples
from tillbook.llm.hamming_index import HammingIndex, hamming_components, shared_buckets
from tillbook.llm.linking import linked_components
from tillbook.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tillbook.llm.queries import near_duplicates, read_corpus_table


def make_shingles(text: str | None, width: int) -> set[tuple]:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_groups(texts: list, width: int) -> list[tuple]:
    shingle_sets = [make_shingles(text, width) for text in texts]
    labels = brute_force_components(
        shingle_sets, lambda a, b: 0 < 80 * len(a | b) <= 100 * len(a & b)
    )
    return [
        (n, len(shingle_sets[n]), label, n == label) for n, label in enumerate(labels)
    ]


def test_hamming_join_finds_exactly_the_pairs_within_radius(session):
    index = HammingIndex(chunks=4, chunk_symbols=5, block_rows=3)
    rng = random.Random(0)
    signatures = [rng.randbytes(20) for _ in range(10)]
    for _ in range(240):
        # Spread mismatches as evenly as possible across chunks, the worst case for the index.
        mutated = bytearray(rng.choice(signatures))
        for chunk, n_mismatches in enumerate(
            rng.sample([2, 2, 2, rng.choice([0, 1, 1, 2])], 4)
        ):
            for offset in rng.sample(range(5), n_mismatches):
                mutated[5 * chunk + offset] ^= rng.randrange(1, 256)
        signatures.append(bytes(mutated))

    nodes = [bytes([i]) for i in range(len(signatures))]
    signatures_df = session.createDataFrame(
        pa.table({"node": nodes, "signature": signatures})
    )
    components_df = hamming_components(
        signatures_df, shared_buckets(signatures_df, index), index
    )
    component_by_node = dict(collect_tuples(components_df, "node", "component"))
    labels = [component_by_node.get(node, node) for node in nodes]
    expected = brute_force_components(
        signatures, lambda a, b: sum(x != y for x, y in zip(a, b)) <= 7
    )
    assert [labels.index(label) for label in labels] == expected
    assert 20 < len(set(expected)) < 120


def test_large_duplicate_group_uses_linear_comparisons_and_bounded_tiles(session):
    comparisons = session.sparkContext.accumulator(0)

    def make_matcher(payloads):
        assert len(payloads) < 200

        def matches(member, candidates):
            comparisons.add(len(candidates))
            return np.ones(len(candidates), bool)

        return matches

    members_df = session.range(5000).selectExpr(
        "1L AS group", "100L AS blocks", "binary(string(id)) AS node", "id AS payload"
    )
    components_df = linked_components(members_df, make_matcher)
    assert collect_tuples(components_df.groupBy("component").count(), "count") == [
        (5000,)
    ]
    assert comparisons.value < 3 * 5000


def test_signatures_estimate_jaccard_similarity():
    texts = [
        text
        for n in range(200)
        for text in (
            generate_text(n, 300),
            replace_random_words(generate_text(n, 300), 7, n),
        )
    ]
    signatures = np.array(
        list(map(list, SimilarityConfig().sketch(pa.array(texts))[2]))
    )
    shingle_sets = [make_shingles(text, 5) for text in texts]
    exact_jaccard = [
        len(a & b) / len(a | b) for a, b in zip(shingle_sets[::2], shingle_sets[1::2])
    ]
    errors = (signatures[::2] == signatures[1::2]).mean(axis=1) - exact_jaccard
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.04


@pytest.mark.parametrize("index", [HammingIndex(block_rows=32), HammingIndex(4, 2, 32)])
def test_skewed_groups_and_chains_match_brute_force_across_index_configs(
    session, index
):
    texts = [
        replace_random_words(generate_text("hot", 150), 1 + n % 5, n)
        for n in range(190)
    ]
    texts += [generate_text("chain", 200)]
    for n in range(25):
        texts.append(replace_random_words(texts[-1], 3, f"step {n}"))
    texts += [generate_text("copy")] * 40 + [generate_text(n) for n in range(10)]
    random.Random(0).shuffle(texts)
    config = SimilarityConfig(index=index, block_shingles=10_000)
    groups_df = near_duplicate_groups(make_documents(session, texts), config)
    assert sorted(collect_tuples(groups_df)) == brute_force_groups(texts, 5)


def test_threshold_is_inclusive_and_edge_cases_match_brute_force(session):
    long_text = generate_text("long", 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two WORDS",
        "é",
        "É",
        long_text,
        f"{long_text} end",
    ]
    texts += ["a b c d e f g", "a b c d e f g h", "i j k l m n", "i j k l m n o"]
    docs = with_conflicting_columns(make_documents(session, texts), "node", "kept")
    actual = sorted(
        collect_tuples(near_duplicate_groups(docs, SimilarityConfig(shingle_words=4)))
    )
    assert actual == brute_force_groups(texts, 4)
    assert [kept for *_, kept in actual[-4:]] == [True, False, True, True]


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(session):
    text_a, text_b, text_c = (generate_text(n, 200) for n in range(3))
    ids = [None, 4, 4, 9, 4, None, None, 1, 2]
    texts = [
        text_a,
        text_a,
        text_a,
        replace_random_words(text_a, 1, 0),
        text_b,
        text_c,
        text_c,
        None,
        None,
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents(session, texts, ids), "repeat")
    )
    expected = [(4, text_a), (4, text_b), (None, text_c), (1, None), (2, None)]
    actual = collect_tuples(deduplicated_df, "doc_id", "text", "repeat")
    assert Counter(actual) == Counter((*row, "mine") for row in expected)


def test_empty_input_returns_no_groups(session):
    assert near_duplicate_groups(make_documents(session, [])).collect() == []


def test_query_matches_brute_force(session, corpus_dir):
    texts = values(read_corpus_table(session, corpus_dir), "text")
    assert sorted(
        collect_tuples(near_duplicates(session, corpus_dir))
    ) == brute_force_groups(texts, 4)
