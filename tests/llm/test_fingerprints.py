"""Tests for the edit-distance embedding, its fingerprints and near-duplicate detection."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    values,
    with_conflicting_columns,
)
from tests.support import make_df, collect_tuples
from tillbook.llm.edit_embedding import EditEmbedding, edit_distance
from tillbook.llm.fingerprints import group_by_edit_distance, with_fingerprints
from tillbook.llm.words import code_points

EMBEDDING = EditEmbedding(walks=3, samples=200, seed=1)


def add_typos(text: str, n_edits: int, seed: int) -> str:
    rng = random.Random(seed)
    for _ in range(n_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "?", text[position] + "?"])
            + text[position + 1 :]
        )
    return text


def test_random_walks_match_step_by_step_reference():
    texts = [text or "" for text in [*EDGE_CASE_TEXTS, generate_text(1, 400)]]
    char_codes, offsets = code_points(pa.array(texts))
    repeats_by_text = np.split(EMBEDDING.stays(char_codes, offsets), offsets[1:-1])
    for text, repeats in zip(texts, repeats_by_text):
        for walk, advance_bits in enumerate(EMBEDDING.moves_on):
            visited, position = [], 0
            while position < len(text):
                visited.append(position)
                position += int(
                    advance_bits[
                        (len(visited) - 1) % len(advance_bits),
                        ord(text[position]) % 256,
                    ]
                )
            assert np.repeat(np.arange(len(text)), repeats[:, walk]).tolist() == visited


def test_sampled_steps_are_uniform_and_consistent_across_lengths():
    short_steps, long_steps = EMBEDDING.sampled_steps(0, np.array([900_000, 1_000_000]))
    assert np.histogram(long_steps, bins=4, range=(0, 1_000_000))[0].min() > 30
    assert np.array_equal(short_steps == long_steps, long_steps < 900_000)


def reference_edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, char in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, other_char in enumerate(second):
            row.append(
                min(
                    row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char != other_char)
                )
            )
    return row[-1]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.text("abé", max_size=9), st.text("abé", max_size=9), st.integers(0, 9))
def test_edit_distance_matches_dynamic_programming_reference(first, second, limit):
    distance = reference_edit_distance(first, second)
    assert edit_distance(first, second, limit) == (
        distance if distance <= limit else None
    )


def test_large_edit_distances_are_exact():
    for seed in range(40):
        text = generate_text(seed, 10 + seed)
        for other in (
            add_typos(text, 40, seed),
            generate_text(-seed - 1, 30),
            f"é{text[:20]}😀",
            "",
        ):
            distance = reference_edit_distance(text, other)
            assert edit_distance(text, other, distance) == distance
            assert edit_distance(other, text, 1000) == distance
            assert edit_distance(text, other, distance - 1) is None


def test_edit_limit_scales_with_text_length(session):
    text = generate_text(1, 500)[:2000]
    cases = [(text, text + "?" * extra) for extra in (100, 500, 501)]
    pairs = make_df(session, "text string, b string", cases)
    results = with_fingerprints(pairs, against=["b"]).collect()
    assert all(row.b_shared_bands for row in results)
    assert [row.b_edit_distance for row in results] == [100, 500, None]
    docs = make_documents(session, [text, text + "?" * 500, text + "!" * 501])
    assert values(group_by_edit_distance(docs), "component_id") == [0, 0, 2]


def test_similarity_decreases_with_edit_distance(session):
    text = generate_text(1, 2000)
    other = generate_text(2, 2000)
    variants = [
        text,
        f"?{text}",
        add_typos(text, 10, 0),
        text[:5000] + other[:5000],
        other,
        None,
    ]
    pairs = make_df(
        session, "text string, b string", [(text, variant) for variant in variants]
    )
    results = with_fingerprints(pairs, against=["b"], max_edits=5).collect()
    assert [row.b_edit_distance for row in results] == [0, 1, None, None, None, None]
    assert (results[0].b_shared_bands, results[4].b_shared_bands) == (24, 0)
    same, shifted, typos, half, unrelated, null = (row.near_b for row in results)
    assert same == 1 and shifted > 0.9 and typos > 0.65 and 0.35 < half < 0.65
    assert 0 <= unrelated < 0.2 and 0 <= null < 0.1


def test_fingerprints_are_deterministic_across_batches(session):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 50_000)]
    docs = with_conflicting_columns(
        make_documents(session, texts + texts[::-1]), "fingerprint"
    ).repartition(3)
    fingerprints = values(with_fingerprints(docs), "fingerprint")
    assert fingerprints == fingerprints[::-1] and fingerprints[0] == fingerprints[1]
    assert len(set(fingerprints)) == len(texts) - 1
    assert with_fingerprints(make_documents(session, [])).collect() == []


def test_groups_near_duplicates_only_within_edit_limit(session):
    originals = [generate_text(n, 400) for n in range(50)]
    within_limit = [add_typos(text, 1 + n % 8, n) for n, text in enumerate(originals)]
    over_limit = [f"{text} and seventeen more" for text in originals]
    texts = [
        *originals,
        *within_limit,
        *over_limit,
        None,
        "",
        originals[0],
        originals[0],
    ]
    docs = make_documents(session, texts, [*range(152), None, 0])
    rows = collect_tuples(
        group_by_edit_distance(docs, max_edits=8), "doc_id", "component_id"
    )
    component_ids = dict(rows)
    assert len(rows) == len(texts) and component_ids[None] == 0
    assert all(component_ids[n] == n for n in [*range(50), *range(100, 152)])
    assert all(component_ids[n] in (n, n - 50) for n in range(50, 100))
    assert sum(component_ids[n] == n - 50 for n in range(50, 100)) >= 47
