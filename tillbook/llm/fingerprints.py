"""Edit-distance fingerprints and near-duplicate detection with locality-sensitive hashing (LSH).

A fingerprint is a string of hex digits sampled from the random-walk embeddings of a whole text.
Its digits are split into bands. Texts that share a band are candidate pairs, which are then
verified by their exact edit distance (Zhang and Zhang, 2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import column
from tillbook.llm.copies import distinct_node_sketches, with_component_ids, with_texts
from tillbook.llm.edit_embedding import EditEmbedding, edit_distance
from tillbook.llm.linking import (
    Matcher,
    deduplicate_groups,
    with_block_counts,
    linked_components,
)
from tillbook.llm.tables import row_key, text_or_empty, with_computed_columns
from tillbook.llm.words import (
    code_points,
    hash_windows,
    mix64,
    parent_indices,
    window_starts,
)
from tillbook.sources.scratch import materialize, materialize_with_cleanup

_HEX_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)
_RANDOM_MATCH_PROBABILITY = 1 / 16
# A task verifies two blocks of _BLOCK_CHARS characters; each text counts as at least _LEAST_CHARS.
_BLOCK_CHARS, _LEAST_CHARS = 1_000_000, 4_000
_GRAM, _GRAM_BINS = 2, 1024
# The default limit is one edit per _CHARS_PER_EDIT characters, and at least _LEAST_EDITS.
_CHARS_PER_EDIT, _LEAST_EDITS = 5, 16


@dataclass(frozen=True)
class Fingerprinter:
    """Fingerprint configuration. Fingerprints are only comparable with the same layout and seed."""

    walks: int = 4
    bands_per_walk: int = 6
    band_digits: int = 10
    seed: int = 0

    @property
    def digits(self) -> int:
        """The fingerprint length in hex digits."""
        return self.walks * self.bands_per_walk * self.band_digits

    def embedding(self) -> EditEmbedding:
        """Build the embedding that the fingerprint digits are sampled from."""
        return EditEmbedding(self.walks, self.digits // self.walks, self.seed)

    def likeness(self, first: Column, second: Column) -> Column:
        """Return the similarity from 0 to 1: the fraction of equal digits, corrected for chance."""
        matches = F.zip_with(
            F.split(first, ""), F.split(second, ""), lambda a, b: a == b
        )
        match_rate = F.size(F.array_remove(matches, False)) / self.digits
        return F.greatest(
            (match_rate - _RANDOM_MATCH_PROBABILITY) / (1 - _RANDOM_MATCH_PROBABILITY),
            F.lit(0.0),
        )

    def bands(self, fingerprint: Column) -> Column:
        """Return the LSH bucket key for each band of a fingerprint."""
        return F.transform(
            F.sequence(F.lit(1), F.lit(self.digits), F.lit(self.band_digits)),
            lambda start: F.xxhash64(
                start, F.substring(fingerprint, start, self.band_digits)
            ),
        )


def with_fingerprints(
    docs: DataFrame,
    fingerprinter: Fingerprinter = Fingerprinter(),
    against: Sequence[str] = (),
    max_edits: int | None = None,
) -> DataFrame:
    """Add a ``fingerprint`` column computed from the whole ``text``, without a shuffle.

    Equal texts have equal fingerprints, and null text is treated as empty. For each additional text
    column ``x`` listed in ``against``, also add:

    - ``x_fingerprint``, and ``near_x``, the similarity of the two fingerprints;
    - ``x_shared_bands``, the number of matching bands (one is enough for a candidate pair);
    - ``x_edit_distance`` for candidate pairs within ``max_edits``, otherwise null.

    ``max_edits`` defaults to a fifth of the longer text's length, with a minimum of 16.
    """
    embedding = fingerprinter.embedding()
    band_digits = fingerprinter.band_digits

    def fingerprint_and_compare(rows: pa.StructArray) -> list:
        texts, *others = rows.flatten()
        encoded = pa.concat_arrays([texts, *others]).dictionary_encode()
        samples = embedding.sample(encoded.dictionary)[encoded.indices.to_numpy()]
        text_digits, *other_digits = np.split(samples, 1 + len(others))
        results = [_as_hex(text_digits)]
        for other, digits in zip(others, other_digits):
            shared_bands = (
                (text_digits == digits)
                .reshape(len(rows), -1, band_digits)
                .all(axis=2)
                .sum(axis=1)
            )
            distances = [
                (
                    _distance_within_limit(first.as_py(), second.as_py(), max_edits)
                    if n_bands
                    else None
                )
                for first, second, n_bands in zip(texts, other, shared_bands)
            ]
            results += [_as_hex(digits), shared_bands, distances]
        return results

    schema = "fingerprint string" + "".join(
        f", `{name}_fingerprint` string, `{name}_shared_bands` long, `{name}_edit_distance` long"
        for name in against
    )
    texts = F.struct(*[text_or_empty(name).alias(name) for name in ("text", *against)])
    fingerprint = F.col("fingerprint")
    return with_computed_columns(
        docs, texts, fingerprint_and_compare, schema
    ).withColumns(
        {
            f"near_{x}": fingerprinter.likeness(fingerprint, column(f"{x}_fingerprint"))
            for x in against
        }
    )


def group_by_edit_distance(
    docs: DataFrame,
    max_edits: int | None = None,
    fingerprinter: Fingerprinter = Fingerprinter(),
) -> DataFrame:
    """Cluster near-duplicate documents by edit distance.

    Texts that share a band are linked if they are within ``max_edits``, which defaults to a fifth
    of the longer text's length, with a minimum of 16. There are no false positives; false negatives
    become more likely with more edits, and less likely with longer texts and more walks.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` for each row.
    ``component_id`` is the smallest ID in the connected component, and ``kept`` is true if that is
    the row's own ID. Null and empty texts are never linked, and duplicate rows get the same result.
    """

    def build_clusters() -> DataFrame:
        text = text_or_empty()
        sketches = with_fingerprints(
            docs.select("doc_id", "text"), fingerprinter
        ).select(
            row_key().alias("row"),
            F.when(text != "", F.unhex(F.sha2(text, 256).substr(1, 32))).alias("node"),
            F.greatest(F.length(text), F.lit(_LEAST_CHARS)).alias("load"),
            "fingerprint",
        )
        sketches = materialize(sketches, "fingerprints")
        nodes = distinct_node_sketches(sketches)
        band_key = F.explode(fingerprinter.bands(F.col("fingerprint"))).alias("group")
        buckets = deduplicate_groups(
            with_block_counts(nodes.select(band_key, "node", "load"), _BLOCK_CHARS)
        )
        members = with_texts(materialize(buckets, "buckets"), nodes, docs)
        components = linked_components(
            members, partial(_build_edit_distance_matcher, max_edits)
        )
        labelled = with_component_ids(sketches, nodes, components)
        return labelled.select("doc_id", "fingerprint", "component_id", "kept")

    return materialize_with_cleanup(docs.sparkSession, build_clusters, "edited-copies")


def _as_hex(samples: np.ndarray) -> list[bytes]:
    return [digits.tobytes() for digits in _HEX_DIGITS[samples]]


def _edit_limit(
    max_edits: int | None, max_length: int | np.ndarray
) -> int | np.ndarray:
    return (
        np.maximum(max_length // _CHARS_PER_EDIT, _LEAST_EDITS)
        if max_edits is None
        else max_edits
    )


def _distance_within_limit(
    first: str, second: str, max_edits: int | None
) -> int | None:
    return edit_distance(
        first, second, int(_edit_limit(max_edits, max(len(first), len(second))))
    )


def _build_edit_distance_matcher(max_edits: int | None, payloads: pa.Array) -> Matcher:
    """Build a matcher that prefilters on character bigram counts, then verifies edit distance.

    An edit adds and removes only a few bigrams, so the counts rule out most candidates.
    """
    texts = payloads.to_pylist()
    chars, offsets = code_points(payloads)
    starts, gram_offsets = window_starts(offsets, _GRAM)
    bins = (hash_windows(mix64(chars), starts, _GRAM) % _GRAM_BINS).astype(np.int64)
    counts = np.bincount(
        parent_indices(gram_offsets) * _GRAM_BINS + bins,
        minlength=len(texts) * _GRAM_BINS,
    )
    counts, lengths = counts.reshape(len(texts), _GRAM_BINS), np.diff(offsets)

    def match_candidates(query: int, candidates: np.ndarray) -> np.ndarray:
        limits = _edit_limit(max_edits, np.maximum(lengths[candidates], lengths[query]))
        is_match = (
            np.abs(counts[candidates] - counts[query]).sum(axis=1) <= 2 * _GRAM * limits
        )
        for i in np.flatnonzero(is_match):
            is_match[i] = (
                _distance_within_limit(texts[query], texts[candidates[i]], max_edits)
                is not None
            )
        return is_match

    return match_candidates
