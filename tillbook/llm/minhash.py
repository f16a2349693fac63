"""Detect near duplicates with b-bit MinHash (Li and Koenig, 2010) and a multi-index Hamming join.

1. Convert each text to a shingle set, then to a signature of 8-bit MinHash values.
2. Deduplicate identical sets and cluster all signatures within the index's Hamming radius.
3. Verify the links within each cluster using exact Jaccard similarity on the full sets.

With the default index, the chance that two sets fall outside the radius (a false negative) is about
1 in 10,000 at exactly 80% similarity, and 1 in 20 million at 85%.
"""

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.copies import distinct_node_sketches, with_component_ids, with_texts
from tillbook.llm.hamming_index import HammingIndex, hamming_components, shared_buckets
from tillbook.llm.linking import Matcher, with_block_counts, linked_components
from tillbook.llm.tables import (
    hint_shuffle_hash,
    pack_documents,
    row_key,
    text_or_empty,
    unpack_documents,
    with_computed_columns,
)
from tillbook.llm.words import (
    hash_windows,
    hash_words,
    mix64,
    lengths_to_offsets,
    window_starts,
)
from tillbook.sources.scratch import materialize, materialize_with_cleanup

# Each set counts as at least this many shingles, which caps the number of documents per block.
_MIN_LOAD = 500
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingle Jaccard similarity is at least ``min_percent``.

    A shingle is a run of ``shingle_words`` words, ASCII-lowercased and identified by a 64-bit hash.
    A text with fewer words is a single shingle. A task compares two blocks of about
    ``block_shingles`` at a time. For a ``min_percent`` below 80, give ``index`` shorter chunks.
    """

    shingle_words: int = 5
    min_percent: int = 80
    index: HammingIndex = HammingIndex()
    block_shingles: int = 500_000

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        hashes, offsets = hash_words(pc.ascii_lower(texts))
        starts, shingle_offsets = window_starts(offsets, self.shingle_words)
        sets = np.split(
            hash_windows(hashes, starts, self.shingle_words), shingle_offsets[1:-1]
        )
        word_counts = np.diff(offsets)
        for short_idx in np.flatnonzero(
            (word_counts > 0) & (word_counts < self.shingle_words)
        ):
            word_hashes = hashes[offsets[short_idx] : offsets[short_idx + 1]]
            sets[short_idx] = hash_windows(
                word_hashes, np.zeros(1, int), len(word_hashes)
            )
        return [_sorted_distinct(shingles) for shingles in sets]

    def sketch(self, texts: pa.Array) -> list[list]:
        """Return each shingle set's size, digest and signature. Empty sets have only a size."""
        multipliers = mix64(np.arange(self.index.symbols)).astype(np.uint32)[
            :, None
        ] | np.uint32(1)
        sets = self.shingle_sets(texts)
        return [
            [len(shingles) for shingles in sets],
            [
                sha256(shingles).digest()[:16] if len(shingles) else None
                for shingles in sets
            ],
            [
                _minhash_signature(shingles, multipliers) if len(shingles) else None
                for shingles in sets
            ],
        ]

    def compare(self, texts: pa.Array) -> Matcher:
        """Build an exact Jaccard similarity matcher. Every text must contain at least one word."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in sets])
        offsets = lengths_to_offsets(sizes)
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(sets), return_inverse=True
        )

        def match_candidates(member: int, candidates: np.ndarray) -> np.ndarray:
            in_member = np.zeros(len(unique_shingles), bool)
            in_member[shingle_ids[offsets[member] : offsets[member + 1]]] = True
            starts = offsets[member + 1 : -1]
            overlap = np.add.reduceat(
                in_member[shingle_ids[starts[0] :]], starts - starts[0], dtype=np.int64
            )
            overlap = overlap[candidates - member - 1]
            return 100 * overlap >= self.min_percent * (
                sizes[member] + sizes[candidates] - overlap
            )

        return match_candidates


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest ID in the row's connected component, and ``kept`` is true if
    that is the row's own ID. Null, empty and blank texts are never linked. Each row is evaluated on
    its own text, so duplicate rows get the same result. A row with a null ID is kept only if every
    ID in its group is null. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return _build_duplicate_groups(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest ID, with all its columns.

    Content hashes break ties between rows with the same ID or null IDs.
    """
    singleton_key = F.when(F.isnull("component"), F.col("row"))
    first_rows = (
        _build_duplicate_groups(docs, similarity)
        .groupBy("component", singleton_key)
        .agg(F.min("row").alias("row"))
    )
    dedup_window = Window.partitionBy("row").orderBy("variant")
    return unpack_documents(
        pack_documents(docs, row=row_key())
        .withColumn(
            "variant", F.xxhash64(F.col("doc").dropFields("text").cast("string"))
        )
        .withColumn("repeat", F.row_number().over(dedup_window))
        .filter(F.col("repeat") == 1)
        .join(hint_shuffle_hash(first_rows.select("row")), "row", "left_semi")
    )


def _build_duplicate_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def build() -> DataFrame:
        rows = docs.select(row_key().alias("row"), "text")
        schema = "n_shingles long, node binary, signature binary"
        sketches = with_computed_columns(
            rows, text_or_empty(), similarity.sketch, schema
        )
        sketches = materialize(sketches.drop("text"), "sketches")
        nodes = distinct_node_sketches(sketches)
        members = with_texts(_candidate_groups(nodes, similarity), nodes, docs)
        components = linked_components(members, similarity.compare)
        return with_component_ids(sketches.drop("signature"), nodes, components).drop(
            "node"
        )

    return materialize_with_cleanup(docs.sparkSession, build, "near-duplicates")


def _candidate_groups(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build candidate groups that together cover every pair within the Hamming radius.

    Each cluster forms one group, so a text is shuffled once rather than once per bucket. A cluster
    with more blocks than there are buckets per text may be a long chain, so it is split by bucket.
    """
    index = similarity.index
    buckets = materialize(shared_buckets(nodes, index), "buckets")
    loads = nodes.select(
        "node", F.greatest("n_shingles", F.lit(_MIN_LOAD)).alias("load")
    )
    clusters = hamming_components(nodes, buckets, index).join(
        hint_shuffle_hash(loads), "node"
    )
    clusters = clusters.select(F.xxhash64("component").alias("group"), "node", "load")
    clusters = with_block_counts(clusters, similarity.block_shingles)
    is_oversized = F.col("blocks") > index.symbols
    if clusters.filter(is_oversized).isEmpty():
        return clusters
    oversized_members = clusters.filter(is_oversized).select(
        "node", F.col("group").alias("family"), "load"
    )
    subgroups = buckets.join(hint_shuffle_hash(oversized_members), "node")
    subgroups = subgroups.select(
        F.xxhash64("family", "group").alias("group"), "node", "load"
    )
    return clusters.filter(~is_oversized).unionByName(
        with_block_counts(subgroups, similarity.block_shingles)
    )


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])


def _minhash_signature(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Compute an 8-bit MinHash value for each permutation defined by the odd multipliers."""
    low_bits = shingles.astype(np.uint32)
    min_hashes = np.minimum.reduce(
        [
            (multipliers * low_bits[start : start + _SHINGLE_BATCH_SIZE]).min(axis=1)
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE)
        ]
    )
    return (
        (min_hashes * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8).tobytes()
    )
