"""Feature hashing for words, word bigrams and character n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.words import (
    code_points,
    hash_strings,
    hash_windows,
    list_sums,
    mix64,
    concat_ranges,
    split_words,
    window_starts,
)

# Two buckets are reserved: one present in every text, and one for any immediately repeated word.
_END_OF_TEXT, _DOUBLED_WORD, _RESERVED = range(3)

Example = tuple[np.ndarray, np.ndarray]
"""A sparse feature vector: a text's distinct bucket indices and their relative frequencies."""

_RaggedArray = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings. Character n-grams include boundary markers, as in ``<word>``."""

    buckets: int = 2**17
    ngram_lengths: tuple[int, ...] = (2, 3, 4)

    def average(self, texts: pa.Array, table: np.ndarray) -> np.ndarray:
        """Average the ``table`` rows of each text's features, summing each distinct word once."""
        (
            (word_ids, offsets),
            (buckets, bucket_offsets),
            (bigram_buckets, bigram_offsets),
        ) = self._hash(texts)

        def sum_features(values: np.ndarray) -> np.ndarray:
            word_sums = list_sums(values[buckets], bucket_offsets, float)
            bigram_sums = list_sums(values[bigram_buckets], bigram_offsets, float)
            return (
                list_sums(word_sums[word_ids], offsets, float)
                + bigram_sums
                + values[_END_OF_TEXT]
            )

        feature_counts = (
            list_sums(np.diff(bucket_offsets)[word_ids], offsets)
            + np.diff(bigram_offsets)
            + 1
        )
        return (
            np.column_stack([sum_features(values) for values in table.T])
            / feature_counts[:, None]
        )

    def examples(self, texts: pa.Array) -> list[Example]:
        """Build a sparse training example per text, with the same features as :meth:`average`."""
        (
            (word_ids, offsets),
            (buckets, bucket_offsets),
            (bigram_buckets, bigram_offsets),
        ) = self._hash(texts)
        feature_counts = np.diff(bucket_offsets)

        def build_example(ids: np.ndarray, bigrams: np.ndarray) -> Example:
            features = [
                buckets[concat_ranges(bucket_offsets[ids], feature_counts[ids])],
                bigrams,
                np.int32([_END_OF_TEXT]),
            ]
            unique_buckets, counts = np.unique(
                np.concatenate(features), return_counts=True
            )
            return unique_buckets, (counts / counts.sum()).astype(np.float32)

        by_text = np.split(word_ids, offsets[1:-1]), np.split(
            bigram_buckets, bigram_offsets[1:-1]
        )
        return list(map(build_example, *by_text))

    def _hash(self, texts: pa.Array) -> tuple[_RaggedArray, _RaggedArray, _RaggedArray]:
        """Return word IDs per text, buckets per distinct word, and bigram buckets per text."""
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        hashes = hash_strings(encoded.dictionary)
        word_buckets = self._word_rows(encoded.dictionary.cast(pa.string()), hashes)
        return (
            (word_ids, offsets),
            word_buckets,
            self._pair_rows(hashes[word_ids], offsets),
        )

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.buckets - _RESERVED)).astype(
            np.int32
        ) + _RESERVED

    def _word_rows(self, words: pa.Array, hashes: np.ndarray) -> _RaggedArray:
        chars, offsets = code_points(pc.binary_join_element_wise("<", words, ">", ""))
        chars = mix64(chars)
        windows = {
            length: window_starts(offsets, length) for length in self.ngram_lengths
        }
        bucket_offsets = sum(
            (ngram_offsets for _, ngram_offsets in windows.values()),
            np.arange(len(words) + 1),
        )
        buckets = np.empty(bucket_offsets[-1], np.int32)
        buckets[bucket_offsets[:-1]] = self._rows(hashes)
        write_positions = bucket_offsets[:-1] + 1
        for length, (starts, ngram_offsets) in windows.items():
            buckets[concat_ranges(write_positions, np.diff(ngram_offsets))] = (
                self._rows(hash_windows(chars, starts, length))
            )
            write_positions += np.diff(ngram_offsets)
        return buckets, bucket_offsets

    def _pair_rows(self, hashes: np.ndarray, offsets: np.ndarray) -> _RaggedArray:
        starts, bigram_offsets = window_starts(offsets, 2)
        buckets = self._rows(hash_windows(hashes, starts, 2))
        buckets[hashes[starts] == hashes[starts + 1]] = _DOUBLED_WORD
        return buckets, bigram_offsets
