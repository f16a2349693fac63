"""Vectorized word splitting and hashing for batches of text.

Lists are stored as a flat array of values plus ``offsets``: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``. All hashes are 64-bit and deterministic across machines.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Return the sum of each list, or zero for an empty list."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of non-null strings."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points and offsets of non-null strings."""
    utf32 = str(utf8_bytes(strings)[0], "utf-8", "replace").encode("utf-32-le")
    return np.frombuffer(utf32, "<u4"), lengths_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts on ASCII whitespace, returning the words and per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string by summing position-dependent hashes of its eight-byte chunks."""
    data, offsets = utf8_bytes(strings)
    lengths = np.diff(offsets)
    chunk_offsets = lengths_to_offsets((lengths + 7) // 8)
    string_indices = parent_indices(chunk_offsets)
    byte_offsets = 8 * (np.arange(len(string_indices)) - chunk_offsets[string_indices])

    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    remaining_bytes = lengths[string_indices] - byte_offsets
    chunks = (
        uint64_view[offsets[string_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return list_sums(mix64(chunks ^ mix64(remaining_bytes)), chunk_offsets, np.uint64)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the words of non-null texts, returning the hashes and per-text offsets."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()], offsets


def hash_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` values beginning at each index in ``starts``."""
    n_windows = max(len(values) - width + 1, 0)
    hashes = np.full(n_windows, width, np.uint64)
    for step in range(width):
        hashes *= GOLDEN_RATIO
        hashes += values[step : step + n_windows]
    return mix64(hashes[starts])


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return start indices and per-list offsets of the sliding windows that fit within each list."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), lengths_to_offsets(counts)
