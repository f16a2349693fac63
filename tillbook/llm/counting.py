"""Distributed counting of integer pairs, for workloads with about one pair per corpus word.

As Spark rows, these counts would be larger than the corpus. Instead, each task pre-aggregates its
input and shuffles it as sorted, compressed runs, in which a pair of small integers takes a few
bytes. A hot key takes one entry per run like any other, so it causes no skew.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.tables import limit_arrow_batch_size, map_batches
from tillbook.llm.words import mix64

PairCounts = np.ndarray
"""A uint64 array of shape (3, n): the pairs' first elements, second elements and counts."""

_BUFFERED_KEYS = 1_500_000
_RUN_SCHEMA = pa.schema({"shard": pa.int32(), "keys": pa.int32(), "run": pa.binary()})


@dataclass(frozen=True)
class ShardedCounter:
    """Aggregates pair counts using one task per shard.

    Pairs with the same first element go to the same shard if their second is at most ``together``.
    """

    shards: int
    together: int = 0

    def scatter(
        self,
        df: DataFrame,
        count_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[PairCounts]],
    ) -> DataFrame:
        """Apply ``count_fn`` to each partition and shuffle the counts for :meth:`gather`."""
        limit_arrow_batch_size(df.sparkSession)
        runs = map_batches(
            df,
            lambda batches: map(self._runs, _buffer_counts(count_fn(batches))),
            "shard int, keys int, run binary",
        )
        return runs.repartitionById(self.shards, "shard")

    def gather(self, batches: Iterator[pa.RecordBatch]) -> PairCounts:
        """Return the total count of each pair in one partition of :meth:`scatter`'s output."""
        runs = (
            _unpack(row["keys"], row["run"])
            for batch in batches
            for row in batch.to_pylist()
        )
        total = np.zeros((3, 0), np.uint64)
        for pair_counts in _buffer_counts(runs):
            total = summed(np.hstack([total, pair_counts]))
        return total

    def _runs(self, pair_counts: PairCounts) -> pa.RecordBatch:
        first, second, _ = pair_counts = summed(pair_counts)
        shards = pair_hashes(first, np.maximum(second, self.together)) % self.shards
        # Sort large second elements last in each run to keep the others' zero bytes contiguous.
        sort_keys = (2 * shards + (second >= 2**32)).astype(
            np.min_scalar_type(2 * self.shards)
        )
        order = np.argsort(first)
        order = order[np.argsort(sort_keys[order], kind="stable")]
        offsets = np.searchsorted(
            sort_keys[order], 2 * np.arange(self.shards + 1)
        ).tolist()
        runs = [
            {
                "shard": shard,
                "keys": end - start,
                "run": _pack(pair_counts.take(order[start:end], 1)),
            }
            for shard, (start, end) in enumerate(zip(offsets, offsets[1:]))
            if end > start
        ]
        return pa.RecordBatch.from_pylist(runs, _RUN_SCHEMA)


def make_pair_counts(first, second, counts) -> PairCounts:
    """Build pair counts from arrays or scalars, broadcasting scalars across all pairs."""
    return np.stack(
        np.broadcast_arrays(first, second, counts), dtype=np.uint64, casting="unsafe"
    )


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair."""
    return mix64(mix64(first) + second)


def summed(pair_counts: PairCounts) -> PairCounts:
    """Group pairs by hash and sum their counts."""
    keys = pair_hashes(pair_counts[0], pair_counts[1])
    order = np.argsort(keys)
    keys = keys[order]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    distinct = pair_counts.take(order[is_first], 1)
    distinct[2] = np.add.reduceat(pair_counts[2][order], np.flatnonzero(is_first))
    return distinct


def _buffer_counts(partial_counts: Iterable[PairCounts]) -> Iterator[PairCounts]:
    buffer, size = [], 0
    for pair_counts in partial_counts:
        buffer.append(pair_counts)
        size += len(pair_counts[0])
        if size >= _BUFFERED_KEYS:
            size = 0
            yield _drain_buffer(buffer)
    if buffer:
        yield _drain_buffer(buffer)


def _drain_buffer(buffer: list[PairCounts]) -> PairCounts:
    """Concatenate the buffered counts and clear the buffer to free memory before it refills."""
    combined = np.hstack(buffer)
    buffer.clear()
    return combined


def _pack(pair_counts: PairCounts) -> bytes:
    """Delta-encode and compress a run, grouping bytes by significance so zeros compress well."""
    values = np.column_stack(
        [np.diff(pair_counts[0], prepend=np.uint64(0)), *pair_counts[1:]]
    )
    return pa.compress(values.view(np.uint8).T.tobytes(), "zstd", asbytes=True)


def _unpack(size: int, run: bytes) -> PairCounts:
    byte_planes = np.frombuffer(
        pa.decompress(run, 24 * size, "zstd"), np.uint8
    ).reshape(24, size)
    deltas, second, counts = byte_planes.T.copy().view(np.uint64).T
    return make_pair_counts(np.cumsum(deltas), second, counts)
