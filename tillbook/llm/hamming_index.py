"""Multi-index search for signatures within a Hamming distance (Norouzi, Punjani and Fleet, 2012).

A signature is a string of one-byte symbols, split into chunks. By the pigeonhole principle, two
signatures with a Hamming distance below twice the number of chunks have a chunk with at most one
mismatch. Masking each position of each chunk in turn therefore gives them a common bucket key.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.linking import Matcher, deduplicate_groups, linked_components
from tillbook.llm.tables import hint_shuffle_hash
from tillbook.llm.words import utf8_bytes

# Key layout, from low to high bits: six symbols, the chunk index, the masked position.
_CHUNK_SHIFT, _PLACE_SHIFT = 48, 56


@dataclass(frozen=True)
class HammingIndex:
    """The signature layout. ``block_rows`` is the size of the bucket block that a task holds."""

    chunks: int = 24
    chunk_symbols: int = 6
    block_rows: int = 1024

    def __post_init__(self):
        if not (1 <= self.chunks <= 256 and 2 <= self.chunk_symbols <= 6):
            raise ValueError("An index has 1 to 256 chunks of 2 to 6 symbols")

    @property
    def symbols(self) -> int:
        """The signature length in symbols."""
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The maximum distance at which two signatures are guaranteed to share a bucket."""
        return 2 * self.chunks - 1

    def compare(self, signatures: pa.Array) -> Matcher:
        """Build a matcher that checks whether full signatures are within the Hamming radius."""
        symbols = utf8_bytes(signatures)[0].reshape(-1, self.symbols)

        def match_candidates(query: int, candidates: np.ndarray) -> np.ndarray:
            return (symbols[candidates] != symbols[query]).sum(
                axis=1, dtype=np.uint16
            ) <= self.radius

        return match_candidates


def shared_buckets(signatures: DataFrame, index: HammingIndex) -> DataFrame:
    """Bucket each ``node`` by its ``signature`` keys, keeping buckets with at least two nodes."""
    chunks = signatures.select("node", F.explode(_chunk_values(index)).alias("value"))
    shared_keys = _shared_keys(chunks.groupBy("value").count(), index)
    return deduplicate_groups(chunks.join(hint_shuffle_hash(shared_keys), "value"))


def hamming_components(
    signatures: DataFrame, buckets: DataFrame, index: HammingIndex
) -> DataFrame:
    """Return each ``node`` and its connected ``component``, linking all pairs within the radius."""
    payloads = signatures.select("node", F.col("signature").alias("payload"))
    return linked_components(
        buckets.join(hint_shuffle_hash(payloads), "node"), index.compare
    )


def _chunk_values(index: HammingIndex) -> Column:
    def encode_chunk(chunk_id: Column) -> Column:
        symbols = F.substring(
            "signature", chunk_id * index.chunk_symbols + 1, index.chunk_symbols
        )
        return F.conv(F.hex(symbols), 16, 10).cast("long") + chunk_id * 2**_CHUNK_SHIFT

    return F.transform(F.sequence(F.lit(0), F.lit(index.chunks - 1)), encode_chunk)


def _shared_keys(value_counts: DataFrame, index: HammingIndex) -> DataFrame:
    """Return the bucket keys shared by multiple signatures, for each distinct chunk ``value``.

    A key covers at most 256 values, regardless of the number of signatures. Values that differ in
    one position have an identical half, so they are shuffled once per half instead of per position.
    """
    middle = index.chunk_symbols // 2
    halves = [
        F.struct(
            _mask_positions(positions).alias("half"),
            F.lit(positions.start == 0).alias("is_lower"),
        )
        for positions in (range(middle), range(middle, index.chunk_symbols))
    ]
    keys = [_mask_positions(range(pos, pos + 1)) for pos in range(index.chunk_symbols)]
    half_keys = F.when(F.col("is_lower"), F.array(*keys[:middle])).otherwise(
        F.array(*keys[middle:])
    )
    return (
        value_counts.select("value", "count", F.inline(F.array(*halves)))
        .repartition("half")
        .withColumn("group", F.explode(half_keys))
        .withColumn("size", F.sum("count").over(Window.partitionBy("group", "half")))
        .filter(F.col("size") > 1)
        .select(
            "value", "group", F.ceil(F.col("size") / index.block_rows).alias("blocks")
        )
    )


def _mask_positions(positions: range) -> Column:
    mask = sum(0xFF << 8 * pos for pos in positions)
    return F.col("value").bitwiseOR(F.lit(mask | positions.start << _PLACE_SHIFT))
