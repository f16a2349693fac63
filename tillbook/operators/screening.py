"""Bloom filter joins that reduce shuffling when few fact rows have a match.

The lookup table's keys are stored in a blocked Bloom filter of bounded size: a table of 64-bit
words, where each key sets a few bits in one word. It only prefilters rows for the exact join.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup
from tillbook.operators.sizes import fits_broadcast

# These settings give a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
# Maximum filter size. Beyond it, additional keys raise the false positive rate.
_MOST_WORDS = 2**21


def split_by_bloom_filter(
    facts: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``facts`` into possible null-safe matches in ``table`` and definite non-matches.

    The join keys must have the same types on both sides. ``table`` is read twice, so it should be
    materialized, and each returned DataFrame scans ``facts``.
    """
    num_words = min(table.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)
    key_hash = F.xxhash64(*keys)
    bit_positions = [
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    one = F.lit(1).cast("long")
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        [_shift_left(one, position) for position in bit_positions],
    )
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words

    bloom = table.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed = facts.join(F.broadcast(bloom), word_index == F.col("_word"), "left")
    might_match = F.zeroifnull("_bits").bitwiseAND(bitmask) == bitmask
    return probed.filter(might_match).drop(*bloom.columns), probed.filter(
        ~might_match
    ).drop(*bloom.columns)


def sparse_lookup(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a :func:`lookup` that shuffles only the candidates from :func:`split_by_bloom_filter`."""
    if fits_broadcast(table):
        return lookup(facts, table, keys, how)
    candidates, unmatched = split_by_bloom_filter(facts, table, keys)
    joined = lookup(candidates, table, keys, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _shift_left(value: Column, places: Column) -> Column:
    return F.call_function("shiftleft", value, places)
