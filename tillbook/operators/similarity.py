"""Fuzzy string matching using equi-joins instead of a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup


def edit_distance_join(
    df: DataFrame,
    text_col: str,
    candidates: DataFrame,
    candidate_col: str,
    max_distance: int,
) -> DataFrame:
    """Join each row of ``df`` to all ``candidates`` within ``max_distance`` code point edits.

    Returns the columns of both sides and their Levenshtein ``distance``. A pair appears once per
    matching segment, which is harmless if the caller then selects the closest match.

    Each candidate is split into ``max_distance + 1`` segments. The allowed edits cannot affect them
    all, so a matching string contains one unchanged segment near its original offset (Li, Deng,
    Wang and Feng, "Pass-Join", VLDB 2011). The number of join keys is independent of string length.
    """
    num_segments = max_distance + 1
    candidate_keys = [
        _segment_key(
            F.col(candidate_col),
            F.length(candidate_col),
            F.lit(segment_index),
            F.lit(0),
            num_segments,
        )
        for segment_index in range(num_segments)
    ]
    indexed = candidates.withColumn("_segment", F.explode(F.array(*candidate_keys)))

    alignments = F.array(
        *[F.lit(alignment) for alignment in _segment_alignments(max_distance)]
    )
    length_diff, segment_index, shift = (F.col("_place")[index] for index in range(3))
    probe_key = _segment_key(
        F.col(text_col),
        F.length(text_col) - length_diff,
        segment_index,
        shift,
        num_segments,
    )
    probes = df.withColumn("_place", F.explode(alignments)).withColumn(
        "_segment", probe_key
    )

    return (
        lookup(probes.drop("_place"), indexed, ["_segment"], "inner")
        .withColumn("distance", F.levenshtein(text_col, candidate_col, max_distance))
        .filter(F.col("distance") >= 0)
        .drop("_segment")
    )


def _segment_alignments(max_distance: int) -> list[list[int]]:
    """List the possible alignments of an unchanged segment as [length difference, index, shift].

    Some unchanged segment ``i`` has at most ``i`` edits before it and the remaining edits after it.
    """
    return [
        [length_diff, segment_index, shift]
        for length_diff in range(-max_distance, max_distance + 1)
        for segment_index in range(max_distance + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_distance - segment_index
    ]


def _segment_key(
    text: Column,
    length: Column,
    segment_index: Column,
    shift: Column,
    num_segments: int,
) -> Column:
    """Hash the substring of ``text`` at a segment's shifted offset, given the candidate length."""
    start = F.floor(length * segment_index / num_segments).cast("int")
    end = F.floor(length * (segment_index + 1) / num_segments).cast("int")
    return F.xxhash64(
        length, segment_index, F.substring(text, start + shift + 1, end - start)
    )


def find_single_edit_pairs(df: DataFrame, key: str, text_col: str) -> DataFrame:
    """Return (``key``, ``other``) pairs whose strings match after at most one deletion from each.

    This covers one deletion, insertion, substitution or adjacent transposition. Each pair appears
    in both orders. Unlike a segment, a deletion variant is shared only by true near-matches, at
    most one per character and position, even when many strings have a common prefix or suffix.
    """
    delete_positions = F.explode(F.sequence(F.lit(1), F.length(text_col) + 1))
    variant_hash = F.xxhash64(F.overlay(text_col, F.lit(""), F.col("_gap"), 1))
    variants = df.withColumn("_gap", delete_positions).select(
        key, variant_hash.alias("_form")
    )
    return (
        variants.join(variants.withColumnRenamed(key, "other").hint("merge"), "_form")
        .filter(F.col(key) != F.col("other"))
        .select(key, "other")
        .distinct()
    )
