"""As-of (point-in-time) joins against versioned tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup
from tillbook.sources.scratch import materialize


def lookup_as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    as_of_date: Column,
    value_col: str,
    *,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Add ``value_col`` from the key's latest version with ``valid_from <= as_of_date``.

    Facts that predate all versions use the first, facts with a null date use the latest, and keys
    with no versions get null. The join is null-safe and never drops or duplicates a fact.

    A key has at most one version per day, so the date range bounds the size of its history. Each
    fact is joined to that history once, via :func:`lookup` with ``key_counts``, and binary-searches
    it. A range join would instead compare every version of a hot key with every one of its facts.
    """
    history = F.sort_array(F.collect_list(F.struct("valid_from", value_col))).alias(
        "_line"
    )
    histories = materialize(versions.groupBy(key).agg(history), "time-lines")
    max_versions = histories.agg(F.max(F.size("_line"))).first()[0] or 1

    dated_facts = facts.withColumn("_day", as_of_date)
    joined = lookup(dated_facts, histories, [key], key_counts=key_counts).withColumn(
        "_place", F.lit(0)
    )
    index = F.col("_place")
    for bit in reversed(range((max_versions - 1).bit_length())):
        valid_from = F.get("_line", index + 2**bit)["valid_from"]
        is_effective = valid_from <= F.coalesce("_day", valid_from)
        joined = joined.withColumn(
            "_place", F.when(is_effective, index + 2**bit).otherwise(index)
        )
    return joined.withColumn(value_col, F.get("_line", index)[value_col]).drop(
        "_day", "_line", "_place"
    )
