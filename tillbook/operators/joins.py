"""Null-safe equi-joins that handle data skew by broadcasting or salting."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.frequent import heavy_hitters
from tillbook.operators.sizes import (
    fits_broadcast,
    is_small,
    repartition_by_size,
    shuffle_partitions,
)
from tillbook.sources.scratch import materialize

# Minimum share of rows for a key to count as hot. This caps hot keys at about a thousand.
_HOT_SHARE = 0.001
# Target size of a hot key's salt buckets, as a fraction of an average shuffle partition.
_SALT_BUCKET_SIZE_RATIO = 0.25


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on same-named keys with null-safe equality, keeping the left side's key columns.

    Use this when the left side has a bounded number of rows per key; otherwise use :func:`lookup`.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def lookup(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join skewed ``facts`` to a ``table`` with few rows per key, using null-safe equality.

    The table is broadcast if it is small enough. Otherwise, one pass over the join keys detects hot
    keys, whose fact rows are salted across tasks and whose table rows are replicated to match.
    That pass is skipped if materialized ``key_counts`` provide the number of fact ``rows`` per key.
    ``how`` must be ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")

    def find_hot_keys() -> DataFrame:
        shares = (
            _approx_key_shares(facts, keys)
            if key_counts is None
            else _exact_key_shares(key_counts, keys)
        )
        return _hot_keys(shares)

    return _lookup(facts, table, keys, how, find_hot_keys)


def spread(facts: DataFrame, key: str) -> DataFrame:
    """Repartition facts by key into partitions of bounded size, salting hot keys.

    Use this before a high-cardinality aggregation with large per-key state, where a scan task would
    otherwise hold state for nearly every row of its split. Adds the salt bucket as ``piece``, which
    is null for unsalted keys. Group by both the key and ``piece`` to avoid another shuffle.
    """
    salted = _with_salt(facts, [key], _hot_keys(_approx_key_shares(facts, [key])))
    bucketed = salted.withColumn("piece", F.when(F.col("_pieces") > 1, F.col("_salt")))
    return repartition_by_size(
        bucketed.drop("_key_hash", "_pieces", "_salt"), key, "piece"
    )


class KeyStatistics:
    """Row counts (``rows``) and ``extra_aggs`` per value of several keys, materialized in one pass.

    Intended for chained lookups, where hot key detection for each lookup would otherwise recompute
    all upstream joins.
    """

    def __init__(self, facts: DataFrame, keys: Sequence[str], *extra_aggs: Column):
        grouping_key = F.coalesce(
            *[F.when(F.grouping(key) == 0, key) for key in keys]
        ).alias("_by")
        grouped = facts.groupingSets([[key] for key in keys], *keys)
        self._table = materialize(
            grouped.agg(grouping_key, F.count("*").alias("rows"), *extra_aggs),
            "key-census",
        )
        self._keys = set(keys)
        self._hot_keys: dict[str, DataFrame] = {}

    def counts(self, key: str) -> DataFrame:
        """Return one row of statistics per distinct value of ``key``."""
        return self._table.filter(F.col("_by") == key).drop("_by", *self._keys - {key})

    def lookup(self, facts: DataFrame, table: DataFrame, key: str) -> DataFrame:
        """Run a left :func:`lookup` on the profiled facts or a subset of them."""
        return _lookup(facts, table, [key], "left", lambda: self._find_hot_keys(key))

    def spread(self, facts: DataFrame, key: str) -> DataFrame:
        """Apply :func:`spread` to the profiled facts or a subset, without adding ``piece``."""
        return _repartition_with_salt(facts, key, self._find_hot_keys(key))

    def _find_hot_keys(self, key: str) -> DataFrame:
        if key not in self._hot_keys:
            share = F.col("rows") / self.counts(key).agg(F.sum("rows")).scalar()
            shares = self.counts(key).withColumns(
                {"_key_hash": F.xxhash64(key), "share": share}
            )
            self._hot_keys[key] = _hot_keys(shares)
        return self._hot_keys[key]


def _lookup(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    find_hot_keys: Callable[[], DataFrame],
) -> DataFrame:
    if fits_broadcast(table):
        return null_safe_join(facts, F.broadcast(table), keys, how)
    if is_small(facts):
        return null_safe_join(facts, table, keys, how)

    hot_keys = find_hot_keys()
    salted = _with_salt(facts, keys, hot_keys)
    replicated = _with_salt_bucket_count(table, keys, hot_keys).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
    )
    temp_cols = ("_key_hash", "_pieces")
    joined = null_safe_join(
        salted.drop(*temp_cols), replicated.drop(*temp_cols), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def _repartition_with_salt(
    facts: DataFrame, key: str, hot_keys: DataFrame
) -> DataFrame:
    salted = _with_salt(facts, [key], hot_keys).drop("_key_hash", "_pieces")
    return repartition_by_size(salted, key, "_salt").drop("_salt")


def _with_salt_bucket_count(
    rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    is_hot = F.xxhash64(*keys) == F.col("_key_hash")
    return rows.join(F.broadcast(hot_keys), is_hot, "left").fillna({"_pieces": 1})


def _with_salt(facts: DataFrame, keys: Sequence[str], hot_keys: DataFrame) -> DataFrame:
    # Salt by input partition ID: unlike a random number it is stable across task retries, and
    # unlike a row hash it also separates duplicate rows.
    salt = F.spark_partition_id() % F.col("_pieces")
    return _with_salt_bucket_count(facts, keys, hot_keys).withColumn("_salt", salt)


def _approx_key_shares(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    share = F.col("approx_rows") / F.col("total_rows")
    frequent_keys = heavy_hitters(facts, F.xxhash64(*keys), _HOT_SHARE)
    return frequent_keys.select(F.col("value").alias("_key_hash"), share.alias("share"))


def _exact_key_shares(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts_by_hash = key_counts.groupBy(F.xxhash64(*keys).alias("_key_hash")).agg(
        F.sum("rows").alias("rows")
    )
    return counts_by_hash.withColumn(
        "share", F.col("rows") / key_counts.agg(F.sum("rows")).scalar()
    )


def _hot_keys(shares: DataFrame) -> DataFrame:
    """Return hot key hashes and salt bucket counts, materialized so that both join sides agree."""
    share = F.col("share")
    num_buckets = F.ceil(
        share * shuffle_partitions(shares.sparkSession) / _SALT_BUCKET_SIZE_RATIO
    ).cast("int")
    hot_keys = shares.filter(share >= _HOT_SHARE).select(
        "_key_hash", num_buckets.alias("_pieces")
    )
    return materialize(hot_keys, "hot-keys")


def suffix_shared_columns(
    left: DataFrame, right: DataFrame, keys: Sequence[str], suffixes: tuple[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a join with suffixes added to their shared non-key columns."""
    shared_cols = (set(left.columns) & set(right.columns)) - set(keys)
    return (
        left.withColumnsRenamed({name: name + suffixes[0] for name in shared_cols}),
        right.withColumnsRenamed({name: name + suffixes[1] for name in shared_cols}),
    )
