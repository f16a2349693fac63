"""Size estimates for choosing between a small-input plan and a scalable one.

Estimates come from the optimizer and are based on the files scanned, ignoring any reduction from
filters or aggregations. A join is estimated as the product of its sides, so materialize its result
first. All limits derive from ``spark.sql.autoBroadcastJoinThreshold``; at -1, nothing is considered
small or broadcast.
"""

from pyspark.sql import Column, DataFrame, SparkSession

# Avoiding a fact table shuffle justifies a larger broadcast than usual.
_BROADCAST_THRESHOLD_MULTIPLIER = 4
# Building a broadcast takes many times the table's on-disk size in memory.
_MAX_HEAP_FRACTION = 0.01
# Aggregating or sorting rows takes about thirty times their on-disk size in memory.
_STORED_BYTES_PER_TASK = 2**23


def is_small(rows: DataFrame) -> bool:
    """Return whether the input is within the session's broadcast threshold (10 MB by default)."""
    return _estimated_bytes(rows) <= _broadcast_threshold(rows.sparkSession)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a lookup table can be broadcast (up to 40 MB by default, heap permitting)."""
    spark = table.sparkSession
    max_bytes = min(
        _BROADCAST_THRESHOLD_MULTIPLIER * _broadcast_threshold(spark),
        _MAX_HEAP_FRACTION * _min_heap_bytes(spark),
    )
    return _estimated_bytes(table) <= max_bytes


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_size(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by the keys, with one partition for every few megabytes of scanned input.

    This keeps the data each task aggregates or sorts from growing with the source tables.
    """
    num_partitions = -(-_scanned_bytes(rows) // _STORED_BYTES_PER_TASK)
    return rows.repartition(
        max(num_partitions, rows.sparkSession.sparkContext.defaultParallelism), *keys
    )


def _scanned_bytes(rows: DataFrame) -> int:
    """Sum the source sizes, assuming that a source of unknown size fills all shuffle partitions."""
    spark = rows.sparkSession
    unknown_size = spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    fallback_size = shuffle_partitions(spark) * _STORED_BYTES_PER_TASK
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(sources.apply(n).stats().sizeInBytes())) for n in range(sources.size())
    ]
    return sum(size if size < unknown_size else fallback_size for size in sizes)


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _min_heap_bytes(spark: SparkSession) -> int:
    """Return the smaller of the driver and executor heaps, since a broadcast must fit in both."""
    spark_context = spark._jsc.sc()
    driver_heap = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return (
        driver_heap
        if spark_context.isLocal()
        else min(driver_heap, spark_context.executorMemory() * 2**20)
    )
