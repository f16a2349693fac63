"""Shared infrastructure for streaming jobs: storage path, checkpointing and exactly-once writes.

Spark checkpoints each micro-batch's offsets before running it and replays it with the same batch ID
after an interruption. Sink tables skip batch IDs they have already committed, so rows are neither
lost nor duplicated. No job sets a watermark, since late-arriving rows must not be dropped.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.sources.filesystem import HadoopPath
from tillbook.sources.scratch import scratch_scope

# State never expires, so keep it on disk in RocksDB and upload only the changelog for each batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_MIN_CLUSTER_PARTITIONS = 200
_DEDUP_BUCKETS = 4096
# ID of the empty batch that initializes table schemas before any input arrives.
_BEFORE_FIRST_BATCH = -1


class StreamJob(ABC):
    """A streaming job that maintains tables under ``base_path``. Reusing the path resumes it."""

    output_mode = "append"
    # True if ``prepare`` keeps state in Spark's state store.
    stateful = False

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.checkpoint = f"{base_path}/checkpoint"

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`store`."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for all batches stored so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with ``every`` as its trigger interval, or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._batch_writer())
            .trigger(**trigger)
        )
        with _apply_state_defaults(self.spark):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, if any, and return the result."""
        self.start(*streams).awaitTermination()
        if not HadoopPath(self.spark, f"{self.checkpoint}/commits").children():
            with scratch_scope(self.spark):
                self.store(
                    _create_empty_df(self.prepare(*streams)), _BEFORE_FIRST_BATCH
                )
        return self.result()

    def _batch_writer(self) -> Callable[[DataFrame, int], None]:
        """Return the ``foreachBatch`` callback.

        The first batch after a restart may already be stored, so stateful jobs force its
        evaluation with a no-op write to ensure the state store is still updated.
        """
        may_be_replay = (
            self.stateful and HadoopPath(self.spark, self.checkpoint).exists()
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal may_be_replay
            if may_be_replay:
                batch_df.write.format("noop").mode("append").save()
                may_be_replay = False
            with scratch_scope(self.spark):
                self.store(batch_df, batch_id)

        return write_batch


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies on start."""
    defaults = {
        **_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(_get_state_partition_count(spark)),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state partitions: one per core, with a minimum on clusters.

    The count cannot change once checkpointed, so the minimum leaves room to scale out.
    """
    sc = spark.sparkContext
    min_partitions = 1 if sc.master.startswith("local") else _MIN_CLUSTER_PARTITIONS
    return max(sc.defaultParallelism, min_partitions)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, emitting one row in the batch where each key first appears.

    The state holds a 128-bit digest of the keys. Duplicates are first dropped within buckets based
    on the input partition, which avoids skew from shuffling every copy of a row to one task.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*keys)), 256).substr(1, 32))
    return (
        stream.withColumns(
            {"_digest": digest, "_lane": F.spark_partition_id() % _DEDUP_BUCKETS}
        )
        .dropDuplicates(["_digest", "_lane"])
        .dropDuplicates(["_digest"])
        .drop("_digest", "_lane")
    )


def _create_empty_df(stream: DataFrame) -> DataFrame:
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in stream.schema
    ]
    return stream.sparkSession.range(0).select(*null_columns)
