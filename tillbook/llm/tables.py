"""Helpers for document DataFrames: Arrow-computed columns, row keys and struct packing."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.functions.columns import column

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Arrays derived from a batch use about twenty times its size, outside the executor's heap.
    Results should also fit in the socket's send buffer: on recent Linux kernels, a worker that
    blocks on sending while its receive buffer is full can hang indefinitely.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory to the OS at the end of a task.

    Workers are reused, so an idle one would otherwise retain its peak memory while the JVM needs
    it. Arrow allocates from the default pool, and NumPy from the system allocator.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_batches(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` with ``mapInArrow``, then call :func:`release_memory` on the worker."""

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)
        release_memory()

    return rows.mapInArrow(evaluate, schema)


def columns_except(rows: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names not in ``names``, compared case-insensitively as in Spark."""
    excluded = {name.lower() for name in names}
    return [name for name in rows.columns if name.lower() not in excluded]


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF.

    ``compute`` takes a batch of ``source`` values and returns one array per output column.
    """
    limit_arrow_batch_size(rows.sparkSession)
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_schema))

    def compute_struct(values: pa.Array) -> pa.Array:
        results = zip(compute(values), fields, strict=True)
        arrays = [pa.array(result, field.type) for result, field in results]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(compute_struct, batches)
        release_memory()

    # The inline generator ensures the UDF runs once, even if a later filter reads its output.
    computed = F.inline(F.array(F.arrow_udf(evaluate, result_schema)(source)))
    return rows.select(
        *map(column, columns_except(rows, result_schema.names)), computed
    )


def text_or_empty(name: str = "text") -> Column:
    """Return the text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name)), F.lit(""))


def row_key(*extra_columns: str) -> Column:
    """Build a key that distinguishes documents even when IDs are duplicated or null.

    The key sorts by ``doc_id``, nulls last.
    """
    key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text", *extra_columns))
    # Match the type of a materialized key, so joins need no cast and preserve their partitioning.
    return key.cast("struct<unnamed:boolean,doc_id:bigint,content:bigint>")


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a narrow DataFrame that grows with the corpus.

    This prevents it from being broadcast and avoids sorting the texts on the streamed side.
    """
    return df.hint("shuffle_hash")


def pack_documents(docs: DataFrame, **working_columns: Column) -> DataFrame:
    """Add ``working_columns``, packing the input into a ``doc`` struct to avoid name collisions."""
    aliased_columns = [value.alias(name) for name, value in working_columns.items()]
    return docs.select(F.struct("*").alias("doc"), *aliased_columns)


def unpack_documents(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Reverse :func:`pack_documents`, replacing or appending ``result_columns`` by name."""
    names = rows.schema["doc"].dataType.names
    columns = {name.lower(): F.col("doc")[name].alias(name) for name in names}
    columns |= {
        name.lower(): value.alias(name) for name, value in result_columns.items()
    }
    return rows.select(*columns.values())
