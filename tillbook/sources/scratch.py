"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates lineage, supports column pruning and gives
the planner accurate size statistics. Each application uses its own new folder, which is deleted
on application exit.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.filesystem import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str] = ContextVar("scope_folder", default="")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path, valid until the application or the current scope ends."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{label}-{uuid4().hex[:12]}"


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_folder)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(
            spark, shared_folder, "tillbook"
        ).path
    return _application_folders[cache_key]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit so they do not accumulate in long-running jobs."""
    folder = TemporaryFolder(spark, _get_application_folder(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write the rows to a scratch Parquet table and return a DataFrame that reads it."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Like :func:`materialize`, but delete the intermediate scratch tables written by ``build``."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark):
        rows = build()
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
