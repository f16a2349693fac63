"""Path operations for any file system Spark supports: local, HDFS or an object store."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def children(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def move_to(self, target: str) -> None:
        """Rename this file in a single operation, overwriting ``target`` if it exists."""
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        file_context.rename(self._path, self._hadoop.Path(target), options)


class TemporaryFolder(HadoopPath):
    """A new, randomly named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent}/{label}-{uuid4().hex}"
        super().__init__(spark, self.path)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


@contextmanager
def single_file(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a staging path for one partition, then move its part file to ``<folder>/<name>``.

    Readers see the previous file until the new one is complete.
    """
    staging = TemporaryFolder(spark, folder, "_staging")
    output_path = f"{staging.path}/output"
    try:
        yield output_path
        (part_file,) = [
            file
            for file in HadoopPath(spark, output_path).children()
            if file.startswith("part-")
        ]
        HadoopPath(spark, f"{output_path}/{part_file}").move_to(f"{folder}/{name}")
    finally:
        staging.remove()
