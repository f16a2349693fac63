"""Parquet tables with idempotent writes, so a restarted job neither loses nor duplicates rows.

Each write goes to its own numbered folder and is committed only once Spark adds the ``_SUCCESS``
marker. Committed folders are immutable, so readers need no locks. Each table has a single writer.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.filesystem import HadoopPath

# Batches are compacted into one file only if their total size is within this limit.
_COMPACTION_BYTES = 2**29


class _NumberedFolderStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._finished: set[int] = set()
        self._schema = None

    def folder(self, number: int) -> str:
        return f"{self.path}/{number:08d}"

    def numbers(self) -> list[int]:
        """Return committed folder numbers, ascending. Listing is skipped after the first write."""
        if self._schema is None:
            names = HadoopPath(self.spark, self.path).children()
            listed_numbers = {
                int(name) for name in names if name.removeprefix("-").isdigit()
            }
            for number in listed_numbers - self._finished:
                if HadoopPath(self.spark, f"{self.folder(number)}/_SUCCESS").exists():
                    self._finished.add(number)
        return sorted(self._finished)

    def _write(self, rows: DataFrame, number: int) -> None:
        if number not in self.numbers():
            rows.write.parquet(self.folder(number), mode="overwrite")
            self._finished.add(number)
        self._schema = rows.schema

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*folders)


class AppendTable(_NumberedFolderStore):
    """An append-only table of batches, whose IDs must be increasing.

    Every ``pack_size`` small batches are compacted into one file, stored as a batch of a nested
    ``AppendTable``. The number of folders read therefore grows logarithmically with the batch count.
    """

    def __init__(self, spark: SparkSession, path: str, pack_size: int = 16):
        super().__init__(spark, path)
        self._pack_size = pack_size

    @cached_property
    def _packs(self) -> "AppendTable":
        return AppendTable(self.spark, f"{self.path}/packed", self._pack_size)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append the rows unless this batch is already committed."""
        self._write(rows, batch_id)
        group_id, offset = divmod(batch_id, self._pack_size)
        if offset == self._pack_size - 1:
            folders = [
                self.folder(n)
                for n in self.numbers()
                if n // self._pack_size == group_id
            ]
            total_bytes = sum(
                HadoopPath(self.spark, folder).size() for folder in folders
            )
            if len(folders) > 1 and total_bytes <= _COMPACTION_BYTES:
                self._packs.append(self._read(folders).coalesce(1), group_id)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        return self._read(
            self._needed() if batch_ids is None else list(map(self.folder, batch_ids))
        )

    def obsolete_folders(self) -> list[str]:
        """Return the folders that new readers no longer need, for a retention policy to remove."""
        if not (batch_ids := self.numbers()):
            return []
        # Retain the last batch so that a replay after a restart can be detected.
        compacted_folders = set(map(self.folder, batch_ids[:-1])) - set(self._needed())
        return sorted(compacted_folders) + self._packs.obsolete_folders()

    def _needed(self) -> list[str]:
        return [folder for folder, _ in self._cover()]

    def _cover(self) -> list[tuple[str, range]]:
        """Return the fewest folders that cover each batch exactly once, with their batch ID ranges."""
        if not (batch_ids := self.numbers()):
            return []
        group_size = self._pack_size
        compacted = [
            (folder, range(groups.start * group_size, groups.stop * group_size))
            for folder, groups in self._packs._cover()
        ]
        uncompacted_ids = [
            n
            for n in batch_ids
            if not any(n in batch_range for _, batch_range in compacted)
        ]
        return compacted + [(self.folder(n), range(n, n + 1)) for n in uncompacted_ids]


class VersionedTable(_NumberedFolderStore):
    """A table versioned as full snapshots. The next version may be derived from the current one."""

    def start_with(self, rows: DataFrame) -> None:
        """Initialize the table with the rows unless it already has a version."""
        if not self.numbers():
            self.replace(rows)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Write the rows as the next version, or as ``version`` unless it already exists."""
        self._write(
            rows, max(self.numbers(), default=-1) + 1 if version is None else version
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read ``version``, or the latest by default. The result stays valid after later writes."""
        matching_versions = [
            number for number in self.numbers() if version in (None, number)
        ]
        return self._read([self.folder(number) for number in matching_versions[-1:]])

    def read_first(self) -> DataFrame:
        """Read the oldest retained version."""
        return self._read([self.folder(version) for version in self.numbers()[:1]])

    def obsolete_folders(self) -> list[str]:
        """Return the folders that new readers no longer need, for a retention policy to remove."""
        return [self.folder(version) for version in self.numbers()[:-1]]


class MergeTable:
    """A merge-on-read table that merges numbered batches using ``combine``.

    ``combine`` reduces rows to the table's contents, such as a sum or the latest row per key. It
    must preserve the columns and give the same result when part of its input is already combined.

    To avoid rewriting a large table for every small batch, batches are stored as deltas alongside
    the latest snapshot and merged by :meth:`read`. They are compacted into a new snapshot once
    they total a quarter of the snapshot's size or their count reaches ``max_waiting``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        max_waiting: int = 64,
    ):
        self._spark = spark
        self._combine = combine
        self._max_waiting = max_waiting
        self._snapshots = VersionedTable(spark, f"{path}/snapshots")
        self._batches = _NumberedFolderStore(spark, f"{path}/batches")

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Merge the rows unless this batch is already committed. Batch IDs must be increasing."""
        committed_ids = self._snapshots.numbers() + self._batches.numbers()
        if not committed_ids:
            self._snapshots.replace(self._combine(rows), batch_id)
        elif batch_id <= max(committed_ids):
            return
        elif self._snapshot_is_due():
            self._snapshots.replace(
                self._combine(self._parts().unionByName(rows)), batch_id
            )
        else:
            self._batches._write(self._combine(rows), batch_id)

    def read(self) -> DataFrame:
        """Read the latest snapshot merged with any pending deltas."""
        return (
            self._combine(self._parts()) if self._waiting() else self._snapshots.read()
        )

    def obsolete_folders(self) -> list[str]:
        """Return the folders that new readers no longer need, for a retention policy to remove."""
        compacted_ids = sorted(set(self._batches.numbers()) - set(self._waiting()))
        return self._snapshots.obsolete_folders() + [
            self._batches.folder(n) for n in compacted_ids
        ]

    def _waiting(self) -> list[int]:
        snapshot_version = max(self._snapshots.numbers(), default=-1)
        return [
            batch_id
            for batch_id in self._batches.numbers()
            if batch_id > snapshot_version
        ]

    def _parts(self) -> DataFrame:
        snapshot = self._snapshots.read()
        delta_folders = list(map(self._batches.folder, self._waiting()))
        return (
            snapshot.unionByName(self._batches._read(delta_folders))
            if delta_folders
            else snapshot
        )

    def _snapshot_is_due(self) -> bool:
        delta_folders = [self._batches.folder(batch_id) for batch_id in self._waiting()]
        snapshot_folder = self._snapshots.folder(self._snapshots.numbers()[-1])
        delta_bytes = sum(
            HadoopPath(self._spark, folder).size() for folder in delta_folders
        )
        return (
            len(delta_folders) >= self._max_waiting
            or 4 * delta_bytes >= HadoopPath(self._spark, snapshot_folder).size()
        )
