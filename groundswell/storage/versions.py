"""Immutable, versioned subdirectories that are published atomically.

Writes are idempotent: a batch retried after a failure keeps its ID and is skipped if already committed.
This turns Spark's at-least-once ``foreachBatch`` into exactly-once output.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from groundswell.storage.folders import Folder, ManagedFolder

# Versions published by this process, keyed by directory and label. It never deletes any other version.
_published: defaultdict[tuple[str, str], set[int]] = defaultdict(set)


class VersionedFolder:
    """A directory that stores each version in a ``<label>=<version>`` subdirectory."""

    def __init__(self, folder: Folder, label: str = "version"):
        self.folder = folder
        self._prefix = f"{label}="
        self._published = _published[folder.path, label]

    def __getitem__(self, version: int) -> Folder:
        return self.folder / f"{self._prefix}{version}"

    def __contains__(self, version: int) -> bool:
        return self[version].exists()

    def numbers(self) -> list[int]:
        """Return the published version numbers in ascending order."""
        names = (name for name in self.folder.names() if name.startswith(self._prefix))
        return sorted(int(name.removeprefix(self._prefix)) for name in names)

    def latest(self) -> Folder | None:
        """Return the directory of the highest version, or ``None`` if there are no versions."""
        versions = self.numbers()
        return self[versions[-1]] if versions else None

    @contextmanager
    def publishing(self, version: int) -> Iterator[Folder]:
        """Yield a staging directory and publish it as ``version`` if the block succeeds."""
        with self.folder.publishing(f"{self._prefix}{version}") as staging_dir:
            yield staging_dir
        self._published.add(version)

    @contextmanager
    def superseding(self) -> Iterator[Folder]:
        """Yield a staging directory and publish it as the next version, replacing all previous versions.

        Previous versions are then archived in ``_superseded``, which readers of the directory ignore.
        """
        previous_versions = self.numbers()
        with self.publishing(max(previous_versions, default=-1) + 1) as staging_dir:
            yield staging_dir
        for version in previous_versions:
            self[version].move_to(self.folder / "_superseded" / self[version].name)
            self._published.discard(version)

    def retire(self, below: int) -> None:
        """Delete versions lower than ``below``, but only those published by this process."""
        for version in [version for version in self._published if version < below]:
            self._published.remove(version)
            ManagedFolder(self.folder.spark, self[version]).remove()


class AppendLog:
    """An append-only table partitioned by batch ID."""

    def __init__(self, folder: Folder, schema: str):
        self._folder = folder.create()
        self._schema = schema

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch unless it has already been committed."""
        partition_name = f"batch={batch_id}"
        if not (self._folder / partition_name).exists():
            with self._folder.publishing(partition_name) as staging_dir:
                df.write.parquet(staging_dir.path)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._folder.read(self._schema).drop("batch")


class UpsertTable:
    """A keyed, merge-on-read table that supports idempotent batch upserts.

    ``merge`` reduces rows to one per key and must give the same result however they are batched.
    A batch that is small relative to the base table is stored as a delta and merged on read; the
    table is compacted once its deltas reach a count or size threshold. This avoids rewriting the
    whole table for every small batch.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        rewrite_at_size_ratio: float = 0.25,
        rewrite_at_count: int = 100,
    ):
        self._tables = VersionedFolder(folder / "table", "through")
        self._changes = VersionedFolder(folder / "changes", "batch")
        self._reader = folder.spark.read.schema(schema)
        self._merge = merge
        self._rewrite_at_share = rewrite_at_size_ratio
        self._rewrite_at_count = rewrite_at_count

    def upsert(self, batch_id: int, df: DataFrame) -> bool:
        """Upsert a batch, or return ``False`` if it has already been committed. Batch IDs must increase."""
        base_batch_id, base_dir, delta_dirs = self._parts()
        if batch_id <= base_batch_id or batch_id in self._changes:
            return False
        with (self._changes if base_dir else self._tables).publishing(
            batch_id
        ) as staging_dir:
            self._merge(df).write.parquet(staging_dir.path)
        if base_dir and self._rewrite_is_due(
            base_dir, [*delta_dirs, self._changes[batch_id]]
        ):
            with self._tables.publishing(batch_id) as staging_dir:
                self.read().write.parquet(staging_dir.path)
            # Retain the previous base table and its deltas for in-flight readers.
            self._tables.retire(below=base_batch_id)
            self._changes.retire(below=base_batch_id + 1)
        return True

    def read(self) -> DataFrame:
        """Read the current table contents, with one row per key."""
        _, base_dir, delta_dirs = self._parts()
        df = self._reader.parquet(
            *(folder.path for folder in [base_dir, *delta_dirs] if folder)
        )
        return self._merge(df) if delta_dirs else df

    def _parts(self) -> tuple[int, Folder | None, list[Folder]]:
        """Return the base table's last batch ID, its directory, and the directories of later deltas."""
        base_batch_id = max(self._tables.numbers(), default=-1)
        delta_dirs = [
            self._changes[batch_id]
            for batch_id in self._changes.numbers()
            if batch_id > base_batch_id
        ]
        return (
            base_batch_id,
            self._tables[base_batch_id] if base_batch_id >= 0 else None,
            delta_dirs,
        )

    def _rewrite_is_due(self, base_dir: Folder, delta_dirs: list[Folder]) -> bool:
        if len(delta_dirs) >= self._rewrite_at_count:
            return True
        return (
            sum(delta_dir.size() for delta_dir in delta_dirs)
            >= self._rewrite_at_share * base_dir.size()
        )
