"""Directory operations on any file system that Spark is configured to use.

Output is written to a staging path and renamed into place, so readers never see partial results. Like
Spark's own streaming checkpoints, this requires a file system with atomic renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Folder:
    """A path or URI and the Spark session used to access it."""

    def __init__(self, spark: SparkSession, path: str | Folder):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def _mounted(self) -> Path | None:
        """The local path, or ``None`` if the directory is not on the local file system.

        Used to access thousands of small files directly, since Hadoop may spawn a process per file.
        """
        uri = self._files.makeQualified(self._location).toUri()
        return Path(uri.getPath()) if uri.getScheme() == "file" else None

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not know Spark's default file system."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._location)

    def create(self) -> Folder:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """Return the names of the directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        if self._mounted:
            return [
                path.name for path in self._mounted.iterdir() if path.suffix != ".crc"
            ]
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._location).getLength()

    def modified_ms(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._location).getModificationTime()

    def set_modified(self, time_ms: int) -> None:
        """Set the modification time in epoch milliseconds."""
        self._files.setTimes(self._location, time_ms, -1)

    def move_to(self, target: Folder) -> None:
        """Rename the directory. The target must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._location.getParent())
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self} to {target}")

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the directory as a Parquet table. The explicit schema allows it to be empty."""
        return self.spark.read.schema(schema).parquet(self.path)

    def write(self, df: DataFrame) -> DataFrame:
        """Write a new Parquet table and return a DataFrame that reads it back."""
        df.write.parquet(self.path)
        return self.read(df.schema)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file from the directory."""
        with closing(self._files.open((self / name)._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file to the directory. The file must not already exist."""
        with closing(self._files.create((self / name)._location, False)) as stream:
            stream.write(text.encode())

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a small UTF-8 file, unless it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        if self._mounted and not (self._mounted / name).exists():
            (self._mounted / temp_name).write_bytes(text.encode())
            (self._mounted / temp_name).rename(self._mounted / name)
        elif not self._mounted and not (self / name).exists():
            self.write_text(temp_name, text)
            (self / temp_name).move_to(self / name)

    def new_child(self, prefix: str) -> ManagedFolder:
        """Return a uniquely named subdirectory, which is created on first write."""
        return ManagedFolder(self.spark, self / f"{prefix}-{uuid.uuid4().hex}")

    @contextmanager
    def publishing(self, name: str) -> Iterator[Folder]:
        """Yield a hidden staging directory and atomically rename it to ``name`` if the block succeeds."""
        with self.new_child("_draft") as temp_dir:
            staging_dir = temp_dir / "content"
            yield staging_dir
            staging_dir.create().move_to(self / name)


class ManagedFolder(Folder):
    """A directory created by this run. The library never deletes any other kind.

    When used as a context manager, it is deleted on exit.
    """

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._location, True)

    def __enter__(self) -> ManagedFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
