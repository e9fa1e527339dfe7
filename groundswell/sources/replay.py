"""Replay a stored table to streaming jobs in its original arrival order.

Stored rows have no guaranteed order and Spark's file source cannot sort. A replay partitions the table
into consecutive arrival-time slices, with one write and no shuffle, and moves them one at a time
into a watched directory. Each slice becomes one micro-batch, regardless of its file count.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from groundswell.functions.clock import trunc_div
from groundswell.operators.span import get_arrival_range
from groundswell.sources import intake
from groundswell.storage.versions import VersionedFolder
from groundswell.storage.workspace import create_workspace


class TableReplay:
    """A table staged for replay in order of the ``time`` column. Exiting the context deletes the staged copy.

    ``stretches`` is the number of time slices and does not affect job output. Large batches catch up fastest,
    so the default is the fewest slices that the micro-batch record limit allows, with a minimum of two.
    """

    def __init__(
        self, table: DataFrame, stretches: int | None = None, time: str = "arrival_ms"
    ):
        arrival_range = get_arrival_range(table, time)
        stretches = stretches or 2 + arrival_range.rows // intake.record_limit(
            table.sparkSession
        )
        self._schema = table.schema
        self._home = create_workspace(table.sparkSession, "replay")
        self.inbox = (self._home / "inbox").create()
        self._waiting = VersionedFolder(self._home / "waiting", "stretch")
        slice_ms = (arrival_range.last_ms - arrival_range.first_ms) // stretches + 1
        sliced_df = table.withColumn(
            "stretch", trunc_div(col(time) - arrival_range.first_ms, slice_ms)
        )
        sliced_df.write.partitionBy("stretch").parquet(self._waiting.folder.path)

    def __enter__(self) -> TableReplay:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._home.remove()

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the replayed rows."""
        reader = self.inbox.spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.inbox.path)

    def play(self, *queries: StreamingQuery, stretches: int | None = None) -> None:
        """Replay the next ``stretches`` time slices (all by default) to running queries, then stop the queries.

        Pass chained queries in dependency order, upstream first.
        """
        try:
            for slice_id in self._waiting.numbers()[:stretches]:
                self._waiting[slice_id].move_to(self.inbox / f"stretch-{slice_id}")
                for query in queries:
                    # The first call can return early if a source poll started before the files arrived.
                    query.processAllAvailable()
                    query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()


@contextmanager
def backlog(table: DataFrame) -> Iterator[DataFrame]:
    """Yield a stream preloaded with the entire table in arrival order, for a job to consume at its own rate.

    Each file holds a range of arrival times and has a later modification time than the preceding files, so
    the file source reads them in order, up to the byte limit per micro-batch.
    """
    spark = table.sparkSession
    with create_workspace(spark, "backlog") as folder:
        table.repartitionByRange("arrival_ms").write.parquet(folder.path)
        files_newest_first = sorted(
            folder.names(), key=lambda name: (len(name), name), reverse=True
        )
        for age_seconds, name in enumerate(files_newest_first):
            (folder / name).set_modified(folder.modified_ms() - 1000 * age_seconds)
        reader = spark.readStream.schema(table.schema).option(
            "maxBytesPerTrigger", intake.byte_limit(spark)
        )
        yield reader.parquet(folder.path)
