"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.column import Column

from groundswell.storage.folders import Folder, ManagedFolder

_temp_tables: ContextVar[list[ManagedFolder]] = ContextVar("temporary tables")


def create_workspace(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Create a folder on shared storage that is accessible to all executors and survives executor loss."""
    return Folder(spark, _get_shared_root(spark)).new_child(purpose)


def resolve_output_folder(
    spark: SparkSession, path: str | None, purpose: str
) -> Folder:
    """Return the folder at ``path``, or a new workspace folder if no path is given."""
    return Folder(spark, path) if path else create_workspace(spark, purpose)


def materialize(df: DataFrame, scratch_folder: Folder | None = None) -> DataFrame:
    """Write a DataFrame to storage to truncate its lineage and give Spark accurate size statistics.

    The table is written under ``scratch_folder`` if given. Otherwise it is written to the workspace, and its
    lifetime is managed by the enclosing ``temporary_tables`` block or ``@releasing`` function.
    """
    return (
        scratch_folder.new_child("table")
        if scratch_folder
        else _create_temp_table_folder(df.sparkSession)
    ).write(df)


@contextmanager
def temporary_tables() -> Iterator[list[ManagedFolder]]:
    """Yield a list that tracks the block's temporary tables, and delete those still in it on exit."""
    token = _temp_tables.set(tables := [])
    try:
        yield tables
    finally:
        _temp_tables.reset(token)
        for table in tables:
            table.remove()


def releasing[**Arguments](
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a function to delete its temporary tables, except those the returned DataFrame reads."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with temporary_tables() as tables:
            result_df = job(*args, **kwargs)
            input_folder_names = (
                {file.split("/")[-2] for file in result_df.inputFiles()}
                if tables
                else set()
            )
            retained_tables = [
                table for table in tables if table.name in input_folder_names
            ]
            tables[:] = [
                table for table in tables if table.name not in input_folder_names
            ]
        _temp_tables.get([]).extend(retained_tables)
        return result_df

    return wrapper


class IterationCheckpoint:
    """Checkpoint for the state of an iterative algorithm. Only the latest iteration is kept on disk."""

    def __init__(self) -> None:
        self._stored: ManagedFolder | None = None

    def advance(self, df: DataFrame, *metrics: Column) -> tuple[DataFrame, dict]:
        """Checkpoint the next iteration and return it with the metrics observed during the write."""
        observation = Observation()
        previous_folder, self._stored = self._stored, _create_temp_table_folder(
            df.sparkSession
        )
        checkpointed_df = self._stored.write(
            df.observe(observation, *metrics) if metrics else df
        )
        if previous_folder:
            previous_folder.remove()
        return checkpointed_df, observation.get if metrics else {}


def _create_temp_table_folder(spark: SparkSession) -> ManagedFolder:
    _temp_tables.get([]).append(folder := create_workspace(spark, "table"))
    return folder


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="groundswell-"))
    return sc.getCheckpointDir()
