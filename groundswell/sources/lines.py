"""Read and write JSON Lines files: UTF-8 text with one message per line.

Only a line feed terminates a line. A carriage return is JSON whitespace and may appear between any two fields.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    lit,
    replace,
    unix_millis,
    when,
)

from groundswell.sources.intake import byte_limit
from groundswell.storage.folders import Folder


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under a path as ``file_name`` and ``line_text``, including empty and malformed lines."""
    return _select_line_columns(spark.read.text(path, lineSep="\n"))


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from files as they land in a directory, with the ingestion time as ``arrival_ms``."""
    lines = _select_line_columns(
        spark.readStream.option("maxBytesPerTrigger", byte_limit(spark)).text(
            path, lineSep="\n"
        )
    )
    return lines.withColumn("arrival_ms", unix_millis(current_timestamp()))


def write_lines(df: DataFrame, source_col: str, folder: Folder) -> None:
    """Write a text column to a new directory, one row per line, preserving how each row decodes.

    Line feeds are replaced with carriage returns, which JSON treats the same way. A leading U+FEFF is prefixed
    with a space, since readers would interpret it as a byte order mark on the first line of a file.
    """
    line = replace(col(source_col), lit("\n"), lit("\r"))
    df.select(
        when(line.startswith("\ufeff"), concat(lit(" "), line)).otherwise(line)
    ).write.text(folder.path)


def _select_line_columns(text_df: DataFrame) -> DataFrame:
    return text_df.select("_metadata.file_name", col("value").alias("line_text"))
