"""Column expressions. All use Spark's built-in functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column, as Spark's built-in functions do. Columns are returned unchanged."""
    return col(value) if isinstance(value, str) else value
