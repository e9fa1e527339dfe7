"""Backfill topic state from captured lines, which have no arrival timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from groundswell.operators.mentions import counted_mentions
from groundswell.operators.saved import to_saved_state
from groundswell.operators.spells import build_state_as_of
from groundswell.settings import Settings
from groundswell.sources.messages import decode_messages


def rebuild_state(
    lines: DataFrame, as_of: int, settings: Settings, run_id: int = 0
) -> DataFrame:
    """Rebuild the state at ``as_of`` in saved-state format, using each response's event time as its arrival time."""
    messages = decode_messages(lines.select("line_text"), "line_text").withColumn(
        "arrival_ms", col("mtime")
    )
    return to_saved_state(
        build_state_as_of(counted_mentions(messages), as_of, settings), run_id
    )
