"""Jobs that move the feed without aggregating it: publishing to the broker, consuming from it, and archiving."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from groundswell.functions.clock import epoch_day
from groundswell.sources.broker import Broker, cast_records_to_text
from groundswell.sources.messages import FIELD_DEFAULTS, decode_messages
from groundswell.sources.tables import TOPICS_TYPE
from groundswell.storage.folders import Folder
from groundswell.streaming.job import EVERY_MINUTE, Trigger

_POSITION_COLUMNS = ("channel", "shard", "msg_offset", "arrival_ms")
_POSITION_SCHEMA = "channel string, shard bigint, msg_offset bigint, arrival_ms bigint"


def start_relay(
    lines: DataFrame,
    broker: Broker,
    channel: str,
    checkpoint: Folder,
    trigger: Trigger = EVERY_MINUTE,
) -> StreamingQuery:
    """Publish every ``line_text`` of a stream to one channel, unchanged and without a key.

    Delivery to a folder is exactly-once and includes the stream's other columns. Delivery to Kafka is
    at-least-once: consumers handle lines resent after a failure like any other duplicate.
    """
    record_cols = {
        "channel": lit(channel),
        "msg_key": lit(None).cast("binary"),
        "msg_value": col("line_text").cast("binary"),
    }
    writer = broker.publisher(lines.withColumns(record_cols).drop("line_text"))
    return writer.trigger(**trigger).start(checkpointLocation=checkpoint.path)


class TextSubscriber:
    """Copy records from the given channels to a folder, with keys and values as text.

    Each consumer group has its own offsets and output under ``base_folder``.
    """

    def __init__(self, broker: Broker, group: str, channels: str, base_folder: Folder):
        self._records = broker.subscribe(base_folder.spark, group, channels)
        self._checkpoint = base_folder / group / "progress"
        self._output = base_folder / group / "records"

    def start(self, trigger: Trigger = EVERY_MINUTE) -> StreamingQuery:
        """Start the query, or resume it from the consumer group's checkpoint."""
        writer = cast_records_to_text(self._records).writeStream.trigger(**trigger)
        return writer.start(
            self._output.path, "parquet", checkpointLocation=self._checkpoint.path
        )

    def read(self) -> DataFrame:
        """Read the records received so far."""
        return self._output.read(
            f"{_POSITION_SCHEMA}, key_text string, value_text string"
        )


class Archive:
    """Archive decoded RSVPs partitioned by event day, and quarantine malformed records by arrival day.

    One stream writes both, as ``destination=archive`` and ``destination=quarantine``, so each message
    is decoded once and a single commit covers both outputs.
    """

    _SCHEMA = f"""{_POSITION_SCHEMA}, response string, rsvp_id bigint, mtime bigint, guests bigint,
        group_topics {TOPICS_TYPE}, event_name string, msg_key binary, msg_value binary,
        destination string, epoch_day bigint"""

    def __init__(self, checkpoint: Folder, output: Folder):
        self._checkpoint = checkpoint
        self._output = output

    def start(
        self, records: DataFrame, trigger: Trigger = EVERY_MINUTE
    ) -> StreamingQuery:
        """Start or resume the query on a stream of broker records."""
        output_df = decode_messages(records).select(
            *_POSITION_COLUMNS,
            *(
                expr(f"if(malformed, NULL, {name}) AS {name}")
                for name in FIELD_DEFAULTS
            ),
            *(
                expr(f"if(malformed, {name}, NULL) AS {name}")
                for name in ("msg_key", "msg_value")
            ),
            expr("if(malformed, 'quarantine', 'archive') AS destination"),
            epoch_day(expr("if(malformed, arrival_ms, mtime)")).alias("epoch_day"),
        )
        writer = output_df.writeStream.partitionBy("destination", "epoch_day").trigger(
            **trigger
        )
        return writer.start(
            self._output.path, "parquet", checkpointLocation=self._checkpoint.path
        )

    def rsvps(self) -> DataFrame:
        """Read the valid records: day, log position and the six RSVP fields."""
        return self._read("archive").select(
            "epoch_day", *_POSITION_COLUMNS, *FIELD_DEFAULTS
        )

    def quarantine(self) -> DataFrame:
        """Read the malformed records: day, log position and raw bytes."""
        return self._read("quarantine").select(
            "epoch_day", *_POSITION_COLUMNS, "msg_key", "msg_value"
        )

    def _read(self, destination: str) -> DataFrame:
        return self._output.read(self._SCHEMA).where(col("destination") == destination)
