"""Source table definitions for a data directory, with schemas for the columns the library uses."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from groundswell.functions.counts import COUNTS_TYPE
from groundswell.sources.intake import byte_limit

TOPICS_TYPE = "array<struct<urlkey: string, topic_name: string>>"


@dataclass(frozen=True)
class Table:
    """A table stored as a Parquet file or directory named ``<name>.parquet``."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the whole table."""
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Stream the table's files in place, in no particular order."""
        reader = spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", byte_limit(spark)
        )
        return reader.parquet(self.pattern(data_dir))

    def pattern(self, data_dir: str) -> str:
        """Return a glob pattern for the table. The streaming file source only accepts a single file as a glob."""
        return f"{data_dir}/{{{self.name}.parquet}}"


RSVPS = Table(
    "rsvps",
    f"""delivery_id bigint, arrival_ms bigint, rsvp_id bigint, mtime bigint, response string,
    guests bigint, member_id bigint, event_id string, event_name string,
    event_time bigint, group_id bigint, group_city string, group_country string,
    group_lat double, group_lon double, group_topics {TOPICS_TYPE}""",
)
"""One row per delivery of a decoded RSVP. All columns except ``delivery_id`` and ``arrival_ms`` are nullable."""

BROKER_LOG = Table(
    "rsvp_messages",
    """channel string, shard bigint, msg_offset bigint, arrival_ms bigint,
    msg_key binary, msg_value binary""",
)
"""One row per broker record."""

FEED_LINES = Table(
    "feed_lines",
    "line_id bigint, file_name string, relay string, arrival_ms bigint, line_text string",
)
"""One row per line that a relay read from the feed."""

SAVED_STATES = Table(
    "saved_states",
    f"topic string, run_id bigint, last_seen_ms bigint, counts {COUNTS_TYPE}",
)
"""One row per topic in the state saved by a previous run."""

JOB_ARGUMENTS = Table(
    "job_arguments",
    "request_id bigint, channels string, top_n string, last_days string, decay string",
)
"""One row per ranking request, with its raw, unparsed arguments."""
