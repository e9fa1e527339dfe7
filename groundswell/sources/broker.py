"""Message broker backends: Kafka, or a directory of Parquet files that emulates it.

Both return records with the ``BROKER_LOG`` schema. A Kafka topic is called a *channel* here and
a partition a *shard*, because "topic" already refers to the subject of an RSVP.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from groundswell.functions.text import decode_utf8
from groundswell.settings import PRODUCTION_CHANNELS
from groundswell.sources.intake import byte_limit, record_limit
from groundswell.sources.tables import BROKER_LOG


def is_subscribed(channels: str) -> Column:
    """Return whether a record's channel is in a comma-separated list. Names must match exactly."""
    return col("channel").isin(channels.split(","))


def read_stored_records(
    spark: SparkSession, data_dir: str, channels: str = PRODUCTION_CHANNELS
) -> DataFrame:
    """Read arrival times and payloads for the given channels from the stored broker log."""
    return (
        BROKER_LOG.read(spark, data_dir)
        .where(is_subscribed(channels))
        .select("arrival_ms", "msg_value")
    )


def cast_records_to_text(records: DataFrame) -> DataFrame:
    """Replace the binary key and value with UTF-8 decoded ``key_text`` and ``value_text`` columns."""
    text_columns = {
        "key_text": decode_utf8("msg_key"),
        "value_text": decode_utf8("msg_value"),
    }
    return records.withColumns(text_columns).drop("msg_key", "msg_value")


@dataclass(frozen=True)
class KafkaBroker:
    """A broker backed by a Kafka cluster. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``extra`` holds additional connector options, such as security settings or ``startingOffsets``.
    """

    servers: str
    extra: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, spark: SparkSession, group: str, channels: str) -> DataFrame:
        """Stream records from the given channels, limiting the number of records per trigger."""
        reader = spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", record_limit(spark)
        )
        return self.from_kafka(reader.load(**self.options(group, channels)))

    def publisher(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer that routes each record by its ``channel`` column."""
        writer = self.to_kafka(records).writeStream.format("kafka")
        return writer.option("kafka.bootstrap.servers", self.servers).options(
            **self.extra
        )

    def options(self, group: str, channels: str) -> dict[str, str]:
        """Build the Kafka source options for a subscription."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.group.id": group,
            "subscribe": ",".join(dict.fromkeys(channels.split(","))),
            **self.extra,
        }

    @staticmethod
    def from_kafka(kafka_df: DataFrame) -> DataFrame:
        """Map Kafka source rows to the ``BROKER_LOG`` schema."""
        return kafka_df.selectExpr(
            "topic AS channel",
            "cast(partition AS bigint) AS shard",
            "offset AS msg_offset",
            "unix_millis(timestamp) AS arrival_ms",
            "key AS msg_key",
            "value AS msg_value",
        )

    @staticmethod
    def to_kafka(records: DataFrame) -> DataFrame:
        """Map records to the Kafka sink schema. Kafka assigns the partition, offset and timestamp."""
        return records.selectExpr(
            "channel AS topic", "msg_key AS key", "msg_value AS value"
        )


@dataclass(frozen=True)
class FolderBroker:
    """A broker backed by a Parquet directory. It writes columns as given and does not assign offsets.

    Subscribers read the oldest files first. If ``limits_intake`` is set, bytes per trigger are limited.
    """

    path: str
    limits_intake: bool = True

    def subscribe(self, spark: SparkSession, group: str, channels: str) -> DataFrame:
        """Stream records from the given channels. Every consumer group receives all of them."""
        reader = spark.readStream.schema(BROKER_LOG.schema).option(
            "recursiveFileLookup", True
        )
        if self.limits_intake:
            reader = reader.option("maxBytesPerTrigger", byte_limit(spark))
        return reader.parquet(self.path).where(is_subscribed(channels))

    def publisher(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends to the directory. Subscribers only see committed batches."""
        return records.writeStream.format("parquet").option("path", self.path)


Broker = KafkaBroker | FolderBroker


def create_broker(brokers: str, **kafka_options: str) -> Broker:
    """Create a ``KafkaBroker`` for ``host:port,host:port``, or a ``FolderBroker`` if the address contains a slash."""
    return (
        FolderBroker(brokers) if "/" in brokers else KafkaBroker(brokers, kafka_options)
    )
