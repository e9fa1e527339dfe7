"""Jobs that maintain a table of running aggregates and update it as rows arrive, however late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct
from pyspark.sql.streaming import StreamingQuery

from groundswell.functions.clock import hour_bucket
from groundswell.operators.feed_quality import health_per_minute
from groundswell.operators.mentions import explode_mentions
from groundswell.operators.repeats import first_per_key
from groundswell.operators.sketches import update_heavy_hitters
from groundswell.settings import Settings
from groundswell.storage.folders import Folder
from groundswell.storage.versions import UpsertTable
from groundswell.streaming.job import EVERY_MINUTE, MicroBatch, StatefulJob, Trigger


class LateAttendanceJob(StatefulJob):
    """Maintain attendance per topic and hour, including how much of it arrived outside that hour.

    ``early`` arrived before its hour, ``late`` after it but within the retention period, and
    ``expired`` after the retention period.
    """

    _SUMS = ("attendance", "early", "late", "expired")

    def __init__(
        self, checkpoint: Folder, output: Folder, settings: Settings = Settings()
    ):
        super().__init__(checkpoint, settings)
        schema = "topic string, bucket bigint, " + ", ".join(
            f"{name} bigint" for name in self._SUMS
        )
        self._table = UpsertTable(output, schema, self._merge)

    def read(self) -> DataFrame:
        """Read the current version of the output table."""
        return self._table.read()

    def step(self, batch: MicroBatch) -> None:
        mentions_df = batch.counted_mentions(self.settings.repeat_window_ms)
        increments_df = mentions_df.withColumn(
            "delay", hour_bucket("arrival_ms") - col("bucket")
        ).selectExpr(
            "topic",
            "bucket",
            "weight AS attendance",
            "if(delay < 0, weight, 0) AS early",
            f"if(delay BETWEEN 1 AND {self.settings.kept_hours}, weight, 0) AS late",
            f"if(delay > {self.settings.kept_hours}, weight, 0) AS expired",
        )
        self._table.upsert(batch.number, increments_df)

    def _merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("topic", "bucket").agg(
            *(F.sum(name).alias(name) for name in self._SUMS)
        )


class HeavyHittersJob(StatefulJob):
    """Track the topics that have at least ``share`` of all mentions, using ``4 / share`` counters.

    Every such topic is reported, and no topic below ``share / 2`` is. Estimates undercount by at
    most ``share / 4`` of all mentions.
    """

    _COUNTERS = "topic string, estimate bigint"

    def __init__(self, checkpoint: Folder, share: float = 0.002):
        super().__init__(checkpoint)
        self._share = share

    def read(self) -> DataFrame:
        """Return the current heavy hitters, with their ``estimate`` and the exact ``total_mentions``."""
        state = self.state()
        total = state.notes.get("mentions", 0)
        heavy_hitters_df = state.table("counters", self._COUNTERS).where(
            col("estimate") > total * self._share / 2
        )
        return heavy_hitters_df.withColumn("total_mentions", lit(total).cast("bigint"))

    def step(self, batch: MicroBatch) -> None:
        counters_df = batch.before.table("counters", self._COUNTERS)
        batch.keep(
            "counters",
            update_heavy_hitters(
                counters_df, explode_mentions(batch.answers), int(4 / self._share)
            ),
        )
        (mention_count,) = (
            batch.answers.where("interested")
            .selectExpr("sum(size(array_compact(names)))")
            .first()
        )
        batch.notes["mentions"] = batch.notes.get("mentions", 0) + (mention_count or 0)


class LatestAnswersJob:
    """Maintain the latest response for each RSVP, regardless of input order or batch boundaries."""

    _SCHEMA = """rsvp_id bigint, mtime bigint, arrival_ms bigint, delivery_id bigint,
        response string, guests bigint, event_id string, deliveries bigint"""

    # The first three columns are the sort key that picks the latest delivery; a null mtime sorts as oldest.
    _ANSWER = ("mtime", "arrival_ms", "delivery_id", "response", "guests", "event_id")

    def __init__(self, checkpoint: Folder, output: Folder):
        self._checkpoint = checkpoint
        self._table = UpsertTable(output, self._SCHEMA, self._merge)

    def start(
        self, rsvps: DataFrame, trigger: Trigger = EVERY_MINUTE
    ) -> StreamingQuery:
        """Start or resume the query on a stream of deliveries. Rows with a null ``rsvp_id`` are dropped."""
        responses_df = rsvps.where("rsvp_id IS NOT NULL").selectExpr(
            "rsvp_id", *self._ANSWER, "1L AS deliveries"
        )
        writer = responses_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self._table.upsert(batch_id, batch_df)
        )
        return writer.trigger(**trigger).start(checkpointLocation=self._checkpoint.path)

    def read(self) -> DataFrame:
        """Read the current version of the output table."""
        return self._table.read()

    def _merge(self, df: DataFrame) -> DataFrame:
        merged_df = df.groupBy("rsvp_id").agg(
            F.max(struct(*self._ANSWER)).alias("answer"),
            F.sum("deliveries").alias("deliveries"),
        )
        return merged_df.select("rsvp_id", "answer.*", "deliveries")


class FeedHealthJob:
    """Maintain broker metrics per channel and minute, aggregated in Spark's state store.

    By default a record is counted however late it arrives, at the cost of one small state row per
    channel and minute. With a ``watermark_delay`` such as ``"2 days"``, older minutes are finalized.
    """

    _SCHEMA = """channel string, epoch_minute bigint, record_count bigint, value_bytes bigint,
        malformed bigint, interested bigint, max_lag_ms bigint"""

    def __init__(
        self, checkpoint: Folder, output: Folder, watermark_delay: str | None = None
    ):
        self._checkpoint = checkpoint
        self._disorder = watermark_delay
        self._table = UpsertTable(output, self._SCHEMA, self._merge)

    def start(
        self, records: DataFrame, trigger: Trigger = EVERY_MINUTE
    ) -> StreamingQuery:
        """Start or resume the query on a stream of broker records."""
        writer = health_per_minute(records, self._disorder).writeStream.outputMode(
            "update"
        )
        writer = writer.foreachBatch(self._store)
        return writer.trigger(**trigger).start(checkpointLocation=self._checkpoint.path)

    def read(self) -> DataFrame:
        """Read the current version of the output table."""
        return self._table.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._table.upsert(batch_id, batch_df):
            # The state store only advances if the batch is evaluated, even when its output is not needed.
            batch_df.write.format("noop").mode("append").save()

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return first_per_key(df, ["channel", "epoch_minute"], [desc("record_count")])
