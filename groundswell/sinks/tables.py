"""Versioned tables maintained by batch jobs."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    concat_ws,
    count,
    expr,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from groundswell.functions.clock import DAY_MS, hour_bucket_from_ms, floor_div
from groundswell.operators.mentions import (
    MENTION_KEY,
    normalize_rsvps,
    counted_mentions,
)
from groundswell.storage.folders import Folder
from groundswell.storage.versions import VersionedFolder
from groundswell.storage.workspace import materialize, temporary_tables

_ID_BITMAP_WORDS = 2**22


def replace_table(df: DataFrame, folder: Folder, *partition_columns: str) -> DataFrame:
    """Overwrite a table by publishing ``df`` as a new version that replaces all others, and read it back.

    The swap is atomic: readers see the old data until the write completes, and only the new data afterwards.
    """
    with VersionedFolder(folder).superseding() as staging_folder:
        rebalanced = (
            df.hint("rebalance", *partition_columns) if partition_columns else df
        )
        rebalanced.write.partitionBy(*partition_columns).parquet(staging_folder.path)
    return read_latest_table(folder, df.schema)


def read_latest_table(folder: Folder, schema: StructType | str) -> DataFrame:
    """Read the latest version written by ``replace_table``, or the folder itself if it is unversioned."""
    return (VersionedFolder(folder).latest() or folder).read(schema)


class AttendanceTable:
    """Attendance per topic and hour, merged incrementally by arrival day.

    Partial, repeated and out-of-order daily loads give the same result as a single merge of all the input.
    ``hours/version=<n>`` is the table snapshot after the ``n``-th increment. ``counted/increment=<n>`` is a
    changelog of the mentions added by that increment, used to deduplicate across increments.
    """

    _HOURS = "topic string, bucket bigint, attendance bigint, entries bigint"
    _COUNTED = """rsvp_id bigint, topic string,
        credit struct<arrival_ms: bigint, delivery_id: bigint, bucket: bigint, weight: bigint>"""
    _ADDED = f"{_COUNTED}, replaced struct<bucket: bigint, weight: bigint>"
    _NOTES = "_notes.json"

    def __init__(self, folder: Folder, kept_hours: int = 7 * 24):
        self._hours = VersionedFolder(folder / "hours")
        self._counted = VersionedFolder(folder / "counted", "increment")
        self._kept_hours = kept_hours

    def create(self, states: DataFrame) -> None:
        """Initialize the table from saved state counts if it does not already exist."""
        if not self._hours.numbers():
            self._publish(
                0,
                states.selectExpr("topic", "inline(counts)", "1L AS entries").dropna(),
            )

    def merge(self, rsvps: DataFrame) -> None:
        """Merge deliveries by UTC arrival day, oldest first, skipping days whose checksum is unchanged."""
        if not self._hours.numbers():
            raise ValueError("the table must be created first")
        self._apply_pending()
        checksum_expr = concat_ws(
            ":", count("*"), bit_xor(xxhash64("delivery_id", "arrival_ms"))
        )
        daily_stats = (
            rsvps.groupBy(floor_div("arrival_ms", DAY_MS))
            .agg(F.max("arrival_ms"), checksum_expr)
            .collect()
        )
        for day, last_ms, checksum in sorted(daily_stats):
            metadata = self._notes()
            if metadata["days"].get(str(day)) != checksum:
                metadata = {
                    "days": metadata["days"] | {str(day): checksum},
                    "as_of": max(last_ms, metadata.get("as_of", last_ms)),
                }
                with temporary_tables():
                    self._record(
                        rsvps.where(col("arrival_ms").between(day * DAY_MS, last_ms)),
                        metadata,
                    )
                self._apply_pending()

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self._hours.latest().read(self._HOURS).drop("entries")

    def _notes(self) -> dict:
        """Read the merge metadata: the latest arrival time and a checksum of each day's last merged deliveries."""
        latest = self._counted.latest()
        return json.loads(latest.read_text(self._NOTES)) if latest else {"days": {}}

    def _record(self, rsvps: DataFrame, metadata: dict) -> None:
        """Append new mentions to the changelog, along with earlier arrivals that supersede a counted mention."""
        credit = struct("arrival_ms", "delivery_id", "bucket", "weight").alias("credit")
        changelog = _prefilter_by_id_bitmap(
            self._counted.folder.create().read(self._COUNTED), normalize_rsvps(rsvps)
        )
        existing = changelog.groupBy(*MENTION_KEY).agg(
            F.min("credit").alias("replaced")
        )
        mentions = (
            counted_mentions(rsvps)
            .select(*MENTION_KEY, credit)
            .join(existing, list(MENTION_KEY), "left")
        )
        with self._counted.publishing(self._hours.numbers()[-1] + 1) as staging_folder:
            staging_folder.write(
                mentions.where("replaced IS NULL OR credit < replaced")
            )
            staging_folder.write_text(self._NOTES, json.dumps(metadata))

    def _apply_pending(self) -> None:
        """Apply any pending changelog increment, including one left by an interrupted merge."""
        version = self._hours.numbers()[-1] + 1
        if version in self._counted:
            deltas_sql = """inline(array(
                (credit.bucket, credit.weight AS attendance, 1L AS entries),
                (replaced.bucket, -replaced.weight AS attendance, -1L AS entries)))"""
            deltas = (
                self._counted[version].read(self._ADDED).selectExpr("topic", deltas_sql)
            )
            is_retained = (
                col("bucket")
                >= hour_bucket_from_ms(self._notes()["as_of"]) - self._kept_hours
            )
            self._publish(
                version,
                self._hours.latest().read(self._HOURS).union(deltas).where(is_retained),
            )

    def _publish(self, version: int, df: DataFrame) -> None:
        sums = (F.sum(name).alias(name) for name in ("attendance", "entries"))
        with self._hours.publishing(version) as staging_folder:
            staging_folder.write(
                df.groupBy("topic", "bucket").agg(*sums).where("entries > 0")
            )
        self._hours.retire(below=version - 1)


def _prefilter_by_id_bitmap(changelog: DataFrame, rsvps: DataFrame) -> DataFrame:
    """Prefilter the changelog to the IDs in ``rsvps`` without shuffling it. A few false positives may remain.

    The IDs are hashed into a bitmap. Only its non-zero words are broadcast, at most ``_ID_BITMAP_WORDS``.
    """
    word_index = expr(
        f"pmod(shiftright(xxhash64(rsvp_id), 6), {_ID_BITMAP_WORDS}) AS word"
    )
    bit_mask = "shiftleft(1L, int(xxhash64(rsvp_id) & 63))"
    bitmap = rsvps.groupBy(word_index).agg(expr(f"bit_or({bit_mask}) AS bits"))
    return (
        changelog.select("*", word_index)
        .join(broadcast(materialize(bitmap)), "word")
        .where(f"bits & {bit_mask} != 0")
    )
