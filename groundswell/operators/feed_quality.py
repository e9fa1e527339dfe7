"""Data quality reports on malformed, duplicate and missing records in the feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lag,
    lit,
    sequence,
    struct,
    timestamp_millis,
    when,
)

from groundswell.functions.clock import HOUR_MS, MINUTE_MS, epoch_minute, floor_div
from groundswell.functions.text import is_interested
from groundswell.operators.ordering import with_preceding_max
from groundswell.sources.messages import decode_messages, is_default_record

# Bands for the gap between deliveries of an RSVP, each with its inclusive upper bound in milliseconds.
GAP_BANDS = {
    "1m": MINUTE_MS,
    "10m": 10 * MINUTE_MS,
    "70m": 70 * MINUTE_MS,
    "25h": 25 * HOUR_MS,
}


def audit_files(lines: DataFrame) -> DataFrame:
    """Count total lines, malformed lines, default records and positive responses per file."""
    return (
        decode_messages(lines, "line_text")
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            count_if("malformed").alias("malformed"),
            count_if(is_default_record()).alias("default_records"),
            count_if(is_interested("response")).alias("interested"),
        )
    )


def validate_loads(lines: DataFrame) -> DataFrame:
    """Accept or reject the lines of each file and arrival minute as a unit, reporting the first malformed line."""
    accepted = ~bool_or("malformed")
    return (
        decode_messages(lines, "line_text")
        .groupBy("file_name", epoch_minute("arrival_ms").alias("epoch_minute"))
        .agg(
            count("*").alias("line_count"),
            accepted.alias("accepted"),
            expr("min(if(malformed, line_id, NULL)) AS first_bad_line_id"),
            when(accepted, F.sum("guests")).alias("guests"),
            when(accepted, F.max("mtime")).alias("max_mtime"),
        )
    )


def health_per_minute(
    records: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Report volume, malformed messages, positive responses and maximum lag per channel and minute.

    For streaming input, ``watermark_delay`` is how long to wait for late data before finalizing a minute.
    """
    timestamped = records.withColumn(
        "epoch_minute", epoch_minute("arrival_ms")
    ).withColumn("minute_end", timestamp_millis((col("epoch_minute") + 1) * MINUTE_MS))
    return (
        decode_messages(
            timestamped.withWatermark("minute_end", watermark_delay)
            if watermark_delay
            else timestamped
        )
        .groupBy("channel", "epoch_minute", "minute_end")
        .agg(
            count("*").alias("record_count"),
            expr("sum(coalesce(octet_length(msg_value), 0)) AS value_bytes"),
            count_if("malformed").alias("malformed"),
            count_if(is_interested("response")).alias("interested"),
            expr("max(if(mtime > 0, arrival_ms - mtime, NULL)) AS max_lag_ms"),
        )
        .drop("minute_end")
    )


def count_redeliveries(rsvps: DataFrame) -> DataFrame:
    """Count redeliveries, grouped by whether they differ from the previous delivery and by the gap since it."""
    order_cols = ["arrival_ms", "delivery_id"]
    deliveries = rsvps.where("rsvp_id IS NOT NULL").select(
        "rsvp_id", *order_cols, struct("mtime", "response", "guests").alias("answer")
    )
    band_cases = " ".join(
        f"WHEN gap_ms <= {max_gap_ms} THEN '{name}'"
        for name, max_gap_ms in GAP_BANDS.items()
    )
    return (
        with_preceding_max(
            deliveries, ["rsvp_id"], order_cols, previous=struct(*order_cols, "answer")
        )
        .where("previous IS NOT NULL")
        .withColumn("gap_ms", expr("arrival_ms - previous.arrival_ms"))
        .groupBy(
            expr("if(answer <=> previous.answer, 'copy', 'changed') AS kind"),
            expr(f"CASE {band_cases} ELSE 'longer' END AS band"),
        )
        .agg(
            count("*").alias("repeats"),
            count_distinct("rsvp_id").alias("rsvp_count"),
            F.max("gap_ms").alias("max_gap_ms"),
        )
    )


def audit_offsets(records: DataFrame) -> DataFrame:
    """Report offset gaps and records with out-of-order arrival times per shard."""
    shard_keys = ["channel", "shard"]
    offsets = records.select(*shard_keys, "msg_offset", "arrival_ms")
    return (
        with_preceding_max(
            offsets,
            shard_keys,
            ["msg_offset"],
            previous="msg_offset",
            newest_ms="arrival_ms",
        )
        .withColumn("absent", expr("coalesce(msg_offset - previous - 1, 0)"))
        .groupBy(*shard_keys)
        .agg(
            count("*").alias("record_count"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            expr("count_if(absent > 0) AS gaps"),
            F.sum("absent").alias("missing"),
            F.max("absent").alias("longest_gap"),
            expr("count_if(arrival_ms < newest_ms) AS out_of_order"),
        )
    )


def detect_outages(lines: DataFrame, max_gap_ms: int = 10 * MINUTE_MS) -> DataFrame:
    """Find each relay's gaps longer than ``max_gap_ms`` and count the lines other relays read during them.

    Lines are counted per relay and millisecond, then joined to each outage on the time slots it
    covers, so the range join runs as an equi-join with a range filter.
    """
    line_counts = (
        lines.groupBy("relay", "arrival_ms")
        .count()
        .withColumn("slot", floor_div("arrival_ms", max_gap_ms))
    )
    outages = (
        line_counts.groupBy("relay", "slot")
        .agg(F.min("arrival_ms").alias("to_ms"), F.max("arrival_ms").alias("last_ms"))
        .withColumn(
            "from_ms", lag("last_ms").over(Window.partitionBy("relay").orderBy("slot"))
        )
        .where(f"to_ms - from_ms > {max_gap_ms}")
        .withColumn(
            "covered", explode(sequence(floor_div("from_ms", max_gap_ms), "slot"))
        )
        .select("relay", "from_ms", "to_ms", "covered")
    )
    during_outage = expr(
        "covered = slot AND arrival_ms > from_ms AND arrival_ms < to_ms"
    )
    return (
        outages.join(
            line_counts.withColumnRenamed("relay", "other"), during_outage, "left"
        )
        .groupBy("relay", "from_ms", "to_ms")
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("other_lines"),
            count_distinct("other").alias("other_relays"),
        )
    )
