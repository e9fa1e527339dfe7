"""Jobs that decode, encode and profile raw messages and audit their delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from groundswell.functions.json import lookup, try_parse_json_object
from groundswell.operators import feed_quality
from groundswell.operators.json_paths import profile_json_paths
from groundswell.sources.lines import write_lines
from groundswell.sources.messages import FIELD_DEFAULTS, decode_messages, encode_message
from groundswell.sources.tables import BROKER_LOG, FEED_LINES, RSVPS
from groundswell.storage.workspace import resolve_output_folder, releasing

# Fields not used by the ranking, mapped to their JSON path and required SQL type.
EXTRA_FIELDS = {
    "member_id": ("$.member.member_id", "bigint"),
    "group_city": ("$.group.group_city", "string"),
    "first_urlkey": ("$.group.group_topics[0].urlkey", "string"),
    "venue_lat": ("$.venue.lat", "double"),
    "fee_amount": ("$.fee.amount", "double"),
}


def parse_rsvps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each broker record into the six RSVP fields, using default values for malformed records."""
    decoded = decode_messages(BROKER_LOG.read(spark, data_dir))
    return decoded.select(
        "channel", "shard", "msg_offset", "malformed", *FIELD_DEFAULTS
    )


@releasing
def json_decode_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw feed lines per load (file and minute); a malformed line rejects only its own load.

    To fail the whole job on malformed input instead, decode with ``functions.json.decode_strict``.
    """
    return feed_quality.validate_loads(FEED_LINES.read(spark, data_dir))


def json_encode_rsvps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export deliveries as JSON Lines that the ranking job can re-ingest. The output folder must not exist."""
    encoded = RSVPS.read(spark, data_dir).select(
        "delivery_id", encode_message().alias("json_text")
    )
    write_lines(
        encoded, "json_text", resolve_output_folder(spark, output, "rsvp-export")
    )
    return encoded


def json_path_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract fields from the raw feed lines by JSON path, without declaring a schema."""
    parsed = FEED_LINES.read(spark, data_dir).select(
        "line_id", try_parse_json_object("line_text").alias("tree")
    )
    fields = (
        lookup("tree", path, sql_type).alias(name)
        for name, (path, sql_type) in EXTRA_FIELDS.items()
    )
    return parsed.select("line_id", isnotnull("tree").alias("is_object"), *fields)


def json_path_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path in the raw feed lines with its types and frequency."""
    return profile_json_paths(FEED_LINES.read(spark, data_dir))


def feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total lines, malformed lines and positive responses per feed file."""
    return feed_quality.audit_files(FEED_LINES.read(spark, data_dir))


@releasing
def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect relay outages and report whether other relays delivered data during them."""
    return feed_quality.detect_outages(FEED_LINES.read(spark, data_dir))


@releasing
def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count RSVP redeliveries by delay and by whether they changed, for sizing the deduplication window."""
    return feed_quality.count_redeliveries(RSVPS.read(spark, data_dir))


@releasing
def broker_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored broker log for offset gaps and out-of-order records before a replay."""
    return feed_quality.audit_offsets(BROKER_LOG.read(spark, data_dir))
