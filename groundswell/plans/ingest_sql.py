"""DuckDB reference queries for the ``ingest`` jobs, evaluated over the full input as a single batch."""

from groundswell.plans.sql_parts import (
    DECODED_LOG,
    DELIVERY_MENTIONS,
    IS_YES,
    window_dedup_cte,
)

RELAYED_RECORDS = """
SELECT line_id, 'live' AS channel, false AS has_key, line_text AS value_text, strlen(line_text) AS value_bytes
FROM feed_lines"""

ARCHIVE_SUMMARY = f"""
WITH {DECODED_LOG}
SELECT if(malformed, 'quarantine', 'archive') AS destination, if(malformed, arrival_ms, mtime) // 86400000 AS epoch_day,
       count(*) AS record_count, if(malformed, NULL, count(DISTINCT rsvp_id)) AS rsvp_count,
       if(malformed, NULL, sum(guests)::BIGINT) AS guests
FROM decoded GROUP BY malformed, epoch_day"""

FEED_HEALTH = f"""
WITH {DECODED_LOG}
SELECT channel, arrival_ms // 60000 AS epoch_minute, count(*) AS record_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes, count(*) FILTER (malformed) AS malformed,
       count(*) FILTER ({IS_YES}) AS interested, max(arrival_ms - mtime) FILTER (mtime > 0) AS max_lag_ms
FROM decoded GROUP BY 1, 2"""

LATEST_ANSWERS = """
SELECT rsvp_id, delivery_id, mtime, response, guests, event_id, count(*) OVER (PARTITION BY rsvp_id) AS deliveries
FROM rsvps WHERE rsvp_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY rsvp_id ORDER BY mtime DESC NULLS LAST, arrival_ms DESC, delivery_id DESC) = 1"""

CLEAN_FEED = f"""
WITH {DELIVERY_MENTIONS}
SELECT delivery_id, rsvp_id, arrival_ms, mtime, guests FROM answers WHERE {IS_YES}
QUALIFY coalesce(arrival_ms - lag(arrival_ms) OVER (PARTITION BY rsvp_id ORDER BY turn) > 600000, true)"""

SLIDING_WINDOWS = f"""
WITH {DELIVERY_MENTIONS}, {window_dedup_cte("turn")}
SELECT (minute + 1) * 60000 AS window_end_ms, rsvp_id, topic, weight, bucket FROM winners"""
