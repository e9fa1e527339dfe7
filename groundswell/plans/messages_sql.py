"""DuckDB reference queries for the ``messages`` jobs."""

from groundswell.plans.sql_parts import DECODED_LINES, DECODED_LOG, IS_YES

_JSON_OBJECTS_CTE = """
objects AS (
    SELECT line_id, arrival_ms, CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text END::JSON AS doc
    FROM feed_lines)"""


def _typed(path: str, sql_type: str, json_type_pattern: str) -> str:
    cast_expr = f"try_cast(doc ->> '{path}' AS {sql_type})"
    return f"CASE WHEN json_type(doc, '{path}') SIMILAR TO '{json_type_pattern}' THEN {cast_expr} END"


DECODED_RECORDS = f"""
WITH {DECODED_LOG}
SELECT channel, shard, msg_offset, malformed, response, rsvp_id, mtime, guests, group_topics, event_name FROM decoded"""

STRICT_LOADS = f"""
WITH {DECODED_LINES}
SELECT file_name, arrival_ms // 60000 AS epoch_minute, count(*) AS line_count, NOT bool_or(malformed) AS accepted,
       min(line_id) FILTER (malformed) AS first_bad_line_id,
       CASE WHEN accepted THEN sum(guests)::BIGINT END AS guests, CASE WHEN accepted THEN max(mtime) END AS max_mtime
FROM decoded GROUP BY 1, 2"""

DELIVERIES_AS_JSON = """
SELECT delivery_id,
       to_json({'response': response, 'rsvp_id': rsvp_id, 'mtime': mtime, 'guests': guests,
                'group': {'group_topics': group_topics}, 'event': {'event_name': event_name}})::VARCHAR AS json_text
FROM rsvps"""

EXTRA_FIELDS = f"""
WITH {_JSON_OBJECTS_CTE}
SELECT line_id, doc IS NOT NULL AS is_object,
       {_typed("$.member.member_id", "BIGINT", "U?BIGINT")} AS member_id,
       {_typed("$.group.group_city", "VARCHAR", "VARCHAR")} AS group_city,
       {_typed("$.group.group_topics[0].urlkey", "VARCHAR", "VARCHAR")} AS first_urlkey,
       {_typed("$.venue.lat", "DOUBLE", "U?BIGINT|DOUBLE")} AS venue_lat,
       {_typed("$.fee.amount", "DOUBLE", "U?BIGINT|DOUBLE")} AS fee_amount
FROM objects"""

PATH_CENSUS = f"""
WITH RECURSIVE {_JSON_OBJECTS_CTE},
nodes AS (
    SELECT line_id, arrival_ms, '$' AS path, doc AS node FROM objects WHERE doc IS NOT NULL
    UNION ALL
    SELECT line_id, arrival_ms, nodes.path || if(json_type(node) = 'ARRAY', '[]', '.' || child.key), child.value
    FROM nodes, json_each(node) AS child WHERE json_type(node) IN ('OBJECT', 'ARRAY'))
SELECT path,
       CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE coalesce(lower(json_type(node)), 'null') END AS json_type,
       count(*) AS occurrences, count(DISTINCT line_id) AS line_count, min(arrival_ms) AS first_arrival_ms
FROM nodes GROUP BY 1, 2"""

FEED_AUDIT = f"""
WITH {DECODED_LINES}
SELECT file_name, count(*) AS line_count, count(*) FILTER (malformed) AS malformed,
       count(*) FILTER ((response, rsvp_id, mtime, guests, len(group_topics), event_name) = ('no', 0, 0, 0, 0, ''))
           AS default_records,
       count(*) FILTER ({IS_YES}) AS interested
FROM decoded GROUP BY file_name"""

FEED_OUTAGES = """
WITH silences AS (
    SELECT relay, lag(arrival_ms) OVER (PARTITION BY relay ORDER BY arrival_ms) AS from_ms, arrival_ms AS to_ms
    FROM feed_lines QUALIFY to_ms - from_ms > 600000)
SELECT silences.*, count(line_id) AS other_lines, count(DISTINCT feed_lines.relay) AS other_relays
FROM silences LEFT JOIN feed_lines ON arrival_ms > from_ms AND arrival_ms < to_ms GROUP BY ALL"""

REDELIVERIES = """
WITH repeats AS (
    SELECT rsvp_id, arrival_ms - lag(arrival_ms) OVER earlier AS gap_ms,
           lag((mtime, response, guests)) OVER earlier IS NOT DISTINCT FROM (mtime, response, guests) AS same
    FROM rsvps WHERE rsvp_id IS NOT NULL
    WINDOW earlier AS (PARTITION BY rsvp_id ORDER BY arrival_ms, delivery_id) QUALIFY gap_ms IS NOT NULL)
SELECT if(same, 'copy', 'changed') AS kind,
       CASE WHEN gap_ms <= 60000 THEN '1m' WHEN gap_ms <= 600000 THEN '10m' WHEN gap_ms <= 4200000 THEN '70m'
            WHEN gap_ms <= 90000000 THEN '25h' ELSE 'longer' END AS band,
       count(*) AS repeats, count(DISTINCT rsvp_id) AS rsvp_count, max(gap_ms) AS max_gap_ms
FROM repeats GROUP BY 1, 2"""

OFFSET_AUDIT = """
WITH steps AS (
    SELECT *, msg_offset - lag(msg_offset) OVER earlier - 1 AS absent, max(arrival_ms) OVER earlier AS newest_ms
    FROM rsvp_messages WINDOW earlier AS (PARTITION BY channel, shard ORDER BY msg_offset))
SELECT channel, shard, count(*) AS record_count, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (absent > 0) AS gaps, last_offset - first_offset + 1 - record_count AS missing,
       coalesce(max(absent), 0) AS longest_gap, count(*) FILTER (arrival_ms < newest_ms) AS out_of_order
FROM steps GROUP BY channel, shard"""
