"""SQL expressions and CTEs shared by the jobs' DuckDB queries."""


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing spaces and control characters (U+0000 to U+0020)."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def period_index_sql(time_expr: str, period_ms: int = 60000) -> str:
    """Return SQL for the index of the period containing a timestamp. The default period is one minute."""
    return f"floor({time_expr} / {period_ms})::BIGINT"


def score(current_bucket: str = "now", decay: str = "1", kept: str = "true") -> str:
    """Return SQL that aggregates ``bucket`` and ``total`` into a trend score over rows matching ``kept``."""
    term = f"total * coalesce(1 / nullif(pow(abs({current_bucket} - bucket) + 1, {decay}), 0), 1)"
    terms = f"list({term} ORDER BY bucket) FILTER (bucket IS NOT NULL AND {kept})"
    return f"coalesce(trunc(list_reduce({terms}, lambda a, b: a + b)), 0)::BIGINT"


def place(score_column: str = "trend", name: str = "topic", within: str = "") -> str:
    """Return SQL for ``rank`` by descending score, partitioned by ``within`` with ``name`` as the tiebreaker."""
    partition_clause = f"PARTITION BY {within}" if within else ""
    return f"row_number() OVER ({partition_clause} ORDER BY {score_column} DESC, {name})::INTEGER AS rank"


def decoded(source: str, json_expr: str) -> str:
    """Build the ``decoded`` CTE: the source plus a ``malformed`` flag and six RSVP fields parsed from JSON."""

    def type_check_sql(expr: str, *allowed_types: str) -> str:
        return f"coalesce(json_type({expr}), 'NULL') IN {('NULL', *allowed_types)}"

    def parse_int_sql(field: str) -> str:
        return f"""CASE coalesce(json_type(doc -> '{field}'), 'NULL')
            WHEN 'NULL' THEN 0
            WHEN 'DOUBLE' THEN try_cast(trunc(try_cast(doc ->> '{field}' AS DOUBLE)) AS BIGINT)
            ELSE try_cast(regexp_extract(doc ->> '{field}', '^-?[0-9]+$') AS BIGINT) END AS read_{field}"""

    field_type_checks = " AND ".join(
        [
            type_check_sql("doc -> 'response'", "VARCHAR"),
            type_check_sql("doc -> 'event'", "OBJECT"),
            type_check_sql("doc -> '$.event.event_name'", "VARCHAR"),
            type_check_sql("doc -> 'group'", "OBJECT"),
            type_check_sql("doc -> '$.group.group_topics'", "ARRAY"),
        ]
    )
    topic_type_checks = " AND ".join(
        [
            type_check_sql("e", "OBJECT"),
            type_check_sql("e, '$.urlkey'", "VARCHAR"),
            type_check_sql("e, '$.topic_name'", "VARCHAR"),
        ]
    )
    return f"""
documents AS (SELECT *, CASE WHEN json_valid({json_expr}) THEN {json_expr} END::JSON AS doc FROM {source}),
fields AS (
    SELECT *, {parse_int_sql("rsvp_id")}, {parse_int_sql("mtime")}, {parse_int_sql("guests")},
           json_extract(doc, '$.group.group_topics[*]') AS entries
    FROM documents),
judged AS (
    SELECT *, NOT coalesce(
        json_type(doc) = 'OBJECT' AND {field_type_checks}
        AND len(list_filter(entries, lambda e: NOT ({topic_type_checks}))) = 0
        AND read_rsvp_id IS NOT NULL AND read_mtime IS NOT NULL AND read_guests IS NOT NULL, false) AS malformed
    FROM fields),
decoded AS (
    SELECT * EXCLUDE (doc, entries, read_rsvp_id, read_mtime, read_guests),
           if(malformed, 'no', coalesce(doc ->> 'response', 'no')) AS response,
           if(malformed, 0, read_rsvp_id) AS rsvp_id,
           if(malformed, 0, read_mtime) AS mtime,
           if(malformed, 0, read_guests) AS guests,
           list_transform(if(malformed, [], entries), lambda e: CASE WHEN json_type(e) = 'OBJECT'
               THEN {{'urlkey': e ->> 'urlkey', 'topic_name': e ->> 'topic_name'}} END) AS group_topics,
           if(malformed, '', coalesce(doc ->> '$.event.event_name', '')) AS event_name
    FROM judged)"""


IS_YES = f"coalesce(lower({trim_sql('response')}) = 'yes', false)"


def mentions(source: str, order_by: str) -> str:
    """Build the ``answers`` and ``mentions`` CTEs. ``turn`` is each RSVP's row number in the given sort order."""
    return f"""
answers AS (
    SELECT *, 1 + guests AS weight, mtime // 3600000 AS bucket, row_number() OVER (ORDER BY {order_by}) AS turn,
           list_append(
               coalesce(list_filter(list_transform(group_topics, lambda t: t.topic_name), lambda n: n IS NOT NULL), []),
               coalesce(event_name, '')) AS names
    FROM (SELECT * REPLACE (coalesce(rsvp_id, 0) AS rsvp_id, coalesce(mtime, 0) AS mtime, coalesce(guests, 0) AS guests)
          FROM {source})),
mentions AS (
    SELECT * EXCLUDE (name), {trim_sql("name")} AS topic
    FROM (SELECT * EXCLUDE (names, group_topics), unnest(names) AS name, unnest(range(len(names)))::INTEGER AS pos
          FROM answers WHERE {IS_YES}))"""


def live_topics_ctes(retention_hours: int = 24) -> str:
    """Sessionize ``counted`` into the ``topics`` and ``hours`` CTEs for topics active at each ``clock.as_of``."""
    return f"""
paused AS (
    SELECT *, arrival_ms - lag(arrival_ms) OVER (PARTITION BY topic ORDER BY arrival_ms) > 4200000 AS reset
    FROM counted),
spelled AS (
    SELECT *, count(*) FILTER (reset) OVER (PARTITION BY topic ORDER BY arrival_ms) + 1 AS spell_no FROM paused),
alive AS (
    SELECT as_of, topic, spell_no
    FROM (SELECT topic, spell_no, min(arrival_ms) AS first_ms, max(arrival_ms) AS last_ms FROM spelled GROUP BY ALL)
    JOIN clock ON as_of BETWEEN first_ms AND last_ms + 4200000),
hours AS (
    SELECT as_of, as_of // 3600000 AS now, topic, spell_no, bucket, bucket >= as_of // 3600000 - {retention_hours} AS kept,
           sum(weight)::BIGINT AS total, max(arrival_ms) AS last_ms
    FROM alive JOIN spelled USING (topic, spell_no) WHERE arrival_ms <= as_of GROUP BY ALL),
topics AS (
    SELECT as_of, topic, spell_no, max(last_ms) AS last_seen_ms, count(*) FILTER (kept) AS bucket_count,
           coalesce(sum(total) FILTER (kept), 0)::BIGINT AS attendance, {score(kept="kept")} AS trend
    FROM hours GROUP BY as_of, topic, spell_no)"""


def window_dedup_cte(order_by: str) -> str:
    """Build the ``winners`` CTE: each RSVP's earliest first-topic mention per 10-minute window, sliding by minute."""
    return f"""
winners AS (
    SELECT * FROM (SELECT *, {period_index_sql("arrival_ms")} + unnest(range(10)) AS minute FROM mentions WHERE pos = 0)
    QUALIFY row_number() OVER (PARTITION BY minute, rsvp_id ORDER BY {order_by}) = 1)"""


def periodic_clock_cte(period_ms: int, source: str = "rsvps") -> str:
    """Build the ``clock`` CTE with the last millisecond of every period in the source's arrival time range."""
    first = period_index_sql("min(arrival_ms)", period_ms)
    last = period_index_sql("max(arrival_ms)", period_ms)
    return f"clock AS (SELECT (unnest(generate_series({first}, {last})) + 1) * {period_ms} - 1 AS as_of FROM {source})"


def final_clock_cte(source: str = "rsvps") -> str:
    """Build the ``clock`` CTE with the latest arrival time and its hourly bucket."""
    return f"clock AS (SELECT max(arrival_ms) AS as_of, max(arrival_ms) // 3600000 AS now FROM {source})"


DELIVERY_MENTIONS = mentions("rsvps", "arrival_ms, delivery_id")
MESSAGE_MENTIONS = mentions("decoded", "arrival_ms, mtime, guests")

DECODED_LINES = decoded("feed_lines", "line_text")
DECODED_LOG = decoded("rsvp_messages", "try(decode(msg_value))")
DECODED_PRODUCTION_LOG = decoded(
    "rsvp_messages WHERE channel IN ('live', 'mirror')", "try(decode(msg_value))"
)

GLOBAL_DEDUP_MENTIONS = """
counted AS (SELECT * FROM mentions QUALIFY row_number() OVER (PARTITION BY rsvp_id, topic ORDER BY turn) = 1)"""

GAP_DEDUP_MENTIONS = """
counted AS (
    SELECT * FROM mentions
    QUALIFY coalesce(arrival_ms - lag(arrival_ms) OVER (PARTITION BY rsvp_id, topic ORDER BY turn) > 600000, true))"""

SAVED_HOURS = """
saved_hours AS (
    SELECT run_id, topic, last_seen_ms, bucket, total
    FROM saved_states LEFT JOIN (
        SELECT run_id, topic, hour.bucket, sum(hour.attendance)::BIGINT AS total
        FROM (SELECT run_id, topic, unnest(counts) AS hour FROM saved_states)
        WHERE hour.bucket IS NOT NULL AND hour.attendance IS NOT NULL GROUP BY ALL) USING (run_id, topic))"""

GROUP_TOPICS = f"""
members AS (
    SELECT DISTINCT group_id, {trim_sql("entry.topic_name")} AS topic
    FROM (SELECT group_id, unnest(group_topics) AS entry FROM rsvps)
    WHERE group_id IS NOT NULL AND entry.topic_name IS NOT NULL)"""

BATCH_FEED_CTES = f"{DELIVERY_MENTIONS}, {GLOBAL_DEDUP_MENTIONS}, {final_clock_cte()}"
"""The ``mentions``, ``counted`` and final ``clock`` CTEs over deliveries, deduplicated globally as in batch jobs."""

STREAMING_FEED_CTES = f"{DELIVERY_MENTIONS}, {GAP_DEDUP_MENTIONS}, {final_clock_cte()}"
"""Like ``BATCH_FEED_CTES``, but with the gap-based deduplication used by streaming jobs."""
