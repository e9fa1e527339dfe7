"""DuckDB reference queries for the ``live_rankings`` jobs, evaluated over the full input as a single batch."""

from groundswell.plans.sql_parts import (
    GAP_DEDUP_MENTIONS,
    DECODED_LINES,
    DECODED_PRODUCTION_LOG,
    DELIVERY_MENTIONS,
    MESSAGE_MENTIONS,
    SAVED_HOURS,
    final_clock_cte,
    live_topics_ctes,
    mentions,
    place,
    periodic_clock_cte,
    window_dedup_cte,
)

_STREAMED_TOPICS = f"{MESSAGE_MENTIONS}, {GAP_DEDUP_MENTIONS}, {final_clock_cte('decoded')}, {live_topics_ctes()}"

FINAL_RANKING = f"""
WITH {DECODED_PRODUCTION_LOG}, {_STREAMED_TOPICS} SELECT {place()}, topic, trend FROM topics QUALIFY rank <= 20"""

FINAL_TOPICS = f"WITH {DECODED_PRODUCTION_LOG}, {_STREAMED_TOPICS} SELECT topic, attendance, trend FROM topics"

RANKING_OF_RELAYED_LINES = f"""
WITH {DECODED_LINES}, {_STREAMED_TOPICS} SELECT {place()}, topic, trend FROM topics QUALIFY rank <= 10"""

MINUTE_RANKINGS = f"""
WITH {DECODED_PRODUCTION_LOG}, {MESSAGE_MENTIONS}, {GAP_DEDUP_MENTIONS}, {periodic_clock_cte(60000, "decoded")},
{live_topics_ctes()}
SELECT as_of, {place(within="as_of")}, topic, trend FROM topics QUALIFY rank <= 10"""

HOURLY_RANKINGS_IN_SHARD_ORDER = f"""
WITH {DECODED_PRODUCTION_LOG},
timed AS (
    SELECT * REPLACE (max(arrival_ms) OVER (PARTITION BY channel, shard ORDER BY msg_offset) AS arrival_ms)
    FROM decoded),
{mentions("timed", "arrival_ms, channel, shard, msg_offset")}, {GAP_DEDUP_MENTIONS},
{periodic_clock_cte(3600000, "timed")}, {live_topics_ctes()}
SELECT as_of, {place(within="as_of")}, topic, trend FROM topics QUALIFY rank <= 20"""

STATES_AROUND_HANDOVER = f"""
WITH {DECODED_PRODUCTION_LOG}, {MESSAGE_MENTIONS}, {GAP_DEDUP_MENTIONS},
clock AS (SELECT max(arrival_ms) - unnest([3600000, 0]) AS as_of, unnest([1, 2])::BIGINT AS run_id FROM decoded),
{live_topics_ctes()},
listed AS (
    SELECT as_of, topic, list({{'bucket': bucket, 'attendance': total}} ORDER BY bucket) FILTER (kept) AS counts
    FROM hours GROUP BY ALL)
SELECT run_id, topic, last_seen_ms, coalesce(counts, []) AS counts, trend
FROM topics JOIN listed USING (as_of, topic) JOIN clock USING (as_of)"""

WINDOWED_RANKING = f"""
WITH {DECODED_PRODUCTION_LOG}, {MESSAGE_MENTIONS}, {window_dedup_cte("arrival_ms, mtime, guests, topic")},
clock AS (SELECT min(arrival_ms) // 60000 * 60000 AS start_ms, max(arrival_ms) // 60000 * 60000 AS as_of FROM decoded),
counted AS (
    SELECT topic, minute * 60000 AS arrival_ms, bucket, weight FROM winners JOIN clock ON minute * 60000 <= as_of
    UNION ALL SELECT unnest(['hello', 'world']), start_ms, NULL, NULL FROM clock),
{live_topics_ctes()}
SELECT {place()}, topic, trend FROM topics QUALIFY rank <= 20"""

WARM_START_RANKING = f"""
WITH {DELIVERY_MENTIONS}, {SAVED_HOURS}, {final_clock_cte()},
counted AS (
    WITH {GAP_DEDUP_MENTIONS}
    SELECT topic, arrival_ms, bucket, weight FROM counted
    UNION ALL SELECT topic, (SELECT min(arrival_ms) FROM rsvps), bucket, total FROM saved_hours),
{live_topics_ctes(168)}
SELECT {place()}, topic, trend FROM topics QUALIFY rank <= 20"""
