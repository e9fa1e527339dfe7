"""DuckDB SQL equivalents of the jobs in ``states``."""

from groundswell.plans.sql_parts import (
    GLOBAL_DEDUP_MENTIONS,
    DECODED_LINES,
    SAVED_HOURS,
    BATCH_FEED_CTES,
    final_clock_cte,
    live_topics_ctes,
    mentions,
    place,
    score,
)

_TIMED_HOURS = f"""{SAVED_HOURS},
timed AS (SELECT *, coalesce(max(last_seen_ms) OVER (), 0) AS as_of, as_of // 3600000 AS now FROM saved_hours)"""

TREND_SCORES = f"""
WITH {_TIMED_HOURS}
SELECT run_id, topic, {score(decay="0")} AS trend_0, {score(decay="0.5")} AS trend_half,
       {score()} AS trend_1, {score(decay="2")} AS trend_2
FROM timed GROUP BY run_id, topic"""

RANKING_TEXTS = f"""
WITH {SAVED_HOURS},
timed AS (SELECT *, coalesce(max(last_seen_ms) OVER (PARTITION BY run_id), 0) AS time_ms FROM saved_hours),
topics AS (SELECT run_id, time_ms, topic, {score("time_ms // 3600000")} AS trend FROM timed GROUP BY 1, 2, 3),
best AS (SELECT *, {place(within="run_id")} FROM topics QUALIFY rank <= 20)
SELECT run_id, time_ms, count(*)::INTEGER AS listed, string_agg(topic, chr(10) ORDER BY rank) AS ranking
FROM best GROUP BY ALL"""

STATE_RETENTION = f"""
WITH {_TIMED_HOURS},
judged AS (
    SELECT *, coalesce(as_of - last_seen_ms > 4200000, false) AS expired, NOT expired AND bucket >= now - 24 AS kept
    FROM timed)
SELECT run_id, topic, expired,
       count(bucket) FILTER (kept) AS kept_buckets, count(bucket) FILTER (NOT kept) AS dropped_buckets,
       coalesce(sum(total) FILTER (kept), 0)::BIGINT AS kept_attendance,
       coalesce(sum(total) FILTER (NOT kept), 0)::BIGINT AS dropped_attendance
FROM judged GROUP BY ALL"""

STATES_AS_JSON = f"""
WITH {SAVED_HOURS}
SELECT run_id, topic,
       '{{"topic":' || to_json(topic) || ',"counts":{{'
       || coalesce(string_agg('"' || bucket || '":' || total, ',' ORDER BY bucket), '') || '}}}}' AS json_text
FROM saved_hours GROUP BY run_id, topic"""

ATTENDANCE_TABLE = f"""
WITH {BATCH_FEED_CTES}, {SAVED_HOURS}
SELECT topic, bucket, sum(total)::BIGINT AS attendance
FROM (SELECT topic, bucket, total FROM saved_hours UNION ALL SELECT topic, bucket, weight FROM counted)
WHERE bucket >= coalesce((SELECT now FROM clock) - 168, bucket) GROUP BY ALL"""

REBUILT_STATE = f"""
WITH {DECODED_LINES}, {final_clock_cte("feed_lines")},
punctual AS (SELECT * REPLACE (mtime AS arrival_ms) FROM decoded WHERE mtime <= (SELECT as_of FROM clock)),
{mentions("punctual", "mtime, guests")}, {GLOBAL_DEDUP_MENTIONS}, {live_topics_ctes()}
SELECT topic, last_seen_ms, attendance, trend FROM topics"""
