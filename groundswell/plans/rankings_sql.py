"""DuckDB SQL equivalents of the jobs in ``rankings``."""

from groundswell.plans.sql_parts import (
    GLOBAL_DEDUP_MENTIONS,
    DECODED_LOG,
    DECODED_PRODUCTION_LOG,
    IS_YES,
    MESSAGE_MENTIONS,
    BATCH_FEED_CTES,
    final_clock_cte,
    live_topics_ctes,
    place,
    score,
    trim_sql,
    window_dedup_cte,
)

TRENDING_TOPICS = f"""
WITH {DECODED_PRODUCTION_LOG}, {MESSAGE_MENTIONS}, {GLOBAL_DEDUP_MENTIONS}, {final_clock_cte("decoded")}, {live_topics_ctes()}
SELECT {place()}, topic, trend FROM topics QUALIFY rank <= 20"""

TRENDING_FIRST_TOPICS = f"""
WITH {DECODED_PRODUCTION_LOG}, {MESSAGE_MENTIONS}, {final_clock_cte("decoded")},
counted AS (
    SELECT * FROM mentions WHERE pos = 0
    QUALIFY row_number() OVER (PARTITION BY rsvp_id ORDER BY arrival_ms, mtime, guests, topic) = 1),
{live_topics_ctes()}
SELECT {place()}, topic, trend FROM topics QUALIFY rank <= 20"""

TRENDING_WINDOWED = f"""
WITH {DECODED_PRODUCTION_LOG}, {MESSAGE_MENTIONS}, {window_dedup_cte("arrival_ms, mtime, guests, topic")},
clock AS (SELECT max(arrival_ms) // 60000 * 60000 AS as_of FROM decoded),
counted AS (
    SELECT topic, minute * 60000 AS arrival_ms, bucket, weight FROM winners JOIN clock ON minute * 60000 <= as_of),
{live_topics_ctes()}
SELECT {place()}, topic, trend FROM topics QUALIFY rank <= 20"""

RANKINGS_BY_ARGUMENTS = f"""
WITH {DECODED_LOG}, {MESSAGE_MENTIONS},
requests AS (
    SELECT request_id, string_split(channels, ',') AS wanted,
           coalesce(try_cast(regexp_extract(top_n, '^[+-]?[0-9]+$') AS INTEGER), 10) AS length,
           coalesce(try_cast(regexp_extract(last_days, '^[+-]?[0-9]+$') AS INTEGER), 1)::BIGINT AS days,
           coalesce(CASE WHEN isfinite(try_cast(decay AS DOUBLE)) THEN try_cast(decay AS DOUBLE) END, 1) AS exponent
    FROM job_arguments),
served AS (
    SELECT requests.*, max(arrival_ms) AS as_of
    FROM requests JOIN rsvp_messages ON list_contains(wanted, channel) WHERE days >= 0 GROUP BY ALL),
counted AS (
    SELECT * FROM served JOIN mentions ON list_contains(wanted, channel)
    QUALIFY row_number() OVER (PARTITION BY request_id, rsvp_id, topic ORDER BY turn) = 1),
paused AS (
    SELECT *, lead(arrival_ms, 1, as_of) OVER (PARTITION BY request_id, topic ORDER BY arrival_ms) - arrival_ms AS pause
    FROM counted),
surviving AS (
    SELECT * FROM paused QUALIFY max(pause) OVER (PARTITION BY request_id, topic ORDER BY arrival_ms DESC) <= 4200000),
hours AS (
    SELECT request_id, length, days, exponent, as_of // 3600000 AS now, topic, bucket, sum(weight)::BIGINT AS total
    FROM surviving GROUP BY ALL),
topics AS (
    SELECT request_id, length, topic, {score(decay="exponent", kept="bucket >= now - 24 * days")} AS trend
    FROM hours GROUP BY request_id, length, topic)
SELECT request_id, {place(within="request_id")}, topic, trend FROM topics QUALIFY rank <= length"""

POPULAR_TOPICS = f"""
WITH {BATCH_FEED_CTES},
topics AS (SELECT topic, sum(weight)::BIGINT AS attendance FROM counted JOIN clock ON bucket >= now - 24 GROUP BY ALL)
SELECT {place("attendance")}, topic, attendance FROM topics QUALIFY rank <= 20"""

TREND_BREAKDOWN = f"""
WITH {BATCH_FEED_CTES}, {live_topics_ctes()}, listed AS (SELECT {place()}, topic, trend FROM topics QUALIFY rank <= 20)
SELECT rank, topic, trend, bucket, total AS attendance,
       1 / (abs(now - bucket) + 1) AS coefficient, total * coefficient AS contribution
FROM listed JOIN hours USING (topic) WHERE kept"""

TRENDING_BY_CITY = f"""
WITH {BATCH_FEED_CTES},
hours AS (
    SELECT {trim_sql("coalesce(group_country, '')")} AS country, {trim_sql("coalesce(group_city, '')")} AS city,
           topic, now, bucket, sum(weight)::BIGINT AS total
    FROM counted JOIN clock ON bucket >= now - 24 GROUP BY ALL),
topics AS (SELECT country, city, topic, {score()} AS trend FROM hours GROUP BY country, city, topic)
SELECT country AS group_country, city AS group_city, {place(within="country, city")}, topic, trend
FROM topics QUALIFY rank <= 10"""

TRENDING_NEARBY = f"""
WITH {BATCH_FEED_CTES},
positions AS (
    SELECT DISTINCT group_lat, group_lon FROM rsvps WHERE abs(group_lat) <= 90 AND abs(group_lon) <= 180),
near AS (
    SELECT * FROM (
        SELECT *, unnest(range(-180, 180))::INTEGER AS grid_lon
        FROM positions JOIN (SELECT unnest(range(-89, 90))::INTEGER AS grid_lat) ON abs(grid_lat - group_lat) < 1)
    WHERE 6371 * acos(least(1, sin(radians(grid_lat)) * sin(radians(group_lat))
        + cos(radians(grid_lat)) * cos(radians(group_lat)) * cos(radians(grid_lon - group_lon)) + 1e-16)) <= 100),
hours AS (
    SELECT grid_lat, grid_lon, topic, now, bucket, sum(weight)::BIGINT AS total
    FROM counted JOIN near USING (group_lat, group_lon) JOIN clock ON bucket >= now - 24 GROUP BY ALL),
topics AS (SELECT grid_lat, grid_lon, topic, {score()} AS trend FROM hours GROUP BY grid_lat, grid_lon, topic)
SELECT grid_lat, grid_lon, {place(within="grid_lat, grid_lon")}, topic, trend FROM topics QUALIFY rank <= 10"""

TRENDING_EVENTS = f"""
WITH {BATCH_FEED_CTES},
attending AS (
    SELECT * FROM answers WHERE event_id IS NOT NULL AND {IS_YES}
    QUALIFY row_number() OVER (PARTITION BY rsvp_id, event_id ORDER BY turn) = 1),
hours AS (
    SELECT event_id, now, bucket, sum(weight)::BIGINT AS total
    FROM attending JOIN clock ON bucket >= now - 24 GROUP BY ALL),
scored AS (SELECT event_id, sum(total)::BIGINT AS attendance, {score()} AS trend FROM hours GROUP BY event_id),
titles AS (SELECT event_id, arg_max(event_name, turn) AS event_name FROM answers GROUP BY ALL)
SELECT {place(name="event_id")}, event_id, event_name, attendance, trend
FROM scored JOIN titles USING (event_id) QUALIFY rank <= 20"""

TRENDING_FOLDED_NAMES = rf"""
WITH {BATCH_FEED_CTES},
folded AS (SELECT *, trim(regexp_replace(lower(topic), '[\x00-\x20\xA0]+', ' ', 'g'), ' ') AS name FROM mentions),
firsts AS (SELECT * FROM folded QUALIFY row_number() OVER (PARTITION BY rsvp_id, name ORDER BY turn) = 1),
hours AS (
    SELECT name, now, bucket, sum(weight)::BIGINT AS total FROM firsts JOIN clock ON bucket >= now - 24 GROUP BY ALL)
SELECT name AS topic, spellings, trend
FROM (SELECT name, {score()} AS trend FROM hours GROUP BY name)
JOIN (SELECT name, count(DISTINCT topic) AS spellings FROM folded GROUP BY name) USING (name)"""
