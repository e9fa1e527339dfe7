"""DuckDB reference queries for the ``attendance`` jobs."""

from groundswell.plans.sql_parts import (
    IS_YES,
    BATCH_FEED_CTES,
    live_topics_ctes,
    window_dedup_cte,
)

INTERESTED_DELIVERIES = f"""
WITH {BATCH_FEED_CTES}
SELECT delivery_id, rsvp_id, weight, bucket, (SELECT now FROM clock) - bucket AS age_hours
FROM answers WHERE {IS_YES}"""

ALL_MENTIONS = f"WITH {BATCH_FEED_CTES} SELECT delivery_id, pos, topic, rsvp_id, weight, bucket FROM mentions"

FIRST_MENTIONS = f"""
WITH {BATCH_FEED_CTES}
SELECT rsvp_id, topic, delivery_id, weight, bucket, copies
FROM counted JOIN (SELECT rsvp_id, topic, count(*) AS copies FROM mentions GROUP BY ALL) USING (rsvp_id, topic)"""

MERGED_MENTIONS = f"""
WITH {BATCH_FEED_CTES}
SELECT topic, sum(weight)::BIGINT AS attendance, count(*) AS mentions,
       arg_min(rsvp_id, turn) AS first_rsvp_id, arg_min(bucket, turn) AS first_bucket
FROM counted GROUP BY ALL"""

UPDATES_PER_MINUTE = f"""
WITH {BATCH_FEED_CTES}
SELECT topic, arrival_ms // 60000 AS epoch_minute, list(struct_pack(weight, bucket) ORDER BY turn) AS updates
FROM counted GROUP BY ALL"""

HOURLY_COUNTS = f"""
WITH {BATCH_FEED_CTES}
SELECT topic, bucket, sum(weight)::BIGINT AS attendance, count(*) AS mentions FROM counted GROUP BY ALL"""

TOPIC_TOTALS = f"""
WITH {BATCH_FEED_CTES}, {live_topics_ctes()}
SELECT topic, attendance, bucket_count,
       (SELECT coalesce(sum(weight), 0)::BIGINT FROM spelled
        WHERE spelled.topic = topics.topic AND spelled.spell_no < topics.spell_no
          AND bucket >= as_of // 3600000 - 24) AS forgotten
FROM topics"""

GROUP_CONCENTRATION = f"""
WITH {BATCH_FEED_CTES},
shares AS (
    SELECT topic, group_id, sum(weight)::BIGINT AS total
    FROM counted JOIN clock ON bucket >= now - 24 WHERE group_id IS NOT NULL GROUP BY ALL)
SELECT topic, sum(total)::BIGINT AS attendance, count(*) AS group_count,
       first(group_id ORDER BY total DESC, group_id) AS top_group_id, max(total) AS top_attendance,
       CASE WHEN attendance > 0 THEN top_attendance / attendance END AS top_share
FROM shares GROUP BY topic"""

NET_ATTENDANCE = f"""
WITH {BATCH_FEED_CTES},
latest AS (SELECT first(turn ORDER BY mtime DESC, turn DESC) AS turn FROM answers GROUP BY rsvp_id),
standing AS (SELECT DISTINCT rsvp_id, topic, weight AS final_weight FROM mentions JOIN latest USING (turn))
SELECT topic, sum(weight)::BIGINT AS gross, coalesce(sum(final_weight), 0)::BIGINT AS net,
       count(*) FILTER (final_weight IS NULL) AS withdrawn
FROM counted LEFT JOIN standing USING (rsvp_id, topic) GROUP BY ALL"""

COUNTING_RULES_COMPARED = f"""
WITH {BATCH_FEED_CTES}, {window_dedup_cte("turn")},
leads AS (SELECT * FROM mentions QUALIFY row_number() OVER (PARTITION BY rsvp_id ORDER BY turn, pos) = 1)
SELECT topic, sum(weight)::BIGINT AS documented,
       (SELECT coalesce(sum(weight), 0)::BIGINT FROM leads WHERE leads.topic = counted.topic) AS first_only,
       (SELECT coalesce(sum(weight), 0)::BIGINT FROM winners JOIN clock ON minute <= as_of // 60000
        WHERE winners.topic = counted.topic) AS as_coded
FROM counted GROUP BY topic"""
