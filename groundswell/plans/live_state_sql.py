"""DuckDB reference queries for the ``live_state`` jobs, evaluated over the full input as a single batch."""

from groundswell.plans.sql_parts import (
    GAP_DEDUP_MENTIONS,
    DELIVERY_MENTIONS,
    STREAMING_FEED_CTES,
    live_topics_ctes,
    place,
    periodic_clock_cte,
)

_HOURLY_TOPICS = f"{DELIVERY_MENTIONS}, {GAP_DEDUP_MENTIONS}, {periodic_clock_cte(3600000)}, {live_topics_ctes()}"

FINAL_STATE = f"""
WITH {STREAMING_FEED_CTES}, {live_topics_ctes()}
SELECT topic, bucket, total AS attendance, last_seen_ms FROM hours JOIN topics USING (topic) WHERE kept"""

HOURLY_SNAPSHOTS = (
    f"WITH {_HOURLY_TOPICS} SELECT as_of, topic, attendance, trend FROM topics"
)

RANKING_CHANGES = f"""
WITH {_HOURLY_TOPICS},
listed AS (SELECT as_of, topic FROM (SELECT *, {place(within="as_of")} FROM topics) WHERE rank <= 20),
listed_before AS (SELECT as_of + 3600000 AS as_of, topic FROM listed WHERE as_of < (SELECT max(as_of) FROM clock))
SELECT *, 'entered' AS movement FROM (FROM listed EXCEPT FROM listed_before)
UNION ALL SELECT *, 'left' FROM (FROM listed_before EXCEPT FROM listed)"""

LATE_CREDITS = f"""
WITH {STREAMING_FEED_CTES}
SELECT topic, bucket, sum(weight)::BIGINT AS attendance, sum(if(delay < 0, weight, 0))::BIGINT AS early,
       sum(if(delay BETWEEN 1 AND 24, weight, 0))::BIGINT AS late, sum(if(delay > 24, weight, 0))::BIGINT AS expired
FROM (SELECT *, arrival_ms // 3600000 - bucket AS delay FROM counted) GROUP BY ALL"""

EXPIRY_NOTICES = f"""
WITH {STREAMING_FEED_CTES}, {live_topics_ctes()}
SELECT topic, max(arrival_ms) + 4200000 AS expired_ms, count(*) AS mentions, sum(weight)::BIGINT AS attendance
FROM spelled GROUP BY topic, spell_no HAVING expired_ms < (SELECT as_of FROM clock)"""
