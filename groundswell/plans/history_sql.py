"""DuckDB reference queries for the ``history`` jobs."""

from groundswell.plans.sql_parts import (
    GLOBAL_DEDUP_MENTIONS,
    DELIVERY_MENTIONS,
    BATCH_FEED_CTES,
    live_topics_ctes,
    place,
    periodic_clock_cte,
)

RANKING_HISTORY = f"""
WITH {DELIVERY_MENTIONS}, {GLOBAL_DEDUP_MENTIONS}, {periodic_clock_cte(60000)}, {live_topics_ctes()}
SELECT as_of, {place(within="as_of")}, topic, trend FROM topics QUALIFY rank <= 20"""

TOP_LIST_TENURE = f"""
WITH {DELIVERY_MENTIONS}, {GLOBAL_DEDUP_MENTIONS}, {periodic_clock_cte(3600000)}, {live_topics_ctes()},
listed AS (SELECT as_of, {place(within="as_of")}, topic FROM topics QUALIFY rank <= 20),
marked AS (SELECT *, as_of - lag(as_of) OVER (PARTITION BY topic ORDER BY as_of) > 3600000 AS returns FROM listed),
runs AS (SELECT *, count(*) FILTER (returns) OVER (PARTITION BY topic ORDER BY as_of) AS run FROM marked)
SELECT topic, count(*) AS hours_listed, min(rank) AS best_rank, max(length) AS longest_run
FROM (SELECT *, count(*) OVER (PARTITION BY topic, run) AS length FROM runs) GROUP BY ALL"""

RANK_MOVERS = f"""
WITH {DELIVERY_MENTIONS}, {GLOBAL_DEDUP_MENTIONS},
clock AS (SELECT max(arrival_ms) - unnest([0, 3600000]) AS as_of FROM rsvps), {live_topics_ctes()},
ranked AS (SELECT as_of = (SELECT max(as_of) FROM clock) AS later, {place(within="as_of")}, topic, trend FROM topics)
SELECT topic, present.rank::BIGINT AS rank, present.trend, past.rank::BIGINT AS previous_rank,
       past.trend AS previous_trend, (past.rank - present.rank)::BIGINT AS climb
FROM (FROM ranked WHERE later) AS present FULL JOIN (FROM ranked WHERE NOT later) AS past USING (topic)"""

TOPIC_LIFETIMES = f"""
WITH {BATCH_FEED_CTES}, {live_topics_ctes()}
SELECT topic, spell_no::INTEGER AS spell_no, min(arrival_ms) AS first_ms, max(arrival_ms) AS last_ms,
       count(*) AS mentions, sum(weight)::BIGINT AS attendance, (SELECT as_of FROM clock) - last_ms <= 4200000 AS live
FROM spelled GROUP BY topic, spell_no"""

IDLE_TIMEOUT_SWEEP = f"""
WITH {BATCH_FEED_CTES},
timeouts AS (SELECT unnest([10, 30, 70, 180, 1440]) AS timeout_minutes),
stays AS (
    SELECT *, least(next_ms, arrival_ms + timeout_minutes * 60000 + 1) AS until_ms
    FROM (SELECT arrival_ms, lead(arrival_ms) OVER (PARTITION BY topic ORDER BY arrival_ms) AS next_ms,
                 unnest((SELECT list(timeout_minutes) FROM timeouts)) AS timeout_minutes FROM counted)),
levels AS (
    SELECT timeout_minutes, sum(step) OVER (PARTITION BY timeout_minutes ORDER BY at_ms) AS live
    FROM (SELECT timeout_minutes, unnest([arrival_ms, until_ms]) AS at_ms, unnest([1, -1]) AS step FROM stays))
SELECT timeout_minutes,
       (SELECT count(*) FROM stays WHERE timeout_minutes = t.timeout_minutes
          AND next_ms - arrival_ms > timeout_minutes * 60000) AS resets,
       (SELECT coalesce(max(live), 0)::BIGINT FROM levels WHERE timeout_minutes = t.timeout_minutes) AS peak_live,
       (SELECT count(*) FROM stays JOIN clock ON until_ms > as_of
        WHERE timeout_minutes = t.timeout_minutes) AS final_live
FROM timeouts AS t"""

TOPIC_BURSTS = f"""
WITH {BATCH_FEED_CTES},
hours AS (SELECT topic, bucket, sum(weight) AS total FROM counted GROUP BY ALL),
judged AS (
    SELECT this.topic, this.bucket, this.total, coalesce(sum(past.total), 0) AS day_total,
           24 * coalesce(sum(past.total * past.total), 0) - day_total * day_total AS scatter
    FROM hours AS this LEFT JOIN hours AS past
      ON past.topic = this.topic AND past.bucket BETWEEN this.bucket - 24 AND this.bucket - 1
    WHERE this.bucket BETWEEN (SELECT min(arrival_ms) // 3600000 + 24 FROM rsvps) AND (SELECT now FROM clock)
    GROUP BY this.topic, this.bucket, this.total)
SELECT topic, bucket, total::BIGINT AS attendance, day_total / 24 AS mean, sqrt(scatter) / 24 AS deviation
FROM judged
WHERE total >= 5 AND 24 * total > day_total AND (24 * total - day_total) * (24 * total - day_total) > 9 * scatter"""
