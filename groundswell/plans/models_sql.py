"""DuckDB reference query for the decay backtest, the only ``models`` job with an exact result."""

from groundswell.plans.sql_parts import BATCH_FEED_CTES, place, score

DECAY_BACKTEST = f"""
WITH {BATCH_FEED_CTES},
hours AS (SELECT topic, bucket, sum(weight)::BIGINT AS total FROM counted GROUP BY ALL),
decays AS (SELECT unnest([0, 5, 10, 20, 30]) AS decay_tenths),
trials AS (
    SELECT decay_tenths,
           unnest((SELECT range(min(arrival_ms) // 3600000, max(arrival_ms) // 3600000) FROM rsvps)) AS now
    FROM decays),
scored AS (
    SELECT decay_tenths, now, topic, {score(decay="decay_tenths / 10")} AS trend
    FROM trials JOIN hours ON bucket BETWEEN now - 24 AND now GROUP BY decay_tenths, now, topic),
picks AS (SELECT *, now + 1 AS bucket, {place(within="decay_tenths, now")} FROM scored QUALIFY rank <= 20)
SELECT decay_tenths, coalesce(sum(total), 0)::BIGINT AS captured,
       row_number() OVER (ORDER BY coalesce(sum(total), 0) DESC, decay_tenths) = 1 AS best
FROM decays LEFT JOIN (picks JOIN hours USING (topic, bucket)) USING (decay_tenths) GROUP BY decay_tenths"""
