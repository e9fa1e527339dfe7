"""DuckDB SQL equivalents of the ``topic_graph`` jobs that have exact results."""

from groundswell.plans.sql_parts import GROUP_TOPICS, BATCH_FEED_CTES, place, trim_sql

RELATED_TOPICS = f"""
WITH {BATCH_FEED_CTES},
sized AS (SELECT rsvp_id, topic, count(*) OVER (PARTITION BY topic) AS size FROM counted),
pairs AS (
    SELECT a.topic, b.topic AS related, count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM sized AS a JOIN sized AS b ON a.rsvp_id = b.rsvp_id AND a.topic <> b.topic
    GROUP BY a.topic, b.topic, a.size, b.size HAVING shared >= 2)
SELECT topic, {place("similarity", "related", within="topic")}, related, shared, similarity
FROM pairs QUALIFY rank <= 5"""

ALIAS_CLUSTERS = f"""
WITH RECURSIVE entries AS (
    SELECT DISTINCT {trim_sql("entry.topic_name")} AS topic, nullif({trim_sql("entry.urlkey")}, '') AS urlkey
    FROM (SELECT unnest(group_topics) AS entry FROM rsvps) WHERE topic <> ''),
links AS (SELECT DISTINCT a.topic AS alias, b.topic AS next FROM entries AS a JOIN entries AS b USING (urlkey)),
reached AS (
    SELECT topic, topic AS alias FROM entries
    UNION SELECT topic, next FROM reached JOIN links USING (alias))
SELECT topic, min(alias) AS canonical, count(DISTINCT alias) AS cluster_size FROM reached GROUP BY topic"""


def _next_itemsets_sql(itemsets_cte: str) -> str:
    """Return SQL for each group's frequent (k+1)-itemsets, joining k-itemsets that differ only in the last topic."""
    return f"""
    SELECT a.group_id, list_append(a.topics, b.topics[-1]) AS larger
    FROM {itemsets_cte} AS a JOIN {itemsets_cte} AS b
      ON a.group_id = b.group_id AND a.topics[:-2] = b.topics[:-2] AND a.topics[-1] < b.topics[-1]
    QUALIFY 1000 * count(*) OVER (PARTITION BY larger) >= (SELECT greatest(count(DISTINCT group_id), 2000) FROM members)
    """


FREQUENT_TOPIC_SETS = f"""
WITH {GROUP_TOPICS},
ones AS (SELECT group_id, [topic] AS topics FROM members),
twos (group_id, topics) AS ({_next_itemsets_sql("ones")}),
threes (group_id, topics) AS ({_next_itemsets_sql("twos")}),
fours (group_id, topics) AS ({_next_itemsets_sql("threes")})
SELECT topics, len(topics)::INTEGER AS set_size, count(*) AS group_count
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) GROUP BY topics"""
