"""Tests that every job with an exact result matches its reference SQL query."""

import pytest

from groundswell.plans import (
    attendance,
    attendance_sql,
    history,
    history_sql,
    ingest,
    ingest_sql,
    live_rankings,
    live_rankings_sql,
    live_state,
    live_state_sql,
    messages,
    messages_sql,
    models,
    models_sql,
    rankings,
    rankings_sql,
    states,
    states_sql,
    topic_graph,
    topic_graph_sql,
)
from tests.compare import assert_tables_equal, run_sql

REFERENCE_SQL_BY_JOB = {
    live_rankings.stream_trending: live_rankings_sql.FINAL_RANKING,
    live_rankings.stream_trending_as_coded: live_rankings_sql.WINDOWED_RANKING,
    live_rankings.stream_trending_restart: live_rankings_sql.FINAL_TOPICS,
    live_rankings.stream_trending_warm_start: live_rankings_sql.WARM_START_RANKING,
    live_rankings.stream_minute_rankings: live_rankings_sql.MINUTE_RANKINGS,
    live_rankings.stream_state_handover: live_rankings_sql.STATES_AROUND_HANDOVER,
    live_rankings.stream_trending_out_of_order: live_rankings_sql.HOURLY_RANKINGS_IN_SHARD_ORDER,
    live_rankings.feed_to_ranking: live_rankings_sql.RANKING_OF_RELAYED_LINES,
    rankings.trending_topics: rankings_sql.TRENDING_TOPICS,
    rankings.trending_first_topics: rankings_sql.TRENDING_FIRST_TOPICS,
    rankings.trending_windowed: rankings_sql.TRENDING_WINDOWED,
    rankings.rankings_by_arguments: rankings_sql.RANKINGS_BY_ARGUMENTS,
    rankings.popular_topics: rankings_sql.POPULAR_TOPICS,
    rankings.trend_breakdown: rankings_sql.TREND_BREAKDOWN,
    rankings.trending_by_city: rankings_sql.TRENDING_BY_CITY,
    rankings.trending_nearby: rankings_sql.TRENDING_NEARBY,
    rankings.trending_events: rankings_sql.TRENDING_EVENTS,
    rankings.trending_folded_names: rankings_sql.TRENDING_FOLDED_NAMES,
    attendance.filter_interested: attendance_sql.INTERESTED_DELIVERIES,
    attendance.explode_topics: attendance_sql.ALL_MENTIONS,
    attendance.dedup_mentions: attendance_sql.FIRST_MENTIONS,
    attendance.merge_mentions: attendance_sql.MERGED_MENTIONS,
    attendance.rekey_mentions: attendance_sql.UPDATES_PER_MINUTE,
    attendance.hourly_counts: attendance_sql.HOURLY_COUNTS,
    attendance.topic_totals: attendance_sql.TOPIC_TOTALS,
    attendance.trend_drivers: attendance_sql.GROUP_CONCENTRATION,
    attendance.net_attendance: attendance_sql.NET_ATTENDANCE,
    attendance.coded_count_bias: attendance_sql.COUNTING_RULES_COMPARED,
    history.ranking_history: history_sql.RANKING_HISTORY,
    history.top_list_tenure: history_sql.TOP_LIST_TENURE,
    history.rank_movers: history_sql.RANK_MOVERS,
    history.topic_lifetimes: history_sql.TOPIC_LIFETIMES,
    history.idle_timeout_sweep: history_sql.IDLE_TIMEOUT_SWEEP,
    history.topic_bursts: history_sql.TOPIC_BURSTS,
    states.trend_scores: states_sql.TREND_SCORES,
    states.format_ranking: states_sql.RANKING_TEXTS,
    states.state_retention: states_sql.STATE_RETENTION,
    states.json_encode_states: states_sql.STATES_AS_JSON,
    states.state_table_upsert: states_sql.ATTENDANCE_TABLE,
    states.feed_backfill: states_sql.REBUILT_STATE,
    messages.parse_rsvps: messages_sql.DECODED_RECORDS,
    messages.json_decode_strict: messages_sql.STRICT_LOADS,
    messages.json_encode_rsvps: messages_sql.DELIVERIES_AS_JSON,
    messages.json_path_lookup: messages_sql.EXTRA_FIELDS,
    messages.json_path_census: messages_sql.PATH_CENSUS,
    messages.feed_audit: messages_sql.FEED_AUDIT,
    messages.feed_outages: messages_sql.FEED_OUTAGES,
    messages.redelivery_report: messages_sql.REDELIVERIES,
    messages.broker_offset_audit: messages_sql.OFFSET_AUDIT,
    ingest.feed_relay: ingest_sql.RELAYED_RECORDS,
    ingest.rsvp_archive_ingest: ingest_sql.ARCHIVE_SUMMARY,
    ingest.stream_feed_health: ingest_sql.FEED_HEALTH,
    ingest.latest_rsvp_upsert: ingest_sql.LATEST_ANSWERS,
    ingest.stream_dedup_rsvps: ingest_sql.CLEAN_FEED,
    ingest.sliding_window_dedup: ingest_sql.SLIDING_WINDOWS,
    live_state.stream_topic_state: live_state_sql.FINAL_STATE,
    live_state.stream_state_snapshots: live_state_sql.HOURLY_SNAPSHOTS,
    live_state.stream_ranking_changes: live_state_sql.RANKING_CHANGES,
    live_state.stream_late_credits: live_state_sql.LATE_CREDITS,
    live_state.stream_idle_expiry: live_state_sql.EXPIRY_NOTICES,
    topic_graph.related_topics: topic_graph_sql.RELATED_TOPICS,
    topic_graph.topic_alias_clusters: topic_graph_sql.ALIAS_CLUSTERS,
    topic_graph.frequent_topic_sets: topic_graph_sql.FREQUENT_TOPIC_SETS,
    models.fit_decay_factor: models_sql.DECAY_BACKTEST,
}


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(REFERENCE_SQL_BY_JOB[job], data_dir)
    assert expected.num_rows > 0
    assert_tables_equal(job(spark, data_dir).toArrow(), expected)
