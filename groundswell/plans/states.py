"""Jobs that score, prune, export, upsert and backfill saved topic state."""

from pyspark.sql import DataFrame, SparkSession

from groundswell.functions.clock import hour_bucket_from_ms
from groundswell.functions.counts import trend
from groundswell.operators import saved
from groundswell.operators.backfill import rebuild_state
from groundswell.operators.ranking import with_scores
from groundswell.operators.span import get_arrival_range
from groundswell.settings import TOP_20_SETTINGS, Settings
from groundswell.sinks.rankings import print_with_timestamp
from groundswell.sinks.tables import AttendanceTable, replace_table
from groundswell.sources.lines import read_lines, write_lines
from groundswell.sources.tables import FEED_LINES, RSVPS, SAVED_STATES
from groundswell.storage.workspace import (
    materialize,
    resolve_output_folder,
    releasing,
    create_workspace,
)

DECAY_FACTORS = {"trend_0": 0.0, "trend_half": 0.5, "trend_1": 1.0, "trend_2": 2.0}


def trend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each saved topic over all its hourly buckets, once per decay factor."""
    states = SAVED_STATES.read(spark, data_dir)
    current_bucket = get_arrival_range(states, "last_seen_ms").last_bucket
    score_columns = (
        trend("counts", current_bucket, decay).alias(name)
        for name, decay in DECAY_FACTORS.items()
    )
    return saved.normalize_counts(states).select("run_id", "topic", *score_columns)


@releasing
def format_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = TOP_20_SETTINGS
) -> DataFrame:
    """Format each run's saved state as a console ranking and print it."""
    rankings = materialize(
        saved.format_rankings(
            saved.normalize_counts(SAVED_STATES.read(spark, data_dir)), settings
        )
    )
    for run in rankings.orderBy("time_ms", "run_id").toLocalIterator():
        print_with_timestamp(run.time_ms, run.ranking)
    return rankings


def state_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Prune expired buckets and idle topics from saved state, write the result, and return retention metrics."""
    states = SAVED_STATES.read(spark, data_dir)
    pruned = saved.prune_states(
        saved.normalize_counts(states),
        get_arrival_range(states, "last_seen_ms").last_ms,
        settings,
    )
    replace_table(
        pruned.where("NOT expired").select(states.columns),
        resolve_output_folder(spark, output, "pruned-state"),
    )
    return pruned.select(
        "run_id",
        "topic",
        "expired",
        "kept_buckets",
        "dropped_buckets",
        "kept_attendance",
        "dropped_attendance",
    )


def json_encode_states(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each saved topic's hourly counts as JSON Lines. The output folder must be new."""
    encoded = saved.with_state_json(
        saved.normalize_counts(SAVED_STATES.read(spark, data_dir))
    )
    write_lines(
        encoded, "json_text", resolve_output_folder(spark, output, "state-export")
    )
    return encoded.select("run_id", "topic", "json_text")


def state_table_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize the hourly attendance table from saved state, then upsert RSVPs by day, retaining one week."""
    table = AttendanceTable(resolve_output_folder(spark, output, "attendance"))
    table.create(SAVED_STATES.read(spark, data_dir))
    table.merge(RSVPS.read(spark, data_dir))
    return table.read()


def feed_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Stage the captured feed as JSON Lines files and backfill topic state and scores from them."""
    lines = FEED_LINES.read(spark, data_dir)
    with create_workspace(spark, "capture") as staging_folder:
        write_lines(lines, "line_text", staging_folder)
        return backfill_files(
            spark,
            staging_folder.path,
            get_arrival_range(lines).last_ms,
            output,
            settings,
        )


def backfill_files(
    spark: SparkSession,
    input_path: str,
    as_of: int,
    output: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Rebuild topic state at ``as_of`` from JSON Lines files, write it as saved state, and return its scores.

    Rerunning with the same ``output`` overwrites the previous state.
    """
    state = rebuild_state(read_lines(spark, input_path), as_of, settings)
    saved_state = replace_table(
        state, resolve_output_folder(spark, output, "rebuilt-state")
    )
    return with_scores(saved_state, hour_bucket_from_ms(as_of), settings.decay).select(
        "topic", "last_seen_ms", "attendance", "trend"
    )
