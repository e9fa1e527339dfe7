"""Tests for invariants shared by all built-in jobs, the main query plans, and the CLI."""

import re

import pytest

from groundswell import Folder
from groundswell.cli import main
from groundswell.plans import attendance, history, messages, rankings
from groundswell.plans.catalog import discover_jobs
from groundswell.sinks.rankings import RankingFolderSink
from tests.feeds import (
    SAMPLE_DELIVERIES,
    at,
    make_delivery,
    message,
    deliveries_to_records,
    write_tables,
)

EMPTY_INPUT_ROW_COUNTS = {"idle_timeout_sweep": 5, "fit_decay_factor": 5}
LAST_DAY_REPORTS = """popular_topics rank_movers topic_totals trend_breakdown trend_drivers trending_by_city
    trending_folded_names trending_nearby""".split()


def capture_query_plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def command(*args) -> None:
    main(["--log-level", "ERROR", *map(str, args)])


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", discover_jobs())
def test_job_handles_empty_input_uses_only_equi_joins_and_cleans_up_temp_tables(
    spark, empty_dir, capsys, stored, name
):
    result_df = discover_jobs()[name](spark, empty_dir)
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython",
        capture_query_plan(result_df, capsys) + "".join(stored.values()),
    )
    assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    temp_tables = [Folder(spark, path) for path in stored if "/table-" in path]
    assert all(
        table.name in "".join(result_df.inputFiles())
        for table in temp_tables
        if table.exists()
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("name", LAST_DAY_REPORTS)
def test_last_day_report_partially_deduplicates_before_shuffling_by_rsvp_id(
    spark, small_dir, capsys, stored, name
):
    discover_jobs()[name](spark, small_dir).explain()
    plans = capsys.readouterr().out + "".join(stored.values())
    partial_dedup_pattern = r"Exchange hashpartitioning\(rsvp_id#\d+L, topic#.*\n.*WindowGroupLimit .*Partial"
    assert (
        len(re.findall(partial_dedup_pattern, plans))
        == plans.count("hashpartitioning(rsvp_id")
        == 1
    )


def test_ranking_pushes_down_filters_parses_once_and_uses_top_n_sort(
    spark, small_dir, capsys
):
    plan = capture_query_plan(rankings.trending_topics(spark, small_dir), capsys)
    assert re.search(r"PushedFilters: .*In\(channel", plan)
    assert plan.count("from_json(StructField(response,StringType") == 1
    assert "TakeOrderedAndProject" in plan


def test_hourly_counts_deduplicates_before_shuffle_and_prunes_unused_columns(
    spark, small_dir, capsys
):
    plan = capture_query_plan(attendance.hourly_counts(spark, small_dir), capsys)
    assert "row_number(), 1, Partial" in plan
    assert "urlkey" not in plan and "group_city" not in plan


def test_no_window_runs_over_all_rows_of_a_key(spark, small_dir, capsys):
    lifetimes_plan = capture_query_plan(
        history.topic_lifetimes(spark, small_dir), capsys
    )
    assert lifetimes_plan.index("partial_min(arrival_ms") < lifetimes_plan.index(
        "windowspecdefinition(topic"
    )
    offsets_plan = capture_query_plan(
        messages.broker_offset_audit(spark, small_dir), capsys
    )
    assert all(
        "slice" in window
        for window in re.findall(r"windowspecdefinition\([^(]*", offsets_plan)
    )


def test_cli_relays_and_ranks_landed_files_and_restores_saved_state(
    spark, tmp_path, capsys
):
    def run_watch(name, *options):
        path_args = [
            "--checkpoint",
            tmp_path / name,
            "--publish",
            tmp_path / f"{name}-lists",
        ]
        command(
            "watch",
            broker_dir,
            "group",
            "live",
            "--catch-up",
            "--decay",
            0,
            "--last-days",
            99999,
            *path_args,
            *options,
        )
        return (
            RankingFolderSink(Folder(spark, str(tmp_path / f"{name}-lists")))
            .latest()
            .collect()
        )

    landing_dir = tmp_path / "landing"
    broker_dir = tmp_path / "broker"
    landing_dir.mkdir()
    files = [
        [message(make_delivery(1, 0, ["A"], "E")), "", "{"],
        [message(make_delivery(2, 0, [], "E"))],
    ]
    for i, lines in enumerate(files):
        (landing_dir / f"{i}.jsonl").write_text("\n".join(lines))
        command(
            "relay",
            landing_dir,
            broker_dir,
            "live",
            "--checkpoint",
            tmp_path / "relay",
            "--catch-up",
        )
    assert spark.read.parquet(str(broker_dir)).count() == 4

    assert run_watch("first") == [(1, "E", 2), (2, "A", 1)]
    assert capsys.readouterr().out.endswith("E\nA\n\n")
    command("save", tmp_path / "first", tmp_path / "saved")
    assert run_watch("second", "--seed", tmp_path / "saved") == [
        (1, "E", 4),
        (2, "A", 2),
    ]
    command("handover", tmp_path / "second", tmp_path / "whole", "--last-days", 99999)
    assert run_watch("third", "--take-over", tmp_path / "whole", "--top-n", "ten") == [
        (1, "E", 4),
        (2, "A", 2),
    ]


def test_batch_commands_output_results(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "data", rsvp_messages=deliveries_to_records(SAMPLE_DELIVERIES)
    )
    (tmp_path / "capture.jsonl").write_text("\n".join(map(message, SAMPLE_DELIVERIES)))
    command("rank", data_dir, "--top-n", 1)
    command(
        "backfill",
        tmp_path / "capture.jsonl",
        tmp_path / "state",
        "--as-of",
        at(130),
        "--top-n",
        1,
    )
    assert len(re.findall(r"\|1 +\|E3 ", capsys.readouterr().out)) == 2
    command("run", "parse_rsvps", data_dir, "--output", tmp_path / "decoded")
    assert spark.read.parquet(str(tmp_path / "decoded")).count() == len(
        SAMPLE_DELIVERIES
    )


def test_cli_reports_invalid_settings(capsys):
    with pytest.raises(SystemExit):
        command("rank", "anywhere", "--decay", "nan")
    assert "decay must be finite" in capsys.readouterr().err
