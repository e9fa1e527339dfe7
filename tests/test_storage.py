"""Tests for storage: atomic writes, safe reruns and cleanup limited to output this process owns."""

import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from groundswell import Folder
from groundswell.plans.history import ranking_history
from groundswell.plans.messages import feed_audit
from groundswell.plans.states import feed_backfill, state_retention
from groundswell.sinks.tables import AttendanceTable, read_latest_table
from groundswell.sources.tables import SAVED_STATES
from groundswell.storage.versions import AppendLog, UpsertTable, VersionedFolder
from groundswell.storage.workspace import (
    materialize,
    releasing,
    temporary_tables,
    create_workspace,
)
from tests import model
from tests.feeds import (
    START_BUCKET,
    to_arrow_table,
    at,
    make_delivery,
    make_line,
    message,
    write_tables,
)


def test_failed_write_leaves_no_partial_output(folder):
    with pytest.raises(RuntimeError), folder.publishing("table") as staging_dir:
        staging_dir.write_text("part", "half")
        assert not (folder / "table").exists()
        raise RuntimeError
    assert folder.names() == []


def test_published_output_is_never_overwritten(folder):
    (folder / "table").write_text("part", "first")
    with pytest.raises(FileExistsError), folder.publishing("table") as staging_dir:
        staging_dir.write_text("part", "second")
    assert (folder / "table").read_text("part") == "first"


def test_retire_deletes_only_versions_created_by_current_process(folder):
    (folder / "version=0").create()
    for version in (1, 2):
        with VersionedFolder(folder).publishing(version):
            pass
    VersionedFolder(folder).retire(below=2)
    assert VersionedFolder(folder).numbers() == [0, 2]


def test_releasing_drops_temp_tables_not_referenced_by_result(spark, stored):
    @releasing
    def double_ids():
        return materialize(materialize(spark.range(3)).selectExpr("2 * id"))

    def check_tables_exist() -> list[bool]:
        # Other sessions may share the workspace, so check only this session's tables.
        return [path.rpartition("/")[2] in root.names() for path in stored]

    root = Folder(spark, create_workspace(spark, "any").path.rpartition("/")[0])
    with temporary_tables():
        assert sorted(double_ids().collect()) == [(0,), (2,), (4,)]
        assert check_tables_exist() == [False, True]
    assert check_tables_exist() == [False, False]


def test_append_is_idempotent_per_batch_id(spark, folder):
    log = AppendLog(folder, "id bigint")
    assert log.read().count() == 0
    for batch_id in (0, 1, 1):
        log.append(batch_id, spark.range(2))
    assert sorted(log.read().collect()) == [(0,), (0,), (1,), (1,)]


def test_small_upserts_are_stored_as_change_sets_until_compaction(spark, folder):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = UpsertTable(folder, "id bigint, n bigint", sum_by_id, rewrite_at_count=3)
    assert table.upsert(0, spark.range(20_000).selectExpr("id", "1L AS n"))
    for batch_id, compacted_through in ((1, 0), (2, 0), (3, 3)):
        changes_df = spark.range(-1, 1).selectExpr("id", "10L AS n")
        assert table.upsert(batch_id, changes_df)
        assert not table.upsert(batch_id, changes_df)
        assert (
            VersionedFolder(folder / "table", "through").numbers()[-1]
            == compacted_through
        )
        assert sorted(table.read().where("id <= 1").collect()) == [
            (-1, 10 * batch_id),
            (0, 1 + 10 * batch_id),
            (1, 1),
        ]


def test_attendance_merge_is_idempotent_and_recovers_from_failure(
    spark, folder, monkeypatch
):
    def make_daily_batch(day, rsvp_id):
        return spark.createDataFrame(
            to_arrow_table("rsvps", [make_delivery(rsvp_id, day * 1440, event="A")])
        )

    def fail_publish(*_):
        raise RuntimeError

    hourly_counts = [{"bucket": START_BUCKET - age, "attendance": 5} for age in (0, 30)]
    saved_states = [{"topic": "A", "run_id": 1, "counts": hourly_counts}]
    table = AttendanceTable(folder, kept_hours=48)
    table.create(spark.createDataFrame(to_arrow_table("saved_states", saved_states)))
    table.merge(make_daily_batch(0, 1))
    table.merge(make_daily_batch(0, 1))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(table, "_publish", fail_publish)
        table.merge(make_daily_batch(2, 1).union(make_daily_batch(2, 2)))
    assert sorted(table.read().collect()) == [
        ("A", START_BUCKET - 30, 5),
        ("A", START_BUCKET, 6),
    ]
    table.merge(make_daily_batch(1, 3))
    assert sorted(table.read().collect()) == [
        ("A", START_BUCKET + hour, n) for hour, n in ((0, 6), (24, 1), (48, 1))
    ]


def test_overlapping_out_of_order_attendance_merges_match_single_merge(spark, folder):
    rng = random.Random(0)
    hours = rng.choices(range(-9, 40), k=150)
    rows = [
        make_delivery(rng.randrange(60), hour * 60, event=rng.choice("AB"), guests=n)
        for n, hour in enumerate(hours)
    ]
    table = AttendanceTable(folder / "table")
    table.create(spark.createDataFrame(to_arrow_table("saved_states", [])))
    half_day_rows = [row for row in rows if at(0) <= row["arrival_ms"] < at(720)]
    for batch in (half_day_rows, rows):
        table.merge(spark.createDataFrame(to_arrow_table("rsvps", batch)))
    expected = Counter()
    for mention in model.deduplicate_globally(rows):
        expected[mention.topic, mention.bucket] += mention.weight
    assert {row[:2]: row.attendance for row in table.read().collect()} == expected

    versions = VersionedFolder(folder / "table/hours").numbers()
    table.merge(spark.createDataFrame(to_arrow_table("rsvps", rows)))
    assert VersionedFolder(folder / "table/hours").numbers() == versions == [3, 4]


def test_rerun_overwrites_ranking_history(spark, tmp_path):
    output_path = str(tmp_path / "history")
    ranking_history(
        spark,
        write_tables(
            tmp_path / "old", rsvps=[make_delivery(1, -1), make_delivery(2, 0)]
        ),
        output_path,
    )
    assert len(list((tmp_path / "history").glob("version=0/epoch_day=*"))) == 2
    rerun_df = ranking_history(
        spark,
        write_tables(tmp_path / "new", rsvps=[make_delivery(1, 0, event="new")]),
        output_path,
    )
    assert [row.topic for row in rerun_df.collect()] == ["new"]
    assert [row.topic for row in spark.read.parquet(output_path).collect()] == ["new"]


def test_backfill_writes_saved_states_and_overwrites_on_rerun(
    spark, folder, awkward_dir, small_dir
):
    feed_backfill(spark, awkward_dir, folder.path)
    scores_df = feed_backfill(spark, small_dir, folder.path)
    stored_df = spark.read.parquet(folder.path).drop("version")
    assert stored_df.dtypes == SAVED_STATES.read(spark, small_dir).dtypes
    assert stored_df.count() == scores_df.count() > 0


@pytest.mark.parametrize("step", [1, -1], ids=["forward", "backward"])
def test_backfill_and_audit_count_same_lines_regardless_of_order(spark, tmp_path, step):
    messages = [
        message(make_delivery(rsvp_id, 0, event=name))
        for rsvp_id, name in enumerate(["marked", "returned", "plain"])
    ]
    # Synthetic lines: one starts with a byte order mark, and one has a carriage return between fields.
    lines = ["\ufeff" + messages[0], messages[1].replace(", ", ",\r"), messages[2]][
        ::step
    ]
    data_dir = write_tables(
        tmp_path, feed_lines=[make_line(at(0), line) for line in lines]
    )
    assert sorted(row.topic for row in feed_backfill(spark, data_dir).collect()) == [
        "plain",
        "returned",
    ]
    assert feed_audit(spark, data_dir).first()[-1] == 2


def test_state_retention_is_idempotent(spark, folder, awkward_dir):
    first_run_df = state_retention(spark, awkward_dir, (folder / "pruned").path).where(
        "NOT expired"
    )
    read_latest_table(folder / "pruned", SAVED_STATES.schema).write.parquet(
        (folder / "saved_states.parquet").path
    )
    expected_df = first_run_df.withColumns(
        {"dropped_buckets": lit(0), "dropped_attendance": lit(0)}
    )
    assert sorted(state_retention(spark, folder.path).collect()) == sorted(
        expected_df.collect()
    )


def test_cluster_workspace_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(
        master="spark://cluster:7077", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_workspace(SimpleNamespace(sparkContext=spark_context, conf={}), "test")
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert create_workspace(configured_spark, "test").path.startswith(
        "hdfs:///shared/test-"
    )
