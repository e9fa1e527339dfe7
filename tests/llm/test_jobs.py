"""Tests shared by the corpus jobs: query plans, empty and all-null inputs, and data skew."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from groundswell import Folder
from groundswell.llm import jobs
from tests.llm.corpus import max_partition_size

JVM_ONLY_JOBS = [
    jobs.shard_layout,
    jobs.secret_findings,
    jobs.mix_decisions,
    jobs.personal_data_findings,
]
OTHER_JOBS = [
    jobs.quality_verdicts,
    jobs.packing_layout,
    jobs.texts_without_repeats,
    jobs.near_copy_groups,
    jobs.exact_copy_groups,
    jobs.token_file_contents,
]


@pytest.mark.parametrize("rows", [0, 2], ids=["empty", "all null"])
@pytest.mark.parametrize(
    "job", JVM_ONLY_JOBS + OTHER_JOBS, ids=lambda job: job.__name__
)
def test_job_preserves_row_count_uses_equi_joins_and_cleans_up(
    spark, tmp_path, capsys, stored, job, rows
):
    null_strings = pa.nulls(rows, pa.string())
    null_ints = pa.nulls(rows, pa.int64())
    pq.write_table(
        pa.table({"doc_id": null_ints, "text": null_strings, "source": null_strings}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": null_ints, "quality": null_ints}),
        tmp_path / "labels.parquet",
    )
    result = job(spark, str(tmp_path))
    result.explain()
    plans = capsys.readouterr().out + "".join(stored.values())

    assert len(result.collect()) == rows
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plans)
    assert bool(re.search("EvalPython|InPandas|InArrow|ExistingRDD", plans)) == (
        job in OTHER_JOBS
    )
    staging_tables = [Folder(spark, path) for path in stored if "/table-" in path]
    assert all(
        table.name in "".join(result.inputFiles())
        for table in staging_tables
        if table.exists()
    )


@pytest.mark.usefixtures("shuffled_joins")
@pytest.mark.parametrize(
    ("job", "kept"), [(jobs.exact_copy_groups, 10_002), (jobs.near_copy_groups, 20_001)]
)
def test_duplicate_and_null_texts_do_not_skew_partitions(spark, folder, job, kept):
    text_expr = (
        "decode(id % 3, 0, 'a third of all rows', 1, concat('text ', id)) AS text"
    )
    (folder / "documents.parquet").write(
        spark.range(30_000).selectExpr("id AS doc_id", text_expr)
    )
    result = job(spark, folder.path)
    assert max_partition_size(result) < 6000
    assert result.where("kept").count() == kept
