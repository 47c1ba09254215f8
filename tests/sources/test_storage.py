"""Tests for scratch storage, report output and versioned tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from metricloom.sources import scratch
from metricloom.sources.reports import run_concurrently, write_reports
from metricloom.sources.schemas import INT, TEXT, schema_of
from metricloom.sources.versioned import AppendTable, KeyedTable, read_current
from tests.support import assert_same_rows, make_df, get_physical_plan

SCHEMA = schema_of(k=TEXT, v=INT)
SCHEMA_DDL = "k string, v int"


def stub_session(master: str, settings: dict) -> SimpleNamespace:
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch.scratch_path(session, "job").startswith(
        "hdfs:///shared/metricloom/job-"
    )
    assert scratch.scratch_path(session, "job") != scratch.scratch_path(session, "job")


def test_only_local_session_falls_back_to_temp_dir():
    local_session = stub_session("local[2]", {})
    assert scratch.configure_checkpoint_dir(
        local_session
    ) == scratch.configure_checkpoint_dir(local_session)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.configure_checkpoint_dir(stub_session("yarn", {}))


def test_existing_report_is_not_overwritten(spark, tmp_path):
    original_df = write_reports(
        spark, str(tmp_path), {"report": lambda: spark.range(1)}
    )["report"]
    with pytest.raises(AnalysisException, match="already exists"):
        write_reports(spark, str(tmp_path), {"report": lambda: spark.range(5)})
    assert original_df.collect() == [(0,)]


def test_concurrent_steps_inherit_scheduler_pool(spark):
    sc = spark.sparkContext
    pool_key = "spark.scheduler.pool"
    sc.setLocalProperty(pool_key, "reports")
    try:
        assert run_concurrently(spark, lambda: sc.getLocalProperty(pool_key), int) == [
            "reports",
            0,
        ]
    finally:
        sc.setLocalProperty(pool_key, None)


def test_append_is_idempotent_per_label_after_reopening(spark, tmp_path):
    label = "2024-05-01T10:00/load.1 [α]"
    for value in (1, 2):
        table = AppendTable(spark, str(tmp_path), SCHEMA)
        table.append(make_df(spark, SCHEMA_DDL, [("a", value)]), label)
    assert table.labels == [label]
    assert table.read().collect() == [("a", 1)]


def test_failed_write_commits_nothing_and_can_be_retried(spark, tmp_path):
    failing_df = spark.range(8).selectExpr(
        "'a' AS k", "if(id = 7, raise_error('lost'), 1) AS v"
    )
    with pytest.raises(Exception, match="lost"):
        AppendTable(spark, str(tmp_path), SCHEMA).append(failing_df, "load")
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    table.append(make_df(spark, SCHEMA_DDL, [("b", 2)]), "load")
    assert table.read().collect() == [("b", 2)]


def test_upserts_keep_latest_row_per_key_across_compactions(spark, tmp_path):
    expected = {}
    for batch_id in range(5):
        changes = {None: batch_id, f"k{batch_id}": batch_id, f"k{batch_id // 2}": None}
        table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], compact_every=2)
        table.append(make_df(spark, SCHEMA_DDL, changes.items()), f"load {batch_id}")
        expected |= changes
        assert_same_rows(read_current(spark, str(tmp_path)), expected.items())
    assert table.labels == [f"load {batch_id}" for batch_id in range(5)]
    assert table.read_versions().count() == len(expected)


def test_small_changes_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], compact_every=1)
    table.append(spark.range(5000).selectExpr("string(id) AS k", "0 AS v"), "base")
    table.append(make_df(spark, SCHEMA_DDL, [("7", 1)]), "change")
    assert (table.read_versions().count(), table.read().count()) == (5001, 5000)


def test_read_shuffles_changes_but_not_base(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"])
    for label in ("base", "change"):
        table.append(make_df(spark, SCHEMA_DDL, [(label, 1)]), label)
    base_branch, _, changes_branch = get_physical_plan(table.read()).partition(
        "BroadcastExchange"
    )
    assert "LeftAnti" in base_branch and "Exchange" not in base_branch
    assert changes_branch.count("Exchange") == 1


def test_read_current_fails_without_commits(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_current(spark, str(tmp_path))


def test_working_tables_cleans_up_only_its_own_scope(spark):
    existing_df = scratch.materialize(spark.range(3))
    with scratch.working_tables():
        outer_df = scratch.materialize(existing_df.filter("id > 0"))
        with pytest.raises(ZeroDivisionError), scratch.working_tables():
            inner_df = scratch.materialize(outer_df)
            raise ZeroDivisionError
        result_df = scratch.materialize(outer_df.filter("id < 2"), lasting=True)
    dfs = (existing_df, outer_df, inner_df, result_df)
    exists = [Path.from_uri(df.inputFiles()[0]).exists() for df in dfs]
    assert exists == [True, False, False, True]
    assert_same_rows(result_df, [(1,)])
