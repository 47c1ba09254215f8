"""Tests that incremental jobs match the batch result regardless of batching or failures."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from metricloom.sources.versioned import ConcurrentWriteError, KeyedTable, read_current
from metricloom.streaming import loads, orders, runner, sessions, sql
from tests.support import assert_matches_sql, assert_same_rows, configured, select

STREAMS = {
    "engagement": (
        sessions.track_engagement,
        ["app_sessions"],
        sql.STREAM_DAILY_ENGAGEMENT,
    ),
    "monitor": (
        sessions.monitor_experiment,
        ["app_sessions"],
        sql.STREAM_EXPERIMENT_MONITOR,
    ),
    "alerts": (
        sessions.alert_on_arm_overlap,
        ["app_sessions"],
        sql.STREAM_ARM_OVERLAP_ALERTS,
    ),
    "bookings": (orders.track_bookings, ["ticket_orders"], sql.STREAM_ORDER_DEDUP),
    "revenue": (
        orders.track_region_revenue,
        ["ticket_orders", "ticket_events", "exchange_rates"],
        sql.STREAM_REGION_REVENUE,
    ),
}


def list_part_files(data_dir: str, table: str) -> list[Path]:
    """Return the table's three part files. Each spans all dates, so most rows arrive late."""
    return sorted(Path(data_dir, f"{table}.parquet").iterdir())


def read_parts(spark, data_dir: str, table: str) -> dict:
    return {
        part.stem: spark.read.parquet(str(part))
        for part in list_part_files(data_dir, table)
    }


def crash_at_commit(patch: pytest.MonkeyPatch, after_writing: bool) -> None:
    """Simulate a crash immediately before or after the job commits to its result table."""
    original_commit = KeyedTable._commit

    def failing_commit(*args, **kwargs):
        if after_writing:
            original_commit(*args, **kwargs)
        raise RuntimeError("simulated crash")

    patch.setattr(KeyedTable, "_commit", failing_commit)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_after_stops_and_crashes(spark, hostile_dir, tmp_path, name):
    start_stream, tables, expected_sql = STREAMS[name]
    input_paths = [tmp_path / f"{table}.parquet" for table in tables]
    input_paths[0].mkdir()
    for static_path in input_paths[1:]:
        shutil.copytree(Path(hostile_dir, static_path.name), static_path)

    def run_stream():
        return start_stream(
            spark, *map(str, input_paths), str(tmp_path / "out")
        ).finish()

    first_part, *remaining_parts = list_part_files(hostile_dir, tables[0])
    shutil.copy(first_part, input_paths[0])
    assert_matches_sql(run_stream(), str(tmp_path), expected_sql)
    for part, after_writing in zip(remaining_parts, (True, False)):
        shutil.copy(part, input_paths[0])
        with pytest.MonkeyPatch.context() as patch:
            crash_at_commit(patch, after_writing)
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                run_stream()
    assert select(str(tmp_path), expected_sql)
    assert_matches_sql(run_stream(), str(tmp_path), expected_sql)


def test_running_stream_processes_backlog_in_bounded_batches(
    spark, hostile_dir, tmp_path
):
    original_settings = dict(spark.conf.getAll)
    with configured(spark, {runner.BATCH_BYTES_SETTING: "1"}):
        path = f"{hostile_dir}/ticket_orders.parquet"
        job = orders.track_bookings(
            spark, path, str(tmp_path), interval="100 milliseconds"
        )
    try:
        job.query.processAllAvailable()
        assert (
            "rocksdbSstFileSize"
            in job.query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        job.query.stop()
    assert job.table.labels == ["batch-0", "batch-1", "batch-2"]
    bookings_df = read_current(spark, str(tmp_path / "bookings"))
    assert_matches_sql(bookings_df, hostile_dir, sql.STREAM_ORDER_DEDUP)
    assert spark.conf.getAll == original_settings


def test_stream_rejects_table_ahead_of_checkpoint(spark, hostile_dir, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path / "monitor"), sessions.MONITOR, ["session_date"]
    )
    for label in ("batch-0", "batch-1"):
        table.append(table.read(), label)
    job = sessions.monitor_experiment(
        spark, f"{hostile_dir}/app_sessions.parquet", str(tmp_path)
    )
    with pytest.raises(
        StreamingQueryException, match="has 2 batches but was sent batch 0"
    ):
        job.finish()


def test_kpi_refresh_resumes_from_first_uncommitted_load(spark, hostile_dir, tmp_path):
    parts = read_parts(spark, hostile_dir, "ticket_orders")
    loads.refresh_daily_kpis(spark, {"part-0": parts["part-0"]}, str(tmp_path))
    with pytest.MonkeyPatch.context() as patch:
        crash_at_commit(patch, after_writing=False)
        with pytest.raises(RuntimeError, match="simulated crash"):
            loads.refresh_daily_kpis(spark, parts, str(tmp_path))
    assert loads.DailyOrderKpis(spark, str(tmp_path)).loads_done == ["part-0"]
    kpis_df = loads.refresh_daily_kpis(spark, parts, str(tmp_path))
    assert_matches_sql(kpis_df, hostile_dir, sql.DAILY_ORDER_KPIS)


def test_concurrent_load_conflicts_and_succeeds_on_retry(spark, hostile_dir, tmp_path):
    orders_df = spark.read.parquet(f"{hostile_dir}/ticket_orders.parquet")
    batches = {f"half {n}": orders_df.filter(f"order_id % 2 = {n}") for n in (0, 1)}
    first_writer, second_writer = (
        loads.DailyOrderKpis(spark, str(tmp_path)) for _ in batches
    )
    first_writer.apply(batches["half 0"], "half 0")
    with pytest.raises(ConcurrentWriteError):
        second_writer.apply(batches["half 1"], "half 1")
    kpis_df = loads.refresh_daily_kpis(spark, batches, str(tmp_path))
    assert_matches_sql(kpis_df, hostile_dir, sql.DAILY_ORDER_KPIS)


def test_late_load_rewrites_only_affected_date(spark, hostile_dir, tmp_path):
    orders_df = spark.read.parquet(f"{hostile_dir}/ticket_orders.parquet")
    late_order = orders_df.first()
    is_late = orders_df.order_id == late_order.order_id
    batches = {"bulk": orders_df.filter(~is_late), "late": orders_df.filter(is_late)}
    kpis_df = loads.refresh_daily_kpis(spark, batches, str(tmp_path))
    assert_matches_sql(kpis_df, hostile_dir, sql.DAILY_ORDER_KPIS)
    table = KeyedTable(
        spark, str(tmp_path / "kpis"), loads.ORDER_KPIS_SCHEMA, ["created_dt_msk"]
    )
    assert [row[0] for row in table.read_batches("late").collect()] == [
        late_order.created_dt_msk
    ]


def test_merge_extracts_is_order_independent_and_idempotent(
    spark, hostile_dir, tmp_path
):
    parts = dict(reversed(read_parts(spark, hostile_dir, "app_sessions").items()))
    with pytest.MonkeyPatch.context() as patch:
        crash_at_commit(patch, after_writing=True)
        with pytest.raises(RuntimeError, match="simulated crash"):
            loads.merge_extracts(spark, parts, str(tmp_path))
    merged_df = loads.merge_extracts(spark, parts, str(tmp_path))
    assert_matches_sql(merged_df, hostile_dir, sql.MERGED_SESSIONS)

    subset = merged_df.orderBy("session_id").limit(2).fillna(0, "page_counter")
    extra = {
        "again": parts["part-1"],
        "longer": subset.withColumn("page_counter", subset[6] + 1),
    }
    loads.merge_extracts(spark, extra, str(tmp_path))
    log = loads.SessionStore(spark, str(tmp_path)).merge_log().collect()
    assert sorted(row.extract for row in log) == sorted([*parts, *extra])
    assert sum(row.n_inserted for row in log) == merged_df.count()
    assert_same_rows(
        [row for row in log if row[0] in extra], [("again", 0, 0), ("longer", 0, 2)]
    )


def test_merge_skips_files_that_cannot_contain_session_id(spark, hostile_dir, tmp_path):
    sessions_df = spark.read.parquet(f"{hostile_dir}/app_sessions.parquet")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        loads.merge_extracts(spark, {"history": sessions_df}, str(tmp_path))
    target_file, *other_files = sorted(tmp_path.glob("sessions/*/*.parquet"))
    assert len(other_files) == 7
    # Corrupt the ID column in the other files so that scanning any of them fails.
    for path in other_files:
        id_page_offset = pq.read_metadata(path).row_group(0).column(1).data_page_offset
        with path.open("r+b") as file:
            file.seek(id_page_offset)
            file.write(b"\xff" * 32)

    session_id = pq.read_table(target_file)["session_id"][0].as_py()
    update_df = sessions_df.filter(sessions_df.session_id == session_id).fillna(
        0, "page_counter"
    )
    store = loads.SessionStore(spark, str(tmp_path))
    store.merge(
        update_df.withColumn("page_counter", update_df.page_counter + 1), "correction"
    )
    written = pq.read_table(
        max(tmp_path.glob("sessions/0*")), columns=["session_id", "action"]
    )
    assert written.to_pylist() == [{"session_id": session_id, "action": "replaced"}]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        store.read().collect()
