"""Tests for streaming sessionization: watermarks, bounded state and late-event corrections."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from metricloom.operators.running import MergeableAggregate
from metricloom.plans.journeys_sql import EVENT_SESSIONS
from metricloom.sources.schemas import EVENTS
from metricloom.sources.versioned import AppendTable
from metricloom.streaming.visits import (
    SessionAggregator,
    SessionConfig,
    VisitTracker,
    track_visits,
)
from tests.support import assert_matches_sql, assert_same_rows, configured, make_df

# Daylight saving time starts on this date in much of Europe, skipping an hour.
MIDNIGHT = datetime(2024, 3, 31)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)


def test_sessions_close_at_watermark_boundary_and_merge_on_late_event(spark, tmp_path):
    config = SessionConfig(
        [],
        "t",
        gap=HOUR,
        grace=2 * HOUR,
        totals={"top": MergeableAggregate("max", "x")},
    )
    t0, t1, t2, t3, t5 = (MIDNIGHT + hours * HOUR for hours in (0, 1, 2, 3, 5))
    batches = [[(t0, 1), (t2, 2), (t5, None), (None, 7)], [(t5 + TICK, 3), (t1, 9)]]
    with configured(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        batch_dfs = [make_df(spark, "t timestamp_ntz, x int", rows) for rows in batches]
        aggregator = SessionAggregator(
            spark, str(tmp_path), batch_dfs[0].schema, config
        )
        for batch_id in (0, 1, 1):
            aggregator.apply(batch_dfs[batch_id], str(batch_id))
        expected_progress = [("0", t3, 3, 0, 1, 2), ("1", t3 + TICK, 2, 1, 1, 1)]
        assert_same_rows(aggregator.progress(), expected_progress)
        assert_same_rows(aggregator.published(), [(t0, t0, 1, 1), (t2, t2, 1, 2)])
        assert_same_rows(aggregator.corrections(), [(t1, 9)])
        expected_sessions = [(1, t0, t2, 3, 9, 1), (2, t5, t5 + TICK, 2, 3, 0)]
        assert_same_rows(aggregator.read(), expected_sessions)


def test_corrected_stream_matches_batch_result_after_crash(spark, tmp_path):
    rng = random.Random(1)
    output = str(tmp_path / "out")
    n_users = 5
    input_dir = tmp_path / "events.parquet"
    input_dir.mkdir()

    def write_events(week):
        """Write a week of events: half from one always-active user, 10% up to a week late."""
        hours = [rng.uniform(0, 168) for _ in range(800)]
        hours += [rng.uniform(-168, 0) for _ in range(200)]
        user_hours = [(rng.choice([None, *range(1, n_users)]), hour) for hour in hours]
        user_hours += [(0, i / 6) for i in range(168 * 6)]
        events = [
            {
                "event_id": event_id,
                "ts": MIDNIGHT + (168 * week + hour) * HOUR,
                "user_id": user_id,
                "event_type": rng.choice(["view", "purchase", None]),
            }
            for event_id, (user_id, hour) in enumerate(user_hours)
        ]
        table = pa.Table.from_pylist(events, to_arrow_schema(EVENTS.schema))
        pq.write_table(table, input_dir / f"{week}.parquet")

    def start_stream():
        return track_visits(spark, str(input_dir), output, grace_hours=2)

    def failing_append(table, *args):
        if table.path.endswith("progress"):
            raise RuntimeError("simulated crash")
        original_append(table, *args)

    write_events(0)
    original_append = AppendTable.append
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(AppendTable, "append", failing_append)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            start_stream().finish()
    assert VisitTracker(spark, output).published().isEmpty()
    write_events(1)
    assert_matches_sql(
        start_stream().finish().drop("n_corrected"), str(tmp_path), EVENT_SESSIONS
    )

    tracker = VisitTracker(spark, output)
    progress = tracker.progress().collect()
    # A two-hour grace period and a 30-minute gap allow at most five open sessions per user.
    assert len(progress) == 2 and all(0 < row.n_open <= 5 * n_users for row in progress)
    assert tracker.corrections().count() == sum(row.n_late for row in progress) > 100
    assert_same_rows(
        tracker.open().where("user_id = 0").select("n_events"), [(2 * 168 * 6,)]
    )
