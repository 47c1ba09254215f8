"""Tests for windowed aggregation: watermarks, bounded state and late-arriving orders."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from metricloom.sources.schemas import TICKET_ORDERS
from metricloom.sources.versioned import AppendTable
from metricloom.streaming.orders import HourlyOrders, track_hourly_orders
from metricloom.streaming.sql import HOURLY_ORDER_TOTALS
from metricloom.streaming.windows import WindowAggregator, WindowConfig
from tests.support import assert_matches_sql, assert_same_rows, configured, make_df

# Daylight saving time starts on this date in much of Europe, skipping an hour.
MIDNIGHT = datetime(2024, 3, 31)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)


def test_window_closes_exactly_when_grace_period_ends(spark, tmp_path):
    config = WindowConfig(
        "t", HOUR, grace=2 * HOUR, keys={}, sums={"total": F.col("x")}
    )
    t2, t5 = MIDNIGHT + 2 * HOUR, MIDNIGHT + 5 * HOUR
    batches = [
        [(t2, 1), (t5 - TICK, None)],
        [(t2, 2), (t5, 4)],
        [(t2, 8), (None, 16)],
        [],
    ]
    with configured(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        batch_dfs = [make_df(spark, "t timestamp_ntz, x int", rows) for rows in batches]
        aggregator = WindowAggregator(spark, str(tmp_path), batch_dfs[0].schema, config)
        for batch_id in (0, 1, 1, 2, 3):
            aggregator.apply(batch_dfs[batch_id], str(batch_id))
        expected_progress = [("0", t2, 2, 0, 0, 2), ("1", t2 + HOUR, 2, 0, 1, 2)]
        expected_progress += [
            ("2", t2 + HOUR, 2, 2, 0, 2),
            ("3", t2 + HOUR, 0, 0, 0, 2),
        ]
        assert_same_rows(aggregator.progress(), expected_progress)
        assert_same_rows(aggregator.published(), [(t2, 2, 3)])
        assert_same_rows(aggregator.corrections(), batches[2])
        expected_totals = [
            (t2, 3, 11, 1),
            (t5 - HOUR, 1, 0, 0),
            (t5, 1, 4, 0),
            (None, 1, 16, 1),
        ]
        assert_same_rows(aggregator.read(), expected_totals)


def test_state_stays_bounded_and_totals_correct_across_restarts_and_crashes(
    spark, tmp_path
):
    rng = random.Random(1)
    output = str(tmp_path / "out")
    input_dir = tmp_path / "ticket_orders.parquet"
    input_dir.mkdir()

    def write_orders(week):
        """Write a week of orders: a third share one timestamp and 10% are up to a year late."""
        hours = [50] * 200 + [rng.uniform(0, 168) for _ in range(340)]
        hours += [rng.uniform(-9000, 0) for _ in range(60)]
        orders = [
            {
                "created_ts_msk": MIDNIGHT + (168 * week + hour) * HOUR,
                "currency_code": rng.choice(["rub", None]),
                "tickets_count": rng.choice([1, 2, None]),
                "revenue": rng.random(),
            }
            for hour in hours
        ]
        table = pa.Table.from_pylist(orders, to_arrow_schema(TICKET_ORDERS.schema))
        pq.write_table(table, input_dir / f"{week}.parquet")

    def run_stream():
        return track_hourly_orders(
            spark, str(input_dir), output, grace_hours=6
        ).finish()

    def run_with_crash(after_writing):
        def failing_append(table, *args):
            if after_writing or not table.path.endswith("progress"):
                original_append(table, *args)
            if table.path.endswith("progress"):
                raise RuntimeError("simulated crash")

        original_append = AppendTable.append
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(AppendTable, "append", failing_append)
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                run_stream()

    write_orders(0)
    run_with_crash(after_writing=True)
    snapshot = HourlyOrders(spark, output).published().collect()
    write_orders(1)
    run_with_crash(after_writing=False)
    assert_same_rows(HourlyOrders(spark, output).published(), snapshot)
    write_orders(2)
    assert_matches_sql(
        run_stream().drop("n_corrected"), str(tmp_path), HOURLY_ORDER_TOTALS
    )

    hourly_orders = HourlyOrders(spark, output)
    published = hourly_orders.published().collect()
    progress = hourly_orders.progress().collect()
    assert set(snapshot) < set(published) and len(
        {row[:2] for row in published}
    ) == len(published)
    assert len(progress) == 3 and all(0 < row.n_open <= 2 * 7 for row in progress)
    assert (
        hourly_orders.corrections().count() == sum(row.n_late for row in progress) > 100
    )
