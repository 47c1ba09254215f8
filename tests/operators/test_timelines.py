"""Test sessionization, rolling counts, funnels and survival curves against Python references."""

import math
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from metricloom.operators import timelines
from metricloom.operators.running import MergeableAggregate
from metricloom.operators.timelines import (
    funnel,
    rolling_distinct,
    sessionize,
    survival_curves,
)
from tests.support import assert_same_rows, configured, make_df

SCHEMA = "user int, t long, kind int"


@pytest.fixture(scope="module")
def events():
    """Skewed events (user 0 has a third of the rows) with duplicates and null users or times."""
    rng = random.Random(1)
    users = (0 if rng.random() < 1 / 3 else rng.randrange(1, 60) for _ in range(3000))
    rows = [(user, rng.randrange(-1500, 1500), rng.randrange(4)) for user in users]
    return [*rows, *rows[:50], (None, 5, 0), (3, None, 0)]


@pytest.mark.parametrize(("gap", "slice_gaps"), [(10, 2**16), (10, 3), (40, 1), (0, 7)])
def test_sessionize_is_independent_of_time_slice_size(
    spark, events, monkeypatch, gap, slice_gaps
):
    monkeypatch.setattr(timelines, "SLICE_GAPS", slice_gaps)
    expected = []
    for user, time, kind in sorted(row for row in events if None not in row):
        session = expected[-1] if expected and expected[-1][0] == user else None
        if session and time - session[3] <= gap:
            session[3:] = time, session[4] + 1, session[5] + kind
        else:
            expected.append(
                [user, session[1] + 1 if session else 1, time, time, 1, kind]
            )
    actual_df = sessionize(
        make_df(spark, SCHEMA, events),
        ["user"],
        "t",
        gap,
        kinds=MergeableAggregate("sum", "kind"),
    )
    assert_same_rows(actual_df, expected)


def test_session_gap_is_inclusive_and_independent_of_time_zone(spark):
    start = datetime(2024, 3, 31, 1, 45)
    gap = timedelta(minutes=30)
    times = [
        start,
        start + gap,
        start + 2 * gap,
        start + 3 * gap + timedelta(microseconds=1),
    ]
    with configured(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        actual_df = sessionize(
            make_df(spark, "t timestamp_ntz", zip(times)), [], "t", gap
        )
        assert_same_rows(
            actual_df, [(1, start, times[2], 3), (2, times[3], times[3], 1)]
        )


def test_rolling_distinct_matches_brute_force_across_long_gaps(spark, events):
    base_date = date(2024, 2, 1)
    windows = {"one": 1, "week": 7, "month": 30}
    rows = [
        (u, base_date + timedelta(t // 40 + 60 * (t > 0)), k)
        for u, t, k in events[:700]
    ]
    rows += [
        (1, base_date + timedelta(90), 9),
        (None, base_date, 0),
        (1, None, 0),
        (1, base_date, None),
    ]
    valid_rows = [row for row in rows if None not in row]
    expected = []
    for segment in {kind for _, _, kind in valid_rows}:
        segment_rows = [
            (user, day) for user, day, kind in valid_rows if kind == segment
        ]
        start, end = min(day for _, day in segment_rows), max(
            day for _, day, _ in valid_rows
        )
        for window_end in (start + timedelta(n) for n in range((end - start).days + 1)):
            active_users = (
                {u for u, d in segment_rows if 0 <= (window_end - d).days < n}
                for n in windows.values()
            )
            expected.append((segment, window_end, *map(len, active_users)))
    df = make_df(spark, "user int, day date, kind int", rows)
    assert_same_rows(rolling_distinct(df, "user", "day", windows, ["kind"]), expected)
    assert any(row[-1] == 0 for row in expected)


def test_funnel_selects_earliest_event_strictly_after_previous_stage(spark, events):
    stage_kinds, paths = [0, 1, 1, 3], {}
    edge_cases = [(98, 0, 0), (98, 0, 1), (99, 0, 0), (99, 400, 1), (99, 401, 1)]
    for user, time, kind in sorted(
        row for row in events + edge_cases if None not in row
    ):
        path = paths.get(user, [])
        in_window = not path or path[-1] < time <= path[0] + 400
        if (
            len(path) < len(stage_kinds)
            and kind == stage_kinds[len(path)]
            and in_window
        ):
            paths[user] = [*path, time]
    stages = [F.col("kind") == kind for kind in stage_kinds]
    actual_df = funnel(
        make_df(spark, SCHEMA, events + edge_cases), "user", "t", stages, within=400
    )
    assert dict(actual_df.collect()) == paths and (paths[98], paths[99]) == (
        [0],
        [0, 400],
    )


def test_survival_curves_keep_censored_cases_at_risk_while_observed(spark):
    cases = [(1, True), (2, False), (3, True), (3, False), (5, True)]
    curve_df = survival_curves(
        make_df(spark, "days int, ended boolean", cases), "days", F.col("ended")
    )
    expected = [
        (1, 5, 1, 0.8, 0.8 * math.sqrt(1 / 20), 5),
        (3, 3, 1, 1.6 / 3, 1.6 / 3 * math.sqrt(1 / 20 + 1 / 6), 5),
        (5, 1, 1, 0.0, 0.0, 5),
    ]
    assert_same_rows(curve_df, expected)
