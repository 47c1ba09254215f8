"""Test sweep-line interval operators against plain Python loops, including with skewed keys."""

import random
from collections import defaultdict
from math import inf

import pytest

from metricloom.operators.intervals import Span
from metricloom.operators.running import MergeableAggregate
from metricloom.operators.sweeps import merge_intervals, peak_concurrency
from tests.support import assert_same_rows, check_concurrently, make_df

LAYOUT = "k string, a long, b long, x int"
SPAN = Span("a", "b")


@pytest.fixture(scope="module")
def spans():
    """Point, short, reversed, duplicate and null-start intervals, plus one long and one open-ended."""
    rng = random.Random(1)
    rows = [("hot", -2000, 500, 1), ("a", 2500, None, 2), ("a", None, 5, 3)]
    for key in rng.choices(["hot", "a", None], [6, 3, 1], k=1500):
        start = rng.randrange(-3000, 3000)
        length = rng.choice([0, 1, 4, -2])
        rows.append((key, start, start + length, rng.choice([None, start])))
    return rows + rows[100:200]


def group_nonempty_intervals(spans):
    """Group non-empty intervals by key and sort each group by start."""
    by_key = defaultdict(list)
    for key, start, end, value in spans:
        if None not in (key, start) and (end is None or end >= start):
            by_key[key].append((start, inf if end is None else end, value))
    return {
        key: sorted(group, key=lambda span: span[0]) for key, group in by_key.items()
    }


def test_merge_intervals_matches_sequential_merge(spark, spans):
    def check_merge(gap):
        expected = []
        for key, group in group_nonempty_intervals(spans).items():
            islands, max_end = [], -inf
            for span in group:
                if span[0] - max_end > gap:
                    islands.append([])
                islands[-1].append(span)
                max_end = max(max_end, span[1])
            for island_id, island in enumerate(islands, 1):
                starts, ends, values = zip(*island)
                island_end = None if inf in ends else max(ends)
                max_value = max(
                    (value for value in values if value is not None), default=None
                )
                expected.append(
                    (key, island_id, starts[0], island_end, len(island), max_value)
                )
        df = make_df(spark, LAYOUT, spans)
        assert_same_rows(
            merge_intervals(df, SPAN, ["k"], gap, top=MergeableAggregate("max", "x")),
            expected,
        )

    check_concurrently(spark, check_merge, [0, 7])


def test_peak_concurrency_matches_per_tick_counts(spark, spans):
    by_key = group_nonempty_intervals(spans)
    period = 40
    expected = []
    max_tick = max(
        end
        for group in by_key.values()
        for span in group
        for end in span[:2]
        if end < inf
    )
    for key, group in by_key.items():
        for period_start in range(group[0][0] // period * period, max_tick + 1, period):
            ticks = range(period_start, period_start + period)
            active = [
                (start, end)
                for start, end, _ in group
                if start < ticks.stop and end >= period_start
            ]
            counts = [
                sum(start <= tick <= end for start, end in active) for tick in ticks
            ]
            n_started = sum(start in ticks for start, _ in active)
            peak = max(counts)
            mean = sum(counts) / period
            expected.append(
                (
                    key,
                    period_start,
                    n_started,
                    peak,
                    period_start + counts.index(peak),
                    mean,
                )
            )
    assert_same_rows(
        peak_concurrency(make_df(spark, LAYOUT, spans), SPAN, period, ["k"]), expected
    )


def test_long_interval_merges_across_partitions_of_hot_key(spark):
    points_df = spark.range(60_000).selectExpr("3 * id AS a", "3 * id AS b")
    merged_df = merge_intervals(
        points_df.union(make_df(spark, "a long, b long", [(4, 179_992)])), SPAN
    )
    expected = [(1, 0, 0, 1), (2, 3, 3, 1), (3, 4, 179_992, 59_997)]
    assert_same_rows(
        merged_df, [*expected, (4, 179_994, 179_994, 1), (5, 179_997, 179_997, 1)]
    )


def test_rejects_negative_gap_and_zero_period(spark):
    df = make_df(spark, LAYOUT, [])
    with pytest.raises(ValueError, match="gap"):
        merge_intervals(df, SPAN, gap=-1)
    with pytest.raises(ValueError, match="period"):
        peak_concurrency(df, SPAN, 0)
