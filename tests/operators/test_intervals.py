"""Test that binned interval joins return each nested-loop join match exactly once."""

import random
from datetime import datetime, timedelta

import pytest

from metricloom.operators.intervals import (
    Span,
    interval_join,
    interval_totals,
    overlap_join,
)
from metricloom.operators.running import MergeableAggregate
from tests.support import UNSCALABLE_NODES, assert_same_rows, make_df, get_physical_plan

POINTS = "k string, at long, point int"
SPANS = "k string, a long, b long, x int"
SPAN = Span("a", "b")
TOTALS = {kind: MergeableAggregate(kind, "x") for kind in ("sum", "min", "max")}


def random_spans(seed, n_rows):
    """Generate point, short, long, open-ended, reversed and null-start intervals with key skew."""
    rng, rows = random.Random(seed), []
    for n in range(n_rows):
        (key,) = rng.choices(["hot", "a", None], [6, 3, 1])
        start = rng.randrange(-600, 600)
        length = rng.choice([0, 1, -2, None, rng.randrange(n + 1)])
        rows.append(
            (
                key,
                start if n % 50 else None,
                None if length is None else start + length,
                n,
            )
        )
    return rows


def holds(span, key, point):
    span_key, start, end, _ = span
    is_comparable = None not in (key, point, start) and key == span_key
    return is_comparable and start <= point and (end is None or point <= end)


@pytest.fixture(scope="module")
def points():
    return [
        (k, start and start // 2 if n % 3 else 64, n)
        for k, start, _, n in random_spans(1, 300)
    ]


def test_interval_join_matches_each_containing_interval_once(spark, points):
    spans = random_spans(2, 300)
    join_args = make_df(spark, POINTS, points), "at", make_df(spark, SPANS, spans)
    joined_df = interval_join(*join_args, SPAN, ["k"])
    assert_same_rows(
        joined_df, [(*p, *s[1:]) for p in points for s in spans if holds(s, *p[:2])]
    )
    assert not any(node in get_physical_plan(joined_df) for node in UNSCALABLE_NODES)


def test_interval_totals_match_brute_force(spark, points):
    spans, expected = random_spans(3, 600), []
    for point in points:
        values = [span[-1] for span in spans if holds(span, *point[:2])]
        expected.append(
            (*point, *(agg(values) if values else None for agg in (sum, min, max)))
        )
    join_args = make_df(spark, POINTS, points), "at", make_df(spark, SPANS, spans)
    assert_same_rows(interval_totals(*join_args, SPAN, ["k"], **TOTALS), expected)


def test_overlap_join_matches_each_pair_once_including_shared_endpoints(spark):
    left = random_spans(4, 150)
    right = random_spans(4, 50) + random_spans(5, 100)
    expected = [
        (*lhs, *rhs[1:])
        for lhs in left
        for rhs in right
        if any(
            holds(lhs, rhs[0], start) and holds(rhs, lhs[0], start)
            for start in (lhs[1], rhs[1])
        )
    ]
    right_df = make_df(spark, SPANS, right).toDF("k", "c", "d", "y")
    joined_df = overlap_join(
        make_df(spark, SPANS, left), SPAN, right_df, Span("c", "d"), ["k"]
    )
    assert_same_rows(joined_df, expected)


def test_interval_totals_aggregates_billions_of_matches_without_materializing_pairs(
    spark,
):
    spans_df = spark.range(100_000).selectExpr(
        "id % 1000 AS a", "bigint(NULL) AS b", "1 AS x"
    )
    totals_df = interval_totals(spans_df, "a", spans_df, SPAN, n=TOTALS["sum"])
    assert totals_df.filter("n = 100 * (a + 1)").count() == 100_000


def test_timestamps_match_with_microsecond_precision(spark):
    start = datetime(1969, 7, 20, 20)
    end = datetime(2024, 1, 1)
    tick = timedelta(microseconds=1)
    points_df = make_df(
        spark, "at timestamp_ntz", zip([start - tick, start, end, end + tick])
    )
    spans_df = make_df(
        spark, "a timestamp_ntz, b timestamp_ntz, x int", [(start, end, 1)]
    )
    assert_same_rows(
        interval_join(points_df, "at", spans_df, SPAN).select("at"), zip([start, end])
    )
    totals_df = interval_totals(points_df, "at", spans_df, SPAN, n=TOTALS["sum"])
    assert [n for _, n in sorted(totals_df.collect())] == [None, 1, 1, None]
