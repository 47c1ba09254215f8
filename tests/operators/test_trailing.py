"""Test that merging block prefix and suffix aggregates matches aggregating the full window."""

import random

import pytest
from pyspark.sql import functions as F

from metricloom.operators.running import MergeableAggregate
from metricloom.operators.trailing import with_trailing_totals
from tests.support import (
    assert_same_rows,
    check_concurrently,
    make_df,
    get_max_partition_share,
)

SCHEMA = "k string, at long, x double"
TOTALS = {kind: MergeableAggregate(kind, "x") for kind in ("sum", "min", "max")}


def test_trailing_totals_match_brute_force_after_extreme_outlier(spark):
    rng = random.Random(1)
    rows = [
        (
            key,
            rng.choice([None, *range(-40, 40)]),
            rng.choice([None, rng.uniform(-9, 9)]),
        )
        for key in rng.choices(["hot", "a", None], [6, 3, 1], k=600)
    ]
    rows += [*rows[:50], ("hot", -35, 1e30)]

    def check_window(window):
        expected = []
        valid_rows = [row for row in rows if None not in row]
        for key, time, value in rows:
            window_values = [
                x
                for k, t, x in valid_rows
                if k == key and time is not None and 0 <= time - t < window
            ]
            expected.append(
                (
                    key,
                    time,
                    value,
                    *(
                        f(window_values) if window_values else None
                        for f in (sum, min, max)
                    ),
                )
            )
        actual_df = with_trailing_totals(
            make_df(spark, SCHEMA, rows), ["k"], "at", window, **TOTALS
        )
        assert_same_rows(actual_df, expected)

    check_concurrently(spark, check_window, [1, 7, 1000])


def test_hot_key_with_skewed_timestamps_is_spread_across_partitions(spark):
    df = spark.range(90_000).selectExpr("1 AS k", "greatest(id - 29999, 0) AS at")
    counts_df = with_trailing_totals(
        df, ["k"], "at", 50_000, n=MergeableAggregate("sum", F.lit(1))
    )
    assert counts_df.filter("n = if(at < 50000, 30000 + at, 50000)").count() == 90_000
    assert get_max_partition_share(counts_df) < 0.3


def test_rejects_zero_length_window(spark):
    with pytest.raises(ValueError, match="at least one tick"):
        with_trailing_totals(make_df(spark, SCHEMA, []), ["k"], "at", 0, **TOTALS)
