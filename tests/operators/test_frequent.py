"""Test Misra-Gries error bounds and exact verification of heavy hitters."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metricloom.operators.frequent import (
    MisraGriesSummary,
    heavy_hitters,
    verify_heavy_hitters,
    build_frequency_summaries,
)
from metricloom.sources.scratch import materialize
from tests.support import assert_same_rows, make_df, get_physical_plan


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.integers(1, 6), st.lists(st.lists(st.integers(-9, 9), max_size=40), max_size=8)
)
def test_summary_never_overcounts_and_stays_within_error_bound(capacity, batches):
    summary = MisraGriesSummary(capacity)
    exact_counts = Counter()
    for batch in batches:
        summary.add(np.array(batch, np.int64))
        exact_counts.update(batch)
    estimates = dict(zip(summary.hashes, summary.counts))
    assert (
        len(estimates) <= capacity
        and summary.slack * (capacity + 1) <= exact_counts.total()
    )
    assert all(
        0 <= n - estimates.get(key, 0) <= summary.slack
        for key, n in exact_counts.items()
    )


def test_heavy_hitters_returns_all_keys_strictly_above_threshold(spark):
    keys = (
        ["hot"] * 6000
        + ["thin"] * 201
        + ["edge"] * 200
        + [None] * 1000
        + ["Thin"] * 199
    )
    keys += [f"once{n}" for n in range(20_000 - len(keys))]
    random.Random(1).shuffle(keys)
    df = make_df(spark, "k string", zip(keys)).repartition(7)
    result_df = heavy_hitters(
        df, {"key": F.col("k"), "length": F.length("k")}, share=0.01
    )
    expected = [("key", "hot", 6000), ("key", "thin", 201)]
    length_counts = Counter(len(key) for key in keys if key)
    expected += [
        ("length", str(length), n) for length, n in length_counts.items() if n > 200
    ]
    assert_same_rows(result_df, [(*row, row[-1] / 20_000) for row in expected])


def test_bounded_daily_summaries_can_be_merged(spark):
    key_exprs = {"key": F.col("k")}
    daily_dfs = [
        spark.range(50_000).selectExpr(f"if(id % {n} = 0, -1, id) AS k")
        for n in (12, 1000)
    ]
    summary_dfs = [
        build_frequency_summaries(df, key_exprs, capacity=50) for df in daily_dfs
    ]
    assert "Exchange" not in get_physical_plan(summary_dfs[0])
    union_df = daily_dfs[0].union(daily_dfs[1])
    summaries = materialize(summary_dfs[0].union(summary_dfs[1]))
    assert summaries.filter("size(hashes) > 50").isEmpty()
    assert_same_rows(
        verify_heavy_hitters(union_df, key_exprs, summaries, 0.04),
        [("key", "-1", 4217, 0.04217)],
    )


def test_raises_when_summary_capacity_is_too_small_for_threshold(spark):
    df = spark.range(100, numPartitions=1)
    key_exprs = {"key": F.col("id") % 10}
    with pytest.raises(ValueError, match="too few counters"):
        verify_heavy_hitters(
            df, key_exprs, build_frequency_summaries(df, key_exprs, capacity=3), 0.05
        )
