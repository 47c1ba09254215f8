"""Tests for running totals and as-of joins against brute-force results, including skewed keys."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from metricloom.operators.as_of import AsOfJoinSpec, as_of_join, as_of_lookup
from metricloom.operators.joins import salted_join
from metricloom.operators.running import MergeableAggregate, with_running_totals
from tests.support import (
    LARGE_DATA_SETTINGS,
    NO_COALESCE_SETTINGS,
    assert_same_rows,
    configured,
    check_concurrently,
    make_df,
    get_max_partition_share,
    get_physical_plan,
)

LEFT = "k string, t long, n int"
RIGHT = "k string, since int, rate int"


def random_rows(seed, n_rows):
    """Generate (key, time, index) rows with nulls, ties and a hot key on about 60% of rows."""
    rng = random.Random(seed)
    keys = rng.choices(
        ["hot", "a", "b", f"only{seed}", None], [12, 3, 3, 1, 1], k=n_rows
    )
    return [
        (k, rng.randrange(-300, 300) if n % 40 else None, n) for n, k in enumerate(keys)
    ]


def brute_force(left_rows, right_rows, spec):
    for key, time, n in left_rows:
        candidates = []
        for right_key, since, rate in right_rows:
            if None in (time, since) or spec.by and (key is None or key != right_key):
                continue
            delta = since - time
            matches_direction = {"backward": delta <= 0, "forward": delta >= 0}.get(
                spec.direction, True
            )
            if matches_direction and spec.strict <= abs(delta) <= (
                spec.tolerance or abs(delta)
            ):
                candidates.append((-abs(delta), delta <= 0, since, rate))
        yield key, time, n, *max(candidates, default=(None, None))[-2:]


def test_as_of_join_matches_brute_force_in_every_direction(spark):
    left_rows = random_rows(1, 900)
    right_rows = random_rows(2, 150)
    specs = [
        AsOfJoinSpec("t", "since", ["k"]),
        AsOfJoinSpec("t", "since", ["k"], strict=True, tolerance=4),
        AsOfJoinSpec("t", "since", ["k"], "forward", strict=True),
        AsOfJoinSpec("t", "since", ["k"], "nearest", tolerance=9),
        AsOfJoinSpec("t", "since", direction="forward"),
    ]

    def check_join(spec):
        right_df = make_df(spark, RIGHT, right_rows).select(*spec.by, "since", "rate")
        joined_df = as_of_join(make_df(spark, LEFT, left_rows), right_df, spec)
        assert_same_rows(joined_df, brute_force(left_rows, right_rows, spec))

    check_concurrently(spark, check_join, specs)


def test_match_propagates_across_partitions_with_skewed_key_and_time(spark):
    left_df = spark.range(24_000, numPartitions=16).selectExpr(
        "'k' k", "greatest(id, 12000) t"
    )
    right_df = make_df(spark, RIGHT, [("k", 5, 1), ("k", 23_990, 2)])
    joined_df = as_of_join(left_df, right_df, AsOfJoinSpec("t", "since", ["k"]))
    assert_same_rows(joined_df.groupBy("rate").count(), [(1, 23_990), (2, 10)])
    assert get_max_partition_share(joined_df) < 0.25


def test_as_of_lookup_matches_brute_force_without_shuffle(spark):
    left_rows = random_rows(3, 500)
    right_rows = random_rows(4, 60)
    spec = AsOfJoinSpec("t", "since", ["k"])
    joined_df = as_of_lookup(
        make_df(spark, LEFT, left_rows), make_df(spark, RIGHT, right_rows), spec
    )
    assert_same_rows(joined_df, brute_force(left_rows, right_rows, spec))
    assert "Exchange" not in get_physical_plan(joined_df).replace(
        "BroadcastExchange", ""
    )


def test_tolerance_has_microsecond_precision_across_dst_transition(spark):
    start = datetime(2024, 3, 31, 1, 30)
    hour = timedelta(hours=1)
    times = [start + hour, start + hour + timedelta(microseconds=1)]
    with configured(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        left_df = make_df(spark, "t timestamp_ntz", zip(times))
        right_df = make_df(spark, "since timestamp_ntz", [(start,)])
        joined_df = as_of_join(
            left_df, right_df, AsOfJoinSpec("t", "since", tolerance=hour)
        )
        assert_same_rows(joined_df, zip(times, [start, None]))


def test_empty_right_table_leaves_all_rows_unmatched(spark):
    left_df = make_df(spark, LEFT, [("a", 1, 1)] * 2)
    right_df = make_df(spark, RIGHT, [])
    joined_df = as_of_join(left_df, right_df, AsOfJoinSpec("t", "since", ["k"]))
    assert joined_df.collect() == [("a", 1, 1, None, None)] * 2


def test_rejects_column_name_collisions_and_mismatched_time_types(spark):
    left_df = make_df(spark, LEFT, [])
    dates_df = make_df(spark, "day date", [(date(2024, 1, 1),)])
    with pytest.raises(ValueError, match="rename"):
        as_of_join(left_df, left_df, AsOfJoinSpec("t", "t", ["k"]))
    with pytest.raises(TypeError, match="one type"):
        as_of_join(left_df, dates_df, AsOfJoinSpec("t", "day"))


def test_running_totals_include_ties_and_treat_null_keys_as_equal(spark):
    rows = [(k, t, n if n % 3 else None) for k, t, n in random_rows(5, 700)]
    expected = []
    for key, time, n in rows:
        window_rows = (
            r for r in rows if r[1] is None or time is not None and r[1] <= time
        )
        values = [value for k, _, value in window_rows if k == key and value]
        aggregates = [sum(values), min(values), max(values)] if values else [None] * 3
        expected.append((key, time, n, *aggregates))
    aggregates = {
        agg_name: MergeableAggregate(agg_name, F.col("n"))
        for agg_name in ("sum", "min", "max")
    }
    assert_same_rows(
        with_running_totals(make_df(spark, LEFT, rows), ["k"], ["t"], **aggregates),
        expected,
    )


def test_salted_join_distributes_hot_and_null_keys_and_matches_unsalted_join(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k"
    details_df = spark.range(30_000, numPartitions=24).selectExpr(key_expr, "id")
    summary_df = spark.range(15_000).selectExpr("id AS k", "-id AS v")
    with configured(
        spark,
        {"spark.sql.adaptive.enabled": "false"}
        | LARGE_DATA_SETTINGS
        | NO_COALESCE_SETTINGS,
    ):
        joined_df = salted_join(details_df, summary_df, ["k"], "left")
        assert get_max_partition_share(joined_df) < 0.3
        assert_same_rows(joined_df, details_df.join(summary_df, "k", "left").collect())
