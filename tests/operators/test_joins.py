"""Test joins, key overlaps and hierarchy root resolution, including skew handling."""

from datetime import date

import pytest

from metricloom.operators import joins, pinned
from metricloom.operators.joins import find_roots, key_overlap, shared_keys
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    configured,
    make_df,
    get_physical_plan,
)


@pytest.fixture
def skewed(spark):
    with configured(spark, LARGE_DATA_SETTINGS):
        yield spark.range(30_000).selectExpr(
            "if(id % 10 > 0, 7, id % 1000) AS k", "id AS x"
        )


def test_left_join_one_to_many_keeps_unmatched_rows_and_both_ids(spark):
    left_df = make_df(spark, "id int", zip([1, 2, None]))
    right_df = make_df(
        spark, "id int, owner int", [(10, 1), (11, 1), (12, None), (13, 9)]
    )
    joined_df = joins.left_join_one_to_many(left_df, right_df, "id", "owner")
    assert joined_df.columns == ["id_left", "id_right", "owner"]
    assert_same_rows(
        joined_df, [(1, 10, 1), (1, 11, 1), (2, None, None), (None, None, None)]
    )


def test_hot_key_on_many_side_triggers_skew_join(spark, skewed):
    joined_df = joins.left_join_one_to_many(spark.range(1000), skewed, "id", "k")
    assert len(joined_df.collect()) == 30_000 + 899
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("limit", ["BROADCAST_ROWS", "BROADCAST_BYTES"])
def test_summary_over_broadcast_limit_uses_salted_join(skewed, monkeypatch, limit):
    summary_df = skewed.groupBy("k").count()
    broadcast_df = pinned.materialize_summary(summary_df).join_to(skewed, ["k"])
    monkeypatch.setattr(pinned, limit, 50)
    salted_df = pinned.materialize_summary(summary_df).join_to(skewed, ["k"])
    assert_same_rows(salted_df, broadcast_df.collect())
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_df)
    assert "Broadcast" not in get_physical_plan(
        salted_df
    ) and "_salt" in get_physical_plan(salted_df)


def test_convert_currency_requires_same_day_rate_only_for_foreign_amounts(spark):
    rate_date = date(2024, 5, 1)
    no_rate_date = date(2024, 5, 2)
    quote = (rate_date, "kzt", 18.0, 100)
    rates_df = make_df(
        spark, "date date, currency string, price double, units int", [quote]
    )
    expected = [
        (rate_date, "kzt", 50.0, 9.0),
        (no_rate_date, "kzt", 50.0, None),
        (no_rate_date, "rub", 50.0, 50.0),
        (rate_date, "byn", 50.0, None),
        (rate_date, None, 50.0, None),
    ]
    sales_df = make_df(
        spark, "day date, code string, amount double", [row[:3] for row in expected]
    )
    converted_df = joins.convert_currency(
        sales_df, rates_df, "amount", "code", "day", "rub", "roubles"
    )
    assert_same_rows(converted_df, expected)


def test_range_filters_include_endpoints(spark):
    days_df = spark.range(10)
    events_df = spark.range(3, 6)
    assert_same_rows(
        joins.filter_to_range(days_df, "id", events_df, "id"), zip([3, 4, 5])
    )
    assert_same_rows(joins.filter_first_period(events_df, "id"), [(3,)])


def test_aligned_ratio_divides_series_by_join_key(spark):
    numerator_df = make_df(spark, "k int, a int", [(1, 6), (2, 6), (3, 6)])
    denominator_df = make_df(spark, "k int, b int", [(2, 4), (3, 0), (4, 1)])
    expected = [(1, 6, None, None), (2, 6, 4, 1.5), (3, 6, 0, None), (4, None, 1, None)]
    assert_same_rows(
        joins.aligned_ratio(numerator_df, denominator_df, ["k"], "a", "b"), expected
    )


def test_key_overlap_ignores_null_keys(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (1, "b"),
        (None, "a"),
        (None, "b"),
        (3, "other"),
    ]
    overlap_df = key_overlap(
        make_df(spark, "k int, s string", rows), "k", "s", ["a", "b"]
    )
    assert_same_rows(overlap_df, [("a", 2, 1.0), ("b", 1, 0.5), ("a&b", 1, 0.5)])


def test_shared_keys_reports_membership_and_id_counts_per_source(spark):
    rows = {"a": [("x", 1), ("x", 1), ("x", 2), ("y", 3), ("", None), (None, 4)]}
    rows |= {"b": [("x", 5), ("Y", 6), ("", 7), (None, 8)]}
    sources = {
        name: make_df(spark, "k string, id int", records)
        for name, records in rows.items()
    }
    expected = [("x", True, True, 2, 1), ("", True, True, 0, 1)]
    assert_same_rows(shared_keys(sources, "k", "id", at_least=2), expected)


def test_find_roots_uses_skew_join_for_hot_parent(spark, skewed, monkeypatch):
    plans = []
    original_materialize = joins.materialize

    def materialize_spy(df):
        df.collect()
        plans.append(get_physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(joins, "materialize", materialize_spy)
    edges_df = skewed.selectExpr("x + 1000 AS child", "k AS parent")
    assert find_roots(edges_df, "child", "parent").filter("root = 7").count() == 27_000
    assert "skew=true" in plans[1]


def test_find_roots_resolves_long_chains_and_flags_cycles(spark):
    chain = [(n, n - 1) for n in range(1, 34)]
    cycles = [(100, 101), (101, 102), (102, 100), (200, 200), (103, 100), (104, 103)]
    expected = [(*edge, 0, edge[0], False) for edge in chain]
    expected += [(*edge, None, None, True) for edge in cycles]
    edges_df = make_df(spark, "child int, parent int", chain + cycles)
    assert_same_rows(find_roots(edges_df, "child", "parent"), expected)
