"""Test business metrics and reshaping on hand-written rows."""

from datetime import date

from pyspark.sql import functions as F

from metricloom.operators import metrics
from metricloom.operators.reshape import pivot_wide
from tests.support import assert_same_rows, make_df

SCHEMA = "g string, kind string, x int"
ROWS = [
    ("a", "old", 2),
    ("a", "new", 3),
    ("a", None, 1),
    ("b", "old", 0),
    (None, "new", 9),
]


def test_null_subgroup_rows_count_toward_group_total(spark):
    shares_df = metrics.subgroup_shares(make_df(spark, SCHEMA, ROWS), ["g"], "kind")
    assert_same_rows(
        shares_df, [("a", "old", 1, 1 / 3), ("a", "new", 1, 1 / 3), ("b", "old", 1, 1)]
    )


def test_missing_pivot_cells_are_null_unless_filled(spark):
    df = make_df(spark, SCHEMA, ROWS)
    pivot_values = ["old", "new"]
    for fill_value in (None, -1):
        wide_df = pivot_wide(df, ["g"], "kind", pivot_values, F.sum("x"), fill_value)
        assert_same_rows(wide_df, [("a", 2, 3), ("b", 0, fill_value)])


def test_period_change_is_null_when_period_is_missing(spark):
    changes_df = metrics.period_change(
        make_df(spark, SCHEMA, ROWS), ["g"], "kind", "x", "old", "new"
    )
    assert_same_rows(changes_df, [("a", 2, 3, 50), ("b", 0, None, None)])


def test_mean_vs_overall_reports_row_weighted_mean_and_mean_of_group_means(spark):
    means_df = metrics.mean_vs_overall(make_df(spark, SCHEMA, ROWS), ["g"], "x")
    assert_same_rows(means_df, [("a", 3, 2, 3, 1), ("b", 1, 0, 3, 1)])


def test_cohorts_count_calendar_months_across_years(spark):
    dec_31 = date(2023, 12, 31)
    jan_1 = date(2024, 1, 1)
    mar_9 = date(2024, 3, 9)
    orders_df = make_df(
        spark,
        "u int, d date",
        [(1, dec_31), (1, jan_1), (2, dec_31), *[(1, mar_9)] * 2],
    )
    cohort = date(2023, 12, 1)
    expected = [(cohort, 0, 2, 2, 1), (cohort, 1, 2, 1, 0.5), (cohort, 3, 2, 1, 0.5)]
    assert_same_rows(metrics.retention_cohorts(orders_df, "u", "d"), expected)
