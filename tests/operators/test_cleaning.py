"""Tests for cleaning, deduplication, downcasting and profiling on hand-written rows."""

import math

import pytest

from metricloom.functions.columns import sort_key
from metricloom.operators import cleaning, dedup, pinned, profiling
from metricloom.operators.cleaning import downcast, infer_narrowest_types
from tests.support import assert_same_rows, make_df


def test_columns_are_renamed_to_snake_case(spark):
    raw_df = (
        spark.range(1)
        .select("id", "id", "id")
        .toDF("Year  of Release", "co  ID", "co id")
    )
    with pytest.raises(ValueError, match="collide"):
        cleaning.snake_case_columns(raw_df)
    renamed_df = cleaning.snake_case_columns(raw_df, {"co id": "other_id"})
    assert renamed_df.columns == ["year_of_release", "co_id", "other_id"]


@pytest.mark.parametrize("broadcast_rows", [pinned.BROADCAST_ROWS, 0])
def test_imputes_missing_values_per_column_and_group(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(pinned, "BROADCAST_ROWS", broadcast_rows)
    unchanged_rows = [
        ("a", 1.0, 10.0),
        (None, 9.0, None),
        (None, None, 9.0),
        ("b", None, None),
    ]
    df = make_df(
        spark, "g string, x double, y double", [*unchanged_rows, ("a", math.nan, None)]
    )
    imputed_df = cleaning.impute_group_mean(df, ["x", "y"], ["g"])
    assert_same_rows(imputed_df, [*unchanged_rows, ("a", 1.0, 10.0)])


def test_mean_imputation_is_exact_for_constant_group(spark):
    df = make_df(spark, "g int, x double", [(1, 0.1), (1, 0.1), (1, 0.1), (1, None)])
    assert cleaning.impute_group_mean(df, ["x"], ["g"]).distinct().collect() == [
        (1, 0.1)
    ]


def test_trim_bound_is_exclusive_and_computed_before_applying_floor(spark):
    rows = [("a", x) for x in (-9, -8, 0, 1, 2, 3, 4, None)] + [("constant", 5)] * 3
    trimmed = cleaning.trim_percentile(
        make_df(spark, "g string, x int", rows), "x", 0.5, 0, ["g"]
    )
    assert_same_rows(trimmed.rows, [("a", 0)])
    assert_same_rows(trimmed.bounds, [("a", "x", 7, 1.0), ("constant", "x", 3, 5.0)])


def test_split_entities_returns_distinct_parents_and_all_children(spark):
    rows = [
        (1, "a", 7),
        (1, "a", 7),
        (2, None, None),
        (None, None, 8),
        (None, None, None),
    ]
    denormalized_df = make_df(spark, "id int, name string, child int", rows)
    parents_df, children_df = cleaning.split_entities(
        denormalized_df, ["id", "name"], ["child"]
    )
    assert_same_rows(parents_df, [(1, "a"), (2, None)])
    assert_same_rows(children_df, [(7,), (7,), (8,)])


def test_keep_first_preserves_entire_row_including_nulls(spark):
    rows = [
        ("k", None, "undated"),
        ("k", 2, "later"),
        ("k", 1, None),
        (None, None, "only"),
    ]
    df = make_df(spark, "k string, t int, note string", rows)
    assert_same_rows(dedup.keep_first(df, ["k"], sort_key("t")), rows[2:])


def test_dedup_can_ignore_id_case_and_sign_of_zero_but_not_whitespace(spark):
    rows = [
        (3, "ЁЖ", 0.0),
        (1, "ёж", -0.0),
        (2, "ёж ", 0.0),
        (4, None, None),
        (5, None, None),
    ]
    df = make_df(spark, "id int, name string, x double", [*rows, (6, "ёж", 0.0)])
    assert_same_rows(dedup.dedup_ignoring_id(df, "id").select("id"), zip([1, 2, 3, 4]))
    assert_same_rows(
        dedup.dedup_normalized(df, ["name"], "id").select("id"), zip([1, 2, 4])
    )
    assert_same_rows(dedup.duplicate_counts(df, ["name"]), [(6, 4, 2, 2)])


def test_duplicate_key_fails_validation(spark):
    with pytest.raises(dedup.DuplicateKeyError, match="'copies': 2"):
        dedup.require_unique(make_df(spark, "k int", zip([1, None, None])), ["k"])


def test_single_extreme_value_determines_narrowest_type(spark):
    schema = "a long, b long, c long, d long, blank long, near double, far double, huge double"
    rows = [
        (-128, -129, 32768, -(2**63), None, 0.1, 70000.01, 1e300),
        (127, *[None] * 7),
    ]
    df = make_df(spark, schema, rows)
    downcast_df = downcast(df, infer_narrowest_types(df, df.columns))
    expected_types = "tinyint smallint int bigint tinyint float double double"
    assert [dtype for _, dtype in downcast_df.dtypes] == expected_types.split()
    assert_same_rows(downcast_df, rows, tolerance=1e-7)


def test_profiling_supports_special_column_names_and_complex_types(spark):
    df = make_df(
        spark, "`a.b c` string, tags array<int>", [("", None), (None, None), ("", [1])]
    )
    expected = [
        ("t", "a.b c", 1, "string", 3, 2, 1, 1 / 3, 2),
        ("t", "tags", 2, "array<int>", 3, 1, 2, 2 / 3, 1),
    ]
    assert_same_rows(profiling.profile_columns({"t": df}), expected)
    counts_df = profiling.value_counts(df, ["a.b c"])
    assert_same_rows(counts_df, [("a.b c", "", 2, 1.0), ("a.b c", None, 1, None)])


def test_row_loss_rounds_half_to_even(spark):
    stages = {
        "raw": spark.range(800),
        "first": spark.range(799),
        "second": spark.range(797),
    }
    expected = [
        (0, "raw", 800, 0, 0.0),
        (1, "first", 799, 1, 0.12),
        (2, "second", 797, 2, 0.38),
    ]
    assert_same_rows(profiling.row_loss(stages), expected)
