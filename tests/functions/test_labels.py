"""Tests for flag, band and calendar label expressions."""

from datetime import date

import pytest

from metricloom.functions import columns
from tests.support import assert_maps


def test_flags_are_never_null(spark):
    assert_maps(
        spark,
        "int",
        lambda x: columns.threshold_flag(x, 4),
        {3: 0, 4: 1, 9: 1, None: 0},
    )
    assert_maps(
        spark,
        "string",
        lambda x: columns.equals_flag(x, "a"),
        {"a": 1, "A": 0, None: 0},
    )
    assert_maps(
        spark, "string", lambda x: columns.all_null_flag([x, x]), {"": 0, None: 1}
    )


def test_score_band_assigns_boundary_values_to_upper_band(spark):
    cases = {
        0: "low",
        2.99: "low",
        3: "mid",
        8: "high",
        10: "high",
        10.1: "?",
        -1: "?",
        None: "?",
    }
    labels = ["low", "mid", "high"]
    assert_maps(
        spark,
        "double",
        lambda x: columns.score_band(x, [0, 3, 8, 10], labels, "?"),
        cases,
    )


def test_size_band_returns_null_outside_defined_ranges(spark):
    cases = {
        1: "s",
        5: "s",
        6: None,
        15: None,
        16: "m",
        100: "m",
        101: None,
        None: None,
    }
    assert_maps(
        spark,
        "int",
        lambda x: columns.size_band(x, {"s": (1, 5), "m": (16, 100)}),
        cases,
    )


def test_seasons_start_in_december(spark):
    seasons = (
        ["winter"] * 2 + ["spring"] * 3 + ["summer"] * 3 + ["autumn"] * 3 + ["winter"]
    )
    cases = {date(2024, month, 15): season for month, season in enumerate(seasons, 1)}
    assert_maps(spark, "date", columns.season, cases | {None: None})


def test_weeks_run_from_monday_to_sunday(spark):
    monday, friday, saturday, sunday = (date(2024, 9, day) for day in (2, 6, 7, 8))
    day_types = {
        monday: "weekday",
        friday: "weekday",
        saturday: "weekend",
        sunday: "weekend",
    }
    assert_maps(spark, "date", columns.day_type, day_types | {None: None})
    week_starts = dict.fromkeys(day_types, monday)
    assert_maps(spark, "date", lambda x: columns.period_start(x, "week"), week_starts)


def test_period_start_rejects_unknown_grain():
    with pytest.raises(ValueError, match="fortnight"):
        columns.period_start("x", "fortnight")
