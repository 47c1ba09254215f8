"""Test the business reports that accept DataFrame inputs, using hand-written rows."""

import math
from datetime import date, timedelta

import pytest

from metricloom.plans import commerce, conferences, housing
from tests.support import assert_same_rows, make_df

NEW_YEAR = date(2024, 1, 1)


@pytest.fixture
def offers(spark):
    days_and_prices = {
        "north": [(30, 100.0), (0, 300.0), (31, math.nan), (None, 500.0)],
        "south": [(181, 700.0)],
        None: [(91, None)],
    }
    rows = [
        (
            locality,
            price,
            NEW_YEAR,
            None if days is None else NEW_YEAR + timedelta(days),
        )
        for locality, entries in days_and_prices.items()
        for days, price in entries
    ]
    return make_df(
        spark, "locality string, price double, opened_on date, closed_on date", rows
    )


@pytest.fixture
def game(spark):
    players = [(1, "elf"), (2, "elf"), (3, "orc"), (4, None)]
    purchases = [(1, 10.0), (1, 30.0), (3, 0.0), (4, 5.0), (99, 5.0), (None, 5.0)]
    return (
        make_df(spark, "player_id int, race string", players),
        make_df(spark, "player_id int, amount double", purchases),
    )


def test_listing_segments_buckets_by_days_on_market(offers):
    expected = [
        ("north", "month", 2, 0.5, 200, 200),
        ("north", "quarter", 1, 0.25, None, None),
        ("north", "open", 1, 0.25, 500, 500),
        ("south", "longer", 1, 1, 700, 700),
    ]
    assert_same_rows(housing.listing_segments(offers), expected)


def test_months_with_equal_counts_share_a_rank(offers):
    inactive_months = [(month, 0, 0, 2, 5) for month in (3, 5, *range(7, 13))]
    expected = [
        (1, 6, 2, 1, 1),
        *((month, 0, 1, 2, 2) for month in (2, 4, 6)),
        *inactive_months,
    ]
    assert_same_rows(housing.listing_seasonality(offers), expected)


def test_price_seasonality_aggregates_by_opening_and_closing_month(offers):
    expected = [(1, 400, 200), (2, None, None), (4, None, None), (6, None, 700)]
    assert_same_rows(housing.price_seasonality(offers), expected)


def test_localities_are_ranked_by_sell_through_rate(offers):
    expected = [("south", 1, 1, 1, 181, 1), ("north", 4, 3, 0.75, 61 / 3, 2)]
    assert_same_rows(housing.sell_through(offers), expected)


def test_payer_share_counts_distinct_payers(game):
    expected = [("all", 4, 3, 0.75), ("race=elf", 2, 1, 0.5), ("race=orc", 1, 1, 1)]
    assert_same_rows(commerce.payer_share(*game), expected)


def test_spending_by_race_excludes_zero_amount_purchases(game):
    expected = [("elf", 2, 1, 2, 20, 40), ("orc", 1, 0, None, None, None)]
    assert_same_rows(commerce.spending_by_race(*game), expected)


def test_talk_summary_groups_topics_by_name_and_breaks_speaker_ties_by_numeric_id(
    spark,
):
    talks = [
        (1, 10, 20.0, 1),
        (1, 9, None, 2),
        (2, 10, 10.0, 2),
        (2, 9, 6.0, 3),
        (3, None, 4.0, 3),
    ]
    summary_df = conferences.talk_summary(
        make_df(
            spark, "conference int, speaker int, minutes double, topic_id int", talks
        ),
        make_df(
            spark,
            "topic_id int, topic string",
            [(1, "space"), (2, "space"), (3, "art")],
        ),
        k=1,
    )
    expected = [
        ("topic", 1, "space", 3, 2, 15, 1.5),
        ("speaker", 1, "9", 2, 2, 6, 1),
        ("overall", 1, "all", 5, 3, 10, 4 / 3),
    ]
    assert_same_rows(summary_df, expected)


def test_profit_is_income_minus_expense_per_period(spark):
    march, april = date(2024, 3, 31), date(2024, 4, 1)
    entries = [
        (NEW_YEAR, "income", "haircuts", 60.0),
        (march, "income", None, 20.0),
        (march, "expense", "rent", 30.0),
        (march, "expense", "towels", math.nan),
        (april, "expense", "rent", 0.0),
        (None, "income", "haircuts", 99.0),
    ]
    ledger_df = make_df(
        spark, "date date, side string, item string, amount double", entries
    )
    expected = [
        (NEW_YEAR, "income", "haircuts", 60, 0.75, 80, 30, 50),
        (NEW_YEAR, "income", "unknown", 20, 0.25, 80, 30, 50),
        (NEW_YEAR, "expense", "rent", 30, 1, 80, 30, 50),
        (april, "expense", "rent", 0, None, 0, 0, 0),
    ]
    assert_same_rows(commerce.income_expense(ledger_df, "quarter"), expected)
