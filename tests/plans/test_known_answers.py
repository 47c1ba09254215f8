"""Test reports on small hand-written inputs against manually calculated results."""

import math
from datetime import date, datetime, timedelta

import pytest

from metricloom.plans import commerce, conferences, housing, shop, startups, tickets
from metricloom.plans.venues import clean_venues
from metricloom.sources import schemas
from tests.support import assert_same_rows, make_df

JANUARY, FEBRUARY, APRIL = (date(2024, month, 1) for month in (1, 2, 4))


def table(spark, table_spec, columns, rows):
    """Build a DataFrame with the table's schema, leaving columns not listed in `columns` null."""
    records = (dict(zip(columns.split(), row, strict=True)) for row in rows)
    return make_df(
        spark,
        table_spec.schema.toDDL(),
        [[*map(r.get, table_spec.columns)] for r in records],
    )


def test_dashboard_does_not_treat_null_revenue_as_zero(spark):
    orders = [
        ("Omsk", "a", JANUARY, "mobile", "Hall", 100.0, 10.0),
        ("Omsk", "tenge", JANUARY, "desktop", "Yard", None, None),
        ("Omsk", "c", FEBRUARY, "mobile", "Hall", 40.0, 4.0),
        ("Omsk", "c", APRIL, "mobile", "Club", 20.0, -2.0),
        ("Almaty", "tenge", APRIL, "mobile", "Arena", None, None),
    ]
    schema = "city string, customer string, day date, device string, venue string"
    dashboard_df = commerce.dashboard(
        make_df(spark, f"{schema}, amount double, revenue double", orders)
    )
    actual = {row[:5]: row.value for row in dashboard_df.collect()}
    expected = {
        ("daily_activity", "Omsk", JANUARY, None): {"n_orders": 2, "n_users": 2},
        ("monthly_base", "Omsk", JANUARY, None): {
            "n_new": 2,
            "mean_check": 100,
            "revenue_per_customer": 10,
            "n_without_revenue": 1,
        },
        ("monthly_base", "Omsk", APRIL, None): {
            "n_won_back": 1,
            "revenue_per_customer": -2,
        },
        ("monthly_base", "Almaty", APRIL, None): {
            "mean_check": None,
            "revenue_per_customer": None,
        },
        ("retention", "Omsk", FEBRUARY, "2"): {"cohort_size": 1, "retention": 1},
        ("segments", "Omsk", None, "one_time/lapsed"): {
            "lifetime_value": 10,
            "n_customers": 2,
        },
        ("segments", "Omsk", None, "occasional/active"): {"lifetime_value": 2},
        ("segments", "Almaty", None, "one_time/active"): {
            "lifetime_value": None,
            "n_without_revenue": 1,
        },
        ("devices", "Omsk", None, "mobile"): {"n_users": 2, "order_share": 0.75},
        ("top_venues", "Omsk", None, "Hall"): {"revenue": 14, "position": 1},
        ("top_venues", "Omsk", None, "Yard"): {"revenue": None, "position": 3},
        ("top_venues", "Almaty", None, "Arena"): {"revenue": None, "n_orders": 1},
    }
    for key, metrics in expected.items():
        assert {name: actual[*key, name] for name in metrics} == pytest.approx(
            metrics
        ), key


def test_payer_activity_compares_payers_and_non_payers_including_empty_groups(spark):
    players_df = make_df(
        spark, "player_id int, race string", [(1, "elf"), (2, None), (3, None)]
    )
    purchases = [(1, 10.0), (1, 30.0), (2, 8.0), (3, 0.0), (3, math.nan), (99, 5.0)]
    actual_df = commerce.payer_activity(
        players_df,
        make_df(spark, "player_id int", zip([1, 1, None])),
        make_df(spark, "player_id int, amount double", purchases),
    )
    expected = [
        ("all", "payer", 1, 1, 2, 1, 2, 40, 40, 5),
        ("all", "non_payer", 2, 1, 1, 0.5, 1, 8, 8, 0.2),
        ("race=elf", "payer", 1, 1, 2, 1, 2, 40, 40, None),
        ("race=elf", "non_payer", 0, 0, 0, None, None, None, None, None),
    ]
    assert_same_rows(actual_df, expected)


def test_each_ticket_cleaning_stage_drops_expected_orders(spark):
    columns = "order_id user_id currency_code revenue tickets_count service_name created_ts_msk"
    rows = [
        (1, "kept", "rub", 10.0, 1, "first"),
        (2, "kept", "rub", 10.0, 1, "first"),
        (3, "kept", "rub", 10.0, 1, "second"),
        (4, "kept in tenge", "kzt", 5000.0, 2, "first"),
        (5, "many tickets", "rub", 10.0, 40, "first"),
        (6, "refund", "rub", -1.0, 1, "first"),
        (7, "dearest", "rub", 900.0, 1, "first"),
        (8, "dearest in tenge", "kzt", 9000.0, 1, "first"),
        (9, "stray", "RUB", 10.0, 1, "first"),
    ]
    orders = [(*row, datetime(2024, 9, 1)) for row in rows]
    result = tickets.clean_ticket_orders(
        table(spark, schemas.TICKET_ORDERS, columns, orders)
    )
    assert_same_rows(result.bookings.select("order_id"), [(1,), (4,)])
    assert_same_rows(
        result.row_loss().select("stage_no", "n_rows"), enumerate([9, 5, 4, 3, 2])
    )


def test_venue_deduplication_keeps_first_record_and_its_price(spark):
    hours_24_7 = "ежедневно, круглосуточно"
    rows = [
        ("b", "КАФЕ", "Арбат", None),
        ("a", "Кафе", "арбат", hours_24_7),
        ("c", "Бар", None, ""),
    ]
    venues_df = table(spark, schemas.VENUES, "id name address hours", rows)
    prices_df = table(
        spark, schemas.VENUE_PRICES, "id price", [("a", "низкие"), ("b", "высокие")]
    )
    cleaned_df = clean_venues(venues_df, prices_df).select(
        "id", "name", "price", "seats", "is_24_7"
    )
    assert_same_rows(
        cleaned_df, [("a", "кафе", "низкие", -1, 1), ("c", "бар", "", -1, 0)]
    )


def test_reconcile_funding_reports_each_status(spark):
    columns = (
        "company_id funding_rounds funding_total round_company_id funding_round_id"
    )
    rows = [
        *[(1, 2, 30.4, 1, 10, 10.0)] * 2,
        (1, 2, 30.4, 1, 11, 20.0),
        (2, 1, 5.0, None, None, None),
        (3, 1, 5.0, 3, 30, None),
        (4, 1, 5.0, 4, 40, 6.0),
        (None, None, None, 5, None, 7.0),
    ]
    company_rounds_df = table(
        spark, schemas.COMPANY_ROUNDS, f"{columns} raised_amount", rows
    )
    expected = [
        (1, 2, 30.4, 2, 30, "agrees"),
        (2, 1, 5, 0, 0, "count_differs"),
        (3, 1, 5, 1, 0, "incomplete"),
        (4, 1, 5, 1, 6, "total_differs"),
        (5, None, None, 0, 0, "no_company"),
    ]
    assert_same_rows(startups.reconcile_funding(company_rounds_df), expected)


def test_prior_funding_counts_only_rounds_before_acquisition_date(spark):
    rounds = [
        (10, "2010-01-01"),
        (10, "2010-01-01"),
        (11, "2011-01-01"),
        (12, "2009-02-30"),
    ]
    columns = "company_id round_company_id funding_round_id funded_at"
    company_rounds_df = table(
        spark, schemas.COMPANY_ROUNDS, columns, [(1, 1, *row) for row in rounds]
    )
    acquisitions = [
        (1, "2011-01-01", 10.0),
        (1, "2010-06-01", 1.0),
        (1, "2011-01-02", 0.0),
    ]
    acquisitions += [(1, "2012", 99.0), (2, "2012-01-01", 99.0)]
    acquisitions_df = table(
        spark,
        schemas.ACQUISITIONS,
        "acquired_company_id acquired_at price_amount",
        acquisitions,
    )
    expected = [
        ("unknown", 1, 2, 1, 10, 10, None),
        ("unknown", 2, 1, 0, None, None, None),
    ]
    assert_same_rows(
        startups.price_by_prior_funding(company_rounds_df, acquisitions_df), expected
    )


def test_sales_metrics_use_only_valid_values_from_sold_listings(spark):
    homes = [
        ("дом", 10, 100.0, 10.0),
        ("дом", 30, 300.0, 0.0),
        ("дом", None, 900.0, 90.0),
    ]
    homes += [("дом", -1, 900.0, 90.0), (None, None, 50.0, 5.0)]
    rows = [
        (
            "Луга",
            property_type,
            JANUARY,
            None if days is None else JANUARY + timedelta(days),
            price,
            area,
        )
        for property_type, days, price, area in homes
    ]
    columns = "locality property_type opened_on closed_on price area"
    listings_df = housing.clean_listings(table(spark, schemas.LISTINGS, columns, rows))
    expected = [
        ("Луга", "дом", -1, 3, 2, 2 / 3, 1, 1, 20, 200, 10, 10),
        ("Луга", "unknown", -1, 1, 0, 0, 0, 2, None, None, None, None),
    ]
    assert_same_rows(housing.sales_by_property_type(listings_df), expected)


def test_audience_reactions_ignores_missing_values_per_metric(spark):
    columns = "topic speaker_id duration_seconds views applause_count laughter_count"
    rows = [
        ("art", 1, 120, 10, 2, 4),
        ("art", 2, 600, 10, -1, 0),
        (None, 3, 0, -5, 1, 1),
    ]
    talks_df = conferences.clean_talks(table(spark, schemas.TALKS, columns, rows))
    expected = [
        ("topic", "art", 2, 20, 10, 2, 2, 3, 1),
        ("speaker", "1", 1, 10, 10, 2, 4, 3, 1),
        ("speaker", "2", 1, 10, 10, None, 0, None, 1),
        ("speaker", "3", 1, 0, None, 1, 1, None, 3),
    ]
    assert_same_rows(conferences.audience_reactions(talks_df), expected)


def test_length_distribution_uses_five_minute_buckets_for_all_durations(spark):
    talks_df = table(
        spark, schemas.TALKS, "duration_seconds", zip([299, 300, 3600, 148 * 60, 0])
    )
    buckets_df = conferences.length_distribution(conferences.clean_talks(talks_df))
    assert_same_rows(
        buckets_df.select("from_minutes", "n_talks"),
        [(0, 1), (5, 1), (60, 1), (145, 1)],
    )


def test_duration_segments_seasons_and_competing_listings(spark):
    rows = [
        (1, "city", "Omsk", 100.0, 10.0, 1, JANUARY, JANUARY + timedelta(30)),
        (2, "city", "Omsk", 300.0, 20.0, 3, JANUARY, FEBRUARY),
        (3, "city", "Omsk", -1.0, 40.0, None, FEBRUARY, APRIL),
        (4, "city", "Tara", 500.0, 0.0, 2, APRIL, None),
        (5, "city", "Omsk", 900.0, 9.0, 2, FEBRUARY, JANUARY),
    ]
    columns = "listing_id zone locality price area rooms opened_on closed_on"
    listings_df = housing.clean_listings(table(spark, schemas.LISTINGS, columns, rows))
    expected_segments = [
        ("month", 1, 100, 10, 10, 1, 0.25),
        ("quarter", 2, 300, 15, 30, 3, 0.5),
        ("open", 1, 500, None, None, 2, 0.25),
    ]
    assert_same_rows(
        housing.duration_segments(listings_df).drop("zone"), expected_segments
    )
    expected_months = [
        ("opened", 1, 2, 12.5, 15),
        ("opened", 2, 1, None, 40),
        ("opened", 4, 1, None, None),
    ]
    expected_months += [
        ("closed", 1, 1, 10, 10),
        ("closed", 2, 1, 15, 20),
        ("closed", 4, 1, None, 40),
    ]
    assert_same_rows(housing.seasons(listings_df).drop("zone"), expected_months)
    expected_competitors = [
        (1, 1, 1, 300, 1 / 3),
        (2, 1, 1, 100, 3),
        (3, 1, 1, 300, None),
        (4, 0, 0, None, None),
    ]
    assert_same_rows(
        housing.competing_listings(listings_df).drop("locality", "opened_on"),
        expected_competitors,
    )


def test_with_latest_rate_uses_rate_as_of_order_date(spark):
    quotes = [(FEBRUARY, 100, 20.0, "kzt"), (APRIL + timedelta(1), 10, 3.0, "kzt")]
    rates_df = make_df(spark, schemas.EXCHANGE_RATES.schema.toDDL(), quotes)
    orders = [
        (JANUARY, "kzt"),
        (FEBRUARY, "kzt"),
        (APRIL, "kzt"),
        (APRIL, "rub"),
        (APRIL, "KZT"),
    ]
    schema = "order_id long, created_dt_msk date, currency_code string, revenue double"
    orders_df = make_df(
        spark, schema, [(n, *order, 50.0) for n, order in enumerate(orders)]
    )
    actual = sorted(tickets.with_latest_rate(orders_df, rates_df).collect())
    expected = [(None, None), (0, 10), (60, 10), (None, 50), (None, None)]
    assert [(row.rate_age_days, row.revenue_rub) for row in actual] == expected


def test_rejects_dashboard_with_mismatched_region_totals(spark):
    schema = "category string, month_start date, revenue double, magnitude double"
    purchases_df = make_df(
        spark, schema, [(None, APRIL, 10.0, 30.0), ("tea", APRIL, 10.0, 30.0)]
    )
    dashboard_rows = [
        ("total", APRIL, 10.0),
        ("region", APRIL, 4.0),
        ("region", APRIL, 5.99),
    ]
    dashboard_df = make_df(
        spark, "breakdown string, month_start date, revenue double", dashboard_rows
    )
    with pytest.raises(shop.TotalsMismatchError, match="region"):
        shop.require_matching_totals(dashboard_df, purchases_df)
