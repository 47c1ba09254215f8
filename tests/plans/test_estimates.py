"""Test queries with no SQL equivalent against brute-force results or their stated error bounds."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from metricloom.plans import experiment, games, readers, startups, tickets, venues
from metricloom.plans.experiment_sql import (
    ENROLLED_SESSIONS,
    GOOD_SESSION_FLAG,
    RATE_COLUMNS,
)
from metricloom.plans.readers_sql import DISTINCT_READERS
from metricloom.plans.startups_sql import STARTUP_COMPANIES_SPLIT
from metricloom.plans.venues_sql import MARKET_CONCLUSIONS, VENUES_CLEAN
from tests import brute_force
from tests.support import assert_matches_sql, assert_same_rows, connect, select

VENUE_FEATURES = [
    "category",
    "chain",
    "district",
    "is_24_7",
    "price",
    "rating",
    "seats",
]


@pytest.fixture(params=["sample_dir", "hostile_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def table(data_dir: str, sql: str) -> pd.DataFrame:
    with connect(data_dir) as connection:
        return connection.sql(sql).df()


def binned_venues(data_dir: str) -> pd.DataFrame:
    pdf = table(data_dir, f"FROM ({VENUES_CLEAN}) WHERE seats <> -1 AND price <> ''")
    pdf["exact_rating"] = pdf["rating"]
    for column in ("rating", "seats"):
        min_value = pdf[column].min()
        value_range = pdf[column].max() - pdf[column].min()
        bin_index = np.floor(10 * (pdf[column] - min_value) / (value_range or 1) + 1e-9)
        pdf[column] = bin_index.clip(upper=9).astype("Int64")
    return pdf


def test_experiment_exact_rank_tests(spark, data_dir):
    daily_sql = f"""SELECT region, device, test_group, sum({GOOD_SESSION_FLAG}), count(*) FROM {ENROLLED_SESSIONS}
        WHERE region NOTNULL AND device NOTNULL GROUP BY region, device, test_group, session_date"""
    samples = defaultdict(lambda: {"A": [], "B": []})
    expected = []
    for region, device, arm, n_good, n_rows in select(data_dir, daily_sql):
        samples[region, device][arm].append(Fraction(n_good, n_rows))
    for segment, arms in samples.items():
        u, *tail_probs = brute_force.exact_rank_test(arms["B"], arms["A"])
        p_two_sided = min(2 * min(tail_probs), 1)
        outcome = [
            *map(float, (*tail_probs, p_two_sided)),
            p_two_sided < Fraction(1, 20),
        ]
        sizes = len(arms["A"]), len(arms["B"])
        expected.append((*segment, *sizes, u, *(outcome if all(sizes) else [None] * 4)))
    assert_same_rows(experiment.experiment_exact_rank_tests(spark, data_dir), expected)


def test_venue_phik_matrix(spark, data_dir):
    pdf = binned_venues(data_dir)
    actual = sorted(venues.venue_phik_matrix(spark, data_dir).collect())
    assert [pair[:2] for pair in actual] == list(combinations(VENUE_FEATURES, 2))
    for col_a, col_b, n, r, k, chi2, phik in actual:
        crosstab = pd.crosstab(pdf[col_a], pdf[col_b])
        assert (n, r, k) == (crosstab.to_numpy().sum(), *crosstab.shape)
        if min(r, k) < 2:
            assert (chi2, phik) == (None, None)
        else:
            assert chi2 == pytest.approx(
                brute_force.chi_square(crosstab), rel=1e-9, abs=1e-9
            )
            implied_chi2 = brute_force.chi_square_at(phik, n, r, k)
            assert implied_chi2 == pytest.approx(max(chi2, (r - 1) * (k - 1)))


def test_venue_rating_drivers(spark, data_dir):
    rated_pdf = binned_venues(data_dir).dropna(subset="rating")
    districts = rated_pdf["district"].astype("string")
    rated_pdf["district"] = districts.str.replace("административный округ", "АО")
    correlations = {
        (pair.col_b if pair.col_a == "rating" else pair.col_a): pair.phik
        for pair in venues.venue_phik_matrix(spark, data_dir).collect()
        if "rating" in pair[:2]
    }
    ranked_features = sorted(
        correlations,
        key=lambda f: (correlations[f] is None, -(correlations[f] or 0), f),
    )
    overall_mean = rated_pdf["exact_rating"].mean()
    expected = [
        (
            feature,
            str(level),
            rank,
            correlations[feature],
            len(ratings),
            ratings.mean(),
            overall_mean,
        )
        for rank, feature in enumerate(ranked_features, 1)
        for level, ratings in rated_pdf.groupby(feature)["exact_rating"]
    ]
    assert_same_rows(venues.venue_rating_drivers(spark, data_dir), expected)


def test_venue_market_study(spark, data_dir):
    conclusions_df = venues.venue_market_study(spark, data_dir)
    assert_matches_sql(
        conclusions_df.drop("strongest_driver"), data_dir, MARKET_CONCLUSIONS
    )
    top_driver = (
        venues.venue_rating_drivers(spark, data_dir).where("feature_rank = 1").first()
    )
    assert conclusions_df.first().strongest_driver == (
        top_driver.feature if top_driver else None
    )


def test_venue_rating_model(spark, data_dir):
    pdf = table(data_dir, VENUES_CLEAN)
    expected = []
    if len(pdf):
        features = ["category", "district", "price", "chain", "is_24_7"]
        x = brute_force.design_matrix(pdf, features, [])
        has_rating = pdf["rating"].notna()
        expected = zip(
            pdf["id"],
            x @ brute_force.ridge_weights(x[has_rating], pdf["rating"][has_rating]),
        )
    assert_same_rows(
        venues.venue_rating_model(spark, data_dir).drop("rating"), expected
    )


def test_startup_acquisition_model(spark, data_dir):
    pdf = table(data_dir, STARTUP_COMPANIES_SPLIT)
    expected = []
    if len(pdf):
        numeric_cols = ["funding_total", "funding_rounds", "milestones"]
        pdf[numeric_cols] = np.log1p(
            pdf[numeric_cols].astype(float).fillna(0).clip(lower=0)
        )
        x = brute_force.design_matrix(pdf, ["category_code"], numeric_cols)
        is_labeled = pdf["status"].isin(["acquired", "closed"])
        is_acquired = pdf["status"] == "acquired"
        weights = brute_force.logistic_weights(
            x[is_labeled], is_acquired[is_labeled].to_numpy(float)
        )
        pdf["chance"] = brute_force.logistic(x @ weights)
        scored_pdf = pdf.loc[
            pdf["status"] == "operating", ["company_id", "category_code", "chance"]
        ]
        expected = (
            scored_pdf.astype(object)
            .where(scored_pdf.notna(), None)
            .itertuples(index=False)
        )
    assert_same_rows(startups.startup_acquisition_model(spark, data_dir), expected)


def test_experiment_bootstrap_interval(spark, data_dir):
    users_pdf = table(
        data_dir, f"SELECT {RATE_COLUMNS} FROM {ENROLLED_SESSIONS} GROUP BY user_id"
    )
    (actual,) = experiment.experiment_bootstrap_interval(spark, data_dir).collect()
    if users_pdf.empty:
        assert actual == (0, None, None, None, None)
        return
    n_sessions = users_pdf[["n_a", "n_b"]].to_numpy()
    n_good = users_pdf[["good_a", "good_b"]].to_numpy()
    rates = n_good.sum(axis=0) / n_sessions.sum(axis=0)
    lift = rates[1] - rates[0]
    margin = 1.96 * actual.std_error
    assert (actual.n_users, actual.lift) == pytest.approx((len(users_pdf), lift))
    assert (actual.ci_low, actual.ci_high) == pytest.approx(
        (lift - margin, lift + margin)
    )

    weights = np.random.default_rng(0).multinomial(
        len(users_pdf), [1 / len(users_pdf)] * len(users_pdf), 4000
    )
    resampled_lifts = np.diff((weights @ n_good) / (weights @ n_sessions))
    assert actual.std_error == pytest.approx(resampled_lifts.std(), rel=0.1)
    if (n_sessions > 0).sum(axis=0).min() >= 100:
        influence = np.diff((n_good - rates * n_sessions) / n_sessions.sum(axis=0))
        assert actual.std_error == pytest.approx(np.linalg.norm(influence), rel=0.2)


def test_reader_resampled_means(spark, data_dir):
    hours = table(data_dir, DISTINCT_READERS)["hours"].dropna()
    samples_pdf = readers.reader_resampled_means(spark, data_dir).toPandas()
    expected_size = len(hours) / 100
    assert sorted(samples_pdf["replicate"]) == list(range(1, 101))
    assert (
        (samples_pdf["n_drawn"] - expected_size).abs()
        <= 6 * math.sqrt(expected_size) + 3
    ).all()
    assert (samples_pdf["sample_mean"].isna() == (samples_pdf["n_drawn"] == 0)).all()
    if hours.empty:
        assert samples_pdf["full_mean"].isna().all()
        return
    assert list(samples_pdf["full_mean"]) == pytest.approx([hours.mean()] * 100)
    assert samples_pdf["sample_mean"].dropna().between(hours.min(), hours.max()).all()
    total_draws = samples_pdf["n_drawn"].sum()
    pooled_mean = (
        samples_pdf["n_drawn"] * samples_pdf["sample_mean"]
    ).sum() / total_draws
    assert abs(pooled_mean - hours.mean()) <= 6 * hours.std() / math.sqrt(total_draws)


def test_games_random_sample(spark, data_dir):
    population = Counter(select(data_dir, "FROM games"))
    sample = games.games_random_sample(spark, data_dir).collect()
    assert (
        sorted(row.draw_no for row in sample) == [1, 2, 3, 4, 5][: population.total()]
    )
    assert Counter(row[1:] for row in sample) <= population


def test_approx_active_users(spark, data_dir):
    expected = select(
        data_dir,
        """SELECT grain, date_trunc(grain, created_dt_msk)::DATE, count(*), count(DISTINCT user_id)
           FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ticket_orders)
           GROUP BY 1, 2
           UNION ALL SELECT 'all', min(created_dt_msk), count(*), count(DISTINCT user_id)
           FROM ticket_orders HAVING count(*) > 0""",
    )
    actual = tickets.approx_active_users(spark, data_dir).collect()
    for row, expected_row in zip(sorted(actual), sorted(expected), strict=True):
        assert row[:3] == expected_row[:3]
        assert row.approx_users == pytest.approx(expected_row[3], rel=0.05, abs=2)


def test_approx_revenue_quantiles(spark, data_dir):
    columns = "currency_code, service_name, revenue"
    orders_pdf = table(data_dir, f"SELECT {columns} FROM ticket_orders").dropna()
    groups = dict(
        iter(orders_pdf.groupby(["currency_code", "service_name"])["revenue"])
    )
    actual = sorted(tickets.approx_revenue_quantiles(spark, data_dir).collect())
    assert [row[:3] for row in actual] == [
        (*key, p) for key in groups for p in (25, 50, 75, 95, 99)
    ]
    for currency, partner, percentile, n, estimate in actual:
        values = groups[currency, partner]
        assert n == len(values) and estimate in values.to_numpy()
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * n + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * n - 1


def test_approx_partner_buyer_overlap(spark, data_dir):
    orders_pdf = table(data_dir, "SELECT service_name, user_id FROM ticket_orders")
    buyers = {
        name: set(ids) for name, ids in orders_pdf.groupby("service_name")["user_id"]
    }
    actual = sorted(tickets.approx_partner_buyer_overlap(spark, data_dir).collect())
    assert [row[:2] for row in actual] == list(combinations(sorted(buyers), 2))
    for a, b, size_a, size_b, overlap in actual:
        assert (size_a, size_b) == pytest.approx(
            (len(buyers[a]), len(buyers[b])), rel=0.05, abs=2
        )
        assert (
            abs(overlap - len(buyers[a] & buyers[b]))
            <= 0.03 * len(buyers[a] | buyers[b]) + 2
        )
