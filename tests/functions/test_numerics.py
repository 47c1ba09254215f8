"""Tests for tail probabilities against closed forms, bucketing, sorting and random sampling."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metricloom.functions import columns, draws, tails
from tests.support import evaluate, make_df

STATISTICS = [0.0, 1e-4, 0.3, 1.0, 1.96, 4.0, 30.0]


def test_normal_tail_is_accurate_for_extreme_values(spark):
    scores = [*STATISTICS, -1.0, -50.0]
    expected = [math.erfc(z / math.sqrt(2)) / 2 for z in scores]
    *actual, null_result = evaluate(spark, "double", tails.normal_tail, [*scores, None])
    assert actual == pytest.approx(expected, rel=1e-11, abs=0)
    assert null_result is None


@pytest.mark.parametrize(
    ("df", "closed_form"),
    [
        (1, lambda t: 1 - 2 * math.atan(t) / math.pi),
        (2, lambda t: 1 - t / math.sqrt(2 + t * t)),
        (10**13, lambda t: math.erfc(t / math.sqrt(2))),
    ],
)
def test_t_tails_match_closed_forms(spark, df, closed_form):
    actual = evaluate(
        spark, "double", lambda t: tails.t_two_sided(-t, F.lit(df)), STATISTICS
    )
    assert actual == pytest.approx([closed_form(t) for t in STATISTICS], rel=1e-10)


@pytest.mark.parametrize("df", [1, 3, 500, 9 * 10**7, 10**8 + 10, 2 * 10**8, 10**12])
def test_f_tail_matches_closed_form_for_two_numerator_dof(spark, df):
    actual = evaluate(
        spark, "double", lambda f: tails.f_tail(f, F.lit(2), F.lit(df)), STATISTICS
    )
    expected = [math.exp(-df / 2 * math.log1p(2 * f / df)) for f in STATISTICS]
    assert actual == pytest.approx(expected, rel=1e-11, abs=0)


@pytest.mark.parametrize("df", [9 * 10**7, 10**8 + 10, 2 * 10**8, 10**12])
def test_t_tails_match_asymptotic_expansion_for_large_dof(spark, df):
    def asymptotic_expansion(t):
        density = math.exp(-t * t / 2) / math.sqrt(2 * math.pi)
        return math.erfc(t / math.sqrt(2)) + density * (t + t**3) / (2 * df)

    scores = [*STATISTICS, 1.5, 1.75]
    actual = evaluate(
        spark, "double", lambda t: tails.t_two_sided(t, F.lit(df)), scores
    )
    assert actual == pytest.approx([asymptotic_expansion(t) for t in scores], rel=1e-11)


def test_f_tail_is_half_at_one_for_equal_dof_and_t_tail_is_zero_at_infinity(spark):
    dofs = [1, 7, 1000, 10**7, None]
    *actual, null_result = evaluate(
        spark, "long", lambda df: tails.f_tail(F.lit(1.0), df, df), dofs
    )
    assert actual == pytest.approx([0.5] * 4, rel=1e-8) and null_result is None
    assert evaluate(
        spark, "double", lambda t: tails.t_two_sided(t, F.lit(5)), [math.inf]
    ) == [0]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(allow_nan=False), min_size=30, max_size=100))
def test_log_bucket_is_monotonic(spark, values):
    sorted_values = sorted(
        values + [math.nextafter(v, 0) for v in values] + [-math.inf, 5e-324, math.inf]
    )
    for resolution in (columns.COARSE_BUCKETS, columns.FINE_BUCKETS):
        input_df = make_df(spark, "x double", zip(sorted_values))
        buckets = input_df.select(columns.log_bucket("x", resolution)).collect()
        assert buckets == sorted(buckets)


def test_sort_key_puts_nulls_last_in_every_column(spark):
    expected = [(1, "a"), (1, "b"), (1, None), (2, "a"), (None, "a"), (None, None)]
    input_df = make_df(spark, "n int, s string", reversed(expected))
    assert input_df.orderBy(columns.sort_key("n", "s")).collect() == expected


@pytest.mark.parametrize("mean", [0.05, 1, 40])
def test_poisson_draw_has_expected_mean_and_variance(spark, mean):
    uniform_df = spark.range(200_000).select(draws.uniform_draw("id").alias("u"))
    count = draws.poisson_draw("u", mean)
    moments = uniform_df.agg(F.avg(count), F.var_pop(count)).first()
    assert moments == pytest.approx((mean, mean), rel=0.04)


def test_row_hash_distinguishes_null_positions(spark):
    input_df = make_df(spark, "a string, b string", [("x", None), (None, "x")])
    assert len(set(input_df.select(draws.row_hash(["a", "b"], seed=1)).collect())) == 2
