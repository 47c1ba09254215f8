"""Test the exact Mann-Whitney U test against brute-force enumeration of all group assignments."""

import math
import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metricloom.functions.rank_sums import tail_chances
from metricloom.operators.significance import mann_whitney
from tests.support import assert_same_rows, make_df

SCHEMA = "segment int, arm string, x int"
SAMPLES = st.lists(st.integers(0, 6), min_size=1, max_size=6)


def brute_force_rank_test(sample_a, sample_b):
    def u_statistic(indices):
        others = [y for n, y in enumerate(pooled) if n not in indices]
        return sum(
            (pooled[n] > y) + (pooled[n] == y) / 2 for n in indices for y in others
        )

    pooled = sample_a + sample_b
    observed, *_ = u_values = [
        u_statistic(indices)
        for indices in combinations(range(len(pooled)), len(sample_a))
    ]
    n_upper = sum(x >= observed for x in u_values)
    n_lower = sum(x <= observed for x in u_values)
    return observed, n_upper / len(u_values), n_lower / len(u_values)


def run_rank_tests(spark, rows, **options):
    df = make_df(spark, SCHEMA, rows)
    return mann_whitney(df, "arm", ["x"], ("a", "b"), ["segment"], **options)


@settings(deadline=None, derandomize=True, database=None)
@given(SAMPLES, SAMPLES)
def test_tail_probabilities_match_brute_force_with_ties(sample_a, sample_b):
    values = sorted({*sample_a, *sample_b})
    counts = (
        [sample.count(value) for value in values] for sample in (sample_a, sample_b)
    )
    assert tail_chances(*counts) == pytest.approx(
        brute_force_rank_test(sample_a, sample_b)[1:], rel=1e-12
    )


def test_small_tail_probability_retains_precision():
    p_greater, p_less = tail_chances([0] * 150 + [1] * 150, [1] * 150 + [0] * 150)
    assert p_greater * math.comb(300, 150) == pytest.approx(
        1
    ) and p_less == pytest.approx(1)


def test_exact_method_matches_brute_force_per_segment(spark):
    rng, rows, expected = random.Random(1), [], []
    for segment in range(40):
        sample_a, sample_b = (
            rng.choices(range(segment + 1), k=rng.randint(1, 5)) for _ in "ab"
        )
        rows += [(segment, "a", x) for x in sample_a] + [
            (segment, "b", x) for x in [*sample_b, None]
        ]
        expected.append((segment, *brute_force_rank_test(sample_a, sample_b)))
    result_df = run_rank_tests(
        spark, [*rows, (-1, "b", 3), (-1, "c", 1)], method="exact"
    )
    actual_df = result_df.select("segment", "u", "p_greater", "p_less")
    assert_same_rows(actual_df, [*expected, (-1, 0, None, None)])


def test_p_value_equal_to_alpha_does_not_reject(spark):
    rows = [(0, arm, x) for x, arm in enumerate("bbbaaa")]
    (result,) = run_rank_tests(
        spark, rows, method="exact", alternative="greater"
    ).collect()
    assert result.p_value == pytest.approx(0.05) and not result.reject


def test_large_segment_stays_exact_and_is_close_to_normal_approximation(spark):
    rng = random.Random(2)
    rows = [
        (0, arm, 50 if n % 3 == 0 else rng.randrange(100))
        for n, arm in enumerate("ab" * 90)
    ]
    exact, normal = (
        run_rank_tests(spark, rows, method=name).first() for name in ("exact", "normal")
    )
    assert exact.u == normal.u and 0 < abs(exact.p_value - normal.p_value) < 0.005
