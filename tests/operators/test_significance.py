"""Verify hypothesis tests and experiment checks against reference values and pairwise counts."""

import math

import numpy as np
import pytest

from metricloom.operators import experiments, significance
from tests.support import NO_COALESCE_SETTINGS, assert_same_rows, configured, make_df

ARMS = experiments.Arms("arm")
A = [1, 2, 2, 3, 5, 8, 8, 9, 12, 20]
B = [0, 1, 1, 2, 3, 3, 4, 5, 6]


def make_two_sample_df(spark, a, b):
    rows = [("A", float(x)) for x in a] + [("B", float(x)) for x in b]
    return make_df(
        spark,
        "arm string, x double",
        [*rows, ("A", None), ("B", math.nan), (None, 1.0)],
    )


def test_t_tests_match_reference_values(spark):
    result_df = significance.t_tests(
        make_two_sample_df(spark, A, B), "arm", "x", ARMS.labels
    )
    expected = [("student", 2.062231, 17, False), ("welch", 2.155129, 11.259334, False)]
    assert_same_rows(
        result_df.select("test_used", "t", "df", "reject"), expected, tolerance=1e-6
    )


def test_t_statistic_is_null_for_constant_samples_regardless_of_partitioning(spark):
    with configured(spark, NO_COALESCE_SETTINGS):
        samples_df = make_two_sample_df(spark, [0.1] * 49, [0.7] * 23)
        result_df = significance.t_tests(samples_df, "arm", "x", ARMS.labels)
        assert (
            result_df.select("t", "df", "p_value", "reject").collect()
            == [(None,) * 4] * 2
        )


def test_levene_matches_reference_values(spark):
    result_df = significance.levene_test(
        make_two_sample_df(spark, A, B), "arm", "x"
    ).drop("p_value")
    assert_same_rows(result_df, [(19, 2, 5.207128, True)], tolerance=1e-6)


def test_mann_whitney_matches_reference_values(spark):
    df = make_two_sample_df(spark, A, B)
    result_df = significance.mann_whitney(
        df, "arm", ["x"], ARMS.labels, alternative="greater"
    )
    actual_df = result_df.select("u", "z_greater", "p_value", "p_two_sided", "reject")
    assert_same_rows(
        actual_df, [(66.5, 1.725269, 0.042239, 0.084479, True)], tolerance=1e-6
    )


def test_u_statistic_matches_pairwise_count_across_magnitudes(spark):
    rng = np.random.default_rng(3)
    a, b = (
        np.concatenate(
            [rng.normal(0, 5, n).round(), rng.normal(1e3, 0.1, n), 1e15 + np.arange(n)]
        )
        for n in (80, 50)
    )
    expected_u = (np.sign(np.subtract.outer(a, b)) + 1).sum() / 2
    result_df = significance.mann_whitney(
        make_two_sample_df(spark, a, b), "arm", ["x"], ARMS.labels
    )
    assert result_df.select("n_a", "n_b", "u").collect() == [(240, 150, expected_u)]


@pytest.mark.parametrize(("a", "b", "u"), [([4, 4], [4], 1.0), ([1, 2], [], 0.0)])
def test_mann_whitney_p_value_is_null_for_all_ties_or_empty_sample(spark, a, b, u):
    result_df = significance.mann_whitney(
        make_two_sample_df(spark, a, b), "arm", ["x"], ARMS.labels
    )
    assert result_df.select("u", "p_value", "reject").collect() == [(u, None, None)]


def test_plan_experiment_returns_reference_sample_size_and_nulls_for_infeasible_effects(
    spark,
):
    history_df = spark.range(200).selectExpr(
        "id % 100 AS user", "id DIV 100 AS day", "1 AS good"
    )
    plan_df = experiments.plan_experiment(history_df, "good", "user", "day", [3])
    expected = [
        ("standardized", 3, 1, 17441.955, 17442, 100, 175, 349),
        ("absolute", 3, 1, None, None, 100, None, None),
        ("relative", 3, 1, None, None, 100, None, None),
    ]
    assert_same_rows(plan_df, expected, tolerance=1e-7)


def test_arm_split_detects_users_assigned_to_both_arms(spark):
    users = (
        [("A", n) for n in range(1477)]
        + [("B", n) for n in range(1474, 2940)]
        + [("C", 1)]
    )
    split_df = experiments.arm_split(
        make_df(spark, "arm string, user int", users * 2), ARMS, "user"
    )
    assert_same_rows(split_df, [(1477, 1466, 3, 1100 / 1477)])


def test_traffic_check_selects_t_test_per_segment(spark):
    segments = {
        "unequal spread": ([n + 1 for n in A], [n + 1 for n in B]),
        "starved arm": ([20, 21, 23, 26], [10, 11, 13, 16]),
        "one day": ([5], [5, 6]),
    }
    rows = [
        (name, arm, day, session)
        for name, samples in segments.items()
        for arm, counts in zip("AB", samples)
        for day, n in enumerate(counts)
        for session in range(n)
    ]
    sessions_df = make_df(spark, "g string, arm string, day int, session int", rows)
    checks_df = experiments.traffic_check(sessions_df, ARMS, "day", "session", by=["g"])
    expected = [
        ("unequal spread", 5.207128, "welch", False),
        ("starved arm", 0, "student", True),
        ("one day", None, None, None),
    ]
    assert_same_rows(
        checks_df.select("g", "levene_w", "test_used", "reject"), expected, 1e-6
    )


def test_swapping_arms_negates_lift_and_z(spark):
    df = make_df(
        spark, "arm string, good int", zip("A" * 50 + "B" * 50, [0] * 30 + [1] * 70)
    )
    z = 0.6 / math.sqrt(0.7 * 0.3 * 2 / 50)
    for arms, sign in ((ARMS, 1), (experiments.Arms("arm", "B", "A"), -1)):
        result_df = experiments.proportion_test(df, arms, "good").select(
            "lift", "z", "p_value"
        )
        assert result_df.first() == pytest.approx(
            (sign * 0.6, -sign * z, math.erfc(z / math.sqrt(2)))
        )


def test_repeated_sessions_do_not_inflate_user_level_significance(spark):
    users = [
        ("A" if n < 20 else "B", n, int(n % 20 < (8 if n < 20 else 12)))
        for n in range(40)
    ]
    crossover_rows = [("A", 99, 0), ("B", 99, 1)]
    df = make_df(spark, "arm string, user int, good int", users * 25 + crossover_rows)
    assert experiments.proportion_test(df, ARMS, "good").first().reject
    result_df = experiments.user_level_test(df, ARMS, "good", "user").drop(
        "z", "p_value"
    )
    assert_same_rows(
        result_df, [(20, 20, 0.4, 0.6, 0.2, math.sqrt(2 * 0.24 / 19), False)]
    )


def test_fdr_control_rejects_all_hypotheses_up_to_largest_significant_p_value(spark):
    expected = [(0.02, True), (0.03, True), (0.035, True), (0.9, False), (None, None)]
    p_values_df = make_df(spark, "p_value double", [row[:1] for row in expected])
    assert_same_rows(significance.control_false_discoveries(p_values_df), expected)
    nonsignificant_df = make_df(spark, "p_value double", zip([0.04, 0.9]))
    assert_same_rows(
        significance.control_false_discoveries(nonsignificant_df),
        [(0.04, False), (0.9, False)],
    )
