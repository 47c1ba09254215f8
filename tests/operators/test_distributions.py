"""Tests for quantiles and distribution statistics, using NumPy as the reference."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from metricloom.operators import distributions, pinned
from metricloom.operators import quantiles as quantiles_module
from metricloom.operators.quantiles import percentile_levels, quantiles
from tests.support import assert_same_rows, make_df

LEVELS = percentile_levels(0, 25, 50, 99, 100)

RNG = np.random.default_rng(7)
SAMPLES = {
    "skewed": RNG.lognormal(3, 2, 500),
    "signed": RNG.normal(0, 1, 501).round(1),
    "tied": np.append(np.full(300, 100.0), RNG.uniform(99.99, 100.01, 40)),
    "clustered": 1.7e15 + RNG.integers(0, 10_000, 400),
    "single": np.array([-4.0]),
}


@pytest.fixture
def samples(spark):
    rows = [(name, float(x)) for name, values in SAMPLES.items() for x in values]
    edge_case_rows = [
        ("skewed", None),
        ("skewed", math.nan),
        ("blank", None),
        (None, 1.0),
    ]
    return make_df(spark, "`sample name` string, x double", rows + edge_case_rows)


@pytest.mark.parametrize("cell_rows", [quantiles_module.CELL_ROWS, 3])
@pytest.mark.parametrize("broadcast_rows", [pinned.BROADCAST_ROWS, 2])
def test_quantiles_are_exact_on_every_code_path(
    samples, monkeypatch, cell_rows, broadcast_rows
):
    monkeypatch.setattr(quantiles_module, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(pinned, "BROADCAST_ROWS", broadcast_rows)
    expected = [
        (name, "x", len(values), *np.quantile(values, [*LEVELS.values()]))
        for name, values in SAMPLES.items()
    ]
    assert_same_rows(
        quantiles(samples, ["x"], LEVELS, ["sample name"]), expected, tolerance=3e-16
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.floats(-1e12, 1e12), st.integers(1, 5)), min_size=8, max_size=60
    )
)
def test_weights_are_equivalent_to_repeated_rows(spark, rows):
    values = np.repeat(*zip(*rows))
    result_df = quantiles(
        make_df(spark, "x double, w int", rows), ["x"], LEVELS, weight="w"
    )
    assert_same_rows(
        result_df, [("x", len(values), *np.quantile(values, [*LEVELS.values()]))]
    )


def test_rejects_levels_outside_unit_interval(samples):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles(samples, ["x"], {"p": 50})


def test_describe_returns_expected_statistics(spark):
    df = make_df(
        spark, "x int, blank int", [(x, None) for x in (1, 2, 2, 3, 5, 8, 8, 9, 12, 20)]
    )
    expected = [
        ("x", 10, 10, 7.0, math.sqrt(34), 1.0, 2.25, 6.5, 8.75, 20.0),
        ("blank", 10, 0, *[None] * 7),
    ]
    assert_same_rows(distributions.describe(df, ["x", "blank"]), expected)


def test_value_equal_to_iqr_fence_is_not_an_outlier(spark):
    df = make_df(spark, "x int", zip([-9, 4, 10, 11, 12, 13, 14, 20, 21]))
    assert_same_rows(
        distributions.box_stats(df, ["x"]), [("x", 9, 10, 12, 14, 4, 20, 1, 1)]
    )


def test_only_lower_iqr_fence_is_clamped(spark):
    df = make_df(spark, "x int", zip([9, 10, 12, 14, 24]))
    assert_same_rows(
        distributions.iqr_fences(df, ["x"]), [("x", 5, 9, 10, 12, 14, 9, 24, 80)]
    )


def test_histogram_matches_numpy(spark):
    groups = {"gaps": [0, 1, 1, 2, 7, 8], "constant": [3, 3]}
    rows = [(name, x) for name, values in groups.items() for x in values] + [
        ("blank", None)
    ]
    expected = []
    for name, values in groups.items():
        counts, edges = np.histogram(values, bins=4)
        expected += [
            (name, "x", i, edges[i], edges[i + 1], count)
            for i, count in enumerate(counts)
        ]
    result_df = distributions.histogram(
        make_df(spark, "g string, x int", rows), ["x"], 4, ["g"]
    )
    assert_same_rows(result_df, expected)


def test_histogram_excludes_values_outside_span(spark):
    df = make_df(
        spark,
        "g string, x int",
        [*(("in", x) for x in (-1, 0, 5, 10, 11)), ("out", 99)],
    )
    result_df = distributions.histogram(df, ["x"], 2, ["g"], span=(0, 10)).drop(
        "measure", "bin_no"
    )
    expected = [("in", 0, 5, 1), ("in", 5, 10, 2), ("out", 0, 5, 0), ("out", 5, 10, 0)]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("clip", [(-math.inf, math.inf), (0, 2)])
def test_density_matches_reference_gaussian_kde(samples, clip):
    expected = []
    for name in ("skewed", "signed"):
        x = SAMPLES[name]
        bandwidth = x.std(ddof=1) * len(x) ** -0.2
        grid = np.linspace(
            max(clip[0], x.min() - 3 * bandwidth),
            min(clip[1], x.max() + 3 * bandwidth),
            50,
        )
        kernels = np.exp(-(((grid[:, None] - x) / bandwidth) ** 2) / 2) / (
            bandwidth * math.sqrt(2 * math.pi)
        )
        expected += [
            (name, "x", i, grid[i], bandwidth, density)
            for i, density in enumerate(kernels.mean(axis=1))
        ]
    filtered_df = samples.filter(
        "`sample name` IN ('skewed', 'signed', 'single', 'blank')"
    )
    result_df = distributions.density_curves(
        filtered_df, ["x"], ["sample name"], clip, points=50
    )
    assert_same_rows(result_df, expected, tolerance=1e-13)
