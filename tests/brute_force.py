"""Brute-force reference implementations of statistics that cannot be expressed in SQL."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd

_normal_cdf = np.vectorize(lambda x: math.erfc(-x / math.sqrt(2)) / 2)


def chi_square(table: pd.DataFrame) -> float:
    """Compute Pearson's chi-square statistic over all cells of a contingency table."""
    expected = np.outer(table.sum(axis=1), table.sum(axis=0)) / table.to_numpy().sum()
    return float(((table.to_numpy() - expected) ** 2 / expected).sum())


def chi_square_at(rho: float, n: int, n_rows: int, n_cols: int) -> float:
    """Compute the chi-square implied by phi-k ``rho`` by integrating the conditional normal."""
    x = np.linspace(-5, 5, n_rows + 1)
    y = np.linspace(-5, 5, n_cols + 1)
    expected = np.outer(np.diff(_normal_cdf(x)), np.diff(_normal_cdf(y)))
    upper_bounds = np.minimum.outer(x[1:], y[1:])
    lower_bounds = np.maximum.outer(x[:-1], y[:-1])
    cell_probs = diagonal_probs = np.maximum(
        _normal_cdf(upper_bounds) - _normal_cdf(lower_bounds), 0
    )
    if rho < 1:
        nodes, weights = np.polynomial.legendre.leggauss(200)
        points = x[:-1, None] + (nodes + 1) * 5 / n_rows
        density = (
            np.exp(-(points**2) / 2) / math.sqrt(2 * math.pi) * weights * 5 / n_rows
        )
        conditional_probs = np.diff(
            _normal_cdf((y - rho * points[..., None]) / math.sqrt(1 - rho**2))
        )
        cell_probs = (density[..., None] * conditional_probs).sum(axis=1)
    phi2, max_phi2 = (
        ((p - expected) ** 2 / expected).sum() for p in (cell_probs, diagonal_probs)
    )
    noise = (n_rows - 1) * (n_cols - 1)
    max_chi2 = n * (min(n_rows, n_cols) - 1)
    return noise + (max_chi2 - noise) * phi2 / max_phi2


def design_matrix(
    df: pd.DataFrame, categorical_cols: list[str], numeric_cols: list[str]
) -> np.ndarray:
    """Build a matrix of an intercept, numeric columns and one-hot categories, including null."""
    dummies = pd.get_dummies(df[categorical_cols].astype(object), dummy_na=True)
    return np.column_stack([np.ones(len(df)), df[numeric_cols], dummies]).astype(float)


def ridge_weights(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit ridge regression with an L2 penalty of 1 on all weights except the intercept."""
    return np.linalg.solve(x.T @ x + _penalty(x), x.T @ y)


def logistic_weights(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Minimize log loss by damped Newton steps, with a 0.5 L2 penalty excluding the intercept."""
    weights = np.zeros(x.shape[1])
    for _ in range(200):
        probs = logistic(x @ weights)
        gradient = x.T @ (probs - y) + _penalty(x) @ weights
        weights -= (
            np.linalg.solve(x.T * (probs * (1 - probs)) @ x + _penalty(x), gradient) / 4
        )
    return weights


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities with the sigmoid function."""
    return 1 / (1 + np.exp(-logits))


def _penalty(x: np.ndarray) -> np.ndarray:
    return np.diag([0.0] + [1.0] * (x.shape[1] - 1))


def exact_rank_test(sample_a: list, sample_b: list) -> tuple[float, Fraction, Fraction]:
    """Return Mann-Whitney U and its upper and lower tails from subset sums of doubled midranks."""
    pooled, n_a = sample_a + sample_b, len(sample_a)
    ranks = [sum(2 * (y < x) + (y == x) for y in pooled) + 1 for x in pooled]
    subset_counts = Counter({(0, 0): 1})
    for rank in ranks:
        subset_counts.update(
            {
                (k + 1, total + rank): n
                for (k, total), n in subset_counts.items()
                if k < n_a
            }
        )
    rank_sum = sum(ranks[:n_a])
    n_subsets = math.comb(len(pooled), n_a)
    n_upper = sum(
        n for (k, total), n in subset_counts.items() if k == n_a and total >= rank_sum
    )
    n_lower = sum(
        n for (k, total), n in subset_counts.items() if k == n_a and total <= rank_sum
    )
    return (
        (rank_sum - n_a * (n_a + 1)) / 2,
        Fraction(n_upper, n_subsets),
        Fraction(n_lower, n_subsets),
    )
