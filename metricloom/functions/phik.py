"""Convert a contingency table's chi-square statistic to the phi-k correlation coefficient.

Method: Baak, Koopman, Snoek and Klous (2020), "A new correlation coefficient between
categorical, ordinal and interval variables with Pearson characteristics".
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from metricloom.functions.columns import ColumnOrName

# Pickle this module by value so that workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GRID_LIMIT = 5.0
_BISECTION_STEPS = 42
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(96)
_MAX_BLOCK_SIZE = 2**22


def phik(
    chi2: ColumnOrName, n: ColumnOrName, rows: ColumnOrName, cols: ColumnOrName
) -> Column:
    """Compute phi-k for a ``rows`` by ``cols`` contingency table of ``n`` observations.

    Returns null if ``chi2`` is null.
    """
    return F.pandas_udf(_solve_phik_batch, "double")(chi2, n, rows, cols)


def _solve_phik_batch(
    chi2: pd.Series, n: pd.Series, rows: pd.Series, cols: pd.Series
) -> pd.Series:
    return pd.Series(
        [_solve_phik(*stats) for stats in zip(chi2, n, rows, cols)], dtype="float64"
    )


def _solve_phik(chi2: float, n: int, rows: int, cols: int) -> float:
    """Use bisection to find the correlation whose binned bivariate normal matches ``chi2``."""
    if math.isnan(chi2):
        return math.nan
    noise_pedestal = (rows - 1) * (cols - 1)
    chi2_max = n * (min(rows, cols) - 1)
    if chi2 <= noise_pedestal or math.isclose(chi2, noise_pedestal, rel_tol=1e-12):
        return 0.0
    if chi2 >= chi2_max or math.isclose(chi2, chi2_max, rel_tol=1e-12):
        return 1.0

    x, y = (np.linspace(-_GRID_LIMIT, _GRID_LIMIT, size + 1) for size in (rows, cols))
    cdf_x, cdf_y = (
        np.array([math.erfc(-v / math.sqrt(2)) / 2 for v in e]) for e in (x, y)
    )
    expected_probs = np.outer(np.diff(cdf_x), np.diff(cdf_y))

    def divergence(excess_cdf: np.ndarray) -> float:
        return (
            np.diff(np.diff(excess_cdf, axis=0), axis=1) ** 2 / expected_probs
        ).sum()

    max_divergence = divergence(np.minimum.outer(cdf_x, cdf_y) - np.outer(cdf_x, cdf_y))
    target = max_divergence * (chi2 - noise_pedestal) / (chi2_max - noise_pedestal)
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        rho = (low + high) / 2
        low, high = (
            (rho, high) if divergence(_excess_cdf(x, y, rho)) < target else (low, rho)
        )
    return (low + high) / 2


def _excess_cdf(x: np.ndarray, y: np.ndarray, rho: float) -> np.ndarray:
    """Evaluate the bivariate normal CDF on the grid, minus its value under independence.

    Uses Sheppard's integral.
    """
    half_angle = math.asin(rho) / 2
    squares = np.add.outer(x**2, y**2)[..., None] / 2
    products = np.outer(x, y)[..., None]
    excess = np.zeros((len(x), len(y)))
    block_size = max(1, _MAX_BLOCK_SIZE // excess.size)
    for start in range(0, len(_NODES), block_size):
        angles = half_angle * (_NODES[start : start + block_size] + 1)
        integrand = np.exp((products * np.sin(angles) - squares) / np.cos(angles) ** 2)
        excess += integrand @ _WEIGHTS[start : start + block_size]
    return excess * half_angle / (2 * math.pi)
