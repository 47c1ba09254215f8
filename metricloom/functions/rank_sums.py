"""Exact null distribution of the Mann-Whitney U statistic, accounting for ties."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from metricloom.functions.columns import ColumnOrName
from metricloom.session import add_package_to_worker_path

_P_VALUES_TYPE = pa.struct([("p_greater", pa.float64()), ("p_less", pa.float64())])


def exact_p_values(counts_a: ColumnOrName, counts_b: ColumnOrName) -> Column:
    """Apply :func:`tail_chances` to array columns, returning a ``(p_greater, p_less)`` struct."""
    add_package_to_worker_path()

    def compute_batch(batch_a: pa.Array, batch_b: pa.Array) -> pa.Array:
        return pa.array(
            list(map(tail_chances, batch_a.to_pylist(), batch_b.to_pylist())),
            _P_VALUES_TYPE,
        )

    return F.arrow_udf(compute_batch, "struct<p_greater double, p_less double>")(
        counts_a, counts_b
    )


def tail_chances(
    counts_a: Sequence[int], counts_b: Sequence[int]
) -> tuple[float, float] | None:
    """Return the exact permutation p-values P(U >= observed) and P(U <= observed).

    The arguments hold each sample's count of every distinct value, in ascending value order.
    Returns None if either sample is empty.

    Uses dynamic programming over the distinct values. Each state maps the number of observations
    assigned to A so far to the probabilities of each partial 2U. Probability mass that can no
    longer cross the observed U is pruned and added to its tail. Probabilities are never subtracted,
    so even tiny tails keep their precision. Time complexity is O(n^4) in the number of values.
    """
    n_a, n_b = sum(counts_a), sum(counts_b)
    if not (n_a and n_b):
        return None
    cum_b = accumulate(counts_b, initial=0)
    observed = sum(
        a * (2 * b_below + b) for a, b, b_below in zip(counts_a, counts_b, cum_b)
    )

    states, n_assigned, upper_tail, lower_tail = {0: (0, np.ones(1))}, 0, 0.0, 0.0
    for n_tied in map(sum, zip(counts_a, counts_b)):
        transitions = defaultdict(list)
        n_combinations = comb(n_a + n_b - n_assigned, n_tied)
        for assigned_a, (offset, probs) in states.items():
            assigned_b = n_assigned - assigned_a
            for k_a in range(
                max(n_tied - (n_b - assigned_b), 0), min(n_tied, n_a - assigned_a) + 1
            ):
                k_b = n_tied - k_a
                weight = (
                    comb(n_a - assigned_a, k_a)
                    * comb(n_b - assigned_b, k_b)
                    / n_combinations
                )
                transitions[assigned_a + k_a].append(
                    (offset + k_a * (2 * assigned_b + k_b), weight, probs)
                )
        states, n_assigned = {}, n_assigned + n_tied
        for assigned_a, components in transitions.items():
            offset, probs = _mix_distributions(components)
            # Each remaining A value outranks at least the B values assigned so far, at most all B.
            max_gain, min_gain = (
                2 * (n_a - assigned_a) * b_below
                for b_below in (n_b, n_assigned - assigned_a)
            )
            start = max(observed - max_gain - offset, 0)
            stop = max(observed - min_gain - offset + 1, 0)
            lower_tail = lower_tail + probs[:start].sum()
            upper_tail = upper_tail + probs[stop:].sum()
            if len(remaining_probs := probs[start:stop]):
                states[assigned_a] = (offset + start, remaining_probs)
    p_equal = sum(probs.sum() for _, probs in states.values())
    return min(float(upper_tail + p_equal), 1.0), min(float(lower_tail + p_equal), 1.0)


def _mix_distributions(
    components: list[tuple[int, float, np.ndarray]],
) -> tuple[int, np.ndarray]:
    """Sum weighted distributions, each given as ``(minimum value, weight, probabilities)``."""
    offset = min(start for start, _, _ in components)
    mixture = np.zeros(
        max(start + len(probs) for start, _, probs in components) - offset
    )
    for start, weight, probs in components:
        mixture[start - offset : start - offset + len(probs)] += weight * probs
    return offset, mixture
