"""Deterministic random draws based on a hash of each row's values.

Unlike ``rand()``, they do not depend on row order or partitioning, so results are reproducible
across file layouts and task retries.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricloom.functions.columns import ColumnOrName, quoted


def row_hash(col_names: Sequence[str], seed: int) -> Column:
    """Compute a seeded 64-bit hash of the columns and their null indicators."""
    columns = [F.col(quoted(name)) for name in col_names]
    hash_inputs = [expr for column in columns for expr in (column, column.isNull())]
    return F.xxhash64(F.lit(seed).cast("bigint"), *hash_inputs)


def uniform_draw(*key_cols: ColumnOrName) -> Column:
    """A number strictly between 0 and 1, fixed by the ``identity`` columns."""
    return (F.shiftrightunsigned(F.xxhash64(*key_cols), 12) + 0.5) / 2.0**52


def poisson_draw(uniform_col: str, mean: float) -> Column:
    """Convert a uniform draw to a Poisson count with the given mean, using the inverse CDF."""
    counts = range(math.ceil(mean + 9 * math.sqrt(mean)) + 10)
    pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in counts)
    cdf = list(accumulate(pmf))
    draw = F.col(quoted(uniform_col))
    count = F.when(draw < cdf[0], 0)
    for k in counts[1:]:
        count = count.when(draw < cdf[k], k)
    return count.otherwise(len(counts))
