"""Tail probabilities for test statistics.

Spark SQL has no error, beta or gamma function, but it ships Apache Commons Math and can call it
with ``reflect``. That keeps p-values inside the JVM at full precision. Reflection is slow, so
these expressions are intended for aggregated rows. They return null if any argument is null.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricloom.functions.columns import ColumnOrName, as_column

# Base number of continued fraction terms. More are added in proportion to the square root of the
# smaller degrees of freedom.
_CONTINUED_FRACTION_TERMS = 200


def normal_tail(z: ColumnOrName) -> Column:
    """Return the probability that a standard normal variable exceeds ``z``."""
    return _special("Erf", "erfc", as_column(z) / math.sqrt(2)) / 2


def f_tail(
    f: ColumnOrName, df_between: ColumnOrName, df_within: ColumnOrName
) -> Column:
    """Return the F distribution's upper tail at ``f``, equally precise for any degrees of freedom.

    This is an incomplete beta function of x. For large samples x is so close to 1 that 1 - x
    suffers catastrophic cancellation, so x and 1 - x are each computed directly from the odds.
    """
    a = as_column(df_between).cast("double") / 2
    b = as_column(df_within).cast("double") / 2
    odds = F.try_divide(as_column(f) * a, b)

    def compute_tail(params: Column) -> Column:
        a = params["a"]
        b = params["b"]
        odds = params["odds"]
        x, y = 1 / (1 + odds), 1 / (1 + 1 / odds)
        prefactor = F.exp(
            -b * F.log1p(odds) - a * F.log1p(1 / odds) - params["log_beta"]
        )
        return (
            F.when(odds == 0, 1.0)
            .when(
                odds < (a + 1) / (b + 1),
                1 - prefactor / _beta_continued_fraction(a, b, y, x),
            )
            .otherwise(prefactor / _beta_continued_fraction(b, a, x, y))
        )

    # Wrap the arguments in a single-element array so each is evaluated once, not per reference.
    arguments = F.struct(
        a.alias("a"),
        b.alias("b"),
        odds.alias("odds"),
        _special("Beta", "logBeta", a, b).alias("log_beta"),
    )
    return F.when(odds >= 0, F.transform(F.array(arguments), compute_tail)[0])


def t_two_sided(t: ColumnOrName, df: ColumnOrName) -> Column:
    """Return the two-sided p-value of ``t`` with ``df`` degrees of freedom."""
    return f_tail(F.pow(t, 2), F.lit(1), df)


def _beta_continued_fraction(a: Column, b: Column, x: Column, y: Column) -> Column:
    """Evaluate the continued fraction of DiDonato and Morris (1992), where ``y`` is 1 - x."""

    def denominator(m: Column | int) -> Column:
        return (a + m) * (a * y - b * x + 1 + m * (1 + y)) / (a + 2 * m + 1)

    def add_term(acc: Column, m: Column) -> Column:
        common_term = m * (b - m) * x / (a + 2 * m - 1)
        numerator = common_term * x * (a + m - 1) * (a + b + m - 1) / (a + 2 * m - 1)
        return numerator / (m + common_term + denominator(m) + acc)

    n_terms = _CONTINUED_FRACTION_TERMS + F.ceil(4 * F.sqrt(F.least(a, b)))
    return denominator(0) + F.aggregate(
        F.sequence(n_terms, F.lit(1)), F.lit(0.0), add_term
    )


def _special(class_name: str, method_name: str, *arguments: Column) -> Column:
    java_class = F.lit(f"org.apache.commons.math3.special.{class_name}")
    not_null = reduce(and_, (argument.isNotNull() for argument in arguments))
    return F.when(
        not_null, F.reflect(java_class, F.lit(method_name), *arguments).cast("double")
    )
