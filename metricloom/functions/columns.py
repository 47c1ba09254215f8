"""Column expressions shared by the reports: aggregates, flags, bands, dates and sort keys."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import and_, or_

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# Column references.

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a ``Column`` given either a column or its name."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name so that dots and spaces in it are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def as_measure(column: ColumnOrName) -> Column:
    """Cast the column to double and replace NaN with null."""
    return F.nanvl(as_column(column).cast("double"), F.lit(None))


# Aggregate and window expressions that follow the reports' shared conventions.


def stable_mean(column: ColumnOrName) -> Column:
    """Compute the mean, avoiding rounding error when the sample is constant."""
    min_value = F.min(column)
    return F.when(min_value == F.max(column), min_value).otherwise(F.avg(column))


def sample_variance(column: ColumnOrName) -> Column:
    """Compute the sample variance: null for fewer than two values, exactly 0 if all are equal.

    Merging partial aggregates can leave a constant sample with a variance around 1e-32, which a
    test statistic would then divide by.
    """
    return F.var_samp(column) * (F.min(column) < F.max(column)).cast("int")


def sample_std(column: ColumnOrName) -> Column:
    """Return the square root of :func:`sample_variance`."""
    return F.sqrt(sample_variance(column))


def share_of_group_total(measure: ColumnOrName, *partition_cols: str) -> Column:
    """Return each row's share of the total over ``partition_cols``, or null if the total is 0.

    Uses a window, so it is intended for aggregated rows (e.g. dimension levels), not detail rows.
    """
    return F.try_divide(
        measure, F.sum(measure).over(Window.partitionBy(*partition_cols))
    )


# Flags are 1 or 0 and never null, so their mean is a rate over all rows.


def threshold_flag(column: ColumnOrName, threshold: float) -> Column:
    """Return 1 if the value is at least ``threshold``, otherwise 0."""
    return F.when(as_column(column) >= threshold, 1).otherwise(0)


def equals_flag(column: ColumnOrName, value: object) -> Column:
    """Return 1 if the column exactly equals ``value`` (null-safe), otherwise 0."""
    return as_column(column).eqNullSafe(value).cast("int")


def all_not_null(col_names: Sequence[str]) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return reduce(
        and_, (F.col(quoted(name)).isNotNull() for name in col_names), F.lit(True)
    )


def any_not_null(columns: Sequence[ColumnOrName]) -> Column:
    """Check that at least one column is non-null."""
    return reduce(or_, (as_column(column).isNotNull() for column in columns))


def all_null_flag(columns: Sequence[ColumnOrName]) -> Column:
    """Return 1 if all columns are null, otherwise 0."""
    return (~any_not_null(columns)).cast("int")


# Bin numeric values into labelled bands.


def score_band(
    score: ColumnOrName,
    edges: Sequence[float],
    labels: Sequence[str],
    default: str | None = None,
) -> Column:
    """Bin a score into the bands defined by ascending ``edges``.

    Each band includes its lower edge, and the last also includes its upper edge. Null or
    out-of-range scores get ``default``.
    """
    descending_bands = reversed(list(zip(labels, pairwise(edges), strict=True)))
    return size_band(score, dict(descending_bands), default)


def size_band(
    size: ColumnOrName,
    ranges: Mapping[str, tuple[float, float]],
    default: str | None = None,
) -> Column:
    """Return the label of the first inclusive range containing ``size``, otherwise ``default``."""
    size = as_column(size)
    labels = [
        F.when(size.between(low, high), label) for label, (low, high) in ranges.items()
    ]
    return F.coalesce(*labels, F.lit(default))


# Calendar labels. A null date produces a null label.

SEASONS = ("winter", "spring", "summer", "autumn")
GRAINS = ("day", "week", "month")


def season(date: ColumnOrName, labels: Sequence[str] = SEASONS) -> Column:
    """Return the meteorological season; the first label covers December to February."""
    return F.get(F.lit(list(labels)), (F.month(date) % 12 / 3).cast("int"))


def day_type(
    date: ColumnOrName, weekday: str = "weekday", weekend: str = "weekend"
) -> Column:
    """Label a date as weekday (Monday to Friday) or weekend."""
    is_weekend = F.weekday(date) >= 5
    return F.when(is_weekend, weekend).when(~is_weekend, weekday)


def period_start(date: ColumnOrName, grain: str) -> Column:
    """Truncate ``date`` to the start of its day, week (Monday), month, quarter or year."""
    if grain not in (*GRAINS, "quarter", "year"):
        raise ValueError(f"unknown grain {grain!r}")
    day = as_column(date).cast("date")
    return day if grain == "day" else F.trunc(day, grain)


def explode_periods(date: ColumnOrName, grains: Sequence[str] = GRAINS) -> Column:
    """Explode each row into one row per grain, adding ``grain`` and ``period_start``."""
    periods = [
        F.struct(F.lit(g).alias("grain"), period_start(date, g).alias("period_start"))
        for g in grains
    ]
    return F.inline(F.array(*periods))


# Ordering expressions: composite sort keys and order-preserving numeric buckets.

# Buckets per doubling of a value. The range of doubles spans about four million coarse buckets, a
# coarse bucket two million fine ones, and a fine bucket at most three million doubles. No level
# therefore has more than a few million rows to sort, regardless of the data distribution.
COARSE_BUCKETS = 2**10
FINE_BUCKETS = 2**31

# Offset that makes the logarithm of the smallest double (about -744) positive.
_LOG_OFFSET = 750


def sort_key(*columns: str) -> Column:
    """Build a non-null composite key that sorts by ``columns``, ascending with nulls last.

    The key is a struct containing each column under its original name.
    """
    fields = []
    for name in columns:
        value = F.col(quoted(name))
        fields += [value.isNull().alias(f"_no_{name}"), value.alias(name)]
    return F.struct(*fields)


def log_bucket(name: str, buckets_per_doubling: int) -> Column:
    """Return the logarithmic bucket index, which is non-decreasing in the column's value.

    Bucket boundaries do not depend on the data, so they need no sampling pass and are
    deterministic across task retries.
    """
    value = F.col(quoted(name))
    bucket = F.floor(
        (F.log(F.abs(value)) + _LOG_OFFSET) * (buckets_per_doubling / math.log(2))
    )
    return F.when(value == 0, 0).otherwise(F.signum(value).cast("bigint") * bucket)
