"""Summary statistics and data for box plots, histograms and density curves.

Every operator takes a list of numeric columns and returns statistics per ``by`` group and
``measure``. All scan their input more than once, so materialize it if it is expensive to compute.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.columns import sample_std
from metricloom.operators.pinned import materialize_summary
from metricloom.operators.quantiles import QUARTILES, Levels, quantiles
from metricloom.operators.reshape import ROW_WEIGHT, MEASURE, VALUE, stack_measures

# Kernel sums use a series expansion over bins a quarter of a bandwidth wide. Twelve terms keep the
# error below 1e-15 of the kernel's peak, and beyond twelve bandwidths the kernel is below 1e-31.
_BINS_PER_BANDWIDTH = 4
_SERIES_TERMS = 12
_KERNEL_CUTOFF = 12


def describe(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    levels: Levels = QUARTILES,
) -> DataFrame:
    """Compute row and value counts, mean, sample standard deviation, min, max and exact quantiles."""
    keys = [*by, MEASURE]
    moments = (
        stack_measures(df, measures, by)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.count(VALUE).alias("n_values"),
            F.avg(VALUE).alias("mean"),
            sample_std(VALUE).alias("std"),
            F.min(VALUE).alias("minimum"),
            F.max(VALUE).alias("maximum"),
        )
    )
    summary = moments.join(
        quantiles(df, measures, levels, by).drop("n_values"), keys, "left"
    )
    return summary.select(
        *keys, "n_rows", "n_values", "mean", "std", "minimum", *levels, "maximum"
    )


def box_stats(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    iqr_multiplier: float = 1.5,
    slack: float = 0.0,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Compute quartiles, whiskers and the outlier count on each side.

    The whiskers are the furthest values within ``iqr_multiplier`` interquartile ranges of the box,
    plus a tolerance of ``slack``. Pass the result of :func:`describe` as ``summary`` to extend it
    instead of recomputing the quartiles.
    """
    if summary is None:
        summary = quantiles(df, measures, QUARTILES, by)
    value = F.col(VALUE)
    margin = (F.col("p75") - F.col("p25")) * iqr_multiplier
    below = value < F.col("p25") - margin - slack
    above = value > F.col("p75") + margin + slack
    inlier = F.when(~below & ~above, value)
    agg_exprs = [
        F.min(inlier).alias("whisker_low"),
        F.max(inlier).alias("whisker_high"),
        F.count_if(below).alias("n_below"),
        F.count_if(above).alias("n_above"),
    ]
    return _add_aggregates(summary, stack_measures(df, measures, by), by, agg_exprs)


def iqr_fences(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    iqr_multiplier: float = 2.5,
    levels: Levels = QUARTILES,
    weight: str | None = None,
) -> DataFrame:
    """Compute outlier fences ``iqr_multiplier`` IQRs beyond the quartiles, for right-skewed data.

    The lower fence never falls below the minimum. ``kept_pct`` is the percentage of values
    strictly below the upper fence. ``weight`` names a column of frequency weights.
    """
    margin = (F.col("p75") - F.col("p25")) * iqr_multiplier
    all_levels = {"minimum": 0.0, **QUARTILES, **levels}
    fences = quantiles(df, measures, all_levels, by, weight).withColumns(
        {
            "lower_fence": F.greatest("minimum", F.col("p25") - margin),
            "upper_fence": F.col("p75") + margin,
        }
    )
    n_kept = F.sum(
        F.when(F.col(VALUE) < F.col("upper_fence"), F.col(ROW_WEIGHT)).otherwise(0)
    )
    kept_pct = 100 * n_kept / F.first("n_values")
    return _add_aggregates(
        fences,
        stack_measures(df, measures, by, weight),
        by,
        [kept_pct.alias("kept_pct")],
    )


def histogram(
    df: DataFrame,
    measures: Sequence[str],
    bins: int,
    by: Sequence[str] = (),
    span: tuple[float, float] | None = None,
) -> DataFrame:
    """Count values in ``bins`` equal-width bins between the min and max, including empty bins.

    Bins include their lower edge, and the last also includes the maximum. A constant sample is
    centred in a range of width 1. If ``span`` is given, all groups share the same bins over that
    range and values outside it are excluded.
    """
    keys = [*by, MEASURE]
    values = stack_measures(df, measures, by).filter(F.col(VALUE).isNotNull())
    padding = F.when(F.min(VALUE) == F.max(VALUE), 0.5).otherwise(0.0)
    low, high = (
        map(F.lit, span) if span else (F.min(VALUE) - padding, F.max(VALUE) + padding)
    )
    ranges = materialize_summary(
        values.groupBy(*keys).agg(low.alias("_low"), high.alias("_high"))
    )

    value = F.col(VALUE)
    start = F.col("_low")
    width = F.col("_high") - F.col("_low")
    bin_index = F.least(F.lit(bins - 1), F.floor(bins * (value - start) / width)).cast(
        "int"
    )
    in_range = ranges.join_to(values, keys).filter(value.between(start, F.col("_high")))
    binned = in_range.withColumn("bin_no", bin_index)
    empty_bins = _expand_groups(ranges.rows, "bin_no", bins).withColumn(
        ROW_WEIGHT, F.lit(0)
    )
    grouped = (
        binned.drop(VALUE)
        .unionByName(empty_bins)
        .groupBy(*keys, "_low", "_high", "bin_no")
    )
    return grouped.agg(
        (start + F.col("bin_no") * width / bins).alias("lower_edge"),
        (start + (F.col("bin_no") + 1) * width / bins).alias("upper_edge"),
        F.sum(ROW_WEIGHT).alias("n_values"),
    ).drop("_low", "_high")


def density_curves(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    clip: tuple[float, float] = (-math.inf, math.inf),
    points: int = 200,
) -> DataFrame:
    """Estimate Gaussian kernel density with Scott's rule: ``point_no, x, bandwidth, density``.

    The grid extends three bandwidths beyond the data, limited to ``clip``; values outside the grid
    still contribute. Groups with fewer than two distinct values are omitted.

    Instead of evaluating every value at every point, one scan aggregates the values into a few sums
    per narrow bin, which give the kernel sum to floating-point precision (the improved fast Gauss
    transform of Yang, Duraiswami, Gumerov and Davis, 2003).
    """
    if points < 2:
        raise ValueError("a density curve needs at least two points")
    keys = [*by, MEASURE]
    values = stack_measures(df, measures, by).filter(F.col(VALUE).isNotNull())
    bandwidth = sample_std(VALUE) * F.pow(F.count("*"), -0.2)
    start = F.greatest(F.min(VALUE) - 3 * bandwidth, F.lit(float(clip[0])))
    end = F.least(F.max(VALUE) + 3 * bandwidth, F.lit(float(clip[1])))
    grid_aggs = [
        F.count("*").alias("_n"),
        bandwidth.alias("bandwidth"),
        start.alias("_start"),
        ((end - start) / (points - 1)).alias("_step"),
    ]
    grids = materialize_summary(
        values.groupBy(*keys)
        .agg(*grid_aggs)
        .filter((F.col("bandwidth") > 0) & (F.col("_step") > 0))
    )

    contributions = _kernel_contributions(
        grids.join_to(values, keys), grids.rows.columns, points
    )
    empty_points = _expand_groups(grids.rows, "point_no", points).withColumn(
        "_mass", F.lit(0.0)
    )
    grouped = contributions.unionByName(empty_points).groupBy(
        *grids.rows.columns, "point_no"
    )
    scale = F.col("_n") * F.col("bandwidth") * math.sqrt(2 * math.pi)
    return grouped.agg(
        (F.col("_start") + F.col("point_no") * F.col("_step")).alias("x"),
        (F.sum("_mass") / scale).alias("density"),
    ).select(*keys, "point_no", "x", "bandwidth", "density")


def _kernel_contributions(
    values: DataFrame, grid_cols: Sequence[str], points: int
) -> DataFrame:
    """Compute each bin's contribution to every grid point within the kernel cutoff.

    With offsets measured in bandwidths from the bin centre, a value at ``t`` adds to a point at ``d``
    ``exp(-(d - t)^2 / 2) = exp(-d^2 / 2) * sum over k of d^k / k! * t^k * exp(-t^2 / 2)``.
    """
    bandwidth = F.col("bandwidth")
    step = F.col("_step")
    position = F.col("_at")
    centre = F.col("_centre")
    t = F.col("_t")
    d = F.col("_d")
    first_point = F.greatest(
        F.lit(0), F.ceil((centre - _KERNEL_CUTOFF) * bandwidth / step)
    )
    last_point = F.least(
        F.lit(points - 1), F.floor((centre + _KERNEL_CUTOFF) * bandwidth / step)
    )
    sums, term = [], F.col("_weight")
    for k in range(_SERIES_TERMS):
        sums.append(F.sum(term).alias(f"_sum{k}"))
        term = term * t
    bin_sums = (
        values.withColumn("_at", (F.col(VALUE) - F.col("_start")) / bandwidth)
        .withColumn(
            "_centre", F.rint(position * _BINS_PER_BANDWIDTH) / _BINS_PER_BANDWIDTH
        )
        .withColumns(
            {"_t": position - centre, "_first": first_point, "_last": last_point}
        )
        .withColumn("_weight", F.exp(-t * t / 2))
        .filter(F.col("_first") <= F.col("_last"))
        .groupBy(*grid_cols, "_centre", "_first", "_last")
        .agg(*sums)
    )
    point_indices = F.sequence(F.col("_first").cast("int"), F.col("_last").cast("int"))
    series = sum(
        F.col(f"_sum{k}") * d**k / math.factorial(k) for k in range(_SERIES_TERMS)
    )
    return (
        bin_sums.withColumn("point_no", F.explode(point_indices))
        .withColumn("_d", F.col("point_no") * step / bandwidth - centre)
        .select(*grid_cols, "point_no", (F.exp(-d * d / 2) * series).alias("_mass"))
    )


def _expand_groups(groups: DataFrame, index_col: str, count: int) -> DataFrame:
    """Explode each group into one row per bin or point, so that those without data still appear."""
    return groups.withColumn(
        index_col, F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    )


def _add_aggregates(
    summary: DataFrame,
    values: DataFrame,
    by: Sequence[str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Extend a summary with aggregates that compare each value against the summary's columns."""
    keys = [*by, MEASURE]
    summary_cols = [
        F.first(name).alias(name) for name in summary.columns if name not in keys
    ]
    return (
        materialize_summary(summary)
        .join_to(values, keys)
        .groupBy(*keys)
        .agg(*summary_cols, *agg_exprs)
    )
