"""Hypothesis tests, each computed from a few summary statistics per segment.

A test returns null when it is undefined because of an empty sample or zero variance.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.columns import (
    COARSE_BUCKETS,
    FINE_BUCKETS,
    all_not_null,
    as_measure,
    log_bucket,
    quoted,
    sample_variance,
)
from metricloom.functions.rank_sums import exact_p_values
from metricloom.functions.tails import f_tail, normal_tail, t_two_sided
from metricloom.operators.ordered import estimate_partition_count, with_row_number
from metricloom.operators.pinned import materialize_summary
from metricloom.operators.quantiles import medians
from metricloom.operators.reshape import MEASURE, VALUE, stack_measures

ALPHA = 0.05

Alternative = Literal["two_sided", "greater", "less"]

# A sum of squares below this threshold is floating-point error and is treated as zero variance.
VARIANCE_TOLERANCE = 1e-12


def with_significance(tests: DataFrame, p_value: Column, alpha: float) -> DataFrame:
    """Add ``p_value`` and a ``reject`` flag that is true when the p-value is below ``alpha``."""
    return tests.withColumn("p_value", p_value).withColumn(
        "reject", F.col("p_value") < alpha
    )


def control_false_discoveries(tests: DataFrame, fdr: float = ALPHA) -> DataFrame:
    """Add a ``discovery`` flag: whether ``p_value`` is significant after FDR correction.

    Keeps the false discovery rate at or below ``fdr`` (Benjamini and Hochberg, 1995).
    Null p-values are excluded from the number of tests.
    """
    ranked = with_row_number(tests, [F.asc_nulls_last("p_value")], "_rank")
    n_tests = ranked.agg(F.count("p_value")).scalar()
    significant = ranked.filter(F.col("p_value") * n_tests <= F.col("_rank") * fdr)
    threshold = significant.agg(F.coalesce(F.max("p_value"), F.lit(-1))).scalar()
    return ranked.withColumn("discovery", F.col("p_value") <= threshold).drop("_rank")


def two_sample_moments(
    group_col: str, value_col: str, labels: tuple[object, object]
) -> Column:
    """Aggregate to a struct of both samples' sizes, means and variances: ``n_a`` to ``var_b``."""
    fields = []
    for suffix, label in zip("ab", labels):
        sample = F.when(F.col(group_col) == label, as_measure(value_col))
        fields.append(F.count(sample).alias(f"n_{suffix}"))
        fields.append(F.avg(sample).alias(f"mean_{suffix}"))
        fields.append(sample_variance(sample).alias(f"var_{suffix}"))
    return F.struct(*fields)


def t_statistic(moments_col: str, equal_variances: bool) -> Column:
    """Build a ``test_used, t, df`` struct for A - B from a :func:`two_sample_moments` column."""
    moments = F.col(quoted(moments_col))
    n_a = moments["n_a"]
    mean_a = moments["mean_a"]
    var_a = moments["var_a"]
    n_b = moments["n_b"]
    mean_b = moments["mean_b"]
    var_b = moments["var_b"]
    if equal_variances:
        test_name = "student"
        dof = (n_a + n_b - 2).cast("double")
        pooled_var = ((n_a - 1) * var_a + (n_b - 1) * var_b) / dof
        squared_se = pooled_var * (1 / n_a + 1 / n_b)
    else:
        squared_se_a = var_a / n_a
        squared_se_b = var_b / n_b
        test_name = "welch"
        squared_se = squared_se_a + squared_se_b
        dof = squared_se**2 / (
            squared_se_a**2 / (n_a - 1) + squared_se_b**2 / (n_b - 1)
        )
    is_defined = var_a + var_b > 0
    return F.struct(
        F.lit(test_name).alias("test_used"),
        F.when(is_defined, (mean_a - mean_b) / F.sqrt(squared_se)).alias("t"),
        F.when(is_defined, dof).alias("df"),
    )


def t_tests(
    df: DataFrame,
    group_col: str,
    value_col: str,
    labels: tuple[object, object],
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Run two-sided Student's and Welch's t-tests for equal means, giving two rows per segment."""
    valid_df = df.filter(all_not_null([*by, value_col])).filter(
        F.col(group_col).isin(*labels)
    )
    moments = valid_df.groupBy(*by).agg(
        two_sample_moments(group_col, value_col, labels).alias("_m")
    )
    t_stats = F.inline(F.array(t_statistic("_m", True), t_statistic("_m", False)))
    tests = moments.select(*by, "_m.*", t_stats)
    report = tests.select(*by, "test_used", "n_a", "n_b", "mean_a", "mean_b", "t", "df")
    return with_significance(report, t_two_sided("t", "df"), alpha)


def levene_test(
    df: DataFrame,
    group_col: str,
    value_col: str,
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Test whether ``value_col`` has equal variance across all groups in a segment.

    Runs an ANOVA on the absolute deviations from each group's exact median (Brown and Forsythe,
    1974), which is robust to skewed distributions.
    """
    keys = [*by, group_col]
    valid_df = df.select(*keys, as_measure(value_col).alias("_x")).filter(
        all_not_null([*keys, "_x"])
    )
    with_medians = materialize_summary(
        medians(valid_df, "_x", keys, "_median")
    ).join_to(valid_df, keys)
    abs_deviation = F.abs(F.col("_x") - F.col("_median"))
    group_stats = with_medians.groupBy(*keys).agg(
        F.count("*").alias("_n"),
        F.avg(abs_deviation).alias("_mean"),
        sample_variance(abs_deviation).alias("_variance"),
    )
    window = Window.partitionBy(*by)
    grand_mean = F.sum(F.col("_n") * F.col("_mean")).over(window) / F.sum("_n").over(
        window
    )
    sums = (
        group_stats.withColumn("_grand", grand_mean)
        .groupBy(*by)
        .agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("n_values"),
            F.count("*").alias("n_groups"),
            F.sum(F.col("_n") * F.pow(F.col("_mean") - F.col("_grand"), 2)).alias(
                "_between"
            ),
            F.sum((F.col("_n") - 1) * F.col("_variance")).alias("_within"),
        )
    )
    dof_between = F.col("n_groups") - 1
    dof_within = F.col("n_values") - F.col("n_groups")
    is_defined = (dof_between > 0) & (F.col("_within") >= VARIANCE_TOLERANCE)
    f_ratio = F.col("_between") / dof_between / (F.col("_within") / dof_within)
    statistic = F.when(is_defined, f_ratio).alias("levene_w")
    p_value = f_tail("levene_w", dof_between, dof_within)
    return with_significance(
        sums.select(*by, "n_values", "n_groups", statistic), p_value, alpha
    )


def mann_whitney(
    df: DataFrame,
    group_col: str,
    measures: Sequence[str],
    labels: tuple[object, object],
    by: Sequence[str] = (),
    alternative: Alternative = "two_sided",
    alpha: float = ALPHA,
    method: Literal["normal", "exact"] = "normal",
) -> DataFrame:
    """Run the Mann-Whitney U test on two samples.

    ``u`` counts the pairs in which the first sample's value is greater, with ties counting as half.
    P-values are returned for all alternatives; ``p_value`` and ``reject`` use ``alternative``.

    The 'normal' method applies tie and continuity corrections, adds z-scores and suits samples
    larger than a few dozen. The 'exact' method uses the full permutation distribution and suits any
    number of segments of up to a few hundred values each. Sample size never overrides ``method``.
    """
    keys = [*by, MEASURE]
    values = stack_measures(
        df.filter(F.col(group_col).isin(*labels)), measures, [*by, group_col]
    )
    runs = (
        values.filter(F.col(VALUE).isNotNull())
        .groupBy(*keys, VALUE)
        .agg(
            F.count_if(F.col(group_col) == labels[0]).alias("n_a"),
            F.count_if(F.col(group_col) == labels[1]).alias("n_b"),
            F.lit(0.0).alias("_lead"),
            F.pow(F.count("*"), 3).alias("_tie_cubes"),
            F.lit(1).cast("bigint").alias("_distinct"),
        )
    )
    one_sided_tests = {
        "normal": _asymptotic_rank_p_values,
        "exact": _exact_rank_p_values,
    }[method](runs, keys)
    p_two_sided = F.least(F.lit(1.0), 2 * F.col("p_greater"), 2 * F.col("p_less"))
    tests = one_sided_tests.withColumn(
        "p_two_sided", F.when(F.col("p_less").isNotNull(), p_two_sided)
    )
    # An exact p-value can equal alpha, so guard against rejection caused by floating-point error.
    return with_significance(
        tests, F.col(f"p_{alternative}"), alpha - 1e-12 * (method == "exact")
    )


def _exact_rank_p_values(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact p-values from one row of value counts per segment, distributed across tasks."""
    running_window = Window.partitionBy(*map(quoted, keys)).orderBy(VALUE)
    u_per_observation = F.sum("n_b").over(running_window) - F.col("n_b") / 2
    segments = (
        runs.repartition(estimate_partition_count(runs), *keys)
        .withColumn("u", F.col("n_a") * u_per_observation)
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_a", "n_b", "u")),
            F.sort_array(F.collect_list(F.struct(VALUE, "n_a", "n_b"))).alias("_runs"),
        )
    )
    tests = segments.withColumn("_tails", exact_p_values("_runs.n_a", "_runs.n_b"))
    return tests.select(*keys, "n_a", "n_b", "u", "_tails.*")


def _asymptotic_rank_p_values(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute p-values with the normal approximation, without ranking values globally.

    Pairs are counted hierarchically: between the values in each fine bucket, then between the fine
    buckets in each coarse bucket, then between coarse buckets. This keeps every window partition
    small regardless of sample size.
    """
    for resolution in (FINE_BUCKETS, COARSE_BUCKETS):
        bucketed = runs.withColumn("_cell", log_bucket(VALUE, resolution))
        runs = _merge_runs(bucketed, [*keys, "_cell"])
    n_pairs = F.col("n_a").cast("double") * F.col("n_b")
    centered_u = F.col("_lead")
    n = (F.col("n_a") + F.col("n_b")).cast("double")
    variance = n_pairs * (F.pow(n, 3) - F.col("_tie_cubes")) / (12 * n * (n - 1))
    stddev = F.when((n_pairs > 0) & (F.col("_distinct") > 1), F.sqrt(variance))
    scores = _merge_runs(runs, keys).select(
        "*",
        (n_pairs / 2 + centered_u).alias("u"),
        F.try_divide(centered_u - 0.5, stddev).alias("z_greater"),
        F.try_divide(-centered_u - 0.5, stddev).alias("z_less"),
    )
    return scores.select(
        *keys,
        "n_a",
        "n_b",
        "u",
        "z_greater",
        "z_less",
        normal_tail("z_greater").alias("p_greater"),
        normal_tail("z_less").alias("p_less"),
    )


def _merge_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge disjoint runs of values into one run per key.

    ``_lead`` is a run's centered U statistic: half the difference between its A > B and A < B pair
    counts. Merging adds the pairs between each run and all lower runs.
    """
    window = Window.partitionBy(*map(quoted, keys)).orderBy(VALUE)
    prefix_window = window.rowsBetween(Window.unboundedPreceding, -1)
    n_greater = F.col("n_a").cast("double") * F.sum("n_b").over(prefix_window)
    n_less = F.col("n_b").cast("double") * F.sum("n_a").over(prefix_window)
    return (
        runs.withColumn("_surplus", n_greater - n_less)
        .groupBy(*keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_a", "n_b", "_tie_cubes", "_distinct")
            ),
            F.min(VALUE).alias(VALUE),
            F.sum(F.col("_lead") + F.coalesce("_surplus", F.lit(0)) / 2).alias("_lead"),
        )
    )
