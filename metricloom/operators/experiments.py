"""Plan, validate and analyse two-arm experiments (A/B tests)."""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.columns import ColumnOrName, all_not_null, as_column
from metricloom.functions.tails import normal_tail, t_two_sided
from metricloom.operators.reshape import stack_levels
from metricloom.operators.significance import (
    ALPHA,
    VARIANCE_TOLERANCE,
    t_statistic,
    two_sample_moments,
    with_significance,
)


@dataclass(frozen=True)
class Arms:
    """The column that assigns rows to arms, and the labels of control (A) and treatment (B)."""

    column: str
    a: object = "A"
    b: object = "B"

    @property
    def labels(self) -> tuple[object, object]:
        return self.a, self.b

    def sides(self) -> dict[str, Column]:
        """Return each arm's filter condition, keyed by the suffix of its result columns."""
        return {"a": F.col(self.column) == self.a, "b": F.col(self.column) == self.b}

    def enrolled(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return the rows that are assigned to either arm and have no null ``by`` keys."""
        return df.filter(all_not_null(by)).filter(F.col(self.column).isin(*self.labels))


def plan_experiment(
    history: DataFrame,
    success: ColumnOrName,
    user: str,
    date: str,
    effects_pct: Sequence[float],
    by: Sequence[str] = (),
    alpha: float = ALPHA,
    power: float = 0.8,
    ratio: float = 1.0,
) -> DataFrame:
    """Estimate the sample size and days needed to detect each effect on the rate of a 0/1 flag.

    Each effect is interpreted in three ways, identified by ``kind``: as Cohen's h ('standardized'),
    as percentage points added to the baseline ('absolute'), and as a percentage of it ('relative').
    ``users_per_arm`` is the size of arm A; arm B needs ``ratio`` times as many users. Infeasible
    effects produce nulls.
    """
    daily = (
        history.filter(all_not_null(by))
        .groupBy(*by, date)
        .agg(
            F.count("*").alias("_rows"),
            F.sum(success).alias("_hits"),
            F.count_distinct(user).alias("_users"),
        )
    )
    segments = daily.groupBy(*by).agg(
        (F.sum("_hits") / F.sum("_rows")).alias("baseline"),
        F.avg("_users").alias("daily_users"),
    )
    effects = segments.withColumn("effect_pct", F.explode(F.lit(list(effects_pct))))
    effect = F.col("effect_pct") / 100
    baseline = F.col("baseline")
    effect_sizes = {
        "standardized": effect,
        "absolute": _cohen_h(baseline, baseline + effect),
        "relative": _cohen_h(baseline, baseline * (1 + effect)),
    }
    kinds = [
        F.struct(F.lit(kind).alias("kind"), h.alias("_h"))
        for kind, h in effect_sizes.items()
    ]
    scenarios = effects.select("*", F.inline(F.array(*kinds)))
    z_sum = NormalDist().inv_cdf(1 - alpha / 2) + NormalDist().inv_cdf(power)
    n_raw = (1 + 1 / ratio) * F.pow(F.try_divide(F.lit(z_sum), "_h"), 2)
    sample_size = F.ceil(n_raw)
    daily_users = F.col("daily_users")
    return scenarios.select(
        *by,
        "kind",
        "effect_pct",
        "baseline",
        n_raw.alias("n_raw"),
        sample_size.alias("users_per_arm"),
        daily_users.alias("daily_users"),
        F.ceil(F.try_divide(sample_size, daily_users)).alias("days_one_arm"),
        F.ceil(F.try_divide((1 + ratio) * sample_size, daily_users)).alias(
            "days_both_arms"
        ),
    )


def arm_split(
    df: DataFrame, arms: Arms, user: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count users in each arm and in both, and report the imbalance as a percentage of arm A."""
    arm_flags = [
        F.bool_or(in_arm).alias(f"_in_{arm}") for arm, in_arm in arms.sides().items()
    ]
    users = arms.enrolled(df, [*by, user]).groupBy(*by, user).agg(*arm_flags)
    arm_sizes = users.groupBy(*by).agg(
        F.count_if("_in_a").alias("users_a"),
        F.count_if("_in_b").alias("users_b"),
        F.count_if(F.col("_in_a") & F.col("_in_b")).alias("users_in_both"),
    )
    return arm_sizes.withColumn(
        "imbalance_pct",
        F.try_divide(100 * F.abs(F.col("users_a") - F.col("users_b")), "users_a"),
    )


def covariate_balance(
    df: DataFrame,
    arms: Arms,
    covariates: Sequence[str],
    user: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count rows and users per covariate level, with each level's percentage of its arm's rows."""
    group_keys = [*by, arms.column, "covariate"]
    enrolled = arms.enrolled(df, by)
    levels = stack_levels(
        enrolled, covariates, [*by, arms.column, user], "covariate", "level"
    )
    counts = (
        levels.filter(F.col("level").isNotNull())
        .groupBy(*group_keys, "level")
        .agg(F.count("*").alias("n_rows"), F.count_distinct(user).alias("n_users"))
    )
    arm_total = F.sum("n_rows").over(Window.partitionBy(*group_keys))
    return counts.withColumn("pct", 100 * F.col("n_rows") / arm_total)


def traffic_check(
    df: DataFrame,
    arms: Arms,
    date: str,
    session: str,
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Test whether both arms have the same mean daily session count.

    Uses Student's t-test if Levene's test does not reject equal variances, and Welch's otherwise.
    """
    daily = (
        arms.enrolled(df, [*by, date])
        .groupBy(*by, arms.column, date)
        .agg(F.count_distinct(session).alias("_sessions"))
    )
    # With one row per day, each arm is small enough for a single window partition.
    median = F.median("_sessions").over(Window.partitionBy(*by, arms.column))
    moments = (
        daily.withColumn("_distance", F.abs(F.col("_sessions") - median))
        .groupBy(*by)
        .agg(
            two_sample_moments(arms.column, "_sessions", arms.labels).alias("_traffic"),
            two_sample_moments(arms.column, "_distance", arms.labels).alias("_spread"),
        )
    )
    # For two groups, Levene's statistic is the square of Student's t on the absolute deviations.
    levene = moments.withColumn("_levene", t_statistic("_spread", True)).withColumns(
        {
            "levene_w": F.pow("_levene.t", 2),
            "levene_p": t_two_sided("_levene.t", "_levene.df"),
        }
    )
    t_test = F.when(F.col("levene_p") > alpha, t_statistic("_traffic", True)).when(
        F.least("_traffic.n_a", "_traffic.n_b") > 1, t_statistic("_traffic", False)
    )
    report = levene.withColumn("_test", t_test).select(
        *by,
        F.col("_traffic.n_a").alias("days_a"),
        F.col("_traffic.n_b").alias("days_b"),
        "_traffic.mean_a",
        "_traffic.mean_b",
        "levene_w",
        "levene_p",
        "_test.*",
    )
    return with_significance(report, t_two_sided("t", "df"), alpha)


def arm_counts(arms: Arms, success: ColumnOrName) -> list[Column]:
    """Build aggregates ``n_a, good_a, n_b, good_b``: rows and successes (flag = 1) per arm."""
    counts = []
    for arm, in_arm in arms.sides().items():
        counts.append(F.count_if(in_arm).alias(f"n_{arm}"))
        counts.append(
            F.count_if(in_arm & (as_column(success) == 1)).alias(f"good_{arm}")
        )
    return counts


def compare_rates(counts: DataFrame) -> DataFrame:
    """Add both rates, B's ``lift``, the ``leader`` and pooled ``z`` to :func:`arm_counts` results.

    ``z`` is for A minus B, as in the other tests, so its sign is opposite to the lift's.
    """
    n_a = F.col("n_a")
    successes_a = F.col("good_a")
    n_b = F.col("n_b")
    successes_b = F.col("good_b")
    rate_a = F.col("rate_a")
    rate_b = F.col("rate_b")
    lift = F.col("lift")
    pooled = F.try_divide(successes_a + successes_b, n_a + n_b)
    variance = (
        pooled
        * (1 - pooled)
        * (F.try_divide(F.lit(1), n_a) + F.try_divide(F.lit(1), n_b))
    )
    return (
        counts.withColumn("rate_a", F.try_divide(successes_a, n_a))
        .withColumn("rate_b", F.try_divide(successes_b, n_b))
        .withColumn("lift", rate_b - rate_a)
        .withColumn(
            "leader", F.when(lift > 0, "B").when(lift < 0, "A").when(lift == 0, "tie")
        )
        .withColumn("z", F.try_divide(rate_a - rate_b, F.sqrt(variance)))
    )


def proportion_test(
    df: DataFrame,
    arms: Arms,
    success: ColumnOrName,
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a two-sided z-test of equal success rates, including the :func:`compare_rates` columns.

    Each row is treated as an independent trial. If users have many rows, confirm the result
    with :func:`user_level_test`.
    """
    counts = arms.enrolled(df, by).groupBy(*by).agg(*arm_counts(arms, success))
    return with_significance(compare_rates(counts), 2 * normal_tail(F.abs("z")), alpha)


def user_level_test(
    df: DataFrame,
    arms: Arms,
    success: ColumnOrName,
    user: str,
    by: Sequence[str] = (),
    alpha: float = ALPHA,
) -> DataFrame:
    """Test for equal success rates with users rather than rows as the independent units.

    Users who appear in both arms are excluded. The variance of each rate is estimated from
    between-user variation using the delta method (Deng, Knoblich and Lu, 2018).
    """
    users = (
        arms.enrolled(df, [*by, user])
        .groupBy(*by, user)
        .agg(*arm_counts(arms, success))
    )
    arm_stats = [
        _user_level_rate_stats(f"n_{arm}", f"good_{arm}").alias(f"_{arm}")
        for arm in "ab"
    ]
    summary = (
        users.filter((F.col("n_a") == 0) | (F.col("n_b") == 0))
        .groupBy(*by)
        .agg(*arm_stats)
    )
    lift = F.col("_b.rate") - F.col("_a.rate")
    std_error = F.sqrt(F.col("_a.variance") + F.col("_b.variance"))
    arm_cols = [
        F.col("_a.users").alias("users_a"),
        F.col("_b.users").alias("users_b"),
        F.col("_a.rate").alias("rate_a"),
        F.col("_b.rate").alias("rate_b"),
    ]
    test_cols = [
        lift.alias("lift"),
        std_error.alias("std_error"),
        F.try_divide(-lift, std_error).alias("z"),
    ]
    return with_significance(
        summary.select(*by, *arm_cols, *test_cols), 2 * normal_tail(F.abs("z")), alpha
    )


def _user_level_rate_stats(trials_col: str, successes_col: str) -> Column:
    """Aggregate one arm's users into a struct of user count, pooled rate and variance of the rate."""
    trials, successes = (
        F.when(F.col(trials_col) > 0, F.col(c)) for c in (trials_col, successes_col)
    )
    n_users = F.count(trials)
    rate = F.sum(successes) / F.sum(trials)
    resid_var = (
        F.var_samp(successes)
        - 2 * rate * F.covar_samp(successes, trials)
        + rate**2 * F.var_samp(trials)
    )
    variance = (
        F.when(resid_var < VARIANCE_TOLERANCE, 0).otherwise(resid_var)
        * n_users
        / F.sum(trials) ** 2
    )
    return F.struct(
        n_users.alias("users"), rate.alias("rate"), variance.alias("variance")
    )


def _cohen_h(baseline: Column, target: Column) -> Column:
    effect_size = 2 * F.asin(F.sqrt(target)) - 2 * F.asin(F.sqrt(baseline))
    return F.when(target.between(0, 1), effect_size)
