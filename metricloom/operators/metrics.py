"""Business metrics per segment and period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.columns import (
    all_not_null,
    as_measure,
    period_start,
    share_of_group_total,
)
from metricloom.operators.ordered import with_row_number
from metricloom.operators.pinned import materialize_summary


def kpi_table(
    orders: DataFrame, by: Sequence[str], user: str, **extra_aggs: Column
) -> DataFrame:
    """Compute order count, exact distinct users, orders per user and ``extra_aggs`` per group."""
    n_orders = F.count("*")
    n_users = F.count_distinct(user)
    return (
        orders.filter(all_not_null(by))
        .groupBy(*by)
        .agg(
            n_orders.alias("n_orders"),
            n_users.alias("n_users"),
            F.try_divide(n_orders, n_users).alias("orders_per_user"),
            *(column.alias(name) for name, column in extra_aggs.items()),
        )
    )


def period_change(
    df: DataFrame, by: Sequence[str], period: str, measure: str, base: str, other: str
) -> DataFrame:
    """Compute the mean in two periods and its percent change from ``base`` to ``other``."""
    before, after = (
        F.avg(F.when(F.col(period) == p, as_measure(measure))) for p in (base, other)
    )
    agg_exprs = [
        before.alias(f"{base}_mean"),
        after.alias(f"{other}_mean"),
        F.try_divide(100 * (after - before), before).alias("change_pct"),
    ]
    return df.filter(all_not_null(by)).groupBy(*by).agg(*agg_exprs)


def share_of_total(summary: DataFrame, measure: str, name: str = "share") -> DataFrame:
    """Add each row's share of the column total, without a single-partition window."""
    return summary.withColumn(
        name, F.try_divide(measure, summary.agg(F.sum(measure)).scalar())
    )


def subgroup_shares(df: DataFrame, by: Sequence[str], subgroup: str) -> DataFrame:
    """Count rows per subgroup and add their ``share`` of the group total, nulls included in it."""
    counts = (
        df.filter(all_not_null(by))
        .groupBy(*by, subgroup)
        .agg(F.count("*").alias("n_rows"))
    )
    return counts.withColumn("share", share_of_group_total("n_rows", *by)).filter(
        F.col(subgroup).isNotNull()
    )


def mean_vs_overall(df: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    """Return each group's mean alongside two benchmarks.

    ``overall_mean`` includes rows with null group keys; ``mean_of_groups`` weights groups equally.
    """
    value = as_measure(measure)
    means = df.groupBy(*by).agg(
        F.count(value).alias("n_values"), F.avg(value).alias("mean")
    )
    all_groups = materialize_summary(means.filter(F.col("n_values") > 0)).rows
    non_null_groups = all_groups.filter(all_not_null(by))
    return non_null_groups.withColumns(
        {
            "overall_mean": all_groups.agg(
                F.sum(F.col("n_values") * F.col("mean")) / F.sum("n_values")
            ).scalar(),
            "mean_of_groups": non_null_groups.agg(F.avg("mean")).scalar(),
        }
    )


def popularity(purchases: DataFrame, item: str, buyer: str) -> DataFrame:
    """Rank all items by purchases, with their share of all purchases and of all buyers."""
    purchases = purchases.filter(F.col(item).isNotNull())
    counts = purchases.groupBy(item).agg(
        F.count("*").alias("n_purchases"), F.count_distinct(buyer).alias("n_buyers")
    )
    ranked = with_row_number(counts, [F.desc("n_purchases"), item])
    total_buyers = purchases.agg(F.count_distinct(buyer)).scalar()
    return share_of_total(ranked, "n_purchases", "purchase_share").select(
        item,
        "n_purchases",
        "purchase_share",
        "n_buyers",
        F.try_divide("n_buyers", total_buyers).alias("buyer_share"),
        "position",
    )


def retention_cohorts(
    orders: DataFrame, user: str, date: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute monthly cohort retention, ``months_since`` calendar months after the first order."""
    # The collected set is bounded by the number of calendar months, regardless of order volume.
    months = F.collect_set(period_start(date, "month")).alias("_months")
    users = (
        orders.filter(all_not_null([*by, user, date])).groupBy(*by, user).agg(months)
    )
    activity = users.select(
        *by, F.array_min("_months").alias("cohort_month"), F.explode("_months")
    )
    months_since = (
        F.months_between("col", "cohort_month").cast("int").alias("months_since")
    )
    counts = activity.groupBy(*by, "cohort_month", months_since).agg(
        F.count("*").alias("n_active")
    )
    cohort_size = F.max("n_active").over(Window.partitionBy(*by, "cohort_month"))
    return counts.select(
        *by,
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "n_active",
        (F.col("n_active") / cohort_size).alias("retention"),
    )
