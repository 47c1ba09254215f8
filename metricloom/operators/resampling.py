"""Random sampling and bootstrapping. Results are deterministic for a given seed and input."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.columns import (
    ColumnOrName,
    all_not_null,
    as_measure,
    quoted,
    stable_mean,
)
from metricloom.functions.draws import poisson_draw, row_hash, uniform_draw
from metricloom.operators.experiments import Arms, arm_counts, compare_rates
from metricloom.operators.ranking import top_k

SEED = 42

# Critical z-value for a two-sided 95% confidence interval.
_Z_CRITICAL_95 = 1.96


def sample_rows(df: DataFrame, n: int, seed: int = SEED) -> DataFrame:
    """Sample ``n`` rows for inspection, uniformly without replacement, numbered by ``draw_no``.

    No unique key is required. Each row gets an exponential arrival time and the earliest are kept.
    For duplicate rows, only the first ``n`` arrivals are generated, by summing inter-arrival times.
    Only row hashes are shuffled; a second scan fetches the sampled rows.
    """
    hashed = df.withColumn("_hash", row_hash(df.columns, seed))
    hash_counts = hashed.groupBy("_hash").agg(F.count("*").alias("_copies"))
    candidates = hash_counts.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.least("_copies", F.lit(n))))
    )

    def add_interarrival_time(acc: Column, copy_index: Column) -> Column:
        return acc - F.log(uniform_draw("_hash", copy_index)) / (
            F.col("_copies") - copy_index + 1
        )

    arrival_time = F.aggregate(
        F.sequence(F.lit(1), "_copy"), F.lit(0.0), add_interarrival_time
    )
    sampled = top_k(
        candidates.withColumn("_arrival", arrival_time), ["_arrival", "_hash"], n
    )
    sampled_hashes = F.broadcast(
        sampled.select("_hash", F.col("position").alias("draw_no"))
    )
    row = F.min(F.struct(*map(quoted, df.columns))).alias("row")
    matched = hashed.join(sampled_hashes, "_hash")
    return matched.groupBy("draw_no").agg(row).select("draw_no", "row.*")


def resampled_means(
    df: DataFrame,
    measure: str,
    id_col: str,
    replicates: int = 100,
    fraction: float = 0.01,
    by: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Return the means of samples drawn with replacement, each about ``fraction`` of the values.

    A Poisson bootstrap gives each row a Poisson count in each replicate. Drawing a row's total
    count and assigning those draws to replicates is equivalent and avoids generating zero counts.
    """
    values = df.select(
        *by, as_measure(measure).alias("_x"), row_hash([id_col], seed).alias("_id")
    )
    population = values.where(all_not_null([*by, "_x"])).withColumn(
        "_u", uniform_draw("_id")
    )
    # Draw 0 of every row is assigned to sample 0, so that sample holds the full population.
    draws = population.withColumn(
        "_draw",
        F.explode(F.sequence(F.lit(0), poisson_draw("_u", replicates * fraction))),
    )
    replicate_id = 1 + F.pmod(F.xxhash64("_id", "_draw"), replicates).cast("int")
    sample_id = F.when(F.col("_draw") == 0, 0).otherwise(replicate_id)
    sample_stats = draws.groupBy(*by, sample_id.alias("_no")).agg(
        F.count("*").alias("n"), stable_mean("_x").alias("mean")
    )
    stats_by_sample = F.map_from_entries(
        F.collect_list(F.struct("_no", F.struct("n", "mean")))
    )
    replicate_rows = (
        sample_stats.groupBy(*by)
        .agg(stats_by_sample.alias("_samples"))
        .withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
    )
    return replicate_rows.select(
        *map(quoted, by),
        "replicate",
        F.coalesce(F.col("_samples")[F.col("replicate")]["n"], F.lit(0)).alias(
            "n_drawn"
        ),
        F.col("_samples")[F.col("replicate")]["mean"].alias("sample_mean"),
        F.col("_samples")[0]["mean"].alias("full_mean"),
    )


def bootstrap_lift(
    df: DataFrame,
    arms: Arms,
    success: ColumnOrName,
    user_col: str,
    replicates: int = 1000,
    by: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Estimate the lift of B over A and its 95% confidence interval by Poisson bootstrap of users.

    Users with the same row and success counts are interchangeable, and the sum of their Poisson
    weights is also Poisson. One draw per count profile and replicate is therefore enough, so the
    resampling cost does not grow with the number of users.
    """

    @F.pandas_udf("array<bigint>")
    def generate_weights(n_users: pd.Series, seeds: pd.Series) -> pd.Series:
        weights = [
            np.append(n, np.random.default_rng(row_seed % 2**64).poisson(n, replicates))
            for n, row_seed in zip(n_users, seeds)
        ]
        return pd.Series(weights, dtype=object)

    count_cols = ["n_a", "good_a", "n_b", "good_b"]
    user_counts = (
        arms.enrolled(df, [*by, user_col])
        .groupBy(*by, user_col)
        .agg(*arm_counts(arms, success))
    )
    profiles = user_counts.groupBy(*by, *count_cols).agg(F.count("*").alias("_users"))
    weights = generate_weights("_users", row_hash(count_cols, seed))
    weighted = profiles.select("*", F.posexplode(weights).alias("_no", "_weight"))
    resamples = weighted.groupBy(*by, "_no").agg(
        F.sum("_weight").alias("_users"),
        *(F.sum(F.col("_weight") * F.col(c)).alias(c) for c in count_cols),
    )
    summary = (
        compare_rates(resamples)
        .groupBy(*by)
        .agg(
            F.coalesce(
                F.max(F.when(F.col("_no") == 0, F.col("_users"))), F.lit(0)
            ).alias("n_users"),
            F.max(F.when(F.col("_no") == 0, F.col("lift"))).alias("lift"),
            F.stddev_samp(F.when(F.col("_no") > 0, F.col("lift"))).alias("std_error"),
        )
    )
    lift = F.col("lift")
    margin = _Z_CRITICAL_95 * F.col("std_error")
    return summary.withColumns({"ci_low": lift - margin, "ci_high": lift + margin})
