"""Approximate distinct counts, percentiles and set overlaps using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.columns import (
    GRAINS,
    all_not_null,
    as_measure,
    explode_periods,
    quoted,
)
from metricloom.operators.ordered import with_row_number

# 2^14 registers give a distinct count error of about 0.8%, using at most 16 KB.
HLL_BITS = 14
# 2^15 retained hashes give an intersection error of about 0.55% of the union, using 256 KB.
THETA_BITS = 15
BLOCK_SKETCHES = 32
RANK_ERROR = 0.0001


def daily_user_sketches(df: DataFrame, date: str, user_col: str) -> DataFrame:
    """Return one row per ``day`` with ``n_rows`` and a HyperLogLog ``sketch`` of its users."""
    user_hash = F.when(F.col(user_col).isNotNull(), F.xxhash64(user_col))
    return (
        df.filter(F.col(date).isNotNull())
        .groupBy(F.col(date).cast("date").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(user_hash, HLL_BITS).alias("sketch"),
        )
    )


def active_users(sketches: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Estimate distinct users per period and for 'all' time from :func:`daily_user_sketches`."""
    agg_exprs = [
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_users"),
    ]
    period_sketches = sketches.select("*", explode_periods("day", grains))
    overall = sketches.groupBy(F.lit("all").alias("grain"))
    return (
        period_sketches.groupBy("grain", "period_start")
        .agg(*agg_exprs)
        .unionByName(overall.agg(F.min("day").alias("period_start"), *agg_exprs))
    )


def approx_percentiles(
    df: DataFrame,
    measure: str,
    percentiles: Sequence[int],
    by: Sequence[str] = (),
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Approximate percentiles in one scan, with a relative rank error of at most ``rank_error``."""
    values = df.select(*by, as_measure(measure).alias("_x")).filter(
        all_not_null([*by, "_x"])
    )
    estimates = F.percentile_approx(
        "_x", [p / 100 for p in percentiles], round(1 / rank_error)
    )
    group_stats = values.groupBy(*by).agg(
        F.count("*").alias("n_values"), estimates.alias("estimate")
    )
    exploded = group_stats.withColumn("percentile_no", F.lit(list(percentiles))).select(
        *map(quoted, by),
        "n_values",
        F.inline(F.arrays_zip("percentile_no", "estimate"))
    )
    return exploded.select(*by, "percentile_no", "n_values", "estimate")


def approx_overlaps(df: DataFrame, label: str, key: str) -> DataFrame:
    """Estimate pairwise set intersection sizes as ``set_a, set_b, size_a, size_b, shared``.

    To avoid a row-level self-join, each set is aggregated into a Theta sketch. Sketches are batched
    into blocks that are intersected pairwise, so each is shuffled once per block, not per pair.
    """
    sketch = F.theta_sketch_agg(F.xxhash64(key), THETA_BITS).alias("sketch")
    set_sketches = (
        df.filter(F.col(label).isNotNull() & F.col(key).isNotNull())
        .groupBy(F.col(label).alias("name"))
        .agg(sketch)
    )
    entry = F.struct(
        "position", "name", "sketch", F.theta_sketch_estimate("sketch").alias("size")
    )
    block_id = F.floor((F.col("position") - 1) / BLOCK_SKETCHES)
    blocks = (
        with_row_number(set_sketches, ["name"])
        .groupBy(block_id)
        .agg(F.collect_list(entry))
    )
    paired_block_id = F.explode(F.sequence(F.lit(0), "no_b")).alias("no_a")
    replicated_blocks = blocks.toDF("no_b", "later").select("later", paired_block_id)

    def estimate_overlap(a: Column, b: Column) -> Column:
        intersection_size = F.theta_sketch_estimate(
            F.theta_intersection(a["sketch"], b["sketch"])
        )
        return F.struct(
            a["name"].alias("set_a"),
            b["name"].alias("set_b"),
            a["size"].alias("size_a"),
            b["size"].alias("size_b"),
            F.least(intersection_size, a["size"], b["size"]).alias("shared"),
        )

    def intersect_with_preceding(b: Column) -> Column:
        preceding = F.filter("earlier", lambda a: a["position"] < b["position"])
        return F.transform(preceding, lambda a: estimate_overlap(a, b))

    # Spark estimates each sketch at 100 bytes, so hint a shuffle to avoid an oversized broadcast.
    block_pairs = replicated_blocks.join(
        blocks.toDF("no_a", "earlier").hint("shuffle_hash"), "no_a"
    )
    return block_pairs.select(
        F.inline(F.flatten(F.transform("later", intersect_with_preceding)))
    )
