"""Row number, rank and lag for tables and groups too large for one task.

A window sends each group to one task, and an unpartitioned window sends the whole table. Here the
rows are range-partitioned evenly by sort order instead, so a large group spans many partitions
(slices). Each partition is processed independently and then adjusted for the preceding ones, which
takes one small record per partition. The rows are shuffled once.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.columns import ColumnOrName, quoted
from metricloom.functions.draws import uniform_draw
from metricloom.operators.pinned import materialize_summary
from metricloom.sources.scratch import configure_checkpoint_dir

# Maximum input size per partition, in bytes as stored.
SLICE_BYTES = 64 * 2**20
PARTS_PER_SLICE = 4
SAMPLED_PER_PART = 16

# monotonically_increasing_id() stores the row index within a partition in its lowest 33 bits.
_ROWS_PER_SLICE = 2**33


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str = "position"
) -> DataFrame:
    """Sort the table and add consecutive row numbers starting at 1.

    The output partitions are globally ordered, so files written from them are too.
    """
    configure_checkpoint_dir(df.sparkSession)
    # Spark resamples the range boundaries on every action, so checkpoint before relying on them.
    # Using the input partition ID as a tiebreaker spreads even identical rows across partitions.
    partitioned = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(estimate_partition_count(df), *order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id() % _ROWS_PER_SLICE)
        .checkpoint()
    )
    sizes = dict(partitioned.groupBy("_slice").count().collect())
    ordered_sizes = (
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))
    )
    offsets = F.from_json(
        F.lit(str(list(accumulate(ordered_sizes, initial=1)))), "array<bigint>"
    )
    return partitioned.withColumn(name, F.get(offsets, "_slice") + F.col("_row")).drop(
        "_slice", "_row"
    )


def with_rank(
    df: DataFrame, measure: str, by: Sequence[str], name: str = "rank"
) -> DataFrame:
    """Add each row's SQL ``RANK`` in its group by descending ``measure``. Nulls are not allowed."""
    numbered = with_row_number(df, [*by, F.desc(measure)], "_place")
    ties = materialize_summary(
        numbered.groupBy(*by, measure).agg(F.min("_place").alias("_tie"))
    )
    groups = materialize_summary(
        ties.rows.groupBy(*by).agg(F.min("_tie").alias("_top"))
    )
    joined = groups.join_to(ties.join_to(numbered, [*by, measure]), by)
    return joined.select(
        *map(quoted, df.columns), (F.col("_tie") - F.col("_top") + 1).alias(name)
    )


def with_sequence(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Number the rows of each key in ascending order, treating null keys as equal.

    Adds a 1-based ``sequence_no`` and two structs of the non-key columns: the key's ``first_row``,
    and ``previous_row``, which is null for the first row. ``order_by`` should be unique within a
    key. ``df`` is scanned more than once, so materialize it first if it is expensive to compute.
    """
    n_partitions = estimate_partition_count(df)
    row = F.struct(*(name for name in df.columns if name not in keys))
    keyed = df.withColumns({"_key": F.struct(*keys), "_order": F.struct(*order_by)})
    with_parts = _split_skewed_keys(keyed, n_partitions * PARTS_PER_SLICE)

    # One record per part of a split key, so the size is bounded by the number of partitions.
    key_window = Window.partitionBy("_key").orderBy("_part")
    preceding_state = (
        with_parts.filter(F.col("_cuts").isNotNull())
        .groupBy("_key", "_part")
        .agg(
            F.count("*").alias("n"),
            F.min_by(row, "_order").alias("first"),
            F.max_by(row, "_order").alias("last"),
        )
        .select(
            "_key",
            "_part",
            (F.sum("n").over(key_window) - F.col("n")).alias("_rows_before"),
            F.first("first").over(key_window).alias("_first_before"),
            F.lag("last").over(key_window).alias("_last_before"),
        )
    )

    # Assign a key's parts to partitions round-robin, since hash collisions could reintroduce skew.
    partition_id = F.pmod(
        F.pmod(F.hash(*keys), n_partitions) + F.col("_part"), n_partitions
    )
    assigned = with_parts.select(*df.columns, "_part", partition_id.alias("_slice"))
    part_window = Window.partitionBy(*keys, "_part", "_slice").orderBy(*order_by)
    windowed = assigned.repartitionById(n_partitions, "_slice").select(
        "*",
        F.struct(*keys).alias("_key"),
        F.row_number().over(part_window).alias("_number"),
        F.first(row)
        .over(part_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("_first"),
        F.lag(row).over(part_window).alias("_previous"),
    )
    return windowed.join(
        F.broadcast(preceding_state), ["_key", "_part"], "left"
    ).select(
        *map(quoted, df.columns),
        (F.col("_number") + F.coalesce("_rows_before", F.lit(0))).alias("sequence_no"),
        F.coalesce("_first_before", "_first").alias("first_row"),
        F.coalesce("_previous", "_last_before").alias("previous_row"),
    )


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate a partition count from the input size of ``df``.

    The result is at least the configured shuffle partitions or, if unset, the default parallelism.
    Without an explicit count, Spark coalesces partitions by compressed size, and the rows of a hot
    key compress so well that they would end up in one partition again.
    """
    spark = df.sparkSession
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    leaf_sizes = (
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    # Spark estimates an unknown size as Long.MaxValue, and a join as the product of its inputs.
    n_bytes = min(
        sum(size for size in leaf_sizes if size < 2**62),
        int(plan.stats().sizeInBytes()),
    )
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    min_partitions = int(shuffle_partitions or spark.sparkContext.defaultParallelism)
    return max(math.ceil(n_bytes / SLICE_BYTES), min_partitions)


def with_range_partition_id(df: DataFrame, n_parts: int) -> DataFrame:
    """Add ``_part``: the number of sorted ``_cuts`` below ``_order``, found by binary search."""
    result = df.withColumn("_part", F.lit(0))
    part = F.col("_part")
    for step in (2**power for power in range(n_parts.bit_length(), -1, -1)):
        above_boundary = F.get("_cuts", part + (step - 1)) < F.col("_order")
        result = result.withColumn(
            "_part", part + F.when(above_boundary, step).otherwise(0)
        )
    return result


def _split_skewed_keys(keyed: DataFrame, n_parts: int) -> DataFrame:
    """Split each key with more than ``1 / n_parts`` of the rows into ranges of about that size.

    Adds the key's range boundaries as ``_cuts`` (null for unsplit keys) and the row's ``_part``.
    Boundaries come from a hash-based sample, so they are deterministic across scans and retries.
    """
    fraction = n_parts * SAMPLED_PER_PART / max(keyed.count(), 1)
    sample = keyed.filter(uniform_draw("_key", "_order") < fraction)
    row_number = F.row_number().over(Window.partitionBy("_key").orderBy("_order"))
    numbered = sample.select("_key", "_order").distinct().withColumn("_no", row_number)
    boundaries_by_key = numbered.filter(F.col("_no") % SAMPLED_PER_PART == 0).groupBy(
        "_key"
    )
    boundaries = boundaries_by_key.agg(
        F.sort_array(F.collect_list("_order")).alias("_cuts")
    )
    return with_range_partition_id(
        keyed.join(F.broadcast(boundaries), "_key", "left"), n_parts
    )
