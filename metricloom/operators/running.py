"""Running sums, minima and maxima that scale to large or skewed keys.

A key with more rows than a set fraction of a partition is split into ranges by sort order. Each
range is aggregated independently and then merged with the aggregate of all preceding ranges, which
requires one small record per range. The rows are shuffled once.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.columns import ColumnOrName, any_not_null, as_column, quoted
from metricloom.operators.ordered import (
    PARTS_PER_SLICE,
    SAMPLED_PER_PART,
    estimate_partition_count,
    with_range_partition_id,
)
from metricloom.operators.pinned import materialize_summary


class MergeableAggregate(NamedTuple):
    """An aggregate whose partial results can be merged. Nulls are ignored."""

    kind: Literal["sum", "min", "max"]
    value: ColumnOrName

    def of(self, column: ColumnOrName) -> Column:
        """Aggregate a column of input values or partial results."""
        return {"sum": F.sum, "min": F.min, "max": F.max}[self.kind](as_column(column))

    def of_two(self, left: Column, right: Column) -> Column:
        """Merge two partial results."""
        if self.kind == "sum":
            return F.coalesce(left + right, left, right)
        return (F.least if self.kind == "min" else F.greatest)(left, right)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **totals: MergeableAggregate,
) -> DataFrame:
    """Add running aggregates per key, up to and including the current row and its ties.

    Rows are sorted ascending with nulls first, and null keys compare equal. Rows whose aggregate
    inputs are all null contribute nothing, so they are spread across tasks even if they all tie.
    ``df`` is scanned more than once, so materialize it first if it is expensive to compute.
    """
    n_partitions, keys = estimate_partition_count(df), [quoted(key) for key in keys]
    n_ranges = n_partitions * PARTS_PER_SLICE
    has_value = any_not_null([agg.value for agg in totals.values()])
    salt = F.when(has_value, -1).otherwise(F.spark_partition_id()).alias("_turn")
    # Spark would constant-fold a literal key and use a nested loop join against the boundaries.
    dummy_key = F.lit(0) if keys else F.least(F.spark_partition_id(), F.lit(0))
    range_cols = {
        "_key": F.struct(dummy_key.alias("_all"), *keys),
        "_order": F.struct(*map(quoted, order_by), salt),
    }
    fraction = min(n_ranges * SAMPLED_PER_PART / max(df.count(), 1), 1.0)
    boundaries = materialize_summary(
        _partition_boundaries(df.sample(fraction, seed=0).withColumns(range_cols))
    )

    def assign_ranges(input_df: DataFrame) -> DataFrame:
        return with_range_partition_id(
            boundaries.join_to(input_df.withColumns(range_cols), ["_key"], "left"),
            n_ranges,
        )

    partial_aggs = {f"_own{i}": agg for i, agg in enumerate(totals.values())}
    range_totals = (
        assign_ranges(df.filter(has_value))
        .filter(F.col("_cuts").isNotNull())
        .groupBy("_key", "_part")
        .agg(*(agg.of(agg.value).alias(name) for name, agg in partial_aggs.items()))
    )
    range_ids = F.explode(F.sequence(F.lit(0), F.size("_cuts"))).alias("_part")
    prefix_window = (
        Window.partitionBy("_key")
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix = F.struct(
        *(
            agg.of(name).over(prefix_window).alias(name)
            for name, agg in partial_aggs.items()
        )
    )
    prefix_totals = (
        boundaries.rows.select("_key", range_ids)
        .join(range_totals, ["_key", "_part"], "left")
        .select("_key", "_part", prefix.alias("_before"))
    )

    # Assign each key's ranges to partitions round-robin, since hashing them could cause skew.
    partition_id = F.pmod(
        F.pmod(F.hash("_key"), n_partitions) + F.col("_part"), n_partitions
    )
    columns = [quoted(name) for name in df.columns]
    assigned = assign_ranges(df).select(*columns, "_part", partition_id.alias("_slice"))
    running_window = Window.partitionBy(*keys, "_part", "_slice").orderBy(
        *map(quoted, order_by)
    )
    local_totals = assigned.repartitionById(n_partitions, "_slice").withColumns(
        {
            name: agg.of(agg.value).over(running_window)
            for name, agg in partial_aggs.items()
        }
    )
    keyed = local_totals.withColumn("_key", range_cols["_key"])
    results = (
        agg.of_two(F.col(name), F.col("_before")[name])
        for name, agg in partial_aggs.items()
    )
    # Arrow cannot collect a null struct that has a non-nullable field.
    nullable_prefix = F.col("_before").cast(
        prefix_totals.schema.toNullable()["_before"].dataType
    )
    joined = materialize_summary(
        prefix_totals.withColumn("_before", nullable_prefix)
    ).join_to(keyed, ["_key", "_part"], "left")
    return joined.select(
        *columns, *(result.alias(name) for name, result in zip(totals, results))
    )


def _partition_boundaries(sample: DataFrame) -> DataFrame:
    """Return the range upper bounds for each key with enough sampled rows to fill a range."""
    row_number = F.row_number().over(Window.partitionBy("_key").orderBy("_order"))
    numbered = sample.select("_key", "_order", row_number.alias("_number"))
    boundaries = numbered.filter(F.col("_number") % SAMPLED_PER_PART == 0)
    return boundaries.groupBy("_key").agg(
        F.sort_array(F.collect_set("_order")).alias("_cuts")
    )
