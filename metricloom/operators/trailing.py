"""Sums, minima and maxima over a trailing time window, for keys of any size.

Spark's sliding frame processes a key in one task and re-aggregates the whole frame for each row.
This module splits the axis into window-sized blocks (van Herk, 1992; Gil and Werman, 1993). Each
window is then a prefix of one block plus a suffix of the previous block, and both are running
aggregates, so the cost is independent of the number of rows per window. Nothing is subtracted, so
a very large value causes no rounding error after it leaves the window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.axis import (
    AxisInterval,
    floor_to_multiple,
    interval_to_ticks,
    to_ticks,
)
from metricloom.functions.columns import all_not_null, quoted
from metricloom.operators.running import MergeableAggregate, with_running_totals
from metricloom.sources.scratch import materialize


def with_trailing_totals(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    window: AxisInterval,
    **totals: MergeableAggregate,
) -> DataFrame:
    """Add per-key aggregates over the trailing window ``(time - window, time]`` to each row.

    The window includes the current row and its ties. Rows with a null key or time are excluded from
    all windows and get null results. An aggregate with no input values is also null. ``df`` is
    scanned more than once, so materialize it first if it is expensive to compute.
    """
    width = interval_to_ticks(df, time, window)
    if width < 1:
        raise ValueError("the window must last at least one tick")
    row_tick = to_ticks(df, time)
    value_tick = F.col("_at")
    aggregates = {f"_value{i}": agg for i, agg in enumerate(totals.values())}
    tick_totals = materialize(
        df.filter(all_not_null([*keys, time]))
        .groupBy(*map(quoted, keys), row_tick.alias("_at"))
        .agg(*(agg.of(agg.value).alias(name) for name, agg in aggregates.items()))
    )

    def scan_blocks(
        rows: DataFrame, suffix: str, block: Column, bound: Column, sign: int
    ) -> DataFrame:
        """Aggregate each block up to ``bound``. Probes add no values, so ties can span partitions."""
        values = tick_totals.withColumns(
            {
                "_block": floor_to_multiple(value_tick, width),
                "_place": sign * value_tick,
            }
        )
        probes = rows.withColumns({"_block": block, "_place": sign * bound})
        combined = probes.unionByName(values, allowMissingColumns=True)
        partial_aggs = {
            name + suffix: MergeableAggregate(agg.kind, name)
            for name, agg in aggregates.items()
        }
        scanned = with_running_totals(
            combined, [*keys, "_block"], ["_place"], **partial_aggs
        )
        return scanned.filter(value_tick.isNull()).select(
            *map(quoted, rows.columns), *partial_aggs
        )

    block_start = floor_to_multiple(row_tick, width)
    prefix_totals = materialize(scan_blocks(df, "_head", block_start, row_tick, sign=1))
    partials = scan_blocks(
        prefix_totals, "_tail", block_start - width, row_tick - width + 1, sign=-1
    )
    output_cols = (
        agg.of_two(F.col(f"{value}_head"), F.col(f"{value}_tail")).alias(name)
        for name, (value, agg) in zip(totals, aggregates.items())
    )
    return partials.select(*map(quoted, df.columns), *output_cols)
