"""Exact quantiles for groups of any size.

Spark's ``percentile`` buffers every distinct value of a group in a single task's memory. This
module uses histogram refinement instead. The first scan counts rows per histogram cell to find the
few cells that contain the target ranks. Later scans refine only those cells, until each holds a
single distinct value. Only counts are shuffled. Small integers need one scan, most data needs two,
and the worst case is three.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.columns import (
    COARSE_BUCKETS,
    FINE_BUCKETS,
    log_bucket,
    quoted,
)
from metricloom.operators.pinned import Pinned, materialize_summary
from metricloom.operators.reshape import ROW_WEIGHT, MEASURE, VALUE, stack_measures

Levels = Mapping[str, float]

# A cell with more rows than this is split into fine cells before its values are sorted.
CELL_ROWS = 2_000_000


def percentile_levels(*percentiles: int) -> dict[str, float]:
    """Return quantile levels keyed by percentile name, e.g. 25 gives ``{"p25": 0.25}``."""
    return {f"p{percentile}": percentile / 100 for percentile in percentiles}


QUARTILES = percentile_levels(25, 50, 75)


def quantiles(
    df: DataFrame,
    measures: Sequence[str],
    levels: Levels,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute quantiles, linearly interpolated at index ``(n - 1) * level`` of the sorted values.

    Returns ``by``, ``measure``, ``n_values`` and a column per named level, for each group and
    measure with a non-null value. ``weight`` names a column of positive frequency weights.
    ``df`` is scanned more than once, so materialize it first if it is expensive to compute.
    """
    if not levels or not all(0 <= level <= 1 for level in levels.values()):
        raise ValueError(f"need quantile levels between 0 and 1, got {dict(levels)}")
    keys = [*by, MEASURE]
    positions = {
        name: (F.col("n_values") - 1) * float(level) for name, level in levels.items()
    }
    start_rank = F.col("_below")
    end_rank = F.col("_below") + F.col("_rows")
    has_target_rank = reduce(
        or_,
        (
            (start_rank <= F.ceil(pos)) & (end_rank > F.floor(pos))
            for pos in positions.values()
        ),
    )
    values = stack_measures(df, measures, by, weight).filter(F.col(VALUE).isNotNull())

    cell = log_bucket(VALUE, COARSE_BUCKETS)
    cells = materialize_summary(
        _count_cells(values, keys, cell).filter(has_target_rank)
    )
    if _has_multi_value_cells(cells, more_rows_than=CELL_ROWS):
        parent = cell
        cell = log_bucket(VALUE, FINE_BUCKETS)
        cells = materialize_summary(
            _split_cells(values, cells, keys, parent, cell).filter(has_target_rank)
        )
    value_counts = cells.rows
    if _has_multi_value_cells(cells):
        value_counts = _split_cells(values, cells, keys, cell, F.col(VALUE))
    quantile_exprs = [_interpolate(pos).alias(name) for name, pos in positions.items()]
    return value_counts.groupBy(*keys, "n_values").agg(*quantile_exprs)


def medians(
    df: DataFrame, measure: str, by: Sequence[str], name: str = "median"
) -> DataFrame:
    """Return the exact median per group, with columns ``by``, ``n_values`` and ``name``."""
    return quantiles(df, [measure], {name: 0.5}, by).drop(MEASURE)


def _aggregate_cells(df: DataFrame, keys: Sequence[str], cell: Column) -> DataFrame:
    return df.groupBy(*keys, cell.alias("_cell")).agg(
        F.sum(ROW_WEIGHT).alias("_rows"),
        F.min(VALUE).alias("_low"),
        F.max(VALUE).alias("_high"),
    )


def _count_cells(values: DataFrame, keys: Sequence[str], cell: Column) -> DataFrame:
    """Return each non-empty cell with its group size and the count of values in lower cells."""
    group_window = Window.partitionBy(*map(quoted, keys))
    return _aggregate_cells(values, keys, cell).select(
        "*",
        F.sum("_rows").over(group_window).alias("n_values"),
        (F.sum("_rows").over(group_window.orderBy("_cell")) - F.col("_rows")).alias(
            "_below"
        ),
    )


def _split_cells(
    values: DataFrame, cells: Pinned, keys: Sequence[str], parent: Column, child: Column
) -> DataFrame:
    """Split ``cells``, bucketed by the ``parent`` expression, into finer cells using ``child``."""
    quoted_keys = [quoted(key) for key in keys]
    parent_cells = cells.select(
        *quoted_keys,
        "n_values",
        F.col("_cell").alias("_parent"),
        F.col("_below").alias("_before"),
    )
    matched = parent_cells.join_to(
        values.withColumn("_parent", parent), [*keys, "_parent"]
    )
    child_cells = _aggregate_cells(
        matched, [*keys, "n_values", "_parent", "_before"], child
    )
    cum_count = F.sum("_rows").over(
        Window.partitionBy(*quoted_keys, "_parent").orderBy("_cell")
    )
    # Repartition by group so this window and the final aggregation share one shuffle.
    return child_cells.repartition(*keys).withColumn(
        "_below", F.col("_before") + cum_count - F.col("_rows")
    )


def _has_multi_value_cells(cells: Pinned, more_rows_than: int = 0) -> bool:
    is_multi_value = F.col("_low") < F.col("_high")
    return not cells.rows.filter(
        is_multi_value & (F.col("_rows") > more_rows_than)
    ).isEmpty()


def _interpolate(position: Column) -> Column:
    lower, upper = (
        F.min(F.when(F.col("_below") + F.col("_rows") > rank, F.col("_low")))
        for rank in (F.floor(position), F.ceil(position))
    )
    fraction = position - F.floor(position)
    return F.when(lower == upper, lower).otherwise(lower + (upper - lower) * fraction)
