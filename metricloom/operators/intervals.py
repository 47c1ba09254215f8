"""Range joins: point-in-interval and interval overlap.

A naive range join compares every pair of rows that share a key. Here the axis is binned at several
levels, from single ticks to very wide bins. Each interval is assigned to a few bins sized to its
length, and each point probes one bin per level, which turns the range join into an equi-join. The
bins of an interval are disjoint, so each match is found once and needs no deduplication.

Intervals are closed, and a null end means unbounded. An interval with a null start, or an end
before its start, is empty. Null points and null keys never match.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.axis import require_same_axis, to_ticks
from metricloom.functions.columns import ColumnOrName, all_not_null, as_column, quoted
from metricloom.operators.joins import require_disjoint_columns
from metricloom.operators.pinned import materialize_summary
from metricloom.operators.running import MergeableAggregate
from metricloom.sources.scratch import materialize

# In a join, the bins of a level are 2^3 times as wide as those of the level below.
_LEVEL_BITS = 3


class Span(NamedTuple):
    """The names of the columns that hold an interval's ends: dates, timestamps or whole numbers."""

    start: str
    end: str


def interval_join(
    points: DataFrame, at: str, intervals: DataFrame, span: Span, by: Sequence[str] = ()
) -> DataFrame:
    """Join each point to every interval that has the same key and contains it.

    An interval spans at most nine bins, none wider than itself, so long and short intervals can be
    mixed freely. Both inputs are scanned twice, so materialize expensive ones first.
    """
    require_same_axis((points, at), *((intervals, name) for name in span))
    interval_cols = require_disjoint_columns(points, intervals, by)
    point_ticks = points.filter(all_not_null([*by, at])).withColumn(
        "_at", to_ticks(points, at)
    )
    clipped = _clip_intervals(intervals, span, by, *_point_bounds(point_ticks))

    n_bits = F.floor(F.log2(F.col("_to") - F.col("_from") + 1)).cast("int")
    with_level = clipped.withColumn("_level", n_bits - n_bits % _LEVEL_BITS)
    levels = sorted(
        level for (level,) in with_level.select("_level").distinct().collect()
    )
    binned = with_level.withColumn(
        "_bin", F.explode(F.sequence(_bin("_from"), _bin("_to")))
    )
    probes = point_ticks.withColumn("_level", F.explode(F.lit(levels or [0])))
    candidates = probes.withColumn("_bin", _bin("_at")).join(
        binned, [*by, "_level", "_bin"]
    )
    matches = candidates.filter(F.col("_at").between(F.col("_from"), F.col("_to")))
    return matches.select(*map(quoted, [*points.columns, *interval_cols]))


def overlap_join(
    left: DataFrame,
    left_span: Span,
    right: DataFrame,
    right_span: Span,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per pair of overlapping left and right intervals with the same key.

    Two intervals overlap when one contains the start of the other, so this is the union of two
    point-in-interval joins. Pairs with equal starts come only from the first, to avoid duplicates.
    """
    left = left.filter(is_nonempty(left_span))
    right = right.filter(is_nonempty(right_span))
    left_starts_later = interval_join(left, left_span.start, right, right_span, by)
    right_starts_later = interval_join(right, right_span.start, left, left_span, by)
    starts_differ = F.col(quoted(left_span.start)) != F.col(quoted(right_span.start))
    return left_starts_later.unionByName(right_starts_later.filter(starts_differ))


def interval_totals(
    points: DataFrame,
    at: str,
    intervals: DataFrame,
    span: Span,
    by: Sequence[str] = (),
    **totals: MergeableAggregate,
) -> DataFrame:
    """Add aggregates over the same-key intervals that contain each point, or null if none do.

    Equivalent to aggregating :func:`interval_join`, but without generating the pairs, so the cost
    per point is independent of how many intervals contain it. Bin width doubles at each level, as
    in a segment tree. Each interval is covered exactly by at most two bins per level, and is
    pre-aggregated into them before the shuffle. No subtraction is used, so a very large value
    causes no rounding error outside its own interval.
    """
    require_same_axis((points, at), *((intervals, name) for name in span))
    keys = [quoted(name) for name in by]
    point_ticks = points.withColumn("_at", to_ticks(points, at))
    queries = materialize(
        point_ticks.filter(all_not_null([*by, at])).select(*keys, "_at").distinct()
    )
    min_tick, max_tick = _point_bounds(queries)
    height = (max_tick - min_tick).bit_length()
    # Offset ticks to start at a power of two, so that bin IDs are unique across levels.
    offset = 2**height - min_tick
    levels = F.explode(F.lit(list(range(height + 1))))

    aggregates = {f"_value{i}": agg for i, agg in enumerate(totals.values())}
    agg_exprs = [agg.of(name).alias(name) for name, agg in aggregates.items()]
    bin_totals = (
        _clip_intervals(intervals, span, by, min_tick, max_tick)
        .withColumns({name: as_column(agg.value) for name, agg in aggregates.items()})
        .withColumn("_before", F.col("_from") + (offset - 1))
        .withColumn("_after", F.col("_to") + (offset + 1))
        .withColumn("_level", levels)
        .withColumn(
            "_bin", F.explode(_boundary_bins(_bin("_before") + 1, _bin("_after")))
        )
        .filter(F.col("_bin").isNotNull())
        .groupBy(*keys, "_bin")
        .agg(*agg_exprs)
    )
    probes = queries.withColumn("_level", levels).withColumn(
        "_bin", _bin(F.col("_at") + offset)
    )
    point_totals = (
        probes.join(bin_totals, [*by, "_bin"]).groupBy(*keys, "_at").agg(*agg_exprs)
    )
    renamed = materialize(
        point_totals.withColumnsRenamed(dict(zip(aggregates, totals)))
    )
    joined = materialize_summary(renamed).join_to(point_ticks, [*by, "_at"], "left")
    return joined.select(*map(quoted, [*points.columns, *totals]))


def _boundary_bins(start: Column, stop: Column) -> Column:
    """Return the edge bins of ``[start, stop)`` whose parent bin extends outside that range."""
    edges = F.when(start % 2 == 1, start), F.when(stop % 2 == 1, stop - 1)
    return F.when(start < stop, F.array(*edges))


def _bin(tick: ColumnOrName) -> Column:
    return F.call_function("shiftright", tick, "_level")


def _point_bounds(point_ticks: DataFrame) -> tuple[int, int]:
    min_tick, max_tick = point_ticks.agg(F.min("_at"), F.max("_at")).first()
    return min_tick or 0, max_tick or 0


def is_nonempty(span: Span) -> Column:
    """Return whether an interval contains at least one point."""
    start, end = (F.col(quoted(name)) for name in span)
    return start.isNotNull() & (end.isNull() | (end >= start))


def _clip_intervals(
    intervals: DataFrame, span: Span, by: Sequence[str], min_tick: int, max_tick: int
) -> DataFrame:
    """Add ``_from`` and ``_to``, clipped to the tick range. Null ends become ``max_tick``."""
    bounds = {
        "_from": F.greatest(to_ticks(intervals, span.start), F.lit(min_tick)),
        "_to": F.least(to_ticks(intervals, span.end), F.lit(max_tick)),
    }
    valid_intervals = intervals.filter(all_not_null(by) & is_nonempty(span))
    return valid_intervals.withColumns(bounds).filter(F.col("_from") <= F.col("_to"))
