"""Sweep-line operators that merge overlapping intervals and measure concurrency.

Neither operator needs a self-join. Both use running totals along the axis, so a key of any size is
split into ranges that are processed in parallel. Intervals follow the conventions of
:mod:`metricloom.operators.intervals`: both bounds are inclusive, and a null end is unbounded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.functions.axis import (
    AxisInterval,
    floor_to_multiple,
    interval_to_ticks,
    require_same_axis,
    to_ticks,
    from_ticks,
)
from metricloom.functions.columns import all_not_null, quoted
from metricloom.operators.intervals import Span, is_nonempty
from metricloom.operators.running import MergeableAggregate, with_running_totals
from metricloom.sources.scratch import materialize

_MAX_TICK = 2**63 - 1


def merge_intervals(
    intervals: DataFrame,
    span: Span,
    by: Sequence[str] = (),
    gap: AxisInterval | None = None,
    **totals: MergeableAggregate,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap`` apart into one row per run.

    Returns the keys, a 1-based ``run_number`` in axis order, the run's bounds named as in ``span``,
    ``n_intervals`` and the ``totals``. The output can be merged again with later intervals.

    Intervals that start in the same gap-sized bucket always share a run, so they are aggregated
    before the shuffle. A bucket begins a new run if it starts more than ``gap`` after the maximum
    end of all earlier buckets.
    """
    gap_ticks = 0 if gap is None else interval_to_ticks(intervals, span.start, gap)
    if gap_ticks < 0:
        raise ValueError("the gap must not be negative")
    keys, (start, end) = [quoted(name) for name in by], (
        to_ticks(intervals, name) for name in span
    )
    aggregates = {
        "_from": MergeableAggregate("min", start),
        "_to": MergeableAggregate("max", F.coalesce(end, F.lit(_MAX_TICK))),
        "n_intervals": MergeableAggregate("sum", F.lit(1)),
        **totals,
    }
    buckets = materialize(
        _filter_valid_intervals(intervals, span, by)
        .groupBy(*keys, floor_to_multiple(start, gap_ticks + 1).alias("_cell"))
        .agg(*(agg.of(agg.value).alias(name) for name, agg in aggregates.items()))
        .drop("_cell")
    )

    # Emit each end one tick after its start, so the running max covers earlier buckets only.
    lower, upper = F.col("_from"), F.col("_to")
    end_markers = buckets.select(
        *keys, (lower + 1).alias("_from"), upper.alias("_offer")
    )
    combined = buckets.unionByName(end_markers, allowMissingColumns=True)
    flagged = materialize(
        with_running_totals(
            combined, by, ["_from"], _reach=MergeableAggregate("max", "_offer")
        )
        .filter(F.col("_offer").isNull())
        .withColumn(
            "_opens",
            F.coalesce(lower - gap_ticks > F.col("_reach"), F.lit(True)).cast("long"),
        )
        .drop("_offer", "_reach")
    )
    runs = (
        with_running_totals(
            flagged, by, ["_from"], run_number=MergeableAggregate("sum", "_opens")
        )
        .groupBy(*keys, "run_number")
        .agg(*(agg.of(quoted(name)).alias(name) for name, agg in aggregates.items()))
    )
    tick_bounds = zip(span, (lower, F.when(upper < _MAX_TICK, upper)))
    bounds = (
        from_ticks(intervals, name, tick).alias(name) for name, tick in tick_bounds
    )
    return runs.select(
        *keys, "run_number", *bounds, "n_intervals", *map(quoted, totals)
    )


def peak_concurrency(
    intervals: DataFrame, span: Span, period: AxisInterval, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the peak and mean number of concurrent intervals per key and period.

    Returns the keys, ``period_start``, ``n_started``, ``peak``, its first occurrence ``peak_at``,
    and ``mean_open`` over the period's ticks. Periods are aligned to the Unix epoch or to 0. A key
    has a row for every period from its own first to the table's last, including idle periods.

    Each interval becomes a +1 delta at its start and a -1 delta after its end, however many periods
    it spans. Deltas at the same tick are summed before the shuffle.
    """
    period_ticks = interval_to_ticks(intervals, span.start, period)
    if period_ticks < 1:
        raise ValueError("a period must last at least one tick")
    keys, (start, end) = [quoted(name) for name in by], (
        to_ticks(intervals, name) for name in span
    )
    tick = F.col("_at")
    delta = F.col("_change")
    concurrency = F.col("_level")
    endpoints = F.stack(F.lit(2), start, F.lit(1), end + 1, F.lit(-1)).alias(
        "_at", "_change"
    )
    deltas = materialize(
        _filter_valid_intervals(intervals, span, by)
        .select(*keys, endpoints)
        .filter(tick.isNotNull())
        .groupBy(*keys, "_at")
        .agg(F.count_if(delta > 0).alias("_started"), F.sum(delta).alias("_change"))
    )
    (max_tick,) = deltas.agg(
        F.max(F.when(F.col("_started") > 0, tick).otherwise(tick - 1))
    ).first()
    last_period = (max_tick or 0) // period_ticks * period_ticks

    # A zero delta at each period start captures the concurrency carried over into that period.
    period_starts = F.sequence(
        floor_to_multiple(F.col("_first"), period_ticks),
        F.lit(last_period),
        F.lit(period_ticks),
    )
    markers = (
        deltas.groupBy(*keys)
        .agg(F.min(tick).alias("_first"))
        .select(*keys, F.explode(period_starts).alias("_at"))
        .withColumns({"_started": F.lit(0), "_change": F.lit(0)})
    )
    combined = deltas.filter(tick < last_period + period_ticks).unionByName(
        materialize(markers)
    )
    periods = (
        with_running_totals(
            combined, by, ["_at"], _level=MergeableAggregate("sum", "_change")
        )
        .groupBy(*keys, floor_to_multiple(tick, period_ticks).alias("_period"))
        .agg(
            F.sum("_started").alias("n_started"),
            F.min(F.struct((-concurrency).alias("depth"), tick)).alias("_top"),
            F.max_by(concurrency, tick).cast("decimal(19, 0)").alias("_final"),
            F.sum(delta.cast("decimal(19, 0)") * F.pmod(tick, period_ticks)).alias(
                "_missed"
            ),
        )
    )
    # Apply the final concurrency to the whole period, then correct for the ticks before each delta.
    area = F.col("_final") * period_ticks - F.col("_missed")
    return periods.select(
        *keys,
        from_ticks(intervals, span.start, F.col("_period")).alias("period_start"),
        "n_started",
        (-F.col("_top.depth")).alias("peak"),
        from_ticks(intervals, span.start, F.col("_top._at")).alias("peak_at"),
        (area.cast("double") / period_ticks).alias("mean_open"),
    )


def _filter_valid_intervals(
    intervals: DataFrame, span: Span, by: Sequence[str]
) -> DataFrame:
    require_same_axis(*((intervals, name) for name in span))
    return intervals.filter(all_not_null(by) & is_nonempty(span))
