"""User activity over time: sessionization, rolling distinct counts, funnels and survival curves."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from metricloom.functions.axis import (
    AxisInterval,
    floor_to_multiple,
    interval_to_ticks,
    to_ticks,
)
from metricloom.functions.columns import all_not_null, quoted
from metricloom.operators.joins import salted_join
from metricloom.operators.running import MergeableAggregate
from metricloom.sources.scratch import materialize

# Length of a time slice in gaps, which bounds the number of buckets per key in a slice.
SLICE_GAPS = 2**16


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    gap: AxisInterval,
    **totals: MergeableAggregate,
) -> DataFrame:
    """Aggregate each key's events into sessions, splitting where inactivity exceeds ``gap``.

    Returns the keys, a 1-based ``session_number`` in time order, ``session_start``,
    ``session_end``, ``n_events`` and the ``totals``. Events with a null key or time are dropped.

    Events in the same gap-sized time bucket always share a session, so they are aggregated before
    the shuffle, even for hot keys. Buckets are merged within time slices. If the events span
    several slices, one summary row per key and slice identifies sessions that cross a boundary.
    """
    gap_ticks = interval_to_ticks(events, time, gap)
    if gap_ticks < 0:
        raise ValueError("the gap must not be negative")
    valid_events = events.filter(all_not_null([*keys, time]))
    bucket_width = gap_ticks + 1
    min_tick, max_tick = (bound or 0 for bound in _time_bounds(valid_events, time))
    relative_tick = to_ticks(events, time) - min_tick
    key_cols = [quoted(key) for key in keys]
    aggregates = {
        "_first": MergeableAggregate("min", relative_tick),
        "_last": MergeableAggregate("max", relative_tick),
        "session_start": MergeableAggregate("min", quoted(time)),
        "session_end": MergeableAggregate("max", quoted(time)),
        "n_events": MergeableAggregate("sum", F.lit(1)),
        **totals,
    }
    merge_exprs = [agg.of(quoted(name)).alias(name) for name, agg in aggregates.items()]

    def is_new_session(window: WindowSpec) -> Column:
        idle_ticks = F.col("_first") - F.lag("_last").over(window)
        return F.coalesce(idle_ticks > gap_ticks, F.lit(True)).cast("long")

    buckets = valid_events.groupBy(
        *key_cols, floor_to_multiple(relative_tick, bucket_width).alias("_cell")
    ).agg(*(agg.of(agg.value).alias(name) for name, agg in aggregates.items()))
    slice_window = Window.partitionBy(*key_cols, "_slice").orderBy("_cell")
    sessions = (
        buckets.withColumn(
            "_slice", floor_to_multiple(F.col("_cell"), bucket_width * SLICE_GAPS)
        )
        .withColumn("_opens", is_new_session(slice_window))
        .withColumn("session_number", F.sum("_opens").over(slice_window))
        .groupBy(*key_cols, "_slice", "session_number")
        .agg(*merge_exprs)
    )
    if max_tick - min_tick >= bucket_width * SLICE_GAPS:
        partials = materialize(sessions)
        key_window = Window.partitionBy(*key_cols).orderBy("_slice")
        slices = partials.groupBy(*key_cols, "_slice").agg(
            *merge_exprs[:2], F.count("*").alias("_pieces")
        )
        start_counts = slices.withColumn(
            "_opened", F.col("_pieces") - 1 + is_new_session(key_window)
        )
        offset = (F.sum("_opened").over(key_window) - F.col("_pieces")).alias("_offset")
        sessions = (
            partials.join(
                start_counts.select(*key_cols, "_slice", offset), [*keys, "_slice"]
            )
            .groupBy(
                *key_cols,
                (F.col("session_number") + F.col("_offset")).alias("session_number"),
            )
            .agg(*merge_exprs)
        )
    return sessions.drop("_slice", "_first", "_last")


def rolling_distinct(
    df: DataFrame,
    member: str,
    date: str,
    windows: Mapping[str, int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact distinct member counts over trailing windows ending on each day.

    ``windows`` maps output columns to lengths in days. A segment has a row for every day from its
    own first to the table's last, including days without activity. Null members are ignored.

    An active day counts until it leaves the window or the member is active again. Each such range
    adds 1 to a difference array at its start and subtracts 1 at its end, so the input is shuffled
    once regardless of the number and length of the windows.
    """
    if min(windows.values()) < 1:
        raise ValueError("a window must have at least one day")
    keys = [quoted(name) for name in by]
    day = F.col("_day")
    max_length = max(windows.values())
    valid_rows = df.filter(all_not_null([*by, member, date]))
    # The date range bounds the size of each member's set of days and everything derived from it.
    active_days = F.sort_array(F.collect_set(F.col(quoted(date)).cast("date"))).alias(
        "_days"
    )
    member_days = (
        valid_rows.groupBy(*keys, quoted(member))
        .agg(active_days)
        .select(*keys, "_days", F.posexplode("_days").alias("_place", "_day"))
    )
    gap_days = F.least(
        F.datediff(F.get("_days", F.col("_place") + 1), day), F.lit(max_length)
    )
    gap_counts = materialize(
        member_days.groupBy(*keys, day, gap_days.alias("_pause")).count()
    )

    delta_structs = [
        F.struct(
            F.lit(name).alias("_window"),
            delta_day.alias("_day"),
            delta.alias("_change"),
        )
        for name, length in windows.items()
        for delta_day, delta in (
            (day, F.col("count")),
            (F.date_add(day, F.least("_pause", F.lit(length))), -F.col("count")),
        )
    ]
    daily_deltas = (
        gap_counts.select(*keys, F.inline(F.array(*delta_structs)))
        .groupBy(*keys, day)
        .pivot("_window", list(windows))
        .sum("_change")
    )
    date_window = Window.partitionBy(*keys).orderBy(day)
    running_counts = daily_deltas.select(
        *keys,
        day,
        F.date_sub(F.lead(day).over(date_window), 1).alias("_until"),
        *(F.sum(quoted(name)).over(date_window).alias(name) for name in windows),
    ).withColumn("_until", F.least("_until", gap_counts.agg(F.max(day)).scalar()))
    day_offsets = F.explode(F.sequence(F.lit(0), F.datediff("_until", day))).alias(
        "_later"
    )
    return (
        running_counts.filter(day <= F.col("_until"))
        .select("*", day_offsets)
        .select(*keys, F.date_add(day, "_later").alias(date), *map(quoted, windows))
    )


def funnel(
    events: DataFrame,
    user: str,
    time: str,
    stages: Sequence[Column],
    within: AxisInterval,
) -> DataFrame:
    """Return each user who enters the funnel, with their stage times in the ``reached`` array.

    A user enters at their earliest first-stage event. Each later stage is reached at the earliest
    matching event that is strictly after the previous stage and at most ``within`` after entry.
    The array ends where the user drops off. Events with a null user or time are dropped.

    Each stage uses a join on its own events and a min aggregate, so a user's events are never
    collected into a list.
    """
    valid_events = events.filter(all_not_null([user, time]))
    within_ticks = interval_to_ticks(events, time, within)
    event_time = F.struct(
        to_ticks(events, time).alias("place"), F.col(quoted(time)).alias("time")
    )
    min_exprs = [
        F.min(F.col("_moment")[name]).alias(f"_{name}") for name in ("place", "time")
    ]

    def get_stage_events(condition: Column) -> DataFrame:
        return valid_events.filter(condition).select(
            quoted(user), event_time.alias("_moment")
        )

    entries = get_stage_events(stages[0]).groupBy(quoted(user)).agg(*min_exprs)
    stage_dfs = [
        materialize(entries.withColumn("_deadline", F.col("_place") + within_ticks))
    ]
    for condition in stages[1:]:
        joined = salted_join(
            get_stage_events(condition), stage_dfs[-1].drop("_time"), [user]
        )
        in_window = F.col("_moment.place").between(
            F.col("_place") + 1, F.col("_deadline")
        )
        stage_dfs.append(
            materialize(
                joined.filter(in_window)
                .groupBy(quoted(user), "_deadline")
                .agg(*min_exprs)
            )
        )
    user_stages = reduce(DataFrame.unionByName, stage_dfs).groupBy(quoted(user))
    return user_stages.agg(F.sort_array(F.collect_list("_time")).alias("reached"))


def survival_curves(
    df: DataFrame, days: str, ended: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute Kaplan-Meier estimates per segment at each duration in ``days`` with an event.

    Cases that have not ``ended`` are right-censored. Returns ``n_at_risk``, ``n_ended``, the
    ``survival`` probability with Greenwood's ``std_error``, and the segment's ``median`` duration,
    which is null if over half survive. Rows are first aggregated to counts per duration.
    """
    keys = [quoted(name) for name in by]
    n_ended = F.col("n_ended")
    n_at_risk = F.col("n_at_risk")
    segment_window = Window.partitionBy(*keys)
    running_window = segment_window.orderBy(days)
    counts = (
        df.filter(all_not_null([*by, days]))
        .groupBy(*keys, days)
        .agg(F.count("*").alias("n_at_risk"), F.count_if(ended).alias("n_ended"))
        .withColumn(
            "n_at_risk", F.sum(n_at_risk).over(segment_window.orderBy(F.desc(days)))
        )
    )
    relative_error = F.sqrt(
        F.sum(F.try_divide(n_ended / n_at_risk, n_at_risk - n_ended)).over(
            running_window
        )
    )
    curves = (
        counts.filter(n_ended > 0)
        .withColumn("survival", F.product(1 - n_ended / n_at_risk).over(running_window))
        .withColumn("std_error", F.col("survival") * relative_error)
    )
    # Allow for floating-point error when the product should be exactly 0.5.
    median_candidate = F.when(F.col("survival") <= 0.5 + 1e-9, F.col(days))
    return curves.withColumn("median", F.min(median_candidate).over(segment_window))


def _time_bounds(df: DataFrame, time: str) -> tuple[int | None, int | None]:
    bounds = df.agg(
        F.min(quoted(time)).alias("first"), F.max(quoted(time)).alias("last")
    )
    return bounds.select(to_ticks(bounds, "first"), to_ticks(bounds, "last")).first()
