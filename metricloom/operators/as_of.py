"""As-of joins: match each row to the nearest row in time from another table.

Each row is compared with at most one other. The two tables are merged in time order, and a running
maximum forward-fills the latest right row, including across the range partitions of a large key.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.functions.axis import (
    AxisInterval,
    interval_to_ticks,
    require_same_axis,
    to_ticks,
)
from metricloom.functions.columns import all_not_null, quoted
from metricloom.operators.joins import require_disjoint_columns
from metricloom.operators.pinned import materialize_summary
from metricloom.operators.running import MergeableAggregate, with_running_totals
from metricloom.sources.scratch import materialize

# A forward search is a backward search on negated times.
_DIRECTION_SIGNS = {"backward": (1,), "forward": (-1,), "nearest": (1, -1)}


@dataclass(frozen=True)
class AsOfJoinSpec:
    """Matching rules for an as-of join.

    ``left_on`` and ``right_on`` name date, timestamp or integer columns, and ``by`` lists the
    equi-join keys. A left row matches the latest right row at or before it ('backward'), the
    earliest at or after it ('forward'), or the closer of the two, with ties going to the earlier
    ('nearest'). ``strict`` excludes exact time matches, and ``tolerance`` is the maximum distance.
    """

    left_on: str
    right_on: str
    by: Sequence[str] = ()
    direction: Literal["backward", "forward", "nearest"] = "backward"
    strict: bool = False
    tolerance: AxisInterval | None = None

    def __post_init__(self) -> None:
        if self.direction not in _DIRECTION_SIGNS:
            raise ValueError(
                f"direction must be one of {list(_DIRECTION_SIGNS)}: {self.direction!r}"
            )


def as_of_join(left: DataFrame, right: DataFrame, spec: AsOfJoinSpec) -> DataFrame:
    """Return each left row once with its match's non-key columns, or nulls if it has no match.

    Null times and join keys never match. Among right rows with the same key and time, the one that
    sorts last, comparing columns in order, is used. Both tables may be large. Both are scanned more
    than once, so materialize expensive inputs first.
    """
    require_same_axis((left, spec.left_on), (right, spec.right_on))
    right_cols = require_disjoint_columns(left, right, spec.by)
    valid_right = right.filter(all_not_null([*spec.by, spec.right_on]))
    join_keys = [quoted(name) for name in spec.by]
    match_cols = []
    distance = F.col("_at") - F.col("_latest.time")
    max_distance = (
        distance
        if spec.tolerance is None
        else interval_to_ticks(left, spec.left_on, spec.tolerance)
    )

    result_df = left
    for pass_idx, sign in enumerate(_DIRECTION_SIGNS[spec.direction]):
        right_time = sign * to_ticks(right, spec.right_on)
        right_struct = F.struct(
            right_time.alias("time"), F.struct(*map(quoted, right_cols)).alias("row")
        )
        # In strict mode, right rows take effect one tick later, which excludes exact matches.
        effective_time = right_time + int(spec.strict)
        right_events = valid_right.select(
            *join_keys, effective_time.alias("_at"), right_struct.alias("_offer")
        )
        result_df = materialize(result_df) if pass_idx else result_df
        left_events = result_df.withColumn("_at", sign * to_ticks(left, spec.left_on))
        events = left_events.unionByName(right_events, allowMissingColumns=True)
        filled_df = with_running_totals(
            events, spec.by, ["_at"], _latest=MergeableAggregate("max", "_offer")
        )

        candidate = F.struct(
            distance.alias("distance"), F.lit(pass_idx).alias("turn"), "_latest.row"
        )
        match_cols.append(f"_match{pass_idx}")
        result_df = filled_df.filter(F.col("_offer").isNull()).select(
            *map(quoted, result_df.columns),
            F.when(distance <= max_distance, candidate).alias(match_cols[-1]),
        )
    best_match = F.least(*match_cols) if len(match_cols) > 1 else F.col(match_cols[0])
    return result_df.withColumn("_best", best_match["row"]).select(
        *map(quoted, left.columns), "_best.*"
    )


def as_of_lookup(left: DataFrame, right: DataFrame, spec: AsOfJoinSpec) -> DataFrame:
    """Compute :func:`as_of_join`, optimized for low-cardinality left times such as dates.

    Each distinct key and time is matched once. If the resulting lookup table is small enough to
    broadcast, the left table is not shuffled.
    """
    lookup_cols = [*spec.by, spec.left_on]
    right_cols = require_disjoint_columns(left, right, spec.by)
    distinct_keys = materialize_summary(
        left.filter(all_not_null(lookup_cols))
        .select(*map(quoted, lookup_cols))
        .distinct()
    )
    lookup = materialize_summary(as_of_join(distinct_keys.rows, right, spec))
    return lookup.join_to(left, lookup_cols, "left").select(
        *map(quoted, [*left.columns, *right_cols])
    )
