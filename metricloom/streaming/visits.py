"""Watermark-based sessionization of an unbounded event stream that retains late events.

Spark's ``session_window`` drops late events and merges all of a user's events in one task. Here a
session is an interval with aggregates, and an event is a zero-length interval. Each batch merges
its events into the open sessions, so state is one row per open session, regardless of its size.
A batch is committed only when its progress record is written, so it is safe to retry.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricloom.functions.axis import elapsed_time
from metricloom.functions.columns import all_not_null, as_column
from metricloom.operators.running import MergeableAggregate
from metricloom.operators.sweeps import merge_intervals
from metricloom.plans.journeys import SESSION, SESSION_GAP, session_aggregates
from metricloom.sources.reports import run_concurrently
from metricloom.sources.schemas import EVENTS, LONG, TEXT, TIMESTAMP, schema_of
from metricloom.sources.scratch import materialize, scratch_path, working_tables
from metricloom.sources.tables import empty_table
from metricloom.sources.versioned import AppendTable
from metricloom.streaming.runner import StreamJob, read_parquet_stream, start_stream
from metricloom.streaming.windows import collect_timestamp_literal

GRACE_HOURS = 24

# `n_open` is the state size: one row per open session.
PROGRESS = schema_of(
    batch=TEXT,
    watermark=TIMESTAMP,
    n_rows=LONG,
    n_late=LONG,
    n_published=LONG,
    n_open=LONG,
)


@dataclass(frozen=True)
class SessionConfig:
    """Sessionization settings: grouping keys, event-time column, inactivity gap and aggregates.

    The ``time`` column must be a timestamp without time zone. The watermark is the maximum event
    time seen so far minus ``grace``.
    """

    keys: Sequence[str]
    time: str
    gap: timedelta
    grace: timedelta
    totals: Mapping[str, MergeableAggregate]

    def __post_init__(self) -> None:
        if min(self.gap, self.grace) < timedelta(0):
            raise ValueError("gap and grace must not be negative")

    @property
    def figures(self) -> dict[str, MergeableAggregate]:
        """The ``n_events`` count followed by the configured aggregates."""
        return {"n_events": MergeableAggregate("sum", F.lit(1)), **self.totals}

    def pieces(self, events: DataFrame) -> DataFrame:
        """Convert each event to a single-event session."""
        bound_cols = (F.col(self.time).alias(name) for name in SESSION)
        value_cols = (
            as_column(agg.value).alias(name) for name, agg in self.figures.items()
        )
        return events.select(*self.keys, *bound_cols, *value_cols)

    def layout(self, events: DataFrame) -> StructType:
        """Return the storage schema for sessions built from ``events``."""
        aggs = (agg.of(name).alias(name) for name, agg in self.figures.items())
        return (
            self.pieces(events)
            .groupBy(*self.keys, *SESSION)
            .agg(*aggs)
            .schema.toNullable()
        )

    def merged(self, *dfs: DataFrame, **extra_aggs: MergeableAggregate) -> DataFrame:
        """Union the inputs, merge sessions within the gap and assign ``session_number`` per key."""
        aggs = {
            name: MergeableAggregate(agg.kind, name)
            for name, agg in self.figures.items()
        }
        union_df = reduce(DataFrame.unionByName, dfs)
        merged_df = merge_intervals(
            union_df, SESSION, self.keys, self.gap, **aggs, **extra_aggs
        )
        return merged_df.withColumnRenamed("run_number", "session_number").drop(
            "n_intervals"
        )


class SessionAggregator:
    """Maintain session tables under ``path`` for an event stream with the given ``schema``.

    A session is published once, when the watermark passes its last event by more than the gap.
    Events older than the watermark are stored as corrections, however late they are. Events with a
    null key or timestamp are ignored, and events are not deduplicated.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, rule: SessionConfig
    ):
        if schema[rule.time].dataType != TIMESTAMP:
            raise TypeError(f"{rule.time} must be a timestamp without a zone")
        self.path = path
        self._spark = spark
        self._rule = rule
        session_schema = rule.layout(empty_table(spark, schema))
        self._published = AppendTable(spark, f"{path}/published", session_schema)
        self._corrections = AppendTable(spark, f"{path}/corrections", schema)
        self._states = AppendTable(spark, f"{path}/open", session_schema)
        self._progress = AppendTable(spark, f"{path}/progress", PROGRESS)

    @property
    def labels(self) -> list[str]:
        """Labels of the committed batches, oldest first."""
        return self._progress.labels

    def apply(self, batch: DataFrame, label: str) -> None:
        """Process a batch and advance the watermark. Skip batches that are already committed."""
        if label in self.labels:
            return
        rule = self._rule
        event_time = F.col(self._rule.time)
        last_progress_df = self._progress.read_batches(*self.labels[-1:])
        prev_watermark = collect_timestamp_literal(
            last_progress_df.agg(F.max("watermark"))
        )
        is_late = F.coalesce(event_time < prev_watermark, F.lit(False))
        events = batch.filter(all_not_null([*rule.keys, rule.time]))
        n_rows, n_late, watermark = self._survey(events, is_late, prev_watermark)
        is_closed = F.col(SESSION.end) + rule.gap < watermark
        with working_tables():
            merged_df = rule.merged(self.open(), rule.pieces(events.filter(~is_late)))
            state_df = materialize(merged_df.drop("session_number"))
            late_df = events.filter(is_late if n_late else F.lit(False))
            run_concurrently(
                self._spark,
                partial(self._corrections.append, late_df, label),
                partial(self._published.append, state_df.filter(is_closed), label),
                partial(self._states.append, state_df.filter(~is_closed), label),
            )
            counts = (
                F.lit(n_rows),
                F.lit(n_late),
                F.count_if(is_closed),
                F.count_if(~is_closed),
            )
            progress_df = state_df.agg(F.lit(label), watermark, *counts).toDF(
                *PROGRESS.names
            )
            self._progress.append(progress_df, label)

    def published(self) -> DataFrame:
        """Return closed sessions as originally published. These rows are immutable."""
        return self._published.read_batches(*self.labels)

    def corrections(self) -> DataFrame:
        """Return late events, which were older than the watermark on arrival."""
        return self._corrections.read_batches(*self.labels)

    def open(self) -> DataFrame:
        """Return the current state: sessions that on-time events can still extend or merge."""
        return self._states.read_batches(*self.labels[-1:])

    def progress(self) -> DataFrame:
        """Return per-batch counts of events, late events, published sessions and open sessions."""
        return self._progress.read()

    def read(self) -> DataFrame:
        """Return all sessions with corrections applied; ``n_corrected`` counts their late events.

        A late event may extend a published session, merge two sessions or form a new one.
        """
        on_time_df = (
            self.published()
            .unionByName(self.open())
            .withColumn("n_corrected", F.lit(0))
        )
        late_df = self._rule.pieces(self.corrections()).withColumn(
            "n_corrected", F.lit(1)
        )
        return self._rule.merged(
            on_time_df, late_df, n_corrected=MergeableAggregate("sum", "n_corrected")
        )

    def _survey(
        self, events: DataFrame, is_late: Column, before: Column
    ) -> tuple[int, int, Column]:
        """Compute a batch's event count, late event count and new watermark in a single scan."""
        watermark = F.greatest(F.max(self._rule.time) - self._rule.grace, before).cast(
            "string"
        )
        n_rows, n_late, watermark_str = events.agg(
            F.count("*"), F.count_if(is_late), watermark
        ).first()
        return n_rows, n_late, F.lit(watermark_str).cast(TIMESTAMP)


class VisitTracker(SessionAggregator):
    """Sessionize an event log into per-user visits, stored under ``output_dir/visits``."""

    def __init__(
        self, spark: SparkSession, output_dir: str, grace_hours: float = GRACE_HOURS
    ):
        grace = timedelta(hours=grace_hours)
        rule = SessionConfig(
            ["user_id"], "ts", SESSION_GAP, grace, session_aggregates()
        )
        super().__init__(spark, f"{output_dir}/visits", EVENTS.schema, rule)

    def read(self) -> DataFrame:
        """Return all visits with their ``duration_seconds``."""
        visits = super().read()
        leading_cols = ["user_id", "session_number", *SESSION]
        duration = elapsed_time(*SESSION).alias("duration_seconds")
        return visits.select(
            *leading_cols, duration, *visits.drop(*leading_cols).columns
        )


def track_visits(
    spark: SparkSession,
    events_path: str,
    output_dir: str,
    grace_hours: float = GRACE_HOURS,
    interval: str | None = None,
) -> StreamJob:
    """Publish each visit once the watermark closes it, and store late events as corrections."""
    tracker = VisitTracker(spark, output_dir, grace_hours)
    return start_stream(
        read_parquet_stream(spark, events_path, EVENTS),
        tracker.apply,
        tracker,
        interval,
    )


def stream_event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log and return each user's sessions, regardless of arrival order."""
    output_dir = scratch_path(spark, "stream_event_sessions")
    job = track_visits(spark, f"{data_dir}/events.parquet", output_dir)
    return job.finish().drop("n_corrected")
