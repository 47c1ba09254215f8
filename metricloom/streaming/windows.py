"""Watermarked tumbling-window aggregation over event time, with a side output for late rows.

Spark's ``withWatermark`` bounds state in the same way, but drops late rows without exposing them.
Monetary totals cannot lose rows, so the watermark is stored alongside the results instead. Each
batch writes its corrections, closed windows and open windows, followed by a progress record.
That record is the commit marker, so an interrupted batch is safe to retry.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricloom.functions.axis import (
    MICROSECOND,
    floor_to_multiple,
    micros_to_timestamp,
    to_ticks,
)
from metricloom.operators.pinned import materialize_summary
from metricloom.sources.reports import run_concurrently
from metricloom.sources.schemas import LONG, TEXT, TIMESTAMP, schema_of
from metricloom.sources.tables import empty_table
from metricloom.sources.versioned import AppendTable

WINDOW_START = "window_start"

# `n_open` is the state size: one row per open window and key.
PROGRESS_SCHEMA = schema_of(
    batch=TEXT,
    closed_before=TIMESTAMP,
    n_rows=LONG,
    n_late=LONG,
    n_published=LONG,
    n_open=LONG,
)


@dataclass(frozen=True)
class WindowConfig:
    """Tumbling-window settings: event-time column, window length, grouping keys and sums.

    The ``time`` column must be a timestamp without time zone. A window closes after the first
    batch containing an event time at least ``grace`` past the window's end.
    """

    time: str
    length: timedelta
    grace: timedelta
    keys: Mapping[str, Column]
    sums: Mapping[str, Column]

    def __post_init__(self) -> None:
        if self.length <= timedelta(0) or self.grace < timedelta(0):
            raise ValueError("length must be positive, and grace must not be negative")

    def start(self, df: DataFrame) -> Column:
        """Return the start timestamp of each row's window."""
        return micros_to_timestamp(
            floor_to_multiple(to_ticks(df, self.time), self.length // MICROSECOND)
        )

    def totals(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Compute ``n_rows`` and the configured sums per window and key. Null sums become 0."""
        keys = (
            key.alias(name)
            for name, key in {WINDOW_START: self.start(df), **self.keys}.items()
        )
        sums = (
            F.coalesce(F.sum(value), F.lit(0)).alias(name)
            for name, value in self.sums.items()
        )
        return df.groupBy(*keys).agg(F.count("*").alias("n_rows"), *sums, *extra_aggs)

    def merged(self, *dfs: DataFrame) -> DataFrame:
        """Merge partial aggregates by summing them per window and key."""
        keys = [WINDOW_START, *self.keys]
        union_df = reduce(DataFrame.unionByName, dfs)
        sums = (
            F.sum(name).alias(name) for name in union_df.columns if name not in keys
        )
        return union_df.groupBy(keys).agg(*sums)


class WindowAggregator:
    """Maintain windowed aggregates under ``path`` for a stream with the given ``schema``.

    State holds only open windows, and each window is published once. Rows for closed windows are
    stored as corrections, however late they are, as are rows with a null event time.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, config: WindowConfig
    ):
        if schema[config.time].dataType != TIMESTAMP:
            raise TypeError(f"{config.time} must be a timestamp without a zone")
        self.path = path
        self._spark = spark
        self._windowing = config
        totals_schema = config.totals(empty_table(spark, schema)).schema.toNullable()
        self._published = AppendTable(spark, f"{path}/published", totals_schema)
        self._corrections = AppendTable(spark, f"{path}/corrections", schema)
        self._states = AppendTable(spark, f"{path}/open", totals_schema)
        self._progress = AppendTable(spark, f"{path}/progress", PROGRESS_SCHEMA)

    @property
    def labels(self) -> list[str]:
        """Labels of the committed batches, oldest first."""
        return self._progress.labels

    def apply(self, batch: DataFrame, label: str) -> None:
        """Process a batch and advance the watermark. Skip batches that are already committed."""
        if label in self.labels:
            return
        config = self._windowing
        start = F.col(WINDOW_START)
        totals_df = materialize_summary(
            config.totals(batch, F.max(config.time).alias("_latest"))
        ).rows
        last_progress_df = self._progress.read_batches(*self.labels[-1:])
        watermark_df = totals_df.agg(
            (F.max("_latest") - config.grace).alias(config.time)
        )
        prev_cutoff = collect_timestamp_literal(
            last_progress_df.agg(F.max("closed_before"))
        )
        cutoff_expr = F.greatest(config.start(watermark_df), prev_cutoff)
        cutoff = collect_timestamp_literal(watermark_df.select(cutoff_expr))

        def is_before_or_null(window_start: Column, bound: Column) -> Column:
            return F.coalesce(window_start < bound, window_start.isNull())

        on_time_df = totals_df.filter(~is_before_or_null(start, prev_cutoff)).drop(
            "_latest"
        )
        state_df = materialize_summary(config.merged(self.open(), on_time_df)).rows
        is_closed = start < cutoff
        late_row_count = F.when(is_before_or_null(start, prev_cutoff), F.col("n_rows"))
        n_rows, n_late = totals_df.agg(F.sum("n_rows"), F.sum(late_row_count)).first()
        is_late = (
            is_before_or_null(config.start(batch), prev_cutoff)
            if n_late
            else F.lit(False)
        )
        run_concurrently(
            self._spark,
            partial(self._corrections.append, batch.filter(is_late), label),
            partial(self._published.append, state_df.filter(is_closed), label),
            partial(self._states.append, state_df.filter(~is_closed), label),
        )
        counts = (
            F.lit(n_rows or 0),
            F.lit(n_late or 0),
            F.count_if(is_closed),
            F.count_if(~is_closed),
        )
        progress_df = state_df.agg(F.lit(label), cutoff, *counts).toDF(
            *PROGRESS_SCHEMA.names
        )
        self._progress.append(progress_df, label)

    def published(self) -> DataFrame:
        """Return closed-window totals as originally published. These rows are immutable."""
        return self._published.read_batches(*self.labels)

    def corrections(self) -> DataFrame:
        """Return rows that arrived after their window closed or have a null event time."""
        return self._corrections.read_batches(*self.labels)

    def open(self) -> DataFrame:
        """Return the current state: running totals for the open windows."""
        return self._states.read_batches(*self.labels[-1:])

    def progress(self) -> DataFrame:
        """Return per-batch counts of input, late, published and state rows."""
        return self._progress.read()

    def read(self) -> DataFrame:
        """Return all totals with corrections applied; ``n_corrected`` counts correction rows."""
        on_time_df = (
            self.published()
            .unionByName(self.open())
            .withColumn("n_corrected", F.lit(0))
        )
        late_df = self._windowing.totals(
            self.corrections(), F.count("*").alias("n_corrected")
        )
        return self._windowing.merged(on_time_df, late_df)


def collect_timestamp_literal(df: DataFrame) -> Column:
    """Collect a single timestamp as a literal, via a string to avoid session time zone effects."""
    (timestamp_str,) = df.toDF("moment").select(F.col("moment").cast("string")).first()
    return F.lit(timestamp_str).cast(TIMESTAMP)
