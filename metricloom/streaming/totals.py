"""Persisted counts and sums, updated incrementally with each batch."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricloom.operators.reshape import collect_distinct_dates, stack_levels
from metricloom.sources.schemas import DATE, TEXT, schema_of
from metricloom.sources.versioned import AppendTable, KeyedTable


class RunningTotals:
    """Additive metrics per key. Each batch rewrites only the keys it contains.

    ``ratios`` maps derived columns of ``schema`` to their (numerator, denominator) columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        ratios: Mapping[str, tuple[str, str]] | None = None,
    ):
        self.table = KeyedTable(spark, path, schema, key)
        self._ratios = {
            name: F.try_divide(*operands) for name, operands in (ratios or {}).items()
        }
        self._sums = [
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in schema.names
            if name not in (*key, *self._ratios)
        ]

    def add(self, increments: DataFrame, label: str) -> None:
        """Add per-key increments, treating missing metrics as 0. Idempotent per batch label."""
        existing_df = self.table.read().withColumn("_touched", F.lit(False))
        incoming_df = increments.withColumn("_touched", F.lit(True))
        totals_df = (
            existing_df.unionByName(incoming_df, allowMissingColumns=True)
            .groupBy(*self.table.key)
            .agg(*self._sums, F.bool_or("_touched").alias("_touched"))
        )
        self.table.append(
            totals_df.filter(F.col("_touched")).withColumns(self._ratios), label
        )


class DailyDistinctTracker:
    """Track the IDs already counted on each day so that distinct counts become additive.

    IDs are stored in a table rather than in streaming state, so rows can arrive arbitrarily late.
    Each batch is labelled with its date range, and a new batch reads only the dates it contains,
    skipping stored batches whose range covers none of them.
    """

    def __init__(self, spark: SparkSession, path: str, day: str):
        self.day = day
        self._seen = AppendTable(
            spark, path, schema_of(**{day: DATE}, figure=TEXT, member=TEXT)
        )

    def count_new(
        self, batch: DataFrame, metric_ids: Mapping[str, Column], label: str
    ) -> DataFrame:
        """Record the batch's IDs and return increments for those not yet seen on that day.

        ``metric_ids`` maps each metric to the ID expression it counts, null for excluded rows.
        Replaying the same batch and label returns the same increments.
        """
        ids_df = batch.filter(F.col(self.day).isNotNull()).select(
            self.day, *(column.alias(name) for name, column in metric_ids.items())
        )
        days = collect_distinct_dates(ids_df, self.day)
        range_label = f"{days[0]}_{days[-1]}_{label}" if days else label
        if days:
            unpivoted_df = stack_levels(
                ids_df, list(metric_ids), [self.day], "figure", "member"
            )
            incoming_df = unpivoted_df.filter(F.col("member").isNotNull()).distinct()
            new_ids_df = incoming_df.join(
                self._seen_on(days), incoming_df.columns, "left_anti"
            )
            # Sort by day to enable data skipping when later batches read these files.
            self._seen.append(new_ids_df.sortWithinPartitions(self.day), range_label)
        increment_cols = [
            (F.col("figure") == name).cast("bigint").alias(name) for name in metric_ids
        ]
        return self._seen.read_batches(range_label).select(self.day, *increment_cols)

    def _seen_on(self, days: list[date]) -> DataFrame:
        def covers_any_day(range_label: str) -> bool:
            start_date, end_date = map(date.fromisoformat, range_label.split("_")[:2])
            return any(start_date <= day <= end_date for day in days)

        candidates = self._seen.read_batches(*filter(covers_any_day, self._seen.labels))
        return candidates.filter(F.col(self.day).isin(days))
