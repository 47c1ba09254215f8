"""User journey analysis of a raw event log: sessions, conversion and purchase attribution."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.functions.axis import elapsed_time
from metricloom.functions.columns import all_not_null
from metricloom.operators.as_of import AsOfJoinSpec, as_of_join
from metricloom.operators.intervals import Span, interval_join, overlap_join
from metricloom.operators.quantiles import medians
from metricloom.operators.running import MergeableAggregate
from metricloom.operators.sweeps import peak_concurrency
from metricloom.operators.timelines import funnel, sessionize
from metricloom.sources.reports import combine_findings, write_reports
from metricloom.sources.schemas import EVENTS
from metricloom.sources.scratch import materialize
from metricloom.sources.tables import ExportReader

# Event reports. Events with a null user or timestamp are excluded; rows are not deduplicated.

SESSION_GAP = timedelta(minutes=30)
SESSION = Span("session_start", "session_end")

FUNNEL_STAGES = ("signup", "view", "click", "purchase")
FUNNEL_WINDOW = timedelta(days=7)

TOUCHES = ("view", "click")
ATTRIBUTION_WINDOW = timedelta(days=1)

# Maximum gap between consecutive errors in the same incident, across all users.
ERROR_GAP = timedelta(seconds=30)


def session_aggregates() -> dict[str, MergeableAggregate]:
    """Return the aggregates that count views and purchases per session."""
    return {
        name: MergeableAggregate("sum", _is(event_type).cast("long"))
        for name, event_type in (("n_views", "view"), ("n_purchases", "purchase"))
    }


def sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize events per user, splitting on inactivity over ``gap``; add duration and counts."""
    aggs = session_aggregates()
    sessions_df = sessionize(events, ["user_id"], "ts", gap, **aggs)
    duration = elapsed_time(*SESSION).alias("duration_seconds")
    return sessions_df.select(
        "user_id", "session_number", *SESSION, duration, "n_events", *aggs
    )


def conversion_funnel(
    events: DataFrame, within: timedelta = FUNNEL_WINDOW
) -> DataFrame:
    """Return users, conversion rates and median hours per signup date and ordered funnel stage."""
    paths = funnel(
        events, "user_id", "ts", [_is(stage) for stage in FUNNEL_STAGES], within
    )
    stage_times = paths.select(
        F.col("reached")[0].alias("entry"), F.posexplode("reached")
    )
    keys = ["cohort_date", "stage_no"]
    n_users = F.col("n_users")
    durations = stage_times.select(
        F.col("entry").cast("date").alias("cohort_date"),
        (F.col("pos") + 1).alias("stage_no"),
        elapsed_time("entry", "col", timedelta(hours=1)).alias("hours"),
    )
    materialized_df = materialize(durations)
    stage_stats = (
        materialized_df.select("cohort_date")
        .distinct()
        .select(
            "cohort_date",
            F.posexplode(F.lit(list(FUNNEL_STAGES))).alias("pos", "event_type"),
        )
        .withColumn("stage_no", F.col("pos") + 1)
        .join(medians(materialized_df, "hours", keys, "median_hours"), keys, "left")
        .withColumn("n_users", F.coalesce("n_values", F.lit(0)))
    )
    cohort_window = Window.partitionBy("cohort_date").orderBy("stage_no")
    return stage_stats.select(
        *keys,
        "event_type",
        n_users,
        (n_users / F.first(n_users).over(cohort_window)).alias("overall_rate"),
        F.try_divide(n_users, F.lag(n_users).over(cohort_window)).alias("stage_rate"),
        "median_hours",
    )


def attribute_last_touch(
    events: DataFrame, within: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Attribute each purchase to the user's last view or click in the lookback window, if any."""
    touches = events.filter(F.col("event_type").isin(*TOUCHES)).select(
        "user_id",
        F.col("ts").alias("touch_ts"),
        F.col("event_id").alias("touch_id"),
        F.col("event_type").alias("touch_type"),
    )
    join_spec = AsOfJoinSpec(
        "ts", "touch_ts", by=["user_id"], strict=True, tolerance=within
    )
    attributed_df = as_of_join(_select_purchases(events), touches, join_spec)
    return attributed_df.withColumn(
        "seconds_since_touch", elapsed_time("touch_ts", "ts")
    ).drop("touch_ts")


def purchase_timing(events: DataFrame, sessions_df: DataFrame) -> DataFrame:
    """Return each purchase with its session number and the seconds since session start."""
    spans = sessions_df.select("user_id", "session_number", *SESSION)
    joined_df = interval_join(
        _select_purchases(events), "ts", spans, SESSION, by=["user_id"]
    )
    return joined_df.withColumn("seconds_in", elapsed_time(SESSION.start, "ts")).drop(
        *SESSION
    )


def incidents(
    events: DataFrame, sessions_df: DataFrame, gap: timedelta = ERROR_GAP
) -> DataFrame:
    """Group errors into incidents; count overlapping sessions and those with a purchase."""
    errors = events.filter(_is("error") & F.col("user_id").isNotNull())
    bursts = sessionize(errors, [], "ts", gap).toDF(
        "incident_no", "started", "ended", "n_errors"
    )
    spans = sessions_df.select("user_id", "n_purchases", *SESSION)
    affected_sessions = overlap_join(
        materialize(bursts), Span("started", "ended"), spans, SESSION
    )
    return affected_sessions.groupBy(bursts.columns).agg(
        F.count("*").alias("n_sessions"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_if(F.col("n_purchases") > 0).alias("n_buying_sessions"),
    )


def hourly_concurrency(sessions_df: DataFrame) -> DataFrame:
    """Return the number of sessions started and the peak and mean concurrency per hour."""
    concurrency_df = peak_concurrency(sessions_df, SESSION, timedelta(hours=1))
    return concurrency_df.withColumnRenamed("period_start", "hour_start")


def _is(kind: str) -> Column:
    return F.col("event_type").eqNullSafe(kind)


def _select_purchases(events: DataFrame) -> DataFrame:
    valid_purchases = events.filter(_is("purchase") & all_not_null(["user_id", "ts"]))
    return valid_purchases.select("event_id", "user_id", "ts")


# End-to-end event log pipeline.


def run_study(
    spark: SparkSession,
    events_path: str,
    output_dir: str,
    export_format: str = "auto",
    date_spellings: Sequence[str] = (),
) -> DataFrame:
    """Write the session, funnel, attribution and incident reports; return a summary."""
    reader = ExportReader(spark, export_format, date_spellings=date_spellings)
    events = reader.read(events_path, EVENTS)
    outputs = {
        "sessions": lambda: sessions(events),
        "funnel": lambda: conversion_funnel(events),
        "attribution": lambda: attribute_last_touch(events),
        "unreadable_values": reader.unreadable_values,
    }
    reports = write_reports(spark, output_dir, outputs)
    sessions_df = reports["sessions"]
    stage_no = F.col("stage_no")
    n_entered, n_converted = (
        F.sum(F.when(stage_no == number, F.col("n_users")))
        for number in (1, len(FUNNEL_STAGES))
    )
    outputs = {
        "purchase_timing": lambda: purchase_timing(events, sessions_df),
        "incidents": lambda: incidents(events, sessions_df),
        "conclusions": lambda: combine_findings(
            sessions_df.agg(
                F.count("*").alias("n_sessions"),
                F.avg("duration_seconds").alias("mean_seconds"),
            ),
            reports["funnel"].agg(
                F.try_divide(n_converted, n_entered).alias("conversion")
            ),
            reports["attribution"].agg(
                F.try_divide(F.count("touch_id"), F.count("*")).alias(
                    "attributed_share"
                )
            ),
        ),
    }
    return write_reports(spark, output_dir, outputs)["conclusions"]


# Query entry points for a data directory containing the `events` table.


def event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user sessions (30-minute inactivity timeout) with duration, views and purchases."""
    return sessions(
        spark.read.schema(EVENTS.schema).parquet(f"{data_dir}/events.parquet")
    )


def signup_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signup-to-purchase funnel per daily cohort, with a seven-day conversion window."""
    return conversion_funnel(
        spark.read.schema(EVENTS.schema).parquet(f"{data_dir}/events.parquet")
    )


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the user's last view or click in the preceding 24 hours."""
    return attribute_last_touch(
        spark.read.schema(EVENTS.schema).parquet(f"{data_dir}/events.parquet")
    )


def purchase_session_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with its session number and the seconds since session start."""
    events = spark.read.schema(EVENTS.schema).parquet(f"{data_dir}/events.parquet")
    return purchase_timing(events, materialize(sessions(events)))


def error_burst_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error bursts across all users, with counts of the sessions that overlap each."""
    events = spark.read.schema(EVENTS.schema).parquet(f"{data_dir}/events.parquet")
    return incidents(events, materialize(sessions(events)))


def hourly_session_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak session concurrency, the time of the peak and mean concurrency per hour."""
    return hourly_concurrency(event_sessions(spark, data_dir))
