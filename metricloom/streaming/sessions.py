"""Streaming engagement metrics and experiment health checks over app sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.operators.experiments import arm_counts, compare_rates
from metricloom.plans.experiment import ARMS, good_session_flag
from metricloom.sources.schemas import APP_SESSIONS, DATE, DOUBLE, LONG, schema_of
from metricloom.sources.scratch import scratch_path
from metricloom.sources.versioned import KeyedTable
from metricloom.streaming.runner import (
    StreamJob,
    read_parquet_stream,
    start_stream,
    start_upserts,
)
from metricloom.streaming.totals import DailyDistinctTracker, RunningTotals

DAY = "session_date"

ENGAGEMENT = schema_of(
    session_date=DATE,
    n_users=LONG,
    n_registered=LONG,
    n_sessions=LONG,
    n_good=LONG,
    good_rate=DOUBLE,
)
MONITOR = schema_of(
    session_date=DATE,
    n_a=LONG,
    n_b=LONG,
    rate_a=DOUBLE,
    rate_b=DOUBLE,
    lift=DOUBLE,
    z=DOUBLE,
)


def track_engagement(
    spark: SparkSession,
    sessions_path: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Maintain exact daily counts of users, registered users, sessions and good sessions.

    Duplicate sessions are counted once. A session is good if any of its records qualifies.
    """
    tracker = DailyDistinctTracker(spark, f"{output_dir}/members", DAY)
    ratios = {"good_rate": ("n_good", "n_sessions")}
    totals = RunningTotals(
        spark, f"{output_dir}/daily_engagement", ENGAGEMENT, [DAY], ratios
    )
    metric_ids = {
        "n_users": F.col("user_id"),
        "n_registered": F.when(F.col("registration_flag") == 1, F.col("user_id")),
        "n_sessions": F.col("session_id"),
        "n_good": F.when(good_session_flag() == 1, F.col("session_id")),
    }

    def process_batch(batch: DataFrame, label: str) -> None:
        totals.add(tracker.count_new(batch, metric_ids, label), label)

    sessions = read_parquet_stream(spark, sessions_path, APP_SESSIONS)
    projected_df = sessions.select(
        DAY, "user_id", "session_id", "registration_flag", "page_counter"
    )
    return start_stream(projected_df, process_batch, totals.table, interval)


def monitor_experiment(
    spark: SparkSession,
    sessions_path: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Maintain cumulative arm sizes, rates, lift and z-score as of the end of each day.

    A late session updates its own day and all later ones. Use these metrics for health monitoring
    only: stopping the experiment at the first significant z-score inflates false positives.
    """
    sessions = ARMS.enrolled(read_parquet_stream(spark, sessions_path, APP_SESSIONS))
    daily_df = sessions.groupBy(DAY).agg(*arm_counts(ARMS, good_session_flag()))
    monitor_table = KeyedTable(spark, f"{output_dir}/monitor", MONITOR, [DAY])
    # An unpartitioned window is safe here: there is only one row per experiment day.
    cumulative_sums = {
        name: F.sum(name).over(Window.orderBy(DAY))
        for name in daily_df.columns
        if name != DAY
    }

    def process_batch(all_days_df: DataFrame, label: str) -> None:
        monitor_table.replace(
            compare_rates(all_days_df.withColumns(cumulative_sums)), label
        )

    return start_stream(daily_df, process_batch, monitor_table, interval, "complete")


def alert_on_arm_overlap(
    spark: SparkSession,
    sessions_path: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Upsert an alert for each user seen in both arms, in the batch that detects the overlap."""
    first_seen_aggs = [
        F.min(F.when(in_arm, F.col("session_start_ts"))).alias(f"first_{arm}_ts")
        for arm, in_arm in ARMS.sides().items()
    ]
    sessions = ARMS.enrolled(read_parquet_stream(spark, sessions_path, APP_SESSIONS))
    users = sessions.groupBy("user_id").agg(*first_seen_aggs)
    overlap_df = users.filter(
        F.col("first_a_ts").isNotNull() & F.col("first_b_ts").isNotNull()
    )
    alerts = overlap_df.withColumn("crossed_ts", F.greatest("first_a_ts", "first_b_ts"))
    return start_upserts(alerts, ["user_id"], f"{output_dir}/alerts", interval)


# One-shot wrappers that run the streams above over all available data in a directory.


def stream_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users, registered users and good sessions, handling late and duplicate rows."""
    output_dir = scratch_path(spark, "stream_daily_engagement")
    return track_engagement(
        spark, f"{data_dir}/app_sessions.parquet", output_dir
    ).finish()


def stream_experiment_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative arm sizes, rates, lift and z-score for each experiment day."""
    output_dir = scratch_path(spark, "stream_experiment_monitor")
    return monitor_experiment(
        spark, f"{data_dir}/app_sessions.parquet", output_dir
    ).finish()


def stream_arm_overlap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per user seen in both experiment arms."""
    output_dir = scratch_path(spark, "stream_arm_overlap_alerts")
    return alert_on_arm_overlap(
        spark, f"{data_dir}/app_sessions.parquet", output_dir
    ).finish()
