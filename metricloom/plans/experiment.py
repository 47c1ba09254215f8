"""A/B testing on app sessions: baseline, power analysis, randomization checks and readout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.columns import threshold_flag
from metricloom.operators import experiments
from metricloom.operators.joins import global_min
from metricloom.operators.metrics import share_of_total
from metricloom.operators.ordered import with_sequence
from metricloom.operators.ranking import rows_of_most_frequent
from metricloom.operators.resampling import bootstrap_lift
from metricloom.operators.reshape import complete_rows, with_segments
from metricloom.operators.significance import (
    control_false_discoveries,
    mann_whitney,
    t_tests,
)
from metricloom.operators.timelines import rolling_distinct
from metricloom.sources.reports import combine_findings, write_reports
from metricloom.sources.schemas import APP_SESSIONS
from metricloom.sources.scratch import materialize, scratch_path
from metricloom.sources.tables import ExportReader

# Reports on app sessions before and during an experiment.
#
# A good session has at least four page views; the good-session rate is the primary metric.
# Sessions with a null test group are the pre-experiment history.

GOOD_SESSION_PAGES = 4
ARMS = experiments.Arms("test_group", "A", "B")
EFFECTS_PCT = (1, 3, 5)
COVARIATES = ("device", "region")
ACTIVITY_WINDOWS = {"users_1d": 1, "users_7d": 7, "users_28d": 28}
FIRST_DAY, WHOLE_TEST = "first_day", "whole_test"


def good_session_flag() -> Column:
    """Return a column that is 1 for a good session and 0 otherwise."""
    return threshold_flag("page_counter", GOOD_SESSION_PAGES)


def filter_pre_experiment(sessions: DataFrame) -> DataFrame:
    """Return the pre-experiment sessions, without the test group column."""
    return sessions.filter(F.col(ARMS.column).isNull()).drop(ARMS.column)


def engagement_by_day(sessions: DataFrame) -> DataFrame:
    """Compute daily users, registered users, registered share and good-session rate.

    The registered share is null on days with no registered users, since that suggests a tracking
    gap rather than a true zero.
    """
    user_days = sessions.groupBy("session_date", "user_id").agg(
        F.count("*").alias("rows"),
        F.sum(good_session_flag()).alias("good"),
        F.bool_or(F.col("registration_flag") == 1).alias("registered"),
    )
    n_users = F.count("*")
    n_registered = F.count_if("registered")
    return user_days.groupBy("session_date").agg(
        F.sum("rows").alias("n_rows"),
        n_users.alias("n_users"),
        n_registered.alias("n_registered"),
        F.when(n_registered > 0, n_registered / n_users).alias("registered_share"),
        (F.sum("good") / F.sum("rows")).alias("good_rate"),
    )


def rolling_activity(sessions: DataFrame) -> DataFrame:
    """Compute rolling 1-, 7- and 28-day active users and stickiness (DAU/MAU) for each day."""
    activity = sessions.withColumnRenamed("session_date", "activity_date")
    active_users = rolling_distinct(
        activity, "user_id", "activity_date", ACTIVITY_WINDOWS
    )
    return active_users.withColumn("stickiness", F.try_divide("users_1d", "users_28d"))


def page_depths(sessions: DataFrame) -> DataFrame:
    """Return the count and share of sessions at each page depth."""
    by_depth = sessions.filter(F.col("page_counter").isNotNull()).groupBy(
        "page_counter"
    )
    return share_of_total(by_depth.agg(F.count("*").alias("n_sessions")), "n_sessions")


def number_sessions(sessions: DataFrame) -> DataFrame:
    """Deduplicate each user's sessions and number them from 1 by start time."""
    start_ts = F.min("session_start_ts").alias("session_start_ts")
    deduplicated = materialize(sessions.groupBy("user_id", "session_id").agg(start_ts))
    numbered = with_sequence(
        deduplicated, ["user_id"], ["session_start_ts", "session_id"]
    )
    return numbered.select(
        *deduplicated.columns, F.col("sequence_no").alias("session_number")
    )


def plan(history: DataFrame, effects_pct: Sequence[float] = EFFECTS_PCT) -> DataFrame:
    """Estimate sample size per arm and test duration by effect size, overall and per region."""
    segments = with_segments(history, region="region")
    return experiments.plan_experiment(
        segments,
        good_session_flag(),
        "user_id",
        "session_date",
        effects_pct,
        by=["segment"],
    )


def split_check(sessions: DataFrame) -> DataFrame:
    """Report arm sizes, imbalance and user overlap for the first day and the whole test."""
    split = experiments.arm_split(_with_scopes(sessions), ARMS, "user_id", by=["scope"])
    count_cols = ["users_a", "users_b", "users_in_both"]
    return complete_rows(
        split, "scope", [FIRST_DAY, WHOLE_TEST], zeros=count_cols
    ).select(
        "scope", _first_date(sessions).alias("first_date"), *count_cols, "imbalance_pct"
    )


def covariate_balance(sessions: DataFrame) -> DataFrame:
    """Return each arm's device and region distribution for the first day and the whole test."""
    scoped = _with_scopes(sessions)
    return experiments.covariate_balance(
        scoped, ARMS, COVARIATES, "user_id", by=["scope"]
    )


def traffic_check(sessions: DataFrame) -> DataFrame:
    """Test whether the mean daily session count differs between the arms."""
    return experiments.traffic_check(sessions, ARMS, "session_date", "session_id")


def readout(sessions: DataFrame) -> DataFrame:
    """Compare the arms' good-session rates; return one row of rates, lift and z-test results."""
    arm_metric_cols = ["n_a", "good_a", "rate_a", "n_b", "good_b", "rate_b"]
    result = experiments.proportion_test(sessions, ARMS, good_session_flag())
    return result.select(*arm_metric_cols, "lift", "leader", "z", "p_value", "reject")


def segment_readout(
    sessions: DataFrame, by: Sequence[str] = ("region", "device")
) -> DataFrame:
    """Compute the readout per segment. The p-values are not adjusted for multiple comparisons."""
    results = experiments.proportion_test(sessions, ARMS, good_session_flag(), by)
    return results.drop("good_a", "good_b", "leader")


def daily_rank_tests(
    sessions: DataFrame, by: Sequence[str] = ("region", "device")
) -> DataFrame:
    """Run an exact Mann-Whitney U test of B's daily good-session rates against A's per segment.

    The unit of analysis is the day, and an experiment has too few for the normal approximation.
    """
    by_day = ARMS.enrolled(sessions).groupBy(*by, ARMS.column, "session_date")
    rates = by_day.agg(F.avg(good_session_flag()).alias("good_rate"))
    results = mann_whitney(
        rates, ARMS.column, ["good_rate"], ARMS.labels[::-1], by, method="exact"
    )
    sample_sizes = F.col("n_b").alias("days_a"), F.col("n_a").alias("days_b")
    return results.select(
        *by, *sample_sizes, "u", "p_greater", "p_less", "p_two_sided", "reject"
    )


def user_level_readout(sessions: DataFrame) -> DataFrame:
    """Compute the readout with standard errors clustered by user, as a robustness check.

    Sessions are deduplicated, users exposed to both arms are excluded, and sessions from the same
    user are not assumed to be independent.
    """
    by_session = sessions.groupBy(ARMS.column, "user_id", "session_id")
    outcomes = by_session.agg(F.max(good_session_flag()).alias("good"))
    return experiments.user_level_test(outcomes, ARMS, "good", "user_id")


def _first_date(sessions: DataFrame) -> Column:
    return global_min(ARMS.enrolled(sessions), "session_date")


def _with_scopes(sessions: DataFrame) -> DataFrame:
    """Tag enrolled sessions with ``scope`` 'whole_test' and duplicate day one as 'first_day'."""
    is_first_day = F.col("session_date") == _first_date(sessions)
    scopes = F.when(is_first_day, F.lit([FIRST_DAY, WHOLE_TEST])).otherwise(
        F.lit([WHOLE_TEST])
    )
    scoped = ARMS.enrolled(sessions).withColumn("scope", scopes)
    return scoped.withColumn("scope", F.explode("scope"))


# End-to-end A/B study, from session exports to conclusions.

# The conclusions report the plan for all users at a standardized effect size of 0.03.
PLANNED_EFFECT_PCT = 3


def run_study(
    spark: SparkSession,
    history_path: str,
    test_path: str,
    output_dir: str,
    export_format: str = "auto",
    date_spellings: Sequence[str] = (),
) -> DataFrame:
    """Write the baseline, power analysis, randomization checks and readout of an A/B test.

    A failed check appears in its report and in the returned conclusions; it does not block the
    readout. Both paths may point to the same table containing historical and experiment sessions.
    """
    reader = ExportReader(spark, export_format, date_spellings=date_spellings)
    history = filter_pre_experiment(reader.read(history_path, APP_SESSIONS))
    test_sessions = reader.read(test_path, APP_SESSIONS)

    report_builders = {
        "daily_engagement": lambda: engagement_by_day(history),
        "page_depth": lambda: page_depths(history),
        "plan": lambda: plan(history),
        "split_check": lambda: split_check(test_sessions),
        "covariate_balance": lambda: covariate_balance(test_sessions),
        "traffic_check": lambda: traffic_check(test_sessions),
        "readout": lambda: readout(test_sessions),
        "unreadable_values": reader.unreadable_values,
    }
    reports = write_reports(spark, output_dir, report_builders)
    is_planned = (
        (F.col("segment") == "all")
        & (F.col("kind") == "standardized")
        & (F.col("effect_pct") == PLANNED_EFFECT_PCT)
    )
    split = reports["split_check"]
    conclusions = combine_findings(
        reports["plan"].filter(is_planned).select("users_per_arm", "days_both_arms"),
        split.filter(F.col("scope") == FIRST_DAY).select("imbalance_pct"),
        split.filter(F.col("scope") == WHOLE_TEST).select("users_in_both"),
        reports["traffic_check"].select(F.col("p_value").alias("traffic_p")),
        reports["readout"].select(
            "rate_a",
            "rate_b",
            "lift",
            "p_value",
            F.when(F.col("reject"), F.col("leader")).otherwise("none").alias("verdict"),
        ),
    )
    conclusions.write.parquet(f"{output_dir}/conclusions")
    return spark.read.parquet(f"{output_dir}/conclusions")


# Query entry points that read the `app_sessions` table from a data directory.


def experiment_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end A/B study and return its conclusions."""
    sessions_path = f"{data_dir}/app_sessions.parquet"
    return run_study(
        spark, sessions_path, sessions_path, scratch_path(spark, "experiment_study")
    )


def daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily users, registered users and good-session rate before the experiment."""
    sessions = spark.read.schema(APP_SESSIONS.schema).parquet(
        f"{data_dir}/app_sessions.parquet"
    )
    history = filter_pre_experiment(sessions)
    return engagement_by_day(history)


def page_depth_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page depth distribution of pre-experiment sessions."""
    sessions = spark.read.schema(APP_SESSIONS.schema).parquet(
        f"{data_dir}/app_sessions.parquet"
    )
    history = filter_pre_experiment(sessions)
    return page_depths(history)


def most_active_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most active user's pre-experiment sessions, for inspecting session logging."""
    sessions = spark.read.schema(APP_SESSIONS.schema).parquet(
        f"{data_dir}/app_sessions.parquet"
    )
    # Spark moves partition columns to the end; the select restores the schema's column order.
    history = filter_pre_experiment(sessions.select(APP_SESSIONS.columns))
    return rows_of_most_frequent(history, "user_id", 1).drop("position")


def session_sequence_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's sessions by start time."""
    sessions = spark.read.schema(APP_SESSIONS.schema).parquet(
        f"{data_dir}/app_sessions.parquet"
    )
    return number_sessions(sessions)


def experiment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sample size per arm and test duration for each segment and effect size."""
    sessions = spark.read.schema(APP_SESSIONS.schema).parquet(
        f"{data_dir}/app_sessions.parquet"
    )
    history = filter_pre_experiment(sessions)
    return plan(history)


def experiment_split_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the arms for size imbalance and user overlap."""
    sessions = spark.read.schema(APP_SESSIONS.schema).parquet(
        f"{data_dir}/app_sessions.parquet"
    )
    return split_check(sessions)


def experiment_covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arm's device and region distribution."""
    sessions = spark.read.schema(APP_SESSIONS.schema).parquet(
        f"{data_dir}/app_sessions.parquet"
    )
    return covariate_balance(sessions)


def experiment_traffic_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether daily traffic differs between the arms."""
    sessions = spark.read.schema(APP_SESSIONS.schema).parquet(
        f"{data_dir}/app_sessions.parquet"
    )
    return traffic_check(sessions)


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the good-session rate differs between the arms."""
    sessions = spark.read.schema(APP_SESSIONS.schema).parquet(
        f"{data_dir}/app_sessions.parquet"
    )
    return readout(sessions)


def experiment_segment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readout for each combination of region and device."""
    sessions = spark.read.schema(APP_SESSIONS.schema).parquet(
        f"{data_dir}/app_sessions.parquet"
    )
    return segment_readout(sessions)


def experiment_segment_discoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the segment effects that remain significant after false discovery rate control."""
    return control_false_discoveries(experiment_segment_readout(spark, data_dir))


def experiment_user_level_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readout with users, rather than session rows, as the independent units."""
    sessions = spark.read.schema(APP_SESSIONS.schema).parquet(
        f"{data_dir}/app_sessions.parquet"
    )
    return user_level_readout(sessions)


def experiment_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for the lift, accounting for within-user correlation."""
    sessions = spark.read.schema(APP_SESSIONS.schema).parquet(
        f"{data_dir}/app_sessions.parquet"
    )
    return bootstrap_lift(sessions, ARMS, good_session_flag(), "user_id")


def page_depth_t_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Student's and Welch's t-tests on pages per session between the arms, per region."""
    sessions = spark.read.schema(APP_SESSIONS.schema).parquet(
        f"{data_dir}/app_sessions.parquet"
    )
    return t_tests(sessions, ARMS.column, "page_counter", ARMS.labels, by=["region"])


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active users and stickiness for each day."""
    sessions = spark.read.schema(APP_SESSIONS.schema).parquet(
        f"{data_dir}/app_sessions.parquet"
    )
    return rolling_activity(sessions)


def experiment_exact_rank_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exact Mann-Whitney U tests on the arms' daily good-session rates by region and device."""
    sessions = spark.read.schema(APP_SESSIONS.schema).parquet(
        f"{data_dir}/app_sessions.parquet"
    )
    return daily_rank_tests(sessions)
