"""Conference programme and audience engagement analytics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.columns import as_measure
from metricloom.operators.ordered import with_rank
from metricloom.operators.profiling import profile_columns
from metricloom.operators.quantiles import medians
from metricloom.operators.ranking import top_k
from metricloom.operators.reshape import stack_levels
from metricloom.sources.reports import combine_findings, write_reports
from metricloom.sources.schemas import TALKS
from metricloom.sources.scratch import materialize, scratch_path
from metricloom.sources.tables import ExportReader

# Talk reports: programme sizes, views and audience reactions.

LENGTH_BAND_MINUTES = 5

_COUNTS = ("views", "applause_count", "laughter_count")
_MEMBER = ["dimension", "member"]


def clean_talks(raw_talks: DataFrame) -> DataFrame:
    """Replace negative counts with null and add ``minutes`` (null for non-positive durations)."""
    valid_counts = {name: F.when(F.col(name) >= 0, F.col(name)) for name in _COUNTS}
    seconds = F.col("duration_seconds")
    return raw_talks.withColumns(
        valid_counts | {"minutes": F.when(seconds > 0, seconds / 60)}
    )


def length_faults(raw_talks: DataFrame) -> DataFrame:
    """Return one row counting all talks and those with a null or non-positive duration."""
    return raw_talks.agg(
        F.count("*").alias("n_talks"),
        F.count_if(F.col("duration_seconds").isNull()).alias("n_without_length"),
        F.count_if(F.col("duration_seconds") <= 0).alias("n_not_positive"),
    )


def programme_sizes(talks: DataFrame) -> DataFrame:
    """Return each conference's start date, talk count, distinct speakers and total minutes."""
    return (
        talks.filter(F.col("conference_id").isNotNull())
        .groupBy("conference_id")
        .agg(
            F.min("held_on").alias("held_on"),
            F.count("*").alias("n_talks"),
            F.count_distinct("speaker_id").alias("n_speakers"),
            F.sum("minutes").alias("minutes"),
        )
    )


def length_distribution(talks: DataFrame) -> DataFrame:
    """Aggregate talks, views and reactions per duration bucket starting at ``from_minutes``."""
    bucket_start = F.floor(F.col("minutes") / LENGTH_BAND_MINUTES) * LENGTH_BAND_MINUTES
    buckets = talks.filter(F.col("minutes").isNotNull()).groupBy(
        bucket_start.alias("from_minutes")
    )
    return buckets.agg(
        F.count("*").alias("n_talks"),
        F.avg("views").alias("mean_views"),
        *_reaction_aggregates(),
    )


def audience_reactions(talks: DataFrame) -> DataFrame:
    """Aggregate views, applause and laughter per topic and per speaker, ranked by total views."""
    renamed = talks.withColumnRenamed("speaker_id", "speaker")
    unpivoted = stack_levels(
        renamed, ["topic", "speaker"], [*_COUNTS, "minutes"], *_MEMBER
    )
    totals = (
        unpivoted.filter(F.col("member").isNotNull())
        .groupBy(_MEMBER)
        .agg(
            F.count("*").alias("n_talks"),
            F.coalesce(F.sum("views"), F.lit(0)).alias("total_views"),
            *_reaction_aggregates(),
        )
    )
    metrics = totals.join(
        medians(unpivoted, "views", _MEMBER, "median_views"), _MEMBER, "left"
    )
    reordered = metrics.select(*totals.columns[:4], "median_views", *totals.columns[4:])
    return with_rank(reordered, "total_views", ["dimension"], "views_rank")


def _reaction_aggregates() -> list[Column]:
    """Build the aggregate expressions for applause and laughter.

    The per-minute rate only includes talks where both counts and the duration are non-null.
    """
    reactions = F.col("applause_count").cast("long") + F.col("laughter_count")
    is_complete = reactions.isNotNull() & F.col("minutes").isNotNull()
    minutes = F.sum(F.when(is_complete, F.col("minutes")))
    return [
        F.avg("applause_count").alias("applause_per_talk"),
        F.avg("laughter_count").alias("laughter_per_talk"),
        (F.sum(F.when(is_complete, reactions)) / minutes).alias("reactions_per_minute"),
    ]


# Conference series summary: top topics, top speakers and overall totals.

TOP_MEMBERS = 5

_LINE = ["section", "position", "member"]


def talk_summary(
    talks: DataFrame, topics: DataFrame, k: int = TOP_MEMBERS
) -> DataFrame:
    """Return summary metrics for the ``k`` most frequent topics and speakers, and for all talks.

    ``talks`` has ``conference``, ``speaker``, ``minutes`` and ``topic_id``; ``topics`` maps each
    ``topic_id`` to its ``topic``. The first scan finds the top topics and speakers by row count.
    The second tags each talk with its report rows and computes the more expensive distinct counts.
    """
    grouped = talks.groupingSets([["topic_id"], ["speaker"]], "topic_id", "speaker")
    counts = materialize(grouped.agg(F.count("*").alias("n")))
    top_topics = topics.join(
        _top_k_by_talk_count(counts.join(topics, "topic_id"), "topic", k), "topic"
    )
    tagged = talks.join(top_topics, "topic_id", "left")
    tagged = tagged.join(_top_k_by_talk_count(counts, "speaker", k), "speaker", "left")

    overall = F.struct(
        F.lit("overall").alias("section"),
        F.lit(1).alias("position"),
        F.lit("all").alias("member"),
    )
    report_keys = F.inline(
        F.array_compact(F.array(overall, "topic_line", "speaker_line"))
    )
    # The placeholder guarantees an 'overall' row for empty input without affecting the aggregates.
    placeholder = talks.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(overall))
    )
    report_rows = tagged.select(
        report_keys,
        "conference",
        "speaker",
        as_measure("minutes").alias("minutes"),
        F.lit(True).alias("is_talk"),
    )
    return _aggregate_report_rows(
        report_rows.unionByName(placeholder, allowMissingColumns=True)
    )


def _top_k_by_talk_count(counts: DataFrame, key: str, k: int) -> DataFrame:
    """Return the top ``k`` values of ``key`` by talk count, each with its report key struct."""
    totals = (
        counts.filter(F.col(key).isNotNull()).groupBy(key).agg(F.sum("n").alias("n"))
    )
    report_key = F.struct(
        F.lit(key).alias("section"),
        "position",
        F.col(key).cast("string").alias("member"),
    )
    return F.broadcast(
        top_k(totals, [F.desc("n"), key], k).select(
            key, report_key.alias(f"{key}_line")
        )
    )


def _aggregate_report_rows(report_rows: DataFrame) -> DataFrame:
    return (
        report_rows.groupBy(*_LINE, "conference")
        .agg(
            F.count("is_talk").alias("talks"),
            F.count("minutes").alias("timed"),
            F.sum("minutes").alias("minutes"),
            F.count_distinct("speaker").alias("speakers"),
        )
        .groupBy(_LINE)
        .agg(
            F.sum("talks").alias("n_talks"),
            F.count("conference").alias("n_conferences"),
            F.try_divide(F.sum("minutes"), F.sum("timed")).alias("mean_minutes"),
            F.avg(F.when(F.col("talks") > 0, F.col("speakers"))).alias(
                "speakers_per_conference"
            ),
        )
    )


# End-to-end conference study, from the talks export to dashboard tables.

# Maps each top-topic column in the conclusions to the metric it is ranked by.
LEADING_TOPICS = {
    "most_given_topic": "n_talks",
    "most_viewed_topic": "total_views",
    "most_applauded_topic": "applause_per_talk",
    "funniest_topic": "laughter_per_talk",
}


def run_study(
    spark: SparkSession,
    talks_path: str,
    output_dir: str,
    export_format: str = "auto",
    date_spellings: Sequence[str] = (),
) -> DataFrame:
    """Write the programme, duration, reaction and data quality reports; return the conclusions."""
    reader = ExportReader(spark, export_format, date_spellings=date_spellings)
    raw_talks = reader.read(talks_path, TALKS)
    talks = clean_talks(raw_talks)
    report_builders = {
        "audience_reactions": lambda: audience_reactions(talks),
        "programmes": lambda: programme_sizes(talks),
        "length_distribution": lambda: length_distribution(talks),
        "length_faults": lambda: length_faults(raw_talks),
        "missing_values": lambda: profile_columns({TALKS.name: raw_talks}),
        "unreadable_values": reader.unreadable_values,
    }
    reports = write_reports(spark, output_dir, report_builders)

    def get_top_member(
        name: str, dimension: str, metric: str, dtype: str = "string"
    ) -> DataFrame:
        members = reports["audience_reactions"].filter(F.col("dimension") == dimension)
        candidates = members.filter(F.col(metric).isNotNull()).withColumn(
            name, F.col("member").try_cast(dtype)
        )
        return candidates.orderBy(F.desc(metric), name).limit(1).select(name)

    programmes = reports["programmes"]
    conclusions = combine_findings(
        reports["length_faults"].select("n_talks"),
        programmes.agg(F.count("*").alias("n_conferences")),
        talks.agg(F.avg("minutes").alias("mean_minutes")),
        medians(talks, "minutes", [], "median_minutes").drop("n_values"),
        programmes.agg(
            F.avg("n_speakers").alias("speakers_per_conference"),
            F.avg("minutes").alias("programme_minutes"),
        ),
        *(
            get_top_member(name, "topic", metric)
            for name, metric in LEADING_TOPICS.items()
        ),
        get_top_member("top_speaker_id", "speaker", "total_views", "bigint"),
    )
    conclusions.write.parquet(f"{output_dir}/conclusions")
    return spark.read.parquet(f"{output_dir}/conclusions")


# Query entry points that read the `talks` table from a data directory.


def conference_programme_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end conference study and return its conclusions."""
    output_dir = scratch_path(spark, "conference_programme_study")
    return run_study(spark, f"{data_dir}/talks.parquet", output_dir)


def talk_audience_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, applause and laughter per topic and per speaker."""
    raw_talks = spark.read.schema(TALKS.schema).parquet(f"{data_dir}/talks.parquet")
    talks = clean_talks(raw_talks)
    return audience_reactions(talks)


def talk_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate talks, views and audience reactions per five-minute duration bucket."""
    raw_talks = spark.read.schema(TALKS.schema).parquet(f"{data_dir}/talks.parquet")
    talks = clean_talks(raw_talks)
    return length_distribution(talks)
