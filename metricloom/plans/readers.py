"""Reading time in two cities: summary statistics, density curves and a Mann-Whitney U test."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.operators import distributions
from metricloom.operators.dedup import duplicate_counts, keep_first, require_unique
from metricloom.operators.resampling import resampled_means
from metricloom.operators.reshape import MEASURE, complete_rows
from metricloom.operators.significance import ALPHA, mann_whitney
from metricloom.sources.reports import write_reports
from metricloom.sources.schemas import READERS
from metricloom.sources.scratch import materialize, scratch_path
from metricloom.sources.tables import ExportReader

# Reports on the hours that readers spend in a book service.

# The cities to compare, Moscow and Saint Petersburg, as spelled in the export.
CITIES = ("Москва", "Санкт-Петербург")

# This range covers nearly all readers; including the long tail would flatten the chart.
CHART_HOURS = (0, 50)


def dedup_readers(raw_readers: DataFrame) -> DataFrame:
    """Keep each reader's first row in the export so that no reader is sampled twice."""
    return keep_first(raw_readers, ["puid"], "row_no")


def filter_by_cities(readers: DataFrame, cities: tuple[str, str] = CITIES) -> DataFrame:
    """Return the city and hours of readers in the given cities."""
    return readers.filter(F.col("city").isin(*cities)).select("city", "hours")


def density_curves(readers: DataFrame) -> DataFrame:
    """Compute a kernel density estimate of reading hours for each city in the input."""
    curves = distributions.density_curves(
        readers, ["hours"], ["city"], clip=CHART_HOURS
    )
    return curves.drop(MEASURE).withColumnRenamed("x", "hours")


def compare_cities(
    readers: DataFrame, cities: tuple[str, str] = CITIES, alpha: float = ALPHA
) -> DataFrame:
    """Summarize each city's reading hours and test whether they exceed the other city's.

    Uses a one-sided Mann-Whitney U test because hours are too skewed for a t-test.
    """
    samples = filter_by_cities(readers, cities)
    summaries = distributions.describe(samples, ["hours"], ["city"]).drop(MEASURE)
    complement_u = F.col("n_a").cast("double") * F.col("n_b") - F.col("u")
    one_sided_results = F.array(
        F.struct(
            F.lit(cities[0]).alias("city"),
            "u",
            F.col("z_greater").alias("z"),
            F.col("p_greater").alias("p_value"),
        ),
        F.struct(
            F.lit(cities[1]).alias("city"),
            complement_u.alias("u"),
            F.col("z_less").alias("z"),
            F.col("p_less").alias("p_value"),
        ),
    )
    tests = mann_whitney(samples, "city", ["hours"], cities).select(
        F.inline(one_sided_results)
    )
    return (
        complete_rows(summaries, "city", cities)
        .join(tests, "city", "left")
        .fillna(0, ["n_rows", "n_values", "u"])
        .withColumnRenamed("n_rows", "n_readers")
        .withColumn("reject", F.col("p_value") < alpha)
    )


# End-to-end reading study, from the raw export to the city comparison.


def run_study(
    spark: SparkSession, readers_path: str, output_dir: str, export_format: str = "auto"
) -> DataFrame:
    """Deduplicate readers, write the study's reports and return the city comparison."""
    export_reader = ExportReader(spark, export_format)
    raw_readers = export_reader.read(readers_path, READERS)
    dedup_readers(raw_readers).write.parquet(f"{output_dir}/readers")
    readers = require_unique(spark.read.parquet(f"{output_dir}/readers"), ["puid"])
    outputs = {
        "city_comparison": lambda: compare_cities(readers),
        "density_curves": lambda: density_curves(filter_by_cities(readers)),
        "repeated_readers": lambda: duplicate_counts(raw_readers, ["puid"]),
        "unreadable_values": export_reader.unreadable_values,
    }
    reports = write_reports(spark, output_dir, outputs)
    return reports["city_comparison"]


# Reading reports over a data directory containing the `readers` table.


def reader_city_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reading study and return each city's summary statistics and rank test result."""
    return run_study(
        spark, f"{data_dir}/readers.parquet", scratch_path(spark, "reader_city_study")
    )


def reader_hours_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density curves of reading hours for both cities, clipped to 0-50 hours."""
    raw_readers = spark.read.schema(READERS.schema).parquet(
        f"{data_dir}/readers.parquet"
    )
    readers = dedup_readers(raw_readers)
    return density_curves(materialize(filter_by_cities(readers)))


def reader_resampled_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean hours for 100 random 1% samples, alongside the mean over all readers."""
    raw_readers = spark.read.schema(READERS.schema).parquet(
        f"{data_dir}/readers.parquet"
    )
    readers = dedup_readers(raw_readers)
    return resampled_means(readers, "hours", "puid")
