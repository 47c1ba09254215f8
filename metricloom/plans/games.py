"""Video game sales catalogue: data cleaning, score bands and top platforms."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.columns import all_not_null, quoted, score_band
from metricloom.operators.cleaning import impute_group_mean, to_numbers
from metricloom.operators.ordered import with_row_number
from metricloom.operators.profiling import row_loss_report, profile_columns
from metricloom.operators.ranking import most_frequent
from metricloom.operators.resampling import sample_rows
from metricloom.operators.reshape import stack_levels
from metricloom.sources.reports import write_reports
from metricloom.sources.schemas import DOUBLE, GAMES, INT
from metricloom.sources.scratch import scratch_path
from metricloom.sources.tables import ExportReader

# Clean the game sales export.

# These numeric columns contain placeholders such as 'unknown' and 'tbd' in the export.
NUMBERS_AS_TEXT = ("eu_sales", "jp_sales", "user_score")
IDENTITY = ("name", "genre")
TYPED_GAMES = GAMES.with_columns(
    year_of_release=INT, **dict.fromkeys(NUMBERS_AS_TEXT, DOUBLE)
)


@dataclass(frozen=True)
class CleanedGames:
    """The raw export and the cleaned games."""

    raw: DataFrame
    games: DataFrame

    def row_loss(self) -> DataFrame:
        """Count the rows dropped by each cleaning step. All filter counts share one scan."""
        filter_counts = self.raw.agg(
            F.count("*").alias("raw"),
            F.count("year_of_release").alias("dated"),
            F.count_if(all_not_null(["year_of_release", *IDENTITY])).alias("named"),
        )
        n_games = self.games.agg(F.count("*")).scalar()
        return row_loss_report(filter_counts.withColumn("distinct", n_games))


def clean_games(raw_df: DataFrame) -> CleanedGames:
    """Parse numeric columns, impute missing sales, normalize case and deduplicate.

    Sales are imputed with the mean per platform and release year. Rows with a null name or genre
    contribute to those means and are dropped after imputation.
    """
    typed_df = (
        to_numbers(raw_df, NUMBERS_AS_TEXT)
        .filter(F.col("year_of_release").isNotNull())
        .withColumn("year_of_release", F.col("year_of_release").try_cast("int"))
    )
    imputed_df = impute_group_mean(
        typed_df, ["eu_sales", "jp_sales"], ["platform", "year_of_release"]
    )
    normalized_cols = {
        "name": F.lower("name"),
        "genre": F.lower("genre"),
        "rating": F.upper("rating"),
    }
    games = (
        imputed_df.filter(all_not_null(IDENTITY))
        .withColumns(normalized_cols)
        .distinct()
    )
    return CleanedGames(raw_df, games)


def write_clean_games(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the cleaned games and the row loss report; return the cleaned games."""
    spark = raw_df.sparkSession
    cleaned = clean_games(raw_df)
    cleaned.games.write.parquet(f"{output_dir}/clean_games")
    games = spark.read.parquet(f"{output_dir}/clean_games")
    replace(cleaned, games=games).row_loss().write.parquet(f"{output_dir}/row_loss")
    return games


# Reports on the game catalogue.

STUDY_YEARS = (2000, 2013)
TOP_PLATFORMS = 7

# Score band labels and bin edges. User scores are out of 10, critic scores out of 100.
BANDS = ("low", "middle", "high")
USER_EDGES = (0, 3, 8, 10)
CRITIC_EDGES = (0, 30, 80, 100)
UNRATED = "unrated"


def banded_games(games: DataFrame, years: tuple[int, int] = STUDY_YEARS) -> DataFrame:
    """Filter to games released within ``years`` (inclusive) and add user and critic score bands."""
    return games.filter(F.col("year_of_release").between(*years)).withColumns(
        {
            "user_band": score_band("user_score", USER_EDGES, BANDS, UNRATED),
            "critic_band": score_band("critic_score", CRITIC_EDGES, BANDS, UNRATED),
        }
    )


def catalog_summary(banded_df: DataFrame, k: int = TOP_PLATFORMS) -> DataFrame:
    """Return game counts per score band and the top ``k`` platforms by game count."""
    bands = stack_levels(banded_df, ["user_band", "critic_band"], [], "report", "item")
    top_platforms = most_frequent(banded_df, "platform", k, "n_games").select(
        F.lit("top_platform").alias("report"),
        F.col("platform").alias("item"),
        "n_games",
        "position",
    )
    band_counts = bands.groupBy("report", "item").agg(F.count("*").alias("n_games"))
    return band_counts.unionByName(top_platforms, allowMissingColumns=True)


def sorted_export(raw_df: DataFrame) -> DataFrame:
    """Add a row number ordered by all columns, so that duplicates get consecutive positions."""
    sort_keys = [F.asc_nulls_last(quoted(name)) for name in raw_df.columns]
    return with_row_number(raw_df, sort_keys).select(
        "position", *map(quoted, raw_df.columns)
    )


# End-to-end game catalogue pipeline, from raw export to summary.


def run_study(
    spark: SparkSession, games_path: str, output_dir: str, export_format: str = "auto"
) -> DataFrame:
    """Clean the export, add score bands to games from 2000 to 2013, and return the summary."""
    reader = ExportReader(spark, export_format)
    raw_df = reader.read(games_path, GAMES)
    banded_df = banded_games(write_clean_games(raw_df, output_dir))
    outputs = {
        "missing_values": lambda: profile_columns({GAMES.name: raw_df}),
        "banded_games": lambda: banded_df,
        "summary": lambda: catalog_summary(banded_df),
        "unreadable_values": reader.unreadable_values,
    }
    reports = write_reports(spark, output_dir, outputs)
    return reports["summary"]


# Query entry points for a data directory containing the `games` table.

SAMPLE_SIZE = 5


def game_catalog_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalogue pipeline and return game counts per score band and the top platforms."""
    return run_study(
        spark, f"{data_dir}/games.parquet", scratch_path(spark, "game_catalog_study")
    )


def games_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated games with numbers parsed, missing sales imputed and case normalized."""
    raw_df = spark.read.schema(GAMES.schema).parquet(f"{data_dir}/games.parquet")
    output_dir = scratch_path(spark, "games_clean")
    return write_clean_games(raw_df.select(GAMES.columns), output_dir)


def games_cleaning_row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each cleaning step."""
    raw_df = spark.read.schema(GAMES.schema).parquet(f"{data_dir}/games.parquet")
    return clean_games(raw_df.select(GAMES.columns)).row_loss()


def games_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned games released from 2000 to 2013 with their user and critic score bands."""
    raw_df = spark.read.schema(GAMES.schema).parquet(f"{data_dir}/games.parquet")
    return banded_games(clean_games(raw_df.select(GAMES.columns)).games)


def games_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the globally sorted export. File name order matches the sort order."""
    raw_df = spark.read.schema(GAMES.schema).parquet(f"{data_dir}/games.parquet")
    output_dir = scratch_path(spark, "games_sorted_export")
    sorted_export(raw_df.select(GAMES.columns)).write.parquet(
        f"{output_dir}/sorted_games"
    )
    return spark.read.parquet(f"{output_dir}/sorted_games")


def games_random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of five rows from the export."""
    raw_df = spark.read.schema(GAMES.schema).parquet(f"{data_dir}/games.parquet")
    return sample_rows(raw_df.select(GAMES.columns), SAMPLE_SIZE)
