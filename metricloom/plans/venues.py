"""Restaurant market analysis for a city: structure, benchmarks, chains and rating drivers."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.columns import equals_flag, share_of_group_total
from metricloom.functions.parsing import parse_labelled_amount, nullify_sentinels
from metricloom.operators.association import (
    WEIGHT_COLUMN,
    level_counts,
    phik_matrix,
    rank_associations,
)
from metricloom.operators.dedup import (
    dedup_normalized,
    duplicate_counts,
    require_unique,
    find_duplicate_rows,
)
from metricloom.operators.distributions import box_stats, describe, histogram
from metricloom.operators.metrics import mean_vs_overall, subgroup_shares
from metricloom.operators.pinned import materialize_summary
from metricloom.operators.profiling import profile_columns
from metricloom.operators.quantiles import medians
from metricloom.operators.ranking import most_frequent, top_k
from metricloom.operators.regression import Model, fit_linear
from metricloom.operators.reshape import MEASURE, pivot_wide, stack_levels
from metricloom.operators.significance import levene_test
from metricloom.operators.spelling import (
    distinct_spellings,
    edit_distance_pairs,
    cluster_by_edit_distance,
)
from metricloom.sources.reports import combine_findings, run_concurrently, write_reports
from metricloom.sources.schemas import VENUE_PRICES, VENUES
from metricloom.sources.scratch import materialize, scratch_path
from metricloom.sources.tables import ExportReader

# Cleaning: deduplicate the venue directory and join price data to get one row per venue.

# Deduplication key, compared case-insensitively.
PLACE_KEY = ("name", "address")
UNKNOWN_SEATS = -1

# Source labels for 'daily, around the clock', 'average bill' and 'price of a cappuccino'.
ALWAYS_OPEN = "ежедневно, круглосуточно"
BILL_LABELS = ("Средний счёт",)
COFFEE_LABELS = ("Цена чашки капучино", "Цена одной чашки капучино")


def deduplicate_venues(venues: DataFrame) -> DataFrame:
    """Deduplicate venues, keeping the lowest id, then fill null seats and add a 24/7 flag."""
    deduplicated = dedup_normalized(venues, PLACE_KEY, "id").fillna(
        {"seats": UNKNOWN_SEATS}
    )
    return deduplicated.withColumn("is_24_7", equals_flag("hours", ALWAYS_OPEN))


def clean_venues(venues: DataFrame, prices: DataFrame) -> DataFrame:
    """Apply :func:`deduplicate_venues` and join the price level and text (empty if missing)."""
    price_columns = ["price", "avg_bill"]
    with_prices = (
        deduplicate_venues(venues).join(prices, "id", "left").fillna("", price_columns)
    )
    return with_prices.select(*VENUES.columns, *price_columns, "is_24_7")


def write_clean_venues(
    venues: DataFrame, prices: DataFrame, output_dir: str
) -> DataFrame:
    """Write the cleaned venues and validate that the deduplication key is unique."""
    spark = venues.sparkSession
    clean_venues(venues, prices).write.parquet(f"{output_dir}/clean_venues")
    stored = spark.read.parquet(f"{output_dir}/clean_venues")
    return require_unique(stored, PLACE_KEY)


def seats_or_null() -> Column:
    """Return the seat count with the ``UNKNOWN_SEATS`` sentinel replaced by null."""
    return nullify_sentinels("seats", [UNKNOWN_SEATS])


def parse_bill_midpoint() -> Column:
    """Parse the midpoint of the price text if it is labelled as an average bill."""
    return parse_labelled_amount("avg_bill", BILL_LABELS)


def parse_coffee_price_midpoint() -> Column:
    """Parse the midpoint of the price text if it is labelled as a cappuccino price."""
    return parse_labelled_amount("avg_bill", COFFEE_LABELS)


def extract_prices(prices: DataFrame) -> DataFrame:
    """Extract the average bill or coffee price midpoint from each venue's price text."""
    return prices.select(
        "id",
        parse_bill_midpoint().alias("middle_avg_bill"),
        parse_coffee_price_midpoint().alias("middle_coffee_cup"),
    )


# Market reports on cleaned venues.

# Name of the central district in the source data.
CENTRAL_DISTRICT = "Центральный административный округ"

# Seat counts at or above this limit are outliers and do not represent a typical venue.
USUAL_SEATS_LIMIT = 300
SEAT_BINS = 70
TOP_CHAINS = 15


def market_structure(
    venues: DataFrame, central_district: str = CENTRAL_DISTRICT
) -> DataFrame:
    """Count venues by category, district and chain flag, with chain and 24/7 shares.

    In ``chain_by_category`` and ``always_open_by_district``, ``share`` is the fraction of the
    item's venues with that flag set. In other reports it is the item's share of the report total.
    """
    segment_counts = venues.groupBy("category", "district", "chain", "is_24_7").count()
    category = F.col("category")
    district = F.col("district")
    chain = F.col("chain")
    breakdowns = {
        "category": category,
        "district": district,
        "chain": chain.cast("string"),
        "central_category": F.when(district == central_district, category),
    }
    rates = {
        "chain_by_category": (category, chain == 1),
        "always_open_by_district": (district, F.col("is_24_7") == 1),
    }
    report_specs = {
        name: (item, F.lit(True)) for name, item in breakdowns.items()
    } | rates
    report_structs = [
        F.struct(
            F.lit(name).alias("report"), item.alias("item"), condition.alias("has")
        )
        for name, (item, condition) in report_specs.items()
    ]
    exploded = segment_counts.select(
        "count", F.inline(F.array(*report_structs))
    ).filter(F.col("item").isNotNull())
    item_counts = exploded.groupBy("report", "item").agg(
        F.sum(F.when(F.col("has").isNull(), 0).otherwise(F.col("count"))).alias(
            "n_venues"
        ),
        F.sum(F.when(F.col("has"), F.col("count")).otherwise(0)).alias("n_having"),
    )
    share = F.when(
        F.col("report").isin(*breakdowns), share_of_group_total("n_venues", "report")
    ).otherwise(F.try_divide("n_having", "n_venues"))
    return item_counts.withColumn("share", share).drop("n_having")


def pivot_chain_shares(venues: DataFrame) -> DataFrame:
    """Compute the shares of independent and chain venues per category."""
    return (
        venues.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count("*").alias("n_venues"),
            F.avg(equals_flag("chain", 0)).alias("independent_share"),
            F.avg(equals_flag("chain", 1)).alias("chain_share"),
        )
    )


def pivot_always_open_shares(venues: DataFrame) -> DataFrame:
    """Compute the shares of 24/7 and non-24/7 venues per district."""
    hours_label = F.when(F.col("is_24_7") == 1, "always_open_share").otherwise(
        "closing_share"
    )
    shares = subgroup_shares(
        venues.withColumn("hours", hours_label), ["district"], "hours"
    )
    columns = ["closing_share", "always_open_share"]
    return pivot_wide(shares, ["district"], "hours", columns, F.sum("share"), fill=0)


def select_numeric_measures(venues: DataFrame) -> DataFrame:
    """Select each venue's category, district and numeric measures, with null for unknown values."""
    return venues.select(
        "category",
        "district",
        seats_or_null().alias("seats"),
        "rating",
        parse_bill_midpoint().alias("middle_avg_bill"),
        parse_coffee_price_midpoint().alias("middle_coffee_cup"),
    )


def measure_summary(venue_measures: DataFrame) -> DataFrame:
    """Compute summary and box plot statistics for the output of :func:`select_numeric_measures`."""
    measures = venue_measures.drop("category", "district")
    return box_stats(
        measures, measures.columns, summary=describe(measures, measures.columns)
    )


def benchmarks(venue_measures: DataFrame) -> DataFrame:
    """Compute median seats and mean rating per category, and the mean bill per district."""

    def compute_group_mean(group_column: str, measure: str) -> DataFrame:
        non_null = venue_measures.filter(
            F.col(group_column).isNotNull() & F.col(measure).isNotNull()
        )
        return non_null.groupBy(group_column).agg(F.count("*"), F.avg(measure))

    without_outliers = venue_measures.filter(F.col("seats") < USUAL_SEATS_LIMIT)
    benchmark_dfs = {
        "median_seats": medians(without_outliers, "seats", ["category"]),
        "mean_rating": compute_group_mean("category", "rating"),
        "mean_bill": compute_group_mean("district", "middle_avg_bill"),
    }
    aligned = {
        name: df.toDF("item", "n_values", "figure")
        for name, df in benchmark_dfs.items()
    }
    labelled = [
        df.select(F.lit(name).alias("benchmark"), "*") for name, df in aligned.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def compare_district_bills(venue_measures: DataFrame) -> DataFrame:
    """Compare each district's mean bill with the overall mean and the mean of district means."""
    return mean_vs_overall(venue_measures, ["district"], "middle_avg_bill")


def seats_histogram(venues: DataFrame, bins: int = SEAT_BINS) -> DataFrame:
    """Build an equal-width histogram of known seat counts."""
    counts = histogram(venues.select(seats_or_null().alias("seats")), ["seats"], bins)
    return counts.drop(MEASURE).withColumnRenamed("n_values", "n_venues")


def top_chains(venues: DataFrame, k: int = TOP_CHAINS) -> DataFrame:
    """Return the ``k`` most frequent names with their mean rating, one row per name and category.

    Chains are identified by name because the source chain flag is unreliable. To rely on the flag,
    filter on it first.
    """
    category_aggs = [
        F.count("*").alias("n_in_category"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("n_rated"),
    ]
    category_stats = materialize(
        venues.filter(F.col("name").isNotNull())
        .groupBy("name", "category")
        .agg(*category_aggs)
    )
    chain_aggs = [
        F.sum("n_in_category").alias("n_venues"),
        F.try_divide(F.sum("rating_sum"), F.sum("n_rated")).alias("mean_rating"),
    ]
    top_names = materialize_summary(
        top_k(
            category_stats.groupBy("name").agg(*chain_aggs),
            [F.desc("n_venues"), "name"],
            k,
        )
    )
    return (
        top_names.join_to(
            category_stats.filter(F.col("category").isNotNull()), ["name"]
        )
        .select(
            "position", "name", "category", "n_in_category", "n_venues", "mean_rating"
        )
        .withColumn(
            "top_mean_rating", top_names.rows.agg(F.avg("mean_rating")).scalar()
        )
    )


# Rating drivers: pairwise associations, rating variance and a linear regression model.

FEATURES = ("category", "chain", "district", "is_24_7", "price", "seats")
MODEL_FEATURES = ("category", "district", "price", "chain", "is_24_7")

# 'Administrative district', and its usual abbreviation for chart labels.
DISTRICT_SUFFIX = "административный округ"
DISTRICT_ABBREVIATION = "АО"


def count_by_feature_levels(venues: DataFrame) -> DataFrame:
    """Count cleaned venues by feature levels and rating, excluding unknown seats or prices."""
    eligible_venues = venues.filter(
        seats_or_null().isNotNull() & (F.col("price") != "")
    )
    return level_counts(
        eligible_venues, [*FEATURES, "rating"], interval_columns=["rating", "seats"]
    )


def rating_drivers(counts: DataFrame) -> DataFrame:
    """Rank features by phi-k correlation with rating and compute the mean rating per level.

    ``counts`` is the output of :func:`count_by_feature_levels`.
    """
    rated = counts.filter(F.col("rating").isNotNull()).select(
        "rating", WEIGHT_COLUMN, *(f"levels.{name}" for name in FEATURES)
    )
    short_district = F.replace(
        "district", F.lit(DISTRICT_SUFFIX), F.lit(DISTRICT_ABBREVIATION)
    )
    labelled = rated.withColumn("district", short_district)
    levels = stack_levels(
        labelled, FEATURES, ["rating", WEIGHT_COLUMN], "feature", "level"
    )
    mean_rating = F.sum(F.col("rating") * F.col(WEIGHT_COLUMN)) / F.sum(WEIGHT_COLUMN)
    level_means = (
        levels.filter(F.col("level").isNotNull())
        .groupBy("feature", "level")
        .agg(F.sum(WEIGHT_COLUMN).alias("n_venues"), mean_rating.alias("mean_rating"))
    )
    overall_mean = rated.agg(mean_rating).scalar().alias("overall_mean")
    return level_means.join(rank_associations(counts, "rating"), "feature").select(
        "feature",
        "level",
        "feature_rank",
        "phik",
        "n_venues",
        "mean_rating",
        overall_mean,
    )


def fit_rating_model(venues: DataFrame) -> Model:
    """Fit a linear regression of rating on category, district, price, chain flag and 24/7 flag."""
    return fit_linear(venues, "rating", categorical=MODEL_FEATURES)


def predict_ratings(venues: DataFrame, model: Model) -> DataFrame:
    """Return the actual and predicted rating for each venue."""
    return model.predict(venues, "expected_rating").select(
        "id", "rating", "expected_rating"
    )


# End-to-end pipeline, from the raw venue directory to market reports.


def run_study(
    spark: SparkSession,
    venues_path: str,
    prices_path: str,
    output_dir: str,
    export_format: str = "auto",
) -> DataFrame:
    """Clean the venue directory, write the market and rating reports, return the conclusions."""
    reader = ExportReader(spark, export_format)
    venues = reader.read(venues_path, VENUES)
    prices = reader.read(prices_path, VENUE_PRICES)

    input_checks = {
        "missing_values": lambda: profile_columns({"venues": venues, "prices": prices}),
        "duplicates": lambda: _find_duplicates(venues),
        "unreadable_values": reader.unreadable_values,
    }
    cleaned, _ = run_concurrently(
        spark,
        lambda: write_clean_venues(venues, prices, output_dir),
        lambda: write_reports(spark, output_dir, input_checks),
    )
    measures = select_numeric_measures(cleaned)
    market_reports = {
        "measure_summary": lambda: measure_summary(measures),
        "benchmarks": lambda: benchmarks(measures),
        "top_chains": lambda: top_chains(cleaned),
        "market_structure": lambda: market_structure(cleaned),
        "chain_shares": lambda: pivot_chain_shares(cleaned),
        "seats_histogram": lambda: seats_histogram(cleaned),
    }
    market_results, ranked_features = run_concurrently(
        spark,
        lambda: write_reports(spark, output_dir, market_reports),
        lambda: _write_associations(cleaned, output_dir),
    )

    district_bills = market_results["benchmarks"].filter(
        F.col("benchmark") == "mean_bill"
    )
    conclusions = combine_findings(
        venues.agg(F.count("*").alias("n_raw")),
        cleaned.agg(F.count("*").alias("n_clean")),
        *(
            most_frequent(cleaned, column, 1).select(
                F.col(column).alias(f"top_{column}")
            )
            for column in ("category", "district", "name")
        ),
        cleaned.agg(
            F.avg((F.col("chain") == 1).cast("int")).alias("chain_share"),
            F.avg("is_24_7").alias("always_open_share"),
        ),
        district_bills.orderBy(F.desc("figure"), "item")
        .limit(1)
        .select(F.col("item").alias("dearest_district")),
        ranked_features.filter(F.col("feature_rank") == 1).agg(
            F.min("feature").alias("strongest_driver")
        ),
    )
    conclusions.write.parquet(f"{output_dir}/conclusions")
    return spark.read.parquet(f"{output_dir}/conclusions")


def _find_duplicates(venues: DataFrame) -> DataFrame:
    checks = {
        "whole_row": duplicate_counts(venues),
        "id": duplicate_counts(venues, ["id"]),
        "name_and_address": duplicate_counts(
            venues, [F.lower(key) for key in PLACE_KEY]
        ),
    }
    labelled = [
        df.select(F.lit(name).alias("check_name"), "*") for name, df in checks.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def _write_associations(cleaned: DataFrame, output_dir: str) -> DataFrame:
    spark = cleaned.sparkSession
    counts = count_by_feature_levels(cleaned)
    reports = {
        "phik_matrix": lambda: phik_matrix(counts),
        "rating_drivers": lambda: rating_drivers(counts),
    }
    results = write_reports(spark, output_dir, reports)
    return results["rating_drivers"]


# Report entry points. Each reads from a data directory containing `venues` and `venue_prices`.


def venue_market_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full restaurant market study and return its conclusions."""
    return run_study(
        spark,
        f"{data_dir}/venues.parquet",
        f"{data_dir}/venue_prices.parquet",
        scratch_path(spark, "venue_market_study"),
    )


def venues_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated venues with prices, missing-value sentinels and a 24/7 flag."""
    venues = spark.read.schema(VENUES.schema).parquet(f"{data_dir}/venues.parquet")
    prices = spark.read.schema(VENUE_PRICES.schema).parquet(
        f"{data_dir}/venue_prices.parquet"
    )
    output_dir = scratch_path(spark, "venues_clean")
    return write_clean_venues(venues, prices, output_dir)


def venue_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate venue records, each with the id of the retained record."""
    venues = spark.read.schema(VENUES.schema).parquet(f"{data_dir}/venues.parquet")
    venue_keys = venues.select("id", *PLACE_KEY)
    return find_duplicate_rows(venue_keys, [F.lower(key) for key in PLACE_KEY], "id")


def venue_price_text_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the average bill or coffee price midpoint from each price text."""
    prices = spark.read.schema(VENUE_PRICES.schema).parquet(
        f"{data_dir}/venue_prices.parquet"
    )
    return extract_prices(prices)


def venue_market_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count venues by category, district and chain flag, with chain and 24/7 shares."""
    venues = spark.read.schema(VENUES.schema).parquet(f"{data_dir}/venues.parquet")
    deduplicated = deduplicate_venues(venues)
    return market_structure(deduplicated)


def venue_chain_share_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of independent and chain venues per category."""
    venues = spark.read.schema(VENUES.schema).parquet(f"{data_dir}/venues.parquet")
    deduplicated = deduplicate_venues(venues)
    return pivot_chain_shares(deduplicated)


def venue_always_open_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of 24/7 and non-24/7 venues per district."""
    venues = spark.read.schema(VENUES.schema).parquet(f"{data_dir}/venues.parquet")
    deduplicated = deduplicate_venues(venues)
    return pivot_always_open_shares(deduplicated)


def venue_district_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's mean bill with the overall mean and the mean of district means."""
    venues = spark.read.schema(VENUES.schema).parquet(f"{data_dir}/venues.parquet")
    prices = spark.read.schema(VENUE_PRICES.schema).parquet(
        f"{data_dir}/venue_prices.parquet"
    )
    cleaned = clean_venues(venues, prices)
    return compare_district_bills(select_numeric_measures(cleaned))


def venue_measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary and box plot statistics for seats, rating, bill and coffee price."""
    venues = spark.read.schema(VENUES.schema).parquet(f"{data_dir}/venues.parquet")
    prices = spark.read.schema(VENUE_PRICES.schema).parquet(
        f"{data_dir}/venue_prices.parquet"
    )
    cleaned = clean_venues(venues, prices)
    return measure_summary(materialize(select_numeric_measures(cleaned)))


def venue_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median seats and mean rating per category, and the mean bill per district."""
    venues = spark.read.schema(VENUES.schema).parquet(f"{data_dir}/venues.parquet")
    prices = spark.read.schema(VENUE_PRICES.schema).parquet(
        f"{data_dir}/venue_prices.parquet"
    )
    cleaned = clean_venues(venues, prices)
    return benchmarks(materialize(select_numeric_measures(cleaned)))


def venue_seats_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 70-bin histogram of seat counts."""
    venues = spark.read.schema(VENUES.schema).parquet(f"{data_dir}/venues.parquet")
    deduplicated = deduplicate_venues(venues)
    return seats_histogram(materialize(deduplicated.select("seats")))


def venue_top_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent venue names with their mean rating and categories."""
    venues = spark.read.schema(VENUES.schema).parquet(f"{data_dir}/venues.parquet")
    deduplicated = deduplicate_venues(venues)
    return top_chains(deduplicated)


def venue_phik_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the phi-k correlation for each pair of venue features."""
    venues = spark.read.schema(VENUES.schema).parquet(f"{data_dir}/venues.parquet")
    prices = spark.read.schema(VENUE_PRICES.schema).parquet(
        f"{data_dir}/venue_prices.parquet"
    )
    cleaned = clean_venues(venues, prices)
    return phik_matrix(count_by_feature_levels(cleaned))


def venue_rating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by association with rating and compute the mean rating per level."""
    venues = spark.read.schema(VENUES.schema).parquet(f"{data_dir}/venues.parquet")
    prices = spark.read.schema(VENUE_PRICES.schema).parquet(
        f"{data_dir}/venue_prices.parquet"
    )
    cleaned = clean_venues(venues, prices)
    return rating_drivers(count_by_feature_levels(cleaned))


def rating_variance_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Levene's test for equal rating variance across categories in each district."""
    venues = spark.read.schema(VENUES.schema).parquet(f"{data_dir}/venues.parquet")
    results = levene_test(venues, "category", "rating", by=["district"])
    return results.withColumnRenamed("n_values", "n_venues")


def venue_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the rating model, save its weights and return actual and predicted ratings."""
    venues = spark.read.schema(VENUES.schema).parquet(f"{data_dir}/venues.parquet")
    prices = spark.read.schema(VENUE_PRICES.schema).parquet(
        f"{data_dir}/venue_prices.parquet"
    )
    cleaned = clean_venues(venues, prices)
    venues = materialize(cleaned.select("id", "rating", *MODEL_FEATURES))
    model = fit_rating_model(venues)
    output_dir = scratch_path(spark, "venue_rating_model")
    model.to_frame(spark).write.parquet(f"{output_dir}/weights")
    return predict_ratings(venues, model)


# Fuzzy matching of records that refer to the same venue with slightly different spellings.

SPELLED = ("name", "address")
MAX_EDITS = 2


def normalize_spellings(venues: DataFrame) -> DataFrame:
    """Lowercase names and addresses, and extract ``digits`` to distinguish nearby house numbers."""
    digits = F.regexp_replace("address", "[^0-9]+", "").alias("digits")
    return venues.select("id", *(F.lower(name).alias(name) for name in SPELLED), digits)


def venue_misspelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records within two edits across name and address, blocking on address digits."""
    venues = spark.read.schema(VENUES.schema).parquet(f"{data_dir}/venues.parquet")
    return cluster_by_edit_distance(
        normalize_spellings(venues), "id", SPELLED, MAX_EDITS, by=["digits"]
    )


def venue_misspelling_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of venue spellings with an edit distance of 1 or 2, for manual review."""
    venues = spark.read.schema(VENUES.schema).parquet(f"{data_dir}/venues.parquet")
    spellings = distinct_spellings(
        normalize_spellings(venues), "id", SPELLED, by=["digits"]
    )
    return edit_distance_pairs(spellings, "id", SPELLED, MAX_EDITS, by=["digits"])
