"""Property market analysis for a large city and its region: time to sale, seasonality, location."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.functions.columns import as_measure, share_of_group_total, size_band
from metricloom.operators.distributions import describe
from metricloom.operators.intervals import Span, interval_totals
from metricloom.operators.ordered import with_row_number, with_sequence
from metricloom.operators.profiling import profile_columns
from metricloom.operators.quantiles import medians
from metricloom.operators.reshape import pivot_wide
from metricloom.operators.running import MergeableAggregate
from metricloom.operators.sweeps import merge_intervals
from metricloom.operators.timelines import survival_curves
from metricloom.sources.reports import write_reports
from metricloom.sources.schemas import LISTINGS
from metricloom.sources.scratch import materialize, scratch_path
from metricloom.sources.tables import ExportReader

# Reports on property listings.
#
# A listing has a `locality`, a `price`, an `opened_on` date and a `closed_on` date,
# which is null while it is still on the market. A closed listing counts as sold.

# Days on market, with inclusive bounds.
DURATION_BANDS = {"month": (0, 30), "quarter": (31, 90), "half_year": (91, 180)}


def listing_segments(listings: DataFrame) -> DataFrame:
    """Return listing count, share, and mean and median price per locality and duration band."""
    banded_df = materialize(
        listings.select("locality", duration_band().alias("band"), "price")
    )
    price_stats = describe(banded_df, ["price"], ["locality", "band"], {"median": 0.5})
    return price_stats.select(
        "locality",
        "band",
        F.col("n_rows").alias("n_listings"),
        share_of_group_total("n_rows", "locality").alias("share"),
        F.col("mean").alias("mean_price"),
        F.col("median").alias("median_price"),
    )


def listing_seasonality(listings: DataFrame) -> DataFrame:
    """Count openings and closings per calendar month and rank the months; ties share a rank."""
    opened = F.col("opened")
    closed = F.col("closed")
    month_idx = F.col("month") - 1

    def count_by_month(date_col: str) -> Column:
        return F.array(
            *(F.count_if(F.month(date_col) == month) for month in range(1, 13))
        )

    def rank_month(counts: Column) -> Column:
        return 1 + F.size(F.filter(counts, lambda count: count > counts[month_idx]))

    return (
        listings.agg(
            count_by_month("opened_on").alias("opened"),
            count_by_month("closed_on").alias("closed"),
        )
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .select(
            "month",
            opened[month_idx].alias("n_opened"),
            closed[month_idx].alias("n_closed"),
            rank_month(opened).alias("opened_rank"),
            rank_month(closed).alias("closed_rank"),
        )
    )


def price_seasonality(listings: DataFrame) -> DataFrame:
    """Return the mean price of opened listings and of closed listings per calendar month."""
    listing_months = listings.select(
        as_measure("price").alias("price"),
        F.month("opened_on").alias("opened"),
        F.month("closed_on").alias("closed"),
    )
    events = listing_months.unpivot("price", ["opened", "closed"], "event", "month")
    mean_prices = pivot_wide(
        events, ["month"], "event", ["opened", "closed"], F.avg("price")
    )
    return mean_prices.toDF("month", "opened_mean_price", "closed_mean_price")


def sell_through(listings: DataFrame) -> DataFrame:
    """Rank localities by sell-through rate and report their mean days to sale."""
    n_listings = F.count("*")
    n_sold = F.count("closed_on")
    locality_stats = (
        listings.filter(F.col("locality").isNotNull())
        .groupBy("locality")
        .agg(
            n_listings.alias("n_listings"),
            n_sold.alias("n_sold"),
            (n_sold / n_listings).alias("sold_share"),
            F.avg(days_on_market()).alias("mean_days"),
        )
    )
    ranked_df = with_row_number(locality_stats, [F.desc("sold_share"), "locality"])
    return ranked_df.withColumn("position", F.col("position").cast("int"))


def days_on_market() -> Column:
    """Return the days from opening to closing, or null if the listing is still open."""
    return F.datediff("closed_on", "opened_on")


def duration_band() -> Column:
    """Bucket days on market into a ``DURATION_BANDS`` label, 'longer' or 'open'."""
    closed_band = size_band(days_on_market(), DURATION_BANDS, default="longer")
    return F.when(F.col("closed_on").isNull(), "open").otherwise(closed_band)


# Reports on for-sale home listings. A closed listing counts as sold.
#
# Non-positive prices and areas are treated as null. Outliers are not trimmed.

_KIND = ["locality", "property_type", "rooms"]


def clean_listings(raw_df: DataFrame) -> DataFrame:
    """Filter to listings with valid dates and add ``days``, ``band`` and ``price_m2``."""
    valid_df = raw_df.filter(
        F.col("opened_on").isNotNull()
        & (F.col("closed_on").isNull() | (F.col("closed_on") >= F.col("opened_on")))
    )
    positive_or_null = {
        name: F.when(F.col(name) > 0, F.col(name)) for name in ("price", "area")
    }
    return valid_df.withColumns(positive_or_null).select(
        "*",
        days_on_market().alias("days"),
        duration_band().alias("band"),
        (F.col("price") / F.col("area")).alias("price_m2"),
    )


def date_faults(raw_df: DataFrame) -> DataFrame:
    """Return a single row counting the listings excluded for invalid dates, by reason."""
    return raw_df.agg(
        F.count("*").alias("n_listings"),
        F.count_if(F.col("opened_on").isNull()).alias("n_without_opening"),
        F.count_if(F.col("closed_on") < F.col("opened_on")).alias(
            "n_closed_before_opening"
        ),
    )


def zone_totals(listings: DataFrame) -> DataFrame:
    """Return listing and sale counts, sell-through rate and median days to sale per zone."""
    totals = (
        listings.filter(F.col("zone").isNotNull())
        .groupBy("zone")
        .agg(*_sales_aggregates())
    )
    median_days = medians(listings, "days", ["zone"], "median_days").drop("n_values")
    return totals.join(median_days, "zone", "left")


def duration_segments(listings: DataFrame) -> DataFrame:
    """Aggregate count, price, area and rooms per zone and duration band; 'open' is its own band."""
    means = [
        F.avg(name).alias(f"mean_{name}")
        for name in ("price", "price_m2", "area", "rooms")
    ]
    grouped = listings.filter(F.col("zone").isNotNull()).groupBy("zone", "band")
    segments = grouped.agg(F.count("*").alias("n_listings"), *means)
    return segments.withColumn("share", share_of_group_total("n_listings", "zone"))


def seasons(listings: DataFrame) -> DataFrame:
    """Count listings 'opened' and 'closed' by zone and calendar month, with mean price and area."""
    event_structs = (
        F.struct(F.lit(event).alias("event"), F.month(f"{event}_on").alias("month"))
        for event in ("opened", "closed")
    )
    events = listings.select(
        "zone", "price_m2", "area", F.inline(F.array(*event_structs))
    )
    return (
        events.filter(F.col("zone").isNotNull() & F.col("month").isNotNull())
        .groupBy("zone", "event", "month")
        .agg(
            F.count("*").alias("n_listings"),
            F.avg("price_m2").alias("mean_price_m2"),
            F.avg("area").alias("mean_area"),
        )
    )


def locality_ranking(listings: DataFrame) -> DataFrame:
    """Rank localities within each zone by sell-through rate, then by listing count."""
    grouped = listings.filter(
        F.col("zone").isNotNull() & F.col("locality").isNotNull()
    ).groupBy("zone", "locality")
    totals = grouped.agg(*_sales_aggregates(), F.avg("days").alias("mean_days"))
    sort_keys = {"by_share": -F.col("sold_share"), "by_size": -F.col("n_listings")}
    ranked_df = with_sequence(
        materialize(totals.withColumns(sort_keys)), ["zone"], [*sort_keys, "locality"]
    )
    return ranked_df.select(*totals.columns, F.col("sequence_no").alias("position"))


def sales_by_property_type(listings: DataFrame) -> DataFrame:
    """Return sales share, days to sale, price and area per locality, property type and rooms."""
    filled_df = listings.filter(F.col("locality").isNotNull()).fillna(
        {"property_type": "unknown", "rooms": -1}
    )
    is_sold = F.col("closed_on").isNotNull()
    masked_df = filled_df.withColumns(
        {c: F.when(is_sold, F.col(c)) for c in ("price", "area", "price_m2")}
    )
    means = [F.avg(name).alias(f"mean_{name}") for name in ("days", "area", "price_m2")]
    totals = masked_df.groupBy(_KIND).agg(*_sales_aggregates(), *means)
    rank_window = Window.partitionBy("locality").orderBy(F.desc("n_sold"))
    return totals.join(
        medians(masked_df, "price", _KIND, "median_price"), _KIND, "left"
    ).select(
        *_KIND,
        "n_listings",
        "n_sold",
        "sold_share",
        share_of_group_total("n_sold", "locality").alias("share_of_sales"),
        F.rank().over(rank_window).alias("sales_rank"),
        "mean_days",
        "median_price",
        "mean_area",
        "mean_price_m2",
    )


def competing_listings(listings: DataFrame) -> DataFrame:
    """For each listing, aggregate the other listings open in its locality on its opening date."""
    valid_df = listings.filter(F.col("locality").isNotNull())
    price = F.col("price")
    contributions = {
        "n_rivals": F.lit(1),
        "n_priced": price.isNotNull().cast("int"),
        "rival_prices": F.coalesce(price, F.lit(0)),
    }
    aggs = {
        name: MergeableAggregate("sum", expr) for name, expr in contributions.items()
    }
    listing_span = Span("opened_on", "closed_on")
    totals = interval_totals(
        valid_df, "opened_on", valid_df, listing_span, ["locality"], **aggs
    )
    # A listing's interval includes its own opening date, so subtract its own contribution.
    competitor_totals = totals.withColumns(
        {name: F.col(name) - expr for name, expr in contributions.items()}
    )
    mean_price = F.try_divide("rival_prices", "n_priced")
    return competitor_totals.select(
        "listing_id",
        "locality",
        "opened_on",
        "n_rivals",
        "n_priced",
        mean_price.alias("mean_rival_price"),
        F.try_divide(price, mean_price).alias("price_ratio"),
    )


def availability_periods(listings: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent listing intervals per locality and room count.

    Gaps between periods have no open listings. ``last_day`` is null if a listing is still open.
    Listings with a null locality, room count or opening date, or closed before opening, are dropped.
    """
    min_price = MergeableAggregate("min", F.when(F.col("price") > 0, F.col("price")))
    listing_span = Span("opened_on", "closed_on")
    max_gap = timedelta(days=1)
    keys = ["locality", "rooms"]
    periods = merge_intervals(
        listings, listing_span, keys, max_gap, lowest_price=min_price
    )
    return periods.toDF(
        *keys, "spell_no", "first_day", "last_day", "n_listings", "lowest_price"
    )


def time_to_sale(listings: DataFrame) -> DataFrame:
    """Compute survival curves (share unsold by days on market) per zone and room count.

    Open listings are right-censored at the latest date in the data. Excluding them, as a simple
    mean of days to sale does, underestimates the time to sale.
    """
    valid_df = listings.filter(F.col("zone").isNotNull()).fillna({"rooms": -1})
    censor_date = valid_df.agg(F.max(F.greatest("opened_on", "closed_on"))).scalar()
    durations = valid_df.withColumn(
        "days", F.datediff(F.coalesce("closed_on", censor_date), "opened_on")
    )
    curves = survival_curves(
        durations, "days", F.col("closed_on").isNotNull(), ["zone", "rooms"]
    )
    renames = {"n_ended": "n_sold", "survival": "unsold_share", "median": "median_days"}
    return curves.withColumnsRenamed(renames)


def _sales_aggregates() -> list[Column]:
    n_listings = F.count("*")
    n_sold = F.count("closed_on")
    return [
        n_listings.alias("n_listings"),
        n_sold.alias("n_sold"),
        (n_sold / n_listings).alias("sold_share"),
    ]


# End-to-end property market pipeline, from listings export to per-zone summary.


def run_study(
    spark: SparkSession,
    listings_path: str,
    output_dir: str,
    export_format: str = "auto",
    date_spellings: Sequence[str] = (),
) -> DataFrame:
    """Write the segment, seasonality and locality reports; return one summary row per zone."""
    reader = ExportReader(spark, export_format, date_spellings=date_spellings)
    raw_df = reader.read(listings_path, LISTINGS)
    listings = clean_listings(raw_df)
    outputs = {
        "sold_property_profile": lambda: sales_by_property_type(listings),
        "localities": lambda: locality_ranking(listings),
        "zones": lambda: zone_totals(listings),
        "duration_segments": lambda: duration_segments(listings),
        "seasons": lambda: seasons(listings),
        "date_faults": lambda: date_faults(raw_df),
        "missing_values": lambda: profile_columns({LISTINGS.name: raw_df}),
        "unreadable_values": reader.unreadable_values,
    }
    reports = write_reports(spark, output_dir, outputs)

    def get_most_frequent(column: str, condition: Column) -> Column:
        return F.min_by(
            column, F.when(condition, F.struct(-F.col("n_listings"), column))
        )

    band = F.col("band")
    event = F.col("event")
    price = F.col("mean_price_m2")
    duration_stats = (
        reports["duration_segments"]
        .groupBy("zone")
        .agg(
            get_most_frequent("band", condition=band != "open").alias("top_band"),
            F.max(F.when(band == "month", price)).alias("quick_price_m2"),
            F.max(F.when(band == "longer", price)).alias("slow_price_m2"),
        )
    )
    peak_months = (
        reports["seasons"]
        .groupBy("zone")
        .agg(
            get_most_frequent("month", condition=event == "opened").alias(
                "peak_open_month"
            ),
            get_most_frequent("month", condition=event == "closed").alias(
                "peak_sale_month"
            ),
        )
    )
    top_localities = (
        reports["localities"]
        .groupBy("zone")
        .agg(F.min_by("locality", "position").alias("top_locality"))
    )
    conclusions = (
        reports["zones"]
        .drop("sold_share")
        .join(duration_stats, "zone", "left")
        .join(peak_months, "zone", "left")
        .join(top_localities, "zone", "left")
    )
    conclusions.write.parquet(f"{output_dir}/conclusions")
    return spark.read.parquet(f"{output_dir}/conclusions")


# Query entry points for a data directory containing the `listings` table.


def property_market_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the property market pipeline and return the per-zone summary."""
    output_dir = scratch_path(spark, "property_market_study")
    return run_study(spark, f"{data_dir}/listings.parquet", output_dir)


def sold_property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales share, days to sale, price and area per locality, property type and rooms."""
    raw_df = spark.read.schema(LISTINGS.schema).parquet(f"{data_dir}/listings.parquet")
    listings = clean_listings(raw_df)
    return sales_by_property_type(listings)


def property_duration_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing count and mean price, area and rooms per zone and duration band."""
    raw_df = spark.read.schema(LISTINGS.schema).parquet(f"{data_dir}/listings.parquet")
    listings = clean_listings(raw_df)
    return duration_segments(listings)


def property_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count openings and closings per zone and calendar month, with mean price per m2 and area."""
    raw_df = spark.read.schema(LISTINGS.schema).parquet(f"{data_dir}/listings.parquet")
    listings = clean_listings(raw_df)
    return seasons(listings)


def listing_open_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean price of competing listings on each listing's opening date."""
    raw_df = spark.read.schema(LISTINGS.schema).parquet(f"{data_dir}/listings.parquet")
    return competing_listings(clean_listings(raw_df))


def listing_time_to_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of listings still unsold by days on market, per zone and room count."""
    raw_df = spark.read.schema(LISTINGS.schema).parquet(f"{data_dir}/listings.parquet")
    return time_to_sale(clean_listings(raw_df)).drop("std_error")


def listing_supply_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return continuous periods with at least one open listing, per locality and room count."""
    raw_df = spark.read.schema(LISTINGS.schema).parquet(f"{data_dir}/listings.parquet")
    return availability_periods(raw_df)
