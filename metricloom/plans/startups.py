"""Startup funding pipeline: dump normalisation, data quality checks and funding reports."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.functions.columns import (
    ColumnOrName,
    all_null_flag,
    all_not_null,
    any_not_null,
    share_of_group_total,
    size_band,
)
from metricloom.functions.parsing import parse_date, parse_prefixed_id
from metricloom.operators.cleaning import (
    EntityTables,
    extract_entity,
    split_entities,
    to_dates,
)
from metricloom.operators.dedup import (
    duplicate_counts,
    keep_first,
    count_duplicate_rows,
)
from metricloom.operators.distributions import box_stats, describe, iqr_fences
from metricloom.operators.joins import (
    aligned_ratio,
    find_roots,
    intersection_sizes,
    key_overlap,
    left_join_one_to_many,
    shared_keys,
)
from metricloom.operators.profiling import coverage, profile_columns, row_loss
from metricloom.operators.quantiles import medians, percentile_levels
from metricloom.operators.regression import Model, fit_logistic
from metricloom.operators.reshape import MEASURE, ensure_one_row, stack_levels
from metricloom.sources.csv import unreadable_values
from metricloom.sources.reports import combine_findings, run_concurrently, write_reports
from metricloom.sources.schemas import (
    ACQUISITIONS,
    COMPANY_ROUNDS,
    DATE,
    DEGREES,
    EDUCATION,
    FUNDS,
    PEOPLE,
)
from metricloom.sources.scratch import materialize, scratch_path
from metricloom.sources.tables import ExportReader, LoadedExports

# Split the denormalised dump into company and funding round tables.

_FIRST_FUNDING_COLUMN = COMPANY_ROUNDS.columns.index("funding_round_id")
COMPANY_COLUMNS = COMPANY_ROUNDS.columns[:_FIRST_FUNDING_COLUMN]
FUNDING_ROUND_COLUMNS = COMPANY_ROUNDS.columns[_FIRST_FUNDING_COLUMN:]

DATE_COLUMNS = ("founded_at", "closed_at", "funded_at")
DATED_DUMP = COMPANY_ROUNDS.with_columns(**dict.fromkeys(DATE_COLUMNS, DATE))


def extract_companies(dump: DataFrame) -> DataFrame:
    """Return distinct company records. Conflicting records for the same company are all kept."""
    return _split_dump(dump).parents


def extract_funding_rounds(dump: DataFrame) -> DataFrame:
    """Return all funding rounds in the dump, including duplicates."""
    return _split_dump(dump).children


def active_companies(all_companies: DataFrame) -> DataFrame:
    """Return the companies in scope for funding reports: funded, investing or acquired."""
    has_rounds = (F.col("funding_rounds") > 0) | (F.col("investment_rounds") > 0)
    return all_companies.filter(has_rounds | (F.col("status") == "acquired"))


def write_companies(dump: DataFrame, output_dir: str) -> DataFrame:
    """Write the company table, the share of duplicates dropped and unparseable date counts."""
    spark = dump.sparkSession
    extract_companies(dump).write.parquet(f"{output_dir}/companies")
    companies = spark.read.parquet(f"{output_dir}/companies")
    raw_rows = extract_entity(to_dates(dump, DATE_COLUMNS), COMPANY_COLUMNS)
    outputs = {
        "company_duplicates": lambda: row_loss(
            {"company_sides": raw_rows, "distinct": companies}
        ),
        "unreadable_dates": lambda: unreadable_values(dump, DATED_DUMP),
    }
    write_reports(spark, output_dir, outputs)
    return companies


def write_funding_rounds(dump: DataFrame, output_dir: str) -> DataFrame:
    """Write the funding round table and its duplicate counts, by full row and by id."""
    spark = dump.sparkSession
    extract_funding_rounds(dump).write.parquet(f"{output_dir}/funding_rounds")
    funding_rounds = spark.read.parquet(f"{output_dir}/funding_rounds")
    key = ["funding_round_id"]
    checks = {
        "whole_row": duplicate_counts(funding_rounds),
        "id": duplicate_counts(funding_rounds.filter(all_not_null(key)), key),
    }
    labelled = [
        df.select(F.lit(name).alias("check_name"), "*") for name, df in checks.items()
    ]
    reduce(DataFrame.unionByName, labelled).write.parquet(
        f"{output_dir}/funding_round_duplicates"
    )
    return funding_rounds


def _split_dump(dump: DataFrame) -> EntityTables:
    return split_entities(
        to_dates(dump, DATE_COLUMNS), COMPANY_COLUMNS, FUNDING_ROUND_COLUMNS
    )


# Reports on startup funding and exits.

# A year or category needs more rows than this for its median to be reliable.
MIN_ROUNDS_PER_YEAR = 50
MIN_COMPANIES_PER_CATEGORY = 1000

# Nominal prices, which indicate an acquisition with no real payment.
TOKEN_PRICES = (0, 1)

SALE_FEATURES = ("funding_total", "funding_rounds", "milestones")


class AcquisitionPrediction(NamedTuple):
    """A fitted acquired-vs-closed classifier and its scores for operating companies."""

    model: Model
    scores: DataFrame


def yearly_funding(
    funding_rounds: DataFrame, threshold: int = MIN_ROUNDS_PER_YEAR
) -> DataFrame:
    """Return the round count and median amount for years with more than ``threshold`` rounds."""
    with_year = funding_rounds.withColumn("funding_year", F.year("funded_at"))
    by_year = medians(with_year, "raised_amount", ["funding_year"], "median_amount")
    return by_year.filter(F.col("n_values") > threshold).withColumnRenamed(
        "n_values", "n_rounds"
    )


def deals_per_funding_round(
    funding_rounds: DataFrame, acquisitions: DataFrame
) -> DataFrame:
    """Compute the yearly ratio of acquisitions to funding rounds.

    A year present in only one table gets a null ratio rather than a misleading zero.
    """

    def count_by_year(
        events: DataFrame, date_col: ColumnOrName, count_col: str
    ) -> DataFrame:
        years = events.select(F.year(date_col).alias("year")).filter(
            F.col("year").isNotNull()
        )
        return years.groupBy("year").agg(F.count("*").alias(count_col))

    deals = count_by_year(acquisitions, parse_date("acquired_at"), "n_deals")
    rounds = count_by_year(funding_rounds, "funded_at", "n_rounds")
    return aligned_ratio(
        deals, rounds, ["year"], "n_deals", "n_rounds", "deals_per_round"
    )


def summarize_funding(companies: DataFrame) -> DataFrame:
    """Return one row of summary statistics, whiskers and the outlier count for total funding."""
    levels = percentile_levels(25, 50, 75, 95, 99)
    summary = describe(companies, ["funding_total"], levels=levels)
    profile = (
        box_stats(companies, ["funding_total"], summary=summary)
        .withColumnRenamed("n_rows", "n_companies")
        .withColumn("n_outliers", F.col("n_below") + F.col("n_above"))
        .drop(MEASURE, "n_below", "n_above")
    )
    return ensure_one_row(profile, zeros=["n_companies", "n_values", "n_outliers"])


def nominal_price_deal_fences(
    companies: DataFrame, acquisitions: DataFrame
) -> DataFrame:
    """Compute IQR fences on total funding for funded companies acquired at a price of 0 or 1.

    A company acquired twice counts twice. Acquisitions are pre-aggregated into a weight to avoid
    join fan-out when an id is duplicated in both tables.
    """
    deal_counts = (
        acquisitions.filter(F.col("price_amount").isin(*TOKEN_PRICES))
        .groupBy(F.col("acquired_company_id").alias("company_id"))
        .agg(F.count("*").alias("n_sales"))
    )
    funded = companies.filter(F.col("funding_total") > 0).select(
        "company_id", "funding_total"
    )
    deals = materialize(
        funded.join(materialize(deal_counts), "company_id").drop("company_id")
    )
    fences = iqr_fences(
        deals, ["funding_total"], levels=percentile_levels(95), weight="n_sales"
    )
    report = fences.drop(MEASURE).withColumnRenamed("n_values", "n_deals")
    return ensure_one_row(report, zeros=["n_deals"])


def category_spread(
    companies: DataFrame, threshold: int = MIN_COMPANIES_PER_CATEGORY
) -> DataFrame:
    """Rank large and small categories separately by funding median and standard deviation."""
    funded = companies.filter(F.col("funding_total").isNotNull())
    categories = describe(
        funded, ["funding_total"], ["category_code"], {"median": 0.5}
    ).select(
        "category_code",
        F.col("n_values").alias("n_companies"),
        F.col("median").alias("median_funding"),
        F.col("std").alias("std_funding"),
        (F.col("n_values") > threshold).alias("is_large"),
    )
    size_window = Window.partitionBy("is_large")
    ranks = {
        f"{stat}_rank": F.row_number().over(
            size_window.orderBy(F.desc_nulls_last(f"{stat}_funding"), "category_code")
        )
        for stat in ("median", "std")
    }
    return categories.withColumns(ranks)


def rounds_per_company(companies: DataFrame) -> DataFrame:
    """Return the distribution of round counts and the mean non-zero count per company status."""
    dimensions = {
        "distribution": F.col("funding_rounds"),
        "mean_by_status": F.when(F.col("funding_rounds") != 0, F.col("status")),
    }
    with_dimensions = companies.filter(F.col("funding_rounds").isNotNull()).withColumns(
        dimensions
    )
    stacked = stack_levels(
        with_dimensions, list(dimensions), ["funding_rounds"], "report", "item"
    )
    groups = (
        stacked.filter(F.col("item").isNotNull())
        .groupBy("report", "item")
        .agg(F.count("*").alias("n_companies"), F.avg("funding_rounds").alias("figure"))
    )
    share = F.when(
        F.col("report") == "distribution", share_of_group_total("n_companies", "report")
    )
    return groups.withColumn("figure", share.otherwise(F.col("figure")))


def ultimate_owners(acquisitions: DataFrame) -> DataFrame:
    """Resolve ultimate owners by following each acquired company's latest acquisition.

    Deals with a missing or unparseable date sort earliest; ties on date are broken by id.
    """
    deals = acquisitions.filter(
        F.col("acquiring_company_id") != F.col("acquired_company_id")
    )
    latest_buyer = F.max_by(
        "acquiring_company_id", F.struct(parse_date("acquired_at"), "id")
    )
    edges = deals.groupBy(F.col("acquired_company_id").alias("company_id")).agg(
        latest_buyer.alias("direct_owner_id")
    )
    owners = find_roots(edges, "company_id", "direct_owner_id")
    return owners.withColumnRenamed("root", "ultimate_owner_id")


def predict_acquisitions(companies: DataFrame) -> AcquisitionPrediction:
    """Fit a logistic regression on acquired vs. closed companies and score operating ones.

    Amounts and counts are log-transformed because they span orders of magnitude. Null and
    negative values are treated as 0.
    """
    log_features = {
        f"log_{name}": F.log1p(F.greatest(name, F.lit(0))) for name in SALE_FEATURES
    }
    features_df = companies.withColumns(log_features)
    status = F.col("status")
    train_df = features_df.filter(status.isin("acquired", "closed"))
    labelled = train_df.withColumn("sold", (status == "acquired").cast("int"))
    model = fit_logistic(labelled, "sold", ["category_code"], list(log_features))
    scored = model.predict(
        features_df.filter(status == "operating"), "sale_probability"
    )
    return AcquisitionPrediction(
        model, scored.select("company_id", "category_code", "sale_probability")
    )


# Compare each company's funding rounds with its stated totals and its acquisition price.
#
# Both reports first aggregate the dump to one row per company and per funding round, so duplicate
# rows do not affect the results or cause join fan-out.

# Maximum absolute difference at which two totals are considered equal.
TOTAL_TOLERANCE = 0.5

_FUNDING_KEY = ["round_company_id", "funding_round_id"]


def reconcile_funding(dump: DataFrame) -> DataFrame:
    """Reconcile stated and recorded funding for each ``company_id`` or ``round_company_id``."""
    stated = (
        dump.filter(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(
            F.max("funding_rounds").alias("stated_rounds"),
            F.max("funding_total").alias("stated_total"),
        )
    )
    raised_amount = F.when(
        F.col("funding_round_id").isNotNull(), F.col("raised_amount")
    )
    round_amounts = (
        dump.filter(F.col("round_company_id").isNotNull())
        .groupBy(_FUNDING_KEY)
        .agg(F.max(raised_amount).alias("amount"))
    )
    recorded = round_amounts.groupBy(F.col("round_company_id").alias("company_id")).agg(
        F.count("funding_round_id").alias("n_rounds"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("raised_total"),
        F.count("amount").alias("n_known"),
    )
    joined = stated.withColumn("is_listed", F.lit(True)).join(
        recorded, "company_id", "full"
    )
    stated_rounds = F.col("stated_rounds")
    n_rounds = F.col("n_rounds")
    diff = F.abs(F.col("stated_total") - F.col("raised_total"))
    finding = (
        F.when(F.col("is_listed").isNull(), "no_company")
        .when(stated_rounds != n_rounds, "count_differs")
        .when(
            stated_rounds.isNull() | diff.isNull() | (F.col("n_known") < n_rounds),
            "incomplete",
        )
        .when(diff > TOTAL_TOLERANCE, "total_differs")
        .otherwise("agrees")
    )
    return joined.fillna(0, ["n_rounds", "raised_total", "n_known"]).select(
        *stated.columns, "n_rounds", "raised_total", finding.alias("finding")
    )


def price_by_prior_funding(dump: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Aggregate acquisition prices by category and number of rounds before the acquisition date.

    Only deals with a valid date and a company in the dump are included. Nominal prices become null.
    """
    price = F.when(F.col("price_amount") > max(TOKEN_PRICES), F.col("price_amount"))
    deal_cols = [
        F.col("acquired_company_id").alias("company_id"),
        parse_date("acquired_at").alias("day"),
        price.alias("price"),
    ]
    deals = acquisitions.select(*deal_cols).filter(
        F.col("company_id").isNotNull() & F.col("day").isNotNull()
    )
    category = F.coalesce(F.min("category_code"), F.lit("unknown")).alias(
        "category_code"
    )
    companies = dump.groupBy("company_id").agg(category)
    prior_rounds = _count_prior_rounds(dump, deals).join(companies, "company_id")

    group_by = ["category_code", "prior_rounds"]
    prices = materialize(
        deals.join(prior_rounds, ["company_id", "day"]).select(*group_by, "price")
    )
    return describe(prices, ["price"], group_by, {"median": 0.5}).select(
        *group_by,
        F.col("n_rows").alias("n_deals"),
        F.col("n_values").alias("n_priced"),
        F.col("mean").alias("mean_price"),
        F.col("median").alias("median_price"),
        F.col("std").alias("std_price"),
    )


def _count_prior_rounds(dump: DataFrame, deals: DataFrame) -> DataFrame:
    """Count rounds before each deal date. Daily aggregation keeps per-company windows small."""
    min_date = F.min(parse_date("funded_at")).alias("day")
    round_dates = (
        dump.filter(all_not_null(_FUNDING_KEY)).groupBy(_FUNDING_KEY).agg(min_date)
    )
    funding_events = round_dates.select(
        F.col("round_company_id").alias("company_id"),
        "day",
        F.lit(True).alias("is_funding"),
    )
    events = funding_events.filter(F.col("day").isNotNull()).union(
        deals.select("company_id", "day", F.lit(False))
    )
    daily = events.groupBy("company_id", "day").agg(
        F.count_if("is_funding").alias("n"),
        (~F.bool_and("is_funding")).alias("has_deal"),
    )
    running_total = F.sum("n").over(Window.partitionBy("company_id").orderBy("day"))
    return daily.withColumn("prior_rounds", running_total - F.col("n")).filter(
        F.col("has_deal")
    )


# Completeness and candidate join key checks for the people data.

SCHOOL_COLUMNS = ("instituition", "graduated_at")
DEGREE_COLUMNS = ("degree_type", "subject")
USERNAME = "network_username"

# Company size bands by headcount, with inclusive bounds. Larger companies are not startups.
SIZE_BANDS = {"micro": (1, 15), "small": (16, 100), "medium": (101, 250)}


def people_with_education(people: DataFrame, education: DataFrame) -> DataFrame:
    """Left join people to all their education records and flag missing values."""
    joined = left_join_one_to_many(
        people.select("id", "first_name", "last_name", "company_id"),
        education.select("id", "person_id", *SCHOOL_COLUMNS),
        left_on="id",
        right_on="person_id",
        suffixes=("_peop", "_edu"),
    )
    return joined.withColumns(
        {
            "inst_isna": F.col("instituition").isNull(),
            "grad_isna": F.col("graduated_at").isNull(),
            "not_education": all_null_flag(SCHOOL_COLUMNS),
        }
    )


def staff_count_profile(people: DataFrame) -> DataFrame:
    """Profile headcount per company. The size bands are based on this distribution."""
    counts = (
        people.filter(F.col("company_id").isNotNull()).groupBy("company_id").count()
    )
    levels = percentile_levels(25, 50, 75, 95, 99)
    summary = describe(materialize(counts.select("count")), ["count"], levels=levels)
    profile = summary.drop(MEASURE, "n_values").withColumnRenamed(
        "n_rows", "n_companies"
    )
    return ensure_one_row(profile, zeros=["n_companies"])


def completeness_by_size(people: DataFrame, education: DataFrame) -> DataFrame:
    """Return each size band's mean share of staff with a missing or empty first education record.

    Companies are weighted equally within a band, regardless of headcount.
    """
    school_flags = _flag_populated_first_records(
        education, F.col("person_id"), SCHOOL_COLUMNS, "school"
    )
    staff = people.filter(F.col("company_id").isNotNull()).join(
        school_flags, "id", "left"
    )
    company_stats = (
        staff.groupBy("company_id")
        .agg(
            F.count("*").alias("n_staff"),
            F.avg(all_null_flag(["school"])).alias("missing"),
        )
        .withColumn("size_band", size_band("n_staff", SIZE_BANDS))
    )
    return (
        company_stats.filter(F.col("size_band").isNotNull())
        .groupBy("size_band")
        .agg(
            F.count("*").alias("n_companies"),
            F.sum("n_staff").alias("n_staff"),
            F.avg("missing").alias("mean_missing_share"),
        )
    )


def degree_coverage(
    people: DataFrame, education: DataFrame, degrees: DataFrame
) -> DataFrame:
    """Compute the share of people with school data and the share with school or degree data.

    The difference is the coverage gained by joining degrees on their 'p:<id>' key.
    """
    school_flags = _flag_populated_first_records(
        education, F.col("person_id"), SCHOOL_COLUMNS, "school"
    )
    degree_flags = _flag_populated_first_records(
        degrees, parse_prefixed_id("object_id", "p:"), DEGREE_COLUMNS, "degree"
    )
    joined = people.join(school_flags, "id", "left").join(degree_flags, "id", "left")
    shares = coverage(joined, {"education": ["school"], "any": ["school", "degree"]})
    return shares.withColumnRenamed("n_rows", "n_people")


def username_overlap(dump: DataFrame, people: DataFrame) -> DataFrame:
    """Count usernames shared by companies and people. Low overlap indicates a poor join key."""
    tables = {"companies": dump, "people": people}
    sizes = intersection_sizes(
        _union_usernames(tables), USERNAME, "owner", list(tables)
    )
    return sizes.select(
        F.col("companies").alias("n_company_names"),
        F.col("people").alias("n_people_names"),
        F.col("companies&people").alias("n_shared"),
        F.try_divide("companies&people", "companies").alias("share_of_companies"),
        F.try_divide("companies&people", "people").alias("share_of_people"),
    )


def username_overlap_with_funds(
    dump: DataFrame, people: DataFrame, funds: DataFrame
) -> DataFrame:
    """Return username overlap per table combination, as a count and relative to companies."""
    tables = {"companies": dump, "people": people, "funds": funds}
    overlap = key_overlap(_union_usernames(tables), USERNAME, "owner", list(tables))
    return overlap.toDF("set_name", "n_names", "share_of_companies")


def usernames_in_common(
    dump: DataFrame, people: DataFrame, funds: DataFrame
) -> DataFrame:
    """Return usernames in at least two tables, flagging those with multiple ids in any table."""
    companies = dump.withColumnRenamed("company_id", "id")
    tables = {"companies": companies, "people": people, "funds": funds}
    shared = shared_keys(tables, USERNAME, "id", at_least=2)
    return shared.withColumn(
        "is_ambiguous", F.greatest(*(f"n_{name}" for name in tables)) > 1
    )


def _union_usernames(tables: dict[str, DataFrame]) -> DataFrame:
    labelled = [
        df.select(F.lit(name).alias("owner"), USERNAME) for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def _flag_populated_first_records(
    education: DataFrame, person_id: Column, columns: tuple[str, ...], flag_col: str
) -> DataFrame:
    """Return ``id`` and a true flag for people whose first record has any of ``columns`` set."""
    records = education.select(
        person_id.alias("id"),
        F.col("id").alias("record"),
        any_not_null(columns).alias(flag_col),
    )
    return (
        keep_first(records.filter(F.col("id").isNotNull()), ["id"], "record")
        .filter(F.col(flag_col))
        .drop("record")
    )


# End-to-end startup study, from the raw dump to data quality checks and funding reports.


def run_study(
    spark: SparkSession,
    dump_path: str,
    acquisitions_path: str,
    people_path: str,
    education_path: str,
    output_dir: str,
    degrees_path: str | None = None,
    funds_path: str | None = None,
    export_format: str = "auto",
) -> DataFrame:
    """Normalise the startup dump, write the checks and funding reports, and return the conclusions.

    A missing input is recorded in ``load_report`` and treated as empty, so reports that do not
    depend on it are still written. Degrees come from the education export unless ``degrees_path``
    is set. If ``funds_path`` is set, fund usernames are also checked for overlap.
    """
    exports = [
        (COMPANY_ROUNDS, dump_path),
        (ACQUISITIONS, acquisitions_path),
        (PEOPLE, people_path),
        (EDUCATION, education_path),
        (DEGREES, degrees_path),
        (FUNDS, funds_path),
    ]
    reader = ExportReader(spark, export_format)
    loaded = reader.load_all((table, path) for table, path in exports if path)
    dump = loaded.tables["company_rounds"]
    acquisitions = loaded.tables["acquisitions"]

    checks, (companies, reports), (funding_rounds, by_year), _ = run_concurrently(
        spark,
        lambda: _write_data_checks(loaded, output_dir),
        lambda: _write_company_reports(dump, acquisitions, output_dir),
        lambda: _write_yearly_funding(dump, output_dir),
        lambda: reader.unreadable_values().write.parquet(
            f"{output_dir}/unreadable_values"
        ),
    )

    peak_year = by_year.orderBy(F.desc("median_amount"), "funding_year").limit(1)
    top_category = reports["category_spread"].filter(
        F.col("is_large") & (F.col("median_rank") == 1)
    )
    conclusions = combine_findings(
        companies.agg(F.count("*").alias("n_companies")),
        funding_rounds.agg(F.count("*").alias("n_rounds")),
        peak_year.select(F.col("funding_year").alias("peak_year")),
        checks["degree_coverage"].select("education_share"),
        checks["username_overlap"].select(
            F.col("share_of_companies").alias("username_share")
        ),
        reports["funding_profile"].select(F.col("p50").alias("median_funding")),
        reports["token_price_deals"].select(
            F.col("n_deals").alias("n_token_deals"), "upper_fence"
        ),
        top_category.select(F.col("category_code").alias("top_category")),
    )
    conclusions.write.parquet(f"{output_dir}/conclusions")
    return spark.read.parquet(f"{output_dir}/conclusions")


def _write_data_checks(loaded: LoadedExports, output_dir: str) -> dict[str, DataFrame]:
    spark = loaded.report.sparkSession
    tables = loaded.tables
    dump = tables["company_rounds"]
    people = tables["people"]
    education = tables["education"]
    degrees = tables.get("degrees", education)
    funds = tables.get("funds")
    checks = {
        "load_report": lambda: loaded.report,
        "staff_count_profile": lambda: staff_count_profile(people),
        "education_completeness": lambda: completeness_by_size(people, education),
        "degree_coverage": lambda: degree_coverage(people, education, degrees),
        "username_overlap": lambda: username_overlap(dump, people),
        "missing_values": lambda: profile_columns(tables),
        "duplicates": lambda: count_duplicate_rows(tables),
    }
    if funds is not None:
        checks["fund_overlap"] = lambda: username_overlap_with_funds(
            dump, people, funds
        )
    return write_reports(spark, output_dir, checks)


def _write_company_reports(
    dump: DataFrame, acquisitions: DataFrame, output_dir: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    spark = dump.sparkSession
    companies = write_companies(dump, output_dir)
    active = active_companies(companies)
    outputs = {
        "funding_profile": lambda: summarize_funding(active),
        "token_price_deals": lambda: nominal_price_deal_fences(active, acquisitions),
        "category_spread": lambda: category_spread(active),
        "funding_rounds_by_status": lambda: rounds_per_company(active),
    }
    return companies, write_reports(spark, output_dir, outputs)


def _write_yearly_funding(
    dump: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    spark = dump.sparkSession
    funding_rounds = write_funding_rounds(dump, output_dir)
    yearly_funding(funding_rounds).write.parquet(f"{output_dir}/funding_by_year")
    by_year = spark.read.parquet(f"{output_dir}/funding_by_year")
    return funding_rounds, by_year


# Report entry points. ``data_dir`` contains the dump, acquisitions, people, education and funds.


def startup_funding_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end startup study and return its conclusions."""
    return run_study(
        spark,
        f"{data_dir}/company_rounds.parquet",
        f"{data_dir}/acquisitions.parquet",
        f"{data_dir}/people.parquet",
        f"{data_dir}/education.parquet",
        scratch_path(spark, "startup_funding_study"),
    )


def startup_companies_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the company table from the dump."""
    dump = spark.read.schema(COMPANY_ROUNDS.schema).parquet(
        f"{data_dir}/company_rounds.parquet"
    )
    output_dir = scratch_path(spark, "startup_companies_split")
    return write_companies(dump, output_dir)


def startup_rounds_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the funding round table from the dump."""
    dump = spark.read.schema(COMPANY_ROUNDS.schema).parquet(
        f"{data_dir}/company_rounds.parquet"
    )
    output_dir = scratch_path(spark, "startup_rounds_split")
    return write_funding_rounds(dump, output_dir)


def startup_unreadable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unparseable values in each date column of the dump."""
    dump = spark.read.schema(COMPANY_ROUNDS.schema).parquet(
        f"{data_dir}/company_rounds.parquet"
    )
    return unreadable_values(dump, DATED_DUMP)


def funding_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the round count and median amount for years with more than 50 funding rounds."""
    dump = spark.read.schema(COMPANY_ROUNDS.schema).parquet(
        f"{data_dir}/company_rounds.parquet"
    )
    return yearly_funding(extract_funding_rounds(dump))


def acquisitions_per_funding_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly acquisition and funding round counts and their ratio."""
    dump = spark.read.schema(COMPANY_ROUNDS.schema).parquet(
        f"{data_dir}/company_rounds.parquet"
    )
    deals = spark.read.schema(ACQUISITIONS.schema).parquet(
        f"{data_dir}/acquisitions.parquet"
    )
    funding_rounds = extract_funding_rounds(dump)
    return deals_per_funding_round(funding_rounds, deals)


def funding_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile total funding for companies that raised funding, invested or were acquired."""
    dump = spark.read.schema(COMPANY_ROUNDS.schema).parquet(
        f"{data_dir}/company_rounds.parquet"
    )
    active = active_companies(extract_companies(dump))
    return summarize_funding(materialize(active.select("funding_total")))


def token_price_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences on total funding for companies acquired at a price of 0 or 1."""
    deals = spark.read.schema(ACQUISITIONS.schema).parquet(
        f"{data_dir}/acquisitions.parquet"
    )
    dump = spark.read.schema(COMPANY_ROUNDS.schema).parquet(
        f"{data_dir}/company_rounds.parquet"
    )
    active = active_companies(extract_companies(dump))
    return nominal_price_deal_fences(active, deals)


def category_funding_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank business categories by the median and standard deviation of total funding."""
    dump = spark.read.schema(COMPANY_ROUNDS.schema).parquet(
        f"{data_dir}/company_rounds.parquet"
    )
    active = active_companies(extract_companies(dump))
    funding = active.select("category_code", "funding_total")
    return category_spread(materialize(funding))


def funding_rounds_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of funding rounds per company, overall and by status."""
    dump = spark.read.schema(COMPANY_ROUNDS.schema).parquet(
        f"{data_dir}/company_rounds.parquet"
    )
    active = active_companies(extract_companies(dump))
    return rounds_per_company(active)


def acquisition_ultimate_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each acquired company's ultimate owner through ownership chains of any depth."""
    deals = spark.read.schema(ACQUISITIONS.schema).parquet(
        f"{data_dir}/acquisitions.parquet"
    )
    return ultimate_owners(deals)


def startup_acquisition_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict operating companies' probability of acquisition vs. closure and save the weights."""
    dump = spark.read.schema(COMPANY_ROUNDS.schema).parquet(
        f"{data_dir}/company_rounds.parquet"
    )
    required_cols = ["company_id", "category_code", "status", *SALE_FEATURES]
    companies = materialize(extract_companies(dump).select(*required_cols))
    model, scores = predict_acquisitions(companies)
    output_dir = scratch_path(spark, "startup_acquisition_model")
    model.to_frame(spark).write.parquet(f"{output_dir}/weights")
    return scores


def people_education_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join people to all their education records and flag missing values."""
    people = spark.read.schema(PEOPLE.schema).parquet(f"{data_dir}/people.parquet")
    education = spark.read.schema(EDUCATION.schema).parquet(
        f"{data_dir}/education.parquet"
    )
    return people_with_education(people, education)


def company_staff_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for headcount per company."""
    people = spark.read.schema(PEOPLE.schema).parquet(f"{data_dir}/people.parquet")
    return staff_count_profile(people)


def education_completeness_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of staff with missing education data by company size band."""
    people = spark.read.schema(PEOPLE.schema).parquet(f"{data_dir}/people.parquet")
    education = spark.read.schema(EDUCATION.schema).parquet(
        f"{data_dir}/education.parquet"
    )
    return completeness_by_size(people, education)


def degree_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the education coverage gained by joining degrees on their prefixed key."""
    people = spark.read.schema(PEOPLE.schema).parquet(f"{data_dir}/people.parquet")
    education = spark.read.schema(EDUCATION.schema).parquet(
        f"{data_dir}/education.parquet"
    )
    return degree_coverage(people, education, degrees=education)


def username_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the network username as a join key between companies and people."""
    dump = spark.read.schema(COMPANY_ROUNDS.schema).parquet(
        f"{data_dir}/company_rounds.parquet"
    )
    people = spark.read.schema(PEOPLE.schema).parquet(f"{data_dir}/people.parquet")
    return username_overlap(dump, people)


def fund_username_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the username as a join key for companies, people and funds by intersection sizes."""
    dump = spark.read.schema(COMPANY_ROUNDS.schema).parquet(
        f"{data_dir}/company_rounds.parquet"
    )
    people = spark.read.schema(PEOPLE.schema).parquet(f"{data_dir}/people.parquet")
    funds = spark.read.schema(FUNDS.schema).parquet(f"{data_dir}/funds.parquet")
    return username_overlap_with_funds(dump, people, funds)


def shared_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usernames shared among companies, people and funds, flagging ambiguous ones."""
    dump = spark.read.schema(COMPANY_ROUNDS.schema).parquet(
        f"{data_dir}/company_rounds.parquet"
    )
    people = spark.read.schema(PEOPLE.schema).parquet(f"{data_dir}/people.parquet")
    funds = spark.read.schema(FUNDS.schema).parquet(f"{data_dir}/funds.parquet")
    return usernames_in_common(dump, people, funds)


def funding_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each company's stated funding with its recorded funding rounds."""
    dump = spark.read.schema(COMPANY_ROUNDS.schema).parquet(
        f"{data_dir}/company_rounds.parquet"
    )
    return reconcile_funding(dump)


def acquisition_price_by_prior_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate acquisition prices by business category and number of prior funding rounds."""
    deals = spark.read.schema(ACQUISITIONS.schema).parquet(
        f"{data_dir}/acquisitions.parquet"
    )
    dump = spark.read.schema(COMPANY_ROUNDS.schema).parquet(
        f"{data_dir}/company_rounds.parquet"
    )
    return price_by_prior_funding(dump, deals)
