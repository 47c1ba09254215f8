"""Ticket demand analysis: multi-currency order cleaning, seasonality, partners and devices."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.columns import day_type, season, share_of_group_total
from metricloom.operators import ranking, sketches
from metricloom.operators.as_of import AsOfJoinSpec, as_of_lookup
from metricloom.operators.cleaning import trim_percentile
from metricloom.operators.dedup import (
    dedup_ignoring_id,
    keep_first,
    count_duplicate_rows,
)
from metricloom.operators.distributions import box_stats, describe
from metricloom.operators.frequent import heavy_hitters
from metricloom.operators.joins import filter_to_range, convert_currency, key_overlap
from metricloom.operators.metrics import kpi_table, period_change
from metricloom.operators.ordered import with_sequence
from metricloom.operators.profiling import row_loss_report, profile_columns
from metricloom.operators.quantiles import percentile_levels
from metricloom.operators.ranking import most_frequent
from metricloom.operators.reshape import complete_rows, pivot_wide, stack_levels
from metricloom.operators.running import MergeableAggregate
from metricloom.operators.significance import mann_whitney
from metricloom.operators.timelines import rolling_distinct
from metricloom.operators.trailing import with_trailing_totals
from metricloom.sources.reports import combine_findings, write_reports
from metricloom.sources.schemas import EXCHANGE_RATES, TICKET_EVENTS, TICKET_ORDERS
from metricloom.sources.scratch import materialize, scratch_path
from metricloom.sources.tables import ExportReader

# Cleaning and enrichment of raw ticket orders for the demand reports.

BASE_CURRENCY = "rub"
CURRENCIES = (BASE_CURRENCY, "kzt")
TRIM_LEVEL = 0.99

# Deduplication key: orders that match on these columns are one booking, even across partners.
BOOKING_KEY = (
    "user_id",
    "created_ts_msk",
    "event_id",
    "device_type_canonical",
    "revenue",
    "tickets_count",
)


@dataclass(frozen=True)
class CleanedOrders:
    """Trimmed orders, deduplicated bookings, trim bounds, and all orders flagged per trim step."""

    usual_tickets: DataFrame
    bookings: DataFrame
    bounds: DataFrame
    flagged: DataFrame

    def row_loss(self) -> DataFrame:
        """Count rows dropped per stage, separating exact duplicates from booking key duplicates.

        All stages are computed in a single scan. Orders dropped by trimming have their columns
        set to null so that partial aggregation collapses them before the shuffle. Bookings are
        then counted from the aggregated duplicate counts.
        """
        flag_cols = ["usual_revenue", "usual_tickets"]
        data_cols = [
            name
            for name in self.flagged.columns
            if name not in ("order_id", *flag_cols)
        ]
        is_valid = F.col("usual_revenue") & F.col("usual_tickets")
        masked_cols = {name: F.when(is_valid, F.col(name)) for name in data_cols}
        orders = self.flagged.withColumns(masked_cols | {"usual_tickets": is_valid})
        duplicate_counts = orders.groupBy(*flag_cols, *data_cols).count()
        bookings = duplicate_counts.groupBy(*flag_cols, *BOOKING_KEY).agg(
            F.sum("count").alias("n_orders"), F.count("*").alias("n_variants")
        )
        stage_counts = bookings.agg(
            F.sum("n_orders").alias("raw"),
            F.sum(F.when(F.col("usual_revenue"), F.col("n_orders"))).alias("revenue"),
            F.sum(F.when(F.col("usual_tickets"), F.col("n_orders"))).alias("tickets"),
            F.sum(F.when(F.col("usual_tickets"), F.col("n_variants"))).alias("copies"),
            F.count_if("usual_tickets").alias("rebookings"),
        )
        return row_loss_report(stage_counts.fillna(0))


def clean_ticket_orders(
    orders: DataFrame, quantile: float = TRIM_LEVEL
) -> CleanedOrders:
    """Remove refunds, outliers, unsupported currencies and duplicate bookings.

    Revenue is trimmed per currency, since amounts are not comparable across currencies. The
    ticket count bound is then computed from the remaining orders.
    """
    supported_orders = orders.filter(F.col("currency_code").isin(*CURRENCIES))
    revenue_trim = trim_percentile(
        supported_orders, "revenue", quantile, floor=0, by=["currency_code"]
    )
    ticket_trim = trim_percentile(revenue_trim.rows, "tickets_count", quantile)
    return CleanedOrders(
        usual_tickets=ticket_trim.rows,
        bookings=deduplicate_bookings(ticket_trim.rows),
        bounds=revenue_trim.bounds.unionByName(
            ticket_trim.bounds, allowMissingColumns=True
        ),
        flagged=ticket_trim.mark(
            revenue_trim.mark(orders, "usual_revenue"), "usual_tickets"
        ),
    )


def deduplicate_bookings(orders: DataFrame) -> DataFrame:
    """Deduplicate orders on ``BOOKING_KEY``, keeping the row with the lowest order id."""
    return keep_first(orders, BOOKING_KEY, "order_id")


def with_events(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Left join the event columns onto orders, leaving nulls for unmatched events."""
    event_cols = [name for name in events.columns if name != "event_id"]
    return orders.join(events, "event_id", "left").select(*orders.columns, *event_cols)


def with_rouble_revenue(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Add total and per-ticket revenue in roubles, using the exchange rate on the order date."""
    fx_rates = rates.filter(F.col("cdx").isin(*CURRENCIES)).select(
        F.col("data").alias("date"),
        F.col("cdx").alias("currency"),
        F.col("curs").alias("price"),
        F.col("nominal").alias("units"),
    )
    converted = convert_currency(
        orders,
        fx_rates,
        "revenue",
        "currency_code",
        "created_dt_msk",
        BASE_CURRENCY,
        "revenue_rub",
    )
    revenue_per_ticket = F.try_divide("revenue_rub", "tickets_count")
    return converted.withColumn("one_ticket_revenue_rub", revenue_per_ticket)


def with_latest_rate(
    orders: DataFrame, rates: DataFrame, max_age: timedelta | None = None
) -> DataFrame:
    """Add revenue in roubles using the latest rate as of the order date, plus that rate's age.

    Unlike :func:`with_rouble_revenue`, this also converts orders on dates with no published rate.
    Rates after the order date are never used, nor are rates older than ``max_age``, if set.
    """
    fx_rates = rates.filter(F.col("cdx") != BASE_CURRENCY).select(
        F.col("cdx").alias("currency_code"),
        F.col("data").alias("rate_date"),
        F.try_divide("curs", "nominal").alias("unit_rate"),
    )
    join_spec = AsOfJoinSpec(
        "created_dt_msk", "rate_date", by=["currency_code"], tolerance=max_age
    )
    factor = F.when(F.col("currency_code") == BASE_CURRENCY, 1).otherwise(
        F.col("unit_rate")
    )
    return as_of_lookup(orders, fx_rates, join_spec).select(
        *orders.columns,
        "rate_date",
        F.datediff("created_dt_msk", "rate_date").alias("rate_age_days"),
        "unit_rate",
        (F.col("revenue") * factor).alias("revenue_rub"),
    )


def with_month_and_season(orders: DataFrame) -> DataFrame:
    """Add the month number and season of the order date."""
    return orders.withColumns(
        {"month": F.month("created_dt_msk"), "season": season("created_dt_msk")}
    )


def enrich_orders(
    bookings: DataFrame, events: DataFrame, rates: DataFrame
) -> DataFrame:
    """Add event attributes, rouble revenue, month and season to cleaned orders."""
    return with_month_and_season(
        with_rouble_revenue(with_events(bookings, events), rates)
    )


def write_clean_orders(
    cleaned: CleanedOrders, events: DataFrame, rates: DataFrame, output_dir: str
) -> DataFrame:
    """Write the cleaned, enriched orders and their trim bounds, and return the orders."""
    spark = events.sparkSession
    report_builders = {
        "clean_orders": lambda: enrich_orders(cleaned.bookings, events, rates),
        "trim_bounds": lambda: cleaned.bounds,
    }
    reports = write_reports(spark, output_dir, report_builders)
    return reports["clean_orders"]


# Demand reports on cleaned orders, and buyer analyses that require the unfiltered raw orders.

DEVICE = "device_type_canonical"
DEVICES = ("mobile", "desktop")
DEMAND_DIMENSIONS = ("month", "event_type_main", DEVICE, "age_limit")
CONTRIBUTION_METRICS = ("n_events", "n_orders", "revenue_rub")
LEADERBOARD_SIZE = 5
RESELLER_SHARE = 0.001

# Maps event types, as stored in the events table, to audience labels for the overlap report.
AUDIENCES = {"концерты": "concert", "театр": "theatre", "спорт": "sport"}


def in_season(orders: DataFrame, season: str = "autumn") -> DataFrame:
    """Filter cleaned orders to one season. Defaults to autumn, the peak season."""
    return orders.filter(F.col("season") == season)


def seasonal_demand(orders: DataFrame) -> DataFrame:
    """Compute each season's order counts and shares by month, event type, device and age limit.

    Null dimension values are excluded from the output but still count towards the season total.
    """
    unpivoted = stack_levels(
        orders, DEMAND_DIMENSIONS, ["season"], "dimension", "level"
    )
    counts = unpivoted.groupBy("season", "dimension", "level").agg(
        F.count("*").alias("n_orders")
    )
    shares = counts.withColumn(
        "share", share_of_group_total("n_orders", "season", "dimension")
    )
    return shares.filter(F.col("level").isNotNull())


def price_change(
    orders: DataFrame, baseline: str = "summer", comparison: str = "autumn"
) -> DataFrame:
    """Compute the change in mean revenue per ticket between two seasons, by event type."""
    return period_change(
        orders,
        ["event_type_main"],
        "season",
        "one_ticket_revenue_rub",
        baseline,
        comparison,
    )


def compute_activity_metrics(orders: DataFrame) -> DataFrame:
    """Aggregate orders, users and mean revenue per ticket by day and by weekday/weekend."""
    grains = {"day": F.col("created_dt_msk"), "day_type": day_type("created_dt_msk")}
    keep_cols = ["user_id", "one_ticket_revenue_rub"]
    unpivoted = stack_levels(
        orders.withColumns(grains), list(grains), keep_cols, "grain", "period"
    )
    mean_revenue = F.avg("one_ticket_revenue_rub")
    return kpi_table(
        unpivoted, ["grain", "period"], "user_id", mean_ticket_revenue=mean_revenue
    )


def contribution_shares(orders: DataFrame) -> DataFrame:
    """Compute totals and shares of events, orders and rouble revenue by region and by partner.

    Each share's denominator is the sum over the dimension's non-null members, so an event sold
    by two partners is counted once for each.
    """
    renamed = orders.withColumnsRenamed(
        {"region_name": "region", "service_name": "partner"}
    )
    unpivoted = stack_levels(
        renamed,
        ["region", "partner"],
        ["event_id", "revenue_rub"],
        "dimension",
        "member",
    )
    totals = (
        unpivoted.filter(F.col("member").isNotNull())
        .groupBy("dimension", "member")
        .agg(
            F.count_distinct("event_id").alias("n_events"),
            F.count("*").alias("n_orders"),
            F.coalesce(F.sum("revenue_rub"), F.lit(0)).alias("revenue_rub"),
        )
    )
    return totals.select(
        "*",
        share_of_group_total("n_events", "dimension").alias("event_share"),
        share_of_group_total("n_orders", "dimension").alias("order_share"),
        share_of_group_total("revenue_rub", "dimension").alias("revenue_share"),
    )


def build_leaderboards(
    contributions: DataFrame, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``k`` regions and partners per metric from :func:`contribution_shares`."""
    return ranking.top_k_by_metric(
        contributions, "member", CONTRIBUTION_METRICS, k, by=["dimension"]
    )


def compute_order_intervals(raw_orders: DataFrame) -> DataFrame:
    """Return each order with the buyer's previous order id and the calendar days between them."""
    timeline = raw_orders.select(
        "order_id", "user_id", "created_ts_msk", "created_dt_msk"
    )
    sequenced = with_sequence(timeline, ["user_id"], ["created_ts_msk", "order_id"])
    return sequenced.select(
        "order_id",
        "user_id",
        F.col("previous_row.order_id").alias("previous_order_id"),
        F.datediff("created_dt_msk", "previous_row.created_dt_msk").alias(
            "days_since_prev"
        ),
    )


def orders_per_user(orders: DataFrame) -> DataFrame:
    """Count orders per buyer and device as ``n_orders``, for mobile and desktop only."""
    grouped = _filter_main_devices(orders).groupBy(DEVICE, "user_id")
    return grouped.agg(F.count("*").alias("n_orders")).drop("user_id")


def device_hypotheses(orders: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Test whether mobile buyers have more orders and longer order intervals than desktop buyers.

    Intervals are computed from raw orders, since an order dropped by trimming is still a visit.
    Users of both devices appear in both samples, although the Mann-Whitney U test assumes the
    samples are independent.
    """
    intervals = _filter_main_devices(orders).join(
        compute_order_intervals(raw_orders), "order_id"
    )
    observations = {
        "orders_per_user": orders_per_user(orders),
        "days_since_prev": intervals.select(DEVICE, "days_since_prev"),
    }
    aligned = {name: df.toDF("device", "value") for name, df in observations.items()}
    labelled = [
        df.select(F.lit(name).alias("hypothesis"), "*") for name, df in aligned.items()
    ]
    samples = materialize(reduce(DataFrame.unionByName, labelled))

    summaries = describe(samples, ["value"], ["hypothesis", "device"], {"median": 0.5})
    device_aggs = [
        F.max(F.when(F.col("device") == device, F.col(source_col))).alias(
            f"{stat}_{device}"
        )
        for stat, source_col in {
            "n": "n_values",
            "mean": "mean",
            "median": "median",
        }.items()
        for device in DEVICES
    ]
    tests = mann_whitney(
        samples, "device", ["value"], DEVICES, ["hypothesis"], "greater"
    )
    test_stats = tests.select(
        "hypothesis", "u", F.col("z_greater").alias("z"), "p_value", "reject"
    )
    results = (
        summaries.groupBy("hypothesis").agg(*device_aggs).join(test_stats, "hypothesis")
    )
    return complete_rows(
        results, "hypothesis", list(observations), ["n_mobile", "n_desktop", "u"]
    )


def compute_audience_overlap(raw_orders: DataFrame, events: DataFrame) -> DataFrame:
    """Count concert, theatre and sport buyers and their overlaps, relative to concert buyers."""
    audiences = (
        events.select("event_id", F.col("event_type_main").alias("audience"))
        .filter(F.col("audience").isin(*AUDIENCES))
        .replace(AUDIENCES, subset="audience")
    )
    audience_orders = raw_orders.join(audiences, "event_id")
    overlap = key_overlap(
        audience_orders, "user_id", "audience", list(AUDIENCES.values())
    )
    return overlap.withColumnRenamed("n_keys", "n_buyers")


def compute_order_velocity(
    orders: DataFrame, window: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Aggregate each buyer's orders over a trailing ``window``, including the current order.

    This detects resellers on their first high-volume day, long before their share of all orders
    would.
    """
    return with_trailing_totals(
        orders.select("order_id", "user_id", "created_ts_msk", "tickets_count"),
        ["user_id"],
        "created_ts_msk",
        window,
        recent_orders=MergeableAggregate("sum", F.lit(1)),
        recent_tickets=MergeableAggregate("sum", "tickets_count"),
        largest_recent_order=MergeableAggregate("max", "tickets_count"),
    )


def find_resellers(raw_orders: DataFrame, share: float = RESELLER_SHARE) -> DataFrame:
    """Find buyers and buyer-event pairs that account for more than ``share`` of all orders."""
    buyer_id = F.col("user_id")
    key_exprs = {
        "buyer": buyer_id,
        "buyer_event": F.concat(buyer_id, F.lit(":"), "event_id"),
    }
    return heavy_hitters(raw_orders, key_exprs, share).withColumnRenamed(
        "n_rows", "n_orders"
    )


def _filter_main_devices(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col(DEVICE).isin(*DEVICES))


# End-to-end pipeline, from raw orders to demand reports and device hypothesis tests.


def run_study(
    spark: SparkSession,
    orders_path: str,
    events_path: str,
    rates_path: str,
    output_dir: str,
    export_format: str = "auto",
    date_spellings: Sequence[str] = (),
) -> DataFrame:
    """Clean ticket orders, write the demand reports and device tests, and return a summary."""
    reader = ExportReader(spark, export_format, date_spellings=date_spellings)
    orders = reader.read(orders_path, TICKET_ORDERS)
    events = reader.read(events_path, TICKET_EVENTS)
    rates = reader.read(rates_path, EXCHANGE_RATES)

    cleaned = clean_ticket_orders(orders)
    enriched = write_clean_orders(cleaned, events, rates, output_dir)
    inputs = {"orders": orders, "events": events, "rates": rates}
    autumn_orders = in_season(enriched)
    report_builders = {
        "device_hypotheses": lambda: device_hypotheses(autumn_orders, orders),
        "row_loss": cleaned.row_loss,
        "seasonal_demand": lambda: seasonal_demand(enriched),
        "price_change": lambda: price_change(enriched),
        "autumn_activity": lambda: compute_activity_metrics(autumn_orders),
        "contribution_shares": lambda: contribution_shares(autumn_orders),
        "missing_values": lambda: profile_columns(inputs),
        "duplicates": lambda: count_duplicate_rows(inputs),
        "unreadable_values": reader.unreadable_values,
    }
    reports = write_reports(spark, output_dir, report_builders)
    build_leaderboards(reports["contribution_shares"]).write.parquet(
        f"{output_dir}/leaderboards"
    )
    leaderboards = spark.read.parquet(f"{output_dir}/leaderboards")

    def get_top_member(dimension: str, metric: str) -> DataFrame:
        top_ranked = leaderboards.filter(
            (F.col("dimension") == dimension)
            & (F.col("metric") == metric)
            & (F.col("position") == 1)
        )
        return top_ranked.select(F.col("member").alias(f"top_{dimension}"))

    def get_p_value(hypothesis: str) -> DataFrame:
        test_result = reports["device_hypotheses"].filter(
            F.col("hypothesis") == hypothesis
        )
        return test_result.select(F.col("p_value").alias(f"p_{hypothesis}"))

    conclusions = combine_findings(
        reports["row_loss"]
        .filter(F.col("stage") == "raw")
        .select(F.col("n_rows").alias("n_raw")),
        enriched.agg(
            F.count("*").alias("n_clean"),
            F.coalesce(F.sum("revenue_rub"), F.lit(0)).alias("revenue_rub"),
            F.count_if(F.col("revenue_rub").isNull()).alias("n_unconverted"),
        ),
        most_frequent(enriched, "month", 1).select(F.col("month").alias("peak_month")),
        enriched.agg(
            F.count_if(F.col("season") == "summer").alias("summer_orders"),
            F.count_if(F.col("season") == "autumn").alias("autumn_orders"),
        ),
        get_top_member("region", "n_orders"),
        get_top_member("partner", "revenue_rub"),
        get_p_value("orders_per_user"),
        get_p_value("days_since_prev"),
    )
    conclusions.write.parquet(f"{output_dir}/conclusions")
    return spark.read.parquet(f"{output_dir}/conclusions")


def drop_order_copies(
    spark: SparkSession,
    orders_path: str,
    output_dir: str,
    export_format: str = "auto",
    undeclared: bool = False,
    header_overrides: Mapping[str, str] | None = None,
    date_spellings: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate an order export on all columns except ``order_id`` and write the result.

    If ``undeclared`` is set, the export is read without a declared schema and keeps all of its
    columns, which must include ``order_id``.
    """
    reader = ExportReader(
        spark,
        export_format,
        header_overrides=header_overrides,
        date_spellings=date_spellings,
    )
    if undeclared:
        orders = reader.read_undeclared(orders_path)
    else:
        orders = reader.read(orders_path, TICKET_ORDERS)
    report_builders = {
        "orders": lambda: dedup_ignoring_id(orders, "order_id", count_as="n_copies"),
        "unreadable_values": reader.unreadable_values,
    }
    deduped = write_reports(spark, output_dir, report_builders)["orders"]
    n_read = F.coalesce(F.sum("n_copies"), F.lit(0))
    n_kept = F.count("*")
    row_loss = deduped.agg(n_read, n_kept, n_read - n_kept).toDF(
        "n_read", "n_kept", "n_dropped"
    )
    row_loss.write.parquet(f"{output_dir}/row_loss")
    return deduped


# Queries over a directory containing `ticket_orders`, `ticket_events` and `exchange_rates`.

PERCENTILE_NUMBERS = (25, 50, 75, 95, 99)

# Floating-point tolerance for the IQR fences. Amounts are whole kopecks, so a difference this
# small can only be rounding error.
FENCE_SLACK = 1e-6


def ticket_demand_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end ticket demand pipeline and return its summary."""
    return run_study(
        spark,
        f"{data_dir}/ticket_orders.parquet",
        f"{data_dir}/ticket_events.parquet",
        f"{data_dir}/exchange_rates.parquet",
        scratch_path(spark, "ticket_demand_study"),
    )


def ticket_orders_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers and duplicate bookings, then add event data and revenue in roubles."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    events = spark.read.schema(TICKET_EVENTS.schema).parquet(
        f"{data_dir}/ticket_events.parquet"
    )
    rates = spark.read.schema(EXCHANGE_RATES.schema).parquet(
        f"{data_dir}/exchange_rates.parquet"
    )
    return write_clean_orders(
        clean_ticket_orders(orders.select(TICKET_ORDERS.columns)),
        events.select(TICKET_EVENTS.columns),
        rates,
        scratch_path(spark, "ticket_orders_clean"),
    )


def ticket_trim_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier thresholds for revenue (per currency) and ticket count."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    cleaned = clean_ticket_orders(orders)
    return cleaned.bounds


def ticket_cleaning_row_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders dropped at each cleaning stage."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    cleaned = clean_ticket_orders(orders)
    return cleaned.row_loss()


def ticket_trimmed_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot stats for trimmed revenue and ticket count, to compare with raw orders."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    cleaned = clean_ticket_orders(orders)
    return _compute_box_stats(cleaned.usual_tickets)


def ticket_seasonal_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's order counts and shares by month, event type, device and age limit."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    events = spark.read.schema(TICKET_EVENTS.schema).parquet(
        f"{data_dir}/ticket_events.parquet"
    )
    bookings = with_month_and_season(clean_ticket_orders(orders).bookings)
    orders = with_events(bookings, events)
    return seasonal_demand(orders)


def ticket_price_season_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in mean revenue per ticket from summer to autumn, by event type."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    events = spark.read.schema(TICKET_EVENTS.schema).parquet(
        f"{data_dir}/ticket_events.parquet"
    )
    rates = spark.read.schema(EXCHANGE_RATES.schema).parquet(
        f"{data_dir}/exchange_rates.parquet"
    )
    enriched = enrich_orders(clean_ticket_orders(orders).bookings, events, rates)
    return price_change(enriched)


def ticket_autumn_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate autumn orders, users and mean revenue per ticket by day and by weekday/weekend."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    rates = spark.read.schema(EXCHANGE_RATES.schema).parquet(
        f"{data_dir}/exchange_rates.parquet"
    )
    bookings = with_month_and_season(clean_ticket_orders(orders).bookings)
    autumn_orders = in_season(bookings)
    return compute_activity_metrics(with_rouble_revenue(autumn_orders, rates))


def ticket_contribution_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and shares of autumn events, orders and revenue by region and by partner."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    events = spark.read.schema(TICKET_EVENTS.schema).parquet(
        f"{data_dir}/ticket_events.parquet"
    )
    rates = spark.read.schema(EXCHANGE_RATES.schema).parquet(
        f"{data_dir}/exchange_rates.parquet"
    )
    enriched = enrich_orders(clean_ticket_orders(orders).bookings, events, rates)
    return contribution_shares(in_season(enriched))


def ticket_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five regions and partners in autumn for each metric."""
    return build_leaderboards(ticket_contribution_shares(spark, data_dir))


def ticket_device_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise autumn orders per buyer by device to show the skew of each distribution."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    bookings = with_month_and_season(clean_ticket_orders(orders).bookings)
    counts = materialize(orders_per_user(in_season(bookings)))
    return describe(counts, ["n_orders"], [DEVICE]).drop("n_rows")


def ticket_device_hypotheses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether autumn orders per buyer and order intervals on mobile exceed desktop."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    bookings = with_month_and_season(clean_ticket_orders(orders).bookings)
    autumn_orders = in_season(bookings)
    device_orders = materialize(autumn_orders.select("order_id", "user_id", DEVICE))
    return device_hypotheses(device_orders, orders)


def days_since_previous_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between each order and the same buyer's previous order."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    return compute_order_intervals(orders)


def order_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for revenue, total and ticket count by currency."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    measures = ["revenue", "total", "tickets_count"]
    levels = percentile_levels(*PERCENTILE_NUMBERS)
    return describe(orders, measures, ["currency_code"], levels).drop("n_rows")


def order_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for revenue and ticket count by currency."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    return _compute_box_stats(orders)


def rates_within_order_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter exchange rates to the date range of the orders and add the per-unit rate."""
    rates = spark.read.schema(EXCHANGE_RATES.schema).parquet(
        f"{data_dir}/exchange_rates.parquet"
    )
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    rates = rates.select(
        *EXCHANGE_RATES.columns, F.try_divide("curs", "nominal").alias("unit_rate")
    )
    return filter_to_range(rates, "data", orders, "created_dt_msk")


def buyer_device_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each buyer's order counts into mobile and desktop columns; unused devices are null."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    return pivot_wide(
        _filter_main_devices(orders), ["user_id"], DEVICE, DEVICES, F.count("order_id")
    )


def buyer_three_way_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap between concert, theatre and sport buyers."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    events = spark.read.schema(TICKET_EVENTS.schema).parquet(
        f"{data_dir}/ticket_events.parquet"
    )
    return compute_audience_overlap(orders, events)


def partner_rank_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Mann-Whitney U test per partner on mobile vs. desktop revenue from rouble orders."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    orders = orders.filter(F.col("currency_code") == BASE_CURRENCY)
    tests = mann_whitney(orders, DEVICE, ["revenue"], DEVICES, ["service_name"])
    stat_cols = ["u", "p_greater", "p_less", "p_two_sided", "reject"]
    return tests.select(
        "service_name",
        F.col("n_a").alias("n_mobile"),
        F.col("n_b").alias("n_desktop"),
        *stat_cols,
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly, monthly and total distinct buyers from stored daily sketches."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    daily_sketches = sketches.daily_user_sketches(orders, "created_dt_msk", "user_id")
    output_dir = scratch_path(spark, "approx_active_users")
    daily_sketches.write.parquet(f"{output_dir}/daily_sketches")
    stored_sketches = spark.read.parquet(f"{output_dir}/daily_sketches")
    return sketches.active_users(stored_sketches).withColumnRenamed(
        "n_rows", "n_orders"
    )


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue percentiles by currency and partner in one scan, with bounded rank error."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    group_cols = ["currency_code", "service_name"]
    return sketches.approx_percentiles(
        orders, "revenue", PERCENTILE_NUMBERS, group_cols
    )


def approx_partner_buyer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of shared buyers for each pair of ticket partners."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    overlaps = sketches.approx_overlaps(orders, "service_name", "user_id")
    return overlaps.toDF(
        "partner_a", "partner_b", "buyers_a", "buyers_b", "shared_buyers"
    )


def orders_as_of_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert revenue to roubles at the latest rate as of the order date and add the rate's age."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    rates = spark.read.schema(EXCHANGE_RATES.schema).parquet(
        f"{data_dir}/exchange_rates.parquet"
    )
    amounts = orders.select("order_id", "created_dt_msk", "currency_code", "revenue")
    return with_latest_rate(amounts, rates)


def order_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely resellers: buyers and buyer-event pairs with more than 0.1% of all orders."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    return find_resellers(orders)


def orders_without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders on all columns except ``order_id``."""
    output_dir = scratch_path(spark, "orders_without_copies")
    return drop_order_copies(spark, f"{data_dir}/ticket_orders.parquet", output_dir)


def partner_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rolling 7-, 30- and 90-day distinct buyer counts per partner and day."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    windows = {f"buyers_{n_days}d": n_days for n_days in (7, 30, 90)}
    return rolling_distinct(
        orders, "user_id", "created_dt_msk", windows, by=["service_name"]
    )


def _compute_box_stats(orders: DataFrame) -> DataFrame:
    return box_stats(
        orders, ["revenue", "tickets_count"], ["currency_code"], slack=FENCE_SLACK
    )


def order_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the buyer's trailing 24-hour order count, ticket count and max order size per order."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    return compute_order_velocity(orders)
