"""Common business reports: purchases, sales, finances and customer bases."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metricloom.functions.columns import (
    GRAINS,
    as_measure,
    period_start,
    explode_periods,
    sample_std,
    share_of_group_total,
    size_band,
)
from metricloom.operators.metrics import kpi_table, popularity, retention_cohorts
from metricloom.operators.quantiles import medians
from metricloom.operators.ranking import top_k
from metricloom.operators.reshape import with_segments
from metricloom.plans.tickets import BASE_CURRENCY, deduplicate_bookings, with_events
from metricloom.sources.schemas import SHOP_ORDERS, TICKET_EVENTS, TICKET_ORDERS
from metricloom.sources.scratch import materialize

# Payer conversion, spending and sales trends.


def payer_share(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute the share of players with a purchase, for segment 'all' and per character race.

    ``players`` has ``player_id`` and ``race``; ``purchases`` has ``player_id``.
    """
    payers = purchases.select("player_id").distinct().withColumn("pays", F.lit(True))
    segments = with_segments(players.join(payers, "player_id", "left"), race="race")
    # A placeholder with no player id is not counted, but ensures an 'all' row for empty input.
    placeholder = players.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("segment")
    )
    n_players = F.count("player_id")
    n_payers = F.count("pays")
    return (
        segments.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("segment")
        .agg(
            n_players.alias("n_players"),
            n_payers.alias("n_payers"),
            F.try_divide(n_payers, n_players).alias("payer_share"),
        )
    )


def spending_by_race(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute purchase frequency and spend per buyer for each character race.

    Takes the inputs of :func:`payer_share`; a purchase also needs a positive ``amount``.
    """
    valid_purchases = purchases.filter(as_measure("amount") > 0)
    buyers = valid_purchases.groupBy("player_id").agg(
        F.count("*").alias("bought"), F.sum("amount").alias("spent")
    )
    player_spend = players.filter(F.col("race").isNotNull()).join(
        buyers, "player_id", "left"
    )
    return player_spend.groupBy("race").agg(
        F.count("*").alias("n_players"),
        F.count("bought").alias("n_buyers"),
        F.avg("bought").alias("purchases_per_buyer"),
        (F.sum("spent") / F.sum("bought")).alias("mean_purchase"),
        F.avg("spent").alias("spend_per_buyer"),
    )


def payer_activity(
    players: DataFrame, payments: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Compare in-game purchases of players with and without ``payments``, overall and per race.

    All three tables have ``player_id``. Only purchases with a positive ``amount`` count. Every
    segment of :func:`payer_share` gets a row for each group, even if the group is empty.
    """
    payers = (
        payments.select("player_id")
        .distinct()
        .withColumn("player_group", F.lit("payer"))
    )
    valid_purchases = purchases.filter(as_measure("amount") > 0)
    buyers = valid_purchases.groupBy("player_id").agg(
        F.count("*").alias("bought"), F.sum("amount").alias("spend")
    )
    enriched = players.join(payers, "player_id", "left").join(
        buyers, "player_id", "left"
    )
    player_stats = materialize(
        enriched.fillna({"player_group": "non_payer"}).drop("player_id")
    )
    segmented = with_segments(player_stats, race="race")
    keys = ["segment", "player_group"]

    count_cols = ["n_players", "n_buyers", "n_purchases"]
    totals = segmented.groupBy(keys).agg(
        F.count("*").alias("n_players"),
        F.count("spend").alias("n_buyers"),
        F.sum("bought").alias("n_purchases"),
        F.avg("spend").alias("mean_spend"),
    )
    overall_segment = players.sparkSession.range(1, numPartitions=1).select(
        F.lit("all")
    )
    segments = segmented.select("segment").union(overall_segment).distinct()
    spine = segments.withColumn(
        "player_group", F.explode(F.lit(["payer", "non_payer"]))
    )
    report = spine.join(totals, keys, "left").join(
        medians(segmented, "spend", keys), keys, "left"
    )
    window = Window.partitionBy("segment").orderBy("player_group")
    other_spend = F.coalesce(
        F.lag("mean_spend").over(window), F.lead("mean_spend").over(window)
    )
    return report.fillna(0, list(count_cols)).select(
        *keys,
        *count_cols,
        F.try_divide("n_buyers", "n_players").alias("buyer_share"),
        F.try_divide("n_purchases", "n_buyers").alias("purchases_per_buyer"),
        "mean_spend",
        F.col("median").alias("median_spend"),
        (F.col("mean_spend") / other_spend).alias("spend_ratio"),
    )


def profile_purchases(
    purchases: DataFrame, amount: str, buyer: str, **segments: str
) -> DataFrame:
    """Count anomalous purchases and summarize valid ones, overall and by each segment column.

    A purchase is anomalous if its amount is missing, zero or negative.
    """
    is_valid = as_measure(amount) > 0
    segmented = with_segments(purchases, **segments).select(
        "segment",
        F.when(is_valid, F.col(amount)).alias("amount"),
        F.when(is_valid, F.col(buyer)).alias("buyer"),
    )
    n_purchases = F.count("*")
    n_valid = F.count("amount")
    n_buyers = F.count_distinct("buyer")
    profile = segmented.groupBy("segment").agg(
        n_purchases.alias("n_purchases"),
        (n_purchases - n_valid).alias("n_anomalous"),
        ((n_purchases - n_valid) / n_purchases).alias("anomalous_share"),
        F.avg("amount").alias("mean_amount"),
        sample_std("amount").alias("std_amount"),
        n_buyers.alias("n_buyers"),
        F.try_divide(n_valid, n_buyers).alias("purchases_per_buyer"),
    )
    median_amounts = medians(segmented, "amount", ["segment"], "median_amount")
    return profile.join(median_amounts, "segment", "left").select(
        "segment",
        "n_purchases",
        "n_anomalous",
        "anomalous_share",
        "mean_amount",
        "median_amount",
        "std_amount",
        "n_buyers",
        "purchases_per_buyer",
    )


def sales_by_period(
    orders: DataFrame,
    date: str,
    customer: str,
    amount: str,
    grains: Sequence[str] = GRAINS,
) -> DataFrame:
    """Aggregate orders, active customers and revenue for each day, week and month with orders.

    Orders are not duplicated per grain. Totals are rolled up from daily aggregates, and customers
    are counted from their sets of active days, which are bounded by the date range.
    """
    dated_orders = orders.select(
        period_start(date, "day"), customer, as_measure(amount)
    )
    dated_orders = dated_orders.toDF("day", "customer", "amount").dropna(subset="day")
    daily = dated_orders.groupBy("day").agg(
        F.count("*").alias("n"),
        F.sum("amount").alias("sum"),
        F.count("amount").alias("n_known"),
    )
    totals = daily.select(explode_periods("day", grains), "n", "sum", "n_known")

    def distinct_periods(grain: str) -> Column:
        starts = F.array_distinct(
            F.transform("days", lambda day: period_start(day, grain))
        )
        return F.struct(F.lit(grain).alias("grain"), starts.alias("starts"))

    active_customers = (
        dated_orders.filter(F.col("customer").isNotNull())
        .groupBy("customer")
        .agg(F.collect_set("day").alias("days"))
        .select(F.inline(F.array(*map(distinct_periods, grains))))
        .select(
            "grain",
            F.explode("starts").alias("period_start"),
            F.lit(True).alias("is_active"),
        )
    )
    n_orders = F.sum("n")
    n_customers = F.count("is_active")
    return (
        totals.unionByName(active_customers, allowMissingColumns=True)
        .groupBy("grain", "period_start")
        .agg(
            n_orders.alias("n_orders"),
            n_customers.alias("n_customers"),
            F.try_divide(n_orders, n_customers).alias("orders_per_customer"),
            F.coalesce(F.sum("sum"), F.lit(0)).alias("revenue"),
            F.try_divide(F.sum("sum"), F.sum("n_known")).alias("mean_order"),
        )
    )


# Income and expense reporting.

INCOME, EXPENSE = "income", "expense"


def income_expense(ledger: DataFrame, grain: str = "month") -> DataFrame:
    """Return each item's amount and share of its side per period, with period totals and profit.

    A ledger entry has a ``date``, a ``side`` ('income' or 'expense'), an ``item`` and an
    ``amount``. Entries without a date or an amount are dropped; those without an item are
    listed as 'unknown'.
    """
    period_col = f"{grain}_start"
    entries = ledger.withColumn("amount", as_measure("amount")).filter(
        F.col("date").isNotNull() & F.col("amount").isNotNull()
    )
    items = (
        entries.fillna({"item": "unknown"})
        .groupBy(period_start("date", grain).alias(period_col), "side", "item")
        .agg(F.sum("amount").alias("amount"))
    )
    period_window = Window.partitionBy(period_col)
    income, expense = (
        F.sum(F.when(F.col("side") == side, F.col("amount")).otherwise(0)).over(
            period_window
        )
        for side in (INCOME, EXPENSE)
    )
    side_total = F.when(F.col("side") == INCOME, income).otherwise(expense)
    totals = {
        f"{grain}_income": income,
        f"{grain}_expense": expense,
        f"{grain}_profit": income - expense,
    }
    return items.withColumns({"share": F.try_divide("amount", side_total), **totals})


# Datasets for the per-city customer dashboard.
#
# An order has a `city`, a `customer`, a `day`, a `device`, a `venue`, the `amount` paid and the
# `revenue` that the service keeps. The last two are null when unavailable in the reporting
# currency. Missing values are never treated as 0: customers with no known revenue are excluded from
# the means and counted in `n_without_revenue`. A customer who orders in two cities is counted in
# both.

# Customer bands by order count and by days since the last order; bounds are inclusive.
FREQUENCY_BANDS = {"one_time": (1, 1), "occasional": (2, 4)}
RECENCY_BANDS = {"active": (0, 30), "cooling": (31, 90)}
TOP_VENUES = 3


def dashboard(orders: DataFrame) -> DataFrame:
    """Build all panels as one long-format table of ``panel, city, period, item, metric, value``.

    ``period`` and ``item`` are null in panels without that dimension. A single table lets a
    dashboard filter every chart by city at once.
    """
    orders = materialize(orders)
    day_bit = F.pow(2, F.dayofmonth("day")).cast("bigint")
    monthly_aggs = [
        F.count("*").alias("n_orders"),
        F.bit_count(F.bit_or(day_bit)).alias("n_days"),
        F.max("day").alias("last_day"),
        F.count("amount").alias("n_priced"),
        F.sum("amount").alias("amount"),
        F.sum("revenue").alias("revenue"),
    ]
    month = period_start("day", "month").alias("month")
    customer_months = materialize(
        orders.groupBy("city", "customer", month).agg(*monthly_aggs)
    )
    panels = {
        "daily_activity": daily_activity(orders),
        "monthly_base": monthly_base(customer_months),
        "retention": retention(customer_months),
        "segments": customer_segments(customer_months),
        "devices": devices(orders),
        "top_venues": top_venues(orders),
    }
    labelled = [
        _unpivot_panel(panel).select(F.lit(name).alias("panel"), "*")
        for name, panel in panels.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def daily_activity(orders: DataFrame) -> DataFrame:
    """Count orders and active customers per city and day."""
    return kpi_table(
        orders.withColumnRenamed("day", "period"), ["city", "period"], "customer"
    )


def monthly_base(customer_months: DataFrame) -> DataFrame:
    """Count new, retained and reactivated customers and summarize spend per city and month."""
    prev_month = F.lag("month").over(
        Window.partitionBy("city", "customer").orderBy("month")
    )
    gaps = customer_months.withColumn("gap", F.months_between("month", prev_month))
    return gaps.groupBy("city", F.col("month").alias("period")).agg(
        F.count("*").alias("n_customers"),
        F.count_if(F.col("gap").isNull()).alias("n_new"),
        F.count_if(F.col("gap") == 1).alias("n_retained"),
        F.count_if(F.col("gap") > 1).alias("n_won_back"),
        F.avg("n_orders").alias("orders_per_customer"),
        F.avg("n_days").alias("active_days_per_customer"),
        F.try_divide(F.sum("amount"), F.sum("n_priced")).alias("mean_check"),
        F.avg("revenue").alias("revenue_per_customer"),
        F.count_if(F.col("revenue").isNull()).alias("n_without_revenue"),
    )


def retention(customer_months: DataFrame) -> DataFrame:
    """Compute each monthly cohort's retention rate by months since the first order."""
    cohorts = retention_cohorts(customer_months, "customer", "month", by=["city"])
    return cohorts.withColumnsRenamed(
        {"cohort_month": "period", "months_since": "item"}
    )


def customer_segments(customer_months: DataFrame) -> DataFrame:
    """Segment customers by order frequency and recency, as of the latest date in the data."""
    customers = customer_months.groupBy("city", "customer").agg(
        F.sum("n_orders").alias("n_orders"),
        F.max("last_day").alias("last_day"),
        F.sum("revenue").alias("revenue"),
    )
    as_of_date = customer_months.agg(F.max("last_day")).scalar()
    with_recency = customers.withColumn("idle_days", F.datediff(as_of_date, "last_day"))
    segment = F.concat_ws(
        "/",
        size_band("n_orders", FREQUENCY_BANDS, default="regular"),
        size_band("idle_days", RECENCY_BANDS, default="lapsed"),
    )
    segment_stats = with_recency.groupBy("city", segment.alias("item")).agg(
        F.count("*").alias("n_customers"),
        F.avg("revenue").alias("lifetime_value"),
        F.count_if(F.col("revenue").isNull()).alias("n_without_revenue"),
    )
    return segment_stats.withColumn(
        "customer_share", share_of_group_total("n_customers", "city")
    )


def devices(orders: DataFrame) -> DataFrame:
    """Count orders and customers per city and device."""
    kpis = kpi_table(
        orders.withColumnRenamed("device", "item"), ["city", "item"], "customer"
    )
    return kpis.withColumn("order_share", share_of_group_total("n_orders", "city"))


def top_venues(orders: DataFrame, k: int = TOP_VENUES) -> DataFrame:
    """Return the top ``k`` venues by revenue in each city, ranking null revenue last."""
    # Decimal sums are exact, so venues with equal revenue tie deterministically.
    venue_aggs = [
        F.sum(F.col("revenue").cast("decimal(24, 4)")).alias("revenue"),
        F.count("*").alias("n_orders"),
    ]
    venues = orders.filter(F.col("venue").isNotNull()).groupBy(
        "city", F.col("venue").alias("item")
    )
    return top_k(venues.agg(*venue_aggs), [F.desc("revenue"), "item"], k, by=["city"])


def _unpivot_panel(panel: DataFrame) -> DataFrame:
    dimensions = {"city": "string", "period": "date", "item": "string"}
    metrics = [name for name in panel.columns if name not in dimensions]
    missing_cols = {
        name: F.lit(None) for name in dimensions if name not in panel.columns
    }
    typed = panel.withColumns(missing_cols).select(
        *(F.col(name).cast(dtype) for name, dtype in dimensions.items()),
        *(F.col(name).cast("double") for name in metrics),
    )
    return typed.unpivot(list(dimensions), metrics, "metric", "value")


# Report jobs that read the ticket tables and a shop's `orders` from a data directory.


def purchase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rouble purchases by device: anomalies, amount statistics and purchases per buyer."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    orders = orders.filter(F.col("currency_code") == BASE_CURRENCY)
    return profile_purchases(orders, "total", "user_id", device="device_type_canonical")


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all events by their share of paid orders and include their share of buyers."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    return popularity(orders.filter(F.col("total") > 0), "event_id", "user_id")


def sales_dynamics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a shop's orders, revenue and active customers for each day, week and month."""
    orders = spark.read.schema(SHOP_ORDERS.schema).parquet(f"{data_dir}/orders.parquet")
    return sales_by_period(orders, "o_orderdate", "o_custkey", "o_totalprice")


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buyers in each monthly cohort who order again in later months."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    return retention_cohorts(orders, "user_id", "created_dt_msk")


def customer_base_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six :func:`dashboard` panels for each city's ticket buyers.

    Bookings are deduplicated, and monetary metrics include rouble orders only.
    """
    events = spark.read.schema(TICKET_EVENTS.schema).parquet(
        f"{data_dir}/ticket_events.parquet"
    )
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    bookings = with_events(deduplicate_bookings(orders), events)
    in_roubles = F.col("currency_code") == BASE_CURRENCY
    dashboard_cols = [
        F.coalesce("city_name", F.lit("unknown")).alias("city"),
        F.col("user_id").alias("customer"),
        F.col("created_dt_msk").alias("day"),
        F.col("device_type_canonical").alias("device"),
        F.col("venue_name").alias("venue"),
        F.when(in_roubles, F.col("total")).alias("amount"),
        F.when(in_roubles, F.col("revenue")).alias("revenue"),
    ]
    return dashboard(bookings.select(*dashboard_cols))
