"""Maintain bookings, regional revenue and hourly totals from a stream of ticket orders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.operators.dedup import group_by_hashed_keys
from metricloom.plans.tickets import BOOKING_KEY, with_events, with_rouble_revenue
from metricloom.sources import schemas
from metricloom.sources.schemas import (
    DATE,
    DOUBLE,
    EXCHANGE_RATES,
    LONG,
    TEXT,
    TICKET_EVENTS,
    TICKET_ORDERS,
    schema_of,
)
from metricloom.sources.scratch import scratch_path
from metricloom.sources.tables import ExportReader
from metricloom.streaming.runner import (
    StreamJob,
    read_parquet_stream,
    start_stream,
    start_upserts,
)
from metricloom.streaming.totals import RunningTotals
from metricloom.streaming.windows import WINDOW_START, WindowAggregator, WindowConfig

DAY = "created_dt_msk"
GRACE_HOURS = 24

REGION_REVENUE = schema_of(
    created_dt_msk=DATE,
    region_name=TEXT,
    n_orders=LONG,
    n_unconverted=LONG,
    revenue_rub=DOUBLE,
)


def track_bookings(
    spark: SparkSession, orders_path: str, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Deduplicate bookings, keeping the smallest order id and the number of copies of each.

    Dropping duplicates from the stream would keep whichever copy arrived first. An aggregation is
    independent of arrival order, and updates the row when an earlier order arrives late.
    """
    orders_df = read_parquet_stream(spark, orders_path, schemas.TICKET_ORDERS)
    bookings_df = group_by_hashed_keys(orders_df, BOOKING_KEY).agg(
        F.min("order_id").alias("order_id"),
        F.min_by("service_name", "order_id").alias("service_name"),
        F.count("*").alias("n_copies"),
    )
    output_df = bookings_df.select("order_id", *BOOKING_KEY, "service_name", "n_copies")
    return start_upserts(output_df, BOOKING_KEY, f"{output_dir}/bookings", interval)


def track_region_revenue(
    spark: SparkSession,
    orders_path: str,
    events_path: str,
    rates_path: str,
    output_dir: str,
    interval: str | None = None,
) -> StreamJob:
    """Maintain daily order counts, rouble revenue and unconverted order counts per region."""
    reader = ExportReader(spark)
    events_df = reader.read(events_path, schemas.TICKET_EVENTS)
    rates_df = reader.read(rates_path, schemas.EXCHANGE_RATES)
    path = f"{output_dir}/region_revenue"
    totals = RunningTotals(spark, path, REGION_REVENUE, [DAY, "region_name"])
    agg_exprs = [
        F.count("*").alias("n_orders"),
        F.count_if(F.col("revenue_rub").isNull()).alias("n_unconverted"),
        F.sum("revenue_rub").alias("revenue_rub"),
    ]

    def commit_batch(batch_df: DataFrame, label: str) -> None:
        # Pre-aggregate to one row per event and day so that popular events do not skew the join.
        event_totals_df = (
            with_rouble_revenue(batch_df, rates_df)
            .groupBy(DAY, "event_id")
            .agg(*agg_exprs)
        )
        totals.add(
            with_events(event_totals_df, events_df).fillna({"region_name": "unknown"}),
            label,
        )

    orders_df = read_parquet_stream(spark, orders_path, schemas.TICKET_ORDERS)
    projected_df = orders_df.select(
        DAY, "event_id", "currency_code", "revenue", "tickets_count"
    )
    return start_stream(projected_df, commit_batch, totals.table, interval)


class HourlyOrders(WindowAggregator):
    """Hourly order, ticket and revenue totals per currency, stored under one output directory."""

    def __init__(
        self, spark: SparkSession, output_dir: str, grace_hours: float = GRACE_HOURS
    ):
        window_config = WindowConfig(
            time="created_ts_msk",
            length=timedelta(hours=1),
            grace=timedelta(hours=grace_hours),
            keys={"currency_code": F.coalesce("currency_code", F.lit("unknown"))},
            sums={"n_tickets": F.col("tickets_count"), "revenue": F.col("revenue")},
        )
        super().__init__(
            spark, f"{output_dir}/hourly_orders", TICKET_ORDERS.schema, window_config
        )

    def read(self) -> DataFrame:
        """Return each hour's published or running totals, including late-data corrections."""
        return (
            super()
            .read()
            .withColumnsRenamed({WINDOW_START: "hour_start", "n_rows": "n_orders"})
        )


def track_hourly_orders(
    spark: SparkSession,
    orders_path: str,
    output_dir: str,
    grace_hours: float = GRACE_HOURS,
    interval: str | None = None,
) -> StreamJob:
    """Publish each hour's totals after its grace period, and record later orders as corrections."""
    aggregator = HourlyOrders(spark, output_dir, grace_hours)
    orders_df = read_parquet_stream(spark, orders_path, TICKET_ORDERS)
    return start_stream(orders_df, aggregator.apply, aggregator, interval)


# One-shot wrappers that run the streams above over all available input in a data directory.


def stream_order_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated bookings, regardless of how far apart the duplicates arrive."""
    output_dir = scratch_path(spark, "stream_order_dedup")
    return track_bookings(
        spark, f"{data_dir}/ticket_orders.parquet", output_dir
    ).finish()


def stream_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order counts and rouble revenue per region."""
    input_paths = (
        f"{data_dir}/{t.name}.parquet"
        for t in (TICKET_ORDERS, TICKET_EVENTS, EXCHANGE_RATES)
    )
    output_dir = scratch_path(spark, "stream_region_revenue")
    return track_region_revenue(spark, *input_paths, output_dir).finish()
