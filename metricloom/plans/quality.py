"""Data quality reports over a data directory containing the input tables of all studies."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.operators.cleaning import downcast, infer_narrowest_types
from metricloom.operators.dedup import duplicate_counts
from metricloom.operators.differences import change_counts, table_diff
from metricloom.operators.joins import audit_join_keys
from metricloom.operators.profiling import profile_columns, value_counts
from metricloom.operators.ranking import head_and_tail
from metricloom.plans.tickets import BOOKING_KEY
from metricloom.plans.venues import PLACE_KEY
from metricloom.sources.reports import write_reports
from metricloom.sources.schemas import (
    ACQUISITIONS,
    APP_SESSIONS,
    COMPANY_ROUNDS,
    EDUCATION,
    GAMES,
    PEOPLE,
    READERS,
    STUDY_INPUTS,
    TICKET_EVENTS,
    TICKET_ORDERS,
    VENUE_PRICES,
    VENUES,
)
from metricloom.sources.scratch import scratch_path
from metricloom.sources.tables import ExportReader

PREVIEW_ROWS = 5
PREVIEW_COLUMNS = 5

GAME_TEXT_COLUMNS = (
    "platform",
    "genre",
    "rating",
    "eu_sales",
    "jp_sales",
    "user_score",
)
ORDER_CATEGORIES = (
    "cinema_circuit",
    "age_limit",
    "currency_code",
    "device_type_canonical",
    "service_name",
)
ORDER_NUMBERS = (
    "order_id",
    "event_id",
    "age_limit",
    "tickets_count",
    "revenue",
    "total",
)

# Joins used by the studies, as (left table, left join key, right table, right join key).
PLANNED_JOINS = {
    "orders_events": (TICKET_ORDERS, "event_id", TICKET_EVENTS, "event_id"),
    "venues_prices": (VENUES, "id", VENUE_PRICES, "id"),
    "people_education": (PEOPLE, "id", EDUCATION, "person_id"),
    "deals_companies": (
        ACQUISITIONS,
        "acquired_company_id",
        COMPANY_ROUNDS,
        "company_id",
    ),
}


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the position, data type and null count of every column in every input table."""
    tables = {}
    for table in STUDY_INPUTS:
        df = spark.read.schema(table.schema).parquet(f"{data_dir}/{table.name}.parquet")
        tables[table.name] = df.select(table.columns)
    return profile_columns(tables)


def column_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values in the game export's text columns to detect placeholders and case variants."""
    games = spark.read.schema(GAMES.schema).parquet(f"{data_dir}/games.parquet")
    return value_counts(games.select(GAMES.columns), GAME_TEXT_COLUMNS)


def order_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values in categorical order columns to detect unexpected currencies and devices."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    return value_counts(orders, ORDER_CATEGORIES)


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows and business key duplicates in the input tables."""
    non_id_columns = [name for name in TICKET_ORDERS.columns if name != "order_id"]
    checks = {
        "games_rows": (GAMES, None),
        "company_rounds_rows": (COMPANY_ROUNDS, None),
        "orders_without_id": (TICKET_ORDERS, non_id_columns),
        "orders_same_booking": (TICKET_ORDERS, BOOKING_KEY),
        "people_names": (PEOPLE, ["first_name", "last_name"]),
        "venues_name_address": (VENUES, [F.lower(key) for key in PLACE_KEY]),
        "readers_puid": (READERS, ["puid"]),
    }
    results = []
    for name, (table, keys) in checks.items():
        df = spark.read.schema(table.schema).parquet(f"{data_dir}/{table.name}.parquet")
        results.append(
            duplicate_counts(df, keys).select(F.lit(name).alias("check_name"), "*")
        )
    return reduce(DataFrame.unionByName, results)


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null keys, unmatched rows and fan-out for each planned join."""
    results = []
    for name, (left, left_on, right, right_on) in PLANNED_JOINS.items():
        left_df = spark.read.schema(left.schema).parquet(
            f"{data_dir}/{left.name}.parquet"
        )
        right_df = spark.read.schema(right.schema).parquet(
            f"{data_dir}/{right.name}.parquet"
        )
        audit = audit_join_keys(left_df, right_df, left_on, right_on)
        results.append(audit.select(F.lit(name).alias("join_name"), "*"))
    return reduce(DataFrame.unionByName, results)


def numeric_downcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders with numeric columns downcast to their narrowest types; return those types."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    output_dir = scratch_path(spark, "numeric_downcast")
    infer_narrowest_types(orders, ORDER_NUMBERS).write.parquet(
        f"{output_dir}/narrow_orders_types"
    )
    target_types = spark.read.parquet(f"{output_dir}/narrow_orders_types")
    downcast_orders = downcast(orders.select(TICKET_ORDERS.columns), target_types)
    downcast_orders.write.parquet(f"{output_dir}/narrow_orders")
    return target_types


def orders_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the leading columns of the five earliest and five latest orders."""
    orders = spark.read.schema(TICKET_ORDERS.schema).parquet(
        f"{data_dir}/ticket_orders.parquet"
    )
    preview = orders.select(*TICKET_ORDERS.columns[:PREVIEW_COLUMNS])
    return head_and_tail(preview, ["created_ts_msk", "order_id"], PREVIEW_ROWS)


def diff_session_extracts(
    spark: SparkSession,
    old_path: str,
    new_path: str,
    output_dir: str,
    export_format: str = "auto",
) -> DataFrame:
    """Write and return the diff of two session extracts.

    The diff covers added, removed and changed rows, and rows whose occurrence count changed.
    """
    reader = ExportReader(spark, export_format)
    old_df, new_df = (reader.read(path, APP_SESSIONS) for path in (old_path, new_path))
    outputs = {
        "differences": lambda: table_diff(old_df, new_df, key=["session_id"]),
        "unreadable_values": reader.unreadable_values,
    }
    differences = write_reports(spark, output_dir, outputs)["differences"]
    change_counts(differences).write.parquet(f"{output_dir}/change_counts")
    return differences
