"""Merge incremental loads into stored tables. Loads are idempotent: each is applied only once."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.columns import sort_key
from metricloom.operators.membership import KeyFilter
from metricloom.operators.reshape import complete_rows, collect_distinct_dates
from metricloom.sources.schemas import APP_SESSIONS, DATE, DOUBLE, LONG, TEXT, schema_of
from metricloom.sources.versioned import AppendTable, KeyedTable
from metricloom.streaming.totals import DailyDistinctTracker, RunningTotals

MERGE_LOG_SCHEMA = schema_of(extract=TEXT, n_inserted=LONG, n_replaced=LONG)
ORDER_KPIS_SCHEMA = schema_of(
    created_dt_msk=DATE,
    n_orders=LONG,
    n_users=LONG,
    orders_per_user=DOUBLE,
    n_tickets=LONG,
)


class SessionStore:
    """Stores app sessions from overlapping extracts, deduplicated by session ID.

    A re-exported session can only gain pages, so the row with the highest page count is the
    latest. Ties are broken by column values, so the result is independent of merge order.

    Files are range-partitioned by session ID hash and sorted by date. Updating a few sessions
    therefore reads only a few files, and an extract covering a few days reads only the IDs for
    all other dates.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = APP_SESSIONS.with_columns(
            extract=TEXT, action=TEXT, id_hash=LONG
        ).schema
        self._table = KeyedTable(
            spark,
            f"{path}/sessions",
            schema,
            ["session_id"],
            arrange=_repartition_by_id_hash,
        )
        self._log = AppendTable(spark, f"{path}/merge_log", MERGE_LOG_SCHEMA)

    def merge(self, extract: DataFrame, label: str) -> None:
        """Upsert the extract: insert new sessions and replace the stored rows it supersedes."""
        if label in self._table.labels:
            return
        columns = APP_SESSIONS.columns
        existing = self._rivals_of(extract).select(
            *columns, F.lit(False).alias("arriving")
        )
        candidates = existing.union(extract.select(*columns, F.lit(True)))
        with_sort_key = candidates.withColumn(
            "fewer_pages", -F.col("page_counter").cast("bigint")
        )
        # Prefer the existing row on an exact tie, so that re-merging the same rows is a no-op.
        sessions = with_sort_key.groupBy("session_id").agg(
            F.min(sort_key("fewer_pages", *columns, "arriving")).alias("best"),
            F.when(F.bool_and("arriving"), "inserted")
            .otherwise("replaced")
            .alias("action"),
        )
        changes = sessions.filter(F.col("best.arriving")).select("best.*", "action")
        self._table.append(changes.withColumn("extract", F.lit(label)), label)

    def read(self) -> DataFrame:
        """Return the latest row for each session."""
        return self._table.read().select(*APP_SESSIONS.columns)

    def log_merges(self) -> None:
        """Append a merge log entry for each extract merged since the log was last written."""
        merged_labels = self._table.labels
        logged_count = (
            merged_labels.index(self._log.labels[-1]) + 1 if self._log.labels else 0
        )
        if pending_labels := merged_labels[logged_count:]:
            changes = self._table.read_batches(*pending_labels)
            counts = changes.groupBy("extract").agg(
                F.count_if(F.col("action") == "inserted").alias("n_inserted"),
                F.count_if(F.col("action") == "replaced").alias("n_replaced"),
            )
            entries = complete_rows(
                counts, "extract", pending_labels, ["n_inserted", "n_replaced"]
            )
            self._log.append(entries, pending_labels[-1])

    def merge_log(self) -> DataFrame:
        """Return the inserted and replaced session counts for each logged extract."""
        return self._log.read()

    def _rivals_of(self, extract: DataFrame) -> DataFrame:
        """Return stored rows matching the extract's session IDs, plus a few false positives.

        The history is filtered at scan time to avoid shuffling it. Full rows are read only for
        dates that contain a matching session.
        """
        key_filter = KeyFilter.of(extract, F.xxhash64("session_id"))
        existing = key_filter.narrow(self._table.read_versions(), F.col("id_hash"))
        matched = existing.join(
            extract.select("session_id").distinct(), "session_id", "left_semi"
        )
        return existing.filter(
            F.col("session_date").isin(collect_distinct_dates(matched, "session_date"))
        )


def _repartition_by_id_hash(sessions: DataFrame) -> DataFrame:
    hashed = sessions.withColumn("id_hash", F.xxhash64("session_id"))
    return hashed.repartitionByRange("id_hash").sortWithinPartitions(
        "session_date", "id_hash"
    )


class DailyOrderKpis:
    """Daily counts of orders, exact distinct buyers and tickets, updated for late-arriving data."""

    def __init__(self, spark: SparkSession, path: str):
        self._buyers = DailyDistinctTracker(spark, f"{path}/buyers", "created_dt_msk")
        ratios = {"orders_per_user": ("n_orders", "n_users")}
        self._totals = RunningTotals(
            spark, f"{path}/kpis", ORDER_KPIS_SCHEMA, ["created_dt_msk"], ratios
        )

    @property
    def loads_done(self) -> list[str]:
        """The labels of the loads that the table includes, in the order they were applied."""
        return self._totals.table.labels

    def apply(self, orders: DataFrame, label: str) -> None:
        """Add a load of new orders to the affected days' totals, unless it was already applied."""
        new_buyers = self._buyers.count_new(
            orders, {"n_users": F.col("user_id")}, label
        )
        order_deltas = orders.select(
            "created_dt_msk",
            F.lit(1).alias("n_orders"),
            F.col("tickets_count").alias("n_tickets"),
        )
        self._totals.add(
            order_deltas.unionByName(new_buyers, allowMissingColumns=True), label
        )

    def read(self) -> DataFrame:
        """Return the current KPIs for each day with orders."""
        return self._totals.table.read()


def merge_extracts(
    spark: SparkSession, extracts: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Merge labelled session extracts into a table deduplicated by session ID."""
    store = SessionStore(spark, output_dir)
    for label, extract in extracts.items():
        store.merge(extract, label)
    store.log_merges()
    return store.read()


def refresh_daily_kpis(
    spark: SparkSession, loads: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Update the daily order KPIs with any labelled loads that have not been applied yet."""
    kpis = DailyOrderKpis(spark, output_dir)
    for label, orders in loads.items():
        if label not in kpis.loads_done:
            kpis.apply(orders, label)
    return kpis.read()
