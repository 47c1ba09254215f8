"""Monetization analysis for an online game: payer share, item popularity and spending by race."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.columns import as_measure
from metricloom.operators.distributions import describe
from metricloom.operators.metrics import popularity
from metricloom.operators.reshape import ensure_one_row
from metricloom.plans.commerce import payer_activity, payer_share, spending_by_race
from metricloom.sources.reports import combine_findings, write_reports
from metricloom.sources.schemas import PAYMENTS, PLAYERS, PURCHASE_ITEMS, PURCHASES
from metricloom.sources.scratch import materialize
from metricloom.sources.tables import ExportReader

# Payments are real-money transactions; purchases are in-game transactions. A purchase is anomalous
# if its amount is missing, zero or negative.

TOP_ITEM_COUNT = 3


def flag_anomalous_purchases(players: DataFrame, purchases: DataFrame) -> DataFrame:
    """Filter purchases to known players and add an ``is_anomalous`` flag."""
    is_valid = F.coalesce(as_measure("amount") > 0, F.lit(False))
    return purchases.join(players, "player_id", "left_semi").withColumn(
        "is_anomalous", ~is_valid
    )


def amount_statistics(flagged_purchases: DataFrame) -> DataFrame:
    """Summarize purchase amounts as two measures: 'with_anomalous' and 'without_anomalous'."""
    amounts = {
        "with_anomalous": F.col("amount"),
        "without_anomalous": F.when(~F.col("is_anomalous"), F.col("amount")),
    }
    return describe(
        flagged_purchases.withColumns(amounts), list(amounts), levels={"median": 0.5}
    )


def item_shares(valid_purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each purchased item's share of purchases and buyers, counted once per purchase."""
    joined = (
        items.filter(F.col("item_id").isNotNull())
        .distinct()
        .join(valid_purchases, "purchase_id")
    )
    return popularity(
        materialize(joined.select("item_id", "player_id")), "item_id", "player_id"
    )


def run_study(
    spark: SparkSession,
    players_path: str,
    payments_path: str,
    purchases_path: str,
    items_path: str,
    output_dir: str,
    export_format: str = "auto",
) -> DataFrame:
    """Write a game's payer shares, purchase statistics and item shares; return the conclusions."""
    reader = ExportReader(spark, export_format)
    players = reader.read(players_path, PLAYERS)
    payments = reader.read(payments_path, PAYMENTS)
    items = reader.read(items_path, PURCHASE_ITEMS)
    flagged = materialize(
        flag_anomalous_purchases(players, reader.read(purchases_path, PURCHASES))
    )
    is_anomalous = F.col("is_anomalous")
    valid_purchases = flagged.filter(~is_anomalous)

    outputs = {
        "payer_activity": lambda: payer_activity(players, payments, valid_purchases),
        "item_shares": lambda: item_shares(valid_purchases, items),
        "amount_statistics": lambda: amount_statistics(flagged),
        "payer_shares": lambda: payer_share(players, payments),
        "race_spending": lambda: spending_by_race(players, valid_purchases),
        "anomalous_purchases": lambda: flagged.filter(is_anomalous).select(
            PURCHASES.columns
        ),
        "unreadable_values": reader.unreadable_values,
    }
    reports = write_reports(spark, output_dir, outputs)
    shares = reports["payer_shares"]
    is_overall = F.col("segment") == "all"
    amount_stats = reports["amount_statistics"].filter(
        F.col("measure") == "without_anomalous"
    )
    race_sort_key = F.struct(-F.col("purchases_per_buyer"), "race")
    conclusions = combine_findings(
        shares.filter(is_overall).select("n_players", "payer_share"),
        shares.filter(~is_overall).agg(
            (F.max("payer_share") - F.min("payer_share")).alias("race_gap")
        ),
        reports["anomalous_purchases"].agg(F.count("*").alias("n_anomalous")),
        ensure_one_row(
            amount_stats.select("n_values", "mean", "median", "std"), ["n_values"]
        ).toDF("n_purchases", "mean_amount", "median_amount", "std_amount"),
        reports["payer_activity"]
        .filter(is_overall & (F.col("player_group") == "payer"))
        .select(F.col("spend_ratio").alias("payer_spend_ratio")),
        reports["race_spending"]
        .filter(F.col("n_buyers") > 0)
        .agg(F.min_by("race", race_sort_key).alias("busiest_race")),
        reports["item_shares"]
        .filter(F.col("position") <= TOP_ITEM_COUNT)
        .agg(
            F.min_by("item_id", "position").alias("top_item"),
            F.sum("purchase_share").alias(f"top{TOP_ITEM_COUNT}_share"),
        ),
    )
    conclusions.write.parquet(f"{output_dir}/conclusions")
    return spark.read.parquet(f"{output_dir}/conclusions")
