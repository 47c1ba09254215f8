"""Test physical plans for column pruning, filter pushdown, scan/shuffle counts and skew joins."""

import re

import pytest

from metricloom.cli import get_available_reports
from metricloom.plans import conferences, tickets
from tests.support import LARGE_DATA_SETTINGS, configured, make_df, get_physical_plan

REPORTS = get_available_reports()


@pytest.mark.parametrize(
    ("name", "columns", "pushed_filter", "shuffles"),
    [
        ("experiment_readout", "page_counter test_group", "In(test_group", 1),
        (
            "daily_engagement",
            "user_id session_date registration_flag page_counter test_group",
            "IsNull(test_group)",
            2,
        ),
        (
            "page_depth_t_tests",
            "page_counter region test_group",
            "IsNotNull(region)",
            1,
        ),
        (
            "partner_rank_tests",
            "currency_code device_type_canonical revenue service_name",
            "EqualTo(currency_code,rub)",
            4,
        ),
        ("venue_chain_share_pivot", "id name category address chain", "", 2),
        ("venue_price_text_extract", "id avg_bill", "", 0),
    ],
)
def test_single_pruned_scan_and_expected_shuffles(
    spark, sample_dir, name, columns, pushed_filter, shuffles
):
    plan = get_physical_plan(REPORTS[name](spark, sample_dir), "formatted")
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == columns.split()
    assert pushed_filter in "".join(re.findall(r"PushedFilters: .*", plan))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles


def test_cleaning_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(
        REPORTS["ticket_seasonal_demand"](spark, sample_dir), "formatted"
    )
    assert "LessThan(tickets_count," in plan
    assert not re.search("cinema_circuit|service_name|event_name|venue_address", plan)


def test_value_counts_and_totals_share_one_scan(spark, sample_dir):
    counts_df = REPORTS["column_value_counts"](spark, sample_dir)
    counts_df.collect()
    final_plan = get_physical_plan(counts_df).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1


def test_hot_event_key_triggers_skew_join(spark):
    orders_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 7, id % 5000) AS event_id",
        "'p' AS service_name",
        "id / 7 AS revenue_rub",
    )
    events_df = spark.range(5000).selectExpr(
        "id AS event_id", "string(id % 9) AS region_name"
    )
    with configured(
        spark, {**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": "32"}
    ):
        shares_df = tickets.contribution_shares(
            tickets.with_events(orders_df, events_df)
        )
        assert sum(row.n_orders for row in shares_df.collect()) == 2 * 90_000
    assert "skew=true" in get_physical_plan(shares_df)


def test_all_cleaning_stages_are_counted_in_one_scan(spark, sample_dir):
    assert (
        get_physical_plan(REPORTS["ticket_cleaning_row_loss"](spark, sample_dir)).count(
            "FileScan"
        )
        == 1
    )


def test_talk_summary_scans_talks_once_after_computing_top_k(spark, sample_dir):
    talks_df = spark.read.parquet(f"{sample_dir}/talks.parquet").selectExpr(
        "conference_id conference",
        "speaker_id speaker",
        "views minutes",
        "topic topic_id",
    )
    summary_df = conferences.talk_summary(
        talks_df, make_df(spark, "topic_id string, topic string", [("a", "b")])
    )
    assert (
        len(
            re.findall(
                r"Location: .*talks\.parquet",
                get_physical_plan(summary_df, "formatted"),
            )
        )
        == 1
    )
