"""Test that queries return the same results when input tables are partitioned by date."""

import pytest

from tests.plans.test_queries import REPORTS, REFERENCE_SQL
from tests.support import assert_matches_sql, connect


@pytest.fixture(scope="module")
def partitioned_dir(hostile_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("partitioned")
    with connect(hostile_dir) as connection:
        for table, partition_col in (
            ("app_sessions", "session_date"),
            ("ticket_orders", "created_dt_msk"),
        ):
            options = f"FORMAT parquet, PARTITION_BY {partition_col}"
            connection.sql(
                f"COPY {table} TO '{output_dir}/{table}.parquet' ({options})"
            )
    return str(output_dir)


@pytest.mark.parametrize(
    "name",
    [
        "most_active_user_sessions",
        "orders_head_tail",
        "stream_daily_engagement",
        "stream_experiment_monitor",
    ],
)
def test_query_reads_date_partitions(spark, partitioned_dir, hostile_dir, name):
    assert_matches_sql(
        REPORTS[name](spark, partitioned_dir), hostile_dir, REFERENCE_SQL[name]
    )
