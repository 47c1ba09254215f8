"""Fixtures for the Spark session and the sample, edge-case and empty data directories."""

import math
import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from metricloom.session import DEFAULT_SETTINGS

# Table name -> (whether the first column is unique, non-nullable columns).
TABLE_CONSTRAINTS = {
    "ticket_orders": (True, "order_id user_id created_dt_msk created_ts_msk event_id"),
    "ticket_events": (True, "event_id"),
    "exchange_rates": (True, "data nominal curs cdx"),
    "app_sessions": (False, "user_id session_id session_date session_start_ts"),
    "company_rounds": (False, ""),
    "acquisitions": (True, "id"),
    "people": (True, "id"),
    "education": (True, "id"),
    "venues": (True, "id"),
    "venue_prices": (True, "id"),
    "games": (False, ""),
    "readers": (True, "row_no puid"),
    "funds": (True, "id"),
    "listings": (True, "listing_id"),
    "talks": (True, "talk_id"),
    "customer": (True, "c_custkey"),
    "nation": (True, "n_nationkey"),
    "region": (True, "r_regionkey"),
    "part": (True, "p_partkey"),
    "orders": (True, "o_orderkey"),
    "lineitem": (False, "l_orderkey"),
    "events": (False, "event_id"),
}

# Synthetic malformed strings for testing.
EDGE_CASE_TEXTS = (
    "",
    " ",
    "NA",
    "null",
    "all",
    'a "b", c\\',
    "two\nlines\r\n",
    "1e2",
    "1\n",
    "Ёж 🦔",
)
EDGE_CASE_NUMBERS = (0, -1, 1, 30_000)
NAN_ALLOWED_COLUMNS = ("o_totalprice", "l_quantity", "l_extendedprice", "value")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        # The library must also work with Spark's default for this setting.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        # Tests run many short-lived code paths, so the JVM's optimising JIT is not worth its cost.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    builder = SparkSession.builder.appName("metricloom tests")
    return builder.config(map=DEFAULT_SETTINGS | settings).getOrCreate()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(_samples() / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small multi-file tables with nulls, edge cases, hot keys and about 1/3 duplicates."""
    data_dir = tmp_path_factory.mktemp("hostile")
    for name, (has_unique_key, non_null_cols) in TABLE_CONSTRAINTS.items():
        table = read_smallest_sample(name)
        rows = _inject_edge_cases(
            table, has_unique_key, non_null_cols.split(), random.Random(name)
        )
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            part_table = pa.Table.from_pylist(rows[part::3], table.schema)
            pq.write_table(
                part_table, data_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_CONSTRAINTS:
        pq.write_table(
            read_smallest_sample(name).slice(0, 0), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_smallest_sample(name: str) -> pa.Table:
    """Read a table from the smallest sample dataset."""
    return pq.read_table(
        _samples() / "sf0.001" / f"{name}.parquet"
    ).replace_schema_metadata()


def _samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


def _inject_edge_cases(
    table: pa.Table, has_unique_key: bool, non_null_cols: list[str], rng: random.Random
) -> list[dict]:
    rows = table.to_pylist()
    fields = list(table.schema)[1 if has_unique_key else 0 :]
    hot_key_row = dict(
        min(rows[len(rows) // 2 :], key=lambda row: list(row.values()).count(None))
    )
    for row in rows:
        is_duplicate = rng.random() < 1 / 3
        for field in fields:
            random_value = rng.random()
            if is_duplicate or random_value < 0.1:
                row[field.name] = hot_key_row[field.name]
            elif random_value < 0.17 and field.name not in non_null_cols:
                row[field.name] = None
            elif random_value > 0.98 and field.name in NAN_ALLOWED_COLUMNS:
                row[field.name] = math.nan
            elif random_value > 0.96 and pa.types.is_string(field.type):
                row[field.name] = rng.choice(EDGE_CASE_TEXTS)
            elif random_value > 0.96 and not pa.types.is_temporal(field.type):
                row[field.name] = rng.choice(EDGE_CASE_NUMBERS)
    if not non_null_cols:
        rows += [{}, {}]
    rng.shuffle(rows)
    return rows
