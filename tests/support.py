"""Helpers to build test DataFrames and compare results with DuckDB queries or Python rows."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricloom.sources.reports import run_concurrently

Expression = Callable[[Column], Column]

TOLERANCE = 1e-9

# Plan nodes that cross join, run row-at-a-time Python UDFs, or buffer all of a group's values.
UNSCALABLE_NODES = (
    "CartesianProduct",
    "NestedLoopJoin",
    "BatchEvalPython",
    "partial_percentile(",
)

# Disable AQE coalescing so that small inputs span multiple partitions, as large ones would.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Make Spark treat a few thousand rows as too large to broadcast or keep in one partition.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema such as ``'id int, name string'``."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def evaluate(
    spark: SparkSession, dtype: str, function: Expression, values: Iterable
) -> list:
    """Apply a column function to values of Spark type ``dtype`` and return the results."""
    df = make_df(spark, f"x {dtype}", zip(values))
    return [result for (result,) in df.select(function(df.x)).collect()]


def assert_maps(
    spark: SparkSession, dtype: str, function: Expression, cases: Mapping
) -> None:
    """Assert that the column function maps each key of ``cases`` to its value."""
    assert dict(zip(cases, evaluate(spark, dtype, function, cases))) == cases


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text. After ``df.collect()``, this is the final executed plan."""
    # explain() only prints the plan, and stdout cannot be captured per thread.
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def check_concurrently(spark: SparkSession, check: Callable, cases: Iterable) -> None:
    """Run ``check`` on all cases concurrently, since one small case leaves most cores idle."""
    run_concurrently(spark, *(partial(check, case) for case in cases))


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'")
    return connection


def select(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def check_query(
    spark: SparkSession,
    query: Callable[[SparkSession, str], DataFrame],
    sql: str,
    *folders: str,
) -> None:
    """Assert that ``query`` matches ``sql`` and avoids unscalable plan nodes on each dataset."""

    def check(data_dir: str) -> None:
        result_df = query(spark, data_dir)
        assert_matches_sql(result_df, data_dir, sql)
        plan = get_physical_plan(result_df)
        assert not [node for node in UNSCALABLE_NODES if node in plan], plan

    check_concurrently(spark, check, folders)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the DuckDB query's column names, types and rows, in any row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(df, expected.fetchall())


def assert_same_rows(
    result: DataFrame | Iterable[Sequence],
    expected_rows: Iterable[Sequence],
    tolerance: float = TOLERANCE,
) -> None:
    """Assert that rows match in any order, duplicates included, with ``tolerance`` for floats."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    actual, expected = (
        sorted(map(tuple, side), key=_order) for side in (rows, expected_rows)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:20]}"
    for row, expected_row in zip(actual, expected):
        matches = all(
            _values_match(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        )
        assert matches, f"{row} instead of {expected_row}"


def _order(row: tuple) -> list:
    """Build a sort key, rounding to seven significant digits so float error cannot reorder rows."""
    return [
        (value is None, float(f"{value:.7g}") if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
