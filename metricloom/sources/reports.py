"""Compute a study's independent reports concurrently and combine their findings."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_PARALLEL_STEPS = 8


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Submit independent steps to Spark concurrently and return their results in order.

    A report's final stages have few tasks, so running reports sequentially would underutilize the
    cluster. The first failure is raised once the other steps have finished.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def write_reports(
    spark: SparkSession,
    output_dir: str,
    builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Build and write one Parquet table per report concurrently, and return the written tables.

    Existing tables are never overwritten, so use a new output directory for each run.
    """

    def build_and_write(name: str) -> DataFrame:
        report_df = builders[name]()
        report_df.write.parquet(f"{output_dir}/{name}")
        return spark.read.schema(report_df.schema).parquet(f"{output_dir}/{name}")

    steps = (partial(build_and_write, name) for name in builders)
    return dict(zip(builders, run_concurrently(spark, *steps)))


def combine_findings(*findings: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row. An empty input yields nulls."""
    subqueries = {
        f"part{i}": df.select(F.struct("*")).scalar() for i, df in enumerate(findings)
    }
    combined_df = (
        findings[0].sparkSession.range(1, numPartitions=1).withColumns(subqueries)
    )
    return combined_df.select(*(f"{name}.*" for name in subqueries))
