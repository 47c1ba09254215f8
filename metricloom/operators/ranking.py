"""Top-k queries. Each task emits only its local top rows, which avoids a global sort."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.columns import ColumnOrName, all_not_null
from metricloom.operators.reshape import MEASURE, VALUE, stack_measures


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` sorted rows, optionally per group, with a 1-based ``position``."""
    candidates = df.filter(all_not_null(by)) if by else df.orderBy(*order_by).limit(k)
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return candidates.withColumn("position", position).filter(F.col("position") <= k)


def most_frequent(
    df: DataFrame, key: str, k: int, count_col: str = "n_rows"
) -> DataFrame:
    """Return the ``k`` most frequent non-null values of ``key``; ties go to the smaller value."""
    counts = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias(count_col))
    )
    return top_k(counts, [F.desc(count_col), key], k)


def rows_of_most_frequent(df: DataFrame, key: str, k: int) -> DataFrame:
    """Filter to the ``k`` most frequent values of ``key`` and add their rank as ``position``."""
    top_keys = most_frequent(df, key, k).select(key, "position")
    return df.join(F.broadcast(top_keys), key).select(*df.columns, "position")


def head_and_tail(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first and last ``n`` rows, labelled by ``edge`` and numbered from each end."""
    edges = {
        "head": top_k(df, [F.asc_nulls_last(column) for column in order_by], n),
        "tail": top_k(df, [F.desc_nulls_first(column) for column in order_by], n),
    }
    labelled = [
        edge_df.select(F.lit(name).alias("edge"), "*")
        for name, edge_df in edges.items()
    ]
    return reduce(DataFrame.unionByName, labelled).select(
        "edge", "position", *df.columns
    )


def top_k_by_metric(
    df: DataFrame, key: str, metrics: Sequence[str], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` values of ``key`` for each metric; ties go to the smaller key."""
    scores = stack_measures(df, metrics, [*by, key]).withColumnsRenamed(
        {MEASURE: "metric", VALUE: "metric_value"}
    )
    top_rows = top_k(scores, [F.desc("metric_value"), key], k, [*by, "metric"])
    return top_rows.select(*by, "metric", "position", key, "metric_value")
