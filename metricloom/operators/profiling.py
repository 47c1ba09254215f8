"""Data profiling: null counts, value counts and rows dropped during cleaning."""

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricloom.functions.columns import all_not_null, any_not_null, quoted
from metricloom.operators.reshape import stack_levels


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the position, data type and null count of every column, scanning each table once.

    ``null_rank`` ranks a table's columns by descending null count, with ties broken by position.
    """
    table_stats = []
    for name, df in tables.items():
        non_null_counts = F.array(*(F.count(quoted(column)) for column in df.columns))
        table_stats.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("n_rows"),
                non_null_counts.alias("filled"),
                F.lit(json.dumps(df.dtypes)).alias("layout"),
            )
        )
    entries = F.transform(
        "filled", lambda n, index: F.struct(n.alias("n"), index.alias("place"))
    )
    ranked = reduce(DataFrame.unionByName, table_stats).select(
        "table_name",
        "n_rows",
        F.from_json("layout", "array<array<string>>").alias("layout"),
        F.posexplode(F.sort_array(entries)).alias("rank", "entry"),
    )
    column_index = F.col("entry.place")
    n_non_null = F.col("entry.n")
    n_null = F.col("n_rows") - n_non_null
    return ranked.select(
        "table_name",
        F.col("layout")[column_index][0].alias("column_name"),
        (column_index + 1).alias("position"),
        F.col("layout")[column_index][1].alias("data_type"),
        "n_rows",
        n_non_null.alias("n_filled"),
        n_null.alias("n_null"),
        F.try_divide(n_null, "n_rows").alias("null_share"),
        (F.col("rank") + 1).alias("null_rank"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each distinct value per column, including null.

    ``share`` is the value's fraction of the column's non-null rows.
    """
    values = stack_levels(df, columns, [], "column_name", "column_value")
    counts = values.groupBy("column_name", "column_value").agg(
        F.count("*").alias("n_rows")
    )
    n_non_null = F.when(F.col("column_value").isNotNull(), F.col("n_rows"))
    column_totals = counts.groupBy("column_name").agg(
        F.sum(n_non_null).alias("_filled")
    )
    joined = counts.join(F.broadcast(column_totals), "column_name")
    return joined.withColumn("share", n_non_null / F.col("_filled")).drop("_filled")


def coverage(
    df: DataFrame, column_sets: Mapping[str, Sequence[str]], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows with any non-null column in each set, as ``n_with_<set>`` and ``<set>_share``.

    Comparing a set with a superset shows whether a join added information.
    """
    covered = {
        name: F.count_if(any_not_null(columns)) for name, columns in column_sets.items()
    }
    counts = [n.alias(f"n_with_{name}") for name, n in covered.items()]
    shares = [
        F.try_divide(n, F.count("*")).alias(f"{name}_share")
        for name, n in covered.items()
    ]
    return (
        df.filter(all_not_null(by))
        .groupBy(*by)
        .agg(F.count("*").alias("n_rows"), *counts, *shares)
    )


def row_loss(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Build a :func:`row_loss_report` by counting the table of each successive stage separately."""
    tagged = [
        df.select(F.lit(i).alias("stage_no")) for i, df in enumerate(stages.values())
    ]
    counts = [
        F.count_if(F.col("stage_no") == i).alias(name) for i, name in enumerate(stages)
    ]
    return row_loss_report(reduce(DataFrame.unionByName, tagged).agg(*counts))


def row_loss_report(counts: DataFrame) -> DataFrame:
    """Report the rows remaining, rows removed and cumulative percentage lost at each stage.

    ``counts`` is one row with a column for each successive stage, so one scan can count them all.
    """
    sizes_df = counts.select(F.array(*map(quoted, counts.columns)).alias("sizes"))
    sizes, n_rows = F.col("sizes"), F.col("n_rows")
    per_stage = sizes_df.select(sizes, F.posexplode(sizes).alias("stage_no", "n_rows"))
    prev_n_rows = sizes[F.greatest(F.col("stage_no") - 1, F.lit(0))]
    return per_stage.select(
        "stage_no",
        F.get(F.lit(counts.columns), "stage_no").alias("stage"),
        n_rows,
        (prev_n_rows - n_rows).alias("n_removed"),
        F.bround(F.try_divide(100 * (sizes[0] - n_rows), sizes[0]), 2).alias(
            "lost_pct"
        ),
    )
