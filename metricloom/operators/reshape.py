"""Convert between wide and long formats, and fill in missing result rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.columns import all_not_null, as_measure, quoted

MEASURE = "measure"
VALUE = "_value"
ROW_WEIGHT = "_copies"


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return the sorted distinct non-null dates. Low cardinality makes them safe to collect."""
    return sorted(
        day
        for (day,) in df.filter(F.col(column).isNotNull())
        .select(column)
        .distinct()
        .collect()
    )


def stack_measures(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Unpivot numeric columns into rows of ``by``, :data:`MEASURE` and :data:`VALUE`.

    :data:`ROW_WEIGHT` holds each row's frequency weight: the ``weight`` column, or 1 by default.
    """
    row_weight = (F.col(weight) if weight else F.lit(1)).alias(ROW_WEIGHT)
    wide_df = df.filter(all_not_null(by)).select(
        *by, row_weight, *(as_measure(m).alias(m) for m in measures)
    )
    return wide_df.unpivot([*by, ROW_WEIGHT], list(measures), MEASURE, VALUE)


def stack_levels(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Cast ``columns`` to strings and unpivot them into ``name_col`` and ``value_col``."""
    string_cols = [
        F.col(quoted(column)).cast("string").alias(column) for column in columns
    ]
    wide_df = df.select(*map(quoted, id_cols), *string_cols)
    return wide_df.unpivot(
        list(id_cols), [quoted(column) for column in columns], name_col, value_col
    )


def with_segments(df: DataFrame, **dimensions: str) -> DataFrame:
    """Explode each row into ``segment`` 'all' and one 'keyword=value' per non-null dimension."""
    labels = [
        F.concat(F.lit(f"{name}="), column) for name, column in dimensions.items()
    ]
    segments = df.withColumn("segment", F.explode(F.array(F.lit("all"), *labels)))
    return segments.filter(F.col("segment").isNotNull())


def pivot_wide(
    df: DataFrame,
    index: Sequence[str],
    pivot_col: str,
    values: Sequence[object],
    agg_expr: Column,
    fill: float | None = None,
) -> DataFrame:
    """Pivot to one column per listed value. Missing cells are null, or ``fill`` if given."""
    wide_df = (
        df.filter(all_not_null(index))
        .groupBy(*index)
        .pivot(pivot_col, list(values))
        .agg(agg_expr)
    )
    return (
        wide_df
        if fill is None
        else wide_df.fillna(fill, [quoted(str(value)) for value in values])
    )


def complete_rows(
    summary: DataFrame, key: str, values: Sequence[object], zeros: Sequence[str] = ()
) -> DataFrame:
    """Reindex a summary to the listed keys. Added rows are null, with 0 in ``zeros`` columns."""
    single_row_df = summary.sparkSession.range(1, numPartitions=1)
    expected_keys = single_row_df.select(F.explode(F.lit(list(values))).alias(key))
    return expected_keys.join(summary, key, "left").fillna(0, list(zeros))


def ensure_one_row(summary: DataFrame, zeros: Sequence[str] = ()) -> DataFrame:
    """Return the summary's single row or, if it is empty, a null row with 0 in ``zeros``."""
    agg_exprs = [F.first(quoted(name)).alias(name) for name in summary.columns]
    return summary.agg(*agg_exprs).fillna(0, list(zeros))
