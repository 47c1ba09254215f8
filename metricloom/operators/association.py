"""Phi-k correlation: a measure of association from 0 to 1 between columns of any type."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.columns import as_measure
from metricloom.functions.phik import phik
from metricloom.operators.ranking import top_k
from metricloom.sources.scratch import materialize

DEFAULT_BINS = 10
WEIGHT_COLUMN = "n_rows"

# Keeps a value on a bin edge in the upper bin despite floating-point rounding.
_BIN_EDGE_TOLERANCE = 1e-9


def level_counts(
    df: DataFrame,
    columns: Sequence[str],
    interval_columns: Sequence[str] = (),
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Count the rows (``n_rows``) for each distinct combination of ``columns``.

    The ``levels`` struct holds every column as a string, with interval columns replaced by their
    index among ``bins`` equal-width bins. This is the only scan of the input; all contingency
    tables are aggregated from its result.
    """
    group_cols = [
        as_measure(c).alias(c) if c in interval_columns else c for c in columns
    ]
    counts = materialize(df.groupBy(*group_cols).agg(F.count("*").alias(WEIGHT_COLUMN)))
    levels = {name: F.col(name) for name in columns}
    if interval_columns:
        ranges = counts.agg(
            *(F.array(F.min(c), F.max(c)) for c in interval_columns)
        ).first()
        levels |= {
            c: _bin_index(levels[c], *bounds, bins)
            for c, bounds in zip(interval_columns, ranges)
        }
    string_cols = [level.cast("string").alias(name) for name, level in levels.items()]
    return counts.withColumn("levels", F.struct(*string_cols))


def phik_matrix(counts: DataFrame) -> DataFrame:
    """Compute phi-k for all column pairs of a :func:`level_counts` table, with ``col_a < col_b``."""
    return phik_pairs(counts, list(combinations(sorted(_get_feature_names(counts)), 2)))


def rank_associations(counts: DataFrame, target: str) -> DataFrame:
    """Rank the other columns of a :func:`level_counts` table by their phi-k with ``target``."""
    pairs = [
        (feature, target) for feature in _get_feature_names(counts) if feature != target
    ]
    ranked = top_k(
        phik_pairs(counts, pairs), [F.desc_nulls_last("phik"), "col_a"], len(pairs)
    )
    return ranked.select(
        F.col("col_a").alias("feature"), F.col("position").alias("feature_rank"), "phik"
    )


def phik_pairs(counts: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute chi2 and phi-k per column pair, from ``n`` non-null rows in an ``r`` by ``k`` table.

    Both statistics are null if either column has fewer than two levels. Columns should be
    categorical or binned: phi-k is meaningless for a column that is unique per row.
    """
    levels = F.col("levels")
    pair_structs = [
        F.struct(F.lit(i).alias("pair_no"), levels[a].alias("a"), levels[b].alias("b"))
        for i, (a, b) in enumerate(pairs)
    ]
    cells = (
        counts.select(WEIGHT_COLUMN, F.inline(F.array(*pair_structs)))
        .filter(F.col("a").isNotNull() & F.col("b").isNotNull())
        .groupBy("pair_no", "a", "b")
        .agg(F.sum(WEIGHT_COLUMN).alias("seen"))
        .withColumn("b_total", F.sum("seen").over(Window.partitionBy("pair_no", "b")))
    )
    pair_stats = _chi_square(cells)

    one_row = counts.sparkSession.range(1, numPartitions=1)
    pairs_df = one_row.select(
        F.posexplode(F.lit([list(p) for p in pairs])).alias("pair_no", "names")
    )
    report = pairs_df.join(pair_stats, "pair_no", "left").fillna(0, ["n", "r", "k"])
    return report.select(
        F.col("names")[0].alias("col_a"),
        F.col("names")[1].alias("col_b"),
        "n",
        "r",
        "k",
        "chi2",
    ).withColumn("phik", phik("chi2", "n", "r", "k"))


def _chi_square(cells: DataFrame) -> DataFrame:
    """Compute Pearson's chi-square as ``n * (sum of seen^2 / (a_total * b_total) - 1)``.

    This form needs only the non-empty cells. The proportions within each contingency table column
    sum to 1, so the sum of all proportions gives the number of columns.
    """
    proportion = F.col("seen") / F.col("b_total")
    row_stats = cells.groupBy("pair_no", "a").agg(
        F.sum("seen").alias("a_total"),
        F.sum(proportion).alias("column_shares"),
        (F.sum(proportion * F.col("seen")) / F.sum("seen")).alias("concentration"),
    )
    pair_stats = row_stats.groupBy("pair_no").agg(
        F.sum("a_total").alias("n"),
        F.count("*").cast("int").alias("r"),
        F.rint(F.sum("column_shares")).cast("int").alias("k"),
        F.greatest(F.sum("concentration") - 1, F.lit(0)).alias("excess"),
    )
    return pair_stats.withColumn(
        "chi2", F.when(F.least("r", "k") > 1, F.col("n") * F.col("excess"))
    )


def _get_feature_names(counts: DataFrame) -> list[str]:
    return counts.schema["levels"].dataType.fieldNames()


def _bin_index(
    value: Column, low: float | None, high: float | None, bins: int
) -> Column:
    if low == high:
        return F.when(value.isNotNull(), 0)
    index = F.floor(bins * (value - low) / (high - low) + _BIN_EDGE_TOLERANCE)
    return F.when(index >= bins, bins - 1).otherwise(index)
