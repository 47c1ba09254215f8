"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from metricloom.functions.draws import uniform_draw
from metricloom.llm.arrays import whole_text
from metricloom.operators.pinned import Pinned

BROADCAST_IDS = 500_000


@dataclass(frozen=True)
class BoundedJoins:
    """Join helpers for narrow numeric tables known to have at most ``n_rows`` rows.

    Tables with up to ``BROADCAST_IDS`` rows are broadcast to avoid shuffling the other side.
    """

    n_rows: int

    def side(self, table: DataFrame) -> DataFrame:
        """Add a broadcast hint if the table is small enough. Assumes the join key is not skewed."""
        return F.broadcast(table) if self.n_rows <= BROADCAST_IDS else table

    def by_group(self, df: DataFrame, summary: DataFrame, *keys: str) -> DataFrame:
        """Join a per-group summary to ``df``, salting large groups above the broadcast limit."""
        return Pinned(summary, is_small=self.n_rows <= BROADCAST_IDS).join_to(df, keys)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def bounded_sample(df: DataFrame, key: str, n_rows: int, seed: int) -> DataFrame:
    """Sample at most ``n_rows`` rows by hashing ``key``, independently of the file layout.

    Rows very unlikely to be selected are filtered during the scan, so few reach the final sort.
    """
    draw = uniform_draw(F.lit(seed), key)
    oversample_size = n_rows + 10 * math.sqrt(n_rows) + 50
    return (
        df.where(draw * df.count() < oversample_size)
        .orderBy(draw, *df.columns)
        .limit(n_rows)
    )


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sample at most ``max_rows`` rows of ``labels`` and return their texts and label columns.

    The sampled labels are broadcast to avoid shuffling the corpus. Texts are deduplicated, keeping
    the maximum value of each label. Null text is treated as an empty string.
    """
    label_cols = [name for name in labels.columns if name != doc_id]
    sampled_labels = F.broadcast(bounded_sample(labels, doc_id, max_rows, seed))
    texts = docs.select(doc_id, whole_text(text).alias(text)).join(
        sampled_labels, doc_id
    )
    return texts.groupBy(text).agg(*(F.max(name).alias(name) for name in label_cols))


# Helpers shared by the two nearest-neighbour searches.
#
# Both deduplicate first: among identical rows only the few smallest ids can ever be returned, and
# identical queries are searched once. A heavily skewed value, even one that covers a third of the
# table, therefore costs no more than any other.

QUERIES_PER_TASK = 2**16


def limit_duplicates(df: DataFrame, value_col: str, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` lowest-id rows per ``value_col``, numbered from 1 in ``copy``.

    Each task drops its excess rows before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(value_col).orderBy("id"))
    return df.withColumn("copy", row_number).where(F.col("copy") <= max_copies)


def cogroup_by_block(
    rows: DataFrame,
    queries: DataFrame,
    block_keys: Sequence[str],
    queries_per_block: float,
) -> PandasCogroupedOps:
    """Cogroup each block of rows with its queries, salting to bound the queries per group."""
    n_salts = max(math.ceil(queries_per_block / QUERIES_PER_TASK), 1)
    replicated = rows.withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    salted = queries.withColumn("turn", F.pmod(F.hash("query_id"), n_salts))
    # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
    left, right = (
        df.toDF(*df.columns).groupBy(*block_keys, "turn") for df in (replicated, salted)
    )
    return left.cogroup(right)


def top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    """Collect the top ``k`` distinct hits per ``query_id`` into a sorted ``nearest`` array.

    Hits are ordered by ``distance``, with ties broken by ``neighbour_id``.
    """
    window = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    top_hits = hits.withColumn("place", F.dense_rank().over(window)).where(
        F.col("place") <= k
    )
    nearest = F.sort_array(F.collect_set(F.struct("distance", "neighbour_id")))
    return top_hits.groupBy("query_id").agg(nearest.alias("nearest"))


def rank_neighbours(queries: DataFrame, k: int, skip_own: bool = True) -> DataFrame:
    """Explode the first ``k`` hits in ``nearest`` for each ``id``, adding a 1-based ``rank``."""
    hits = F.col("nearest")
    if skip_own:
        hits = F.filter(hits, lambda hit: hit["neighbour_id"] != F.col("id"))
    exploded = queries.select(
        F.col("id").alias("query_id"),
        F.posexplode(F.slice(hits, 1, k)).alias("place", "hit"),
    )
    rank = (F.col("place") + 1).alias("rank")
    return exploded.select("query_id", rank, "hit.neighbour_id", "hit.distance")
