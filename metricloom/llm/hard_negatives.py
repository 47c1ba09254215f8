"""Hard negative mining for contrastive training, with exact Kronecker-packed inner products.

Several candidates are packed into one 64-bit integer per component, each in its own bit field and
offset by a bias to make it non-negative. Multiplying that integer by the anchor's component
multiplies all fields at once, and summing over the components gives all their inner products. The
field width is derived from the Cauchy-Schwarz bound on a score, so no field overflows into the next
once the bias is removed.

Anchors are cogrouped with candidates in bounded-size tiles, in two passes: the first finds the
positives, whose scores define the score bands, and the second finds the negatives within those
bands. Each tile returns only its local top k.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricloom.functions.columns import ColumnOrName, as_column
from metricloom.llm.arrays import expand_runs, from_lists, lengths_to_offsets, find_runs
from metricloom.llm.frames import cogroup_by_block
from metricloom.session import add_package_to_worker_path
from metricloom.sources.scratch import materialize

_POSITIVES_SCHEMA = "anchor_id long, positive_id long, positive_score long"
_NEGATIVES_SCHEMA = f"{_POSITIVES_SCHEMA}, negative_id long, negative_score long"
_WORD_BITS = 64
_SCORES_PER_BATCH = 2**19


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining.

    A negative must score between ``low_percent`` and ``high_percent`` of its positive's score,
    inclusive. Lower-scoring rows give no training signal, and higher-scoring rows are often
    unlabelled positives. ``block_rows`` bounds the task size and does not affect the result.
    """

    n_positives: int = 5
    n_negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    block_rows: int = 2**13

    def band(self, positive_score: int) -> tuple[int, int]:
        """Return the minimum and maximum integer scores allowed for a negative."""
        min_score = -(-self.low_percent * positive_score // 100)
        return min_score, self.high_percent * positive_score // 100


class PackedVectors:
    """Bit-packed integer vectors for computing inner products of magnitude at most ``bound``."""

    def __init__(self, vectors: np.ndarray, bound: int):
        if bound >= 2**63:
            raise OverflowError(
                "the vectors are so long that a score may not fit 64 bits"
            )
        self._n_vectors = len(vectors)
        self._bound = np.uint64(bound)
        self._bias = np.uint64(-int(vectors.min(initial=0)))
        width = max((2 * bound).bit_length(), 1)
        self.n_fields = _WORD_BITS // width
        self._shifts = np.arange(self.n_fields, dtype=np.uint64) * np.uint64(width)
        self._mask = np.uint64(2**width - 1)

        padded = np.pad(vectors, [(0, -len(vectors) % self.n_fields), (0, 0)])
        shape = (len(padded) // self.n_fields, self.n_fields, vectors.shape[1])
        fields = (padded.astype(np.uint64) + self._bias).reshape(shape)
        self._words = (fields << self._shifts[:, None]).sum(axis=1)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Return the exact inner products, with one row per anchor.

        Intermediate sums may wrap around and borrow from the next field. These effects cancel out
        because each field's final value, its score plus the bound, fits in the field.
        """
        factors = anchors.astype(np.uint64)
        packed_ones = (np.uint64(1) << self._shifts).sum()
        corrections = (self._bound - self._bias * factors.sum(axis=1)) * packed_ones
        sums = factors @ self._words.T + corrections[:, None]
        fields = sums[:, :, None] >> self._shifts & self._mask
        return (
            (fields - self._bound)
            .view(np.int64)
            .reshape(len(anchors), -1)[:, : self._n_vectors]
        )


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Scale and floor each component, returning null if any component is null or non-finite."""
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    row_id: ColumnOrName = "vec_id",
    vector: ColumnOrName = "embedding",
    label: ColumnOrName = "label",
) -> DataFrame:
    """Mine (``anchor_id``, ``positive_id``, ``negative_id``) triplets with scores and a ``rank``.

    A row's score is the inner product of its integer ``vector`` with the anchor's. Positives are
    the top-scoring rows with the anchor's integer ``label``, excluding the anchor itself. Each is
    paired with the top-scoring rows of other labels within its score band, ranked from 1; there may
    be fewer than requested, or none. Ties go to the smaller id.

    Rows with a null id, label, vector or component are dropped. Shorter vectors are zero-padded.
    Identical vectors remain separate rows, but ids are deduplicated, keeping the smallest label and
    vector. Other columns are ignored, and empty input returns no rows. The job fails if a score
    could overflow.
    """
    add_package_to_worker_path()
    rows = materialize(_prepare_vectors(df, is_anchor, row_id, vector, label))
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    n_blocks = max(math.ceil(n_rows / mining.block_rows), 1)
    blocks = rows.drop("is_anchor").withColumn(
        "block", F.pmod(F.hash("id", F.lit(0)), n_blocks)
    )
    anchors = rows.filter(F.col("is_anchor")).select(
        rows.id.alias("query_id"), "label", "vector"
    )

    def search_tiles(queries: DataFrame, search_fn: Callable, schema: str) -> DataFrame:
        replicated = queries.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        )
        tiles = cogroup_by_block(blocks, replicated, ["block"], n_anchors)
        return tiles.applyInArrow(
            lambda block, asked: search_fn(mining, block, asked), schema
        )

    hits = search_tiles(anchors, _mine_tile_positives, _POSITIVES_SCHEMA)
    positives = (
        _best(hits, "positive", mining.n_positives, by=["anchor_id"])
        .groupBy(F.col("anchor_id").alias("query_id"))
        .agg(
            F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
        )
    )
    hits = search_tiles(
        anchors.join(positives, "query_id"), _mine_tile_negatives, _NEGATIVES_SCHEMA
    )
    return _best(
        hits, "negative", mining.n_negatives, by=["anchor_id", "positive_id"]
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _prepare_vectors(
    df: DataFrame,
    is_anchor: Column,
    row_id: ColumnOrName,
    vector: ColumnOrName,
    label: ColumnOrName,
) -> DataFrame:
    typed_df = df.select(
        as_column(row_id).cast("long").alias("id"),
        as_column(label).cast("long").alias("label"),
        as_column(vector).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    if not dict(typed_df.dtypes)["vector"].endswith("int>"):
        raise TypeError("vectors must hold whole numbers; see quantized()")
    valid_df = typed_df.dropna().filter(F.forall("vector", lambda x: x.isNotNull()))
    min_record = F.min(F.struct("label", "vector", "is_anchor")).alias("least")
    return valid_df.groupBy("id").agg(min_record).select("id", "least.*")


def _best(hits: DataFrame, role: str, k: int, by: list[str]) -> DataFrame:
    window = Window.partitionBy(by).orderBy(F.desc(f"{role}_score"), f"{role}_id")
    return hits.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _mine_tile_positives(
    mining: MiningConfig, block: pa.Table, asked: pa.Table
) -> pa.Table:
    """Find each anchor's top positives in the block, scoring only rows with the same label."""
    block = block.sort_by("id").sort_by("label")
    asked = asked.sort_by("label")
    (vectors, anchors), ids = _to_padded_matrices(block, asked), block["id"].to_numpy()
    labels = block["label"].to_numpy()
    anchor_labels = asked["label"].to_numpy()
    anchor_ids = asked["query_id"].to_numpy()
    hits = []
    for start, n_anchors in zip(*find_runs(anchor_labels)):
        anchor_slice = slice(start, start + n_anchors)
        same_label = slice(
            *(
                np.searchsorted(labels, anchor_labels[start], side)
                for side in ("left", "right")
            )
        )
        for anchor_id, scores in zip(
            anchor_ids[anchor_slice],
            _iter_anchor_scores(anchors[anchor_slice], vectors[same_label]),
        ):
            top_k = _top_k_indices(
                scores, np.flatnonzero(ids[same_label] != anchor_id), mining.n_positives
            )
            hits.append(_rows(anchor_id, ids[same_label][top_k], scores[top_k]))
    return _to_table(hits, _POSITIVES_SCHEMA)


def _mine_tile_negatives(
    mining: MiningConfig, block: pa.Table, asked: pa.Table
) -> pa.Table:
    """Find the block's top negatives within the score band of each (anchor, positive) pair."""
    block, hits = block.sort_by("id"), []
    vectors, anchors = _to_padded_matrices(block, asked)
    ids = block["id"].to_numpy()
    labels = block["label"].to_numpy()
    positive_lists = asked["positives"].combine_chunks()
    positives = np.column_stack(
        [field.to_numpy() for field in positive_lists.flatten().flatten()]
    )
    positives_by_anchor = np.split(
        positives, lengths_to_offsets(positive_lists.value_lengths().to_numpy())[1:-1]
    )
    anchor_rows = zip(
        asked["query_id"].to_numpy(), asked["label"].to_numpy(), positives_by_anchor
    )
    for (anchor_id, label, anchor_positives), scores in zip(
        anchor_rows, _iter_anchor_scores(anchors, vectors)
    ):
        is_negative = labels != label
        for positive in anchor_positives.tolist():
            min_score, max_score = mining.band(positive[1])
            candidates = np.flatnonzero(
                is_negative & (scores >= min_score) & (scores <= max_score)
            )
            top_k = _top_k_indices(scores, candidates, mining.n_negatives)
            hits.append(_rows(anchor_id, *positive, ids[top_k], scores[top_k]))
    return _to_table(hits, _NEGATIVES_SCHEMA)


def _iter_anchor_scores(
    anchors: np.ndarray, vectors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each anchor's scores against all vectors, or nothing if ``vectors`` is empty."""
    if len(vectors):
        norms = (
            np.linalg.norm(matrix, axis=1).max(initial=0)
            for matrix in (anchors, vectors)
        )
        # Add a margin for floating-point rounding error in the norms.
        packed = PackedVectors(vectors, math.ceil(math.prod(norms) * (1 + 1e-9)))
        batch_size = max(_SCORES_PER_BATCH // len(vectors), 1)
        for start in range(0, len(anchors), batch_size):
            yield from packed.scores(anchors[start : start + batch_size])


def _top_k_indices(scores: np.ndarray, indices: np.ndarray, k: int) -> np.ndarray:
    """Select the top ``k`` by score from ascending ``indices``; ties go to the lower index."""
    if len(indices) > k:
        indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, zero-padded to a common width."""
    lists = [from_lists(table["vector"]) for table in tables]
    width = max(lengths.max(initial=0) for _, lengths in lists)
    matrices = [np.zeros((len(table), width), np.int64) for table in tables]
    for matrix, (values, lengths) in zip(matrices, lists):
        matrix[expand_runs(lengths)] = values
    return matrices


def _rows(*columns: np.ndarray | int) -> np.ndarray:
    return np.array(np.broadcast_arrays(*columns))


def _to_table(hits: list[np.ndarray], schema: str) -> pa.Table:
    names = [field.split()[0] for field in schema.split(",")]
    return pa.table(
        list(np.hstack([np.empty((len(names), 0), np.int64), *hits])), names
    )


# Embeddings are quantized to this many steps per unit.
EMBEDDING_SCALE = 256


def embedding_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Mine five positives, with ten hard negatives each, for every 100th labelled embedding."""
    vector = quantize("embedding", EMBEDDING_SCALE)
    return mine_hard_negatives(embeddings, F.col("vec_id") % 100 == 0, vector=vector)
