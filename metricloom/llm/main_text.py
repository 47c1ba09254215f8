"""Extract the main text of web pages with boosted trees over their DOM nodes.

The model predicts the log odds that a node contains main text, given that its parent does. Features
cover subtree density, depth, comparisons with siblings, and the learned log odds of tag and
attribute tokens. Decoding makes the predictions consistent: a node is kept only if its parent is,
so dropping a sidebar drops its paragraphs, and an element is kept only if some of its content is.

Training needs no manual labels or rules. Words from a sample of the pages are used to generate
thousands of random layouts with known main text. Real pages can be used instead when their
ground-truth main text is available.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.llm.arrays import (
    to_matrix,
    map_texts,
    mix64,
    sigmoid,
    text_batch_slices,
    to_rows,
    whole_text,
)
from metricloom.llm.dom import Forest, parse_html
from metricloom.llm.frames import bounded_sample
from metricloom.llm.layouts import SyntheticPageBuilder
from metricloom.session import add_package_to_worker_path
from metricloom.sources.scratch import materialize

# Gradient-boosted trees, fitted on a bounded sample and stored as arrays for scoring on executors.
#
# Feature matrices have shape (n_features, n_examples).

_N_BINS = 32
_LEAF_PENALTY = 1.0
# Examples with residuals within this tolerance are excluded from split finding.
_CONVERGENCE_TOLERANCE = 0.005


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees in 1-based heap order: node n has children 2n and 2n + 1."""

    split_features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log odds of each example."""
        n_leaves = self.leaves.shape[1]
        example_indices = np.arange(features.shape[1])
        total = np.zeros(len(example_indices))
        for splits, thresholds, leaves in zip(
            self.split_features, self.thresholds, self.leaves
        ):
            node = np.ones(len(example_indices), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                values = features.take(
                    splits[node] * len(example_indices) + example_indices
                )
                node = 2 * node + (values > thresholds[node])
            total += leaves[node - n_leaves]
        return total


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 6,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees that minimise logistic loss, using Newton steps and histogram-based splits."""
    n_leaves = 2**depth
    example_indices = np.arange(len(labels))
    split_features = np.zeros((n_trees, n_leaves), np.int64)
    thresholds, leaves = np.zeros((2, n_trees, n_leaves))
    if not len(labels):
        return BoostedTrees(split_features, thresholds, leaves)

    edges = np.quantile(
        features, np.arange(_N_BINS) / (_N_BINS - 1), axis=1, method="lower"
    ).T
    edges[:, -1] = np.inf
    bins = np.array([np.searchsorted(*pair) for pair in zip(edges, features)], np.uint8)
    margins = np.zeros(len(labels))
    for tree in range(n_trees):
        probs = sigmoid(margins)
        grad_stats = (labels - probs, probs * (1 - probs))
        node = np.zeros(len(labels), np.int64)
        active = np.flatnonzero(np.abs(grad_stats[0]) > _CONVERGENCE_TOLERANCE)
        active_bins = bins[:, active].copy()
        active_stats = tuple(stat[active] for stat in grad_stats)
        for width in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                active_bins, node[active], width, active_stats
            )
            split_features[tree, width : 2 * width] = feature
            thresholds[tree, width : 2 * width] = edges[feature, split_bin]
            node = 2 * node + (bins[feature[node], example_indices] > split_bin[node])
        neg_grad, hess = (np.bincount(node, stat, n_leaves) for stat in grad_stats)
        leaves[tree] = learning_rate * neg_grad / (hess + _LEAF_PENALTY)
        margins += leaves[tree, node]
    return BoostedTrees(split_features, thresholds, leaves)


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    grad_stats: tuple[np.ndarray, np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    gains, offsets = [], node * _N_BINS
    for feature_bins in bins:
        histograms = [
            np.bincount(offsets + feature_bins, stat, n_nodes * _N_BINS)
            for stat in grad_stats
        ]
        left = np.reshape(histograms, (2, n_nodes, _N_BINS)).cumsum(axis=2)
        right = left[:, :, -1:] - left
        gains.append(
            sum(
                neg_grad**2 / (hess + _LEAF_PENALTY) for neg_grad, hess in (left, right)
            )
        )
    return np.divmod(np.concatenate(gains, axis=1).argmax(axis=1), _N_BINS)


# Extract the main text of web pages with boosted trees over their DOM nodes.

BLOCK_SEPARATOR = "\n\n"

_TRAINING_PAGES_SCHEMA = "key long, html string, known string"
_EXAMPLES_SCHEMA = "key long, label boolean, features array<float>"
# Rarer tokens are out of vocabulary, so the trees also learn to handle unknown tokens.
_MIN_TOKEN_COUNT = 8
# An element's only text node shares its label, so such nodes are downsampled by this factor.
_LONE_TEXTS = 8


@dataclass(frozen=True)
class MainTextExtractor:
    """Fitted trees and, for each markup token, the log odds that a node with it is kept."""

    token_odds: Mapping[str, float]
    trees: BoostedTrees


def fit_extractor(
    pages: DataFrame,
    known_text: str | None = None,
    max_pages: int = 1_000,
    n_layouts: int = 3_000,
    max_nodes: int = 60_000,
    seed: int = 0,
    html_col: str = "html",
) -> MainTextExtractor:
    """Fit an extractor on at most ``max_nodes`` nodes from ``n_layouts`` synthetic pages.

    Synthetic pages use words from at most ``max_pages`` real ones. If ``known_text`` names a column
    of ground-truth main text, train directly on the real pages where it is not null. A model fitted
    on no pages extracts no text.
    """
    add_package_to_worker_path()
    ground_truth = F.col(known_text) if known_text else F.lit("")
    valid_pages = pages.select(
        whole_text(html_col).alias("html"), ground_truth.alias("known")
    )
    valid_pages = valid_pages.filter((F.col("html") != "") & F.col("known").isNotNull())
    # Deduplicate by hash so that duplicate pages neither dominate the sample nor skew a task.
    hashed_pages = valid_pages.withColumn("key", F.xxhash64("html", "known"))
    page_keys = bounded_sample(
        materialize(hashed_pages.select("key").distinct()), "key", max_pages, seed
    )
    training_pages = materialize(
        hashed_pages.join(F.broadcast(page_keys), "key").distinct()
    )
    if not known_text:
        training_pages = materialize(
            _generate_synthetic_pages(training_pages, n_layouts, seed)
        )
    token_odds = _fit_token_log_odds(training_pages)

    def to_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for forest, nodes, labels, node_keys in _iter_training_batches(batches):
            features = to_rows(forest.features(token_odds)[:, nodes].T)
            yield pa.record_batch(
                {"key": node_keys, "label": labels, "features": features}
            )

    examples = materialize(training_pages.mapInArrow(to_examples, _EXAMPLES_SCHEMA))
    sampled_keys = F.broadcast(
        bounded_sample(examples.select("key"), "key", max_nodes, seed)
    )
    sample = examples.join(sampled_keys, "key", "left_semi").toArrow().sort_by("key")
    features = to_matrix(sample["features"], len(Forest([""]).features({})))
    return MainTextExtractor(
        token_odds, fit_boosted_trees(features.T.copy(), sample["label"].to_numpy())
    )


def extract_main_text(
    pages: DataFrame, model: MainTextExtractor, html_col: str = "html"
) -> DataFrame:
    """Add ``text`` and ``n_chars`` columns in a single pass over whole pages, without a shuffle.

    The text consists of the kept blocks in page order, joined by two newlines. It is empty if the
    HTML is null or has no main text. Each row is processed independently regardless of its length,
    so duplicate rows get identical results.
    """
    text = map_texts(
        html_col,
        lambda batch: extract_main_text_batch(batch.to_pylist(), model),
        "string",
    )
    return pages.withColumns({"text": text, "n_chars": F.length(text).cast("long")})


def extract_main_text_batch(pages: list[str], model: MainTextExtractor) -> pa.Array:
    """Extract the main text of each page in a batch."""
    forest = Forest(pages)
    margins = model.trees.margins(forest.features(model.token_odds))
    keep_mask = (decode(forest, margins) & (forest.chars > 0)).tolist()
    spans = pairwise([*forest.roots.tolist(), len(keep_mask)])
    texts = [
        BLOCK_SEPARATOR.join(compress(forest.texts[start:end], keep_mask[start:end]))
        for start, end in spans
    ]
    return pa.array(texts, pa.string())


def decode(forest: Forest, margins: np.ndarray) -> np.ndarray:
    """Return a mask of nodes to keep, each with a kept parent and, unless it is text, a kept child.

    The bottom-up pass penalises an element whose children all score negatively by adding its best
    child's log odds. The top-down pass keeps a kept element's positive-scoring children, falling
    back to its best child. A score of zero counts as negative, and ties go to the first child.
    """
    scores = np.where(forest.below(forest.chars) > 0, margins, -np.inf)
    best_child_scores = np.where(forest.chars > 0, 0, -np.inf)
    for nodes in [*reversed(forest.levels), forest.roots]:
        scores[nodes] += np.minimum(best_child_scores[nodes], 0)
        np.maximum.at(best_child_scores, forest.parent[nodes], scores[nodes])
    is_best_child = (forest.best_sibling(scores) == np.arange(len(scores))) & (
        forest.depth > 0
    )
    return forest.above((scores <= 0) & ~is_best_child) == 0


def _generate_synthetic_pages(pages: DataFrame, n_layouts: int, seed: int) -> DataFrame:
    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html, keys in zip(batch["html"].to_pylist(), batch["keys"].to_pylist()):
                words = " ".join(node.text for node in parse_html(html)).split()
                builders = [SyntheticPageBuilder(words, key) for key in keys]
                synthetic_html = [builder.page() for builder in builders]
                ground_truth = [
                    BLOCK_SEPARATOR.join(builder.main_blocks) for builder in builders
                ]
                yield pa.record_batch(
                    {"key": keys, "html": synthetic_html, "known": ground_truth}
                )

    layout_indices = F.sequence(F.lit(1), F.lit(-(-n_layouts // max(pages.count(), 1))))
    keys = F.transform(
        layout_indices, lambda index: F.xxhash64(F.lit(seed), "key", index)
    )
    repartitioned = pages.repartition(
        pages.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned.select("html", keys.alias("keys")).mapInArrow(
        generate_pages, _TRAINING_PAGES_SCHEMA
    )


def _fit_token_log_odds(training_pages: DataFrame) -> dict[str, float]:
    def extract_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for forest, nodes, labels, _ in _iter_training_batches(batches):
            yield pa.record_batch(
                {"tokens": list(map(forest.tokens, nodes)), "label": labels}
            )

    node_tokens = training_pages.mapInArrow(
        extract_tokens, "tokens array<string>, label boolean"
    )
    log_odds = F.log((F.count_if("label") + 1) / (F.count_if(~F.col("label")) + 1))
    by_token = node_tokens.select(F.explode("tokens").alias("token"), "label").groupBy(
        "token"
    )
    frequent_tokens = by_token.agg(
        F.when(F.count("*") >= _MIN_TOKEN_COUNT, log_odds).alias("odds")
    ).dropna()
    return dict(frequent_tokens.collect())


def _iter_training_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield (forest, nodes, labels, keys) per batch, using roots and children of kept nodes."""
    for pages in (
        batch[rows] for batch in batches for rows in text_batch_slices(batch["html"])
    ):
        forest = Forest(pages["html"].to_pylist())
        blocks = [
            set(text.split(BLOCK_SEPARATOR)) - {""}
            for text in pages["known"].to_pylist()
        ]
        is_main = [
            text in blocks[page] for text, page in zip(forest.texts, forest.page)
        ]
        labels = forest.below(np.array(is_main)) > 0
        subtree_chars = forest.below(forest.chars)
        node_offsets = np.arange(len(labels)) - forest.roots[forest.page]
        keys = mix64(pages["key"].to_numpy()[forest.page] + node_offsets).view(np.int64)
        is_sampled = (forest.chars < subtree_chars[forest.parent]) | (
            keys % _LONE_TEXTS == 0
        )
        nodes = np.flatnonzero(
            labels[forest.parent] & (subtree_chars > 0) & is_sampled
            | (node_offsets == 0)
        )
        yield forest, nodes, labels[nodes], keys[nodes]


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing menus, ads, footers and markup."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select(
        "page_id", "url", "html"
    )
    return extract_main_text(pages, fit_extractor(pages)).drop("html")
