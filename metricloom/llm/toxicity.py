"""Score text toxicity with a classifier chain.

Each category has a logistic regression model whose features are a text's terms (words and stems,
occurring once or repeatedly) and the probabilities of the preceding categories. Training uses
out-of-fold probabilities, so later classifiers learn how reliable the earlier ones are.

Spark draws the training sample, counts its terms and selects the vocabulary. Only the sample's
in-vocabulary terms are collected to the driver to fit the weights. Scoring is a single pass over
the full texts, without a shuffle.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.optimize import minimize
from metricloom.llm.arrays import (
    expand_runs,
    from_lists,
    map_texts,
    tokenize_alphanumeric,
    find_runs,
    sigmoid,
    to_list_array,
    to_rows,
)
from metricloom.llm.frames import bounded_sample, labelled_sample
from metricloom.sources.scratch import materialize

# Logistic regression on the sparse term features of the bounded training sample.


@dataclass(frozen=True)
class Presence:
    """Sparse binary matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    n_rows: int
    n_columns: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, weights[self.columns], self.n_rows)

    def column_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the column sums, with rows weighted by ``weights``."""
        return np.bincount(self.columns, weights[self.rows], self.n_columns)

    def with_columns(self, mask: np.ndarray) -> "Presence":
        """Return the submatrix of columns selected by the boolean ``mask``."""
        entry_mask = mask[self.columns]
        new_indices = np.cumsum(mask) - 1
        return Presence(
            self.rows[entry_mask],
            new_indices[self.columns[entry_mask]],
            self.n_rows,
            int(mask.sum()),
        )


def fit_logistic(
    sparse: Presence,
    dense: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
    prior_std: np.ndarray,
) -> np.ndarray:
    """Fit on the rows in ``train_mask`` and return the sparse weights followed by the dense ones.

    ``prior_std`` is the standard deviation of each weight's normal prior.
    """
    n_sparse = sparse.n_columns

    def loss_and_gradient(scaled_weights: np.ndarray) -> tuple[float, np.ndarray]:
        weights = scaled_weights * prior_std
        logits = sparse.times(weights[:n_sparse]) + dense @ weights[n_sparse:]
        errors = train_mask * (sigmoid(logits) - labels)
        gradient = np.concatenate([sparse.column_sums(errors), errors @ dense])
        loss = (train_mask * (np.logaddexp(0, logits) - labels * logits)).sum()
        return (
            loss + scaled_weights @ scaled_weights / 2,
            gradient * prior_std + scaled_weights,
        )

    return (
        minimize(
            loss_and_gradient, np.zeros(len(prior_std)), tolerance=1e-5, max_steps=200
        )
        * prior_std
    )


# Toxicity scoring with a classifier chain.

STEM_BYTES = (4, 5, 6, 7)

# Seed words used to assign categories to texts already labelled toxic.
CATEGORY_SEEDS = {
    "insult": ("dumb", "fool", "idiot", "imbecile", "jerk", "loser", "moron", "stupid"),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
    ),
}

# Minimum likelihood-ratio statistics for a term to be collected, and then included in a model.
_SHORTLIST_SCORE_THRESHOLD = 6.0
_MODEL_SCORE_THRESHOLD = 10.83
# A term must also be this many times more frequent in the category, which excludes common words.
_MIN_LIFT = 3
_DENSE_PRIOR_STD = 10.0
_FILTER_SIZE = 2**20


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category weights for the sorted ``vocabulary``, an intercept and preceding categories."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    links: tuple[np.ndarray, ...]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return predicted probabilities with one row per text and one column per category."""
        terms = _build_presence_matrix(
            *_extract_term_hashes(texts, self.vocabulary), len(texts), self.vocabulary
        )
        dense_features = np.ones((len(texts), 1))
        for weights in self.links:
            dense_features = np.column_stack(
                [dense_features, _predict(weights, terms, dense_features)]
            )
        return dense_features[:, 1:]


def label_by_seed_words(
    examples: DataFrame,
    toxic: str = "toxic",
    seeds: Mapping[str, Sequence[str]] = CATEGORY_SEEDS,
    text: str = "text",
) -> DataFrame:
    """Add a label per category, true for toxic texts that contain any of its seed words."""

    def contains_any(words: Sequence[str]) -> Column:
        return F.lower(text).rlike(rf"(?U)\b(?:{'|'.join(map(re.escape, words))})\b")

    is_toxic = F.col(toxic).cast("boolean")
    return examples.withColumns(
        {name: is_toxic & contains_any(words) for name, words in seeds.items()}
    )


def fit_classifier_chain(
    examples: DataFrame,
    categories: Sequence[str],
    max_rows: int = 20_000,
    folds: int = 4,
    seed: int = 0,
    text: str = "text",
) -> ClassifierChain:
    """Fit one classifier per category, in order, on at most ``max_rows`` labelled texts.

    ``categories`` names boolean or 0/1 columns. A null label excludes the row from that classifier
    only. Identical texts share a fold. A classifier with no positive examples flags nothing. The
    vocabulary contains every sampled term that is significantly overrepresented in some category.
    """
    labels = F.array(
        *(F.col(name).cast("boolean").cast("double") for name in categories)
    )
    features_df = examples.select(
        F.xxhash64(F.lit(seed), text).alias("key"),
        labels.alias("labels"),
        map_texts(text, _extract_term_lists, "array<int>").alias("terms"),
    )
    materialized_df = materialize(features_df)
    sample_keys = F.broadcast(
        bounded_sample(materialized_df.select("key"), "key", max_rows, seed)
    )
    vocabulary = _select_candidate_terms(
        materialized_df.join(sample_keys, "key", "left_semi"), len(categories)
    )

    def to_vocab_indices(term_lists: pa.Array) -> pa.Array:
        hashes, lengths = from_lists(term_lists)
        matrix = _build_presence_matrix(
            expand_runs(lengths)[0], hashes, len(term_lists), vocabulary
        )
        return to_list_array(
            matrix.columns.astype(np.int32),
            np.bincount(matrix.rows, None, len(term_lists)),
        )

    indexed_df = materialized_df.withColumn(
        "terms", F.arrow_udf(to_vocab_indices, "array<int>")("terms")
    )
    sample = bounded_sample(indexed_df, "key", max_rows, seed).toArrow()
    columns, lengths = from_lists(sample["terms"])
    terms = Presence(expand_runs(lengths)[0], columns, len(sample), len(vocabulary))
    label_matrix = from_lists(sample["labels"])[0].reshape(len(sample), len(categories))
    fold_ids = sample["key"].to_numpy() % folds
    chain_weights = []
    dense_features = np.ones((len(sample), 1))
    for category_labels in label_matrix.T:
        chain_weights.append(_fit_classifier(terms, dense_features, category_labels))
        if len(chain_weights) < len(categories):
            dense_features = np.column_stack(
                [
                    dense_features,
                    predict_out_of_fold(
                        terms, dense_features, category_labels, fold_ids
                    ),
                ]
            )
    return ClassifierChain(tuple(categories), vocabulary, tuple(chain_weights))


def fit_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> ClassifierChain:
    """Fit a chain of the seed-word categories followed by 'toxic', given only 'toxic' labels."""
    valid_labels = labels.select(doc_id, "toxic").dropna()
    sample = labelled_sample(docs, valid_labels, max_rows, seed, doc_id, text)
    examples = label_by_seed_words(sample, text=text)
    return fit_classifier_chain(
        examples, [*CATEGORY_SEEDS, "toxic"], max_rows, seed=seed, text=text
    )


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Add ``p_<category>`` columns and an ``is_toxic`` flag, true if any exceeds ``threshold``.

    Each row is scored independently on its full text, so duplicate rows get the same scores. Null
    text is scored as an empty string. A probability equal to the threshold is not flagged.
    """
    scores = _scores(chain, text)
    score_cols = {f"p_{name}": scores[i] for i, name in enumerate(chain.categories)}
    return docs.withColumns(score_cols | {"is_toxic": F.array_max(scores) > threshold})


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5, text: str = "text"
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` would flag, leaving the schema unchanged."""
    return docs.filter(F.array_max(_scores(chain, text)) <= threshold)


def predict_out_of_fold(
    terms: Presence,
    dense_features: np.ndarray,
    labels: np.ndarray,
    fold_ids: np.ndarray,
) -> np.ndarray:
    """Predict each row's probability with a classifier fitted without that row's fold."""
    probabilities = np.zeros(len(labels))
    for held_out in (fold_ids == fold_id for fold_id in np.unique(fold_ids)):
        weights = _fit_classifier(
            terms, dense_features, np.where(held_out, np.nan, labels)
        )
        probabilities[held_out] = _predict(weights, terms, dense_features)[held_out]
    return probabilities


def _scores(chain: ClassifierChain, text: str) -> Column:
    return map_texts(
        text, lambda texts: to_rows(chain.probabilities(texts)), "array<double>"
    )


def _extract_term_hashes(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct term's text index and 32-bit hash, prefiltered by ``vocabulary`` if set.

    Words and stems have even hashes. If one repeats within a text, ``hash + 1`` is also a term.
    """
    words = tokenize_alphanumeric(texts)
    variants = [words, *(words.stems(size) for size in STEM_BYTES)]
    pairs = np.concatenate(
        [v.texts << 32 | v.hashes().view(np.int64) & 0xFFFFFFFE for v in variants]
    )
    if vocabulary is not None:
        # Prefilter on the low hash bits to shrink the sort. A few false positives remain.
        hash_filter = np.zeros(_FILTER_SIZE, bool)
        hash_filter[vocabulary & _FILTER_SIZE - 2] = True
        pairs = pairs[hash_filter[pairs & _FILTER_SIZE - 1]]
    pairs.sort()
    starts, counts = find_runs(pairs)
    terms = np.sort(np.append(pairs[starts], pairs[starts[counts > 1]] + 1))
    return terms >> 32, terms.astype(np.int32)


def _extract_term_lists(texts: pa.Array) -> pa.Array:
    rows, hashes = _extract_term_hashes(texts)
    return to_list_array(hashes, np.bincount(rows, minlength=len(texts)))


def _build_presence_matrix(
    rows: np.ndarray, hashes: np.ndarray, n_rows: int, vocabulary: np.ndarray
) -> Presence:
    """Build a binary document-term matrix over the sorted ``vocabulary``."""
    columns = np.searchsorted(vocabulary, hashes)
    in_vocabulary = np.append(vocabulary, 2**32)[columns] == hashes
    return Presence(
        rows[in_vocabulary], columns[in_vocabulary], n_rows, len(vocabulary)
    )


def _select_candidate_terms(examples: DataFrame, n_categories: int) -> np.ndarray:
    """Return the sorted terms that are significantly overrepresented in at least one category."""
    labels = [F.col("labels")[i] for i in range(n_categories)]
    base_rates = examples.agg(*map(F.avg, labels)).first()
    llr_scores = [F.lit(0.0), F.lit(0.0)]
    for i, rate in enumerate(base_rates):
        if rate and rate < 1:
            n = F.count(f"label{i}")
            n_positive = F.sum(f"label{i}")
            llr = _log_likelihood_term(n_positive, n * rate) + _log_likelihood_term(
                n - n_positive, n * (1 - rate)
            )
            has_min_lift = n_positive / rate >= _MIN_LIFT * (n - n_positive) / (
                1 - rate
            )
            llr_scores.append(F.when(has_min_lift, 2 * llr))
    label_cols = (label.alias(f"label{i}") for i, label in enumerate(labels))
    occurrences = examples.select(F.explode("terms").alias("term"), *label_cols)
    scored_terms = occurrences.groupBy("term").agg(
        F.greatest(*llr_scores).alias("evidence")
    )
    candidates = scored_terms.filter(F.col("evidence") >= _SHORTLIST_SCORE_THRESHOLD)
    return np.sort(candidates.select("term").toArrow()["term"].to_numpy())


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def _fit_classifier(
    terms: Presence, dense_features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Fit on rows with non-NaN labels. Terms with higher likelihood ratios are regularized less."""
    train_mask = ~np.isnan(labels)
    positive, negative = labels == 1, labels == 0
    observed = np.array([terms.column_sums(positive), terms.column_sums(negative)])
    class_priors = np.array([[positive.sum()], [negative.sum()]]) / max(
        train_mask.sum(), 1
    )
    expected = observed.sum(axis=0) * class_priors
    ratios = np.divide(
        observed, expected, out=np.ones(observed.shape), where=observed > 0
    )
    llr_scores = 2 * (observed * np.log(ratios)).sum(axis=0)
    term_mask = (llr_scores >= _MODEL_SCORE_THRESHOLD) & (
        observed[0] * class_priors[1] >= _MIN_LIFT * observed[1] * class_priors[0]
    )

    prior_std = np.append(
        np.sqrt(llr_scores[term_mask] / _MODEL_SCORE_THRESHOLD),
        [_DENSE_PRIOR_STD] * dense_features.shape[1],
    )
    weights = np.zeros(terms.n_columns + dense_features.shape[1])
    feature_mask = np.append(term_mask, [True] * dense_features.shape[1])
    weights[feature_mask] = fit_logistic(
        terms.with_columns(term_mask), dense_features, positive, train_mask, prior_std
    )
    return weights


def _predict(
    weights: np.ndarray, terms: Presence, dense_features: np.ndarray
) -> np.ndarray:
    n_sparse = terms.n_columns
    return sigmoid(
        terms.times(weights[:n_sparse])
        + (dense_features * weights[n_sparse:]).sum(axis=1)
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-category toxicity probabilities and ``is_toxic`` flag."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    chain = fit_from_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, chain).drop("text")
