"""Resample a corpus to target domain weights using soft domain assignments.

A document with t tokens, posteriors p and sampling rate r contributes ``r * t * p`` tokens to the
domains. Projected gradient descent finds the nonnegative rates whose totals are closest to the
targets in the least-squares sense. Residuals are weighted by the inverse of the domain overlap
matrix, so a full step is exact unless it hits a bound.

Texts are classified once, and each iteration is one distributed sum over the materialized
posteriors. Rates are recomputed from the posteriors and a small vector per previous step, so no
per-document state is rewritten or joined back.
"""

import logging
import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.columns import quoted
from metricloom.functions.draws import uniform_draw
from metricloom.functions.optimize import minimize
from metricloom.llm.arrays import (
    Words,
    to_matrix,
    map_texts,
    tokenize_whitespace,
    to_rows,
    to_struct_array,
)
from metricloom.llm.byte_pairs import BytePairTokenizer, standard_tokenizer
from metricloom.llm.frames import bounded_sample, labelled_sample, unique_column_name
from metricloom.sources.scratch import materialize

# A softmax classifier that predicts a posterior over domains for each text.

# Returns the token count of each text in a batch.
TokenCountFunction = Callable[[pa.Array], np.ndarray]

_WORD_BUCKETS = 512
_N_FEATURES = _WORD_BUCKETS + 256 + 1
_WEIGHT_PRIOR_STD = 3.0


@dataclass(frozen=True)
class DomainModel:
    """Softmax classifier with one weight column per domain, in sorted domain order."""

    domains: tuple[str, ...]
    weights: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the word count and a row of posteriors for each text in a batch."""
        words = tokenize_whitespace(texts)
        # einsum sums in a fixed order, so a text gets the same score in every batch.
        margins = np.einsum(
            "tf,df->td", _extract_features(words, len(texts)), self.weights.T.copy()
        )
        return np.bincount(words.texts, minlength=len(texts)), softmax(margins)

    def describe(
        self, text_col: str = "text", count_tokens: TokenCountFunction | None = None
    ) -> Column:
        """Return a struct column with each text's ``n_tokens`` and ``posteriors``.

        ``n_tokens`` is the word count unless ``count_tokens`` is given. Null text counts as empty.
        """

        def classify_batch(texts: pa.Array) -> pa.Array:
            n_words, posteriors = self.classify(texts)
            n_tokens = count_tokens(texts) if count_tokens else n_words
            return to_struct_array(n_tokens=n_tokens, posteriors=to_rows(posteriors))

        return map_texts(
            text_col, classify_batch, "struct<n_tokens long, posteriors array<double>>"
        )


def fit_domain_model(
    examples: DataFrame,
    domain_col: str = "domain",
    max_rows: int = 4_000,
    seed: int = 0,
    text_col: str = "text",
) -> DomainModel:
    """Fit a domain classifier on at most ``max_rows`` labelled texts, skipping null domains."""
    features = map_texts(
        text_col,
        lambda texts: to_rows(
            _extract_features(tokenize_whitespace(texts), len(texts))
        ),
        "array<double>",
    )
    featurized = examples.dropna(subset=domain_col).select(
        F.xxhash64(text_col).alias("key"),
        F.col(domain_col).cast("string").alias("domain"),
        features.cast("array<float>").alias("features"),
    )
    sample = bounded_sample(materialize(featurized), "key", max_rows, seed).toArrow()
    domains, labels = np.unique(sample["domain"].to_numpy(), return_inverse=True)
    matrix = to_matrix(sample["features"], _N_FEATURES).astype(np.float64)
    return DomainModel(
        tuple(domains), fit_softmax(matrix, labels, len(domains), _WEIGHT_PRIOR_STD)
    )


def _extract_features(words: Words, n_texts: int) -> np.ndarray:
    """Return square-root relative frequencies of hashed words and word-final bytes, plus a bias."""
    buckets = (words.hashes() % _WORD_BUCKETS).astype(np.int64)
    suffix_buckets = (
        words.data[words.starts + words.lengths - 1].astype(np.int64) + _WORD_BUCKETS
    )
    row_offsets = words.texts * _N_FEATURES
    flat_indices = np.concatenate([row_offsets + buckets, row_offsets + suffix_buckets])
    counts = np.bincount(flat_indices, minlength=n_texts * _N_FEATURES).reshape(
        n_texts, _N_FEATURES
    )
    features = np.sqrt(2 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    features[:, -1] = 1
    return features


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert margins to probabilities with a row-wise softmax."""
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)


def fit_softmax(
    features: np.ndarray, labels: np.ndarray, n_classes: int, prior_std: float
) -> np.ndarray:
    """Fit softmax regression with a Gaussian weight prior, returning a weight column per class."""
    one_hot = np.eye(n_classes)[labels]
    shape = (features.shape[1], n_classes)

    def loss_and_gradient(flat_weights: np.ndarray) -> tuple[float, np.ndarray]:
        probs = softmax(features @ flat_weights.reshape(shape))
        loss = -np.log((probs * one_hot).sum(axis=1) + np.finfo(float).tiny).sum()
        gradient = ((probs - one_hot).T @ features).T.ravel()
        return (
            loss + flat_weights @ flat_weights / (2 * prior_std**2),
            gradient + flat_weights / prior_std**2,
        )

    initial_weights = np.zeros(shape).ravel()
    return minimize(
        loss_and_gradient, initial_weights, tolerance=1e-5, max_steps=100
    ).reshape(shape)


# Resample a corpus to target domain weights using soft domain assignments.

logger = logging.getLogger(__name__)

MAX_DOMAIN_EXAMPLES = 4_000

# High-quality text has one domain per language. The target mix upweights the smaller languages and
# downsamples low-quality text.
LOW_QUALITY = "low_quality"
TARGET_WEIGHTS = {"en": 0.45, "de": 0.19, "fr": 0.19, "es": 0.14, LOW_QUALITY: 0.03}

# Regularizes the overlap matrix so that domains the classifier confuses are not forced apart.
_RIDGE = 1e-6


@dataclass(frozen=True)
class ClassifiedCorpus:
    """Materialized documents. ``membership`` names the struct of ``n_tokens`` and ``posteriors``."""

    rows: DataFrame
    membership: str
    domains: tuple[str, ...]


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, stored as gradient steps, with target and expected tokens by domain."""

    start_rate: float
    max_rate: float
    wanted: np.ndarray
    expected: np.ndarray
    steps: tuple[np.ndarray, ...] = ()

    @property
    def miss(self) -> float:
        """The maximum absolute error in a domain's token count, relative to the total target."""
        return float(
            np.abs(self.expected - self.wanted).max(initial=0)
            / max(self.wanted.sum(), 1)
        )

    def replay(self, posteriors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply all steps and return each row's sampling rate and Nesterov lookahead point."""
        rates = lookahead = np.full(
            len(posteriors), min(self.start_rate, self.max_rate), float
        )
        for i, step in enumerate(self.steps):
            new_rates = np.clip(
                lookahead - (posteriors * step).sum(axis=1), 0, self.max_rate
            )
            rates, lookahead = new_rates, new_rates + i / (i + 3) * (new_rates - rates)
        return rates, lookahead


def classify(
    docs: DataFrame,
    model: DomainModel,
    tokens: str | TokenCountFunction | None = None,
    keep_text: bool = True,
    text_col: str = "text",
) -> ClassifiedCorpus:
    """Compute each row's domain posteriors from its untruncated text and materialize the result.

    ``tokens`` is a token-counting function or the name of a token count column, where null is
    treated as 0. Word counts are used by default. Set ``keep_text=False`` to avoid storing the text
    when only the sampling rates are needed.
    """
    if isinstance(tokens, str):
        token_count = F.coalesce(quoted(tokens), F.lit(0)).cast("long")
        membership = model.describe(text_col).withField("n_tokens", token_count)
    else:
        membership = model.describe(text_col, tokens)
    membership_col = unique_column_name(docs, "membership")
    classified = docs.withColumn(membership_col, membership)
    return ClassifiedCorpus(
        materialize(classified if keep_text else classified.drop(text_col)),
        membership_col,
        model.domains,
    )


def fit_mixture(
    corpus: ClassifiedCorpus,
    weights: Mapping[str, float],
    size: float = 1.0,
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    max_steps: float = math.inf,
) -> Mixture:
    """Fit sampling rates that yield ``size`` times the corpus's tokens, split by ``weights``.

    A domain without a weight keeps its current share; set its weight to 0 to drop it. The others
    split the remainder in proportion to their weights, and weights of unknown domains are ignored.
    Gradient descent stops when the targets are met within ``tolerance``, or when it stalls because
    they are infeasible. The result's ``miss`` reports the remaining error. Sampling rates and the
    number of steps are unbounded by default.
    """
    if min([size, max_rate, *weights.values()]) < 0 or tolerance <= 0:
        raise ValueError(
            "weights, size and max_rate must not be negative, and tolerance not 0"
        )
    memberships = corpus.rows.select(f"{corpus.membership}.*")
    n_domains = len(corpus.domains)
    overlap = _sum_tokens_by_domain(
        memberships, n_domains, n_domains, lambda posteriors: posteriors.T
    )
    n_tokens = overlap.sum()
    domain_tokens = overlap.sum(axis=0)
    has_weight = np.array([domain in weights for domain in corpus.domains], bool)
    domain_weights = np.array([weights.get(domain, 0.0) for domain in corpus.domains])
    allocated_tokens = (
        domain_tokens[has_weight].sum() * domain_weights / (domain_weights.sum() or 1)
    )
    lookahead = min(size, max_rate) * domain_tokens
    mixture = Mixture(
        size,
        max_rate,
        size * np.where(has_weight, allocated_tokens, domain_tokens),
        lookahead,
    )

    overlap += _RIDGE * n_tokens * np.eye(n_domains)
    while mixture.miss > tolerance and len(mixture.steps) < max_steps:
        step = np.linalg.solve(overlap, lookahead - mixture.wanted)
        mixture, prev_expected = (
            replace(mixture, steps=(*mixture.steps, step)),
            mixture.expected,
        )
        expected, lookahead = _sum_tokens_by_domain(
            memberships, n_domains, 2, mixture.replay
        )
        mixture = replace(mixture, expected=expected)
        if np.abs(expected - prev_expected).max() <= tolerance * size * n_tokens / 100:
            break
    if mixture.miss > tolerance:
        logger.warning(
            "%s get %s tokens, not %s", corpus.domains, mixture.expected, mixture.wanted
        )
    return mixture


def with_sampling_rates(
    corpus: ClassifiedCorpus, mixture: Mixture, seed: int = 0, id_col: str = "doc_id"
) -> DataFrame:
    """Add ``n_tokens``, ``posteriors`` by domain, the ``rate`` and the sampled ``n_copies``.

    ``n_copies`` is the rate rounded stochastically using the seed and id, so rows with equal or
    null ids share a random draw. A null or empty text has no tokens but still gets a rate. Every
    row also includes the mixture's ``target_miss``.
    """
    membership = F.col(corpus.membership)
    domain_names = F.array(*map(F.lit, corpus.domains)).cast("array<string>")
    rate = _sampling_rate(corpus, mixture)
    new_columns = {
        "n_tokens": membership["n_tokens"],
        "posteriors": F.map_from_arrays(domain_names, membership["posteriors"]),
        "rate": rate,
        "n_copies": _copies(rate, seed, id_col),
        "target_miss": F.lit(mixture.miss),
    }
    return corpus.rows.withColumns(new_columns).drop(corpus.membership)


def resample_corpus(
    corpus: ClassifiedCorpus, mixture: Mixture, seed: int = 0, id_col: str = "doc_id"
) -> DataFrame:
    """Repeat each row, unchanged, ``n_copies`` times as sampled by :func:`with_sampling_rates`."""
    columns = [
        quoted(name) for name in corpus.rows.columns if name != corpus.membership
    ]
    copies = F.array_repeat(
        F.lit(0), _copies(_sampling_rate(corpus, mixture), seed, id_col)
    )
    return corpus.rows.select(
        *columns, F.explode(copies).alias(corpus.membership)
    ).select(columns)


def _sampling_rate(corpus: ClassifiedCorpus, mixture: Mixture) -> Column:
    n_domains = len(corpus.domains)

    def compute_rates(posteriors: pa.Array) -> pa.Array:
        return pa.array(mixture.replay(to_matrix(posteriors, n_domains))[0])

    return F.arrow_udf(compute_rates, "double")(F.col(corpus.membership)["posteriors"])


def _copies(rate: Column, seed: int, id_col: str) -> Column:
    return F.floor(rate + uniform_draw(F.lit("mixture"), F.lit(seed), id_col)).cast(
        "int"
    )


def _sum_tokens_by_domain(
    memberships: DataFrame, n_domains: int, n_factors: int, factor_fn: Callable
) -> np.ndarray:
    """Sum tokens per domain, once for each row of multipliers from ``factor_fn(posteriors)``."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posteriors = to_matrix(batch["posteriors"], n_domains)
            sums = (
                np.array(factor_fn(posteriors)) * batch["n_tokens"].to_numpy()
            ) @ posteriors
            yield pa.record_batch([to_rows(sums.reshape(1, sums.size))], ["sums"])

    if not n_domains:
        return np.zeros((n_factors, 0))
    partial_sums = memberships.mapInArrow(compute_partial_sums, "sums array<double>")
    sum_exprs = [F.sum(F.col("sums")[i]) for i in range(n_factors * n_domains)]
    totals = partial_sums.agg(
        *(F.coalesce(expr, F.lit(0.0)) for expr in sum_exprs)
    ).first()
    return np.reshape(totals, (n_factors, n_domains))


def classify_by_language_and_quality(
    docs: DataFrame,
    labels: DataFrame,
    tokenizer: BytePairTokenizer,
    keep_text: bool = True,
) -> ClassifiedCorpus:
    """Train on quality-labelled documents, then classify all documents and count their tokens."""
    quality_labels = labels.select("doc_id", "quality").dropna()
    domain = (
        F.when(F.col("quality") == 0, LOW_QUALITY)
        .otherwise(F.col("lang"))
        .alias("domain")
    )
    domain_labels = (
        quality_labels.join(docs.select("doc_id", "lang"), "doc_id")
        .select("doc_id", domain)
        .dropna()
    )
    examples = labelled_sample(docs, domain_labels, MAX_DOMAIN_EXAMPLES)
    model = fit_domain_model(examples, max_rows=MAX_DOMAIN_EXAMPLES)
    return classify(docs, model, tokenizer.counter(), keep_text)


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's domain posteriors, sampling rate and copy count for the target mix."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    input_docs = docs.select("doc_id", "source", "lang", "text")
    corpus = classify_by_language_and_quality(
        input_docs, labels, standard_tokenizer(spark), keep_text=False
    )
    return with_sampling_rates(corpus, fit_mixture(corpus, TARGET_WEIGHTS)).drop("lang")
