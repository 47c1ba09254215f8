"""L2-regularized linear and logistic regression on numeric and categorical columns.

Each pass over the data is one Spark aggregation that sums the loss and its gradient, followed by a
quasi-Newton weight update. The full Hessian is never built, so categorical columns can have any
cardinality. Updates are preconditioned with the exact Hessian block for the most frequent terms and
the diagonal for the rest. A linear model takes about two passes and a logistic model about ten.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricloom.functions.columns import all_not_null, as_measure, quoted
from metricloom.functions.optimize import minimize
from metricloom.operators.ordered import with_row_number
from metricloom.operators.pinned import Pinned, materialize_summary
from metricloom.session import add_package_to_worker_path
from metricloom.sources.scratch import materialize

INTERCEPT = "(intercept)"

_COMMON_TERMS = 256
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-21


@dataclass(frozen=True)
class Model:
    """A regression model: an intercept, numeric weights and a table of categorical level weights.

    Null is treated as a separate level, and levels not seen during training have weight 0.
    ``levels`` is None if the model could not be fitted, in which case predictions are null.
    """

    categorical: Sequence[str]
    numeric: Sequence[str]
    logistic: bool
    intercept_and_slopes: Sequence[float] = ()
    levels: Pinned | None = None

    def predict(self, df: DataFrame, name: str) -> DataFrame:
        """Add predictions as column ``name``. Logistic models give the probability of label 1."""
        if self.levels is None:
            return df.withColumn(name, F.lit(None).cast("double"))
        joined, weight_cols = _join_levels(df, self.categorical, self.levels, "weight")
        score = sum(
            w * value
            for w, value in zip(self.intercept_and_slopes, _numeric_features(self))
        )
        score += sum(F.coalesce(weight_col, F.lit(0.0)) for weight_col in weight_cols)
        prediction = 1 / (1 + F.exp(-score)) if self.logistic else score
        return joined.withColumn(name, prediction).drop(*weight_cols)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the intercept and weights as a ``term, weight`` DataFrame for saving."""
        terms = pa.array([INTERCEPT, *self.numeric] if self.levels else [], pa.string())
        weights = pa.array(self.intercept_and_slopes, pa.float64())
        dense_weights = spark.createDataFrame(
            pa.table({"term": terms, "weight": weights})
        )
        return (
            dense_weights.unionByName(self.levels.rows)
            if self.levels
            else dense_weights
        )


def fit_linear(
    df: DataFrame,
    label_col: str,
    categorical: Sequence[str] = (),
    numeric: Sequence[str] = (),
    penalty: float = 1.0,
) -> Model:
    """Fit ridge regression, minimizing squared error plus ``penalty`` times the squared weights.

    The intercept is not regularized and the data is not standardized. Rows with a missing label or
    numeric feature are dropped.
    """
    return _fit(Model(categorical, numeric, logistic=False), df, label_col, penalty)


def fit_logistic(
    df: DataFrame,
    label_col: str,
    categorical: Sequence[str] = (),
    numeric: Sequence[str] = (),
    penalty: float = 1.0,
) -> Model:
    """Fit logistic regression, minimizing log loss plus ``penalty / 2`` times the squared weights.

    Otherwise behaves like :func:`fit_linear`. Labels are 0/1; no model is fitted unless both occur.
    """
    return _fit(Model(categorical, numeric, logistic=True), df, label_col, penalty)


def _fit(model: Model, df: DataFrame, label_col: str, penalty: float) -> Model:
    examples = materialize(_examples(df, label_col, model))
    (label_mean,) = examples.agg(F.sum("_labels") / F.sum("_rows")).first()
    if label_mean is None or model.logistic and not 0 < label_mean < 1:
        return model

    # Terms are indexed from 0: dense terms (intercept, numeric columns), then levels by frequency.
    n_dense = 1 + len(model.numeric)
    terms = F.explode(F.array(*map(_level, model.categorical)).cast("array<string>"))
    term_counts = (
        examples.select(terms.alias("term"), "_rows").groupBy("term").sum("_rows")
    )
    ranked = with_row_number(term_counts.toDF("term", "n"), [F.desc("n"), "term"])
    term_index = materialize_summary(
        ranked.select("term", (F.col("position") + (n_dense - 1)).alias("number"))
    )
    joined, index_cols = _join_levels(examples, model.categorical, term_index, "number")
    encoded = joined.select(
        F.array(*map(F.lit, range(n_dense)), *index_cols)
        .cast("array<long>")
        .alias("terms"),
        F.array(*_numeric_features(model), *[F.lit(1.0)] * len(index_cols)).alias(
            "values"
        ),
        "_rows",
        "_labels",
    )

    initial_weights = np.zeros(n_dense + term_index.rows.count())
    initial_weights[0] = (
        math.log(label_mean / (1 - label_mean)) if model.logistic else label_mean
    )
    loss = _Loss(materialize(encoded), model.logistic, penalty)
    weights = minimize(
        loss.with_slope,
        initial_weights,
        _TOLERANCE,
        _MAX_ITERATIONS,
        loss.rescale,
        strict=True,
    )
    weight_table = pa.table({"number": np.arange(len(weights)), "weight": weights})
    level_weights = term_index.join_to(
        df.sparkSession.createDataFrame(weight_table), ["number"]
    )
    dense_weights = weights[:n_dense].tolist()
    return replace(
        model,
        intercept_and_slopes=dense_weights,
        levels=materialize_summary(level_weights.drop("number")),
    )


def _examples(df: DataFrame, label_col: str, model: Model) -> DataFrame:
    """Aggregate rows with identical features into a row count and a label sum."""
    numeric_cols = [label_col, *model.numeric]
    valid_df = df.withColumns({c: as_measure(c) for c in numeric_cols}).filter(
        all_not_null(numeric_cols)
    )
    feature_cols = map(quoted, [*model.categorical, *model.numeric])
    examples = valid_df.groupBy(*feature_cols).agg(
        F.count("*").alias("_rows"), F.sum(label_col).alias("_labels")
    )
    return examples.filter(F.col("_rows") > 0)


def _numeric_features(model: Model) -> list[Column]:
    return [F.lit(1.0), *map(as_measure, model.numeric)]


def _level(name: str) -> Column:
    level = F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
    return F.coalesce(level, F.lit(f"{name} is null"))


def _join_levels(
    df: DataFrame, categorical: Sequence[str], levels: Pinned, column: str
) -> tuple[DataFrame, list[str]]:
    """Left-join ``column`` from ``levels`` per categorical column; also return the new names."""
    output_cols = [f"_{column}{i}" for i in range(len(categorical))]
    for name, alias in zip(categorical, output_cols):
        lookup = levels.select(F.col("term").alias("_term"), F.col(column).alias(alias))
        df = lookup.join_to(
            df.withColumn("_term", _level(name)), ["_term"], "left"
        ).drop("_term")
    return df, output_cols


class _Loss:
    """Regularized loss over materialized examples. Each evaluation updates the preconditioner."""

    def __init__(self, examples: DataFrame, logistic: bool, penalty: float):
        add_package_to_worker_path()
        self._examples = examples
        self._logistic = logistic
        self._penalty = penalty
        self._diagonal = self._block = np.empty(0)

    def with_slope(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        logistic, n_terms = self._logistic, len(weights)
        n_common = min(n_terms, _COMMON_TERMS)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.atleast_1d(
                sum(_sums(b, weights, logistic, n_common) for b in batches) + 0.0
            )
            indices = np.flatnonzero(sums)
            yield pa.record_batch({"slot": indices, "amount": sums[indices]})

        partial_sums = self._examples.mapInArrow(
            aggregate_partition, "slot long, amount double"
        )
        indices, values = partial_sums.groupBy("slot").sum("amount").toArrow().columns
        totals = np.bincount(
            indices.to_numpy(), values.to_numpy(), 1 + 2 * n_terms + n_common**2
        )
        (loss,), gradient, hessian_diag, hessian_block = np.split(
            totals, [1, 1 + n_terms, 1 + 2 * n_terms]
        )
        ridge = self._penalty * (np.arange(n_terms) > 0)
        self._diagonal = hessian_diag + ridge
        self._block = hessian_block.reshape(n_common, n_common) + np.diag(
            ridge[:n_common]
        )
        return loss + ridge @ weights**2 / 2, gradient + ridge * weights

    def rescale(self, gradient: np.ndarray) -> np.ndarray:
        n_common = len(self._block)
        block_step = np.linalg.lstsq(self._block, gradient[:n_common], rcond=1e-15)[0]
        return np.append(block_step, gradient[n_common:] / self._diagonal[n_common:])


def _sums(
    batch: pa.RecordBatch, weights: np.ndarray, logistic: bool, n_common: int
) -> np.ndarray:
    """Return the loss, gradient, Hessian diagonal and common-term Hessian block, concatenated."""
    terms, values = (
        batch[name].flatten().to_numpy().reshape(len(batch), -1)
        for name in ("terms", "values")
    )
    counts = batch["_rows"].to_numpy()
    label_sums = batch["_labels"].to_numpy()
    scores = (weights[terms] * values).sum(axis=1)
    if logistic:
        probs = np.exp(-np.logaddexp(0, -scores))
        losses = counts * np.logaddexp(0, scores) - label_sums * scores
        gradients, hessians = counts * probs - label_sums, counts * probs * (1 - probs)
    else:
        gradients, hessians = counts * scores - label_sums, counts
        losses = gradients**2 / counts / 2
    design_matrix = np.zeros((len(batch), n_common + 1))
    np.put_along_axis(design_matrix, np.minimum(terms, n_common), values, axis=1)
    term_sums = (
        np.bincount(terms.ravel(), contributions.ravel(), len(weights))
        for contributions in (
            gradients[:, None] * values,
            hessians[:, None] * values**2,
        )
    )
    hessian_block = (design_matrix.T * hessians @ design_matrix)[:n_common, :n_common]
    return np.concatenate([[losses.sum()], *term_sums, hessian_block.ravel()])
