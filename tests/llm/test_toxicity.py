"""Tests for the classifier chain on synthetic toxic texts and held-out labels."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from metricloom.llm import toxicity
from metricloom.llm.arrays import tokenize_alphanumeric
from metricloom.llm.toxicity import Presence
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_one_pass,
    documents,
    make_random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df

SCHEMA = "text string, rude int, menacing int, severe int"


@pytest.fixture(scope="module")
def chain(spark):
    rng, rows = random.Random(1), []
    for i in range(900):
        rude = rng.random() < 0.2
        menacing = rng.random() < 0.2
        text = (
            make_random_text(rng, 30) + f" Grobnik{i}!" * rude + " «zarpa»" * menacing
        )
        severe = None if i % 5 == 0 else int(rude and menacing)
        rows.append((text, int(rude), int(menacing), severe))
    return toxicity.fit_classifier_chain(
        make_df(spark, SCHEMA, rows), ["rude", "menacing", "severe"]
    )


def test_detects_each_category_including_unseen_inflections(spark, chain):
    texts = ["w1 w2", "w1 GROBNIKISH", "zarpa, w2", "zarpa grobniks"]
    scored_rows = sorted(
        toxicity.score_toxicity(documents(spark, texts), chain).collect()
    )
    predictions = [
        [round(row[f"p_{category}"]) for category in chain.categories]
        for row in scored_rows
    ]
    assert predictions == [[0, 0, 0], [1, 0, 0], [0, 1, 0], [1, 1, 1]]
    assert [row.is_toxic for row in scored_rows] == [False, True, True, True]


def test_later_classifiers_use_earlier_probabilities_as_features(chain):
    assert [len(weights) - len(chain.vocabulary) for weights in chain.links] == [
        1,
        2,
        3,
    ]
    assert (chain.links[-1][-2:] > 1).all()


def test_out_of_fold_predictions_do_not_leak_labels():
    fold_ids = np.arange(400) % 4
    has_term = (fold_ids == 0) & (np.arange(400) < 200)
    row_indices = np.flatnonzero(has_term)
    term_matrix = Presence(row_indices, np.zeros(len(row_indices), int), 400, 1)
    assert (
        toxicity.predict_out_of_fold(
            term_matrix, np.ones((400, 1)), 1.0 * has_term, fold_ids
        )[row_indices].max()
        < 0.01
    )


def test_edge_case_texts_are_non_toxic_and_long_text_is_not_truncated(spark, chain):
    docs_df = with_clashing_columns(
        documents(spark, [*EDGE_CASE_TEXTS, f"{LONG_TEXT} grobnik"])
    )
    scored_df = toxicity.score_toxicity(docs_df, chain)
    assert scored_df.filter("is_toxic").select("doc_id").collect() == [
        (len(EDGE_CASE_TEXTS),)
    ]
    assert_extra_columns_preserved(scored_df, replaced="is_toxic")
    assert_one_pass(scored_df)
    non_toxic_df = toxicity.drop_toxic(docs_df, chain)
    assert (non_toxic_df.columns, non_toxic_df.count()) == (
        docs_df.columns,
        len(EDGE_CASE_TEXTS),
    )


@pytest.mark.parametrize("rows", [[], [("calm", 0, 0, 0)], [(None, None, None, None)]])
def test_model_trained_without_toxic_examples_drops_nothing(spark, rows):
    model = toxicity.fit_classifier_chain(
        make_df(spark, SCHEMA, rows), ["rude", "severe"]
    )
    assert toxicity.drop_toxic(documents(spark, ["grobnik", None]), model).count() == 2


def test_vocabulary_retains_all_informative_terms(spark):
    toxic_text = " ".join(f"z{n:x}" for n in range(25_000))
    rows = [(f"{toxic_text} {n}", 1, 0, 0) for n in range(8)]
    rows += [(f"calm {n}", 0, 0, 0) for n in range(40)]
    assert (
        len(
            toxicity.fit_classifier_chain(
                make_df(spark, SCHEMA, rows), ["rude"]
            ).vocabulary
        )
        >= 25_000
    )


def test_probabilities_match_reference_implementation(spark, chain):
    def hash_term(word):
        (term_hash,) = tokenize_alphanumeric(pa.array([word])).hashes().astype(np.int32)
        return int(term_hash) & ~1

    texts = ["w1 w2", "Grobnik, grobniks!", "zarpa w7 zarpa", "zarpa GROBNIK12 w3", ""]
    term_to_index = {int(term): i for i, term in enumerate(chain.vocabulary)}
    expected = []
    for doc_id, text in enumerate(texts):
        words = re.findall(r"\w+", text.lower())
        term_counts = Counter(
            words + [w[:n] for w in words for n in toxicity.STEM_BYTES if len(w) > n]
        )
        terms = {
            hash_term(w) + repeat_bit
            for w, n in term_counts.items()
            for repeat_bit in range(min(n, 2))
        }
        inputs = [1.0]
        for weights in chain.links:
            margin = sum(
                weights[term_to_index[term]] for term in terms & term_to_index.keys()
            )
            inputs.append(
                1 / (1 + np.exp(-margin - weights[len(term_to_index) :] @ inputs))
            )
        expected.append((doc_id, text, *inputs[1:], max(inputs[1:]) > 0.5))
    assert_same_rows(toxicity.score_toxicity(documents(spark, texts), chain), expected)


def test_logistic_regression_weights_match_newtons_method():
    rng = np.random.default_rng(1)
    features = np.column_stack([rng.random((300, 5)) < 0.3, np.ones(300)])
    labels = rng.random(300) < 0.1 + 0.6 * features[:, 0]
    prior_std = np.arange(1.0, 7.0)
    weights = np.zeros(6)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * probs * (1 - probs) @ features + np.diag(prior_std**-2)
        weights -= np.linalg.solve(
            hessian, (probs - labels) @ features + weights / prior_std**2
        )
    term_matrix = Presence(*np.nonzero(features[:, :5]), 300, 5)
    fitted_weights = toxicity.fit_logistic(
        term_matrix, features[:, 5:], labels, np.ones(300), prior_std
    )
    assert fitted_weights == pytest.approx(weights, abs=0.01)


def test_keeps_document_with_probability_equal_to_threshold(spark, chain):
    docs_df = documents(spark, ["zarpa"])
    max_prob = max(toxicity.score_toxicity(docs_df, chain).first()[2:-1])
    retained_counts = [
        toxicity.drop_toxic(docs_df, chain, threshold).count()
        for threshold in (max_prob, max_prob - 1e-9)
    ]
    assert retained_counts == [1, 0]


def test_false_positive_rate_and_recall_on_held_out_documents(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    model = toxicity.fit_from_labels(docs_df, labels_df.filter("doc_id % 3 > 0"))
    scored_df = toxicity.score_toxicity(docs_df, model).join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    positive_rates = dict(
        scored_df.groupBy("toxic").agg(F.avg(F.col("is_toxic").cast("int"))).collect()
    )
    assert positive_rates[0] <= 0.01 and positive_rates[1] >= 0.75
