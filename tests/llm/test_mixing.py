"""Tests that fitted sampling rates give each domain its target share of tokens."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricloom.llm.mixing import (
    classify,
    fit_domain_model,
    fit_mixture,
    resample_corpus,
    with_sampling_rates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    make_random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, get_physical_plan

WEIGHTS = {"code": 3, "law": 3, "news": 4}


@pytest.fixture(scope="module")
def corpus(spark):
    """A corpus skewed towards news; about 10% of texts are unlabelled and half news, half law."""
    rng, rows = random.Random(1), []
    for doc_id in range(3000):
        (domain,) = rng.choices(["news", "law", "code", None], [62, 18, 10, 10])
        topics = [domain] * 2 if domain else ["news", "law"]
        text = " ".join(
            make_random_text(rng, rng.randrange(10, 40), topic, 40) for topic in topics
        )
        rows.append((doc_id, text, domain))
    return make_df(spark, "doc_id long, text string, domain string", rows)


@pytest.fixture(scope="module")
def model(corpus):
    return fit_domain_model(corpus.where("doc_id < 1000"), max_rows=400)


@pytest.fixture(scope="module")
def classified(corpus, model):
    return classify(corpus, model)


def get_sampling_arrays(classified, mixture):
    rates_pdf = with_sampling_rates(classified, mixture).toPandas()
    posteriors = np.array(
        [[row[d] for d in classified.domains] for row in rates_pdf["posteriors"]]
    )
    assert rates_pdf["rate"].between(0, mixture.max_rate).all()
    assert (rates_pdf["target_miss"] == mixture.miss).all()
    return rates_pdf["rate"].to_numpy(), rates_pdf["n_tokens"].to_numpy(), posteriors


def expected_tokens(classified, mixture):
    rates, n_tokens, posteriors = get_sampling_arrays(classified, mixture)
    return (rates * n_tokens) @ posteriors / n_tokens.sum()


def test_classifies_held_out_single_and_mixed_domain_texts(corpus, model):
    law_posterior = model.describe()["posteriors"][model.domains.index("law")]
    actual = dict(
        corpus.where("doc_id >= 1000")
        .groupBy("domain")
        .agg(F.avg(law_posterior))
        .collect()
    )
    assert actual == pytest.approx(
        {"law": 1, "news": 0, "code": 0, None: 0.4}, abs=0.15
    )


def test_expected_tokens_and_resampled_corpus_match_targets(corpus, model, classified):
    mixture = fit_mixture(classified, WEIGHTS, size=0.8)
    assert expected_tokens(classified, mixture) == pytest.approx(
        [0.24, 0.24, 0.32], abs=1e-4
    )
    resampled_df = resample_corpus(classified, mixture)
    assert "in_portions" not in get_physical_plan(
        resampled_df
    ) and "Exchange" not in get_physical_plan(resampled_df)
    counts = dict(resampled_df.groupBy("domain").count().collect())
    assert counts["code"] == pytest.approx(0.24 * 3000, rel=0.08)
    assert_same_rows(
        resample_corpus(classify(corpus.repartition(3), model), mixture),
        resampled_df.collect(),
    )


def test_rates_match_closed_form_when_no_bound_is_active(classified):
    rates, n_tokens, posteriors = get_sampling_arrays(
        classified, fit_mixture(classified, WEIGHTS)
    )
    residual = np.array([0.3, 0.3, 0.4]) * n_tokens.sum() - n_tokens @ posteriors
    rate_delta = (
        np.linalg.pinv(np.sqrt(n_tokens) * posteriors.T) @ residual / np.sqrt(n_tokens)
    )
    assert rates == pytest.approx(1 + rate_delta, abs=1e-3)


def test_token_count_column_overrides_word_counts(corpus, model):
    df = corpus.withColumn(
        "pieces", F.expr("if(domain = 'code', 40, nvl2(domain, 10, NULL))")
    )
    classified = classify(df, model, tokens="pieces")
    rates_df = with_sampling_rates(classified, fit_mixture(classified, WEIGHTS))
    share_expr = "sum(rate * pieces * posteriors['code']) / sum(pieces)"
    assert rates_df.selectExpr(share_expr).first()[0] == pytest.approx(0.3, abs=1e-4)


def test_upsamples_rare_domain_to_target(classified):
    mixture = fit_mixture(classified, {"code": 8, "law": 1, "news": 1})
    assert expected_tokens(classified, mixture) == pytest.approx(
        [0.8, 0.1, 0.1], abs=1e-4
    )
    assert get_sampling_arrays(classified, mixture)[0].max() > 7


def test_domain_without_weight_keeps_its_share(classified):
    code, law, news = expected_tokens(classified, fit_mixture(classified, {}))
    shares = expected_tokens(
        classified, fit_mixture(classified, {"code": 1, "news": 1})
    )
    assert shares == pytest.approx(
        [(code + news) / 2, law, (code + news) / 2], abs=1e-4
    )


def test_rates_stay_within_bounds_when_first_step_overshoots(classified):
    mixture = fit_mixture(classified, {"code": 20, "law": 77, "news": 3}, max_rate=5)
    assert len(mixture.steps) > 1
    assert expected_tokens(classified, mixture) == pytest.approx(
        [0.2, 0.77, 0.03], abs=1e-3
    )


def test_infeasible_target_is_approximated_and_logged(classified, caplog):
    weights = {"code": 1, "law": 0, "news": 0, "unheard_of": 1}
    mixture = fit_mixture(classified, weights, max_rate=2, max_steps=10)
    assert expected_tokens(classified, mixture) == pytest.approx([0.2, 0, 0], abs=0.03)
    assert mixture.miss == pytest.approx(0.8, abs=0.03) and "tokens, not" in caplog.text


def test_edge_case_texts_get_rates_and_duplicates_are_sampled_identically(
    spark, model, classified
):
    docs_df = documents(spark, EDGE_CASE_TEXTS).withColumn(
        "doc_id", F.nullif("doc_id", F.lit(3))
    )
    edge_cases = classify(with_clashing_columns(docs_df.union(docs_df)), model)
    mixture = fit_mixture(classified, WEIGHTS)
    rates_df = with_sampling_rates(edge_cases, mixture)
    assert_extra_columns_preserved(rates_df, replaced="rate n_tokens")
    distinct_rows = (
        rates_df.select("doc_id", "n_tokens", "rate", "n_copies").distinct().collect()
    )
    assert sorted(row.n_tokens for row in distinct_rows) == [
        0,
        0,
        0,
        1,
        1,
        1,
        4,
        120_000,
    ]
    assert all(abs(row.n_copies - row.rate) < 1 for row in distinct_rows)
    resampled_df = resample_corpus(edge_cases, mixture)
    assert resampled_df.count() == 2 * sum(row.n_copies for row in distinct_rows)
    assert_extra_columns_preserved(resampled_df)


def test_corpus_is_unchanged_without_labels(corpus):
    classified = classify(corpus, fit_domain_model(corpus.where("domain IS NULL")))
    assert_same_rows(
        resample_corpus(classified, fit_mixture(classified, WEIGHTS)), corpus.collect()
    )
